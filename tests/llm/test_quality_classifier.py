import math
import random
from zlib import crc32

import numpy as np
import pytest

from stintwise.llm import jobs, quality_classifier
from stintwise.llm.quality_classifier import (
    Features,
    Ftrl,
    QualityModel,
    fit_quality_model,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text

LABEL_SCHEMA = "doc_id long, quality int"


def test_ftrl_updates_match_published_algorithm():
    ftrl = Ftrl(alpha=0.3, beta=1.0, l1=0.2, l2=0.1)
    rng = random.Random(5)
    z = np.zeros(6)
    n = np.zeros(6)
    expected_z = [0.0] * 6
    expected_n = [0.0] * 6
    for _ in range(200):
        example, label = {
            index: rng.random() for index in rng.sample(range(6), 3)
        }, rng.randint(0, 1)
        ftrl.learn(
            z, n, np.array(list(example)), np.array(list(example.values())), label
        )
        weights = dict.fromkeys(example, 0.0)
        for i in example:
            if abs(expected_z[i]) > ftrl.l1:
                denominator = (
                    ftrl.beta + math.sqrt(expected_n[i])
                ) / ftrl.alpha + ftrl.l2
                weights[i] = (
                    -(expected_z[i] - math.copysign(ftrl.l1, expected_z[i]))
                    / denominator
                )
        probability = 1 / (
            1 + math.exp(-sum(weights[i] * value for i, value in example.items()))
        )
        for i, value in example.items():
            gradient = (probability - label) * value
            sigma = (
                math.sqrt(expected_n[i] + gradient**2) - math.sqrt(expected_n[i])
            ) / ftrl.alpha
            expected_z[i] += gradient - sigma * weights[i]
            expected_n[i] += gradient**2
    assert z == pytest.approx(expected_z) and n == pytest.approx(expected_n)


def test_sharded_training_learns_word_order_and_saved_model_round_trips(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(quality_classifier, "_SHARD_EXAMPLES", 100)
    rows = [
        (
            n,
            f"{generate_text(n, 5)} {'dog bites man' if n % 2 else 'man bites dog'} {generate_text(-n, 5)}",
        )
        for n in range(500)
    ]
    df = make_documents_df(
        spark,
        [
            *rows,
            *rows[:9],
            *((None, text) for text in [*EDGE_CASE_TEXTS, generate_text(1, 100_000)]),
        ],
    )
    df = df.selectExpr("*", "'x' AS score", "'x' AS label", "'x' AS draw")
    labels = [
        *((n, n % 2) for n in range(400)),
        (0, 1),
        (1, 1),
        (2, None),
        (3, 7),
        (None, 1),
        (9999, 0),
    ]
    model = fit_quality_model(
        df,
        spark.createDataFrame(labels, LABEL_SCHEMA),
        epochs=2,
        features=Features(bits=16),
    )
    model.save(spark, str(tmp_path / "model"))
    scored_rows = QualityModel.load(spark, str(tmp_path / "model")).score(df).collect()
    assert scored_rows == model.score(df).collect() and len(scored_rows) == df.count()
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert all(
        round(row.score) == row.doc_id % 2
        for row in scored_rows
        if (row.doc_id or 0) >= 400
    )


def test_scores_default_to_half_without_training_data(spark):
    df = make_documents_df(spark, [(1, "some words"), (2, None)])
    model = fit_quality_model(
        df.limit(0), spark.createDataFrame([(1, 0)], LABEL_SCHEMA)
    )
    assert [row.score for row in model.score(df).collect()] == [0.5, 0.5]
    assert model.score(df.limit(0)).collect() == []


def test_holdout_accuracy_on_sample_corpus(spark, sample_dir):
    scores_df = jobs.quality_scores(spark, sample_dir)
    actual = scores_df.join(
        jobs.read_table(spark, sample_dir, "labels"), "doc_id", "left"
    ).collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0) for row in actual
    )
    assert all(row.predicted == (row.score >= 0.3) for row in actual)
    assert (
        np.mean(
            [
                row.predicted == row.quality
                for row in actual
                if row.held_out and row.quality is not None
            ]
        )
        >= 0.95
    )


def test_holdout_labels_are_excluded_from_training(spark):
    holdout_ids = [n for n in range(100) if crc32(str(n).encode()) % 5 == 0]
    labels_df = spark.createDataFrame([(n, 0) for n in holdout_ids], LABEL_SCHEMA)
    scored_df = jobs.with_quality_score(
        make_documents_df(spark, ((n, generate_text(n, 20)) for n in range(100))),
        labels_df,
    )
    assert {row.score for row in scored_df.collect()} == {0.5}
