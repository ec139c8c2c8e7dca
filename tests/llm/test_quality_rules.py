import base64
import random
from collections import Counter

import pytest

from stintwise.llm import jobs
from stintwise.llm.known_licences import TEXTS
from stintwise.llm.quality_rules import (
    CompressionBand,
    QualityRules,
    apply_quality_rules,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    split_words,
)

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def base_figures(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + n
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for n in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return [
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    ]


def random_base64(size):
    """Return `size` seeded random bytes encoded as line-wrapped Base64."""
    return base64.encodebytes(random.Random(size).randbytes(size)).decode()


def test_base_metrics_match_brute_force_on_edge_cases(spark):
    half_repeated = " ".join(map(str, [*range(15), *range(15), *range(100, 130)]))
    texts = [
        *EDGE_CASE_TEXTS,
        "one",
        "a a a a",
        "<b> #1 & 5%\n \n \nx\nx\nx ",
        half_repeated,
        generate_text(1, 100_000),
    ]
    df = make_documents_df(spark, ((None, text) for text in texts)).selectExpr(
        "*", "'x' AS n_words", "1 AS KEPT"
    )
    result_df = apply_quality_rules(df)
    assert [
        [row[name] for name in BASE_COLUMNS] for row in result_df.collect()
    ] == list(map(base_figures, texts))
    assert (
        result_df.filter("kept AND base_failed").isEmpty()
        and apply_quality_rules(df.limit(0)).isEmpty()
    )


def test_rejects_low_quality_documents_with_expected_reason(spark):
    cases = [
        *(
            (generate_text(n_words, n_words), None)
            for n_words in (50, 100, 300, 1000, 5000, 20_000)
        ),
        *((TEXTS[name], None) for name in ("MIT", "ISC", "BSD-3-Clause")),
        (generate_text(1, 49), "too_few_words"),
        ("buy it now " * 50, "repeated_words"),
        (
            " ".join(
                f"https://shop.example/catalogue/page/{page}" for page in range(300)
            ),
            "repetitive",
        ),
        (random_base64(6000), "incompressible"),
        (f"{generate_text(2, 4000)}\n{random_base64(12_000)}", "bad_chunks"),
    ]
    actual = apply_quality_rules(
        make_documents_df(spark, enumerate(text for text, _ in cases))
    ).collect()
    assert [(row.reason, row.kept) for row in actual] == [
        (reason, reason is None) for _, reason in cases
    ]


def test_compression_thresholds_depend_on_document_length():
    rules = QualityRules(
        bands=[CompressionBand(100, 0.2, 0.7), CompressionBand(0, 0.4, 1.2)]
    )
    assert [rules.band(size).lowest for size in (0, 99, 100, 10**9)] == [
        0.4,
        0.4,
        0.2,
        0.2,
    ]
    with pytest.raises(ValueError):
        QualityRules(bands=[CompressionBand(100, 0.2, 0.7)])


def test_compression_bands_keep_high_quality_sample_documents(spark, sample_dir):
    documents_df, labels_df = (
        jobs.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    actual = (
        jobs.quality_verdicts(spark, sample_dir)
        .join(documents_df, "doc_id")
        .join(labels_df, "doc_id", "left")
        .collect()
    )
    assert all(
        [row[name] for name in BASE_COLUMNS] == base_figures(row.text) for row in actual
    )
    assert all(row.kept for row in actual if row.quality == 1 and not row.base_failed)
