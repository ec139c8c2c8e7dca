import pytest

import corpus_pipeline
from tests.llm.corpus import apply_random_edits, generate_text, split_words

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, n_words string"
PASSAGE = generate_text("passage", 60)


def write_tables(spark, folder, texts, labels):
    rows = [
        (doc_id, text, None, f"s{len(text or '') % 7}", len(text or ""), "mine", "too")
        for doc_id, text in texts
    ]
    spark.createDataFrame(rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{folder}/documents.parquet"
    )
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Return each stage's output. IDs below 60 are clean; each later block of 100 IDs has one type of injected defect."""
    texts = [
        *((n, generate_text(n, 200)) for n in range(60)),
        *((100, None), (101, ""), (102, "spam " * 200)),
        *(
            (n, generate_text(n, 200).upper().replace(" ", "!! "))
            for n in range(200, 240)
        ),
        *(
            (300, generate_text(1, 200)),
            (301, apply_random_edits(generate_text(2, 200), 1, 2)),
        ),
        *((n, f"{generate_text(n, 200)}\n{PASSAGE}") for n in (400, 401)),
        (500, f"{generate_text(3, 200)} {generate_text(4, 200)}"),
        *((5, generate_text(5, 200)), (None, generate_text("no id", 5000))),
    ]
    labels = [*((n, 1) for n in range(40)), *((n, 0) for n in range(200, 230))]
    folder = tmp_path_factory.mktemp("corpus")
    corpus_pipeline.run(
        spark, write_tables(spark, folder, texts, labels), f"{folder}/out"
    )
    return [
        spark.read.parquet(f"{folder}/out/{name}") for name, _ in corpus_pipeline.STAGES
    ]


def test_each_stage_drops_expected_defects_and_keeps_clean_documents(stages):
    clean_ids = {*range(60), 400, 401, None}
    assert [{row.doc_id for row in stage.collect()} for stage in stages] == [
        clean_ids | {*range(200, 240), 300, 301, 500},
        clean_ids | {300, 301, 500},
        clean_ids | {500},
        clean_ids,
        clean_ids,
    ]
    assert [stage.filter("doc_id = 5").count() for stage in stages] == [2, 2, 1, 1, 1]


def test_passage_deduplication_keeps_first_occurrence(stages):
    changed = stages[3].exceptAll(stages[2]).collect()
    assert [(row.doc_id, row.text, row.n_chars) for row in changed] == [
        (401, generate_text(401, 200), len(generate_text(401, 200)))
    ]


def test_preserves_input_columns_on_name_collision(spark, stages):
    for stage in stages[:-1]:
        assert stage.dtypes == spark.createDataFrame([], DOCUMENTS_SCHEMA).dtypes
        assert stage.select("score", "n_words").distinct().collect() == [
            ("mine", "too")
        ]


def test_packing_preserves_word_counts(stages):
    packed_sizes = dict(stages[4].groupBy("doc_id").sum("size").collect())
    assert packed_sizes == {
        row.doc_id: len(split_words(row.text)) for row in stages[3].collect()
    }


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).collect()
        == []
    )
