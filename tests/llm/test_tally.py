from collections import Counter
from pathlib import Path
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa

from stintwise.llm.tally import BLOCK_BYTES, COUNT, aggregate_over_corpus
from stintwise.llm.words import to_utf8, word_hashes
from stintwise.llm.workspace import workspace
from tests.llm.corpus import make_documents_df, generate_text
from tests.support import settings


def test_each_document_receives_corpus_word_counts_across_blocks(spark):
    rows = [(n, f"the {generate_text(n, n % 20)} the") for n in range(300)] + [
        (300, "")
    ]
    word_counts = Counter(word for _, text in rows for word in text.split())

    def emit_word_counts(doc_id, text):
        return word_hashes(text.split()), np.ones(len(text.split()), COUNT.value_type)

    def build_output_rows(doc_id, text, fingerprints, totals):
        return [(doc_id, totals.tolist())]

    documents_df = make_documents_df(spark, rows + rows[:5] + rows[7:8] * 1000).select(
        "doc_id", to_utf8("text").alias("text")
    )
    schema = pa.schema({"doc_id": pa.int64(), "counts": pa.list_(pa.int64())})
    with settings(spark, {BLOCK_BYTES: "2000"}):
        actual = aggregate_over_corpus(
            documents_df, COUNT, emit_word_counts, build_output_rows, schema
        ).collect()
    assert sorted(actual) == [
        (doc_id, [word_counts[word] for word in text.split()]) for doc_id, text in rows
    ]


def test_workspace_deletes_temp_tables_on_exit_and_preserves_result(spark):
    with workspace(spark) as ws:
        temp_df = ws.table(spark.range(10))
        workspace_dir = Path(urlsplit(temp_df.inputFiles()[0]).path).parents[1]
        result_df = ws.result(temp_df.filter("id < 3"))
    assert not workspace_dir.exists() and result_df.count() == 3
