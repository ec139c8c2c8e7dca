"""Corpus pipeline from raw documents to a packing plan: quality filtering, deduplication and sequence packing.

Each stage takes the Spark session, the previous stage's output and the data directory. All but the last
preserve their input columns, regardless of name. Texts are never truncated, ties are broken by the
smallest id, and empty input produces empty output. Rows with a null id are filtered and packed as usual,
but are not compared with other rows. Usage:

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <data folder> <output folder>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from stintwise.llm import jobs
from stintwise.llm.jaccard_join import drop_near_duplicates
from stintwise.llm.quality_rules import apply_quality_rules
from stintwise.llm.substring_dedup import remove_repeated_passages
from stintwise.runtime import build_session
from stintwise.sources.output import Output


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short, repetitive or incompressible."""
    return apply_quality_rules(_nest_input_columns(docs)).filter("kept").select("row.*")


def filter_by_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents rejected by a classifier trained on the quality labels. Keep all if there are no labels."""
    scored_df = jobs.with_quality_score(
        _nest_input_columns(docs), jobs.read_table(spark, sf_dir, "labels")
    )
    return scored_df.filter(col("score") >= jobs.MIN_QUALITY_SCORE).select("row.*")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (Jaccard threshold 0.8 on five-word shingles), keeping the smallest id per group."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen passages of 20 or more words, and drop documents that become empty as a result."""
    other_columns = struct("*").dropFields("text").alias("others")
    deduped_df = remove_repeated_passages(
        docs.select("doc_id", "text", other_columns), min_words=20
    )
    columns = {name: col("others")[name] for name in docs.columns} | {
        "text": col("text")
    }
    if "n_chars" in columns:
        columns["n_chars"] = when(col("n_removed") > 0, length("text")).otherwise(
            columns["n_chars"]
        )
    return deduped_df.filter("n_removed = 0 OR n_removed < n_words").select(
        *(c.alias(name) for name, c in columns.items())
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all words into training sequences, returning one row per document chunk."""
    return jobs.pack_by_words(docs)


STAGES = [
    ("quality_rules", filter_by_rules),
    ("quality_classifier", filter_by_classifier),
    ("jaccard_join", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run `STAGES` on the documents in `sf_dir` and return the final stage's output.

    Each stage's output is written under the stage name and read back as input to the next stage.
    `output_dir` defaults to a new directory under `spark.checkpoint.dir`.
    """
    output = Output(spark, output_dir)
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = output.table(name, stage(spark, docs, sf_dir))
    return docs


def _nest_input_columns(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, and nest all columns in a `row` struct to avoid collisions with operator columns."""
    return docs.select("doc_id", "text", struct("*").alias("row"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="folder for the result of each stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.output_dir)
