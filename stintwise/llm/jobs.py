"""Jobs that run the corpus operators on the tables in a data directory, using production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, lower, sha2, size, xxhash64

from stintwise.llm import bpe
from stintwise.llm.html_text import extract_text
from stintwise.llm.jaccard_join import jaccard_components
from stintwise.llm.licences import scan_licences
from stintwise.llm.packing import pack_documents
from stintwise.llm.quality_classifier import fit_quality_model
from stintwise.llm.quality_rules import RULE_COLUMNS, apply_quality_rules
from stintwise.llm.search import quantise, top_k_by_inner_product
from stintwise.llm.substring_dedup import remove_repeated_passages
from stintwise.llm.words import split_words
from stintwise.runtime import repartition_small_scan
from stintwise.sources.tables import Tables

__all__ = [
    "page_texts",
    "packing_plan",
    "document_licences",
    "passage_removal_report",
    "quality_scores",
    "nearest_embeddings",
    "quality_verdicts",
    "token_digests",
    "similar_document_groups",
]

MIN_QUALITY_SCORE = 0.3
SEQUENCE_WORDS = 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `data_dir` without enforcing a schema."""
    return spark.read.parquet(Tables(spark, data_dir).path(name))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and visible text of each page."""
    return extract_text(
        repartition_small_scan(read_table(spark, data_dir, "pages"))
    ).select("page_id", "url", "title", "text")


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return pack_by_words(read_table(spark, data_dir, "documents"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document."""
    return scan_licences(
        repartition_small_scan(read_table(spark, data_dir, "documents"))
    )


def passage_removal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that duplicate an earlier 20-word passage, and hash the remaining words."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), min_words=20
    )
    text_digest = sha2(array_join(split_words("text"), " "), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", text_digest.alias("kept_sha256")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    documents = repartition_small_scan(read_table(spark, data_dir, "documents"))
    scored = with_quality_score(documents, read_table(spark, data_dir, "labels"))
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int")
    return scored.select(
        "doc_id", _is_holdout().alias("held_out"), "score", predicted.alias("predicted")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding, with vectors quantised to steps of 1/64."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantise("embedding", 64).alias("vector")
    )
    return top_k_by_inner_product(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rules and return each document's counts, compression ratios and verdict."""
    return apply_quality_rules(
        repartition_small_scan(read_table(spark, data_dir, "documents"))
    ).select("doc_id", *RULE_COLUMNS)


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    vocabulary = bpe.Vocabulary.load(folder=tokenizer_dir)
    encoded = bpe.encode(
        repartition_small_scan(read_table(spark, data_dir, "documents")),
        vocabulary,
        packed=True,
    )
    return bpe.decode(encoded, vocabulary).selectExpr(
        "doc_id",
        "octet_length(token_ids) DIV 4 AS n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking those with Jaccard similarity >= 0.85 on four-word shingles."""
    return jaccard_components(
        read_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    )


def with_quality_score(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score `documents` with a model trained on their `labels`, holding out 20% for evaluation."""
    return fit_quality_model(documents, labels.filter(~_is_holdout())).score(documents)


def pack_by_words(documents: DataFrame) -> DataFrame:
    """Pack `documents` using words as tokens. Texts that differ only in case or whitespace share a cluster."""
    cluster_key = xxhash64(lower(array_join(split_words("text"), " ")))
    return pack_documents(
        documents, size(split_words("text")), SEQUENCE_WORDS, "source", cluster_key
    )


def _is_holdout() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0
