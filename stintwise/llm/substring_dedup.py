"""Substring deduplication: remove passages seen earlier in the corpus, using sharded suffix automata.

The reference text holds the first occurrence of every candidate duplicate passage. It is split into shards
of bounded size, and text is streamed through a shard's suffix automaton to compute matching statistics.
Maximal matches that reach the length threshold are removed.

Matching every document against every shard would be quadratic in corpus size, so window fingerprints
are first used to route each text segment to the shard it needs. The hottest shards are broadcast, which
avoids shuffling boilerplate and heavily duplicated text; every other shard is sent only to the tasks
that match against it. The automata compare actual words, so a hash collision never causes a removal.

A word is located by its `doc_id` and a 64-bit position. The lower half is the word's index in the text,
and the upper half is a checksum of the text, which distinguishes different texts with the same id.
"""

import math
import re
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    crc32,
    desc,
    expr,
    lit,
    pmod,
    shiftleft,
    shiftright,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from stintwise.llm.arrow import (
    elementwise,
    to_record_batch,
    iter_tuples,
    with_computed_fields,
)
from stintwise.llm.automaton import SuffixAutomaton
from stintwise.llm.tally import COUNT, EARLIEST, aggregate_over_corpus
from stintwise.llm.words import ngram_hashes, find_true_runs, to_utf8, word_hashes
from stintwise.llm.workspace import Workspace, workspace
from stintwise.operators.lookup import LookupTable

_REGION_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "start": pa.int64(), "text": pa.binary()}
)
_SEGMENT_SCHEMA = pa.schema(
    [
        *_REGION_SCHEMA,
        ("words", pa.int64()),
        ("is_reference", pa.bool_()),
        ("home_id", pa.int64()),
        ("home_page", pa.int64()),
    ]
)
_SPAN_SCHEMA = pa.schema(dict.fromkeys(["doc_id", "start", "end"], pa.int64()))
# Reference text is sharded by page. A page holds the windows that start in a range of this many words of one document.
_PAGE_WORDS = 512
_WORD_STARTS = re.compile(rb"(?<=\S)(?=\s+\S)")


def remove_repeated_passages(
    documents: DataFrame,
    min_words: int = 20,
    shard_words: int = 100_000,
    broadcast_shards: int = 2,
) -> DataFrame:
    """Remove every word covered by a window of `min_words` words that also occurs earlier in `documents`.

    Earlier means a smaller `doc_id`, or an earlier start in the same text. Windows are compared on the
    original input. `text` is replaced, preserving the whitespace between remaining words, and `n_words`
    (before removal) and `n_removed` are added or overwritten. See `repeated_spans` for the shard settings.

    Every row is returned. A null text stays null and has zero words. Rows with a null id are neither
    changed nor compared. Duplicate rows count as one document and get the same result; different texts with
    the same id are ordered by checksum. Texts are never truncated, and empty input gives empty output.
    """
    spans = repeated_spans(documents, min_words, shard_words, broadcast_shards)
    spans_by_doc = spans.groupBy("doc_id", "checksum").agg(
        collect_list(array("start", "end")).alias("spans")
    )
    # Nest the columns in structs to avoid name collisions between input and working columns.
    keyed_docs = documents.select(
        struct("*").alias("row"), "doc_id", _checksum().alias("checksum")
    )
    input_struct = struct(col("row.text").cast("binary").alias("text"), "spans")
    output_schema = pa.schema(
        {"kept": pa.binary(), "n_words": pa.int64(), "n_removed": pa.int64()}
    )
    deduplicated = with_computed_fields(
        keyed_docs.join(spans_by_doc, ["doc_id", "checksum"], "left"),
        input_struct,
        output_schema,
        elementwise(lambda row: _remove_spans(**row)),
    )

    columns = {name.lower(): col("row")[name].alias(name) for name in documents.columns}
    columns["text"] = coalesce(col("kept").cast("string"), col("row.text")).alias(
        "text"
    )
    return deduplicated.select(
        *(columns | {"n_words": "n_words", "n_removed": "n_removed"}).values()
    )


def repeated_spans(
    documents: DataFrame,
    min_words: int = 20,
    shard_words: int = 100_000,
    broadcast_shards: int = 2,
) -> DataFrame:
    """Return word spans that duplicate earlier text, as `doc_id`, text `checksum`, `start` and exclusive `end`.

    Spans may overlap. A shard has about `shard_words` words, and its automaton uses roughly 400 bytes
    per word. At most `broadcast_shards` shards, of at most `shard_words` words each, are collected to the
    driver. Neither setting affects the result.
    """
    if min_words < 1 or shard_words < 1:
        raise ValueError("min_words and shard_words must be positive")
    with workspace(documents.sparkSession) as ws:
        segments = _find_candidate_segments(documents, min_words, ws)
        pages = ws.table(
            segments.groupBy("page").agg(
                expr("sum(if(is_reference, words, 0)) AS words"),
                expr("sum(if(is_reference, 0, words)) AS demand"),
            )
        )
        hot_pages = broadcast(
            _select_hot_pages(pages, min_words, shard_words, broadcast_shards)
        )
        broadcast_spans = _match_by_broadcast(
            segments.join(hot_pages, "page"), min_words
        )
        cold_segments = segments.join(hot_pages, "page", "anti")
        cold_pages = pages.join(hot_pages, "page", "anti")
        shuffle_spans = _match_by_shuffle(
            cold_segments, cold_pages, min_words, shard_words
        )
        unpack_exprs = [
            "shiftright(start, 32) AS checksum",
            "start & 4294967295 AS start",
            "end & 4294967295 AS end",
        ]
        return ws.result(
            broadcast_spans.union(shuffle_spans).selectExpr("doc_id", *unpack_exprs)
        )


def _checksum() -> Column:
    return shiftright(crc32(to_utf8("text")), 1)


def _find_candidate_segments(
    documents: DataFrame, min_words: int, ws: Workspace
) -> DataFrame:
    """Find candidate duplicate text, split into segments by the `page` where its windows first occur."""
    texts = documents.where("doc_id IS NOT NULL").select(
        col("doc_id").cast("long"),
        shiftleft(_checksum(), 32).alias("start"),
        to_utf8("text").alias("text"),
    )
    # Count first: it is cheap per window, and leaves only a fraction of the corpus to search for first occurrences.
    regions = aggregate_over_corpus(
        texts,
        COUNT,
        partial(_window_count_entries, min_words),
        partial(_find_repeated_regions, min_words),
        _REGION_SCHEMA,
    )
    extract_positions = partial(_window_position_entries, min_words)
    split_by_page = partial(_split_by_source_page, min_words)
    segments = aggregate_over_corpus(
        ws.table(regions), EARLIEST, extract_positions, split_by_page, _SEGMENT_SCHEMA
    )
    return ws.table(
        segments.withColumn("page", xxhash64("home_id", "home_page")).drop(
            "home_id", "home_page"
        )
    )


def _window_count_entries(
    min_words: int, doc_id: int, start: int, text: bytes
) -> tuple[np.ndarray, np.ndarray]:
    fingerprints = ngram_hashes(word_hashes(text.split()), min_words)
    return fingerprints, np.ones(len(fingerprints), COUNT.value_type)


def _find_repeated_regions(
    min_words: int, doc_id: int, start: int, text: bytes, _, counts: np.ndarray
) -> Iterator[tuple]:
    is_repeated = counts > 1
    if is_repeated.any():
        words = text.split()
        for run_start, run_end in find_true_runs(is_repeated):
            yield doc_id, start + run_start, b" ".join(
                words[run_start : run_end + min_words - 1]
            )


def _window_position_entries(
    min_words: int, doc_id: int, start: int, text: bytes
) -> tuple[np.ndarray, np.ndarray]:
    fingerprints = ngram_hashes(word_hashes(text.split()), min_words)
    positions = np.empty(len(fingerprints), EARLIEST.value_type)
    positions["doc_id"], positions["start"] = doc_id, start + np.arange(
        len(fingerprints)
    )
    return fingerprints, positions


def _split_by_source_page(
    min_words: int, doc_id: int, start: int, text: bytes, _, earliest: np.ndarray
) -> Iterator[tuple]:
    words = text.split()
    is_first = (earliest["doc_id"] == doc_id) & (
        earliest["start"] == start + np.arange(len(earliest))
    )
    sources = np.stack([is_first, earliest["doc_id"], earliest["start"] // _PAGE_WORDS])
    boundaries = (
        np.flatnonzero((sources[:, 1:] != sources[:, :-1]).any(axis=0)) + 1
    ).tolist()
    for run_start, run_end in zip([0, *boundaries], [*boundaries, len(earliest)]):
        segment = words[run_start : run_end + min_words - 1]
        is_reference, source_doc_id, source_page = sources[:, run_start].tolist()
        yield doc_id, start + run_start, b" ".join(segment), len(segment), bool(
            is_reference
        ), source_doc_id, source_page


def _select_hot_pages(
    pages: DataFrame, min_words: int, shard_words: int, num_shards: int
) -> DataFrame:
    """Assign the pages with the most text to match to a broadcast `shard`, skipping pages that do not fit."""
    candidates = (
        pages.where("demand > 0")
        .orderBy(desc("demand"), "page")
        .limit(num_shards * shard_words // min_words)
    )
    free_capacity = [shard_words] * num_shards
    assignments = []
    for page, num_words, _ in candidates.collect():
        shard = max(range(num_shards), key=free_capacity.__getitem__)
        if num_words <= free_capacity[shard]:
            free_capacity[shard] -= num_words
            assignments.append((page, shard))
    schema = pa.schema({"page": pa.int64(), "shard": pa.int64()})
    return pages.sparkSession.createDataFrame(
        pa.table(to_record_batch(assignments, schema))
    )


def _match_by_broadcast(segments: DataFrame, min_words: int) -> DataFrame:
    """Broadcast the automaton of each `shard` and match the segments against it without shuffling them."""
    shard_texts = (
        segments.where("is_reference")
        .groupBy("shard")
        .agg(collect_list("text"))
        .collect()
    )
    automata = {
        shard: tuple(SuffixAutomaton.of(bytes(text).split() for text in texts))
        for shard, texts in shard_texts
    }
    broadcast_automata = segments.sparkSession.sparkContext.broadcast(automata)

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, fields in broadcast_automata.value.items():
                yield _find_matching_spans(
                    SuffixAutomaton(*fields),
                    batch.filter(batch["shard"].to_numpy() == shard),
                    min_words,
                )

    return segments.where("NOT is_reference").mapInArrow(
        match_batches, from_arrow_schema(_SPAN_SCHEMA)
    )


def _match_by_shuffle(
    segments: DataFrame, pages: DataFrame, min_words: int, shard_words: int
) -> DataFrame:
    """Match segments by shard, replicating each shard by its load and salting segments across the replicas."""
    num_shards = max(
        math.ceil((pages.agg(F.sum("words")).first()[0] or 0) / shard_words), 1
    )
    shard = pmod("page", lit(num_shards)).alias("shard")
    replica_counts = pages.groupBy(shard).agg(
        ceil(F.sum("demand") / (8 * shard_words)).alias("copies")
    )
    salt_sql = "explode(if(is_reference, sequence(0L, copies - 1), array(pmod(xxhash64(doc_id, start), copies)))) AS copy"
    sharded = LookupTable(replica_counts.where("copies > 0"), ["shard"]).attach(
        segments.select("*", shard), "inner"
    )
    sharded = sharded.selectExpr(
        "shard", salt_sql, "is_reference", "doc_id", "start", "text"
    )

    def match_group(group: pa.Table) -> pa.Table:
        is_reference = group["is_reference"].to_numpy()
        automaton = SuffixAutomaton.of(
            text.split() for text in group["text"].filter(is_reference).to_pylist()
        )
        return pa.table(
            _find_matching_spans(automaton, group.filter(~is_reference), min_words)
        )

    return sharded.groupBy("shard", "copy").applyInArrow(
        match_group, from_arrow_schema(_SPAN_SCHEMA)
    )


def _find_matching_spans(
    automaton: SuffixAutomaton, segments: pa.Table | pa.RecordBatch, min_words: int
) -> pa.RecordBatch:
    spans = (
        (doc_id, start + match_start, start + match_end)
        for doc_id, start, text in iter_tuples(segments, "doc_id", "start", "text")
        for match_start, match_end in automaton.maximal_spans(text.split(), min_words)
    )
    return to_record_batch(spans, _SPAN_SCHEMA)


def _remove_spans(
    text: bytes | None, spans: Iterable[list[int]] | None
) -> tuple[bytes | None, int, int]:
    """Return the remaining text (None if unchanged), the original word count and the number of words removed."""
    if not spans:
        return None, len((text or b"").split()), 0
    spaced_words = _WORD_STARTS.split(text)
    keep_mask = np.ones(len(spaced_words), bool)
    for start, end in spans:
        keep_mask[start:end] = False
    remaining_text = b"".join(
        b"".join(spaced_words[start:end]) for start, end in find_true_runs(keep_mask)
    )
    return (
        remaining_text if keep_mask[0] else remaining_text.lstrip(),
        len(keep_mask),
        int((~keep_mask).sum()),
    )
