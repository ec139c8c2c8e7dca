"""Exact Jaccard self-join on word shingles using grouped prefix filtering (Bouros et al., 2012).

When each document's shingles are sorted by ascending document frequency, two similar documents must
share a shingle in their prefixes (their first few shingles). Documents with the same prefix and size
behave identically under every filter, so they are collapsed into a group. Group pairs are filtered
before being expanded and verified.

Thousands of near-duplicates would still produce millions of pairs. To compute connected components,
each group is therefore first verified against one likely match per prefix shingle. The full join then
runs only between documents that are still in different components, which yields the same components.

Shingles are compared by 64-bit fingerprints.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, struct, xxhash64
from xxhash import xxh3_128_digest

from stintwise.llm.arrow import elementwise, with_computed_fields
from stintwise.llm.components import connected_components
from stintwise.llm.tally import COUNT, aggregate_over_corpus
from stintwise.llm.words import ngram_hashes, to_utf8, word_hashes
from stintwise.llm.workspace import Workspace, workspace

TILE_ROWS = "spark.stintwise.joinTileRows"

_PARITY_WORDS = 16
_SET_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "digest": pa.binary(),
        "n_shared": pa.int64(),
        "shared": pa.binary(),
        "prefix": pa.list_(pa.int64()),
        "parity": pa.list_(pa.int64()),
    }
)


def jaccard_components(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles` and `component_id` (the smallest id in its connected component).

    A document's shingle set holds its distinct n-grams of `shingle_words` words, with A-Z lowercased. A
    shorter document has a single shingle of all its words. Two documents are linked if their Jaccard
    similarity is at least `threshold`, compared using integer arithmetic.

    Null or blank text has no shingles and no links. A row with a null id has no component. Duplicate
    rows are returned once. Different texts with the same id each get a row and share their links.
    Columns other than `doc_id` and `text` are ignored. Texts are never truncated, and empty input
    yields no rows.
    """
    with workspace(documents.sparkSession) as work:
        join = _GroupedPrefixJoin(documents, shingle_words, threshold, work)
        initial_links = join.verified(join.likely_pairs()).select("left_id", "right_id")
        components = connected_components(
            initial_links.union(join.copies.filter("representative_id != doc_id")), work
        )
        candidates = work.table(join.candidate_pairs(components))
        if not candidates.isEmpty():
            components = _merge_components(components, join.verified(candidates), work)
        labelled = _with_component(
            join.sets.selectExpr("doc_id", "size AS n_shingles"), components
        )
        return work.result(labelled)


def jaccard_links(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> tuple[DataFrame, DataFrame]:
    """Return all links between distinct shingle sets, and set membership. See `jaccard_components` for definitions.

    Links have `left_id`, `right_id` and `similarity`, with each set represented by its smallest document id.
    Membership has `representative_id` and `doc_id` for every document that could have a link.
    """
    with workspace(documents.sparkSession) as work:
        join = _GroupedPrefixJoin(documents, shingle_words, threshold, work)
        empty_components = join.copies.limit(0).toDF("component_id", "doc_id")
        return work.result(
            join.verified(join.candidate_pairs(empty_components))
        ), work.result(join.copies)


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the rows of `documents` whose id is null or the smallest in its component, preserving all columns.

    Rows with the same id and text are deduplicated.
    """
    components = jaccard_components(documents, shingle_words, threshold)
    duplicate_ids = components.filter("doc_id != component_id").select("doc_id")
    return documents.join(
        duplicate_ids, documents["doc_id"] == duplicate_ids["doc_id"], "anti"
    ).dropDuplicates(["doc_id", "text"])


class _GroupedPrefixJoin:
    """Intermediate tables for a grouped prefix join.

    - `sets`: each document's set size and, if it could have a link, its prefix and shared shingles.
    - `copies`: maps each linkable document to its representative, the smallest id with an identical set.
    - `members`: the representatives, each with its `group`.
    - `groups`: one row per group, with its smallest id as `leader`.
    - `postings`: inverted index from prefix `shingle` to groups, for shingles in multiple groups. `rest`
      is the group's suffix length starting at that shingle, and `hub` is the group with the highest
      `rest / size` ratio for that shingle.
    """

    def __init__(
        self,
        documents: DataFrame,
        shingle_words: int,
        threshold: float,
        work: Workspace,
    ):
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingle_words must be positive, and threshold above 0 and at most 1"
            )
        self.work = work
        self.threshold = Fraction(threshold).limit_denominator(10**6)
        texts = documents.select(
            col("doc_id").cast("long"), to_utf8("text").alias("text")
        )
        extract_shingles = partial(_shingle_entries, shingle_words)
        build_row = partial(_build_set_row, self.threshold)
        self.sets = work.table(
            aggregate_over_corpus(
                texts, COUNT, extract_shingles, build_row, _SET_SCHEMA
            )
        )

        linkable = self.sets.filter("digest IS NOT NULL")
        representatives = work.table(
            linkable.groupBy("digest").agg(F.min("doc_id").alias("representative_id"))
        )
        self.copies = linkable.join(representatives, "digest").select(
            "representative_id", "doc_id"
        )
        members = linkable.join(
            representatives.toDF("digest", "doc_id"), ["digest", "doc_id"], "semi"
        ).drop("digest")
        self.members = work.table(
            members.withColumn("group", xxhash64("size", "prefix"))
        )

        grouped_members = self.members.groupBy("group", "size", "n_shared", "prefix")
        self.groups = work.table(grouped_members.agg(F.min("doc_id").alias("leader")))
        postings = self.groups.selectExpr("*", "posexplode(prefix) AS (place, shingle)")
        postings = postings.selectExpr(
            "shingle", "group", "leader", "size", "n_shared - place AS rest"
        )
        hub_expr = expr("max(struct(rest / size AS share, leader, size, rest)) AS hub")
        hubs = (
            postings.groupBy("shingle")
            .agg(hub_expr, count("*").alias("groups"))
            .filter("groups > 1")
        )
        self.postings = work.table(
            postings.join(work.table(hubs.drop("groups")), "shingle")
        )

    def likely_pairs(self) -> DataFrame:
        """Pair each leader with its group's members and its shingles' hubs, with at most one hub pair per posting."""
        intra_group_pairs = self.members.join(
            self.groups.select("group", "leader"), "group"
        ).select("leader", "doc_id")
        hub_candidates = self.postings.filter(
            self._enough("least(rest, hub.rest)", "size", "hub.size")
        )
        pairs = intra_group_pairs.union(
            hub_candidates.select("hub.leader", "leader")
        ).toDF("left_id", "right_id")
        return pairs.filter("left_id != right_id").distinct()

    def candidate_pairs(self, components: DataFrame) -> DataFrame:
        """Return all member pairs that pass the filters and are not already connected in `components`."""
        members = _with_component(
            self.members.select("doc_id", "group", "size", "n_shared", "parity"),
            components,
        )
        members = self.work.table(members)
        # A group that spans multiple components gets a null component id and is also paired with itself.
        component_expr = "if(min(component_id) = max(component_id), min(component_id), NULL) AS component_id"
        groups = self.work.table(members.groupBy("group").agg(expr(component_expr)))

        postings = self.work.table(
            self.postings.select("shingle", "group", "size", "rest").join(
                groups, "group"
            )
        )
        # Positional filter: at the first shared shingle, the shorter suffix is an upper bound on the overlap.
        positional_filter = self._enough("least(a.rest, b.rest)", "a.size", "b.size")
        inter_group_pairs = self._across_components(
            postings, "shingle", positional_filter
        ).selectExpr("array(a.group, b.group)")
        group_pairs = inter_group_pairs.union(
            groups.filter("component_id IS NULL").selectExpr("array(group)")
        ).toDF("groups")
        group_pairs = group_pairs.selectExpr(
            "sort_array(array_distinct(groups)) AS groups"
        ).distinct()

        exploded_pairs = group_pairs.selectExpr("groups", "explode(groups) AS group")
        pair_members = self.work.table(exploded_pairs.join(members, "group"))
        # Each differing parity bit implies at least one `shared` shingle that is in only one of the two sets.
        hamming_distance = " + ".join(
            f"bit_count(a.parity[{n}] ^ b.parity[{n}])" for n in range(_PARITY_WORDS)
        )
        parity_filter = self._enough(
            f"(a.n_shared + b.n_shared - ({hamming_distance})) DIV 2",
            "a.size",
            "b.size",
        )
        pairs = self._across_components(
            pair_members,
            "groups",
            f"(a.group != b.group OR size(groups) = 1) AND {parity_filter}",
        )
        ordered_id_exprs = [
            "least(a.doc_id, b.doc_id) AS left_id",
            "greatest(a.doc_id, b.doc_id) AS right_id",
        ]
        return pairs.selectExpr(*ordered_id_exprs).distinct()

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Return the `pairs` that meet the threshold, with their exact Jaccard `similarity`."""
        for side in ("left", "right"):
            sets = self.members.selectExpr(
                f"doc_id AS {side}_id", f"size AS {side}_size", f"shared AS {side}_set"
            )
            pairs = pairs.join(sets, f"{side}_id")
        set_pair = struct("left_set", "right_set")
        with_overlap = with_computed_fields(
            pairs,
            set_pair,
            pa.schema({"overlap": pa.int64()}),
            elementwise(lambda pair: _intersection_size(**pair)),
        )
        links = with_overlap.filter(self._enough("overlap", "left_size", "right_size"))
        return links.selectExpr(
            "left_id",
            "right_id",
            "overlap / (left_size + right_size - overlap) AS similarity",
        )

    def _enough(self, overlap: str, left_size: str, right_size: str) -> str:
        """Build a SQL predicate for whether two sets with these sizes and overlap meet the Jaccard threshold."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return f"({overlap}) * {denominator + numerator} >= {numerator} * ({left_size} + {right_size})"

    def _across_components(
        self, df: DataFrame, join_key: str, condition: str
    ) -> DataFrame:
        """Self-join `df` on `join_key` into pairs `a` and `b` that meet `condition` and are not in the same component.

        Every such pair has a row outside the key's largest component, so only those rows are needed on the
        left side. To handle skew, both sides of a hot key are split into tiles that extend the join key.
        """
        tile_rows = int(df.sparkSession.conf.get(TILE_ROWS, "256"))
        count_exprs = count("*").alias("n"), count("component_id").alias("inside")
        component_counts = df.groupBy(join_key, "component_id").agg(*count_exprs)
        key_stats = component_counts.groupBy(join_key).agg(
            expr("max_by(component_id, inside) AS largest"),
            expr(f"ceil((sum(n) - max(inside)) / {tile_rows}) AS a_tiles"),
            expr(f"ceil(sum(n) / {tile_rows}) AS b_tiles"),
        )
        candidate_rows = df.join(
            self.work.table(key_stats.filter("a_tiles > 0")), join_key
        )
        row_struct = f"struct({', '.join(column for column in df.columns if column != join_key)})"

        def assign_tiles(side_df: DataFrame, alias: str, other_alias: str) -> DataFrame:
            tile_expr = f"pmod(xxhash64({row_struct}), {alias}_tiles) AS {alias}_tile"
            other_tiles_expr = (
                f"explode(sequence(0L, {other_alias}_tiles - 1)) AS {other_alias}_tile"
            )
            return side_df.selectExpr(
                join_key, f"{row_struct} AS {alias}", tile_expr, other_tiles_expr
            )

        outside_largest = candidate_rows.filter("(component_id = largest) IS NOT TRUE")
        pairs = assign_tiles(outside_largest, "a", "b").join(
            assign_tiles(candidate_rows, "b", "a"), [join_key, "a_tile", "b_tile"]
        )
        return pairs.filter(
            f"(a.component_id = b.component_id) IS NOT TRUE AND {condition}"
        )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components, "doc_id", "left").withColumn(
        "component_id", coalesce("component_id", "doc_id")
    )


def _merge_components(
    components: DataFrame, links: DataFrame, work: Workspace
) -> DataFrame:
    """Merge the `components` connected by new `links`. Only the affected components are recomputed."""
    for side in ("left", "right"):
        endpoints = _with_component(
            links.withColumnRenamed(f"{side}_id", "doc_id"), components
        )
        links = endpoints.drop("doc_id").withColumnRenamed("component_id", f"{side}_id")
    merges = connected_components(links.select("left_id", "right_id"), work)
    remapped = components.join(
        merges.toDF("component_id", "merged_id"), "component_id", "left"
    )
    return work.table(
        remapped.selectExpr(
            "doc_id", "coalesce(merged_id, component_id) AS component_id"
        ).union(merges)
    )


def _shingle_entries(
    shingle_words: int, doc_id: int | None, text: bytes
) -> tuple[np.ndarray, np.ndarray]:
    words = word_hashes(text.lower().split())
    shingles = np.sort(ngram_hashes(words, min(shingle_words, len(words))))
    distinct = np.delete(shingles, np.flatnonzero(shingles[1:] == shingles[:-1]))
    return distinct, np.ones(len(distinct), COUNT.value_type)


def _build_set_row(
    threshold: Fraction,
    doc_id: int | None,
    text: bytes,
    shingles: np.ndarray,
    counts: np.ndarray,
) -> Iterator[tuple]:
    """Yield the document's `_SET_SCHEMA` row. Shingles unique to the document sort first and are omitted."""
    size, shared = len(shingles), shingles[counts > 1]
    prefix_length = len(shared) - math.ceil(threshold * size) + 1
    if doc_id is None or not size or prefix_length < 1:
        yield doc_id, size, None, None, None, None, None
        return
    prefix = shared[np.argsort(counts[counts > 1], kind="stable")[:prefix_length]].view(
        np.int64
    )
    n_bits = 64 * _PARITY_WORDS
    parity = np.packbits(
        np.bincount((shared >> 32).astype(np.int64) % n_bits, minlength=n_bits) % 2
    ).view(np.int64)
    yield doc_id, size, xxh3_128_digest(shingles.tobytes()), len(
        shared
    ), shared.tobytes(), prefix, parity


def _intersection_size(left_set: bytes, right_set: bytes) -> tuple[int]:
    merged = np.sort(np.frombuffer(left_set + right_set, np.uint64))
    return (int(np.count_nonzero(merged[1:] == merged[:-1])),)
