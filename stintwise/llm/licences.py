"""Licence detection by matching digests of canonicalised text.

Canonicalisation removes differences that the SPDX matching guidelines treat as insignificant: case, punctuation,
comment markers, whitespace, line breaks, list numbers, copyright lines, and equivalent spellings. Any other
change in wording produces a different digest, so a modified licence never matches the original.
"""

import re
import unicodedata
from collections.abc import Iterable
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, size, when

from stintwise.llm.arrow import elementwise, to_record_batch, with_computed_fields
from stintwise.llm.known_licences import DIGESTS, known_licences
from stintwise.llm.words import to_utf8
from stintwise.runtime import get_broadcast_threshold

# Maps spellings that the SPDX matching guidelines treat as equivalent to the canonical form used here.
_SPELLINGS = {
    b"acknowledgement": b"acknowledgment",
    b"analogue": b"analog",
    b"analyse": b"analyze",
    b"artefact": b"artifact",
    b"authorisation": b"authorization",
    b"authorised": b"authorized",
    b"cancelled": b"canceled",
    b"catalogue": b"catalog",
    b"centre": b"center",
    b"favour": b"favor",
    b"fulfil": b"fulfill",
    b"https": b"http",
    b"judgement": b"judgment",
    b"labelled": b"labeled",
    b"licence": b"license",
    b"licenced": b"licensed",
    b"licences": b"licenses",
    b"merchantibility": b"merchantability",
    b"noncommercial": b"non commercial",
    b"noninfringement": b"non infringement",
    b"offence": b"offense",
    b"organisation": b"organization",
    b"percent": b"per cent",
    b"practise": b"practice",
    b"programme": b"program",
    b"recognise": b"recognize",
    b"sublicence": b"sub license",
    b"sublicense": b"sub license",
    b"utilisation": b"utilization",
    b"whilst": b"while",
    b"wilful": b"willful",
}
_ALL_RIGHTS_RESERVED = b"all rights reserved"
_COPYRIGHT_LINE = re.compile(
    r"\W*?(?:copyright\W*?(?:\(c\)|©|\d{4}|[<\[{]y)|©|\(c\)\s*\d{4})"
)
# Matches the start of licence terms on a copyright line: a notice, or the opening words of a licence.
_LICENCE_STATEMENT = re.compile(
    r"(?<=[.,;|-] )(?:this \w+ is )?(?:licen[cs]ed|released|distributed|available) under"
    r"|spdx-license-identifier|permission is hereby|permission to use|redistribution and use"
    r"|this program is free|this source code form|everyone is permitted"
)
# Matches list numbers regardless of line wrapping. The capture group preserves significant ones, as in "version 2."
_NUMBER = r"(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)](?!\S)"
_LIST_NUMBER = re.compile(
    rf"((?:version|section|copyright)\W++{_NUMBER})|(?<!\S)[^\w\s]*+{_NUMBER}(?! \d{{4}})"
)
_OTHER_PUNCTUATION = re.compile(r"[^\x00-\x7f\w]")
_ASCII_PUNCTUATION = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)
_SEGMENT_TYPE = pa.struct(
    {"line": pa.int32(), "extent": pa.string(), "digest": pa.binary()}
)


def scan_licences(
    documents_df: DataFrame, licences: Iterable[tuple[str, str]] | None = None
) -> DataFrame:
    """Detect licences, returning `doc_id`, `canonical_sha256`, sorted `licences` and `matches` per document.

    Digests of the full text, each paragraph and each line are joined to the digests of `licences`, given
    as (identifier, text) pairs. The default is `known_licences` plus the precomputed `DIGESTS` of long licences.
    Each match has the starting `line` of its first occurrence, its `extent` (text, paragraph or line), and
    the `licence`. This detects whole licence files and notices embedded in other text, but not mid-sentence
    mentions. If the full text matches, paragraph and line matches are omitted.

    A text that is null or has no words gets the empty-string digest and no licence. Rows are deduplicated
    by id (including null) and canonical text. Other columns are ignored. Texts are never truncated, a text
    that matches two licences gets both, and empty input returns no rows.
    """
    spark = documents_df.sparkSession
    digests = sorted(licence_digests(licences))
    lookup_table = pa.table(
        to_record_batch(
            digests, pa.schema({"digest": pa.binary(), "licence": pa.string()})
        )
    )
    lookup_df = spark.createDataFrame(lookup_table).hint(
        "broadcast"
        if lookup_table.nbytes <= get_broadcast_threshold(spark)
        else "shuffle_hash"
    )

    digest_schema = pa.schema(
        {"canonical_sha256": pa.string(), "units": pa.list_(_SEGMENT_TYPE)}
    )
    hashed_df = with_computed_fields(
        documents_df.select("doc_id", "text"),
        to_utf8("text"),
        digest_schema,
        elementwise(_compute_digests),
    )
    segments_df = hashed_df.selectExpr(
        "doc_id", "canonical_sha256", "inline(units)"
    ).join(lookup_df, "digest", "left")
    # Keep the full-text segment even when unmatched, so that every document has an output row.
    matches_by_doc = segments_df.filter(
        "licence IS NOT NULL OR extent = 'text'"
    ).groupBy("doc_id", "canonical_sha256")
    match_expr = "if(licence IS NULL, NULL, struct(line, extent, licence))"
    matches_by_doc = matches_by_doc.agg(
        expr(f"sort_array(collect_set({match_expr})) AS matches")
    )
    # Prefer full-text matches: notices quoted in a licence, as in the GPL appendix, do not apply to the document.
    full_text_matches = F.filter("matches", lambda match: match["extent"] == "text")
    return matches_by_doc.withColumn(
        "matches",
        when(size(full_text_matches) > 0, full_text_matches).otherwise(col("matches")),
    ).selectExpr(
        "doc_id",
        "canonical_sha256",
        "sort_array(array_distinct(matches.licence)) AS licences",
        "matches",
    )


def licence_digests(
    licences: Iterable[tuple[str, str]] | None = None,
) -> set[tuple[bytes, str]]:
    """Return (digest, identifier) pairs for `licences` (default: all built-in), skipping empty canonical texts."""
    if licences is None:
        return licence_digests(known_licences()) | {
            (bytes.fromhex(digest), name) for name, digest in DIGESTS
        }
    canonical = ((name, canonical_text(text)) for name, text in licences)
    return {(sha256(text).digest(), name) for name, text in canonical if text}


def canonical_text(text: str) -> bytes:
    """Return the significant words of `text`, normalised and joined by spaces."""
    return _join_canonical_lines(_canonical_lines(text))


def _compute_digests(text: bytes) -> tuple[str, list[tuple]]:
    lines = _canonical_lines(text.decode(errors="replace"))
    full_text = _join_canonical_lines(lines)
    start_line = 1
    segments = {full_text: (1, "text")}
    for is_blank, group in groupby(lines, lambda line: line is None):
        paragraph = list(group)
        if not is_blank:
            if len(paragraph) < len(lines):
                segments.setdefault(
                    _join_canonical_lines(paragraph), (start_line, "paragraph")
                )
            for line_number, line in enumerate(paragraph, start_line):
                segments.setdefault(
                    _join_canonical_lines([line]), (line_number, "line")
                )
        start_line += len(paragraph)
    return sha256(full_text).hexdigest(), [
        (*location, sha256(segment).digest()) for segment, location in segments.items()
    ]


def _canonical_lines(text: str) -> list[bytes | None]:
    """Return the canonical form of each line, with None for lines that contain no words."""
    lines = []
    normalised = unicodedata.normalize("NFKC", text).lower().replace("&", " and ")
    for line in _LIST_NUMBER.sub(r"\1", normalised).splitlines():
        if _COPYRIGHT_LINE.match(line):
            if not (statement_match := _LICENCE_STATEMENT.search(line)):
                lines.append(
                    _ALL_RIGHTS_RESERVED
                    if _ALL_RIGHTS_RESERVED.decode() in line
                    else b""
                )
                continue
            line = line[statement_match.start() :]
        if not line.isascii():
            line = _OTHER_PUNCTUATION.sub(" ", line)
        words = line.encode().translate(_ASCII_PUNCTUATION).split()
        lines.append(b" ".join(map(_SPELLINGS.get, words, words)) or None)
    return lines


def _join_canonical_lines(lines: list[bytes | None]) -> bytes:
    """Join lines, dropping "all rights reserved" as part of the copyright notice unless it is the only content."""
    significant_lines = [
        line for line in lines if line and line != _ALL_RIGHTS_RESERVED
    ] or set(filter(None, lines))
    return b" ".join(significant_lines).replace(b"copyright owner", b"copyright holder")
