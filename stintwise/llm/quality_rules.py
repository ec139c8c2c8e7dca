"""Heuristic quality rules based on word, symbol and repetition counts and compression ratio bands.

Repetitive text compresses far better than prose, and encoded data far worse. Longer prose also compresses
better, so the thresholds depend on length. They apply to both the full text and its fixed-size chunks,
since a low-quality section of a long text barely affects the overall ratio.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from zstandard import ZstdCompressor

from stintwise.llm.arrow import with_computed_fields
from stintwise.llm.words import to_utf8

_SYMBOLS = b"#*$%&|<>"
_SPACES_AND_CONTINUATION_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_RULE_SCHEMA = pa.schema(
    dict.fromkeys(
        ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"],
        pa.int64(),
    )
    | {
        "base_failed": pa.bool_(),
        "kept": pa.bool_(),
        "reason": pa.string(),
        "compression_ratio": pa.float64(),
    }
    | dict.fromkeys(
        ["n_chunks", "n_repetitive_chunks", "n_incompressible_chunks"], pa.int64()
    )
)
RULE_COLUMNS = _RULE_SCHEMA.names


class CompressionBand(NamedTuple):
    """Accepted range of compressed-to-uncompressed size ratios for texts of at least `from_bytes` UTF-8 bytes."""

    from_bytes: int
    lowest: float
    highest: float


# For Zstandard level 3. Prose ranges from about 0.7 at 256 bytes to 0.35 at 64 KiB; Base64 stays above 0.75.
PROSE_BANDS = (
    CompressionBand(0, 0.40, 1.30),
    CompressionBand(256, 0.30, 1.00),
    CompressionBand(512, 0.25, 0.92),
    CompressionBand(1024, 0.20, 0.82),
    CompressionBand(2048, 0.17, 0.74),
    CompressionBand(8192, 0.14, 0.68),
    CompressionBand(65536, 0.10, 0.64),
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. A text fails if more than `max_bad_chunk_share` of its chunks fall outside their band."""

    min_words: int = 50
    max_repeat_percent: int = 50
    bands: Sequence[CompressionBand] = PROSE_BANDS
    level: int = 3
    chunk_bytes: int = 2048
    max_bad_chunk_share: float = 0.3

    def __post_init__(self):
        if min(band.from_bytes for band in self.bands) > 0 or self.chunk_bytes < 1:
            raise ValueError(
                "the bands must start at 0 bytes, and chunks must have a length"
            )

    def band(self, size: int) -> CompressionBand:
        return max(band for band in self.bands if band.from_bytes <= size)


def apply_quality_rules(
    documents_df: DataFrame,
    rules: QualityRules = QualityRules(),
    text_col: str = "text",
) -> DataFrame:
    """Evaluate the quality rules and add or replace the `RULE_COLUMNS`, without a shuffle.

    - `word_chars` counts the code points in words, and `n_symbols` counts the characters `#*$%&|<>`.
    - `n_dup_lines` counts non-blank lines that duplicate an earlier line.
    - `n_repeat_words` counts the words covered by trigrams that occur more than once in the text.
    - `base_failed` flags too few words or too many repeated words. `kept` also requires the compression
      checks to pass, and `reason` names the first rule that failed.

    Rows are evaluated independently, so duplicates are preserved. A null text is treated as empty: it has
    too few words and a null ratio. Ratio bounds are inclusive. A text shorter than one chunk has no chunks;
    in longer texts, the last chunk may overlap the previous one so that all have the same length. Texts
    are never truncated, and empty input returns no rows.
    """

    def evaluate_batches(batches: Iterator[list[bytes]]) -> Iterator[list[tuple]]:
        compressor = ZstdCompressor(rules.level)
        for texts in batches:
            yield [_evaluate_rules(text, rules, compressor) for text in texts]

    return with_computed_fields(
        documents_df, to_utf8(text_col), _RULE_SCHEMA, evaluate_batches
    )


def _evaluate_rules(
    text: bytes, rules: QualityRules, compressor: ZstdCompressor
) -> tuple:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    num_repeated_words = _count_repeated_words(words)
    counts = (
        len(words),
        len(text.translate(None, _SPACES_AND_CONTINUATION_BYTES)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        num_repeated_words,
    )

    ratio = len(compressor.compress(text)) / len(text) if text else None
    chunk_ratios = [
        len(compressor.compress(chunk)) / len(chunk)
        for chunk in _iter_chunks(text, rules.chunk_bytes)
    ]
    band = rules.band(len(text))
    chunk_band = rules.band(rules.chunk_bytes)
    num_repetitive = sum(
        chunk_ratio < chunk_band.lowest for chunk_ratio in chunk_ratios
    )
    num_incompressible = sum(
        chunk_ratio > chunk_band.highest for chunk_ratio in chunk_ratios
    )

    base_failures = {
        "too_few_words": len(words) < rules.min_words,
        "repeated_words": 100 * num_repeated_words
        > rules.max_repeat_percent * len(words),
    }
    failures = base_failures | {
        "repetitive": ratio is not None and ratio < band.lowest,
        "incompressible": ratio is not None and ratio > band.highest,
        "bad_chunks": num_repetitive + num_incompressible
        > rules.max_bad_chunk_share * len(chunk_ratios),
    }
    reason = next((name for name, failed in failures.items() if failed), None)
    status_fields = any(base_failures.values()), reason is None, reason
    return (
        *counts,
        *status_fields,
        ratio,
        len(chunk_ratios),
        num_repetitive,
        num_incompressible,
    )


def _count_repeated_words(words: list[bytes]) -> int:
    trigrams = list(map(b" ".join, zip(words, words[1:], words[2:])))
    trigram_counts = Counter(trigrams)
    if len(trigram_counts) == len(trigrams):
        return 0
    starts = [
        start for start, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1
    ]
    return 3 + sum(
        min(3, next_start - start) for start, next_start in zip(starts, starts[1:])
    )


def _iter_chunks(text: bytes, size: int) -> Iterator[bytes]:
    if len(text) >= size:
        for end in range(size, len(text) + size, size):
            yield text[min(end, len(text)) - size : end]
