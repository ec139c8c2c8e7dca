"""What a word is, in SQL and in tasks, and 64-bit fingerprints of word sequences.

A word is a run of characters other than ASCII white space, which is also how `bytes.split()` cuts UTF-8.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, col, lit, regexp_extract_all
from xxhash import xxh3_64_intdigest

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# 2^64 divided by the golden ratio: an odd multiplier whose powers weigh the places of an n-gram.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def split_words(text: Column | str) -> Column:
    """The words of `text`, unchanged. A null text has none."""
    return coalesce(regexp_extract_all(text, lit(WORD_PATTERN), 0), array())


def to_utf8(column: str) -> Column:
    """The bytes of a text column. A null text is empty."""
    return coalesce(col(column).cast("binary"), lit(b""))


def word_hashes(sequence: Sequence[bytes]) -> np.ndarray:
    """One fingerprint per word."""
    return np.fromiter(map(xxh3_64_intdigest, sequence), np.uint64, len(sequence))


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """One fingerprint per run of `n` consecutive words, from their `word_hashes`."""
    if not 0 < n <= len(hashes):
        return hashes[:0]
    return np.correlate(
        hashes, np.full(n, _HASH_MULTIPLIER, np.uint64).cumprod(), "valid"
    )


def find_true_runs(marks: np.ndarray) -> list[list[int]]:
    """The start and the exclusive end of every maximal run of true `marks`."""
    return (
        np.flatnonzero(np.diff(marks, prepend=False, append=False))
        .reshape(-1, 2)
        .tolist()
    )
