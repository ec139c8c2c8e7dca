"""Byte-level BPE encoding and decoding that reuses computation across words with a common prefix.

Dropping the last token of a BPE encoding leaves the encoding of the preceding bytes. The last token
of each prefix therefore determines the full encoding, and can be derived from those of shorter prefixes.
Each task inserts its uncached words into a trie and computes these last tokens while traversing it.
"""

import json
import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Regex, pre_tokenizers

from stintwise.llm.arrow import elementwise, with_computed_fields
from stintwise.llm.words import to_utf8

# Pattern that byte-level tokenizers use to split text into words.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Bytes that vocabulary files store as their Latin-1 character. The rest map to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_REMEMBERED_WORDS = 400_000
# Common prefixes rarely exceed this many bytes, so the remainder is a single trie edge. Longer words are not cached.
_MAX_TRIE_DEPTH = 32


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE model.

    Tokens are indexed by rank: the 256 bytes, then the merges in order. `parts` holds the pair of ranks
    for each merge, `ids` maps ranks to token ids, and `spellings` maps token ids to bytes.
    """

    parts: list[tuple[int, int]]
    ids: list[int]
    added: dict[str, int]
    spellings: dict[int, bytes]

    @classmethod
    def load(
        cls, name: str = "byte_bpe_50k.json", folder: str | None = None
    ) -> "Vocabulary":
        """Load a `tokenizers` JSON file on the driver. `folder` defaults to `$TOKENIZER_DIR`.

        Truncation and padding are ignored. Raises `ValueError` for anything but plain byte-level BPE.
        """
        config = json.loads(
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
                encoding="utf-8"
            )
        )
        if not _is_plain_byte_level(config):
            raise ValueError(f"{name} is not a plain byte-level BPE tokenizer")
        model = config["model"]
        extra_code_points = iter(range(0x100, 0x200))
        symbols = [
            chr(byte if byte in _PRINTABLE_BYTES else next(extra_code_points))
            for byte in range(256)
        ]
        ranks = {symbol: byte for byte, symbol in enumerate(symbols)}
        merge_pairs = []
        for left, right in (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ):
            if left not in ranks or right not in ranks or left + right in ranks:
                raise ValueError(
                    f"the merges of {name} do not build each token once, from earlier ones"
                )
            merge_pairs.append((ranks[left], ranks[right]))
            ranks[left + right] = len(ranks)
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_bytes = {
            model["vocab"][token]: bytes(map(ranks.get, token)) for token in ranks
        }
        id_to_bytes |= {
            token_id: content.encode() for content, token_id in added_tokens.items()
        }
        return cls(
            merge_pairs,
            [model["vocab"][token] for token in ranks],
            added_tokens,
            id_to_bytes,
        )

    def decode(self, ids: Iterable[int | None]) -> str:
        return b"".join(filter(None, map(self.spellings.get, ids))).decode(
            errors="replace"
        )


def encode(
    df: DataFrame, vocabulary: Vocabulary, text: str = "text", packed: bool = False
) -> DataFrame:
    """Tokenize each text in full into a `token_ids` column, replacing any existing one. Does not shuffle.

    Ids are returned as an array or, if `packed`, as little-endian uint32 values in a binary column.
    Special tokens are not inserted, but those present in the text map to their ids. Null or empty text
    produces no tokens, and invalid UTF-8 is replaced with U+FFFD. Duplicate rows are preserved, and empty
    input produces empty output. Merges of equal rank are applied left to right.
    """
    vocab_broadcast = df.sparkSession.sparkContext.broadcast(vars(vocabulary))

    def encode_chunks(chunks: Iterator[list[bytes]]) -> Iterator[list[tuple]]:
        encoder = Encoder(Vocabulary(**vocab_broadcast.value))
        for texts in chunks:
            encoded = encoder.encode(
                [content.decode(errors="replace") for content in texts]
            )
            yield [(ids if packed else np.frombuffer(ids, "<i4"),) for ids in encoded]

    schema = pa.schema({"token_ids": pa.binary() if packed else pa.list_(pa.int32())})
    return with_computed_fields(df, to_utf8(text), schema, encode_chunks)


def decode(
    df: DataFrame, vocabulary: Vocabulary, token_ids: str = "token_ids"
) -> DataFrame:
    """Decode packed or array token ids into a `decoded` text column, replacing any existing one.

    Special tokens are included in the output, null and unknown ids are skipped, and incomplete UTF-8
    sequences become U+FFFD. Null or empty input decodes to an empty string.
    """
    vocab_broadcast = df.sparkSession.sparkContext.broadcast(vars(vocabulary))

    def decode_ids(ids: bytes | list[int] | None) -> tuple[str]:
        unpacked_ids = (
            np.frombuffer(ids, "<u4", len(ids) // 4).tolist()
            if isinstance(ids, bytes)
            else ids or []
        )
        return (Vocabulary(**vocab_broadcast.value).decode(unpacked_ids),)

    return with_computed_fields(
        df, col(token_ids), pa.schema({"decoded": pa.string()}), elementwise(decode_ids)
    )


class Encoder:
    """Per-task BPE encoder with a bounded word cache that persists across calls."""

    def __init__(self, vocabulary: Vocabulary):
        self._packed = [token_id.to_bytes(4, "little") for token_id in vocabulary.ids]
        self._lengths = [1] * 256
        self._right_part = [None] * 256 + [right for _, right in vocabulary.parts]
        self._merges_ending_in = [{} for _ in vocabulary.ids]
        for token, (left, right) in enumerate(vocabulary.parts, 256):
            self._lengths.append(self._lengths[left] + self._lengths[right])
            self._merges_ending_in[right][left] = token
        self._added = {
            content: token_id.to_bytes(4, "little")
            for content, token_id in vocabulary.added.items()
        }
        self._known = dict(self._added)
        self._splitter = _PreTokenizer(vocabulary.added)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Return the packed token ids for each text."""
        if len(self._known) > _REMEMBERED_WORDS:
            self._known = dict(self._added)
        pretokenized = [self._splitter.split(text) for text in texts]
        uncached_words = set(chain.from_iterable(pretokenized)).difference(self._known)
        self._known.update(self._walk(_build_trie(uncached_words)))
        encoded = [
            b"".join(map(self._known.__getitem__, words)) for words in pretokenized
        ]
        for word in uncached_words:
            if len(word) > _MAX_TRIE_DEPTH:
                del self._known[word]
        return encoded

    def _walk(self, trie: dict) -> Iterator[tuple[str, bytes]]:
        """Yield each word in `trie` with its packed ids. `last_tokens[n]` is the last token of the n-byte prefix."""
        last_tokens, stack = [None], [(0, b"", trie)]
        while stack:
            depth, edge, node = stack.pop()
            del last_tokens[depth + 1 :]
            for byte in edge:
                last_tokens.append(self._last_token(last_tokens, byte))
            depth = len(last_tokens) - 1
            for label, child in node.items():
                if label:
                    stack.append((depth, label, child))
                else:
                    yield child, self._read_back(last_tokens)

    def _last_token(self, last_tokens: list, byte: int) -> int:
        """Return the last token after appending `byte` to the current prefix.

        Until they merge with the new token, the preceding bytes merge independently, so its left
        neighbour moves up the right spine of their last token's merge tree. The new token merges with
        the lowest-ranked candidate on that spine whose merge precedes the candidate's own leftward merge.
        """
        token, start = byte, len(last_tokens) - 1
        while start:
            merges = self._merges_ending_in[token]
            left_token = None
            candidate = last_tokens[start]
            parent_rank = len(self._lengths)
            while candidate is not None:
                if merges.get(candidate, parent_rank) < parent_rank:
                    left_token = candidate
                candidate, parent_rank = self._right_part[candidate], candidate
            if left_token is None:
                break
            token = merges[left_token]
            start = start - self._lengths[left_token]
        return token

    def _read_back(self, last_tokens: list) -> bytes:
        ids, end = [], len(last_tokens) - 1
        while end:
            ids.append(self._packed[last_tokens[end]])
            end -= self._lengths[last_tokens[end]]
        return b"".join(reversed(ids))


def _build_trie(words: Iterable[str]) -> dict:
    """Build a byte trie of nested dicts. Each word is stored under the empty key of its terminal node."""
    root: dict = {}
    for word in words:
        node, word_bytes = root, word.encode()
        for start in range(min(len(word_bytes), _MAX_TRIE_DEPTH)):
            node = node.setdefault(word_bytes[start : start + 1], {})
        if suffix := word_bytes[_MAX_TRIE_DEPTH:]:
            node = node.setdefault(suffix, {})
        node[b""] = word
    return root


class _PreTokenizer:
    """Splits text into added tokens and words, exactly as the `tokenizers` library does.

    The `regex` module is much faster but may use a different Unicode version. Text containing a
    character that the two classify differently falls back to the library's regex engine.
    """

    def __init__(self, added_tokens: Iterable[str]):
        added_pattern = "|".join(
            map(re.escape, sorted(added_tokens, key=len, reverse=True))
        )
        self._added = re.compile(f"({added_pattern or '(?!)'})")
        self._fast = regex.compile(_PRETOKENIZE_PATTERN).findall
        self._engine = pre_tokenizers.Split(Regex(_PRETOKENIZE_PATTERN), "isolated")
        self._seen, self._disputed = set(), set()

    def split(self, text: str) -> list[str]:
        split_fn = (
            self._fast if text.isascii() or self._agree_on(set(text)) else self._exact
        )
        words = []
        for index, part in enumerate(self._added.split(text)):
            words += [part] if index % 2 else split_fn(part)
        return words

    def _exact(self, text: str) -> list[str]:
        return [word for word, _ in self._engine.pre_tokenize_str(text)]

    def _agree_on(self, characters: set[str]) -> bool:
        for character in characters - self._seen:
            self._seen.add(character)
            if self._fast(probe := character.join("a1!a")) != self._exact(probe):
                self._disputed.add(character)
        return self._disputed.isdisjoint(characters)


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = [config["normalizer"], pre_tokenizer.get("add_prefix_space")]
    unsupported += map(
        model.get,
        ["dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"],
    )
    unsupported += (
        token[flag]
        for token in config["added_tokens"]
        for flag in ["single_word", "lstrip", "rstrip"]
    )
    tokenizer_type = (
        model.get("type"),
        pre_tokenizer.get("type"),
        pre_tokenizer.get("use_regex", True),
    )
    return tokenizer_type == ("BPE", "ByteLevel", True) and not any(unsupported)
