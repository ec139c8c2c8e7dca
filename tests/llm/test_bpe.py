import os
import random
import struct
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stintwise.llm import bpe, jobs
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load()


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return bpe.Encoder(vocabulary)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def encode_with_library(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(st.text() | st.text("ae-=. \n0'st") | st.just("<|endoftext|>")).map(
        "".join
    )
)
def test_encode_matches_reference_on_arbitrary_text(encoder, library, text):
    assert encoder.encode([text]) == [
        pack_token_ids(encode_with_library(library, text))
    ]


def test_encodes_repeated_characters_concatenated_tokens_and_unicode(
    encoder, library, vocabulary
):
    rng = random.Random(4)
    token_bytes = list(vocabulary.spellings.values())
    texts = [
        *(character * length for character in "a=-. \n0!é" for length in range(1, 140)),
        *(
            b"".join(rng.choices(token_bytes, k=6))
            .replace(b" ", b"")
            .decode(errors="ignore")
            for _ in range(5000)
        ),
        *(
            f"{chr(codepoint)}'s 1{chr(codepoint)}"
            for codepoint in [*range(0x2100), *range(0xE000, 0x40000, 37)]
        ),
        "".join(rng.choices("ACGT", k=100_000)),
    ]
    assert encoder.encode(texts) == [
        pack_token_ids(encode_with_library(library, text)) for text in texts
    ]


def test_cache_eviction_does_not_change_encoding(vocabulary, encoder, monkeypatch):
    monkeypatch.setattr(bpe, "_REMEMBERED_WORDS", 10)
    texts = [f"{generate_text(seed, 50)}<|endoftext|>" for seed in range(5)]
    small_cache_encoder = bpe.Encoder(vocabulary)
    assert [small_cache_encoder.encode([text])[0] for text in texts] == encoder.encode(
        texts
    )


def test_round_trips_edge_case_rows(spark, vocabulary, library):
    texts = [*EDGE_CASE_TEXTS, "one", "a <|endoftext|> b", generate_text(1, 50_000)]
    df = make_documents_df(spark, ((None, text) for text in texts)).selectExpr(
        "*", "1 AS token_ids", "2 AS decoded"
    )
    actual = bpe.decode(bpe.encode(df, vocabulary), vocabulary).collect()
    assert [(row.token_ids, row.decoded) for row in actual] == [
        (encode_with_library(library, t), t or "") for t in texts
    ]
    assert bpe.decode(bpe.encode(df.limit(0), vocabulary), vocabulary).collect() == []


def test_decode_handles_invalid_token_sequences(spark, vocabulary, library):
    truncated_ids = encode_with_library(library, "東京🙂")[1:-1]
    df = spark.createDataFrame(
        [(truncated_ids,), (None,), ([64, None, 99_999, 65],)], "token_ids array<int>"
    )
    assert [row.decoded for row in bpe.decode(df, vocabulary).collect()] == [
        library.decode(truncated_ids),
        "",
        "ab",
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.load("word_bpe_49k.json")


def test_token_digests_match_reference_on_sample_corpus(spark, sample_dir, library):
    expected = set()
    for doc_id, text in (
        jobs.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    ):
        ids = encode_with_library(library, text)
        decoded = library.decode(ids, skip_special_tokens=False)
        expected.add(
            (
                doc_id,
                len(ids),
                sha256(pack_token_ids(ids)).hexdigest(),
                sha256(decoded.encode()).hexdigest(),
            )
        )
    assert set(map(tuple, jobs.token_digests(spark, sample_dir).collect())) == expected
