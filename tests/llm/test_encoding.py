"""Tests for both encoders against their reference libraries, and for encode/decode round trips."""

from base64 import b64decode
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from chalkline.llm import tokens
from chalkline.llm.bpe import (
    BUCKET_WIDTHS,
    SPLIT_PATTERN,
    BytePairCodec,
    decode_documents,
)
from chalkline.llm.queries import MULTILINGUAL_RANKS, TOKENIZER, byte_pair_round_trip
from chalkline.llm.tokens import (
    TOKEN_ID_DTYPE,
    JsonTokenizer,
    encode_documents,
    resolve_vocabulary_path,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    sort_rows,
    make_edge_case_documents,
    generate_text,
)

EDGE_CASE_FRAGMENTS = [
    *"aZ0'.,<|> \t\n\r\x0b\x1c\x00éÀ語²_",
    "'s",
    "'ll",
    "  ",
    "the",
    "\x85",
    "\xa0",
    " ",
    " ",
    " ",
    "　",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join),
    min_size=1,
    max_size=5,
)


@pytest.fixture(scope="module")
def tiktoken_ids():
    lines = map(
        bytes.split,
        Path(resolve_vocabulary_path(MULTILINGUAL_RANKS)).read_bytes().splitlines(),
    )
    ranks = {b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec.from_file(resolve_vocabulary_path(MULTILINGUAL_RANKS))


@pytest.fixture(scope="module")
def tokenizer():
    return JsonTokenizer(resolve_vocabulary_path(TOKENIZER))


def encode_to_ids(encoder, texts):
    encoded = encoder.encode(
        pa.array([(text or "").encode() for text in texts], pa.binary())
    )
    return [np.frombuffer(ids, TOKEN_ID_DTYPE).tolist() for ids in encoded.to_pylist()]


@settings(deadline=None, database=None, max_examples=500)
@given(texts=TEXTS)
def test_pretokenization_preserves_token_ids(
    codec, tokenizer, tiktoken_ids, library_ids, texts
):
    assert encode_to_ids(codec, texts) == list(map(tiktoken_ids, texts))
    assert encode_to_ids(tokenizer, texts) == list(map(library_ids, texts))


def test_matches_tiktoken_at_and_above_bucket_boundaries(codec, tiktoken_ids):
    letters = generate_text(1, 9000).replace(" ", "").encode("ascii", "ignore").decode()
    sizes = [width + offset for width in BUCKET_WIDTHS for offset in (0, 1)] + [20_000]
    texts = [
        source[:size]
        for size in sizes
        for source in (letters, "a" * size, "=" * size, " " * size)
    ]
    assert encode_to_ids(codec, texts) == list(map(tiktoken_ids, texts))


def test_equal_rank_pairs_merge_left_to_right():
    codec = BytePairCodec(
        {bytes([byte]): byte for byte in range(256)}
        | {b"aa": 256, b"ab": 257, b"aab": 258}
    )
    assert encode_to_ids(codec, ["aaa", "aaab", "aabab", ""]) == [
        [256, 97],
        [256, 257],
        [258, 257],
        [],
    ]


def test_full_word_cache_preserves_token_ids(encoder, library_ids, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 5)
    for text in [*EDGE_CASE_TEXTS, generate_text(1, 200), generate_text(1, 300)]:
        assert encode_to_ids(encoder, [text]) == [library_ids(text)]


def test_rejects_unknown_token_ids_and_unsupported_tokenizers(codec):
    with pytest.raises(IndexError):
        codec.decode(pa.array([np.array([10**6], TOKEN_ID_DTYPE).tobytes()]))
    with pytest.raises(ValueError, match="byte-level"):
        JsonTokenizer(resolve_vocabulary_path("word_bpe_49k.json"))


def test_round_trips_edge_case_and_long_documents(spark, codec, tiktoken_ids):
    documents = [*make_edge_case_documents(), (1, generate_text(1, 1000) * 400)]
    encoded = encode_documents(create_documents_df(spark, documents), codec)
    assert sort_rows(encoded) == sort_rows(
        (doc_id, np.array(tiktoken_ids(text), TOKEN_ID_DTYPE).tobytes())
        for doc_id, text in documents
    )
    assert sort_rows(decode_documents(encoded, codec)) == sort_rows(
        (doc_id, (text or "").encode()) for doc_id, text in documents
    )


def test_round_trips_sample_corpus(spark, sample_dir, sample, tiktoken_ids):
    expected = [
        (
            doc_id,
            len(ids),
            sha256(np.array(ids, TOKEN_ID_DTYPE)).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in sample
        for ids in [tiktoken_ids(text)]
    ]
    assert sort_rows(byte_pair_round_trip(spark, sample_dir)) == sort_rows(expected)
