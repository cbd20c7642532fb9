"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import random
import string

import duckdb
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings, strategies

from skyhail.llm import bpe
from skyhail.llm.vocabulary import Vocabulary
from tests.building import make_df
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    with_conflicting_columns,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    "it's I'LL  12345 <|endoftext|> \n\n x \x1c y",
    random_text(1, 150_000),
]
ROWS = [*enumerate(TEXTS), (None, "nameless"), (3, TEXTS[3])]


def make_codec(vocabulary: Vocabulary) -> bpe.BpeCodec:
    connection = duckdb.connect(config={"threads": 1})
    return bpe.BpeCodec(
        connection,
        vocabulary.ranks,
        vocabulary.pattern,
        bpe.build_merge_table(vocabulary),
    )


def pack_token_ids(token_ids: list[int]) -> bytes:
    return b"".join(token_id.to_bytes(4, "little") for token_id in token_ids)


@pytest.fixture(scope="module")
def codec(vocabulary):
    return make_codec(vocabulary)


def test_document_encoding_matches_tiktoken_and_round_trips(
    spark, vocabulary, library_tokenizer
):
    texts = [(doc_id, text or "") for doc_id, text in ROWS]
    expected = [
        (doc_id, library_tokenizer.encode_ordinary(text), text.encode())
        for doc_id, text in texts
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, ROWS))
    round_trip_df = bpe.encode_and_decode(docs_df, vocabulary)
    assert_same_rows(
        round_trip_df,
        [(doc_id, ids, pack_token_ids(ids), text) for doc_id, ids, text in expected],
    )
    decoded_df = bpe.decode_documents(
        bpe.encode_documents(docs_df, vocabulary), vocabulary
    )
    assert_same_rows(decoded_df, [(doc_id, text) for doc_id, _, text in expected])


@settings(max_examples=40, deadline=None, database=None, derandomize=True)
@given(strategies.lists(strategies.text(), min_size=1, max_size=20))
def test_arbitrary_text_encoding_matches_tiktoken(codec, library_tokenizer, texts):
    expected = [
        pack_token_ids(library_tokenizer.encode_ordinary(text)) for text in texts
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == expected


@pytest.mark.parametrize(
    "word",
    [
        " " + "a" * 30_001,
        "-" * 5000,
        " " * 3000,
        "漢字" * 2000,
        "abc" * 3000,
        "".join(random.Random(1).choices(string.ascii_lowercase, k=40_000)),
        "".join(random.Random(2).choices(string.digits, k=5000)),
    ],
    ids=lambda word: word[:6],
)
def test_long_word_encoding_matches_tiktoken(codec, library_tokenizer, word):
    [encoded] = codec.encode(pa.array([word])).to_pylist()
    assert encoded == pack_token_ids(library_tokenizer.encode_ordinary(word))


def test_handles_shuffled_ranks_and_tokens_longer_than_window():
    rng = random.Random(3)
    merged_tokens = {
        "".join(rng.choices("ab", k=rng.randint(2, 5))).encode() for _ in range(40)
    }
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(
        sorted(merged_tokens), len(merged_tokens)
    )
    tokens += [b"c" * 2**power for power in range(1, 10)]
    vocabulary = Vocabulary(
        {token: rank for rank, token in enumerate(tokens)}, r"\S+|\s+"
    )
    reference_tokenizer = tiktoken.Encoding(
        "odd",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    texts = ["".join(rng.choices("ab", k=size)) for size in (3, 4, 5, 30, 900)] + [
        "c" * 1300
    ]
    expected = [
        pack_token_ids(reference_tokenizer.encode_ordinary(text)) for text in texts
    ]
    assert make_codec(vocabulary).encode(pa.array(texts)).to_pylist() == expected


def test_decode_skips_unknown_and_null_ids(spark, vocabulary):
    token_id = vocabulary.ranks[b"a"]
    rows = [(1, None), (2, []), (3, [token_id, None, 10**6, -1, token_id])]
    decoded_df = bpe.decode_documents(
        make_df(spark, "doc_id long, ids array<int>", rows), vocabulary
    )
    assert_same_rows(decoded_df, [(1, b""), (2, b""), (3, b"aa")])


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert not collect_rows(
        bpe.encode_and_decode(make_documents_df(spark, []), vocabulary)
    )


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})
