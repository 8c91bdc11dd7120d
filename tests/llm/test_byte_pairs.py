"""Tests for byte-level BPE: parity with tiktoken and lossless round trips."""

import hashlib

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from scorefold.llm import jobs
from scorefold.llm.byte_pairs import (
    SPLIT_PATTERN,
    BytePairCodec,
    decode_ids,
    encode_texts,
    read_ranks,
)
from scorefold.llm.perfect_hash import PerfectHash
from scorefold.llm.word_cache import WordCache
from scorefold.operators.relational import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_sentence,
    collect_records,
    with_conflicting_columns,
)
from tests.support.rows import assert_same_rows


@pytest.fixture(scope="module")
def ranks(tokenizer_dir):
    return read_ranks(tokenizer_dir / "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def codec(ranks):
    return BytePairCodec(ranks)


@pytest.fixture(scope="module")
def cache():
    return WordCache(slot_bits=12)


@pytest.fixture(scope="module")
def expected_ids(ranks):
    reference_encoding = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(
        reference_encoding.encode_ordinary(text or ""), "<u4"
    ).tobytes()


@settings(deadline=None)
@given(st.sets(st.binary(max_size=6), min_size=1))
def test_hash_is_minimal_and_perfect(keys):
    assert sorted(map(PerfectHash(keys).slot, keys)) == list(range(len(keys)))


@settings(deadline=None, max_examples=300)
@given(
    text=st.text(st.characters(exclude_categories=["Cs", "Cn"]))
    | st.text("aes'  \n.1é\u00a0")
)
def test_encoding_matches_tiktoken_and_round_trips(codec, cache, expected_ids, text):
    (ids,) = codec.encode([text.encode()], cache).to_pylist()
    assert (ids, codec.decode(ids)) == (expected_ids(text), text.encode())


def test_rank_ties_merge_leftmost_and_in_vocabulary_pre_tokens_skip_merging():
    codec = BytePairCodec(
        {bytes([byte]): byte for byte in range(256)} | {b"aa": 256, b"xyz": 257}
    )
    (ids,) = codec.encode([b"aaa\nxyz"], WordCache(slot_bits=4)).to_pylist()
    assert np.frombuffer(ids, "<u4").tolist() == [256, ord("a"), ord("\n"), 257]


def test_undersized_cache_does_not_affect_encoding(codec, expected_ids):
    cache = WordCache(slot_bits=4)
    for texts in (
        [generate_sentence(1), "", generate_sentence(2)],
        [],
        [f"{'z' * 23} {'z' * 22} {'z' * 23} {'§' * 11}"] * 2,
        ["", generate_sentence(1), ""],
    ):
        assert codec.encode(
            [text.encode() for text in texts], cache
        ).to_pylist() == list(map(expected_ids, texts))


def test_round_trips_edge_case_long_and_duplicate_rows(spark, codec, expected_ids):
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark, [*EDGE_CASE_TEXTS, generate_sentence(0, 100_000), "ab" * 10_000]
        ),
        "ids",
        "encoded",
    )
    rows = collect_records(
        decode_ids(encode_texts(docs_df.union(docs_df), codec), codec)
    )
    assert len(rows) == 2 * (len(EDGE_CASE_TEXTS) + 2)
    for row in rows:
        assert (row["ids"], row["decoded"]) == (
            expected_ids(row["text"]),
            (row["text"] or "").encode(),
        )
        assert row["encoded"] == row["input 0 doc_id"] == row["odd.name"] == "extra"
    assert not collect_records(encode_texts(docs_df.limit(0), codec))


def test_invalid_ids_decode_to_null(spark, codec):
    ids_df = create_small_df(
        spark, [(None,), (b"\x01",), (b"\xff" * 4,), (b"",)], "ids binary"
    )
    assert [row["decoded"] for row in collect_records(decode_ids(ids_df, codec))] == [
        None,
        None,
        None,
        b"",
    ]


def test_encode_documents_returns_token_counts_and_checksums(
    spark, corpus_dir, corpus_texts, expected_ids
):
    expected = [
        (
            doc_id,
            len(ids) // 4,
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for (doc_id, text), ids in zip(
            corpus_texts.items(), map(expected_ids, corpus_texts.values())
        )
    ]
    assert_same_rows(jobs.encode_documents(spark, corpus_dir), expected)
