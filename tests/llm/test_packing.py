"""Tests for tokenization against the tokenizers library, and for sequence packing invariants."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from scorefold.llm import jobs
from scorefold.llm.packing import (
    CONTEXT_TIERS,
    assemble_sequences,
    split_into_chunks,
    pack_chunks,
)
from scorefold.llm.tokenizing import tokenize
from scorefold.operators.relational import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_sentence,
    collect_records,
    with_conflicting_columns,
)
from tests.support.rows import assert_same_rows


def reference_token_ids(path, texts):
    encodings = Tokenizer.from_file(str(path)).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [np.array([*encoding.ids, 2], "<u4").tobytes() for encoding in encodings]


def group_chunks(chunks, group_key, sort_key):
    groups = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk[sort_key]):
        groups[chunk[group_key]].append(chunk)
    return groups


def contiguous_length(chunks, position_key):
    *starts, total = accumulate((chunk["length"] for chunk in chunks), initial=0)
    assert [chunk[position_key] for chunk in chunks] == starts
    return total


def padding_ratio(chunks):
    sequences = group_chunks(chunks, "sequence_id", "offset").values()
    sizes = [
        (contiguous_length(sequence, "offset"), sequence[0]["window"])
        for sequence in sequences
    ]
    assert all(
        tokens == window or tokens < window == CONTEXT_TIERS[-1]
        for tokens, window in sizes
    )
    return 1 - sum(tokens for tokens, _ in sizes) / sum(window for _, window in sizes)


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_token_ids_match_tokenizers_library(spark, tokenizer_dir, name, by_word):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_sentence(1, 60_000),
        *(
            "".join(rng.choices("".join(EDGE_CASE_TEXTS[2:11]), k=40))
            for _ in range(300)
        ),
    ]
    result_df = tokenize(
        make_documents_df(spark, texts), tokenizer_dir / name, end_id=2, by_word=by_word
    )
    assert_same_rows(
        result_df.drop("text"),
        enumerate(reference_token_ids(tokenizer_dir / name, texts)),
    )


def test_job_packs_each_token_once_with_low_padding(
    spark, corpus_dir, corpus_texts, tokenizer_dir
):
    chunks = collect_records(jobs.pack_documents(spark, corpus_dir))
    chunks_by_doc = group_chunks(chunks, "doc_id", "start")
    for doc_id, ids in zip(
        corpus_texts,
        reference_token_ids(tokenizer_dir / "word_bpe_49k.json", corpus_texts.values()),
    ):
        assert contiguous_length(chunks_by_doc[doc_id], "start") == len(ids) // 4
        for chunk in chunks_by_doc[doc_id]:
            chunk_bytes = ids[4 * chunk["start"] :][: 4 * chunk["length"]]
            assert (chunk["ids_crc32"], chunk["doc_tokens"]) == (
                zlib.crc32(chunk_bytes),
                len(ids) // 4,
            )
    assert padding_ratio(chunks) < 0.01


def test_uses_all_context_tiers_and_balances_steps_across_pools(spark, many_partitions):
    rng = random.Random(1)
    rows = [
        (doc_id, 0, min(int(rng.lognormvariate(4.5, 1.5)) + 1, 4_096))
        for doc_id in range(6_000)
    ]
    chunks_df = create_small_df(spark, rows, "doc_id long, start long, length long")
    chunks = collect_records(
        pack_chunks(chunks_df, pool_pieces=2_500, step_tokens=8_192)
    )
    assert padding_ratio(chunks) < 0.01
    assert {chunk["window"] for chunk in chunks} == set(CONTEXT_TIERS)
    assert any(
        chunk["length"] <= CONTEXT_TIERS[0] and chunk["window"] == CONTEXT_TIERS[-1]
        for chunk in chunks
    )

    total_cost = idle_cost = 0
    for step in group_chunks(chunks, "step_id", "offset").values():
        (window,) = {chunk["window"] for chunk in step}
        sequences = group_chunks(step, "sequence_id", "offset").values()
        costs = [
            sum(chunk["length"] ** 2 for chunk in sequence) for sequence in sequences
        ]
        assert len(costs) * window <= 8_192
        total_cost = total_cost + sum(costs)
        idle_cost = idle_cost + max(costs) * len(costs) - sum(costs)
    assert idle_cost < 0.03 * total_cost
    repacked_df = pack_chunks(
        chunks_df.repartition(5), pool_pieces=2_500, step_tokens=8_192
    )
    assert_same_rows(repacked_df, [tuple(chunk.values()) for chunk in chunks])


def test_assembled_sequences_preserve_token_ids_of_edge_case_and_duplicate_rows(spark):
    sizes = {1: 0, 2: 1, 3: 4_096, 4: 4_097, 5: 30_000, 6: 128, 7: 128, None: 700}
    ids = {
        doc_id: np.arange(10, 10 + size, dtype="<u4").tobytes()
        for doc_id, size in sizes.items()
    }
    docs_df = create_small_df(
        spark, [*ids.items(), (4, ids[4]), (8, None)], "doc_id long, ids binary"
    )
    packed_df = pack_chunks(
        with_conflicting_columns(
            split_into_chunks(with_conflicting_columns(docs_df, "start")),
            "offset",
            "piece",
            "pool",
        )
    )
    chunks = collect_records(packed_df)
    sequences = collect_by_id(assemble_sequences(packed_df, pad_id=3), "sequence_id")
    assert sum(chunk["length"] for chunk in chunks) == sum(sizes.values()) + sizes[4]
    for chunk in chunks:
        sequence, size = sequences[chunk["sequence_id"]], 4 * chunk["length"]
        assert (
            sequence["ids"][4 * chunk["offset"] :][:size]
            == ids[chunk["doc_id"]][4 * chunk["start"] :][:size]
        )
        assert chunk["offset"] in sequence["offsets"] and chunk["pool"] == "extra"
    for sequence in sequences.values():
        padding = np.frombuffer(sequence["ids"], "<u4")[sequence["n_tokens"] :]
        assert padding.tolist() == [3] * (sequence["window"] - sequence["n_tokens"])


def test_empty_input(spark):
    assert not collect_records(
        pack_chunks(jobs.build_token_chunks(make_documents_df(spark, [])))
    )


@pytest.mark.parametrize("hot_id", [7, None])
def test_skewed_doc_id_is_distributed_across_pools(spark, hot_id):
    rows = [(hot_id if i % 3 == 0 else i, 0, 1 + i % 900) for i in range(6_000)]
    chunks = collect_records(
        pack_chunks(
            create_small_df(spark, rows, "doc_id long, start long, length long"),
            pool_pieces=200,
        )
    )
    assert Counter(
        (row["doc_id"], row["start"], row["length"]) for row in chunks
    ) == Counter(rows)
    assert max(Counter(row["sequence_id"] >> 32 for row in chunks).values()) < 400
