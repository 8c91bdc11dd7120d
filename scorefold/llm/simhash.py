"""Near-duplicate detection using SimHash and the pigeonring filter (Qin and Xiao, 2018).

If two fingerprints within Hamming distance d are split into a ring of m segments, there is a starting segment from
which every chain of l consecutive segments differs in at most l * d / m bits. With m = 2d + 1, that threshold is below
one bit for the first two segments, so fingerprints are bucketed by each pair of adjacent segments. Within a bucket, the
longer chains prune candidates before the full distance is checked.

Oversized buckets are never compared pairwise. Their members share the bits of the bucket key, so they are recursively
bucketed using a ring over the remaining bits. This does not lose any matches.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from scorefold.llm.frames import limit_arrow_batch_bytes
from scorefold.llm.groups import merge_roots, with_component_ids
from scorefold.llm.words import iter_utf8_texts, iter_word_blocks
from scorefold.operators.relational import (
    join_skewed_lookup,
    create_small_df,
    union_all,
)
from scorefold.sources.folders import stage

_HASH_SEED = 42
_ALL_BITS_MASK = -1


def _iter_shingle_blocks(text: bytes, shingle_words: int) -> Iterator[list[bytes]]:
    """Yield blocks of shingles of ``shingle_words`` words. A shorter text gives one shingle, or none if it has no words."""
    words, has_full_shingle = [], False
    for block in iter_word_blocks(text):
        words += block
        if len(words) >= shingle_words:
            yield list(
                map(
                    b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
                )
            )
            words, has_full_shingle = words[len(words) - shingle_words + 1 :], True
    if words and not has_full_shingle:
        yield [b" ".join(words)]


def _simhash(text: bytes, shingle_words: int) -> int:
    bit_counts = np.zeros(64, np.int64)
    shingle_count = 0
    for block in _iter_shingle_blocks(text.lower(), shingle_words):
        hashes = np.fromiter(
            map(xxh64_intdigest, block, repeat(_HASH_SEED)), ">u8", len(block)
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        shingle_count += len(block)
    return int.from_bytes(
        np.packbits(2 * bit_counts > shingle_count).tobytes(), "big", signed=True
    )


def simhash_fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash of a text as a long, after lowercasing A-Z.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _simhash(text_bytes, shingle_words)
                for text_bytes in iter_utf8_texts(texts)
            ],
            pa.int64(),
        )

    return simhash(text.cast("string"))


def _build_chain_masks(ring_mask: int, max_distance: int) -> list[list[int]]:
    """Return, for each starting segment of a ring, the bitmasks of its chains from 2 segments up to the full ring."""
    bits = [
        bit
        for bit in (*(1 << position for position in range(63)), -(1 << 63))
        if ring_mask & bit
    ]
    num_segments = 2 * max_distance + 1
    segments = [
        sum(bits[len(bits) * i // num_segments : len(bits) * (i + 1) // num_segments])
        for i in range(num_segments)
    ]
    return [
        list(accumulate(segments[start:] + segments[:start]))[1:]
        for start in range(num_segments)
    ]


def _search_buckets(
    chains: Sequence[Sequence[int]],
    max_distance: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield spanning edges for the near-duplicates in each bucket. The last, longest chain is the full Hamming check."""
    masks = np.array(chains, np.int64).view(np.uint64).T
    thresholds = [
        length * max_distance // (2 * max_distance + 1)
        for length in range(2, len(masks) + 2)
    ]
    for batch in batches:
        members = batch["members"].flatten().to_numpy()
        bucket_sizes = batch["members"].value_lengths().to_numpy()
        chain_ids = np.repeat(batch["chain"].to_numpy(), bucket_sizes)
        bucket_ends = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
        roots = active_indices = np.arange(len(members))
        for offset in range(1, bucket_sizes.max(initial=0)):
            left = active_indices = active_indices[
                active_indices + offset < bucket_ends[active_indices]
            ]
            diff_bits = (members[left] ^ members[left + offset]).view(np.uint64)
            for mask, threshold in zip(masks, thresholds):
                is_candidate = (
                    np.bitwise_count(diff_bits & mask[chain_ids[left]]) <= threshold
                )
                left = left[is_candidate]
                diff_bits = diff_bits[is_candidate]
            if len(left):
                roots = merge_roots(roots, left, left + offset)
        has_edge = members != members[roots]
        yield pa.record_batch(
            [members[has_edge], members[roots[has_edge]]], ["node", "other"]
        )


def _replicate_to_buckets(
    df: DataFrame, ring_masks: Sequence[int], chains: Sequence[Sequence[int]]
) -> DataFrame:
    """Explode each fingerprint into one row per ``chain`` of its ring, with a ``key`` that masks out ``open_bits``."""
    chains_per_ring = len(chains) // len(ring_masks)
    first_chain = (
        F.array_position(F.lit(list(ring_masks)), F.col("ring")).cast("int") - 1
    ) * chains_per_ring
    open_bits = F.lit([masks[-1] & ~masks[0] for masks in chains]).cast("array<long>")
    return (
        df.withColumn(
            "chain",
            F.explode(F.sequence(first_chain, first_chain + (chains_per_ring - 1))),
        )
        .withColumn("open_bits", F.get(open_bits, F.col("chain")))
        .withColumn("key", F.col("node").bitwiseAND(F.bitwise_not("open_bits")))
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, bucket_rows: int = 512
) -> DataFrame:
    """Return edges between the distinct fingerprints in ``node``.

    The edges form the same connected components as the full set of pairs within ``max_distance``.
    """
    spark = fingerprints.sparkSession
    edge_dfs = [create_small_df(spark, [], "node long, other long")]
    pending_df = fingerprints.select(
        "node", F.lit(_ALL_BITS_MASK).cast("long").alias("ring")
    )
    ring_masks = [_ALL_BITS_MASK] if max_distance else []
    while ring_masks:
        chains = [
            masks
            for ring_mask in ring_masks
            for masks in _build_chain_masks(ring_mask, max_distance)
        ]
        keyed_df = _replicate_to_buckets(pending_df, ring_masks, chains)
        colliding_keys_df = (
            keyed_df.groupBy("chain", "key").count().filter(F.col("count") > 1)
        )
        # A bucket with fewer open bits than segments cannot be split, but it cannot have many members either.
        is_oversized = (F.col("count") > bucket_rows) & (
            F.bit_count("open_bits") > 2 * max_distance
        )
        candidates_df = join_skewed_lookup(
            keyed_df, colliding_keys_df, ["chain", "key"], "inner"
        )
        candidates_df = stage(
            candidates_df.select(
                "node", "chain", "key", "open_bits", is_oversized.alias("crowded")
            )
        )

        buckets = candidates_df.filter(~F.col("crowded")).groupBy("chain", "key")
        buckets = buckets.agg(F.sort_array(F.collect_list("node")).alias("members"))
        edge_dfs.append(
            buckets.mapInArrow(
                partial(_search_buckets, chains, max_distance), "node long, other long"
            )
        )
        pending_df = (
            candidates_df.filter("crowded")
            .select("node", F.col("open_bits").alias("ring"))
            .distinct()
        )
        ring_masks = [
            ring_mask for (ring_mask,) in pending_df.select("ring").distinct().collect()
        ]
    return union_all(edge_dfs)


def deduplicate_by_simhash(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_rows: int = 512,
) -> DataFrame:
    """Return each ``doc_id`` with the hex ``fingerprint`` of its full ``text``, a ``component_id`` and a ``kept`` flag.

    Fingerprints match if their Hamming distance is at most ``max_distance``. Each connected component is identified by
    its minimum document id, and that document is kept. Fingerprints are deduplicated before the search, so exact copies
    add no search cost.

    Texts that are null or have no words get fingerprint zero, which is matched like any other. Each row's result is
    based on its own text, even with duplicate rows or ids. A null id is never used as a component id and is not kept.
    Other columns are ignored, and empty input gives empty output.

    Args:
        bucket_rows: Buckets with more fingerprints than this are split further. Affects performance only.
    """
    if shingle_words < 1 or not 0 <= max_distance <= 7:
        raise ValueError(
            "shingle_words must be at least 1, and max_distance from 0 to 7"
        )
    limit_arrow_batch_bytes(docs.sparkSession)
    fingerprints_df = stage(
        docs.select(
            "doc_id", simhash_fingerprint(F.col("text"), shingle_words).alias("node")
        )
    )
    nodes_df = stage(
        fingerprints_df.groupBy("node").agg(F.min("doc_id").alias("least_id"))
    )
    return join_skewed_lookup(
        fingerprints_df,
        with_component_ids(
            nodes_df, find_near_duplicate_edges(nodes_df, max_distance, bucket_rows)
        ),
        ["node"],
    ).select(
        "doc_id",
        F.lower(F.lpad(F.hex("node"), 16, "0")).alias("fingerprint"),
        "component_id",
        F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias(
            "kept"
        ),
    )
