"""Hierarchical multi-length packing of token sequences (based on Yao et al., "Hierarchical Balance Packing", 2025).

Documents are split into chunks only if they exceed the longest context length. Each chunk is assigned to the shortest
tier that fits it. Tiers are packed longest first, and the remaining space in their windows is filled with chunks from
shorter tiers. Sequences of the same tier and similar attention cost are then batched into training steps to balance the
load across devices.

Chunks are hash-partitioned into pools of bounded size, which are packed independently using only the chunk lengths, not
their tokens.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorefold.llm.frames import stash_input_columns, restore_input_columns
from scorefold.operators.relational import broadcast_if_small
from scorefold.sources.folders import stage

CONTEXT_TIERS = (256, 1024, 4096)

_PLACEMENT_COLUMNS = ("sequence_id", "offset", "window", "step_id")


class _UnplacedChunks:
    """The chunks in a pool that have not been packed yet, indexed by length."""

    def __init__(self, lengths: Sequence[int], context_length: int) -> None:
        self._pieces = defaultdict(list)
        for chunk_index in reversed(range(len(lengths))):
            self._pieces[lengths[chunk_index]].append(chunk_index)
        self._in_stock = np.bincount(lengths, minlength=context_length + 1) > 0

    def longest(self, limit: int) -> int:
        """Return the longest available chunk length up to ``limit``, or 0 if there is none."""
        length = limit - int(self._in_stock[limit::-1].argmax())
        return length if self._in_stock[length] else 0

    def _longer_of_pair(self, capacity: int) -> int:
        """Return the longer length of two chunks that sum exactly to ``capacity``, or 0 if there is no such pair."""
        has_complement = self._in_stock[capacity::-1] & self._in_stock[: capacity + 1]
        if capacity % 2 == 0 and len(self._pieces[capacity // 2]) < 2:
            has_complement[capacity // 2] = False
        return capacity - int(has_complement.argmax()) if has_complement.any() else 0

    def fill(self, sequence: list[int], capacity: int, longer_than: int = 0) -> int:
        """Move chunks into ``sequence``, longest first but preferring an exact fit, and return the remaining capacity."""
        while (length := self.longest(capacity)) > longer_than:
            if sequence and length < capacity and not longer_than:
                length = self._longer_of_pair(capacity) or length
            sequence.append(self._pieces[length].pop())
            self._in_stock[length] = bool(self._pieces[length])
            capacity -= length
        return capacity


def _pack_tiers(
    lengths: Sequence[int], tiers: Sequence[int]
) -> Iterator[tuple[int, list[int]]]:
    """Yield each sequence's window size and chunk indices, promoting it to the next tier if it is not an exact fit."""
    unplaced = _UnplacedChunks(lengths, tiers[-1])
    for shorter_tier, tier in reversed(list(pairwise([0, *tiers]))):
        while unplaced.longest(tier) > shorter_tier:
            sequence, window_size = [], tier
            capacity = unplaced.fill(
                sequence, unplaced.fill(sequence, tier, longer_than=shorter_tier)
            )
            for candidate_tier in tiers:
                if capacity and candidate_tier > window_size:
                    capacity = unplaced.fill(
                        sequence, capacity + candidate_tier - window_size
                    )
                    window_size = candidate_tier
            yield window_size, sequence


def _pack_pool(pool: pa.Table, tiers: Sequence[int], step_tokens: int) -> pa.Table:
    """Pack one pool and batch its sequences into training steps by window size and attention cost."""
    pool = pool.sort_by([("draw", "ascending"), ("piece", "ascending")])
    chunk_ids = pool["piece"].to_numpy().tolist()
    lengths = pool["length"].to_numpy().tolist()
    sequences = sorted(
        _pack_tiers(lengths, tiers),
        key=lambda packed: (
            packed[0],
            sum(lengths[chunk_index] ** 2 for chunk_index in packed[1]),
        ),
    )
    first_id = pool["pool"][0].as_py() << 32
    rows = []
    step_id = first_id - 1
    step_window_size = 0
    step_capacity = 0
    for sequence_id, (window_size, chunk_indices) in enumerate(sequences, first_id):
        if window_size != step_window_size or window_size > step_capacity:
            step_id = step_id + 1
            step_window_size = window_size
            step_capacity = step_tokens
        step_capacity = step_capacity - window_size
        offset = 0
        for chunk_index in chunk_indices:
            rows.append(
                (chunk_ids[chunk_index], sequence_id, offset, window_size, step_id)
            )
            offset += lengths[chunk_index]
    return pa.table(list(np.array(rows, np.int64).T), ["piece", *_PLACEMENT_COLUMNS])


def _assign_pools(chunks: DataFrame, pool_pieces: int) -> DataFrame:
    """Assign each chunk a ``pool`` by hash. Duplicate ids hash identically and cause skew, so rehash oversized pools."""
    n_pools = F.lit(chunks.count() // pool_pieces + 1)
    chunks = chunks.withColumn("pool", F.pmod("draw", n_pools))
    skewed_pools = stage(
        chunks.groupBy("pool")
        .agg((F.count("*") > 2 * pool_pieces).alias("crowded"))
        .filter("crowded")
    )
    rebalanced_pool = F.when(
        F.col("crowded"), F.pmod(F.xxhash64("piece"), n_pools)
    ).otherwise(F.col("pool"))
    return (
        chunks.join(broadcast_if_small(skewed_pools), "pool", "left")
        .withColumn("pool", rebalanced_pool)
        .drop("crowded")
    )


def split_into_chunks(
    docs: DataFrame, context_length: int = CONTEXT_TIERS[-1]
) -> DataFrame:
    """Split the token ``ids`` of each ``doc_id`` into chunks of at most ``context_length`` tokens.

    Each chunk has its ``start`` offset in the document, its ``length``, the document's ``doc_tokens`` and its own
    ``ids``. Null or empty ``ids`` produce no chunks. Duplicate rows are split independently, a null ``doc_id`` is
    preserved, and other columns are ignored.
    """
    doc_tokens = F.col("doc_tokens")
    start = F.col("start")
    docs = docs.select(
        "doc_id",
        "ids",
        F.shiftright(F.length("ids"), 2).cast("long").alias("doc_tokens"),
    )
    chunk_starts = F.when(
        doc_tokens > 0, F.sequence(F.lit(0), doc_tokens - 1, F.lit(context_length))
    )
    return docs.withColumn("start", F.explode(chunk_starts)).select(
        "doc_id",
        "start",
        F.least(doc_tokens - start, F.lit(context_length)).alias("length"),
        "doc_tokens",
        F.substring("ids", (4 * start + 1).cast("int"), 4 * context_length).alias(
            "ids"
        ),
    )


def pack_chunks(
    chunks: DataFrame,
    *,
    tiers: Sequence[int] = CONTEXT_TIERS,
    step_tokens: int = 32_768,
    pool_pieces: int = 10_000,
) -> DataFrame:
    """Pack the output of ``split_into_chunks``, adding ``sequence_id``, ``offset``, ``window`` and ``step_id``.

    Offsets within a sequence are contiguous from 0. Sequences in every tier except the longest fill their window
    exactly, so only the longest windows need padding. Sequence and step ids are unique but not consecutive.

    Ties between equal lengths are broken by a hash of ``doc_id`` and ``start``, so with unique ids the result does not
    depend on the input partitioning. Rows with duplicate or null ids are all packed and may make up any fraction of the
    input. Empty input produces empty output. Other columns pass through unless their names collide with an output
    column; drop ``ids`` first if you only need the packing plan.

    Args:
        tiers: The context lengths, in tokens.
        step_tokens: The number of tokens per training step. The last step of each tier in a pool may be smaller.
        pool_pieces: The approximate number of chunks per pool. Larger pools need slightly less padding.
    """
    tiers = sorted(set(tiers))
    if not tiers or tiers[0] < 1 or step_tokens < tiers[-1]:
        raise ValueError("tiers must be positive, and no longer than step_tokens")
    is_valid_length = F.col("length").between(1, tiers[-1])
    validated_length = F.when(is_valid_length, F.col("length")).otherwise(
        F.raise_error(f"a piece must have 1 to {tiers[-1]} tokens")
    )
    chunk_hash = F.xxhash64("doc_id", "start")
    staged_chunks = stage(
        stash_input_columns(
            chunks,
            piece=F.monotonically_increasing_id(),
            length=validated_length,
            draw=chunk_hash,
        )
    )

    def pack_group(pool: pa.Table) -> pa.Table:
        return _pack_pool(pool, tiers, step_tokens)

    pooled_chunks = _assign_pools(
        staged_chunks.select("piece", "length", "draw"), pool_pieces
    )
    placements = pooled_chunks.groupBy("pool").applyInArrow(
        pack_group, ", ".join(f"{name} long" for name in ("piece", *_PLACEMENT_COLUMNS))
    )
    return restore_input_columns(
        staged_chunks.join(placements, "piece"),
        **{name: F.col(name) for name in _PLACEMENT_COLUMNS},
    )


def assemble_sequences(packed_chunks: DataFrame, pad_id: int = 0) -> DataFrame:
    """Build one row per sequence from ``pack_chunks``, with ``ids`` padded to ``window`` and the chunk ``offsets``."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "parts"
    )
    sequences = packed_chunks.groupBy("sequence_id", "step_id", "window").agg(
        sorted_chunks, F.sum("length").alias("n_tokens")
    )
    token_ids = F.aggregate(
        F.col("parts")["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_ids = F.rpad(
        token_ids,
        (4 * F.col("window")).cast("int"),
        F.lit(pad_id.to_bytes(4, "little")),
    )
    return sequences.withColumns(
        {"offsets": F.col("parts")["offset"], "ids": padded_ids}
    ).drop("parts")
