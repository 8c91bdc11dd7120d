"""Byte-level BPE encoding and decoding.

A regex splits the text into pre-tokens. Those already in the vocabulary are looked up with a minimal perfect hash. The
rest start as a linked list of single bytes, and a min-heap merges the lowest-ranked adjacent pair until none remains.

Token IDs are stored as little-endian unsigned 32-bit integers in a binary column, the format that training jobs read.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Mapping, Sequence
from functools import partial
from heapq import heapify, heappop, heappush
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorefold.llm.frames import (
    with_columns_evaluated_once,
    limit_arrow_batch_bytes,
    stash_input_columns,
    restore_input_columns,
)
from scorefold.llm.perfect_hash import PerfectHash
from scorefold.llm.word_cache import (
    WordCache,
    split_at_offsets,
    join_by_offsets,
    lengths_to_offsets,
)
from scorefold.llm.words import iter_utf8_texts

# Pre-tokenisation regex used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file with one Base64-encoded token and its rank per line. The rank is also the token ID."""
    entries = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in entries}


class BytePairCodec:
    """Byte-level BPE tokeniser that encodes text to token IDs and decodes token IDs to bytes."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must hold all 256 single bytes")
        self._ranks = dict(ranks)
        self._pattern = regex.compile(pattern)
        self._hash = PerfectHash(ranks.keys())
        self._slots = sorted(ranks.items(), key=lambda entry: self._hash.slot(entry[0]))
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        # The trailing null is a sentinel for all out-of-range IDs.
        self._tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 2)],
            pa.binary(),
        )

    def _merge(self, piece: bytes) -> list[int]:
        """Apply BPE merges to a pre-token in O(n log n) time, lowest rank first and leftmost first on ties."""
        size, get_rank = len(piece), self._ranks.get
        next_pos = list(range(1, size + 2))
        prev_pos = list(range(-1, size))
        heap = [
            (rank, i, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(piece[i : i + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, start, stop = heappop(heap)
            middle = next_pos[start]
            if not middle or middle >= stop or next_pos[middle] != stop:
                continue
            next_pos[start], next_pos[middle], prev_pos[stop] = stop, 0, start
            if start and (rank := get_rank(piece[prev_pos[start] : stop])) is not None:
                heappush(heap, (rank, prev_pos[start], stop))
            if (
                stop < size
                and (rank := get_rank(piece[start : next_pos[stop]])) is not None
            ):
                heappush(heap, (rank, start, next_pos[stop]))

        ids, start = [], 0
        while start < size:
            ids.append(get_rank(piece[start : next_pos[start]]))
            start = next_pos[start]
        return ids

    def _encode_piece(self, piece: bytes) -> bytes:
        token, rank = self._slots[self._hash.slot(piece)]
        ids = [rank] if token == piece else self._merge(piece)
        return struct.pack(f"<{len(ids)}I", *ids)

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        return pa.array(
            map(self._encode_piece, pieces.to_numpy(zero_copy_only=False)), pa.binary()
        )

    def _split_and_encode(self, texts: pa.Array, cache: WordCache) -> pa.Array:
        split = self._pattern.findall
        pieces = [
            split(text.decode(errors="replace"), concurrent=False)
            for text in texts.to_numpy(zero_copy_only=False)
        ]
        ids = cache.resolve(
            pa.array(chain.from_iterable(pieces), pa.binary()), self._encode_pieces
        )
        return join_by_offsets(ids, lengths_to_offsets(list(map(len, pieces))))

    def encode(self, texts: Sequence[bytes], cache: WordCache) -> pa.Array:
        """Return the token IDs of each UTF-8 text. The cache can be reused across calls, but not across codecs."""
        data = b"".join(texts)
        text_offsets = lengths_to_offsets(list(map(len, texts)))
        if self._pattern.pattern != SPLIT_PATTERN:
            return self._split_and_encode(split_at_offsets(data, text_offsets), cache)
        # The default pattern always splits before a space adjacent to a visible ASCII character. So the regex only
        # needs to run on the distinct segments between such spaces, which is far less input than the full text.
        padded_bytes = np.frombuffer(b" %b " % data, np.uint8)
        is_visible = (padded_bytes > 0x20) & (padded_bytes < 0x7F)
        is_boundary = np.append(
            (padded_bytes[1:-1] == 0x20) & (is_visible[:-2] | is_visible[2:]), True
        )
        is_boundary[text_offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)
        ids = cache.resolve(
            split_at_offsets(data, segment_offsets),
            partial(self._split_and_encode, cache=cache),
        )
        return join_by_offsets(ids, np.searchsorted(segment_offsets, text_offsets))

    def decode(self, ids: bytes | None) -> bytes | None:
        """Decode token IDs to bytes, or return None if any ID is truncated or out of vocabulary."""
        if ids is None or len(ids) % 4:
            return None
        tokens = self._tokens.take(
            np.minimum(np.frombuffer(ids, "<u4"), len(self._tokens) - 1)
        )
        return join_by_offsets(tokens, [0, len(tokens)])[0].as_py()


def encode_texts(
    docs: DataFrame, codec: BytePairCodec, *, round_trip: bool = False
) -> DataFrame:
    """Tokenise the full ``text`` into an ``ids`` column, without special tokens. Does not shuffle.

    Null and empty texts produce no IDs. A text of n bytes takes O(n log n) time, even as a single unbroken word, and
    rank ties merge left to right. Rows are encoded independently, including duplicates, and empty input produces empty
    output. Other columns pass through unless their names collide with an output column.

    Args:
        round_trip: Whether to also decode the IDs in the same pass and add the bytes as a ``decoded`` column.
    """
    limit_arrow_batch_bytes(docs.sparkSession)
    # Each worker deserialises a broadcast variable only once, so a cache stored in it persists across tasks.
    worker_cache = docs.sparkSession.sparkContext.broadcast([])

    @F.arrow_udf("ids binary, decoded binary")
    def encode(texts: pa.Array) -> pa.Array:
        if not worker_cache.value:
            worker_cache.value.append(WordCache())
        ids = codec.encode(list(iter_utf8_texts(texts)), *worker_cache.value)
        decoded = pa.array(
            [codec.decode(row.as_py()) if round_trip else None for row in ids],
            pa.binary(),
        )
        return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

    encoded_df = with_columns_evaluated_once(
        stash_input_columns(docs, text=F.col("text").cast("string")),
        encoded=encode("text"),
    )
    output_columns = ("ids", "decoded") if round_trip else ("ids",)
    return restore_input_columns(
        encoded_df, **{name: F.col("encoded")[name] for name in output_columns}
    )


def decode_ids(df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode ``ids`` into a binary ``decoded`` column, which may be invalid UTF-8 if the IDs cover only part of a text.

    The result is null if the IDs are null, truncated or out of vocabulary, and empty if there are no IDs.
    """
    limit_arrow_batch_bytes(df.sparkSession)

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return pa.array([codec.decode(row.as_py()) for row in ids], pa.binary())

    return df.withColumn("decoded", decode("ids"))
