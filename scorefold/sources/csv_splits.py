"""Read a large CSV file in parallel by aligning its splits to record boundaries.

A task that starts mid-file knows neither the headers nor whether it starts inside a quoted field. It therefore stages
its text along with a summary of its final quote state for both cases. The summaries, one per split, then determine the
actual state. Nearly all splits start and end at record boundaries and are parsed without a shuffle. Only the others are
shuffled, to reassemble the records that span splits.

The text stays compressed from the task that stages it to the one that parses it, as it is copied many times in between.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from scorefold.operators.relational import broadcast_if_small
from scorefold.sources.batches import rows_to_batches
from scorefold.sources.csv_records import (
    BLOCK_BYTES,
    CELL_BYTES,
    ends_in_quotes,
    find_last_record_end,
    split_header,
)
from scorefold.sources.folders import stage

# With this codec, separately compressed frames can be concatenated and decompressed as one stream.
_CODEC = "zstd"
_CHUNKS_PER_BATCH = 32

_SPLIT_KEY = ["path", "split"]
_STAGED_CHUNK_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "split": pa.int64(),
        "piece_no": pa.int64(),
        "text": pa.binary(),
        "head_bytes": pa.int32(),
        "headings": pa.list_(pa.string()),
        "open_if_closed": pa.bool_(),
        "open_if_open": pa.bool_(),
        "all_head": pa.bool_(),
        "whole_records": pa.bool_(),
    }
)


def _compress_chunk(text: bytes, head_bytes: int) -> dict:
    """Compress a chunk's head and remainder separately, so that it can be sliced between them while compressed."""
    parts = text[:head_bytes], text[head_bytes:]
    head, rest = (part and pa.compress(part, _CODEC, asbytes=True) for part in parts)
    return {"text": head + rest, "head_bytes": len(head)}


def decompress_chunks(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """Decompress consecutive chunks, yielding at most one block of text at a time."""
    while batch := list(islice(chunks, _CHUNKS_PER_BATCH)):
        with pa.CompressedInputStream(
            pa.BufferReader(b"".join(batch)), _CODEC
        ) as stream:
            while text := stream.read(_CHUNKS_PER_BATCH * CELL_BYTES):
                yield text


def _iter_line_groups(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, int, bytes]]:
    """Yield the path, split and concatenated text of consecutive lines, in groups of about ``CELL_BYTES``."""
    for paths, splits, lines in (batch.columns for batch in batches if len(batch)):
        keys = (
            paths,
            splits,
            np.cumsum(pc.binary_length(lines).to_numpy()) // CELL_BYTES,
        )
        key_changes = [
            pc.not_equal(key[1:], key[:-1]).to_numpy(zero_copy_only=False)
            for key in keys
        ]
        starts = np.flatnonzero(np.append(True, np.any(key_changes, axis=0)))
        texts = pc.binary_join(
            pa.ListArray.from_arrays([*starts, len(lines)], lines),
            pa.scalar(b"", lines.type),
        )
        yield from zip(
            paths.take(starts).to_pylist(),
            splits.take(starts).to_pylist(),
            texts.to_pylist(),
        )


def _chunk_split(line_groups: Iterable[bytes], is_first_split: bool) -> Iterator[dict]:
    """Yield the compressed chunks of a split, followed by its summary row.

    Chunks are cut at record boundaries, assuming the split starts at one. If it starts inside a quoted field, its head
    (the leading bytes up to a record boundary) belongs to an earlier split.
    """
    headers, line_groups = (
        split_header(line_groups) if is_first_split else (None, line_groups)
    )
    open_if_closed, open_if_open, all_head, whole_records = False, True, True, True
    text, head_bytes, chunk_index = b"", 0, 0
    for chunk_index, group in enumerate(line_groups):
        if all_head:
            record_end = find_last_record_end(b'"' + group)
            head_bytes = head_bytes + (record_end - 1 if record_end else len(group))
            all_head = not record_end
        ends_open = {
            was_open: ends_in_quotes(b'"' * was_open + group)
            for was_open in {open_if_closed, open_if_open}
        }
        open_if_closed, open_if_open = (
            ends_open[open_if_closed],
            ends_open[open_if_open],
        )
        text += group
        if not open_if_closed or len(text) > BLOCK_BYTES:
            yield {"piece_no": chunk_index, **_compress_chunk(text, head_bytes)}
            text = b""
            head_bytes = 0
            whole_records = whole_records and not open_if_closed
    yield {"piece_no": chunk_index + 1, **_compress_chunk(text, head_bytes)}
    end_states = {"open_if_closed": open_if_closed, "open_if_open": open_if_open}
    yield {
        "headings": headers,
        "all_head": all_head,
        "whole_records": whole_records,
        **end_states,
    }


def _chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (path, split), line_groups in groupby(
        _iter_line_groups(batches), itemgetter(0, 1)
    ):
        rows = _chunk_split(map(itemgetter(2), line_groups), split == 0)
        yield from rows_to_batches(
            (row | {"path": path, "split": split} for row in rows), _STAGED_CHUNK_SCHEMA
        )


def _resolve_split_boundaries(summary_df: DataFrame) -> DataFrame:
    """Return each split's file headers, the earlier split that owns its head (if any) and its ``intact`` flag.

    A split either resets the quote state regardless of how it starts, or preserves or inverts its starting state.
    """
    file_window = Window.partitionBy("path").orderBy("split")
    resets_state = F.col("open_if_closed") == F.col("open_if_open")
    summary_df = summary_df.withColumn(
        "since", F.count_if(resets_state).over(file_window)
    )
    ends_open = (
        F.count_if("open_if_closed").over(
            Window.partitionBy("path", "since").orderBy("split")
        )
        % 2
        == 1
    )
    summary_df = summary_df.withColumn("ends_open", ends_open)
    summary_df = summary_df.withColumn(
        "starts_open", F.lag("ends_open", default=False).over(file_window)
    )

    starts_open = F.col("starts_open")
    owner = F.max(F.when(~(starts_open & F.col("all_head")), F.col("split")))
    return summary_df.select(
        *_SPLIT_KEY,
        F.first("headings").over(file_window).alias("headings"),
        F.when(
            starts_open,
            owner.over(file_window.rowsBetween(Window.unboundedPreceding, -1)),
        ).alias("owner"),
        (F.col("whole_records") & ~starts_open & ~F.col("ends_open")).alias("intact"),
    )


def build_record_aligned_chunks(lines: DataFrame) -> DataFrame:
    """Return ``path``, ``headings``, ``split`` and compressed ``text``. A split's consecutive rows form whole records.

    Args:
        lines: A file scan with the ``path``, the ``split`` offset and each line including its line feed.
    """
    staged_df = stage(
        lines.mapInArrow(_chunk_batches, from_arrow_schema(_STAGED_CHUNK_SCHEMA))
    )
    splits_df = broadcast_if_small(
        stage(_resolve_split_boundaries(staged_df.where(F.isnull("piece_no"))))
    )
    chunks = (
        staged_df.where(F.isnotnull("piece_no"))
        .drop("headings")
        .join(splits_df, _SPLIT_KEY)
    )

    head_bytes = F.when(F.isnull("owner"), 0).otherwise(F.col("head_bytes"))
    head = F.struct(
        F.coalesce("owner", "split").alias("home"),
        F.substr("text", F.lit(1), head_bytes).alias("part"),
    )
    rest = F.struct(
        F.col("split").alias("home"), F.substr("text", head_bytes + 1).alias("part")
    )
    aligned = chunks.where(~F.col("intact")).select(
        *_SPLIT_KEY, "headings", "piece_no", F.inline(F.array(head, rest))
    )
    aligned = aligned.repartition("path", "home").sortWithinPartitions(
        "path", "home", "split", "piece_no"
    )
    intact = chunks.where("intact").select("path", "headings", "split", "text")
    return intact.union(aligned.select("path", "headings", "home", "part"))
