"""Shared utilities for the text classifiers: sparse feature counts and bounded training samples."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorefold.sources.folders import stage

SPARSE_VECTOR_SCHEMA = "indices array<int>, values array<float>"

SparseVector = tuple[np.ndarray, np.ndarray]


def count_occurrences(blocks: Iterable[np.ndarray]) -> SparseVector:
    """Return the distinct values across all blocks in ascending order, with their counts."""
    values = np.empty(0, np.uint32)
    counts = np.empty(0, np.int64)
    for block in blocks:
        new_values, new_counts = np.unique(block, return_counts=True)
        if len(values):
            new_values, inverse_indices = np.unique(
                np.concatenate([values, new_values]), return_inverse=True
            )
            new_counts = np.bincount(
                inverse_indices, np.concatenate([counts, new_counts])
            )
        values, counts = new_values, new_counts
    return values, counts


def l2_normalise(values: np.ndarray) -> np.ndarray:
    """Scale a vector to unit L2 norm. Empty and all-zero vectors are left unscaled."""
    return values / (np.sqrt(values @ values) or 1)


def to_arrow_sparse_vectors(vectors: Sequence[SparseVector]) -> pa.Array:
    """Convert sparse vectors to an Arrow struct array matching ``SPARSE_VECTOR_SCHEMA``."""
    indices = pa.array(
        [row.astype(np.int32) for row, _ in vectors], pa.list_(pa.int32())
    )
    values = pa.array(
        [row.astype(np.float32) for _, row in vectors], pa.list_(pa.float32())
    )
    return pa.StructArray.from_arrays([indices, values], ["indices", "values"])


def hash_to_unit_interval(key: Column) -> Column:
    """Hash a key to a value between 0 and 1, so that sampling is deterministic on any cluster."""
    return F.xxhash64(key) / 2.0**64 + 0.5


def sample_documents(
    docs: DataFrame, labels: DataFrame, priority: Column, max_examples: int
) -> DataFrame:
    """Join documents to the first ``max_examples`` labels, ordered by priority.

    The sampled ids are broadcast to avoid shuffling the text. Rows with a null id or label are never sampled.
    """
    candidates_df = labels.select(
        "doc_id", "label", priority.alias("priority")
    ).dropna()
    return docs.join(
        F.broadcast(
            candidates_df.orderBy("priority", "doc_id", "label").limit(max_examples)
        ),
        "doc_id",
    )


def collect_examples(
    sample_df: DataFrame, features: Column, max_examples: int
) -> tuple[list[SparseVector], list]:
    """Collect a sample's features and labels in deterministic order. The limit applies even with duplicate ids."""
    examples_df = stage(
        sample_df.select("priority", "label", features.alias("features"))
    )
    if examples_df.count() > max_examples:
        examples_df = examples_df.orderBy("priority", "label", "features").limit(
            max_examples
        )
    table = examples_df.select(
        "priority", "label", F.xxhash64("features").alias("tie"), "features.*"
    ).toArrow()
    table = table.sort_by(
        [(name, "ascending") for name in ("priority", "label", "tie")]
    )
    rows = zip(table["indices"], table["values"])
    vectors = [
        (indices.values.to_numpy(), values.values.to_numpy())
        for indices, values in rows
    ]
    return vectors, table["label"].to_pylist()


def iter_shuffled_indices(
    num_examples: int, passes: int, min_updates: int
) -> Iterator[int]:
    """Yield example indices, reshuffled on each pass. Small samples get extra passes based on ``min_updates``."""
    rng = np.random.default_rng(0)
    for _ in range(max(passes, min_updates // max(num_examples, 1))):
        yield from rng.permutation(num_examples).tolist()
