"""Near-duplicate detection for embeddings using an exact metric range join.

Angular distance is a metric, so a cosine threshold corresponds to a search radius. Each vector is assigned to the cell
of its nearest pivot (its home cell). It is replicated to a lower-numbered cell, as a visitor, only if the triangle
inequality allows a match there. Cells are then joined independently, and no pair is evaluated more than once.

The triangle inequality also prunes the densest regions: vectors within half the radius of their pivot (the core of a
cell) all match each other and need no comparison. The remaining home vectors form the rim. Large cells are split into
blocks, and each task processes one pair of blocks (a tile) at a time.

Pruning depends on the data. Unclustered vectors lie near every cell boundary, so all pairs end up being compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorefold.llm.frames import hash128_columns, limit_arrow_batch_bytes
from scorefold.llm.groups import merge_roots, with_component_ids
from scorefold.operators.relational import broadcast_if_small, join_skewed_lookup
from scorefold.sources.folders import stage

_CORE, _RIM, _VISITOR = range(3)
_CELL_KEY = ["dimensions", "cell"]
_MIN_PIVOTS = 8
# Tolerance well above floating-point error, so that rounding never affects pruning.
_EPSILON = 1e-6
_MAX_COSINES_PER_BATCH = 2**20
_BATCH_ROWS = 512


def _is_valid_vector(vector: Column) -> Column:
    all_finite = F.forall(
        vector, lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    return all_finite & F.exists(vector, lambda value: value != 0)


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix, scaling rows by powers of two so squares cannot overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _select_pivots(
    vectors: DataFrame, sample_size: int, threshold: float
) -> dict[int, np.ndarray]:
    """Select pivots from a sample, keyed by dimensionality. Near-duplicates yield one pivot so they share a core."""
    pivots: dict[int, np.ndarray] = {}
    for vector in (
        vectors.select("vector")
        .orderBy(F.xxhash64("vector"))
        .limit(sample_size)
        .toArrow()["vector"]
    ):
        unit_vector = _normalise_rows(_to_scaled_matrix(pa.array([vector])))
        selected = pivots.setdefault(unit_vector.size, unit_vector)
        if (selected @ unit_vector.T).max() < threshold - _EPSILON:
            pivots[unit_vector.size] = np.vstack([selected, unit_vector])
    return pivots


def _assign_cells(
    unit_vectors: np.ndarray, pivots: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Assign vectors to cells, returning the row index, cell and role of each replica."""
    cosines = unit_vectors @ pivots.T
    angles = np.arccos(np.clip(cosines, -1, 1))
    home_cell = cosines.argmax(axis=1)
    home_angle = angles.min(axis=1)
    # A match in another cell is at least as close to that cell's pivot as to the home pivot, so it is past their bisector.
    in_range = angles <= home_angle[:, None] + 2 * radius + _EPSILON
    pivot_distances = np.sqrt(np.maximum(2 - 2 * (pivots @ pivots.T), 0))[home_cell]
    near_boundary = (
        cosines.max(axis=1, keepdims=True) - cosines
        <= pivot_distances * math.sin(radius) + _EPSILON
    )
    rows, cells = np.nonzero(
        in_range & near_boundary & (np.arange(len(pivots)) <= home_cell[:, None])
    )
    home_roles = np.where(home_angle[rows] <= radius / 2 - _EPSILON, _CORE, _RIM)
    return rows, cells, np.where(cells == home_cell[rows], home_roles, _VISITOR)


def cell_assignments(
    vector: Column, pivots: Mapping[int, np.ndarray], threshold: float
) -> Column:
    """Return the ``cell`` and ``role`` of each replica. Vectors of a dimensionality with no pivot share one cell."""

    @F.arrow_udf("array<struct<cell: long, role: long>>")
    def assign_cells_udf(vectors: pa.Array) -> pa.Array:
        lengths = vectors.value_lengths().to_numpy()
        assignments = [np.empty((3, 0), np.int64)]
        for length in np.unique(lengths).tolist():
            indices = np.flatnonzero(lengths == length)
            if length not in pivots:
                assignments.append(
                    [indices, np.zeros_like(indices), np.full_like(indices, _RIM)]
                )
                continue
            for batch in np.array_split(
                indices,
                math.ceil(len(indices) * len(pivots[length]) / _MAX_COSINES_PER_BATCH),
            ):
                unit_vectors = _normalise_rows(_to_scaled_matrix(vectors.take(batch)))
                rows, cells, roles = _assign_cells(
                    unit_vectors, pivots[length], math.acos(threshold)
                )
                assignments.append([batch[rows], cells, roles])
        rows, cells, roles = np.hstack(assignments)
        order = np.argsort(rows, kind="stable")
        offsets = np.searchsorted(rows[order], np.arange(len(vectors) + 1)).astype(
            np.int32
        )
        entries = pa.StructArray.from_arrays(
            [cells[order], roles[order]], ["cell", "role"]
        )
        return pa.ListArray.from_arrays(offsets, entries)

    return assign_cells_udf(vector)


def _summarise_cells(replicas: DataFrame, block_rows: int) -> DataFrame:
    """Compute each cell's core, rim and visitor block offsets (``blocks``), and its core's total weight and root."""
    role = F.col("role")
    n_core, n_rim, n_visitor = (
        F.ceil(F.count_if(role == role_id) / block_rows)
        for role_id in (_CORE, _RIM, _VISITOR)
    )
    return replicas.groupBy(*_CELL_KEY).agg(
        F.array(F.lit(0), n_core, n_core + n_rim, n_core + n_rim + n_visitor).alias(
            "blocks"
        ),
        F.sum(F.when(role == _CORE, F.col("weight"))).alias("core_weight"),
        F.min(F.when(role == _CORE, F.col("node"))).alias("core_root"),
    )


def _replicate_to_tiles(replicas: DataFrame) -> DataFrame:
    """Hash each vector into a ``block`` and replicate it to every tile (``low``, ``high``) that compares that block."""
    role = F.col("role")
    block_offsets = F.col("blocks")
    role_start = F.get(block_offsets, role.cast("int"))
    role_stop = F.get(block_offsets, role.cast("int") + 1)
    start = F.when(role == _CORE, block_offsets[_RIM]).otherwise(0)
    stop = F.when(role == _VISITOR, block_offsets[_VISITOR]).otherwise(
        block_offsets[_VISITOR + 1]
    )
    bucketed = replicas.withColumn(
        "block", role_start + F.pmod(F.xxhash64("node"), role_stop - role_start)
    )
    bucketed = bucketed.withColumn(
        "partner", F.explode(F.when(start < stop, F.sequence(start, stop - 1)))
    )
    low = F.least("block", "partner").alias("low")
    high = F.greatest("block", "partner").alias("high")
    return bucketed.select(*_CELL_KEY, low, high, "block", "node", "weight", "vector")


def _iter_candidate_batches(
    matrix: np.ndarray, low: np.ndarray, high: np.ndarray, threshold: float
) -> Iterator[list[np.ndarray]]:
    """Yield row index batches covering all matches between two blocks, prefiltered in float32 with an error margin."""
    unit_vectors = _normalise_rows(matrix).astype(np.float32)
    min_cosine = (
        threshold - _EPSILON - matrix.shape[1] * float(np.finfo(np.float32).eps)
    )
    batches = (
        [block[i : i + _BATCH_ROWS] for i in range(0, len(block), _BATCH_ROWS)]
        for block in (low, high)
    )
    batch_pairs = (
        combinations_with_replacement(next(batches), 2)
        if np.array_equal(low, high)
        else product(*batches)
    )
    for left, right in batch_pairs:
        cosines = unit_vectors[left] @ unit_vectors[right].T
        if left is right:
            np.fill_diagonal(cosines, -1)
        if (is_candidate := cosines.max(axis=1) >= min_cosine).any():
            yield [
                left[is_candidate],
                right[cosines[is_candidate].max(axis=0) >= min_cosine],
            ]


def _join_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return, for each matched vector in a tile, the total weight of its matches and its local component ``root``."""
    nodes, weights, blocks = (
        tile[name].to_numpy() for name in ("node", "weight", "block")
    )
    low, high = (
        np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("low", "high")
    )
    matrix = _to_scaled_matrix(tile["vector"].combine_chunks())
    norms = np.linalg.norm(matrix, axis=1)
    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for left, right in _iter_candidate_batches(matrix, low, high, threshold):
        is_match = (
            matrix[left] @ matrix[right].T / np.outer(norms[left], norms[right])
            >= threshold
        )
        is_match &= (left[:, None] < right) | (blocks[left, None] != blocks[right])
        link_counts[left] += is_match @ weights[right]
        link_counts[right] += weights[left] @ is_match
        left_matches, right_matches = np.nonzero(is_match)
        roots = merge_roots(roots, left[left_matches], right[right_matches])
    return pa.table({"node": nodes, "links": link_counts, "root": nodes[roots]}).filter(
        link_counts > 0
    )


def _range_join(
    vectors: DataFrame, threshold: float, block_rows: int, max_pivots: int
) -> DataFrame:
    """Return ``node``, ``links`` and ``root`` rows. A node's ``links`` sum to the total weight of its matches."""
    sample_size = min(
        max(math.ceil(2 * vectors.count() / block_rows), _MIN_PIVOTS), max_pivots
    )
    assignments = cell_assignments(
        F.col("vector"), _select_pivots(vectors, sample_size, threshold), threshold
    )
    assigned = stage(
        vectors.withColumns({"dimensions": F.size("vector"), "routes": assignments})
    )
    replicas = assigned.select(
        "node", "weight", "vector", "dimensions", F.inline("routes")
    )

    # Merge small cores into the rim: they save few comparisons, and a separate block would replicate every visitor again.
    is_core = F.col("role") == _CORE
    core_flags = stage(
        replicas.groupBy(*_CELL_KEY).agg(
            (F.count_if(is_core) > block_rows // 64).alias("has_core")
        )
    )
    replicas = replicas.join(broadcast_if_small(core_flags), _CELL_KEY)
    replicas = replicas.withColumn(
        "role", F.when(is_core & ~F.col("has_core"), _RIM).otherwise(F.col("role"))
    )
    replicas = replicas.join(
        broadcast_if_small(stage(_summarise_cells(replicas, block_rows))), _CELL_KEY
    )

    def join_tile(tile: pa.Table) -> pa.Table:
        return _join_tile(tile, threshold)

    tile_links = (
        _replicate_to_tiles(replicas)
        .groupBy(*_CELL_KEY, "low", "high")
        .applyInArrow(join_tile, "node long, links long, root long")
    )
    core_links = replicas.filter(is_core).select(
        "node", F.col("core_weight") - F.col("weight"), "core_root"
    )
    return tile_links.union(core_links)


def deduplicate_embeddings(
    embeddings: DataFrame,
    *,
    threshold: float = 0.95,
    block_rows: int = 16_384,
    max_pivots: int = 1_024,
) -> DataFrame:
    """Group near-duplicate ``embedding`` vectors, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked if their double-precision cosine similarity is at least ``threshold``; no link is missed.
    Each connected component is identified by its minimum id, and that vector is kept. Exact duplicates are collapsed
    first, and links are counted without materialising the pairs.

    Vectors that are null, empty or all zero, or contain a null or non-finite value, have no links. Vectors of different
    lengths are never linked. Duplicate rows count as copies of each other and each produce an output row. A null id is
    never used as a component id and is not kept. Other columns are ignored, and empty input gives empty output.

    Args:
        block_rows: Approximate number of vectors per block. Like ``max_pivots``, it only affects performance.
        max_pivots: Maximum number of vectors collected as pivots and sent to every task.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    limit_arrow_batch_bytes(embeddings.sparkSession)
    vector = F.col("vector")
    embedding = F.col("embedding")
    rows = embeddings.select(
        "vec_id", F.when(_is_valid_vector(embedding), embedding).alias("vector")
    )
    vectors = (
        rows.dropna(subset="vector").groupBy(vector).agg(F.min("vec_id"), F.count("*"))
    )
    vectors = vectors.toDF("vector", "least_id", "weight")
    vectors = stage(
        vectors.withColumns(
            {"node": F.monotonically_increasing_id(), **hash128_columns(vector)}
        )
    )

    matches = stage(
        _range_join(
            vectors.select("node", "weight", "vector"),
            threshold,
            block_rows,
            max_pivots,
        )
    )
    nodes = with_component_ids(vectors.drop("vector"), matches.select("node", "root"))
    nodes = nodes.join(
        matches.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    component_id = F.coalesce("component_id", "vec_id")
    return join_skewed_lookup(
        rows.withColumns(hash128_columns(vector)).drop("vector"),
        nodes,
        list(hash128_columns(vector)),
    ).select(
        "vec_id",
        (F.zeroifnull(F.col("weight") - 1) + F.zeroifnull("links")).alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(F.col("vec_id") == component_id, F.lit(False)).alias("kept"),
    )
