"""Tests for the embedding deduplication range join against a brute-force all-pairs comparison."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from scorefold.llm import jobs
from scorefold.llm.embedding_dedup import cell_assignments, deduplicate_embeddings
from scorefold.operators.relational import create_small_df
from tests.llm.support import (
    connected_component_labels,
    collect_records,
    with_conflicting_columns,
)
from tests.support.rows import assert_same_rows

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_dedup(ids, vectors, threshold=0.95):
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = (vectors @ vectors.T / np.outer(norms, norms) >= threshold) & ~np.eye(
        len(ids), dtype=bool
    )
    labels = connected_component_labels(
        ids, [(ids[a], ids[b]) for a, b in zip(*np.nonzero(adjacency))]
    )
    return [
        (vec_id, int(degree), labels[vec_id], labels[vec_id] == vec_id)
        for vec_id, degree in zip(ids, adjacency.sum(1))
    ]


@pytest.mark.parametrize(
    ("dimensions", "threshold", "block_rows"),
    [(3, 0.99, 40), (6, 0.95, 64), (64, 0.95, 16_384), (24, 0.6, 100)],
)
def test_counts_each_similar_pair_once(
    spark, many_partitions, dimensions, threshold, block_rows
):
    rng = np.random.default_rng(dimensions)
    base = rng.normal(size=(400, dimensions))
    dense_cluster = base[0] + rng.normal(size=(300, dimensions)) * rng.uniform(
        0, 0.3, (300, 1)
    )
    vectors = rng.permutation(
        np.vstack(
            [
                base,
                dense_cluster,
                base[:30],
                3 * base[:30],
                base[:140] + base[1:141] / 3,
            ]
        )
    )
    df = create_small_df(spark, list(enumerate(vectors.tolist())), SCHEMA)
    result_df = deduplicate_embeddings(df, threshold=threshold, block_rows=block_rows)
    assert_same_rows(
        result_df, brute_force_dedup(range(len(vectors)), vectors, threshold)
    )


def test_replicates_only_vectors_near_cell_boundary(spark):
    degrees = [0, 20, 50, 70, 90]
    rows = [
        (angle, [math.cos(math.radians(angle)), math.sin(math.radians(angle))])
        for angle in degrees
    ]
    assignments = cell_assignments(F.col("embedding"), {2: np.eye(2)}, 0.95)
    result_df = create_small_df(spark, rows, SCHEMA).select(
        "vec_id", assignments["cell"]
    )
    assert_same_rows(result_df, zip(degrees, [[0], [0], [0, 1], [1], [1]]))


def test_handles_edge_case_vectors_duplicate_rows_and_exact_threshold(spark):
    invalid_vectors = [
        None,
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 0.0],
        [math.inf, 0.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [4.0, 3.0]),
        (None, [1.0, -0.0]),
        (3, [1.0, 0.0, 0.0]),
    ]
    rows += [(4, [-1e300, 0.0]), (5, [-1e-300, 0.0]), *enumerate(invalid_vectors, 10)]
    result_df = deduplicate_embeddings(
        with_conflicting_columns(
            create_small_df(spark, rows, SCHEMA), "node", "vector", "kept"
        ),
        threshold=0.8,
    )
    expected = [
        (1, 3, 1, True),
        (1, 3, 1, True),
        (2, 3, 1, False),
        (None, 3, 1, False),
        (3, 0, 3, True),
    ]
    expected += [
        (4, 1, 4, True),
        (5, 1, 4, False),
        *((vec_id, 0, vec_id, True) for vec_id in range(10, 19)),
    ]
    assert_same_rows(result_df, expected)


def test_empty_input(spark):
    assert not collect_records(
        deduplicate_embeddings(create_small_df(spark, [], SCHEMA))
    )


def test_job_matches_brute_force(spark, corpus_dir, corpus):
    ids, vectors = zip(
        *corpus.sql("SELECT vec_id, embedding FROM embeddings").fetchall()
    )
    assert_same_rows(
        jobs.group_near_embeddings(spark, corpus_dir),
        brute_force_dedup(ids, np.array(vectors)),
    )
