"""Tests for SimHash fingerprints and near-duplicate groups against brute-force references."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from scorefold.llm import jobs
from scorefold.llm.simhash import find_near_duplicate_edges, deduplicate_by_simhash
from scorefold.operators.relational import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    connected_component_labels,
    generate_sentence,
    collect_records,
    with_conflicting_columns,
    split_words,
)
from tests.support.rows import assert_same_rows, to_sorted_rows


def reference_simhash(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def expected_groups(texts):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    labels = connected_component_labels(
        fingerprints,
        [
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if distance(fingerprints[a], fingerprints[b]) <= 2
        ],
    )
    return [
        (
            doc_id,
            f"{fingerprints[doc_id]:016x}",
            labels[doc_id],
            labels[doc_id] == doc_id,
        )
        for doc_id in fingerprints
    ]


@pytest.mark.parametrize(
    ("max_distance", "bucket_rows"), [(0, 512), (1, 4), (2, 512), (2, 6), (3, 30)]
)
def test_edges_preserve_connected_components_with_skewed_buckets(
    spark, many_partitions, max_distance, bucket_rows
):
    rng = random.Random(max_distance)

    def flip_random_bits(fingerprint, n_bits):
        return fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    base_fingerprints = [rng.getrandbits(64) for _ in range(200)]
    fingerprints = {
        *base_fingerprints,
        *(flip_random_bits(base, rng.randint(1, 4)) for base in base_fingerprints),
        *rng.sample(range(4_096), 50),
    }
    fingerprints |= {
        flip_random_bits(base_fingerprints[0], rng.randint(2, 5)) for _ in range(300)
    }
    nodes = [value - 2**63 for value in fingerprints]
    edges = to_sorted_rows(
        find_near_duplicate_edges(
            create_small_df(spark, [(node,) for node in nodes], "node long"),
            max_distance,
            bucket_rows,
        )
    )
    expected_edges = [
        pair for pair in combinations(nodes, 2) if distance(*pair) <= max_distance
    ]
    assert connected_component_labels(nodes, edges) == connected_component_labels(
        nodes, expected_edges
    )


def test_groups_near_duplicates_among_edge_case_long_and_duplicate_rows(
    spark, many_partitions
):
    base = generate_sentence(1, 600)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d",
        generate_sentence(2, 120_000),
        base,
        base.upper(),
        *(f"{base} word{n}" for n in range(30)),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts), "node", "fingerprint", "component_id"
    )
    expected = expected_groups(dict(enumerate(texts)))
    assert len({row[2] for row in expected}) < len({row[1] for row in expected})
    null_id_df = create_small_df(spark, [(None, "")], "doc_id long, text string")
    result_df = deduplicate_by_simhash(
        docs_df.union(docs_df).unionByName(null_id_df, allowMissingColumns=True)
    )
    assert_same_rows(result_df, [*expected, *expected, (None, "0" * 16, 0, False)])


def test_empty_input(spark):
    assert not collect_records(deduplicate_by_simhash(make_documents_df(spark, [])))


def test_job_matches_brute_force(spark, corpus_dir, corpus_texts):
    assert_same_rows(
        jobs.group_near_copies(spark, corpus_dir), expected_groups(corpus_texts)
    )
