"""Test connected components, chain resolution and successors against brute force, using multiple partitions."""

import random
from collections import Counter
from itertools import pairwise

import pytest

from scorefold.operators.graphs import connected_components, resolve_chains
from scorefold.operators.register import find_network_successors
from scorefold.operators.relational import create_small_df
from tests.support.files import make_input_df
from tests.support.rows import assert_same_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


def names(prefix, count, seed=0):
    """Return shuffled node names, so that their position is independent of their sort order."""
    return [f"{prefix}{i}" for i in random.Random(seed).sample(range(count), count)]


def find_root_and_depth(node, targets):
    visited = set()
    while node in targets and node not in visited:
        visited.add(node)
        node = targets[node]
    return (None, None) if node in visited else (node, len(visited))


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = names("c", 3_000)
    spokes = names("s", 1_500)
    cycle = names("r", 50)
    edges = [
        *pairwise(chain),
        *(("the hub", spoke) for spoke in spokes),
        *pairwise(cycle * 2),
        ("alone", "alone"),
    ]
    expected = [
        (node, min_node)
        for component in (chain, [*spokes, "the hub"], cycle)
        for min_node in [min(component)]
        for node in component
    ]
    assert_same_rows(
        connected_components(create_small_df(spark, edges, "a string, b string")),
        expected,
    )


def test_resolve_chains_handles_long_chains_and_cycles(spark):
    cycle = names("r", 7)
    targets = dict(
        [
            *pairwise(names("c", 300)),
            *pairwise(cycle * 2),
            *pairwise([*names("t", 40), cycle[0]]),
            ("x", "x"),
        ]
    )
    resolved_df = resolve_chains(
        create_small_df(spark, list(targets.items()), "node string, target string")
    )
    assert_same_rows(
        resolved_df, [(node, *find_root_and_depth(node, targets)) for node in targets]
    )


@pytest.mark.parametrize("seed", range(2))
def test_network_successors_with_skewed_practice_key(spark, seed):
    rng = random.Random(seed)
    network_codes = names("N", 80)
    next_days = {20221231: 20230101, 20230228: 20230301, 20230231: None}
    close_dates = {code: rng.choice(list(next_days)) for code in network_codes[:65]}
    practices = ["busy"] * 30 + names("P", 60)
    spells = [
        (
            rng.choice(practices),
            rng.choice(network_codes),
            rng.choice([20230101, 20230301, 1]),
        )
        for _ in range(300)
    ]

    successors = {}
    for code, close_date in close_dates.items():
        members = {practice for practice, network, _ in spells if network == code}
        destinations = [
            network
            for practice, network, start in set(spells)
            if practice in members and start == next_days[close_date]
        ]
        if candidates := [
            (-count, network)
            for network, count in Counter(destinations).items()
            if network != code
        ]:
            successors[code] = min(candidates)[1]

    result_df = find_network_successors(
        make_input_df(
            spark,
            "care_networks",
            [
                {"pcn_cd": code, "close_date": close_dates.get(code)}
                for code in network_codes[:75]
            ],
        ),
        create_small_df(spark, spells, "gp_cd string, pcn_cd string, start_rel int"),
    )
    assert_same_rows(
        result_df,
        [
            (code, successors.get(code), *find_root_and_depth(code, successors))
            for code in close_dates
        ],
    )
