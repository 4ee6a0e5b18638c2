"""Test connected components and within-group linking against a brute-force reference."""

import random
from itertools import combinations, pairwise

import numpy as np

from tests.builders import make_df, collect_sorted_rows
from tests.llm.graphs import reference_connected_components
from tripyard.llm.components import connected_components
from tripyard.llm.linking import link_within_groups


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    nodes = rng.sample(range(-500, 500), 500)
    edges = [*pairwise(nodes[:40]), *((nodes[40], leaf) for leaf in nodes[41:300])]
    edges += [tuple(rng.choices(nodes[300:], k=2)) for _ in range(120)]
    edges_df = make_df(
        spark, [*edges, *edges[:9], (7, None), (None, None)], "a long, b long"
    )
    expected = reference_connected_components(nodes, edges)
    assert collect_sorted_rows(connected_components(edges_df)) == sorted(
        p for p in expected.items() if p[0] != p[1]
    )


def test_splitting_groups_into_blocks_preserves_connectivity(spark):
    """Members are linked if their values differ by at most one."""
    rng = random.Random(2)
    groups = {
        "crowd with a tail": [0] * 150 + list(range(1, 20)) + [50, 51, 70],
        "two crowds": [100] * 60 + [110] * 50,
        "scattered": [rng.randrange(200, 500) for _ in range(120)],
        "small": [600, 601, 603],
        "alone": [602],
    }
    group_values = [
        (name, value) for name, values in groups.items() for value in values
    ]
    members = dict(zip(rng.sample(range(10_000), len(group_values)), group_values))
    members_df = make_df(
        spark,
        [(n, *m) for n, m in members.items()],
        "id long, group string, value long",
    )

    def make_comparator(payloads):
        values = payloads.to_numpy()
        return lambda left, right: np.abs(values[left] - values[right]) <= 1

    result = link_within_groups(
        members_df.selectExpr("group", "id", "1 + id % 2 AS weight"),
        members_df.selectExpr("id", "value AS payload"),
        make_comparator,
        block_weight=20,
    )
    all_edges = [
        (left_id, right_id)
        for left_id, right_id in combinations(members, 2)
        if members[left_id][0] == members[right_id][0]
        and abs(members[left_id][1] - members[right_id][1]) <= 1
    ]
    assert reference_connected_components(
        members, collect_sorted_rows(result)
    ) == reference_connected_components(members, all_edges)


def test_comparison_count_is_linear_in_clique_size(spark):
    size = 20_000
    comparison_count = spark.sparkContext.accumulator(0)

    def make_comparator(payloads):
        in_clique = payloads.to_numpy() >= 3

        def are_linked(left, right):
            comparison_count.add(len(left))
            return in_clique[left] & in_clique[right]

        return are_linked

    members = spark.range(size).selectExpr("0 AS group", "id", "1 AS weight")
    result = link_within_groups(
        members, members.selectExpr("id", "id AS payload"), make_comparator, 500
    )
    assert reference_connected_components(range(size), collect_sorted_rows(result)) == {
        n: min(n, 3) for n in range(size)
    }
    assert comparison_count.value < 10 * size
