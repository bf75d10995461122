"""Tests for the graph algorithms on graphs with known solutions."""

from itertools import pairwise
from random import Random

import numpy as np
import pytest

from playmart.operators.communities import bipartite_communities
from playmart.operators.graph import connected_components, page_rank
from tests.builders import make_df


def partition(assignments) -> set[frozenset]:
    groups = {}
    for member, label in assignments:
        groups.setdefault(label, set()).add(member)
    return set(map(frozenset, groups.values()))


def compute_exact_page_rank(nodes: list, edge_weights: dict[tuple, int]) -> dict:
    node_index = {node: index for index, node in enumerate(nodes)}
    transition_matrix = np.zeros((len(nodes), len(nodes)))
    for (source, target), weight in edge_weights.items():
        transition_matrix[node_index[target], node_index[source]] = weight
    transition_matrix[:, transition_matrix.sum(axis=0) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=0)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix,
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    return dict(zip(nodes, scores))


def test_connected_components_of_long_chain_star_and_isolated_nodes(spark):
    chain = list(range(300))
    star = list(range(300, 400))
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        (400, 400),
        (0, 1),
        (1, 0),
    ]
    nodes_df = make_df(spark, "node bigint", [(node,) for node in range(402)])
    result_df = connected_components(
        nodes_df, make_df(spark, "a bigint, b bigint", edges)
    )
    assert partition(result_df.collect()) == set(
        map(frozenset, [chain, star, [400], [401]])
    )


def test_page_rank_is_within_tolerance_with_hub_rank_sink_and_dangling_nodes(spark):
    rng = Random(1)
    weights = {
        (rng.randrange(20), rng.randrange(20, 30)): rng.randint(1, 9) for _ in range(30)
    }
    weights |= {(0, node): 1 for node in range(1, 20)} | {
        (node, 0): 2 for node in range(1, 25)
    }
    weights |= {(1, 30): 1, (30, 31): 1, (31, 30): 1}
    out_weights = {
        source: sum(weight for (node, _), weight in weights.items() if node == source)
        for source, _ in weights
    }
    edges = [
        (source, target, weight / out_weights[source])
        for (source, target), weight in weights.items()
    ]
    nodes = list(range(34))
    result_df = page_rank(
        make_df(spark, "node bigint", [(node,) for node in nodes]),
        make_df(spark, "source bigint, target bigint, share double", edges),
    )
    scores = dict(result_df.collect())
    assert scores == pytest.approx(compute_exact_page_rank(nodes, weights), rel=1e-3)
    assert sum(scores.values()) == pytest.approx(1)


def test_detects_communities_when_all_owners_share_one_item(spark):
    rng = Random(2)
    communities = [list(range(start, start + 6)) for start in range(0, 30, 6)]
    edges = [
        (owner, item)
        for owner in range(100)
        for item in [*rng.sample(communities[owner % 5], 5), 99]
    ]
    result_df = bipartite_communities(
        make_df(spark, "owner bigint, item bigint", edges)
    )
    assert partition(
        result_df.filter("item != 99").select("item", "community").collect()
    ) == set(map(frozenset, communities))


def test_large_sparse_communities_are_not_fragmented(spark):
    rng = Random(3)
    communities = [list(range(start, start + 40)) for start in range(0, 320, 40)]
    edges = [
        (owner, item)
        for owner in range(400)
        for item in rng.sample(communities[owner % 8], 8)
    ]
    result_df = bipartite_communities(
        make_df(spark, "owner bigint, item bigint", edges)
    )
    assert partition(result_df.select("item", "community").collect()) == set(
        map(frozenset, communities)
    )
    with pytest.raises(RuntimeError, match="not settled"):
        bipartite_communities(
            make_df(spark, "owner bigint, item bigint", edges), max_passes=3
        )
