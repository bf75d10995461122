"""Tests for broadcast usage in community detection iterations."""

from playmart.operators.communities import bipartite_communities
from tests.builders import make_df
from tests.compare import assert_rows
from tests.plans import collect_exchanges


def test_node_moves_avoid_broadcasts_and_break_ties_by_max_item(spark, written):
    edges = [
        (owner, f"{'ab'[owner % 2]}{n}") for owner in range(6) for n in (9, 10, 11)
    ]
    result_df = bipartite_communities(
        make_df(spark, "owner bigint, item string", edges)
    )
    assert_rows(
        result_df,
        [(f"{prefix}{n}", 3, f"{prefix}9") for prefix in "ab" for n in (9, 10, 11)],
    )
    move_dfs = [df for df in written if "gain" in df.columns]
    assert move_dfs and collect_exchanges(move_dfs[-2:], "BroadcastExchange") == []
