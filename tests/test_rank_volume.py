"""Test the shuffle volume of PageRank iterations."""

import pytest

from playmart.operators.graph import page_rank
from tests.builders import make_df
from tests.plans import collect_exchanges


@pytest.mark.usefixtures("as_if_large")
def test_page_rank_pass_shuffles_edges_once_without_node_names(spark, written):
    names = [f"artist {n}" for n in range(40)]
    ring_edges = [(names[n - 1], name, 1.0) for n, name in enumerate(names)]
    nodes_df = make_df(spark, "node string", [(name,) for name in names])
    scores_df = page_rank(
        nodes_df,
        make_df(spark, "source string, target string, share double", ring_edges),
    )
    assert dict(scores_df.collect()) == pytest.approx(dict.fromkeys(names, 1 / 40))
    shuffles = collect_exchanges(written[-1:])
    assert [shuffle for shuffle in shuffles if "string" in shuffle.columns] == []
    assert [shuffle.rows for shuffle in shuffles if "share" in shuffle.columns] == [80]
