"""Graph algorithms as iterative joins. Each pass is materialized to scratch, so a lost executor costs one pass."""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from playmart.functions.nulls import all_present
from playmart.operators.joins import HotKeys, skew_join
from playmart.operators.ordered import with_sequential_id
from playmart.scratch import materialize
from playmart.session import fits_broadcast

# Number of PageRank steps between convergence checks.
STEPS_PER_PASS = 5


class NodeIndexer:
    """Map the distinct nodes of a one-column DataFrame to order-preserving indices that are cheap to shuffle."""

    def __init__(self, nodes: DataFrame):
        sorted_nodes = (
            nodes.toDF("_name")
            .repartitionByRange("_name")
            .sortWithinPartitions("_name")
        )
        self._pairs = with_sequential_id(sorted_nodes, "_number")

    def _translate(
        self, df: DataFrame, columns: Sequence[str], from_col: str, to_col: str
    ) -> DataFrame:
        translated = df
        for column in columns:
            lookup = self._pairs.withColumnRenamed(from_col, column)
            joined = skew_join(translated, lookup, [column], "left", counted_on=df)
            translated = joined.withColumn(column, col(to_col)).drop(to_col)
        return translated

    def numbered(self, df: DataFrame, *columns: str) -> DataFrame:
        """Replace the node ids in ``columns`` with their indices."""
        return self._translate(df, columns, "_name", "_number")

    def named(self, df: DataFrame, *columns: str) -> DataFrame:
        """Replace the indices in ``columns`` with the original node ids."""
        return self._translate(df, columns, "_number", "_name")


def _select_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Select the node that each node merges ``into``: itself or a neighbour, whichever has the lowest hash."""
    hashes = (
        struct(xxhash64(lit(seed), end).alias("lot"), col(end).alias("node"))
        for end in "ab"
    )
    endpoints = edges.select(
        explode(array("a", "b")).alias("merged"), least(*hashes).alias("lowest")
    )
    return endpoints.groupBy("merged").agg(F.min("lowest")["node"].alias("into"))


def _apply_merges(
    df: DataFrame, column: str, merges: DataFrame, counted_on: DataFrame
) -> DataFrame:
    joined = skew_join(
        df,
        merges.withColumnRenamed("merged", column),
        [column],
        "left",
        counted_on=counted_on,
    )
    return joined.withColumn(column, coalesce("into", column)).drop("into")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by one of its nodes. Edges connect ``a`` and ``b``.

    Each pass merges every node into the neighbour with the smallest hash, which contracts the graph by a
    constant factor regardless of topology (Bögeholz et al., "In-database connected component analysis",
    2020). Even a long chain converges in a logarithmic number of passes, each smaller than the previous one.
    """
    labels = nodes.select("node", col("node").alias("component"))
    for pass_no in count():
        non_loop_edges = edges.filter(col("a") != col("b"))
        edges = non_loop_edges.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        ).distinct()
        edges = materialize(edges, "edges")
        if edges.isEmpty():
            return labels
        merges = _select_merge_targets(edges, pass_no)
        labels = _apply_merges(labels, "component", merges, labels)
        if not fits_broadcast(merges):
            labels = materialize(labels, "components")
        edges = _apply_merges(
            _apply_merges(edges, "a", merges, edges), "b", merges, edges
        )


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``, with a relative error of at most ``tolerance``.

    Edges have a ``source``, a different ``target`` and the ``share`` of the source's score that they carry.
    A dangling node (one with no outgoing edges) distributes its score over all nodes.

    The iteration solves ``rank = 1 + damping * inflow``, whose solution is proportional to the scores and
    needs no global sum between steps. If a step changes no rank by more than ``e``, every rank is within
    a factor of ``1 +- e`` of that solution, so the tolerance is a guaranteed bound.
    """
    indexer = NodeIndexer(nodes.select("node"))
    edges = materialize(
        indexer.numbered(edges.select("source", "target", "share"), "source", "target"),
        "edges",
    )
    # A zero-weight self-loop keeps each node in the table and carries its previous rank forward. Its share is
    # null for dangling nodes.
    source_nodes = edges.select(
        col("source").alias("node"), lit(0.0).alias("share")
    ).distinct()
    self_loops = indexer.numbered(nodes.select("node"), "node").join(
        source_nodes, "node", "left"
    )
    links = self_loops.withColumn("target", col("node")).unionByName(
        edges.withColumnRenamed("source", "node")
    )
    # All steps of a pass read the same rows and columns of the links, so they reuse a single shuffle.
    links = materialize(links, "links").filter(all_present("node", "target"))
    hot_keys = HotKeys.count(links, ["node"])
    rank = col("rank")
    is_self_loop = col("node") == col("target")

    def update_ranks(ranks: DataFrame) -> DataFrame:
        contributions = skew_join(
            links,
            ranks.select("node", "rank"),
            ["node"],
            counted_on=hot_keys,
            repeated=True,
        )
        return (
            contributions.groupBy("target")
            .agg(
                (1 + damping * F.sum(rank * coalesce("share", lit(0.0)))).alias("rank"),
                F.max(when(is_self_loop, rank)).alias("previous"),
                F.count(when(is_self_loop, col("share"))).alias("sends"),
            )
            .withColumnRenamed("target", "node")
        )

    ranks = links.filter(is_self_loop).select(
        "node", lit(1 / (1 - damping)).alias("rank")
    )
    while True:
        for _ in range(STEPS_PER_PASS):
            ranks = update_ranks(ranks)
        ranks = materialize(ranks, "ranks")
        num_nodes, total_rank, propagated_rank, max_delta = ranks.agg(
            F.count("*"),
            F.sum(rank),
            F.sum(rank * col("sends")),
            F.max(F.abs(rank - col("previous"))),
        ).first()
        # Normalizing by the total rank can double the error.
        if not num_nodes or max_delta <= tolerance / (2 + tolerance):
            return indexer.named(
                ranks.select("node", (rank / (total_rank or 1.0)).alias("score")),
                "node",
            )
        # The total rank converges slowest, so rescale it to the value that the solution must have.
        ranks = ranks.withColumn(
            "rank", rank * (num_nodes / (total_rank - damping * propagated_rank))
        )
