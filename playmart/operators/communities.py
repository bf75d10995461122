"""Community detection in a bipartite graph of owners and items, such as listeners and artists.

Owners and items are alternately assigned to the community that most increases bipartite modularity: the number
of intra-community edges beyond that expected by chance (Barber and Clark, "Detecting network communities by
propagating labels under constraints", 2009). Moving single nodes leaves many small communities (fragments), so
between passes a whole fragment may be merged into a larger community. Joins use only the edges, and never
expand an owner's items into pairs.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, struct, when

from playmart.operators.graph import NodeIndexer
from playmart.operators.joins import HotKeys, skew_join
from playmart.scratch import materialize

# A community merges into a larger one if the modularity gain exceeds this fraction of its own internal cohesion.
MERGE_STRENGTH = 0.3

# Modularity gains up to this value are treated as rounding error.
_MIN_GAIN = 1e-9

_SIDES = ("owner", "item")


class _Graph:
    """A bipartite graph, stored as edges annotated with both endpoint degrees, plus each side's hot keys."""

    def __init__(self, edges: DataFrame):
        self.size = edges.count()
        self._hubs = {side: HotKeys.count(edges, [side]) for side in _SIDES}
        annotated = edges
        for side in _SIDES:
            annotated = self._attach(
                annotated,
                side,
                edges.groupBy(side).agg(count("*").alias(f"{side}_degree")),
            )
        self._links = materialize(annotated, "links")

    def _attach(self, edges: DataFrame, side: str, nodes: DataFrame) -> DataFrame:
        return skew_join(
            edges, nodes, [side], counted_on=self._hubs[side], repeated=True
        )

    def move(self, side: str, neighbours: DataFrame) -> DataFrame:
        """Assign each node of ``side`` to its highest-gain ``community``, given the other side's assignments."""
        (other_side,) = set(_SIDES) - {side}
        volumes = neighbours.groupBy("community").agg(F.sum("degree").alias("volume"))
        labels = skew_join(
            neighbours.select(other_side, "community"),
            volumes,
            ["community"],
            repeated=True,
        )
        gain = col("count") - col("degree") * (col("volume") / self.size)
        assignments = (
            self._attach(self._links, other_side, labels)
            .groupBy(side, col(f"{side}_degree").alias("degree"), "community", "volume")
            .count()
            .groupBy(side, "degree")
            .agg(F.max(struct(gain.alias("gain"), "community")).alias("best"))
        )
        return materialize(assignments.select(side, "degree", "best.*"), f"{side}s")

    def merge_fragments(self, owners: DataFrame, items: DataFrame) -> DataFrame:
        """Return the items with each low-cohesion community merged into the larger one with the highest gain."""
        edges = self._attach(
            self._links, "owner", owners.select("owner", col("community").alias("a"))
        )
        edges = self._attach(
            edges, "item", items.select("item", col("community").alias("b"))
        )
        symmetric = array(
            struct("a", "b"), struct(col("b").alias("a"), col("a").alias("b"))
        )
        edge_counts = pairs = materialize(
            edges.select(inline(symmetric)).groupBy("a", "b").count(), "ties"
        )

        degree = col("degree").cast("double")
        zero = lit(0.0)
        degrees = owners.select("community", degree, zero).union(
            items.select("community", zero, degree)
        )
        volume = struct(*(F.sum(side).alias(side) for side in _SIDES))
        volumes = degrees.toDF("community", *_SIDES).groupBy("community").agg(volume)
        for end in "ab":
            pairs = skew_join(
                pairs,
                volumes.toDF(end, f"volume_{end}"),
                [end],
                counted_on=edge_counts,
                repeated=True,
            )

        a, b = col("volume_a"), col("volume_b")
        gain = (
            col("count") - (a["owner"] * b["item"] + b["owner"] * a["item"]) / self.size
        )
        volume_diff = b["owner"] + b["item"] - a["owner"] - a["item"]
        b_is_larger = (volume_diff > 0) | ((volume_diff == 0) & (col("b") > col("a")))
        merges = (
            pairs.groupBy(col("a").alias("community"))
            .agg(
                F.max(when(col("a") == col("b"), gain / 2).otherwise(0)).alias(
                    "cohesion"
                ),
                F.max(
                    when(
                        b_is_larger, struct(gain.alias("gain"), col("b").alias("into"))
                    )
                ).alias("best"),
            )
            .filter(col("best.gain") > MERGE_STRENGTH * col("cohesion"))
            .select("community", "best.into")
        )
        merged = skew_join(items, merges, ["community"], "left", repeated=True)
        return materialize(
            merged.select(
                "item", "degree", coalesce("into", "community").alias("community")
            ),
            "items",
        )


def bipartite_communities(edges: DataFrame, max_passes: int = 500) -> DataFrame:
    """Cluster items that share owners into communities. Edges are distinct pairs of ``owner`` and ``item``.

    Returns each ``item`` with its ``degree`` and its ``community``, which is labelled with an item id. Iterates
    until modularity stops improving, and raises ``RuntimeError`` if it does not converge within ``max_passes``.
    """
    indexer = NodeIndexer(edges.select("item").distinct())
    edges = materialize(indexer.numbered(edges, "item"), "edges")
    graph = _Graph(edges)
    items = best = (
        edges.groupBy("item")
        .agg(count("*").alias("degree"))
        .withColumn("community", col("item"))
    )
    best_gain = -math.inf
    for pass_no in range(max_passes):
        owners = graph.move("owner", items)
        items = graph.move("item", owners)
        gain = items.agg(F.sum("gain")).first()[0] or 0.0
        if gain > best_gain + _MIN_GAIN * graph.size:
            best, best_gain = items, gain
        elif pass_no > 1:
            return materialize(
                indexer.named(
                    best.select("item", "degree", "community"), "item", "community"
                ),
                "items",
            )
        # Skip merging on the first pass: nearly all communities are fragments, and their edges are mostly noise.
        if pass_no > 0:
            items = graph.merge_fragments(owners, items)
    raise RuntimeError(f"The communities have not settled after {max_passes} passes.")
