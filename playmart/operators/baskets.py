"""Exact frequent item pair mining for baskets of any size."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    lit,
    sort_array,
    struct,
    when,
)

from playmart.operators.joins import pair_join, skew_join
from playmart.operators.keyed import top_per_key
from playmart.scratch import materialize


def _split_largest_baskets(
    basket_items: DataFrame, min_support: int
) -> tuple[DataFrame, DataFrame]:
    """Return the frequent items and their basket memberships, excluding each item's largest baskets.

    For each item, ``baskets`` is its basket count and ``largest`` holds its last ``min_support - 1`` baskets,
    ordered by size and then id.
    """
    sizes = basket_items.groupBy("basket").agg(count("*").alias("size"))
    with_sizes = skew_join(basket_items, sizes, ["basket"]).select(
        "item", struct("size", "basket").alias("place")
    )
    with_sizes = materialize(with_sizes, "baskets")
    largest = (
        top_per_key(with_sizes, ["item"], [desc("place")], min_support - 1)
        .groupBy("item")
        .agg(sort_array(collect_list("place")).alias("largest"))
    )
    frequent = (
        basket_items.groupBy("item")
        .agg(count("*").alias("baskets"))
        .filter(col("baskets") >= min_support)
    )
    items = materialize(frequent.join(largest, "item"), "items")
    cutoffs = items.select("item", col("largest")[0].alias("cut"))
    prefixes = skew_join(
        with_sizes, cutoffs, ["item"], "left_semi", where=col("place") < col("cut")
    )
    return items, prefixes.select("place.basket", "item")


def frequent_pairs(basket_items: DataFrame, min_support: int) -> DataFrame:
    """Find item pairs that occur in at least ``min_support`` baskets, given ``basket`` and ``item`` columns.

    Returns ``item_a`` and ``item_b`` in sorted order, their shared basket count (``together``), each item's
    basket count (``baskets_a``, ``baskets_b``) and their ``lift``.

    Uses prefix filtering: the smallest basket that a frequent pair shares cannot be among the
    ``min_support - 1`` largest of either item. Each item is therefore removed from its largest baskets
    before candidate generation, which completely prunes a basket much larger than the rest. The excluded
    baskets are then checked for the candidate pairs only, so the counts stay exact.
    """
    if min_support < 2:
        raise ValueError("min_baskets must be at least 2")
    basket_items = materialize(
        basket_items.select("basket", "item").distinct(), "members"
    )
    items, prefixes = _split_largest_baskets(basket_items, min_support)

    def add_suffix(df: DataFrame, suffix: str) -> DataFrame:
        return df.withColumnsRenamed(
            {name: f"{name}_{suffix}" for name in ("item", "baskets", "largest")}
        )

    is_ordered = col("item_a") < col("item_b")
    cooccurrences = pair_join(
        add_suffix(prefixes, "a"), add_suffix(prefixes, "b"), ["basket"], is_ordered
    )
    candidates = cooccurrences.groupBy("item_a", "item_b").agg(
        count("*").alias("together")
    )
    for suffix in "ab":
        candidates = skew_join(
            candidates,
            add_suffix(items, suffix),
            [f"item_{suffix}"],
            counted_on=add_suffix(basket_items, suffix),
        )

    # Every shared basket not yet counted is among the largest baskets of the item with the lower cutoff.
    a_has_lower_cutoff = col("largest_a")[0] <= col("largest_b")[0]
    candidates = candidates.withColumns(
        {
            "uncounted": when(a_has_lower_cutoff, col("largest_a")).otherwise(
                col("largest_b")
            )["basket"],
            "item": when(a_has_lower_cutoff, col("item_b")).otherwise(col("item_a")),
        }
    ).drop("largest_a", "largest_b")
    memberships = basket_items.withColumn("found", lit(1))
    for index in range(min_support - 1):
        remaining_checks = min_support - 2 - index
        probes = materialize(
            candidates.withColumn("basket", col("uncounted")[index]), "candidates"
        )
        candidates = (
            skew_join(probes, memberships, ["basket", "item"], "left")
            .withColumn("together", col("together") + coalesce("found", lit(0)))
            .filter(col("together") + remaining_checks >= min_support)
            .drop("found")
        )

    num_baskets = basket_items.agg(count_distinct("basket")).scalar()
    lift = (
        col("together").cast("double")
        * num_baskets
        / (col("baskets_a").cast("double") * col("baskets_b"))
    )
    return candidates.select(
        "item_a", "item_b", "together", "baskets_a", "baskets_b", lift.alias("lift")
    )
