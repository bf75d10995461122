"""Exact similarity joins that avoid an all-pairs comparison."""

from collections.abc import Iterable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    bit_count,
    bit_xor,
    call_function,
    col,
    explode,
    floor,
    greatest,
    least,
    levenshtein,
    lit,
    pmod,
    split,
    struct,
    substr,
    xxhash64,
)

from playmart.operators.joins import pair_join, skew_join
from playmart.operators.ordered import with_row_number
from playmart.scratch import materialize


def _hash_to_bit(value: Column) -> Column:
    """Hash to one of 64 bits. Two collections' XOR masks differ by at most one bit per unshared element."""
    return call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(F.hash(value), lit(64))
    )


def _char_parity_mask(text_col: str) -> Column:
    chars = array_remove(split(text_col, ""), "")
    return aggregate(
        chars,
        lit(0).cast("bigint"),
        lambda mask, char: mask.bitwiseXOR(_hash_to_bit(char)),
    )


def _explode_segment_hashes(
    df: DataFrame,
    text_col: str,
    num_segments: int,
    specs: Iterable[tuple[int, int, int]],
) -> DataFrame:
    """Explode each row into one row per segment spec, with the hash of that segment of ``text_col``.

    A spec ``(segment_no, length_delta, shift)`` uses the bounds of segment ``segment_no`` in a string that is
    ``length_delta`` characters shorter, offset by ``shift`` characters.
    """
    segment_no, length_delta, shift = (col("_cut")[index] for index in range(3))
    length = F.length(text_col) - length_delta
    start, end = (
        floor(length * boundary / num_segments).cast("int")
        for boundary in (segment_no, segment_no + 1)
    )
    segment_hash = xxhash64(
        length, segment_no, substr(col(text_col), start + 1 + shift, end - start)
    )
    exploded_specs = explode(lit([list(spec) for spec in specs]))
    return (
        df.withColumn("_cut", exploded_specs)
        .withColumn("_segment", segment_hash)
        .drop("_cut")
    )


def edit_distance_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    text_cols: tuple[str, str],
    max_edits: int,
) -> DataFrame:
    """Join on ``keys`` where ``text_cols`` are within ``max_edits`` edits, and add the Levenshtein ``distance``.

    Each right string is split into ``max_edits + 1`` segments, so at least one must be unchanged and near
    its original position (Li et al., "Pass-Join", 2011). Only strings that share such a segment are compared.
    The result may contain duplicate pairs, one for each matching segment position.
    """
    left_col, right_col = text_cols
    num_segments = max_edits + 1
    index_specs = [(segment_no, 0, 0) for segment_no in range(num_segments)]
    # At least one unchanged segment has, on each side, no more edits than segments, which bounds the shift.
    probe_specs = [
        (segment_no, length_delta, shift)
        for segment_no in range(num_segments)
        for length_delta in range(-max_edits, max_edits + 1)
        for shift in range(-segment_no, segment_no + 1)
        if abs(length_delta - shift) <= max_edits - segment_no
    ]
    left = _explode_segment_hashes(
        left.withColumn("_asked_bits", _char_parity_mask(left_col)),
        left_col,
        num_segments,
        probe_specs,
    )
    right = _explode_segment_hashes(
        right.withColumn("_known_bits", _char_parity_mask(right_col)),
        right_col,
        num_segments,
        index_specs,
    )
    # An edit flips at most two bits, so most strings that share only a prefix skip the Levenshtein check.
    is_candidate = (
        bit_count(col("_asked_bits").bitwiseXOR(col("_known_bits"))) <= 2 * max_edits
    )
    distance = levenshtein(left_col, right_col, max_edits)
    joined = pair_join(left, right, [*keys, "_segment"], is_candidate & (distance >= 0))
    return joined.drop("_segment", "_asked_bits", "_known_bits").withColumn(
        "distance", distance
    )


def _meets_ratio(count: Column, min_ratio: Fraction, total: Column) -> Column:
    return count * min_ratio.denominator >= total * min_ratio.numerator


def _find_candidate_pairs(
    members: DataFrame, threshold: Fraction, min_size: int
) -> DataFrame:
    """Return the (smaller, larger) set pairs that pass the prefix, positional and bitmap filters."""
    bitmap = bit_xor(_hash_to_bit(col("item"))).alias("bitmap")
    set_stats = members.groupBy("owner").agg(F.count("*").alias("size"), bitmap)
    with_frequency = skew_join(
        members, members.groupBy("item").agg(F.count("*").alias("owners")), ["item"]
    )
    ranked = with_row_number(with_frequency, ["owner"], ["owners", "item"])
    ranked = skew_join(
        ranked, set_stats.filter(col("size") >= min_size), ["owner"], counted_on=members
    )

    # The overlap of two sets is at most ``rest``, the size of the suffix starting at their rarest shared item.
    suffix_size, size = col("rest"), col("size")
    prefixes = ranked.select(
        "item", "owner", "size", "bitmap", (size - col("position") + 1).alias("rest")
    )
    prefixes = materialize(
        prefixes.filter(_meets_ratio(suffix_size, threshold, size)), "prefixes"
    )

    def build_join_side(df: DataFrame, alias: str) -> DataFrame:
        return df.select("item", struct("size", "owner", "bitmap", "rest").alias(alias))

    small, large = col("small"), col("large")
    total_size = small["size"] + large["size"]
    min_overlap_ratio = threshold / (1 + threshold)
    min_symmetric_diff = bit_count(small["bitmap"].bitwiseXOR(large["bitmap"]))
    is_candidate = (
        (small < large)
        & _meets_ratio(
            least(small["rest"], large["rest"]), min_overlap_ratio, total_size
        )
        & _meets_ratio(
            total_size - min_symmetric_diff, 2 * min_overlap_ratio, total_size
        )
    )
    short_prefixes = prefixes.filter(
        _meets_ratio(suffix_size, 2 * min_overlap_ratio, size)
    )
    pairs = pair_join(
        build_join_side(prefixes, "large"),
        build_join_side(short_prefixes, "small"),
        ["item"],
        is_candidate,
    )
    return pairs.select(
        "small.owner", large["owner"].alias("other"), total_size.alias("sizes")
    ).distinct()


def find_similar_sets(
    members: DataFrame, threshold: Fraction, min_size: int = 1
) -> DataFrame:
    """Find all pairs of sets with a Jaccard similarity of at least ``threshold``.

    ``members`` must hold distinct (``owner``, ``item``) pairs and is scanned several times.
    Returns ``owner_a`` < ``owner_b``, the number of ``shared`` items and the ``similarity``.

    Similar sets must share one of their rarest items, so only those prefixes are joined and very frequent
    items generate no candidates (Xiao et al., "PPJoin", 2008). Filters on size, position and a 64-bit
    parity bitmap prune most pairs during the join; the rest are verified by counting their exact overlap.
    """
    candidates = materialize(
        _find_candidate_pairs(members, threshold, min_size), "candidates"
    )
    intersection_size = col("count")
    union_size = col("sizes") - col("count")
    return (
        pair_join(members, candidates, ["owner"])
        .join(
            members.withColumnRenamed("owner", "other"), ["other", "item"], "left_semi"
        )
        .groupBy("owner", "other", "sizes")
        .count()
        .filter(_meets_ratio(intersection_size, threshold, union_size))
        .select(
            least("owner", "other").alias("owner_a"),
            greatest("owner", "other").alias("owner_b"),
            intersection_size.alias("shared"),
            (intersection_size / union_size).alias("similarity"),
        )
    )
