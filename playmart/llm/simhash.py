"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts get fingerprints close in Hamming distance."""

from functools import partial
from itertools import islice, repeat

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from playmart.llm.frames import row_hash, unique_column_name, utf8
from playmart.llm.pigeonring import find_spanning_edges
from playmart.llm.tasks import row_by_row, with_computed_columns
from playmart.operators.graph import connected_components
from playmart.operators.joins import skew_join
from playmart.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

_HASHES_AT_ONCE = 8192


def _fingerprint(text: bytes, shingle_words: int) -> tuple[int]:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    bit_counts, n_hashes = np.zeros(64, np.uint32), 0
    while len(batch := np.fromiter(islice(hashes, _HASHES_AT_ONCE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        n_hashes += len(batch)
    return (
        int.from_bytes(np.packbits(bit_counts > n_hashes // 2), "little", signed=True),
    )


def with_fingerprint(
    docs_df: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add ``fingerprint``, the bitwise majority of the text's shingle hashes, as a signed 64-bit integer.

    Text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``shingle_words`` words is
    treated as a single shingle, and null or blank text has fingerprint 0. Tied bits resolve to 0.
    """
    compute = row_by_row(partial(_fingerprint, shingle_words=shingle_words))
    return with_computed_columns(docs_df, [utf8()], compute, "fingerprint long")


def _row_key() -> Column:
    """Build a sortable composite key from the id and a hash of the text, since ids may be duplicated or null."""
    return struct(
        col("doc_id").isNull().alias("unnamed"),
        coalesce(col("doc_id").cast("long"), lit(0)).alias("id"),
        xxhash64("text", col("text").isNull()).alias("content"),
    )


def _with_representative(
    docs_df: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``leader``, the minimum key in its connected component."""
    keyed_df = with_fingerprint(
        docs_df.select(_row_key().alias("key"), "text"), shingle_words
    )
    keyed_df = materialize(keyed_df.drop("text"), "fingerprints")
    distinct_df = materialize(
        keyed_df.groupBy("fingerprint").agg(F.min("key").alias("first")),
        "distinct-fingerprints",
    )
    edges_df = find_spanning_edges(distinct_df, max_distance)
    labels_df = connected_components(
        edges_df.select(explode(array("a", "b")).alias("node")).distinct(), edges_df
    )
    members_df = distinct_df.join(
        labels_df, col("fingerprint") == col("node"), "left"
    ).select(
        "fingerprint", "first", coalesce("component", "fingerprint").alias("component")
    )
    members_df = materialize(members_df, "members")
    representatives_df = members_df.groupBy("component").agg(
        F.min("first").alias("leader")
    )
    lookup_df = skew_join(members_df, representatives_df, ["component"]).select(
        "fingerprint", "leader"
    )
    return skew_join(keyed_df, lookup_df, ["fingerprint"])


def near_duplicate_groups(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Fingerprints within Hamming distance ``max_distance`` are connected, and grouping is transitive. Fingerprints
    are deduplicated before the search, so any number of exact duplicates costs a single entry.

    Null and blank texts are grouped together. Duplicate rows are preserved, and ``component_id`` is null only if
    every id in the component is null. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    doc_id, component_id = (
        when(~col(key)["unnamed"], col(key)["id"]) for key in ("key", "leader")
    )
    groups_df = _with_representative(docs_df, shingle_words, max_distance)
    return groups_df.select(
        doc_id.alias("doc_id"), "fingerprint", component_id.alias("component_id")
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one full row per near-duplicate group, choosing the lowest id with a deterministic tiebreak."""
    key = unique_column_name(docs_df, "key")
    rank_col = unique_column_name(docs_df, "place")
    groups_df = _with_representative(docs_df, shingle_words, max_distance)
    counts_df = groups_df.groupBy(
        col("key").alias(key), (col("key") == col("leader")).alias("leads")
    ).count()
    duplicate_keys_df = materialize(
        counts_df.filter(~col("leads") | (col("count") > 1)), "contested"
    )
    keyed_df = docs_df.withColumn(key, _row_key())
    # The key set grows with the corpus, so it is never broadcast. A shuffle hash join avoids sorting the texts.
    deduped_df = keyed_df.join(
        duplicate_keys_df.select(key).hint("shuffle_hash"), key, "left_anti"
    )
    if not (tied_keys_df := duplicate_keys_df.filter("leads").select(key)).isEmpty():
        row_number = F.row_number().over(
            Window.partitionBy(key).orderBy(row_hash(docs_df))
        )
        tied_df = keyed_df.join(tied_keys_df, key, "left_semi").withColumn(
            rank_col, row_number
        )
        deduped_df = deduped_df.union(tied_df.filter(col(rank_col) == 1).drop(rank_col))
    return deduped_df.drop(key)
