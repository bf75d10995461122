"""Connect 64-bit fingerprints within a Hamming distance using the pigeonring principle (Qin and Xiao, 2018).

Split the bits into a ring of m blocks. If two fingerprints differ in at most d bits, there is a starting block
from which every chain of l consecutive blocks has at most l * d / m differing bits. Such a chain has few
possible positions for its first ``MIN_MATCHING_BLOCKS`` identical blocks. Each combination defines a hash table
that buckets fingerprints by those blocks. Candidate pairs in a bucket must pass each chain threshold in turn
before their full Hamming distance is computed.

Buckets too large for one task are split recursively using a ring of their remaining bits, never truncated.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial, reduce
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from playmart.llm.arrays import run_start_mask
from playmart.llm.frames import settle
from playmart.llm.tasks import Columns, map_arrow_partitions
from playmart.session import shuffle_partitions

# At distance 4 this gives 35 tables with 27-bit keys, or about 70 entries per bucket for ten billion fingerprints.
MIN_MATCHING_BLOCKS = 3

MAX_BUCKET_SIZE = 4096

_LINKS_PER_MERGE = 1 << 16


@dataclass(frozen=True)
class Table:
    """A hash table's bucket key bitmask, plus a (bitmask, distance threshold) pair per chain length."""

    shared: int
    chains: tuple[tuple[int, int], ...]


@lru_cache(maxsize=4096)
def ring_tables(shared: int, distance: int) -> tuple[Table, ...]:
    """Return tables that together find every pair within ``distance`` that matches on the ``shared`` bitmask."""
    n_blocks = distance + MIN_MATCHING_BLOCKS
    free_bits = [1 << bit for bit in range(64) if not shared >> bit & 1]
    ring = [
        sum(
            free_bits[
                len(free_bits) * i // n_blocks : len(free_bits) * (i + 1) // n_blocks
            ]
        )
        for i in range(n_blocks)
    ]
    thresholds = [length * distance // n_blocks for length in range(1, n_blocks + 1)]
    viable_combinations = [
        matching_blocks
        for matching_blocks in combinations(range(n_blocks), MIN_MATCHING_BLOCKS)
        if all(
            map(
                int.__le__,
                accumulate(int(i not in matching_blocks) for i in range(n_blocks)),
                thresholds,
            )
        )
    ]
    tables = []
    for start in range(n_blocks):
        chain = ring[start:] + ring[:start]
        checks = list(zip(accumulate(chain), thresholds))
        for matching_blocks in viable_combinations:
            pruning_checks = tuple(
                checks[i] for i in range(n_blocks - 1) if i not in matching_blocks
            )
            tables.append(
                Table(shared | sum(chain[i] for i in matching_blocks), pruning_checks)
            )
    return tuple(tables)


def _table(table_no: int, distance: int) -> Table:
    """Look up a table by its heap-style index in the table tree. The root, table 0, has an empty key bitmask."""
    if table_no == 0:
        return Table(0, ())
    parent, child_idx = divmod(table_no - 1, len(ring_tables(0, distance)))
    return ring_tables(_table(parent, distance).shared, distance)[child_idx]


def _assign_buckets(
    batches: Iterator[pa.RecordBatch], distance: int
) -> Iterator[Columns]:
    for batch in batches:
        parents, fingerprints = (column.to_numpy() for column in batch.columns)
        for parent in np.unique(parents).tolist():
            members = fingerprints[parents == parent]
            tables = ring_tables(_table(parent, distance).shared, distance)
            for table_no, table in enumerate(tables, parent * len(tables) + 1):
                yield np.full(len(members), table_no), (
                    members.view(np.uint64) & table.shared
                ).view(np.int64), members


def _union_roots(roots: np.ndarray, edges: list[np.ndarray]) -> None:
    """Union the endpoints of each edge in place, compressing paths so every node points to its root."""
    endpoints = np.concatenate(edges, axis=1)
    while endpoints.size:
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _link_buckets(
    fingerprints: np.ndarray, n_following: np.ndarray, table: Table, distance: int
) -> np.ndarray:
    """Return each fingerprint's component representative. ``n_following`` counts the later rows in its bucket."""
    bits = fingerprints.view(np.uint64)
    roots = np.arange(len(fingerprints))
    rows = np.arange(len(fingerprints))
    edges = []
    n_buffered = 0
    max_offset = n_following.max(initial=0)
    for offset in range(1, max_offset + 1):
        rows = rows[n_following[rows] >= offset]
        candidates = rows
        diff_bits = bits[rows] ^ bits[rows + offset]
        for chain_mask, threshold in table.chains:
            is_viable = np.bitwise_count(diff_bits & chain_mask) <= threshold
            candidates = candidates[is_viable]
            diff_bits = diff_bits[is_viable]
        candidates = candidates[
            (np.bitwise_count(diff_bits) <= distance)
            & (roots[candidates] != roots[candidates + offset])
        ]
        edges.append(np.stack([candidates, candidates + offset]))
        n_buffered += len(candidates)
        if n_buffered >= _LINKS_PER_MERGE or offset == max_offset:
            _union_roots(roots, edges)
            edges, n_buffered = [], 0
    return fingerprints[roots]


def _rebatch_by_bucket(
    batches: Iterator[pa.RecordBatch], largest: int
) -> Iterator[np.ndarray]:
    """Rebatch sorted entries so each bucket is either in one chunk or in chunks that each exceed ``largest``."""
    buffer = np.zeros((3, 0), np.int64)
    for batch in batches:
        entries = np.concatenate(
            [buffer, [column.to_numpy() for column in batch.columns]], axis=1
        )
        split = np.flatnonzero(run_start_mask(entries[0], entries[1]))[-1]
        if entries.shape[1] - split > 2 * (largest + 1):
            split = entries.shape[1] - (largest + 1)
        buffer = entries[:, split:]
        yield entries[:, :split]
    yield buffer


def _search_buckets(
    batches: Iterator[pa.RecordBatch], distance: int, largest: int
) -> Iterator[Columns]:
    """Yield edges as (0, a, b) and members of oversized buckets as (table_no, a, a)."""
    for tables, buckets, fingerprints in _rebatch_by_bucket(batches, largest):
        starts = np.flatnonzero(run_start_mask(tables, buckets))
        sizes = np.diff(starts, append=len(tables))
        n_following = np.repeat(starts + sizes, sizes) - np.arange(len(tables)) - 1
        bucket_size = np.repeat(sizes, sizes)
        is_searchable = (bucket_size > 1) & (bucket_size <= largest)
        representatives = fingerprints.copy()
        for table_no in np.unique(tables[is_searchable]).tolist():
            mask = is_searchable & (tables == table_no)
            representatives[mask] = _link_buckets(
                fingerprints[mask],
                n_following[mask],
                _table(table_no, distance),
                distance,
            )
        should_emit = (representatives != fingerprints) | (bucket_size > largest)
        yield np.where(bucket_size > largest, tables, 0)[should_emit], fingerprints[
            should_emit
        ], representatives[should_emit]


def find_spanning_edges(
    distinct_df: DataFrame, distance: int, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return edges (``a``, ``b``) spanning the connected components of ``fingerprint`` pairs within ``distance``.

    Each bucket emits at most one edge per member, regardless of how many of its pairs match.
    """
    # A bucket with fewer free bits than blocks cannot be split further, but it never exceeds this size.
    size_limit = max(max_bucket_size, 2 ** (distance + MIN_MATCHING_BLOCKS))
    pending_df = distinct_df.select(lit(0).alias("table_no"), "fingerprint")
    edge_dfs = []
    while not edge_dfs or not pending_df.isEmpty():
        entries_df = map_arrow_partitions(
            pending_df,
            partial(_assign_buckets, distance=distance),
            "table_no long, bucket long, a long",
        )
        partitioned_df = entries_df.repartition(
            shuffle_partitions(distinct_df.sparkSession), "table_no", "bucket"
        )
        search_fn = partial(_search_buckets, distance=distance, largest=size_limit)
        results_df = map_arrow_partitions(
            partitioned_df.sortWithinPartitions("table_no", "bucket"),
            search_fn,
            "table_no long, a long, b long",
        )
        results_df = settle(results_df, "links")
        edge_dfs.append(results_df.filter(col("table_no") == 0).select("a", "b"))
        pending_df = results_df.filter(col("table_no") > 0).select("table_no", "a")
    return reduce(DataFrame.union, edge_dfs)
