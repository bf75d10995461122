import random
import re
from collections.abc import Iterable
from itertools import combinations, combinations_with_replacement

import pytest
from xxhash import xxh64_intdigest

from playmart.llm.jobs import simhash_groups
from playmart.llm.pigeonring import ring_tables, find_spanning_edges
from playmart.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_passed_through,
    assert_same_rows,
    make_df,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, 1)) if words
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def reference_components(
    fingerprints: set[int], distance: int = 4
) -> dict[int, frozenset]:
    edges = (
        pair
        for pair in combinations(fingerprints, 2)
        if (pair[0] ^ pair[1]).bit_count() <= distance
    )
    return connected_components(fingerprints, edges)


def reference_groups(rows: list[tuple]) -> list[tuple]:
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    components = reference_components({fp for _, fp in doc_fingerprints})
    return [
        (
            doc_id,
            fp,
            min(
                (
                    other_id
                    for other_id, other_fp in doc_fingerprints
                    if other_fp in components[fp] and other_id is not None
                )
            ),
        )
        for doc_id, fp in doc_fingerprints
    ]


@pytest.mark.parametrize("distance", range(6))
def test_ring_tables_cover_every_distribution_of_differing_bits(distance):
    tables = ring_tables(0, distance)
    n_segments = distance + 3
    for segments in combinations_with_replacement(range(n_segments), distance):
        diff_bits = sum(
            1 << 64 * segment // n_segments + offset
            for offset, segment in enumerate(segments)
        )
        assert any(
            not diff_bits & table.shared
            and all(
                (diff_bits & mask).bit_count() <= threshold
                for mask, threshold in table.chains
            )
            for table in tables
        )


@pytest.mark.parametrize(("distance", "largest_bucket"), [(4, 4096), (4, 1), (1, 1)])
def test_spanning_edges_match_all_pairs_components_despite_bucket_overflow(
    spark, distance, largest_bucket
):
    rng, fingerprints = random.Random(distance), set()
    for _ in range(30):
        current_fp = rng.getrandbits(64)
        for _ in range(15):
            current_fp ^= sum(
                1 << bit
                for bit in rng.sample(range(64), rng.randint(distance, distance + 1))
            )
            fingerprints.add(current_fp)
    fingerprints |= {current_fp ^ rng.getrandbits(distance * 4 + 8) for _ in range(400)}
    fingerprints_df = make_df(
        spark, [(to_signed_int64(fp),) for fp in fingerprints], "fingerprint long"
    )
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "300")
    try:
        edges = [
            (a % 2**64, b % 2**64)
            for a, b in find_spanning_edges(fingerprints_df, distance, largest_bucket)
            .distinct()
            .collect()
        ]
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert connected_components(fingerprints, edges) == reference_components(
        fingerprints, distance
    )


@pytest.mark.usefixtures("as_if_large")
def test_deduplicates_edge_cases_and_large_duplicate_group(spark):
    near_duplicates = [
        (100 + i, generate_text(7, 900) + f" edit {i % 9}") for i in range(40)
    ]
    rows = EDGE_CASE_ROWS + near_duplicates
    docs_df = with_conflicting_columns(make_df(spark, rows))
    expected = reference_groups(rows)
    assert len({fp for _, fp, canonical_id in expected if canonical_id == 100}) > 1
    assert_same_rows(
        near_duplicate_groups(docs_df),
        [
            (doc_id, to_signed_int64(fp), canonical_id)
            for doc_id, fp, canonical_id in expected
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    canonical_rows = {
        row
        for row, (doc_id, _, canonical_id) in zip(rows, expected)
        if doc_id == canonical_id
    }
    assert_same_rows(deduplicated_df.select("doc_id", "text"), list(canonical_rows))
    assert deduplicated_df.columns == docs_df.columns
    assert_passed_through(deduplicated_df)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(make_df(spark, [])).collect() == []


def test_job_groups_every_document(spark, small_dir):
    expected = reference_groups(
        read_table_rows(small_dir, "documents", "doc_id", "text")
    )
    assert_same_rows(
        simhash_groups(spark, small_dir),
        [(doc_id, f"{fp:016x}", canonical_id) for doc_id, fp, canonical_id in expected],
    )
