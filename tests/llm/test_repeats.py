import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from playmart.llm import anchors, repeats
from playmart.llm.anchors import (
    PASSAGE_SCHEMA,
    plan_hops,
    route_to_owners,
    window_anchors,
)
from playmart.llm.arrays import flat_bytes
from playmart.llm.jobs import repeated_passages
from playmart.llm.repeats import mark_repeats, remove_repeats
from playmart.llm.run_index import RunLengthIndex
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_passed_through,
    assert_same_rows,
    make_df,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)

BYTE_STRINGS = st.lists(
    st.sampled_from([b"a", b"b", b"\x00", b"\xff", b"ab" * 9, b"a" * 130]), max_size=12
).map(b"".join)


def reference_repeat_spans(rows: list[tuple], window: int = 50) -> list[tuple]:
    """Return (doc_id, repeated spans, remaining bytes) per row, using a brute-force index of all byte windows."""
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    results = []
    for doc_id, text in sorted(row for row in encoded_docs if row[0] is not None):
        for start in range(len(text) - window + 1):
            first_doc_by_window.setdefault(text[start : start + window], doc_id)
    for doc_id, text in encoded_docs:
        repeat_mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if (
                doc_id is not None
                and first_doc_by_window[text[start : start + window]] < doc_id
            ):
                repeat_mask[start : start + window] = b"x" * window
        spans = [run.span() for run in re.finditer(b"x+", repeat_mask)]
        results.append(
            (
                doc_id,
                spans,
                bytes(
                    byte
                    for byte, is_repeated in zip(text, repeat_mask)
                    if not is_repeated
                ),
            )
        )
    return results


def assert_repeat_spans(marked_df, rows: list[tuple], window: int = 50) -> None:
    actual = [
        (row.doc_id, list(map(tuple, row.repeated)), row.kept)
        for row in marked_df.collect()
    ]
    assert sorted(actual, key=repr) == sorted(
        reference_repeat_spans(rows, window), key=repr
    )


@given(
    st.lists(BYTE_STRINGS, max_size=4),
    st.lists(BYTE_STRINGS | st.binary(max_size=4), max_size=4),
    st.integers(1, 60),
)
def test_matching_statistics_return_longest_match_lengths(
    indexed_texts, patterns, max_length
):
    index = RunLengthIndex(*flat_bytes(pa.array(indexed_texts, pa.binary())))
    substrings = {
        text[start : start + size]
        for text in indexed_texts
        for start in range(len(text))
        for size in range(max_length + 1)
    }
    expected = [
        sum(
            pattern[start:end] in substrings
            for end in range(start + 1, min(start + max_length, len(pattern)) + 1)
        )
        for pattern in patterns
        for start in range(len(pattern))
    ]
    assert (
        index.matching_statistics(
            *flat_bytes(pa.array(patterns, pa.binary())), max_length
        ).tolist()
        == expected
    )


def test_duplicate_texts_add_at_most_two_runs():
    single_index, duplicated_index = (
        RunLengthIndex(*flat_bytes(pa.array([generate_text(1, 200)] * copies)))
        for copies in (1, 50)
    )
    assert duplicated_index.n_runs <= single_index.n_runs + 2


@pytest.mark.parametrize(
    ("window", "gram"), [(50, 25), (50, 50), (9, 4), (16, 8), (2, 1)]
)
def test_anchor_depends_only_on_its_window(window, gram):
    data = np.frombuffer(generate_text(2, 40).encode(), np.uint8)
    starts = range(len(data) - window + 1)
    expected = [
        window_anchors(data[start : start + window], window, gram, 0)[0]
        for start in starts
    ]
    assert window_anchors(data, window, gram, 0)[: len(starts)].tolist() == expected


def test_repeat_spans_match_reference_on_edge_cases(spark):
    marked_df = mark_repeats(with_conflicting_columns(make_df(spark, EDGE_CASE_ROWS)))
    assert_repeat_spans(marked_df, EDGE_CASE_ROWS)
    assert_passed_through(marked_df, "kept")


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("window", [50, 9])
def test_hot_passage_variants_match_reference_across_tasks_and_indexes(
    spark, monkeypatch, window
):
    monkeypatch.setattr(repeats, "BYTES_PER_INDEX", 3000)
    rng = random.Random(window)
    words = generate_text(5, 60).split()
    rows = [
        (
            doc_id,
            " ".join(
                word if rng.random() > 0.04 else rng.choice(["x", "yé"])
                for word in words
            ),
        )
        for doc_id in rng.sample(range(1000), 300)
    ]
    rows += rows[:1] * 100
    assert_repeat_spans(mark_repeats(make_df(spark, rows), window), rows, window)


@pytest.mark.parametrize(
    ("n_segments", "plan"),
    [(1, (1, 1)), (8192, (1, 8192)), (8193, (2, 91)), (15_000_000, (2, 3873))],
)
def test_plan_hops_adds_hops_to_bound_fan_out(n_segments, plan):
    assert plan_hops(n_segments) == plan


@pytest.mark.parametrize(("fan_out", "hops"), [(7, 2), (4, 3)])
def test_multi_hop_routing_matches_single_hop(spark, monkeypatch, fan_out, hops):
    texts = [
        f"{generate_text(i, 20)} {generate_text(99, 12)} {generate_text(100 + i % 25, 15)}".encode()
        for i in range(60)
    ]
    passages_df = make_df(
        spark,
        [(doc_id, 0, 0, text) for doc_id, text in enumerate(texts)],
        PASSAGE_SCHEMA,
    )
    windows_for_40_segments = 40 * anchors.ANCHORS_PER_SEGMENT * 27 // 2
    single_hop_rows = list(
        map(
            tuple,
            route_to_owners(passages_df, windows_for_40_segments, 50, 25, 0).collect(),
        )
    )
    monkeypatch.setattr(anchors, "MAX_FAN_OUT", fan_out)
    assert plan_hops(40) == (hops, fan_out) and len(single_hop_rows) >= len(texts)
    assert_same_rows(
        route_to_owners(passages_df, windows_for_40_segments, 50, 25, 0),
        single_hop_rows,
    )


def test_edge_cases_match_reference_with_multi_hop_routing(spark, monkeypatch):
    monkeypatch.setattr(anchors, "ANCHORS_PER_SEGMENT", 1000)
    monkeypatch.setattr(anchors, "MAX_FAN_OUT", 4)
    assert_repeat_spans(mark_repeats(make_df(spark, EDGE_CASE_ROWS)), EDGE_CASE_ROWS)


def test_matches_respect_min_length_and_document_boundaries(spark):
    text = "".join(random.Random(0).choices("abcdefgh", k=200))
    rows = [
        (1, text[:100]),
        (2, text[100:]),
        (3, f"<{text[:49]}>"),
        (4, f"({text[:50]})"),
        (5, text[60:140]),
    ]
    bytes_removed = {
        row.doc_id: len(row.text) - len(row.kept)
        for row in mark_repeats(make_df(spark, rows)).collect()
    }
    assert bytes_removed == {1: 0, 2: 0, 3: 0, 4: 50, 5: 0}


def test_removal_preserves_valid_utf8_and_drops_emptied_documents(spark):
    shared_text = "x" * 60
    rows = [
        (1, shared_text + "é", 61),
        (2, "new " + shared_text + "è end", 69),
        (3, shared_text, 60),
        (4, None, None),
        (5, "", 0),
    ]
    deduplicated_df = remove_repeats(
        make_df(spark, rows, "doc_id long, text string, n_chars long")
    )
    assert_same_rows(deduplicated_df, [rows[0], (2, "new  end", 8), rows[3], rows[4]])


def test_empty_input_returns_no_rows(spark):
    assert mark_repeats(make_df(spark, [])).collect() == []


def test_job_reports_every_document(spark, small_dir):
    rows = read_table_rows(small_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for (_, text), (doc_id, spans, remaining) in zip(
            rows, reference_repeat_spans(rows)
        )
    ]
    assert_same_rows(repeated_passages(spark, small_dir), expected)
