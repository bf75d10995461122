import hashlib
import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from playmart.llm.decontamination import ItemMatcher, decontaminate, mark_contamination
from playmart.llm.jobs import benchmark_overlap
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_passed_through,
    assert_same_rows,
    make_df,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id long, text string"
SMALL_VOCAB_TEXTS = st.lists(st.sampled_from("abc"), max_size=25).map(" ".join)


def reference_words(text: str | None) -> tuple[str, ...]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))


def reference_overlaps(
    rows: list[tuple], items: list[tuple], window: int = 10
) -> list[tuple]:
    """Return each document's ID, word count, matched word count and matched item IDs using a full n-gram index."""
    ngram_index, overlaps = {}, []
    for item_id, text in items:
        words = reference_words(text)
        for start in range(max(len(words) - window + 1, 1) if words else 0):
            ngram_index.setdefault(words[start : start + window], set()).add(item_id)
    ngram_sizes = set(map(len, ngram_index))
    for doc_id, text in rows:
        words = reference_words(text)
        matched_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if words[start : start + size] in ngram_index:
                    matched_positions.update(range(start, start + size))
                    matched_ids |= ngram_index[words[start : start + size]]
        overlaps.append(
            (doc_id, len(words), len(matched_positions), sorted(matched_ids - {None}))
        )
    return overlaps


@given(st.lists(SMALL_VOCAB_TEXTS, max_size=8), SMALL_VOCAB_TEXTS, st.integers(1, 6))
def test_matcher_finds_all_ngrams_and_short_items(item_texts, document, window):
    items = list(enumerate(item_texts))
    matcher = ItemMatcher([(item_id, text.encode()) for item_id, text in items], window)
    spans, matched_ids = matcher.find(document.encode().split())
    actual = sum(end - start for start, end in spans), sorted(matched_ids)
    assert actual == reference_overlaps([(0, document)], items, window)[0][2:]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("bytes_per_automaton", [1 << 20, 500])
def test_edge_cases_match_reference_with_and_without_benchmark_sharding(
    spark, bytes_per_automaton
):
    rng = random.Random(0)
    words = generate_text(1, 3000).split()
    items = [
        (item_id, " ".join(words[rng.randrange(100) :][: rng.randint(3, 20)]))
        for item_id in range(15)
    ]
    items += [
        (20, None),
        (21, "?!"),
        (22, "two; words"),
        (None, "ONE"),
        (3, generate_text(3, 12)),
        (3, generate_text(3, 12)),
    ]
    docs = with_conflicting_columns(make_df(spark, EDGE_CASE_ROWS))
    marked = mark_contamination(
        docs,
        make_df(spark, items, ITEM_SCHEMA),
        bytes_per_automaton=bytes_per_automaton,
    )
    assert_same_rows(
        marked.select("doc_id", "n_words", "n_hit", "item_ids"),
        reference_overlaps(EDGE_CASE_ROWS, items),
    )
    assert_passed_through(marked, "n_words")


def test_removes_matched_spans_and_drops_mostly_contaminated_documents(spark):
    rows = [
        (1, "Él said: The  Secret-answer, and left.", 37),
        (2, "the secret answer is", 20),
        (3, None, None),
    ]
    docs = make_df(
        spark, [*rows, (4, "the secret", 10)], "doc_id long, text string, n_chars long"
    )
    cleaned = decontaminate(
        docs, make_df(spark, [(1, "the secret answer")], ITEM_SCHEMA)
    )
    assert_same_rows(
        cleaned,
        [(1, "Él said: , and left.", 20), (3, None, None), (4, "the secret", 10)],
    )


@pytest.mark.parametrize("bytes_per_automaton", [1 << 20, 20])
def test_drops_document_when_span_removal_creates_new_match(spark, bytes_per_automaton):
    items = [(1, "the secret answer"), (2, "one hard question")]
    rows = [
        (1, f"{generate_text(1, 20)} the secret (one hard question) answer"),
        (2, f"{generate_text(2, 20)} the secret (one hard question) stays"),
        (3, generate_text(3, 20)),
        (None, None),
    ]
    docs = with_conflicting_columns(make_df(spark, rows))
    cleaned = decontaminate(
        docs,
        make_df(spark, items, ITEM_SCHEMA),
        bytes_per_automaton=bytes_per_automaton,
    )
    assert_same_rows(
        cleaned.select("doc_id", "text"),
        [(2, f"{generate_text(2, 20)} the secret () stays"), *rows[2:]],
    )
    assert cleaned.columns == docs.columns


def test_empty_tables(spark):
    assert (
        mark_contamination(
            make_df(spark, []), make_df(spark, [(1, "a")], ITEM_SCHEMA)
        ).collect()
        == []
    )
    assert_same_rows(
        decontaminate(make_df(spark, EDGE_CASE_ROWS), make_df(spark, [], ITEM_SCHEMA)),
        EDGE_CASE_ROWS,
    )


def test_benchmark_overlap_reports_every_document(spark, small_dir):
    def hash_ids(item_ids: list[int]) -> str:
        return hashlib.sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest()

    rows = read_table_rows(small_dir, "documents", "doc_id", "text")
    overlaps = reference_overlaps(
        rows, read_table_rows(small_dir, "benchmark", "item_id", "text")
    )
    expected = [
        (doc_id, n_words, n_hit, len(ids), hash_ids(ids), n_hit > 0)
        for doc_id, n_words, n_hit, ids in overlaps
    ]
    assert_same_rows(benchmark_overlap(spark, small_dir), expected)
