"""Detect and remove benchmark contamination in training documents.

Benchmark items are tokenized into words and indexed in a suffix automaton. Each document is streamed through it
while tracking the longest match. A match counts once it reaches the window size or covers an entire shorter
item. Words are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased.
"""

import math
import re
from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator, Sequence

from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, lit, sha2, size, struct

from playmart.llm.frames import unique_column_name, utf8, with_text
from playmart.llm.spans import SPANS_TYPE, Span, merge_spans, split_around_spans
from playmart.llm.suffix_automaton import START_STATE, SuffixAutomaton
from playmart.llm.tasks import row_by_row, with_computed_columns
from playmart.operators.joins import skew_join
from playmart.operators.keyed import union_all
from playmart.scratch import materialize

WINDOW_WORDS = 10

# Maximum benchmark text per automaton. An automaton uses about 60 times its input size in memory.
BYTES_PER_AUTOMATON = 4 << 20

_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
_WORD = re.compile(rb"[^ ]+")


def _words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


class ItemMatcher:
    """Matches windows of benchmark items: any ``window`` consecutive words, or the entire item if it is shorter."""

    def __init__(self, items: Iterable[tuple[Hashable, bytes]], window: int):
        tokenized = [
            (item_id, words)
            for item_id, text in items
            if (words := _words(bytes(text)))
        ]
        self._automaton = automaton = SuffixAutomaton(words for _, words in tokenized)
        self._shortest = min([window, *(len(words) for _, words in tokenized)])

        # Each state has at most one window: its substrings differ in length, and a full item is always the longest.
        self._window_length = [min(length, window) for length in automaton.length]
        states_by_length = sorted(
            range(1, len(automaton.length)), key=automaton.length.__getitem__
        )
        window_state = list(range(len(automaton.length)))
        for state in states_by_length:
            if automaton.length[automaton.link[state]] >= window:
                window_state[state] = window_state[automaton.link[state]]
        items_by_state = defaultdict(set)
        for item_id, words in tokenized:
            for _, state, _ in automaton.longest_matches(
                words, min(window, len(words))
            ):
                items_by_state[window_state[state]].add(item_id)
        self._items = {
            state: tuple(item_ids - {None})
            for state, item_ids in items_by_state.items()
        }

        # For each state, the nearest suffix-link ancestor (including itself) that contains a window.
        self._nearest = [START_STATE] * len(automaton.length)
        for state in states_by_length:
            self._nearest[state] = (
                state if state in self._items else self._nearest[automaton.link[state]]
            )

    def find(self, words: Sequence[bytes]) -> tuple[list[Span], set]:
        """Return the matched word spans and the ids of the matching benchmark items."""
        spans, matched_states = [], set()
        for end, state, match_length in self._automaton.longest_matches(
            words, self._shortest
        ):
            while (state := self._nearest[state]) != START_STATE:
                if self._window_length[state] <= match_length:
                    spans.append((end - self._window_length[state], end))
                    matched_states.add(state)
                state = self._automaton.link[state]
        return merge_spans(spans), {
            item_id for state in matched_states for item_id in self._items[state]
        }


def _broadcast_matchers(
    benchmark: DataFrame, window: int, max_bytes: int
) -> Iterator[tuple[Broadcast, bool]]:
    """Yield (broadcast matcher, is_last) for each size-limited chunk of the benchmark."""
    items = benchmark.select("item_id", utf8().alias("text"))
    total_bytes = items.agg(F.sum(F.length("text"))).first()[0] or 0
    broadcast = benchmark.sparkSession.sparkContext.broadcast
    chunk = []
    chunk_bytes = 0
    for item in items.repartition(
        max(math.ceil(total_bytes / max_bytes), 1)
    ).toLocalIterator():
        if chunk and chunk_bytes + len(item.text) > max_bytes:
            yield broadcast(ItemMatcher(chunk, window)), False
            chunk, chunk_bytes = [], 0
        chunk.append(item)
        chunk_bytes += len(item.text)
    yield broadcast(ItemMatcher(chunk, window)), True


def _find_matches(docs: DataFrame, matcher: Broadcast, id_type: str) -> DataFrame:
    """Return one matcher's ``spans`` and ``items`` for each matching text, keyed by the text's ``digest``."""

    def scan(text: bytes) -> tuple:
        spans, item_ids = matcher.value.find(_words(text))
        return spans, sorted(item_ids)

    scanned = with_computed_columns(
        docs.select("text"),
        [utf8()],
        row_by_row(scan),
        f"spans {SPANS_TYPE}, items array<{id_type}>",
    )
    hits = scanned.filter(size("spans") > 0).select(
        sha2("text", 256).alias("digest"), "spans", "items"
    )
    return materialize(hits.distinct(), "hits")


def _with_matches(
    docs: DataFrame, benchmark: DataFrame, window: int, max_bytes: int, output_col: str
) -> DataFrame:
    """Add a struct of match results. Runs one pass per benchmark chunk; the last pass merges in earlier results."""
    if window < 1:
        raise ValueError("A window is at least one word long.")
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    partial_hits = []
    for matcher, is_last in _broadcast_matchers(benchmark, window, max_bytes):
        if not is_last:
            partial_hits.append(_find_matches(docs, matcher, id_type))
            matcher.destroy()

    def scan(text: bytes, hits: list[dict] | None) -> tuple:
        words = _words(text)
        spans, item_ids = matcher.value.find(words)
        for hit in hits or ():
            spans = merge_spans(
                spans + [(span["start"], span["end"]) for span in hit["spans"]]
            )
            item_ids.update(hit["items"])
        word_offsets = (
            [
                word.span()
                for word in _WORD.finditer(text.translate(_NORMALIZATION_TABLE))
            ]
            if spans
            else []
        )
        byte_spans = [
            (word_offsets[start][0], word_offsets[end - 1][1]) for start, end in spans
        ]
        cleaned = (
            b"".join(split_around_spans(text, byte_spans)).decode(errors="replace")
            if spans
            else None
        )
        return (
            (
                len(words),
                sum(end - start for start, end in spans),
                sorted(item_ids),
                byte_spans,
                cleaned,
            ),
        )

    df = docs.select(
        struct("*").alias("row"), lit(None).cast("array<int>").alias("hits")
    )
    if partial_hits:
        hits_by_digest = (
            union_all(partial_hits)
            .groupBy("digest")
            .agg(collect_list(struct("spans", "items")).alias("hits"))
        )
        hashed_docs = df.select("row", sha2("row.text", 256).alias("digest"))
        df = skew_join(
            hashed_docs, hits_by_digest, ["digest"], "left", salted_by=["row.doc_id"]
        )
    result_type = f"struct<n_words: long, n_hit: long, item_ids: array<{id_type}>, hit_spans: {SPANS_TYPE}, cleaned: string>"
    scanned = with_computed_columns(
        df,
        [utf8("row.text"), col("hits")],
        row_by_row(scan),
        f"{output_col} {result_type}",
    )
    return scanned.select("row.*", output_col)


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    bytes_per_automaton: int = BYTES_PER_AUTOMATON,
) -> DataFrame:
    """Add ``n_words``, ``n_hit`` (matched word count), the matched ``item_ids`` and ``hit_spans`` (byte offsets).

    The benchmark needs ``item_id`` and ``text`` columns. If it fits in ``bytes_per_automaton``, the documents are
    scanned once with no shuffle. Larger benchmarks are matched in chunks, with the same result.

    Null or empty document and item texts have no words. Items with a null id still match but are omitted from
    ``item_ids``, which is deduplicated. Each document is scanned in full and independently, so duplicate rows and
    null ids are preserved. An empty benchmark matches nothing, and empty input gives empty output.
    """
    match_col = unique_column_name(docs, "found")
    columns = {
        name: col(match_col)[name]
        for name in ("n_words", "n_hit", "item_ids", "hit_spans")
    }
    return (
        _with_matches(docs, benchmark, window, bytes_per_automaton, match_col)
        .withColumns(columns)
        .drop(match_col)
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    max_coverage: float = 0.5,
    bytes_per_automaton: int = BYTES_PER_AUTOMATON,
) -> DataFrame:
    """Remove the spans found by ``mark_contamination`` from ``text``, leaving uncontaminated documents unchanged.

    A document is dropped if its fraction of matched words exceeds ``max_coverage``; 0 drops any with a match.
    It is also dropped if removing a span joins the surrounding words into a new match, so the output has no matches.
    """
    match_col = unique_column_name(docs, "found")
    matches = col(match_col)
    marked = _with_matches(docs, benchmark, window, bytes_per_automaton, match_col)
    filtered = marked.filter(matches["n_hit"] <= max_coverage * matches["n_words"])
    stripped = filtered.select(
        struct("*").alias("document"), "doc_id", matches["cleaned"].alias("text")
    )
    rescanned = _with_matches(
        stripped, benchmark, window, bytes_per_automaton, "joined"
    )
    clean_docs = rescanned.filter(col("joined.n_hit") == 0).select("document.*")
    return with_text(clean_docs, coalesce(matches["cleaned"], "text")).drop(match_col)
