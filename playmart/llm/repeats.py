"""Deduplicate passages that appear in an earlier document, using matching statistics over run-length indexes.

Each pass routes candidate duplicate windows to the owner of their anchor (see ``anchors``). A task indexes
the owners' passages and queries the index with passages from later documents. A window with a long enough
match is a duplicate. An unmatched window is absent from its owner but may occur in another later document, so
it is retried in the next pass with the full window as its anchor. That resolves everything but hash collisions.

Hashes only determine where bytes are compared, so the result is exact. A passage that appears in a third of
the corpus is distributed across many tasks, each of which indexes only the earliest copy.
"""

import json
from collections.abc import Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    from_json,
    length,
    lit,
    octet_length,
    pmod,
    sequence,
    substring,
    when,
    xxhash64,
)

from playmart.llm.anchors import BLOCK_BYTES, PASSAGE_SCHEMA, route_to_owners
from playmart.llm.arrays import flat_bytes, concat_ranges, substrings, true_runs
from playmart.llm.frames import settle, unique_column_name, utf8, with_text
from playmart.llm.run_index import RunLengthIndex
from playmart.llm.spans import SPANS_TYPE, merge_spans, split_around_spans
from playmart.llm.tasks import (
    Columns,
    bounded_slices,
    map_arrow_partitions,
    row_by_row,
    with_computed_columns,
)
from playmart.operators.joins import HotKeys
from playmart.session import shuffle_partitions

MIN_LENGTH = 50

# Approximate number of passage bytes (indexed plus queried) processed per index.
BYTES_PER_INDEX = 2 << 20

# Rows with null ``bytes`` are duplicate spans. All other rows are unmatched passages for the next pass.
_MATCH_RESULT_SCHEMA = f"{PASSAGE_SCHEMA}, end long"


def _split_into_passages(docs_df: DataFrame, window: int) -> DataFrame:
    """Split texts into passages overlapping by ``window - 1`` bytes, so no task needs a long text in full."""
    with_id_df = docs_df.filter(col("doc_id").isNotNull())
    texts_df = with_id_df.filter(octet_length("text") >= window).select(
        col("doc_id").cast("long"),
        xxhash64("text").alias("version"),
        utf8().alias("bytes"),
    )
    # Deduplicate when ids are skewed, since rows with the same id and text would all land in one segment.
    if HotKeys.count(with_id_df.select("doc_id"), ["doc_id"]).pieces:
        texts_df = texts_df.distinct()
    starts = explode(sequence(lit(0), length("bytes") - window, lit(BLOCK_BYTES)))
    block = substring("bytes", col("start") + 1, BLOCK_BYTES + window - 1)
    return texts_df.withColumn("start", starts).select(
        "doc_id", "version", col("start").cast("long"), block.alias("bytes")
    )


def _partition_by_group(routed_df: DataFrame) -> DataFrame:
    """Partition by group with owner rows first. Salt hot groups and replicate their owner's passages to every salt."""
    group_key = xxhash64("owner", "block")
    is_owner = col("doc_id") == col("owner")
    hot_keys = HotKeys.count(
        routed_df, ["owner", "block"], weight=length("bytes") / MIN_LENGTH
    ).pieces
    # Map lookups are linear scans, so check set membership first and look up only the hot keys.
    salt_counts = from_json(lit(json.dumps(hot_keys)), "map<string, int>")
    n_salts = when(
        group_key.isin(*hot_keys), salt_counts[group_key.cast("string")]
    ).otherwise(1)
    row_salt = pmod(F.hash("doc_id", "version", "start"), n_salts)
    salts = when(is_owner, sequence(lit(0), n_salts - 1)).otherwise(array(row_salt))
    salted_df = routed_df.select(
        "doc_id",
        "version",
        "start",
        "bytes",
        group_key.alias("group"),
        is_owner.alias("owns"),
        explode(salts).alias("salt"),
    )
    partitioned_df = salted_df.repartition(
        shuffle_partitions(routed_df.sparkSession), "group", "salt"
    )
    return partitioned_df.drop("salt").sortWithinPartitions("group", desc("owns"))


def _rebatch_for_indexing(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.Table]:
    """Rebatch sorted passages into bounded-size tables, carrying over the owner's passages when a group is split."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for chunk in bounded_slices(batch["bytes"], size // 4):
            buffer.append(batch[chunk])
            buffered_bytes += batch["bytes"][chunk].nbytes
            if buffered_bytes >= size:
                yield (table := pa.Table.from_batches(buffer))
                groups = table["group"].to_numpy()
                buffer = table.filter(
                    table["owns"].to_numpy() & (groups == groups[-1])
                ).to_batches()
                buffered_bytes = 0
    if buffered_bytes:
        yield pa.Table.from_batches(buffer)


def _match_against_owners(
    batches: Iterator[pa.RecordBatch], window: int, size: int
) -> Iterator[Columns]:
    """Split passages from later documents into duplicate spans and unmatched remainders.

    Multiple owners can safely share an index, since a window can only occur in its own owner's passages.
    """
    for table in _rebatch_for_indexing(batches, size):
        is_owner = table["owns"].to_numpy()
        index = RunLengthIndex(*flat_bytes(table["bytes"].filter(is_owner).unique()))
        queries = table.filter(~is_owner)
        dict_encoded = queries["bytes"].combine_chunks().dictionary_encode()
        data, offsets = flat_bytes(dict_encoded.dictionary)
        is_duplicate = index.matching_statistics(data, offsets, window) >= window
        is_unmatched = ~is_duplicate
        is_unmatched[
            concat_ranges(
                offsets[1:] - window + 1, np.full(len(offsets) - 1, window - 1)
            )
        ] = False

        pattern_ids = dict_encoded.indices.to_numpy()
        for window_mask in (is_duplicate, is_unmatched):
            run_starts, run_ends = true_runs(window_mask)
            run_offsets = np.searchsorted(run_starts, offsets)
            counts = np.diff(run_offsets)[pattern_ids]
            run_idx, row_idx = concat_ranges(
                run_offsets[pattern_ids], counts
            ), np.repeat(np.arange(len(queries)), counts)
            run_starts = run_starts[run_idx]
            run_ends = run_ends[run_idx] + window - 1
            doc_id, version, start = (
                queries[name].to_numpy()[row_idx]
                for name in ("doc_id", "version", "start")
            )
            shift = start - offsets[pattern_ids[row_idx]]
            remainders = (
                pa.nulls(len(run_idx))
                if window_mask is is_duplicate
                else substrings(data, run_starts, run_ends)
            )
            yield doc_id, version, run_starts + shift, remainders, run_ends + shift


def find_repeated_spans(docs_df: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Return duplicate byte spans (``start``, ``end``), keyed by ``doc_id`` and the text hash ``version``.

    The spans cover exactly the ``min_length``-byte substrings that also occur in a document with a smaller id.
    """
    if min_length < 2:
        raise ValueError("A repeat is at least two bytes long.")
    passages_df = _split_into_passages(docs_df, min_length)
    result_dfs = [passages_df.withColumn("end", col("start")).filter(lit(False))]
    for pass_no in count():
        n_windows = passages_df.agg(F.sum(length("bytes") - min_length + 1)).first()[0]
        if not n_windows:
            return (
                reduce(DataFrame.union, result_dfs)
                .filter(col("bytes").isNull())
                .drop("bytes")
            )
        anchor_length = min_length if pass_no else min_length // 2
        routed_df = settle(
            route_to_owners(
                passages_df, n_windows, min_length, anchor_length, seed=pass_no
            ),
            "routed",
        )
        match_fn = partial(
            _match_against_owners, window=min_length, size=BYTES_PER_INDEX
        )
        result_dfs.append(
            settle(
                map_arrow_partitions(
                    _partition_by_group(routed_df), match_fn, _MATCH_RESULT_SCHEMA
                ),
                "matched",
            )
        )
        passages_df = result_dfs[-1].filter(col("bytes").isNotNull()).drop("end")


def _cut(text: bytes | None, spans: list[list[int]] | None) -> tuple:
    if text is None:
        return (([], None, None),)
    merged_spans = merge_spans(spans)
    parts = split_around_spans(text, merged_spans)
    return (
        (
            merged_spans,
            b"".join(parts),
            "".join(part.decode(errors="ignore") for part in parts),
        ),
    )


def _with_span_removal(docs_df: DataFrame, min_length: int, name: str) -> DataFrame:
    """Add a struct of the merged ``spans`` and the remaining ``bytes`` and ``text`` (null if there are no spans)."""
    id_col, version_col, spans_col = (
        unique_column_name(docs_df, base_name)
        for base_name in ("doc_id", "version", "found")
    )
    spans_df = find_repeated_spans(docs_df, min_length).groupBy(
        col("doc_id").alias(id_col), col("version").alias(version_col)
    )
    spans_df = spans_df.agg(collect_set(array("start", "end")).alias(spans_col))
    joined_df = docs_df.join(
        spans_df,
        (col("doc_id") == col(id_col)) & (xxhash64("text") == col(version_col)),
        "left",
    )
    input_cols = [when(col(spans_col).isNotNull(), utf8()), col(spans_col)]
    output_schema = f"{name} struct<spans: {SPANS_TYPE}, bytes: binary, text: string>"
    return with_computed_columns(
        joined_df, input_cols, row_by_row(_cut), output_schema
    ).drop(id_col, version_col, spans_col)


def mark_repeats(docs_df: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Add ``repeated`` (maximal byte spans duplicated from earlier documents) and ``kept`` (the remaining bytes).

    Earlier means a smaller ``doc_id``, and matching uses the original texts. Duplicates within a document or
    between rows with the same id are retained. Rows with a null id are excluded from both sides of the match.
    Null text has no bytes, long text is searched in full, and empty input yields empty output.
    """
    result_col = unique_column_name(docs_df, "cut")
    output_cols = {
        "repeated": col(result_col)["spans"],
        "kept": coalesce(col(result_col)["bytes"], utf8()),
    }
    return (
        _with_span_removal(docs_df, min_length, result_col)
        .withColumns(output_cols)
        .drop(result_col)
    )


def remove_repeats(docs_df: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Remove the spans found by ``mark_repeats`` from ``text``, plus any partial UTF-8 characters left behind.

    Documents whose text is entirely removed are dropped. Those without duplicates are unchanged, even if null or empty.
    """
    result_col = unique_column_name(docs_df, "cut")
    remaining_df = _with_span_removal(docs_df, min_length, result_col).filter(
        ~col(result_col)["text"].eqNullSafe("")
    )
    return with_text(remaining_df, coalesce(col(result_col)["text"], "text")).drop(
        result_col
    )
