"""Partition passages by content to co-locate identical byte windows without shuffling every window.

A window's anchor is its minimizer: the minimum hash of its n-grams. Identical windows have the same anchor,
and adjacent windows usually do too. An anchor's owner is the document with the lowest id that contains it.
Windows whose anchor appears in no other document cannot be cross-document duplicates and are filtered out. The
rest are grouped by owner. A duplicated passage has a single owner throughout, so it is shuffled as one span.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import pmod, xxhash64

from playmart.executors import ship_library
from playmart.llm.arrays import flat_bytes, run_start_mask, stable_argsort, substrings
from playmart.llm.tasks import arrow_schema, bounded_slices, record_batch
from playmart.session import shuffle_partitions

# A passage is a substring, at byte offset ``start``, of the document identified by ``doc_id`` and ``version``.
PASSAGE_SCHEMA = "doc_id long, version long, start long, bytes binary"
ROUTED_SCHEMA = f"{PASSAGE_SCHEMA}, owner long, block int"

# Owner documents are split into blocks of this size, and each block forms a separate group.
BLOCK_BYTES = 1 << 14

# A task loads one segment at a time: about this many anchors, and at most 16 times as many bytes of text.
ANCHORS_PER_SEGMENT = 500_000

# Maximum number of messages a node sends or receives per hop. Two hops are enough for 400 TB of text.
MAX_FAN_OUT = 8192

_CACHE_BYTES = 1 << 15
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_CLAIM_DTYPE = np.dtype(
    [("anchor", "<u8"), ("owner", "<i8"), ("block", "<i4"), ("shared", "?")]
)
_MESSAGE_SCHEMA = "to int, sender int, claims binary"


def _mix(values: np.ndarray) -> np.ndarray:
    values = values * np.uint64(_HASH_MULTIPLIER)
    values ^= values >> 32
    return values


def window_anchors(
    data: np.ndarray, window: int, ngram_size: int, seed: int
) -> np.ndarray:
    """Return the minimizer (minimum n-gram hash) of the window starting at each byte offset."""
    padded = np.concatenate([data, np.zeros(window + 8, np.uint8)])
    words = np.ndarray(len(data) + window, "<u8", padded, strides=(1,)) << 8 * max(
        8 - ngram_size, 0
    )
    words = _mix(_mix(words + seed))
    n_ngrams = len(data) + window - ngram_size
    hashes = words[:n_ngrams].copy()
    for shift in (min(shift, ngram_size - 8) for shift in range(8, ngram_size, 8)):
        hashes *= np.uint64(_HASH_MULTIPLIER)
        hashes += words[shift : shift + n_ngrams]
    covered = 1
    while covered <= window - ngram_size:
        shift = min(covered, window - ngram_size + 1 - covered)
        hashes = np.minimum(hashes[:-shift], hashes[shift:])
        covered += shift
    return hashes


def _merge_claims(claims: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keep the earliest claim per anchor. Return the merged claims and each input claim's index into them."""
    inverse = (
        pa.array(claims["anchor"])
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )
    merged = np.zeros(inverse.max(initial=-1) + 1, _CLAIM_DTYPE)
    owner = np.full(len(merged), np.iinfo(np.int64).max)
    block = np.full(len(merged), np.iinfo(np.int32).max, np.int32)
    np.minimum.at(owner, inverse, claims["owner"].copy())
    is_owner = claims["owner"] == owner[inverse]
    np.minimum.at(block, inverse[is_owner], claims["block"][is_owner])
    merged["anchor"][inverse], merged["owner"], merged["block"] = (
        claims["anchor"],
        owner,
        block,
    )
    merged["shared"][inverse[claims["shared"] | ~is_owner]] = True
    return merged, inverse


def _decode_claims(messages: pa.Table) -> np.ndarray:
    payloads = messages["claims"].to_pylist() or [b""]
    planes = np.hstack(
        [
            np.frombuffer(payload, np.uint8).reshape(_CLAIM_DTYPE.itemsize, -1)
            for payload in payloads
        ]
    )
    return planes.T.copy().view(_CLAIM_DTYPE).ravel()


def _lookup_anchors(anchors: np.ndarray, resolved: np.ndarray) -> np.ndarray:
    """Return each anchor's index in the resolved claims, or -1 if it is missing."""
    return (
        pc.index_in(pa.array(anchors), pa.array(resolved["anchor"]))
        .fill_null(-1)
        .to_numpy()
    )


def plan_hops(n_segments: int) -> tuple[int, int]:
    """Return the minimum hop count, and the minimum fan-out at that count, to reach ``n_segments`` reducers."""
    hops = next(hops for hops in count(1) if MAX_FAN_OUT**hops >= n_segments)
    return hops, next(fan_out for fan_out in count(1) if fan_out**hops >= n_segments)


@dataclass(frozen=True)
class _Router:
    """Resolves anchor ownership: segments emit claims, reducers pick the owners, and passages are split by owner.

    Claims reach their reducer in hops, as in a butterfly network, and resolved claims return along the same path.
    Each node deduplicates by anchor before forwarding, so no node receives more than ``fan_out`` claims per
    anchor, even for a hot key that appears in every document.
    """

    window: int
    gram: int
    seed: int
    fan_out: int
    parcel_schema: pa.Schema
    routed_schema: pa.Schema

    def _stretches(self, passages: pa.Array) -> Iterator[np.ndarray]:
        """Yield rows (passage index, start window, end window, anchor) for runs of windows with the same anchor."""
        data, offsets = flat_bytes(passages)
        for chunk in bounded_slices(passages, _CACHE_BYTES):
            bounds = offsets[chunk.start : chunk.stop + 1] - offsets[chunk.start]
            anchors = window_anchors(
                data[offsets[chunk.start] : offsets[chunk.stop]],
                self.window,
                self.gram,
                self.seed,
            )
            window_stops = bounds[1:] - self.window + 1
            splits = np.append(run_start_mask(anchors), True)
            splits[bounds] = splits[window_stops] = True
            splits = np.flatnonzero(splits)
            passage_idx = np.repeat(
                np.arange(len(window_stops)), np.diff(np.searchsorted(splits, bounds))
            )
            in_bounds = splits[:-1] < window_stops[passage_idx]
            passage_idx = passage_idx[in_bounds]
            starts = splits[:-1][in_bounds]
            ends = splits[1:][in_bounds]
            base = bounds[passage_idx]
            yield np.stack(
                [
                    passage_idx + chunk.start,
                    starts - base,
                    ends - base,
                    anchors[starts].view(np.int64),
                ]
            )

    def _parcels(
        self, claims: np.ndarray, targets: np.ndarray, sender: int
    ) -> pa.Table:
        """Serialize claims into one message per target node, using byte planes for better shuffle compression."""
        order = stable_argsort(targets)
        starts = np.flatnonzero(run_start_mask(targets[order]))
        rows = (
            claims.view(np.uint8).reshape(-1, _CLAIM_DTYPE.itemsize).take(order, axis=0)
        )
        payloads = [group.T.tobytes() for group in np.split(rows, starts)[1:]]
        return pa.table(
            record_batch(
                [targets[order][starts], [sender] * len(starts), payloads],
                self.parcel_schema,
            )
        )

    def _pass_on(self, claims: np.ndarray, node_id: int, hop: int) -> pa.Table:
        """Merge claims and forward them one hop, replacing one digit of the node id with that of the anchor hash."""
        claims, _ = _merge_claims(claims)
        stride = self.fan_out**hop
        digit = (_mix(claims["anchor"]) // stride % self.fan_out).astype(np.int64)
        return self._parcels(
            claims,
            node_id + (digit - node_id // stride % self.fan_out) * stride,
            node_id,
        )

    def _reply(
        self, messages: pa.Table, resolved: np.ndarray, indices: np.ndarray
    ) -> pa.Table:
        """Reply to each claim's sender with the resolved claim at ``indices``, skipping negative indices."""
        counts = (
            pc.binary_length(messages["claims"]).to_numpy() // _CLAIM_DTYPE.itemsize
        )
        senders = np.repeat(messages["sender"].to_numpy(), counts)
        has_reply = indices >= 0
        return self._parcels(
            resolved[indices[has_reply]], senders[has_reply], messages["to"][0].as_py()
        )

    def claim(self, passages: pa.Table) -> pa.Table:
        passage_idx, starts, _, anchors = np.hstack(
            list(self._stretches(passages["bytes"].combine_chunks()))
        )
        claims = np.zeros(len(anchors), _CLAIM_DTYPE)
        claims["anchor"], claims["owner"] = (
            anchors,
            passages["doc_id"].to_numpy()[passage_idx],
        )
        claims["block"] = (
            passages["start"].to_numpy()[passage_idx] + starts
        ) // BLOCK_BYTES
        return self._pass_on(claims, passages["segment"][0].as_py(), 0)

    def relay(self, messages: pa.Table, hop: int) -> pa.Table:
        return self._pass_on(_decode_claims(messages), messages["to"][0].as_py(), hop)

    def settle(self, messages: pa.Table) -> pa.Table:
        resolved, inverse = _merge_claims(_decode_claims(messages))
        return self._reply(
            messages, resolved, np.where(resolved["shared"][inverse], inverse, -1)
        )

    def hand_back(self, messages: pa.Table, replies: pa.Table) -> pa.Table:
        resolved = _decode_claims(replies)
        return self._reply(
            messages,
            resolved,
            _lookup_anchors(_decode_claims(messages)["anchor"], resolved),
        )

    def cut(self, passages: pa.Table, messages: pa.Table) -> pa.Table:
        resolved = _decode_claims(messages)
        texts = passages["bytes"].combine_chunks()
        runs = np.hstack(list(self._stretches(texts)))
        indices = _lookup_anchors(runs[3].view(np.uint64), resolved)
        (passage_idx, starts, ends, _), resolved = (
            runs[:, indices >= 0],
            resolved[indices[indices >= 0]],
        )
        gap_offsets = ends - np.cumsum(ends - starts)
        is_start = run_start_mask(
            passage_idx, gap_offsets, resolved["owner"], resolved["block"]
        )
        passage_idx, starts, ends, resolved = (
            passage_idx[is_start],
            starts[is_start],
            ends[np.roll(is_start, -1)],
            resolved[is_start],
        )

        data, offsets = flat_bytes(texts)
        doc_id, version, base = (
            passages[name].to_numpy()[passage_idx]
            for name in ("doc_id", "version", "start")
        )
        span_bytes = substrings(
            data,
            offsets[passage_idx] + starts,
            offsets[passage_idx] + ends + self.window - 1,
        )
        columns = [
            doc_id,
            version,
            base + starts,
            span_bytes,
            resolved["owner"],
            resolved["block"],
        ]
        return pa.table(record_batch(columns, self.routed_schema))


def route_to_owners(
    passages: DataFrame, n_windows: int, window: int, ngram_size: int, seed: int
) -> DataFrame:
    """Return the passage spans whose windows share an anchor with another document, as ``ROUTED_SCHEMA`` rows.

    Each passage must contain a full window. ``n_windows``, the total window count, sets the number of segments.
    """
    spark = passages.sparkSession
    ship_library(spark)
    expected_anchors = n_windows * 2 / min(window - ngram_size + 2, 32)
    cores = spark.sparkContext.defaultParallelism
    n_segments = max(math.ceil(expected_anchors / ANCHORS_PER_SEGMENT), cores)
    n_partitions = min(n_segments, max(shuffle_partitions(spark), cores))
    hops, fan_out = plan_hops(n_segments)
    router = _Router(
        window,
        ngram_size,
        seed,
        fan_out,
        arrow_schema(_MESSAGE_SCHEMA),
        arrow_schema(ROUTED_SCHEMA),
    )

    def group_by_target(messages: DataFrame) -> GroupedData:
        return messages.repartitionById(n_partitions, "to").groupBy("to")

    def resolve_claims(claims: DataFrame, hop: int) -> DataFrame:
        grouped = group_by_target(claims)
        if hop == hops:
            return grouped.applyInArrow(
                lambda table: router.settle(table), _MESSAGE_SCHEMA
            )
        relayed = grouped.applyInArrow(
            lambda table: router.relay(table, hop), _MESSAGE_SCHEMA
        )
        with_replies = grouped.cogroup(
            group_by_target(resolve_claims(relayed, hop + 1))
        )
        return with_replies.applyInArrow(
            lambda table, replies: router.hand_back(table, replies), _MESSAGE_SCHEMA
        )

    segment = pmod(xxhash64("doc_id", "version", "start"), n_segments).cast("int")
    segments = (
        passages.withColumn("segment", segment)
        .repartitionById(n_partitions, "segment")
        .groupBy("segment")
    )
    claims = segments.applyInArrow(lambda table: router.claim(table), _MESSAGE_SCHEMA)
    with_owners = segments.cogroup(group_by_target(resolve_claims(claims, 1)))
    return with_owners.applyInArrow(
        lambda table, messages: router.cut(table, messages), ROUTED_SCHEMA
    )
