"""Segment text by edge relaxation over a lattice whose nodes are text prefixes and whose edges are pieces.

Edges are sorted by target prefix length, so one vectorized step resolves all prefixes of the same length.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from playmart.llm.arrays import run_start_mask

NO_EDGE = -1

# Number of slots (a prime) in the cache of piece-pair compatibility results.
_MEMO_SLOTS = 1_048_573


@dataclass(frozen=True)
class Lattice:
    """Edge list sorted by target node ``depth``, then by target, then by descending piece length."""

    depth: np.ndarray
    source: np.ndarray
    target: np.ndarray
    piece: np.ndarray

    def levels(self) -> Iterator[slice]:
        """Yield the slice of edges ending at each depth, in ascending order of depth."""
        starts = np.flatnonzero(run_start_mask(self.depth[self.target])).tolist()
        return (
            slice(start, end) for start, end in pairwise([*starts, len(self.target)])
        )


def relax_by_score(
    lattice: Lattice, scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the last edge and score of the best (Viterbi) path to each node. Ties go to the longer piece."""
    backpointers = np.full(len(lattice.depth), NO_EDGE)
    best_scores = np.where(lattice.depth == 0, 0.0, -np.inf)
    for level in lattice.levels():
        target = lattice.target[level]
        candidate_scores = (
            best_scores[lattice.source[level]] + scores[lattice.piece[level]]
        )
        np.maximum.at(best_scores, target, candidate_scores)
        best_edges = np.flatnonzero(candidate_scores == best_scores[target])
        best_edges = best_edges[run_start_mask(target[best_edges])]
        backpointers[target[best_edges]] = best_edges + level.start
    return backpointers, best_scores


class MergeRule:
    """Determines which pieces can be adjacent in byte-pair encoding (BPE) output.

    A segmentation matches the BPE output if and only if every adjacent pair, encoded on its own, yields the
    same two pieces. Only one edge into each node can therefore follow the edge selected for its source node.
    """

    def __init__(self, ids: Mapping[str, int], priorities: np.ndarray, unknown_id: int):
        self._size = len(priorities)
        self._unknown = unknown_id
        shape = (self._size, max(map(len, ids)))
        # State after k merges within a piece: its first part, its last part, and the priority of the next merge.
        self._first = np.full(shape, unknown_id, np.int32)
        self._last = np.full(shape, unknown_id, np.int32)
        self._next = np.full(shape, -np.inf, np.float32)
        self._reachable = np.ones(self._size, bool)
        piece_priorities = dict(zip(ids, priorities[list(ids.values())].tolist()))
        pair_priorities = {self._size**2: -np.inf}
        for piece, piece_id in ids.items():
            self._replay(piece, piece_id, ids, piece_priorities)
            for split in range(1, len(piece)):
                if piece[:split] in ids and piece[split:] in ids:
                    pair_priorities[
                        ids[piece[:split]] * self._size + ids[piece[split:]]
                    ] = piece_priorities[piece]
        self._joinable = np.array(sorted(pair_priorities))
        self._join_priority = np.array(
            [pair_priorities[pair] for pair in self._joinable.tolist()], np.float32
        )
        self._memo = None

    def _replay(
        self,
        piece: str,
        piece_id: int,
        ids: Mapping[str, int],
        piece_priorities: Mapping[str, float],
    ) -> None:
        parts = list(piece)
        for step in range(len(piece)):
            self._first[piece_id, step], self._last[piece_id, step] = (
                ids[parts[0]],
                ids[parts[-1]],
            )
            merge_priorities = [
                piece_priorities.get(left + right, -np.inf)
                for left, right in pairwise(parts)
            ]
            self._next[piece_id, step] = best_priority = max(
                merge_priorities, default=-np.inf
            )
            if best_priority == -np.inf:
                break
            idx = merge_priorities.index(best_priority)
            parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]
        self._reachable[piece_id] = len(parts) == 1

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges in priority order and check that no cross-boundary merge takes precedence."""
        is_compatible = self._reachable[right]
        pending = np.arange(len(left))
        left_step = right_step = np.zeros(len(left), np.int64)
        while len(pending):
            pair_keys = (
                self._last[left, left_step].astype(np.int64) * self._size
                + self._first[right, right_step]
            )
            idx = np.searchsorted(self._joinable, pair_keys)
            boundary_priority = np.where(
                self._joinable[idx] == pair_keys, self._join_priority[idx], -np.inf
            )
            left_priority = self._next[left, left_step]
            right_priority = self._next[right, right_step]
            # Break priority ties in favor of the leftmost merge.
            crosses_boundary = (boundary_priority > left_priority) & (
                boundary_priority >= right_priority
            )
            is_compatible[pending[crosses_boundary]] = False
            is_active = ~crosses_boundary & (
                np.maximum(left_priority, right_priority) > -np.inf
            )
            left_step = (left_step + (left_priority >= right_priority))[is_active]
            right_step = (right_step + (left_priority < right_priority))[is_active]
            pending = pending[is_active]
            left = left[is_active]
            right = right[is_active]
        return is_compatible

    def _may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        if self._memo is None:
            self._memo = np.full(_MEMO_SLOTS, -1)
        pair_keys = left * self._size + right
        cached = self._memo[pair_keys % _MEMO_SLOTS]
        cache_misses = np.flatnonzero(cached >> 1 != pair_keys)
        if len(cache_misses):
            new_keys, inverse = np.unique(pair_keys[cache_misses], return_inverse=True)
            self._memo[new_keys % _MEMO_SLOTS] = entries = (
                new_keys << 1 | self._stay_apart(*np.divmod(new_keys, self._size))
            )
            cached[cache_misses] = entries[inverse]
        return cached & 1 == 1

    def relax(self, lattice: Lattice) -> np.ndarray:
        """Return the last edge in the BPE segmentation of each node's prefix."""
        backpointers = np.full(len(lattice.depth), NO_EDGE)
        last_piece = np.full(len(lattice.depth), self._unknown)
        for level in lattice.levels():
            is_compatible = self._may_follow(
                last_piece[lattice.source[level]], lattice.piece[level]
            )
            edges = np.flatnonzero(is_compatible) + level.start
            targets = lattice.target[edges]
            backpointers[targets], last_piece[targets] = edges, lattice.piece[edges]
        return backpointers
