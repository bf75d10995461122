"""A run-length Burrows-Wheeler transform (BWT) index for computing matching statistics.

This is the r-index of Gagie, Navarro and Prezza (2020), which samples the suffix array at run boundaries.
Matching statistics are streamed as in Boucher et al. (2021): a match is extended by LF-mapping while it stays
within runs, and otherwise restarts from whichever of the two nearest run boundaries gives the longer match.
Apart from the text itself, the index size is linear in the number of runs.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from playmart.llm.arrays import (
    lengths_to_offsets,
    run_start_mask,
    concat_ranges,
    stable_argsort,
    suffix_array,
)

_END, _BORDER, _FIRST_BYTE = 0, 1, 2

# Patterns are split into chunks (lanes) of this many positions, and each step is vectorized across lanes.
_LANE = 192


class RunLengthIndex:
    """An r-index over byte strings. Matches never cross string boundaries."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        delimited = np.insert(
            data.astype(np.uint16) + _FIRST_BYTE, offsets[1:], _BORDER
        )
        self._text = np.append(delimited, np.uint16(_END))
        suffixes = suffix_array(self._text)
        bwt = self._text[suffixes - 1]
        starts = np.flatnonzero(run_start_mask(bwt))
        lengths = np.diff(starts, append=len(bwt))

        # A stable sort by symbol orders the runs by their LF-mapping target rows.
        symbol_order = stable_argsort(bwt[starts])
        starts = starts[symbol_order]
        self._lengths = lengths[symbol_order]
        self._keys = bwt[starts].astype(np.int64) * len(bwt) + starts
        self._targets = lengths_to_offsets(self._lengths)
        self._first_sample, self._last_sample = (
            suffixes[starts],
            suffixes[starts + self._lengths - 1],
        )

    @property
    def n_runs(self) -> int:
        return len(self._keys)

    def _restart(
        self, run: np.ndarray, queries: np.ndarray, text_windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the BWT row and length of the longer match: at the end of ``run`` or the start of the next run."""

        def common_prefix_len(sample: np.ndarray) -> np.ndarray:
            is_mismatch = text_windows[(sample - 1) % len(self._text)] != queries
            is_mismatch[:, -1] = True
            return is_mismatch.argmax(axis=1)

        next_run = np.minimum(run + 1, self.n_runs - 1)
        above = common_prefix_len(self._last_sample[run])
        below = common_prefix_len(self._first_sample[next_run])
        return np.where(
            above >= below, self._targets[run + 1] - 1, self._targets[next_run]
        ), np.maximum(above, below)

    def matching_statistics(
        self, data: np.ndarray, offsets: np.ndarray, max_length: int
    ) -> np.ndarray:
        """For each byte position in the patterns, return the length of the longest indexed substring starting there.

        Lengths are exact up to ``max_length`` and capped at that value.
        """
        pattern = np.pad(
            data.astype(np.uint16) + _FIRST_BYTE,
            (0, max_length + 1),
            constant_values=_FIRST_BYTE,
        )
        queries = sliding_window_view(pattern, max_length + 1)
        text_windows = sliding_window_view(
            np.pad(self._text, (0, max_length + 1)), max_length + 1
        )

        lane_counts = -(-np.diff(offsets) // _LANE)
        starts = (
            np.repeat(offsets[:-1], lane_counts) + concat_ranges(0, lane_counts) * _LANE
        )
        steps = np.minimum(
            np.repeat(offsets[1:], lane_counts) - starts, _LANE + max_length
        )
        longest_first = np.argsort(-steps)
        ends = (starts + steps)[longest_first]
        steps = steps[longest_first]

        statistics = np.zeros(len(data), np.int32)
        row = np.zeros(len(ends), np.int64)
        match_len = np.zeros(len(ends), np.int64)
        for step, n_active in enumerate(
            np.searchsorted(-steps, -np.arange(steps.max(initial=0))).tolist(), 1
        ):
            positions = ends[:n_active] - step
            key = pattern[positions].astype(np.int64) * len(self._text) + row[:n_active]
            run = np.searchsorted(self._keys, key, "right") - 1
            run_offset = key - self._keys[run]
            row = self._targets[run] + run_offset
            match_len = match_len[:n_active] + 1
            misses = np.flatnonzero(run_offset >= self._lengths[run])
            if len(misses):
                row[misses], match_len[misses] = self._restart(
                    run[misses], queries[positions[misses]], text_windows
                )
            np.minimum(match_len, min(step, max_length), out=match_len)
            # Where lanes overlap, keep the longer match, which comes from the lane that started further right.
            statistics[positions] = np.maximum(statistics[positions], match_len)
        return statistics
