"""Count tokens using dynamic programming over a prefix trie.

Each batch's distinct pre-tokens are inserted into a trie. The forward score and token count of each prefix are
computed once and reused by all pre-tokens that share it. Per-text totals are sums of the values at the terminal
nodes. Token ids are never materialized, and no shuffle is needed.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length, try_divide

from playmart.llm.arrays import (
    flat_bytes,
    lengths_to_offsets,
    run_start_mask,
    concat_ranges,
    stable_argsort,
)
from playmart.llm.frames import utf8
from playmart.llm.lattice import Lattice, relax_by_score
from playmart.llm.tasks import Columns, bounded_slices, with_computed_columns
from playmart.llm.vocabulary import (
    BORDER,
    BYTES_PER_LATTICE,
    Vocabulary,
    load_vocabulary,
    is_utf8_start_byte,
)

ROOT = 0

# Scores are summed in fixed point at this resolution, so a text's total is independent of batching.
_SCORE_UNIT = 2.0**-20


@dataclass(frozen=True)
class Trie:
    """A trie with nodes numbered by depth, then lexicographically. Sequence i ends at node ``terminals[i]``."""

    parent: np.ndarray
    symbol: np.ndarray
    depth: np.ndarray
    terminals: np.ndarray

    @classmethod
    def of_sorted(cls, symbols: np.ndarray, offsets: np.ndarray) -> "Trie":
        """Build a trie from sorted, non-empty sequences. Each adds nodes where it diverges from its predecessor."""
        lengths = np.diff(offsets)
        depth = concat_ranges(1, lengths)
        prev_length = np.repeat(np.append(0, lengths)[:-1], lengths)
        is_mismatch = (depth > prev_length) | (
            symbols != symbols[np.arange(len(symbols)) - prev_length]
        )
        cumulative_mismatches = lengths_to_offsets(is_mismatch)
        is_new = cumulative_mismatches[1:] > np.repeat(
            cumulative_mismatches[offsets[:-1]], lengths
        )

        depth_order = stable_argsort(depth)
        node_ids = np.empty(len(symbols), np.int64)
        node_ids[depth_order] = np.cumsum(is_new[depth_order])
        positions = depth_order[is_new[depth_order]]
        parent = np.where(depth[positions] == 1, ROOT, node_ids[positions - 1])
        columns_with_root = (
            np.append(0, column)
            for column in (parent, symbols[positions], depth[positions])
        )
        return cls(*columns_with_root, terminals=node_ids[offsets[1:] - 1])


class _TokenCounter:
    """Counts tokens for a vocabulary, using a trie of reversed pieces to find the pieces that end at each node."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        rev_pieces = np.full_like(vocabulary.spellings, BORDER)
        flipped = vocabulary.spellings[:, ::-1]
        rev_pieces[vocabulary.spellings != BORDER] = flipped[flipped != BORDER]
        order = np.lexsort(rev_pieces.T[::-1])
        rev_pieces = rev_pieces[order]
        rev_trie = Trie.of_sorted(
            rev_pieces[rev_pieces != BORDER],
            lengths_to_offsets(vocabulary.lengths[order]),
        )
        self._branches = rev_trie.parent << 16 | rev_trie.symbol
        self._piece_at = np.full(len(self._branches), -1, np.int32)
        self._piece_at[rev_trie.terminals] = vocabulary.piece_ids[order]

    def _lattice(self, trie: Trie, symbol: np.ndarray) -> Lattice:
        """Build the lattice by traversing from each node toward the root while the path matches a piece suffix."""
        target = source = np.arange(1, len(trie.parent))
        rev_node = np.full(len(target), ROOT)
        edges = []
        for _ in range(self._vocabulary.spellings.shape[1]):
            branch_key = rev_node << 16 | symbol[source]
            rev_node = np.searchsorted(self._branches, branch_key, "right") - 1
            is_active = (self._branches[rev_node] == branch_key) & (source != ROOT)
            target = target[is_active]
            source = trie.parent[source[is_active]]
            rev_node = rev_node[is_active]
            matched = self._piece_at[rev_node] >= 0
            edges.append(
                np.stack(
                    [
                        source[matched],
                        target[matched],
                        self._piece_at[rev_node[matched]],
                    ],
                    dtype=np.int32,
                )
            )
        longest_first = np.concatenate(edges[::-1], axis=1)
        return Lattice(
            trie.depth, *longest_first.take(stable_argsort(longest_first[1]), axis=1)
        )

    def _path_lengths(
        self, lattice: Lattice, best_edges: np.ndarray, n_bytes: np.ndarray
    ) -> np.ndarray:
        """Count the tokens on each node's best path. Unknown characters fall back to one token per byte."""
        counts = np.zeros(len(best_edges), np.int64)
        for start, end in pairwise(
            [
                *np.flatnonzero(run_start_mask(lattice.depth))[1:].tolist(),
                len(best_edges),
            ]
        ):
            edges = best_edges[start:end]
            tokens = np.where(
                lattice.piece[edges] == self._vocabulary.unknown, n_bytes[start:end], 1
            )
            counts[start:end] = counts[lattice.source[edges]] + tokens
        return counts

    def _at_terminals(self, sorted_words: pa.Array) -> np.ndarray:
        """Return a three-row array of token counts, unigram token counts and scores for sorted pre-tokens."""
        vocabulary = self._vocabulary
        symbols, offsets = vocabulary.symbols(sorted_words)
        data, _ = flat_bytes(sorted_words)
        n_bytes = np.diff(np.flatnonzero(is_utf8_start_byte(data)), append=len(data))
        # Unknown characters share one symbol, so the trie key also includes each character's byte length.
        trie = Trie.of_sorted(n_bytes << 16 | symbols, offsets)
        lattice = self._lattice(trie, trie.symbol & 0xFFFF)

        best_edges, scores = relax_by_score(lattice, vocabulary.scores)
        tokens = unigram_tokens = self._path_lengths(
            lattice, best_edges, trie.symbol >> 16
        )
        if vocabulary.merge_rule:
            tokens = self._path_lengths(
                lattice, vocabulary.merge_rule.relax(lattice), trie.symbol >> 16
            )
        return np.stack(
            [tokens, unigram_tokens, np.rint(scores / _SCORE_UNIT).astype(np.int64)]
        )[:, trie.terminals]

    def count(self, texts: pa.Array) -> Columns:
        words = self._vocabulary.pre_tokenize(texts)
        order = pc.sort_indices(words.distinct).to_numpy()
        sorted_words = words.distinct.take(order)
        stats = np.zeros((3, len(order)), np.int64)
        for chunk in bounded_slices(sorted_words, BYTES_PER_LATTICE):
            stats[:, order[chunk]] = self._at_terminals(sorted_words[chunk])
        tokens, unigram_tokens, score = (
            np.diff(lengths_to_offsets(row[words.uses])[words.text_offsets])
            for row in stats
        )
        return tokens, unigram_tokens, score * _SCORE_UNIT


def count_tokens(docs_df: DataFrame, model_path: str) -> DataFrame:
    """Add per-document token counts for a SentencePiece model.

    ``n_unigram_tokens`` and ``unigram_score`` are the length and log-probability of the most likely
    segmentation, with ties broken in favor of the longer final piece. ``n_tokens`` is the number of tokens the
    model's encoder emits: equal to ``n_unigram_tokens`` for a unigram model, or the post-merge count for BPE.

    Null or empty text has a count of 0. Each row is counted independently and in full, so duplicate rows and
    null ids are preserved. Empty input returns an empty DataFrame.
    """
    broadcast_counter = docs_df.sparkSession.sparkContext.broadcast(
        _TokenCounter(load_vocabulary(model_path))
    )

    def count(texts: pa.Array) -> Columns:
        return broadcast_counter.value.count(texts)

    return with_computed_columns(
        docs_df,
        [utf8()],
        count,
        "n_tokens long, n_unigram_tokens long, unigram_score double",
    )


def token_totals(
    counts_df: DataFrame, group_cols: Sequence[str] = ("lang", "source")
) -> DataFrame:
    """Aggregate ``count_tokens`` output by group for planning a training mix. Null keys form their own group."""
    totals_df = counts_df.groupBy(*group_cols).agg(
        F.count("*").alias("n_documents"),
        F.sum(length(utf8())).alias("n_bytes"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    return totals_df.withColumn("bytes_per_token", try_divide("n_bytes", "n_tokens"))
