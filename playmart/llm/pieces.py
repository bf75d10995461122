"""SentencePiece encoding (via suffix-array matching) and decoding.

The distinct pre-tokens in each batch are concatenated and indexed. Two binary searches per piece find all its
occurrences, which become lattice edges that are sorted by position and relaxed. The ids match those of the
SentencePiece library for both BPE and unigram models. No shuffle is required.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from playmart.llm.arrays import (
    binary_array,
    flat_bytes,
    lengths_to_offsets,
    concat_ranges,
    stable_argsort,
    suffix_array,
    take_sequences,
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

_NO_PIECE = -1


def _find_pieces(
    vocabulary: Vocabulary, text: np.ndarray, depth: np.ndarray
) -> Lattice:
    """Build a lattice with one edge per piece occurrence. Node i is the position before symbol i."""
    max_length = vocabulary.spellings.shape[1]
    suffixes = suffix_array(text, max_length)
    # Big-endian symbols compare as byte strings, so NumPy can search the suffixes in place.
    key_dtype = f"S{2 * max_length}"
    prefixes = np.ndarray(
        len(text), key_dtype, np.pad(text, (0, max_length)).astype(">u2"), strides=(2,)
    )
    lower = vocabulary.spellings
    upper = np.where(vocabulary.spellings == BORDER, 0xFFFF, vocabulary.spellings)
    starts = np.searchsorted(
        prefixes, lower.astype(">u2").view(key_dtype).ravel(), "left", suffixes
    )
    counts = (
        np.searchsorted(
            prefixes, upper.astype(">u2").view(key_dtype).ravel(), "right", suffixes
        )
        - starts
    )

    source = suffixes.astype(np.int32)[concat_ranges(starts, counts)]
    target = source + np.repeat(vocabulary.lengths, counts)
    order = stable_argsort(depth[target] * len(text) + target)
    return Lattice(
        depth,
        source[order],
        target[order],
        np.repeat(vocabulary.piece_ids, counts)[order],
    )


def _segment(vocabulary: Vocabulary, pre_tokens: pa.Array) -> pa.Array:
    """Return the list of piece ids for each pre-token."""
    symbols, offsets = vocabulary.symbols(pre_tokens)
    text = np.insert(symbols, offsets[1:], BORDER)
    lattice = _find_pieces(vocabulary, text, concat_ranges(0, np.diff(offsets) + 1))
    if vocabulary.merge_rule:
        backpointers = vocabulary.merge_rule.relax(lattice)
    else:
        backpointers, _ = relax_by_score(lattice, vocabulary.scores)

    piece_by_position = np.full(len(text), _NO_PIECE, np.int32)
    nodes = np.flatnonzero(text == BORDER)
    while len(nodes):
        edges = backpointers[nodes]
        nodes = lattice.source[edges]
        piece_by_position[nodes] = lattice.piece[edges]
        nodes = nodes[lattice.depth[nodes] > 0]

    data, byte_offsets = flat_bytes(pre_tokens)
    is_start_byte = is_utf8_start_byte(data)
    ids = piece_by_position[text != BORDER][np.cumsum(is_start_byte) - 1]
    ids = np.where(
        ids == vocabulary.unknown,
        vocabulary.byte_ids[data],
        np.where(is_start_byte, ids, _NO_PIECE),
    )
    return pa.LargeListArray.from_arrays(
        lengths_to_offsets(ids != _NO_PIECE)[byte_offsets], ids[ids != _NO_PIECE]
    )


def _encode(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
    pre_tokens = vocabulary.pre_tokenize(texts)
    chunks = bounded_slices(pre_tokens.distinct, BYTES_PER_LATTICE) or [slice(0)]
    segmented = pa.concat_arrays(
        [_segment(vocabulary, pre_tokens.distinct[chunk]) for chunk in chunks]
    )
    ids, offsets = take_sequences(segmented, pre_tokens.uses)
    return pa.LargeListArray.from_arrays(offsets[pre_tokens.text_offsets], ids)


def _decode(vocabulary: Vocabulary, id_lists: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(vocabulary.unknown).to_numpy()
    ids = np.where((ids >= 0) & (ids < vocabulary.size), ids, vocabulary.unknown)
    data, piece_offsets = flat_bytes(vocabulary.surfaces.take(ids))
    texts = binary_array(
        data,
        piece_offsets[
            lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        ],
    )
    if not vocabulary.adds_space:
        return texts
    return pc.if_else(
        pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, b""), texts
    )


def encode_pieces(docs_df: DataFrame, model_path: str) -> DataFrame:
    """Add ``piece_ids`` and a ``round_trip`` flag indicating whether the ids decode to the original text.

    Null or empty text yields no ids. Each row is encoded independently and in full, so duplicate rows and null ids
    are preserved, and empty input yields empty output. Control strings such as ``</s>`` are treated as plain text.
    The round trip fails only when the model's normalization is lossy, e.g. for a literal U+2581.
    """
    broadcast_vocab = docs_df.sparkSession.sparkContext.broadcast(
        load_vocabulary(model_path)
    )

    def encode_batch(texts: pa.Array) -> Columns:
        ids = _encode(broadcast_vocab.value, texts)
        return ids, pc.equal(
            _decode(broadcast_vocab.value, ids), texts.cast(pa.large_binary())
        )

    return with_computed_columns(
        docs_df, [utf8()], encode_batch, "piece_ids array<int>, round_trip boolean"
    )


def decode_pieces(df: DataFrame, model_path: str) -> DataFrame:
    """Add a ``decoded`` column containing the text decoded from ``piece_ids``.

    A null or empty list decodes to an empty string. Control ids are skipped, null and out-of-vocabulary ids
    decode to the model's unknown-token marker, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(
        load_vocabulary(model_path)
    )

    def decode_batch(id_lists: pa.Array) -> Columns:
        return [_decode(broadcast_vocab.value, id_lists)]

    decoded_df = with_computed_columns(
        df, [col("piece_ids").cast("array<bigint>")], decode_batch, "decoded binary"
    )
    return decoded_df.withColumn(
        "decoded", make_valid_utf8(col("decoded").cast("string"))
    )
