"""Array representation of a SentencePiece model, and pre-tokenization at boundaries that no piece can span."""

import os
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from playmart.llm.arrays import binary_array, flat_bytes, lengths_to_offsets
from playmart.llm.lattice import MergeRule

SPACE_MARK = "▁"

# Approximate size of the distinct pre-tokens in one lattice, independent of text length.
BYTES_PER_LATTICE = 1 << 20

# Reserved symbol IDs. The model's characters are numbered after these two.
BORDER, UNKNOWN_SYMBOL = 0, 1


def tokenizer_file(name: str) -> str:
    """Return the path of a vocabulary file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80


@dataclass(frozen=True)
class PreTokens:
    """Texts encoded as indices into ``distinct`` pre-tokens: text i is ``uses[text_offsets[i]:text_offsets[i + 1]]``."""

    distinct: pa.Array
    uses: np.ndarray
    text_offsets: np.ndarray


class Vocabulary:
    """Vocabulary of a unigram or BPE SentencePiece model with byte fallback.

    ``scores`` holds unigram log-probabilities. BPE models only provide ranks, so their scores are derived
    from Zipf's law, and ``merge_rule`` defines their actual segmentation.
    """

    def __init__(self, serialized_model: bytes):
        model = ModelProto.FromString(serialized_model)
        model_type = model.trainer_spec.model_type
        piece_types = ModelProto.SentencePiece
        if (
            model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE)
            or not model.trainer_spec.byte_fallback
        ):
            raise ValueError(
                "Only unigram and byte-pair models with byte fallback are supported."
            )
        if any(
            entry.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
            for entry in model.pieces
        ):
            raise ValueError(
                "Models with user-defined or unused pieces are not supported."
            )
        self._processor = processor = SentencePieceProcessor(
            model_proto=serialized_model
        )
        self.size = len(model.pieces)
        self.unknown = processor.unk_id()
        self.adds_space = model.normalizer_spec.add_dummy_prefix
        self.byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )

        piece_to_id = {
            entry.piece.replace(SPACE_MARK, " "): piece_id
            for piece_id, entry in enumerate(model.pieces)
            if entry.type == piece_types.NORMAL
        }
        self._spell_out(piece_to_id)
        surfaces = {piece_id: piece.encode() for piece, piece_id in piece_to_id.items()}
        self._spanned = np.zeros((256, 256), bool)
        self._spanned[
            tuple(
                zip(
                    *{
                        pair
                        for piece in surfaces.values()
                        for pair in zip(piece, piece[1:])
                    }
                )
            )
        ] = True
        surfaces |= {
            piece_id: bytes([byte])
            for byte, piece_id in enumerate(self.byte_ids.tolist())
        }
        surfaces[self.unknown] = model.trainer_spec.unk_surface.encode()
        self.surfaces = pa.array(
            [surfaces.get(piece_id, b"") for piece_id in range(self.size)],
            pa.large_binary(),
        )

        self.scores = np.array([entry.score for entry in model.pieces])
        self.merge_rule = (
            MergeRule(piece_to_id, self.scores, self.unknown)
            if model_type == TrainerSpec.BPE
            else None
        )
        if self.merge_rule:
            weights = 1 / np.arange(1, self.size + 1)
            self.scores = np.log(weights / weights[self.piece_ids].sum())
        # SentencePiece scores an unknown character as the minimum piece score minus a penalty of 10.
        self.scores[self.unknown] = self.scores[self.piece_ids].min() - 10

    def _spell_out(self, piece_to_id: dict[str, int]) -> None:
        """Build the symbol matrix with one row per piece, longest first and the unknown piece last."""
        alphabet = sorted(
            {ord(character) for piece in piece_to_id for character in piece}
        )
        if not all(chr(code_point) in piece_to_id for code_point in alphabet):
            raise ValueError("Every character of a piece must be a piece too.")
        self._symbol_of = np.full(alphabet[-1] + 2, UNKNOWN_SYMBOL, np.uint16)
        self._symbol_of[alphabet] = np.arange(len(alphabet)) + UNKNOWN_SYMBOL + 1
        pieces = sorted(piece_to_id, key=len, reverse=True)
        self.piece_ids = np.array(
            [*map(piece_to_id.get, pieces), self.unknown], np.int32
        )
        self.lengths = np.array([*map(len, pieces), 1], np.int32)
        self.spellings = np.full(
            (len(self.lengths), self.lengths[0]), BORDER, np.uint16
        )
        symbol_ids, _ = self.symbols(pa.array(pieces))
        self.spellings[np.arange(self.lengths[0]) < self.lengths[:, None]] = np.append(
            symbol_ids, UNKNOWN_SYMBOL
        )

    def symbols(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol ID of each character and the start offset of each string."""
        data, offsets = flat_bytes(strings)
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        return (
            self._symbol_of.take(code_points, mode="clip"),
            lengths_to_offsets(is_utf8_start_byte(data))[offsets],
        )

    def pre_tokenize(self, texts: pa.Array) -> PreTokens:
        """Normalize the texts and split them between characters that are not adjacent in any piece."""
        normalized = [
            self._processor.normalize(text.decode(errors="replace")).replace(
                SPACE_MARK, " "
            )
            for text in texts.to_pylist()
        ]
        data, offsets = flat_bytes(pa.array(normalized, pa.large_string()))
        is_boundary = np.ones(len(data) + 1, bool)
        byte_pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
        is_boundary[1:-1] = (
            is_utf8_start_byte(data[1:]) & ~self._spanned.ravel()[byte_pairs]
        )
        is_boundary[offsets] = True
        starts = np.flatnonzero(is_boundary)
        encoded = binary_array(data, starts).dictionary_encode()
        return PreTokens(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(starts, offsets),
        )


_parse_vocabulary = lru_cache(maxsize=2)(Vocabulary)


def load_vocabulary(model_path: str) -> Vocabulary:
    """Load a model file. Only the driver needs the file, because jobs broadcast the vocabulary."""
    return _parse_vocabulary(Path(model_path).read_bytes())
