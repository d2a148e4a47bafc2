"""Reading a SentencePiece model file: its pieces, scores and normaliser settings.

The file is a protocol buffer. Only the few fields that encoding depends on are
read here, so that no compiled message classes are needed.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from inkmeans.llm.words import text_bytes

MARK = "▁"  # stands for a space inside pieces

# Values of the model's piece types and algorithms.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
UNIGRAM, BPE = 1, 2


@dataclass
class PieceModel:
    """Pieces in id order and the settings that decide how texts are split."""

    pieces: list[str] = field(default_factory=list)
    scores: list[float] = field(default_factory=list)
    kinds: list[int] = field(default_factory=list)
    algorithm: int = UNIGRAM
    byte_fallback: bool = False
    normaliser: str = "identity"
    char_map: bytes = b""
    dummy_prefix: bool = True
    squeeze_spaces: bool = True
    mark_spaces: bool = True

    @property
    def unknown_id(self) -> int:
        return self.kinds.index(UNKNOWN)

    @property
    def keeps_to_words(self) -> bool:
        """Whether no piece goes on past the end of a word into the next space."""
        return self.mark_spaces and USER_DEFINED not in self.kinds and not any(
            MARK in piece.lstrip(MARK) for piece in self.pieces)

    @property
    def splits_at_spaces(self) -> bool:
        """Whether the words of a text, each with the spaces before it, can be encoded one by one.

        That holds if the text is taken as it is and pieces keep to words.
        """
        return not self.char_map and not self.squeeze_spaces and self.dummy_prefix and self.keeps_to_words


def _varint(data: bytes, at: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        byte = data[at]
        value |= (byte & 0x7F) << shift
        at, shift = at + 1, shift + 7
        if byte < 0x80:
            return value, at


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(field number, value) of one message; numbers as int, everything else as bytes."""
    at = 0
    while at < len(data):
        key, at = _varint(data, at)
        if key & 7 == 0:
            value, at = _varint(data, at)
        else:
            size, at = _varint(data, at) if key & 7 == 2 else ({1: 8, 5: 4}[key & 7], at)
            value, at = data[at: at + size], at + size
        yield key >> 3, value


def parse_model(data: bytes) -> PieceModel:
    """The model held in the bytes of a ``.model`` file."""
    model = PieceModel()
    for number, value in _fields(data):
        if number == 1:
            piece = dict(_fields(value))
            model.pieces.append(piece.get(1, b"").decode())
            model.scores.append(struct.unpack("<f", piece[2])[0] if 2 in piece else 0.0)
            model.kinds.append(piece.get(3, NORMAL))
        elif number == 2:
            trainer = dict(_fields(value))
            model.algorithm = trainer.get(3, UNIGRAM)
            model.byte_fallback = bool(trainer.get(35, 0))
        elif number == 3:
            spec = dict(_fields(value))
            model.normaliser = spec.get(1, b"").decode()
            model.char_map = spec.get(2, b"")
            model.dummy_prefix = bool(spec.get(3, 1))
            model.squeeze_spaces = bool(spec.get(4, 1))
            model.mark_spaces = bool(spec.get(5, 1))
    return model


def read_model(path: str | None = None) -> bytes:
    """Bytes of the model at ``path``, by default piece_bpe_32k.model in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def pre_tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Words of all texts in order, each with the spaces before it, and how many each text has.

    Only for models that split at spaces (``PieceModel.splits_at_spaces``).
    """
    texts = pc.replace_substring(pc.fill_null(texts, ""), MARK, " ")
    # Encoding puts one space before each text; empty texts have no tokens at all.
    prefix = pc.if_else(pc.equal(pc.binary_length(texts), 0), "", " ")
    data, offsets = text_bytes(pc.binary_join_element_wise(prefix, texts, ""))
    space = data == 0x20
    begins = space.copy()
    begins[1:] &= ~space[:-1]
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(begins)
    edges = pa.py_buffer(np.append(starts, len(data)).astype(np.int64))
    tokens = pa.Array.from_buffers(pa.large_string(), len(starts), [None, edges, pa.py_buffer(data)])
    return tokens, np.diff(np.searchsorted(starts, offsets))
