"""Load the vocabulary of a SentencePiece model file into arrays."""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

SPACE_MARK = "▁"

# Field numbers and the BPE enum value in the model's protobuf schema.
_TRAINER_SPEC, _MODEL_TYPE, _BPE = 2, 3, 2


class PieceModel:
    """A unigram or BPE model. Normal pieces are indexed from 0; ``ids`` maps them to token IDs.

    The ``sentencepiece`` package is used to read the file and normalise text, never to tokenize.
    """

    def __init__(self, model_bytes: bytes):
        self._library = processor = SentencePieceProcessor(model_proto=model_bytes)
        all_ids = range(processor.get_piece_size())
        special_checks = (processor.is_control, processor.is_unknown, processor.is_byte)
        ids = [i for i in all_ids if not any(check(i) for check in special_checks)]
        trainer_spec = dict(
            _iter_protobuf_fields(
                dict(_iter_protobuf_fields(model_bytes)).get(_TRAINER_SPEC, b"")
            )
        )
        self.is_bpe = trainer_spec.get(_MODEL_TYPE) == _BPE
        self.ids = np.array(ids, np.int32)
        self.pieces = processor.id_to_piece(ids)
        self.scores = np.array(processor.get_score(ids))
        self.unknown_id = processor.unk_id()
        byte_ids = processor.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
        self.byte_ids = (
            np.array(byte_ids, np.int32) if processor.is_byte(byte_ids[0]) else None
        )
        _check_supported(self.pieces, model_bytes)

        self.splits_at_spaces = not any(
            SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in self.pieces
        )
        self.code_points = np.array(self.pieces).view(np.uint32).reshape(len(ids), -1)
        self.lengths = np.array([len(piece) for piece in self.pieces])
        # Decoded bytes per token ID: all mid-text forms, followed by all start-of-text forms.
        self.surfaces = pa.array(
            [self._surface(i, is_first) for is_first in (False, True) for i in all_ids],
            pa.large_binary(),
        )

    @classmethod
    def load(cls, path: str | None = None) -> "PieceModel":
        """Load a local model file, defaulting to the one in ``$TOKENIZER_DIR``."""
        path = path or Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
        return cls(Path(path).read_bytes())

    def normalise(self, texts: pa.Array) -> list[str]:
        return [self._library.normalize(text) for text in texts.to_pylist()]

    def _surface(self, piece_id: int, is_first: bool) -> bytes:
        processor = self._library
        piece = processor.id_to_piece(piece_id)
        if processor.is_byte(piece_id):
            return bytes.fromhex(piece[3:5])
        if is_first or processor.is_control(piece_id) or processor.is_unknown(piece_id):
            return processor.decode([piece_id]).encode()
        return piece.replace(SPACE_MARK, " ").encode()


def _check_supported(pieces: list[str], model_bytes: bytes) -> None:
    piece_field = 1
    type_field = 3
    user_defined = 4
    unused = 5
    piece_protos = (
        dict(_iter_protobuf_fields(value))
        for field, value in _iter_protobuf_fields(model_bytes)
        if field == piece_field
    )
    if any(piece.get(type_field) in (user_defined, unused) for piece in piece_protos):
        raise ValueError("Models with user-defined or unused pieces are not supported.")
    if not set("".join(pieces)) <= set(pieces):
        raise ValueError("Every character of a piece must be a piece itself.")


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field of a serialised protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        wire_type = tag & 7
        value, offset = (
            _read_varint(message, offset)
            if wire_type in (0, 2)
            else ({1: 8, 5: 4}[wire_type], offset)
        )
        if wire_type:
            value, offset = message[offset : offset + value], offset + value
        yield tag >> 3, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
