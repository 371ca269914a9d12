"""SentencePiece encoding and decoding of text columns using suffix array matching.

The distinct words in each chunk are concatenated and indexed. Every piece is looked up in the
suffix array, and the matches become lattice edges, which are sorted by position and relaxed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8, size

from epiledger.llm.arrays import (
    list_array,
    sizes_to_offsets,
    concat_ranges,
    struct_array,
)
from epiledger.llm.piece_lattice import BOUNDARY, NO_PIECE, Segmenter
from epiledger.llm.piece_model import SPACE_MARK, PieceModel
from epiledger.llm.words import map_texts, utf8_bytes

# The first code points that take two, three and four bytes in UTF-8.
_UTF8_LENGTH_THRESHOLDS = [0x80, 0x800, 0x10000]
_DECODE_BATCH_SIZE = 256


class Tokenizer:
    """Produces the same token ids as the model's reference encoder, without BOS or EOS tokens."""

    def __init__(self, model: PieceModel, chunk_bytes: int = 1 << 20):
        self._model = model
        self._segmenter = Segmenter(model)
        self._chunk_bytes = chunk_bytes

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids without truncation. Null or empty text gives an empty array."""
        return map_texts(self.encode_array, text, "array<int>", self._chunk_bytes)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to normalised text. A null or empty array gives an empty string.

        Null and out-of-range ids decode to the unknown piece, and invalid UTF-8 bytes to U+FFFD.
        U+2581 represents a space in every model, so it decodes to a space.
        """
        surfaces = self._model.surfaces
        unknown_id = self._model.unknown_id

        @arrow_udf("binary")
        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for start in range(0, len(batch), _DECODE_BATCH_SIZE):
                    yield decode_array(
                        batch.slice(start, _DECODE_BATCH_SIZE), surfaces, unknown_id
                    )

        return make_valid_utf8(decode_batches(ids).cast("string"))

    def tokenize(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``ids`` and ``n_tokens`` for every input row.

        Null and empty texts have no tokens, and long texts are not truncated. Duplicate rows and
        null document ids are preserved, other columns are ignored, and empty input gives empty
        output.
        """
        encoded = docs.select("doc_id", self.encode("text").alias("ids"))
        return encoded.withColumn("n_tokens", size("ids").cast("long"))

    def round_trips(self, docs: DataFrame) -> DataFrame:
        """Like ``tokenize``, plus ``round_trip``: whether the ids decode to the original text."""

        def check_round_trip(texts: pa.Array) -> pa.Array:
            ids = self.encode_array(texts)
            decoded = decode_array(ids, self._model.surfaces, self._model.unknown_id)
            return struct_array(
                ids=ids, round_trip=pc.equal(decoded, texts.cast(pa.binary()))
            )

        schema = "struct<ids: array<int>, round_trip: boolean>"
        result_col = map_texts(
            check_round_trip, "text", schema, self._chunk_bytes
        ).alias("trip")
        n_tokens = size("trip.ids").cast("long").alias("n_tokens")
        encoded = docs.select("doc_id", result_col)
        return encoded.select("doc_id", "trip.ids", n_tokens, "trip.round_trip")

    def encode_array(self, texts: pa.Array) -> pa.Array:
        normalised = self._model.normalise(texts)
        code_points = np.frombuffer("".join(normalised).encode("utf-32-le"), np.uint32)
        text_offsets = sizes_to_offsets([len(text) for text in normalised])
        word_offsets = self._word_offsets(code_points, text_offsets)
        words = _binary_array(4 * word_offsets, code_points).dictionary_encode()

        dictionary_bytes, offsets = utf8_bytes(words.dictionary)
        joined = np.insert(
            np.frombuffer(dictionary_bytes, np.uint32), offsets[1:] // 4, BOUNDARY
        )
        ids, id_offsets = self._ids(joined)
        word_indices = words.indices.to_numpy()
        sizes = np.diff(id_offsets)[word_indices]
        text_starts = sizes_to_offsets(sizes)[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return list_array(
            text_starts, ids[concat_ranges(id_offsets[word_indices], sizes)]
        )

    def _word_offsets(
        self, code_points: np.ndarray, text_offsets: np.ndarray
    ) -> np.ndarray:
        """Split at text boundaries, and before each run of spaces if no piece can cross there."""
        is_boundary = np.zeros(len(code_points) + 1, bool)
        if self._model.splits_at_spaces:
            is_space = code_points == ord(SPACE_MARK)
            is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _ids(self, code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode ``BOUNDARY``-terminated words and return the token ids and per-word offsets."""
        model = self._model
        positions, pieces = self._segmenter.segment(code_points)
        is_boundary = code_points[positions] == BOUNDARY
        is_unknown = (pieces == NO_PIECE) & ~is_boundary
        unknown = code_points[positions[is_unknown]]
        sizes = np.where(is_boundary, 0, 1)
        if model.byte_ids is None:
            sizes[1:][is_unknown[1:] & is_unknown[:-1]] = 0
            fallback_ids = model.unknown_id
        else:
            sizes[is_unknown] = 1 + np.searchsorted(
                _UTF8_LENGTH_THRESHOLDS, unknown, "right"
            )
            unknown_utf8 = unknown.tobytes().decode("utf-32-le").encode()
            fallback_ids = model.byte_ids[np.frombuffer(unknown_utf8, np.uint8)]
        ids = np.repeat(model.ids[pieces], sizes)
        ids[np.repeat(is_unknown, sizes)] = fallback_ids
        return ids, np.append(0, np.cumsum(sizes)[is_boundary])


def decode_array(id_lists: pa.Array, surfaces: pa.Array, unknown_id: int) -> pa.Array:
    """Decode each list of token ids by concatenating the tokens' surface bytes."""
    vocab_size = len(surfaces) // 2
    offsets = sizes_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
    ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
    ids = np.where((ids >= 0) & (ids < vocab_size), ids, unknown_id)
    nonempty = np.append(
        np.flatnonzero(pc.binary_length(surfaces).to_numpy()[ids]), len(ids)
    )
    first_nonempty = nonempty[np.searchsorted(nonempty, offsets[:-1])]
    ids[first_nonempty[first_nonempty < offsets[1:]]] += vocab_size
    data, byte_offsets = utf8_bytes(surfaces.take(ids))
    return _binary_array(byte_offsets[offsets], data).cast(pa.binary())


def _binary_array(offsets: np.ndarray, data: np.ndarray | bytes) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
