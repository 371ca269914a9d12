"""Test suffix-array encoding against SentencePiece and verify lossless round trips."""

import os
import struct
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from epiledger.llm.piece_model import PieceModel
from epiledger.llm.queries import read_table, token_round_trips
from epiledger.llm.suffix_array import occurrences
from epiledger.llm.tokenizer import Tokenizer
from tests.comparing import collect_column
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_conflicting_columns

UNIGRAM, BPE = 1, 2


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer(PieceModel.load(), chunk_bytes=1000)


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        str(Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    )


def build_model_proto(
    scores: dict[str, float], model_type: int, piece_type: int = 1
) -> bytes:
    """Serialize a synthetic vocabulary, without byte pieces, as a SentencePiece model protobuf."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text: str, score: float, kind: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, kind),
        )

    encoded_pieces = b"".join(
        encode_piece(text, score, piece_type) for text, score in scores.items()
    )
    specs = encode_field(2, bytes([0x18, model_type])) + encode_field(
        3, encode_field(1, b"identity")
    )
    return encode_piece("<unk>", 0, 2) + encoded_pieces + specs


@settings(database=None, deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 1, 1, 40_000]), max_size=60),
    st.lists(
        st.lists(st.sampled_from([1, 1, 40_000]), min_size=1, max_size=9), min_size=1
    ),
)
def test_suffix_array_finds_all_occurrences(text, patterns):
    padded = np.array([pattern + [0] * (9 - len(pattern)) for pattern in patterns])
    assert sorted(zip(*occurrences(np.array(text, np.int32), padded))) == [
        (start, pattern_index)
        for start in range(len(text))
        for pattern_index, pattern in enumerate(patterns)
        if text[start : start + len(pattern)] == pattern
    ]


@settings(database=None, deadline=None, max_examples=60)
@given(texts=st.lists(st.text() | st.text("  \n=-.aeinst▁", max_size=200), min_size=1))
def test_token_ids_match_sentencepiece_for_arbitrary_text(tokenizer, library, texts):
    assert tokenizer.encode_array(pa.array(texts)).to_pylist() == library.encode(texts)


@pytest.mark.parametrize("seed", range(6))
@pytest.mark.parametrize("model_type", [UNIGRAM, BPE], ids=["unigram", "bpe"])
def test_segmentation_matches_sentencepiece_for_random_vocabularies_with_tied_scores(
    model_type, seed
):
    rng = Random(seed)
    alphabet = "ab▁" if seed % 2 else "ab"
    pieces = [*"ab▁", *("".join(rng.choices(alphabet, k=2 + n % 4)) for n in range(30))]
    model_proto = build_model_proto(
        {piece: -rng.randint(1, 6) for piece in pieces}, model_type
    )
    texts = ["".join(rng.choices("aaaabbb ?", k=size)) for size in range(80)]
    actual = Tokenizer(PieceModel(model_proto)).encode_array(pa.array(texts))
    assert actual.to_pylist() == SentencePieceProcessor(model_proto=model_proto).encode(
        texts
    )


def test_rejects_user_defined_pieces():
    with pytest.raises(ValueError, match="user-defined"):
        PieceModel(build_model_proto({"a": 0}, BPE, piece_type=4))


def test_edge_case_rows_round_trip(spark, tokenizer, library):
    texts = [*EDGE_CASE_TEXTS, "one"]
    encoded = tokenizer.tokenize(
        with_conflicting_columns(documents(spark, texts, [None] * 9))
    )
    expected_texts = [text or "" for text in texts]
    assert encoded.withColumn("text", tokenizer.decode("ids")).collect() == [
        (None, ids, len(ids), text)
        for ids, text in zip(library.encode(expected_texts), expected_texts)
    ]
    assert tokenizer.tokenize(documents(spark, [])).isEmpty()


def test_round_trip_fails_only_for_text_with_whitespace_marker(spark, tokenizer):
    round_trips_df = tokenizer.round_trips(
        with_conflicting_columns(documents(spark, [*EDGE_CASE_TEXTS, "a▁b"]))
    )
    assert collect_column(round_trips_df, "round_trip") == [True] * len(
        EDGE_CASE_TEXTS
    ) + [False]


def test_decodes_special_tokens_invalid_bytes_and_out_of_range_ids(
    spark, tokenizer, library
):
    valid_sequences = [
        [1, *library.encode("a b"), 2],
        [2],
        [library.piece_to_id("<0xFF>")],
        [0, 0, 0],
        [],
    ]
    ids_df = spark.createDataFrame(
        zip([*valid_sequences, [None, -1, 32_000], None]), "ids array<int>"
    )
    decoded = collect_column(
        ids_df.select(tokenizer.decode("ids").alias("text")), "text"
    )
    assert decoded == [library.decode(ids) for ids in [*valid_sequences, [0, 0, 0], []]]


def test_token_ids_match_sentencepiece_for_sample_documents(spark, small_dir, library):
    docs = read_table(spark, small_dir, "documents")
    rows = token_round_trips(spark, small_dir).join(docs, "doc_id", "full").collect()
    assert all(row.round_trip and row.ids == library.encode(row.text) for row in rows)
