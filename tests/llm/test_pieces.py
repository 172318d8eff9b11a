"""Tests for the NumPy SentencePiece implementation against the reference library."""

import hashlib
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from filinghouse.llm import pieces, queries
from filinghouse.llm.piece_model import PieceModel
from filinghouse.steps import InputError
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_pandas,
    table,
    add_conflicting_columns,
)
from tests.support import collect_sorted

MODEL_URI = queries.tokenizer_file_path(queries.PIECE_MODEL)
MODEL_BYTES = Path(MODEL_URI.removeprefix("file://")).read_bytes()
REFERENCE_TOKENIZER = SentencePieceProcessor(model_proto=MODEL_BYTES)


@pytest.fixture(scope="module")
def codec():
    return pieces.PieceCodec(PieceModel.parse(MODEL_BYTES))


@settings(deadline=None, max_examples=200, database=None, derandomize=True)
@given(
    st.lists(
        st.text() | st.text(" ▁\r\nathe=-1😀", max_size=80), min_size=1, max_size=8
    )
)
def test_encode_matches_reference_and_round_trips(codec, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == [REFERENCE_TOKENIZER.encode(text) for text in texts]
    assert codec.decode(ids) == [text.replace("▁", " ") for text in texts]


def test_encode_matches_reference_around_long_word_threshold(codec):
    runs = [" " * 20_000, "a" * 20_000, "=-" * 10_000, prose(0, 5000).replace(" ", "")]
    texts = [run[:size] for run in runs for size in (17, 511, 512, 20_000)]
    assert codec.encode(pa.array(texts)).to_pylist() == [
        REFERENCE_TOKENIZER.encode(text) for text in texts
    ]


def test_decode_matches_reference_for_arbitrary_ids(codec):
    rng = random.Random(0)
    id_pool = [
        0,
        1,
        2,
        35,
        259,
        *REFERENCE_TOKENIZER.encode(" the  x 𐍈 ߷"),
        *rng.sample(range(32_000), 4),
    ]
    sequences = [rng.choices(id_pool, k=rng.randrange(1, 7)) for _ in range(5000)]
    assert codec.decode(pa.array(sequences)) == [
        REFERENCE_TOKENIZER.decode(ids) for ids in sequences
    ]


def test_rejects_non_bpe_model():
    with pytest.raises(InputError, match="type BPE"):
        PieceModel.parse(MODEL_BYTES + bytes([0x12, 2, 0x18, 1]))


def test_encodes_and_decodes_edge_case_rows(spark):
    docs = add_conflicting_columns(
        documents(spark, [(None, text) for text in EDGE_CASE_TEXTS]), "ids", "decoded"
    )
    rows = pieces.decode(pieces.encode(docs, MODEL_URI), MODEL_URI).collect()
    assert len(rows) == len(EDGE_CASE_TEXTS)
    for row in rows:
        assert row.ids == REFERENCE_TOKENIZER.encode(row.text or "")
        assert row.decoded == (row.text or "").replace("▁", " ")
    ids_df = table(
        spark, "ids array<int>", [(None,), ([None, *REFERENCE_TOKENIZER.encode("a")],)]
    )
    assert collect_sorted(pieces.decode(ids_df, MODEL_URI), "decoded") == [
        ("",),
        ("a",),
    ]
    assert pieces.round_trip(documents(spark, []), MODEL_URI).isEmpty()


def test_round_trip_digests_match_reference_for_all_documents(spark, small_data):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    docs = read_pandas(small_data, "documents")
    assert collect_sorted(queries.piece_round_trips(spark, small_data)) == sorted(
        (
            doc_id,
            len(ids),
            digest(",".join(map(str, ids))),
            digest(REFERENCE_TOKENIZER.decode(ids)),
        )
        for doc_id, ids in zip(docs.doc_id, map(REFERENCE_TOKENIZER.encode, docs.text))
    )
