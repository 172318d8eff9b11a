"""Tests for Huffman coding, word-by-word encoding, and lossless token file round trips."""

import random
import zlib
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from filinghouse.llm import queries, text_encoder, token_files
from filinghouse.llm.arrays import from_strings
from filinghouse.llm.huffman import HuffmanCode, compute_code_lengths
from filinghouse.llm.word_memo import WordCache
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    read_pandas,
    add_conflicting_columns,
)
from tests.support import collect_sorted

TOKENIZER_URI = queries.tokenizer_file_path(queries.BYTE_TOKENIZER)
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_URI.removeprefix("file://"))


def reference_token_ids(text):
    return [
        *REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids,
        queries.EOS_TOKEN_ID,
    ]


@pytest.mark.parametrize("max_bits", [3, 4, 5])
@pytest.mark.parametrize(
    "counts", [[1, 1, 2, 4, 8, 16], [5, 5, 5, 5, 5], [900, 3, 1], [7]]
)
def test_code_lengths_are_optimal_within_max_bits(counts, max_bits):
    lengths = compute_code_lengths(np.array([0, *counts]), max_bits).astype(int)
    candidates = np.array(list(product(range(1, max_bits + 1), repeat=len(counts))))
    assert (
        lengths[0] == 0
        and lengths.max() <= max_bits
        and np.sum(0.5 ** lengths[1:]) <= 1
    )
    assert (
        lengths[1:] @ counts
        == (candidates[np.sum(0.5**candidates, axis=1) <= 1] @ counts).min()
    )


def test_code_words_are_canonical():
    bits, _ = HuffmanCode(np.array([2, 1, 3, 3], np.uint8)).encode(
        np.array([1, 0, 2, 3]), 4
    )
    assert bits == bytes([0b0_10_110_11, 0b1000_0000])


@pytest.mark.parametrize("max_bits", [12, 25])
def test_blocks_decode_independently(max_bits):
    counts = np.append(2 ** np.arange(40), np.ones(3000, int))
    code = HuffmanCode(compute_code_lengths(counts, max_bits))
    symbols = np.random.default_rng(0).integers(20, 60, 10_003)
    bits, checkpoints = code.encode(symbols, 100)
    data = np.frombuffer(bits, np.uint8)
    assert np.array_equal(
        code.decode(data, checkpoints, np.array([100] * 100 + [3])), symbols
    )
    assert np.array_equal(
        code.decode(data, checkpoints[7:8], np.array([100])), symbols[700:800]
    )


@pytest.mark.parametrize("name", [queries.BYTE_TOKENIZER, "word_bpe_49k.json"])
def test_word_by_word_encoding_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(text_encoder, "REMEMBERED_WORDS", 300)
    definition = Path(
        queries.tokenizer_file_path(name).removeprefix("file://")
    ).read_text("utf-8")
    encoder = text_encoder.TextEncoder(definition)
    reference = Tokenizer.from_str(definition)
    fragments = [
        *"   \n\t\r\x1c\x85\xa0\u1680\u2003\u2028\u205f\u3000aé1.😀'",
        "'s",
        "<|endoftext|>",
    ]
    fragments += [*",:;!?\n\0-", "'ll", " a", "international", "x" * 22, "日本語"]
    rng = random.Random(0)
    for size in (1, 1, 3, 12, 12, 40):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(size))) for _ in range(400)
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@pytest.mark.parametrize("slots", [1, 1000])
def test_word_cache_has_no_false_hits(slots):
    words = [
        b"a",
        b"a\0",
        b"\0",
        b"x" * 23,
        b"x" * 24,
        b"x" * 23 + b"y",
        b"x" * 99,
        b"a",
    ]
    cache = WordCache(slots, largest_id=99_999)
    encode_calls = []

    def encode(uncached_words):
        encode_calls.append(uncached_words.to_pylist())
        return pa.array(
            [[99_999, words.index(word)] for word in encode_calls[-1]],
            pa.list_(pa.int32()),
        )

    for _ in range(2):
        ids, _ = cache.ids_of(*from_strings(pa.array(words)), encode)
        assert ids.reshape(-1, 2).tolist() == [
            [99_999, words.index(word)] for word in words
        ]
    assert encode_calls == [words[:-1], words[1:-1] if slots == 1 else words[4:-1]]


def test_edge_case_rows_round_trip_in_order_for_full_and_range_reads(
    spark, tmp_path, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        (None, "no id"),
        (-(2**63), "twice"),
        (-(2**63), "twice"),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    docs = add_conflicting_columns(documents(spark, rows), "shard", "ids")
    folder = str(tmp_path / "tokens")
    token_files.write_tokens(docs, folder, TOKENIZER_URI, queries.EOS_TOKEN_ID)

    ids = [reference_token_ids(text) for _, text in rows]
    starts = accumulate(map(len, ids), initial=0)
    assert collect_sorted(token_files.read_documents(spark, folder)) == [
        (doc_id, start, len(doc_tokens), np.array(doc_tokens, "<u4").tobytes())
        for (doc_id, _), start, doc_tokens in zip(rows, starts, ids)
    ]
    files = sorted(Path(folder, "segments").rglob("*.parquet"))
    stored_doc_ids = [
        doc_ids
        for file in files
        for doc_ids in pq.read_table(file)["doc_ids"].to_pylist()
    ]
    assert len(files) > 2 and sum(stored_doc_ids, []) == [doc_id for doc_id, _ in rows]

    parts = collect_sorted(token_files.read_range(spark, folder, 5, 9000))
    assert (
        parts[0][0] == 5
        and sum((part for _, part in parts), []) == sum(ids, [])[5:9000]
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_and_single_token_inputs_round_trip(spark, tmp_path, rows):
    token_files.write_tokens(
        documents(spark, rows), str(tmp_path), TOKENIZER_URI, end_id=70_000
    )
    written_df = token_files.read_documents(spark, str(tmp_path))
    assert collect_sorted(written_df, "ids") == [
        ((70_000).to_bytes(4, "little"),)
    ] * len(rows)


def test_token_file_index_matches_reference_checksums(spark, small_data):
    docs = read_pandas(small_data, "documents").sort_values("doc_id")
    ids = [np.array(reference_token_ids(text), "<u4") for text in docs.text]
    sizes = [len(doc_tokens) for doc_tokens in ids]
    expected = zip(
        docs.doc_id, accumulate(sizes, initial=0), sizes, map(zlib.crc32, ids)
    )
    assert collect_sorted(queries.token_file_index(spark, small_data)) == list(expected)
