"""Tests for verbatim and paraphrased contamination (synthetic), and recall against brute force."""

import random
import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from filinghouse.llm import decontamination, latent_index, queries
from filinghouse.llm.decontamination import find_matches, flag_documents, lcs_length
from filinghouse.llm.words import find_terms
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_pandas,
    table,
    add_conflicting_columns,
)
from tests.support import collect_sorted

BENCHMARK_SCHEMA = "item_id long, text string"


def test_lcs_length_matches_dynamic_programming():
    rng = random.Random(0)
    for _ in range(200):
        first, second = (rng.choices(range(4), k=rng.randrange(70)) for _ in range(2))
        row = [0] * (len(second) + 1)
        for word in first:
            prev_row = row.copy()
            for i, other in enumerate(second, 1):
                row[i] = (
                    prev_row[i - 1] + 1
                    if word == other
                    else max(prev_row[i], row[i - 1])
                )
        assert lcs_length(first, second) == row[-1]


def test_randomised_basis_approximates_exact_svd(spark):
    texts = [f"{prose(seed % 7, 20)} {prose(seed, 8)}" for seed in range(120)]
    hashes, bounds = latent_index.word_hashes(pa.array(texts))
    docs = documents(spark, enumerate(texts))
    vocab = latent_index.TermVocabulary(
        np.unique(hashes), latent_index.compute_idf(docs)
    )
    doc_term_ids = np.split(vocab.columns(hashes), bounds[1:-1])
    counts = [
        np.bincount(term_ids, minlength=len(vocab.hashes)) for term_ids in doc_term_ids
    ]
    matrix = counts * vocab.weights(vocab.hashes)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)

    basis = latent_index.fit_latent_basis(
        docs.selectExpr("text", "1D AS weight"), vocab, rank=7
    )[:-1]
    singular_values = np.linalg.norm(matrix @ basis, axis=0)
    assert singular_values == pytest.approx(
        np.linalg.svd(matrix, compute_uv=False)[:7], rel=0.01
    )


def test_contamination_flags_match_brute_force(spark, medium_data):
    def normalise(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [normalise(text) for text in read_pandas(medium_data, "benchmark").text]
    docs = read_pandas(medium_data, "documents")
    match_counts = [
        sum(item in text for item in items) for text in map(normalise, docs.text)
    ]
    flags = queries.contamination_flags(spark, medium_data)
    assert sum(match_counts) > 10
    assert collect_sorted(flags, "doc_id", "n_items", "contaminated") == sorted(
        zip(docs.doc_id, match_counts, map(bool, match_counts))
    )


@pytest.mark.parametrize("rank", [256, 64])
def test_detects_paraphrased_items_without_false_positives(spark, large_data, rank):
    rng = random.Random(0)
    items = read_pandas(large_data, "benchmark")
    docs = read_pandas(large_data, "documents").text
    docs = [
        doc for doc in docs[:600] if not any(text[:30] in doc for text in items.text)
    ]

    def paraphrase(text):
        words = text.split()
        for i in rng.sample(range(len(words)), len(words) // 4):
            words[i] = rng.choice(["", "other", "quite another"])
        return " ".join(words)

    for item_id, text in zip(items.item_id, items.text):
        doc = docs[item_id]
        docs[item_id] = (
            f"{doc[: len(doc) // 2]} {paraphrase(text)} {doc[len(doc) // 2 :]}"
        )
    benchmark = queries.read_table(spark, large_data, "benchmark")
    matches = find_matches(documents(spark, enumerate(docs)), benchmark, rank=rank)
    matched_pairs = collect_sorted(matches, "doc_id", "item_id")
    assert all(doc_id == item_id for doc_id, item_id in matched_pairs)
    assert len(matched_pairs) >= 0.95 * len(items)


def test_partial_quote_recall_against_brute_force_ngram_search(spark, large_data):
    length = decontamination.MatchCriteria().min_quoted_words

    def get_ngrams(text):
        words = re.findall(r"[^\W_]+", text.lower())
        return [" ".join(words[i : i + length]) for i in range(len(words) - length + 1)]

    rng = random.Random(0)
    items = read_pandas(large_data, "benchmark")
    ngram_index = {
        ngram: item.item_id
        for item in items.itertuples()
        for ngram in get_ngrams(item.text)
    }
    docs = list(read_pandas(large_data, "documents").text[:900])
    for i, ngram in enumerate(rng.sample(sorted(ngram_index), 500)):
        offset = rng.randint(0, len(docs[i]))
        docs[i] = f"{docs[i][:offset]} {ngram} {docs[i][offset:]}"
    expected = {
        (i, ngram_index[ngram])
        for i, doc in enumerate(docs)
        for ngram in get_ngrams(doc)
        if ngram in ngram_index
    }
    benchmark = queries.read_table(spark, large_data, "benchmark")
    matches = find_matches(documents(spark, enumerate(docs)), benchmark)
    actual = set(collect_sorted(matches, "doc_id", "item_id"))
    full_matches = set(
        collect_sorted(matches.where("lcs_share = 1"), "doc_id", "item_id")
    )
    assert actual <= expected | full_matches
    assert len(actual & expected) >= 0.9 * len(expected)


def test_detects_quotes_across_chunk_boundaries_of_long_item(spark):
    words = [f"w{i}" for i in range(700)]
    length = decontamination.MatchCriteria().min_quoted_words
    starts = range(len(words) - length + 1)
    quotes = [(i, " ".join(words[i : i + length])) for i in starts]
    too_short = [(-i, " ".join(words[i : i + length - 1])) for i in range(230, 270)]
    benchmark = table(spark, BENCHMARK_SCHEMA, [(1, " ".join(words))])
    matches = find_matches(documents(spark, quotes + too_short), benchmark)
    assert {doc_id for (doc_id,) in collect_sorted(matches, "doc_id")} == set(starts)


def test_matching_handles_unicode_punctuation_and_unspaced_cjk(spark):
    def make_cjk_text(seed, count):
        return "".join(
            map(chr, random.Random(seed).choices(range(0x4E00, 0x5200), k=count))
        )

    words = prose(1, 40).split()
    unspaced = make_cjk_text(1, 50)
    items = [(1, " ".join(f'"{word}"' for word in words)), (2, unspaced), (3, "… — 😀")]
    texts = [
        " ".join(f"“{word}”" for word in words),
        "\xa0".join(words),
        f"{make_cjk_text(2, 300)}{unspaced[:20]}，{unspaced[20:]}{make_cjk_text(3, 300)}",
        f"{make_cjk_text(4, 3000)} … — 😀",
    ]
    matches = find_matches(
        documents(spark, enumerate(texts)), table(spark, BENCHMARK_SCHEMA, items)
    )
    assert collect_sorted(matches, "doc_id", "item_id", "lcs_share") == [
        (0, 1, 1),
        (1, 1, 1),
        (2, 2, 1),
    ]


def test_terms_split_on_unicode_punctuation_and_between_ideographs():
    texts = [
        "it’s\xa0«öö»—e\u0301",
        None,
        "日本",
        "語。a😀b・한국어 𠀀𠀁",
        "",
        "\ufeffx_1",
    ]
    expected = ["it s öö e\u0301", "", "日 本", "語 a b 한국어 𠀀 𠀁", "", "x 1"]
    terms = find_terms(pa.array(["skipped", *texts])[1:])
    tokens = [
        terms.data[start:end].tobytes().decode()
        for start, end in zip(terms.starts, terms.ends)
    ]
    assert [
        " ".join(tokens[start:end]) for start, end in pairwise(terms.bounds)
    ] == expected


def test_drop_contaminated_keeps_clean_document_with_same_id(spark):
    item = f"{prose(1)} {'0 ' * 20}"
    clean = f"{prose(2)} {'0 ' * 20}"
    docs = documents(spark, [(1, item), (1, clean), (None, item), (None, clean)])
    matches = find_matches(docs, table(spark, BENCHMARK_SCHEMA, [(7, item)]))
    assert collect_sorted(decontamination.drop_contaminated(docs, matches)) == [
        (None, clean),
        (1, clean),
    ]


def test_handles_edge_case_rows_answers_and_multiple_passes(spark):
    parts = [prose(seed, 14) for seed in (11, 12, 13)]
    items = [
        (1, " ".join(parts), "forty two"),
        (2, prose(14, 8), None),
        (None, prose(15), None),
    ]
    items += [
        items[0],
        (3, None, None),
        (4, " ?! " * 50_000, "x"),
        (5, prose(16, 5000), None),
    ]
    reordered = " ".join(parts[::-1])
    texts = [
        f"{prose(1, 9000)} {prose(14, 8).upper()}!",
        f"{reordered} forty two",
        reordered,
    ]
    texts.append(prose(16, 5000)[10_000:14_000])
    rows = [*enumerate([*texts, *EDGE_CASE_TEXTS]), (0, texts[0]), (None, prose(15))]
    docs = add_conflicting_columns(
        documents(spark, rows), "item_id", "cosine", "weight"
    )
    benchmark = table(spark, f"{BENCHMARK_SCHEMA}, answer string", items)
    matches = find_matches(docs, benchmark, benchmark_bytes_per_pass=20_000)

    flagged = flag_documents(docs, matches).where("contaminated")
    assert collect_sorted(flagged, "doc_id", "item_id") == [
        (None, None),
        (0, 2),
        (1, 1),
        (3, 5),
    ]
    clean_docs = decontamination.drop_contaminated(docs, matches)
    assert (clean_docs.columns, clean_docs.count()) == (docs.columns, len(rows) - 5)


@pytest.mark.parametrize(
    ("rows", "items"),
    [([], [(1, "an item")]), ([(1, "a text")], []), ([(1, "🫨")], [(1, "🫨")])],
)
def test_no_matches_when_either_input_has_no_terms(spark, rows, items):
    docs = documents(spark, rows)
    flags = flag_documents(
        docs, find_matches(docs, table(spark, BENCHMARK_SCHEMA, items))
    )
    assert collect_sorted(flags, "contaminated") == [(False,)] * len(rows)


def test_latent_basis_is_fitted_on_all_documents_of_large_corpus(spark, monkeypatch):
    row_counts = []
    original_gram_product = latent_index._gram_product

    def spy_gram_product(texts, terms, matrix):
        row_counts.append(texts.count())
        return original_gram_product(texts, terms, matrix)

    monkeypatch.setattr(latent_index, "_gram_product", spy_gram_product)
    docs = spark.range(4000).selectExpr(
        "id doc_id", "repeat(md5(string(id)) || ' ', 40) text"
    )
    docs = docs.union(documents(spark, [(-1, prose(1))]))
    matches = find_matches(docs, table(spark, BENCHMARK_SCHEMA, [(7, prose(1))]))
    assert collect_sorted(matches, "doc_id", "item_id") == [(-1, 7)]
    assert row_counts[-1] == docs.count() + 1
