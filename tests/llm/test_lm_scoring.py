"""Tests for the suffix tree against a dict-based reference, and its unigram base against SQL."""

import math
import random
import zlib
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from filinghouse.llm import lm_scoring, packets, queries
from filinghouse.llm.arrays import KeyIndex, stable_argsort
from filinghouse.statements import statement
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    tokenize_lowercase,
    read_pandas,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted


class ReferenceContextTree:
    def __init__(self, texts, depth, min_count, min_divergence):
        self.depth = depth
        next_counts = defaultdict(Counter)
        for text in texts:
            for history, token in self.steps(text):
                for start in range(len(history) + 1):
                    next_counts[history[start:]][token] += 1
        self.after = {
            key: counts
            for key, counts in next_counts.items()
            if counts.total() >= min_count
        }
        self.totals = {key: counts.total() for key, counts in self.after.items()}
        self.spectra = {
            key: Counter(counts.values()) for key, counts in self.after.items()
        }
        diverging = [
            key for key in self.after if key and self.divergence(key) >= min_divergence
        ]
        self.retained = {
            key[start:] for key in diverging for start in range(len(key))
        } | {()}

    def steps(self, text):
        tokens = [" ", *tokenize_lowercase(text), " "]
        positions = range(1, len(tokens))
        return [
            (tuple(tokens[max(i - self.depth, 0) : i]), tokens[i]) for i in positions
        ]

    def divergence(self, context):
        weighted_log_ratios = (
            n
            * math.log(
                self.chance(context, token, 1) / self.chance(context[1:], token, 1)
            )
            for token, n in self.after[context].items()
        )
        return sum(weighted_log_ratios) / self.totals[context]

    def chance(self, context, token, left_out=0):
        counts = self.after[context]
        count_of_counts = self.spectra[context]
        backoff_prob = (
            self.chance(context[1:], token, left_out)
            if context
            else 1 / (len(counts) + 1)
        )
        discount = (count_of_counts[1] + 1) / (
            count_of_counts[1] + 2 * count_of_counts[2] + 2
        )
        count = counts[token] - left_out
        backoff_mass = discount * (len(counts) - (left_out and count == 0))
        return (max(count - discount, 0) + backoff_mass * backoff_prob) / (
            self.totals[context] - left_out
        )

    def score(self, text):
        def find_context(history):
            return history if history in self.retained else find_context(history[1:])

        return sum(
            math.log10(self.chance(find_context(h), token))
            for h, token in self.steps(text)
        )


@pytest.mark.parametrize(
    "direct_shards", [packets.MAX_DIRECT_SHARDS, 2], ids=["direct", "relayed"]
)
def test_scores_match_normalised_reference_tree(spark, monkeypatch, direct_shards):
    monkeypatch.setattr(packets, "MAX_DIRECT_SHARDS", direct_shards)
    rng, phrases = random.Random(0), ["a b c d", "e b c f", "g", "h", "i", "j k"]
    phrases = phrases * 40 + [f"rare{number}" for number in range(300)]
    texts = [
        " ".join(rng.choices(phrases, k=rng.randrange(40))) for _ in range(150)
    ] + EDGE_CASE_TEXTS
    reference = ReferenceContextTree(
        texts[30:], depth=3, min_count=8, min_divergence=0.01
    )
    assert ("a", "b", "c") in reference.retained < reference.after.keys()
    for context in [(), ("g",), ("a", "b", "c")]:
        vocab = [*reference.after[()], "unknown"]
        assert sum(
            reference.chance(context, token) for token in vocab
        ) == pytest.approx(1)

    docs = add_conflicting_columns(documents(spark, enumerate(texts)), "score", "shard")
    model = lm_scoring.fit(docs.where("doc_id >= 30"))
    assert model.tree.retained.sum() == len(reference.retained)
    scores = collect_sorted(lm_scoring.score(docs, model), "doc_id", "score")
    assert [score for _, score in scores] == pytest.approx(
        [*map(reference.score, texts)], abs=1e-5
    )

    rows = [
        (None, "a"),
        (None, "a b"),
        (-5, "g"),
        (-5, "a b"),
        (-5, "a b"),
        (2**62, "new"),
    ]
    scored = lm_scoring.score(documents(spark, rows), model)
    *counts, scores = zip(
        *collect_sorted(scored, "doc_id", "n_tokens", "n_known", "score")
    )
    assert counts == [
        (None, None, -5, -5, -5, 2**62),
        (2, 3, 2, 3, 3, 2),
        (2, 3, 2, 3, 3, 1),
    ]
    assert scores == pytest.approx(
        [reference.score(text) for _, text in rows], abs=1e-5
    )


@pytest.mark.parametrize(
    ("min_probability", "direct_shards"),
    [(0.02, packets.MAX_DIRECT_SHARDS), (1.0, 2)],
    ids=["some broadcast", "none broadcast, relayed"],
)
def test_scores_match_reference_when_rare_contexts_are_not_broadcast(
    spark, monkeypatch, min_probability, direct_shards
):
    monkeypatch.setattr(packets, "MAX_DIRECT_SHARDS", direct_shards)
    rng, phrases = random.Random(1), ["a b c d", "e b c f", "g", "h", "i", "j k"] * 40
    phrases += ["p q r s", "t q r u", "v b c w", "x g y"] * 3 + [
        f"rare{n}" for n in range(100)
    ]
    texts = [
        " ".join(rng.choices(phrases, k=rng.randrange(40))) for _ in range(200)
    ] + EDGE_CASE_TEXTS
    reference = ReferenceContextTree(
        texts[30:], depth=3, min_count=8, min_divergence=0.01
    )
    assert {("p", "q", "r"), ("v", "b", "c"), ("x", "g")} < reference.retained

    docs = documents(spark, enumerate(texts))
    model = lm_scoring.fit(docs.where("doc_id >= 30"), min_probability=min_probability)
    scores = collect_sorted(lm_scoring.score(docs, model), "doc_id", "score")
    assert [score for _, score in scores] == pytest.approx(
        [*map(reference.score, texts)], abs=1e-5
    )
    n_sharded = lm_scoring.get_retained_rare_contexts(model.gains).count()
    assert 0 < n_sharded == len(reference.retained) - model.tree.retained.sum()


def test_unigram_base_matches_sql_and_tree_outperforms_it_on_held_out_texts(
    spark, medium_data
):
    docs = read_pandas(medium_data, "documents")
    connection = duckdb.connect()
    held_out = [zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in docs.doc_id]
    connection.register("documents", docs)
    connection.register("folds", docs[["doc_id"]].assign(held_out=held_out))
    scores = queries.language_model_scores(spark, medium_data).toPandas()
    assert_same_rows(
        scores.drop(columns="score").itertuples(index=False),
        connection.sql(statement("unigram_scores")).fetchall(),
    )
    held_out_scores = scores[scores.held_out]
    assert (held_out_scores.score > held_out_scores.base_score).mean() > 0.8


def test_fit_and_score_handle_empty_input(spark):
    model = lm_scoring.fit(documents(spark, []), max_depth=1)
    assert lm_scoring.score(documents(spark, []), model).isEmpty()
    assert collect_sorted(lm_scoring.score(documents(spark, [(1, "a")]), model)) == [
        (1, 2, 0, 0, 0)
    ]


def test_sum_by_key_handles_composite_keys_exceeding_64_bits():
    keys = np.random.default_rng(0).integers(-(2**62), 2**62, (5, 10_000))
    table = np.vstack([keys, np.ones(10_000, np.int64)])
    expected = table[:, np.argsort(keys[0])] * [[1], [1], [1], [1], [1], [2]]
    assert np.array_equal(
        packets.sum_by_key(np.hstack([table, table]), keys=5), expected
    )


def test_incremental_aggregation_matches_single_pass():
    tables = np.random.default_rng(0).integers(-20, 20, (9, 3, 100_000))
    assert np.array_equal(
        packets.sum_tables_by_key(tables, keys=2),
        packets.sum_by_key(np.hstack(tables), 2),
    )


def test_small_payloads_are_coalesced_into_packets_without_data_loss(spark):
    tables = np.random.default_rng(0).integers(0, 500, (40, 3, 1000))
    payloads = [(table, packets.assign_shards(table[0], 100), 0) for table in tables]
    sent = packets.address(
        spark.range(1, numPartitions=1), lambda _: payloads, 100
    ).toArrow()
    assert len(sent) <= 100
    received = [
        table
        for _, _, group in packets.read_packets(sent.to_batches())
        for table in group
    ]
    assert sorted(np.hstack(received).T.tolist()) == sorted(
        np.hstack(tables).T.tolist()
    )


def test_packets_round_trip_int64_boundary_values():
    rng = np.random.default_rng(0)
    edge_cases = [0, 1, -1, -2, 254, 2**48 - 1, 2**48, 2**63 - 1, -(2**63)]
    table = np.vstack(
        [rng.choice(edge_cases, (2, 3000)), np.repeat([edge_cases], 3000, axis=0).T]
    )
    shards = rng.integers(0, 400, 3000)
    sent = pa.record_batch(
        list(packets.send(table, shards, 0)), ["shard", "kind", "packet"]
    )
    received = {
        shard: np.hstack(list(group)).tolist()
        for shard, _, group in packets.read_packets([sent])
    }
    assert received == {shard: table[:, shards == shard].tolist() for shard in shards}


@pytest.mark.parametrize("size", [0, 1, 20_000])
def test_key_lookup_and_stable_argsort_match_numpy(size):
    rng = np.random.default_rng(0)
    lookup_keys = np.append(rng.integers(0, 2**63, 20_000), 0)
    keys = rng.choice(lookup_keys, size)
    indices = KeyIndex(keys).find(lookup_keys)
    assert np.array_equal(indices >= 0, np.isin(lookup_keys, keys))
    assert np.array_equal(keys[indices[indices >= 0]], lookup_keys[indices >= 0])
    assert np.array_equal(stable_argsort(keys), np.argsort(keys, kind="stable"))
