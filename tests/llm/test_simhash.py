"""Tests for SimHash fingerprints, bucket keys and connected components against brute force."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from filinghouse.llm import golay, queries, simhash
from filinghouse.llm.components import connected_components
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    tokenize_lowercase,
    prose,
    read_pandas,
    table,
    add_conflicting_columns,
)
from tests.support import collect_sorted


def plain_fingerprint(text):
    words = tokenize_lowercase(text)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    bit_columns = zip(
        *(f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles)
    )
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in bit_columns), 2
    )


def reference_connected_components(edges):
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def test_near_duplicate_groups_match_brute_force(spark, small_data, tmp_path):
    variants = [f"{prose(5, 900)} {prose(seed, 3)}" for seed in range(25)]
    texts = [*EDGE_CASE_TEXTS, *variants, *read_pandas(small_data, "documents").text]
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    similar_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    roots = reference_connected_components(similar_pairs)
    assert any(fingerprints[a] != fingerprints[b] for a, b in similar_pairs)
    assert collect_sorted(queries.near_duplicate_groups(spark, str(tmp_path))) == [
        (doc_id, f"{bits:016x}", roots.get(doc_id, doc_id))
        for doc_id, bits in fingerprints.items()
    ]


def test_words_within_hamming_distance_two_share_a_codeword():
    # The Golay code is linear, so testing one word per syndrome covers all words.
    words = np.arange(1 << 11)
    indices = golay.nearby_indices(words)
    assert {len(set(row)) for row in indices.tolist()} == {1, 6}
    for first_mask, second_mask in combinations(
        [0, *(1 << bit for bit in range(23))], 2
    ):
        flipped_indices = golay.nearby_indices(words ^ first_mask ^ second_mask)
        assert (
            (indices[:, :, None] == flipped_indices[:, None, :]).any(axis=(1, 2)).all()
        )


@pytest.mark.parametrize(("max_distance", "max_bucket"), [(2, 1000), (2, 3), (1, 3)])
def test_finds_all_similar_pairs_with_skewed_buckets(spark, max_distance, max_bucket):
    rng = np.random.default_rng(0)
    centres = rng.integers(-(2**63), 2**63, 5).repeat(120)
    flips = np.left_shift(rng.integers(0, 2, (3, 600)), rng.integers(0, 64, (3, 600)))
    fingerprints = np.unique(centres ^ np.bitwise_xor.reduce(flips)).tolist()
    fingerprints_df = table(spark, "fingerprint long", zip(fingerprints))
    assert collect_sorted(
        simhash.find_similar_pairs(fingerprints_df, max_distance, max_bucket).distinct()
    ) == [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def test_connected_components_merges_chains_and_stars_across_partitions(spark):
    nodes = random.Random(0).sample(range(-500, 500), 600)
    edges = [*zip(nodes[:200], nodes[1:201]), *((500, node) for node in nodes[300:500])]
    edges += [*zip(nodes[500::2], nodes[501::2]), edges[0], (7777, 7777)]
    roots = connected_components(
        table(spark, "a long, b long", edges), links_per_task=100
    )
    assert dict(collect_sorted(roots)) == {
        n: root
        for n, root in reference_connected_components(edges).items()
        if n != root
    }


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    a, b, c = prose(1), prose(2), prose(3)
    rows = [
        (1, a),
        (1, a),
        (2, a.upper()),
        (3, None),
        (4, ""),
        (None, b),
        (None, b),
        (5, c),
    ]
    docs = add_conflicting_columns(
        documents(spark, rows), "fingerprint", "listed_id", "place", "row"
    )
    deduped = simhash.drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    assert collect_sorted(deduped, "doc_id", "text") == [
        (None, b),
        (1, a),
        (3, None),
        (5, c),
    ]


def test_deduplication_keeps_dissimilar_texts_with_same_id(spark):
    a, b, c, d, long_text = *map(prose, range(4)), prose(5, 900)
    variants = (f"{long_text} {prose(seed, 3)}" for seed in range(25))
    near_duplicate = next(
        text
        for text in variants
        if (plain_fingerprint(text) ^ plain_fingerprint(long_text)).bit_count()
        in (1, 2)
    )
    rows = [
        (None, a),
        (None, b),
        (None, c),
        (1, c),
        (1, d),
        (2, d),
        (2, long_text),
        (2, near_duplicate),
    ]
    deduped = simhash.drop_near_duplicates(documents(spark, rows)).collect()
    assert Counter(map(tuple, deduped)) == Counter(
        [(None, a), (None, b), (1, c), (1, d), (2, near_duplicate)]
    )


def test_empty_input_produces_no_groups(spark):
    assert simhash.find_near_duplicates(documents(spark, [])).isEmpty()
