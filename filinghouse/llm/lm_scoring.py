"""Score texts with a probabilistic suffix tree trained on the full corpus.

The tree grows one level per pass (Ron, Singer and Tishby, "The Power of Amnesia", 1996). A sequence
is a candidate context if it occurs at least ``min_count`` times, regardless of corpus size.
Candidates with a relative frequency of at least ``min_probability`` become nodes, at most
``1 / min_probability`` per level, and are broadcast. The other candidates are tested and looked up
in a sharded table. Successor counts for each context are exact, include singletons, and also stay
sharded.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filinghouse.llm import packets, rare_contexts
from filinghouse.llm.arrays import stable_argsort
from filinghouse.llm.rare_contexts import ANY_SYMBOL, KeyFilter
from filinghouse.llm.selection import row_key, filter_by_ids, exclude_by_ids
from filinghouse.llm.suffix_tree import (
    LOG_SCALE,
    EMPTY_FOLLOWER_COUNTS,
    NO_NODE,
    ROOT,
    FollowerCounts,
    Nodes,
    SuffixTree,
    estimate_discount,
    extended_keys,
    token_hashes,
)
from filinghouse.llm.tasks import (
    Batches,
    Columns,
    chunk_batches,
    map_partitions,
    broadcast_model,
    sum_over_partitions,
    sanitize_text,
)
from filinghouse.operators.joins import lookup_join
from filinghouse.operators.sets import union_all
from filinghouse.scratch import cut_lineage, shuffle_cleanup, materialize

# Packet kinds, in the order a shard reads them. From _RARE_COUNTS on, successors of rare contexts
# use two kinds per context length: first off the context's owner shard, then on it.
_COUNTS, _REQUESTS, _GAINS, _GAIN_REQUESTS, _SUMS, _RARE_COUNTS = range(6)

# Counts are pre-aggregated per chunk, which is processed in parts whose arrays fit in CPU cache.
_CHUNK_BYTES, _PART_BYTES = 3 << 20, 1 << 18
_TEXT_BYTES_PER_SHARD = 20 << 20


@dataclass(frozen=True)
class LanguageModel:
    """A suffix tree and the packets holding its nodes' successor counts.

    ``gains`` holds the packets for retained contexts that are not nodes, and ``gaining`` is a
    filter over their keys.
    """

    tree: SuffixTree
    followers: DataFrame
    gains: DataFrame
    gaining: KeyFilter
    shards: int


def fit(
    docs: DataFrame,
    max_depth: int = 3,
    min_probability: float = 2e-6,
    min_count: int = 8,
    min_divergence: float = 0.01,
) -> LanguageModel:
    """Fit a suffix tree on all rows, with contexts of up to ``max_depth`` tokens.

    A candidate needs ``min_count`` occurrences. It is retained if its next-symbol distribution
    diverges from its parent's by ``min_divergence`` nats, or if a longer context needs it as a
    suffix. The Kullback-Leibler divergence uses a leave-one-out estimate, since the plug-in
    estimate would accept every sparsely observed context. ``min_probability`` only controls which
    contexts are broadcast and does not affect the scores.

    Null text is treated as empty, and rows are not deduplicated. Words are identified by 63-bit
    hashes.
    """
    spark = docs.sparkSession
    texts = docs.select(sanitize_text())
    corpus_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_shards = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        corpus_bytes // _TEXT_BYTES_PER_SHARD,
    )

    nodes = Nodes()
    candidates = KeyFilter()
    levels = []
    rare_levels = []
    for depth in range(max_depth + 1):
        level_counts = materialize(
            _count_successors(texts, nodes, candidates, depth, num_shards)
        )
        levels.append(level_counts.where(F.col("kind") == _COUNTS))
        rare_levels.append(level_counts.where(F.col("kind") != _COUNTS))
        if depth == 0:
            num_tokens = _compute_successor_stats(levels[0], nodes)[0, ROOT]
            min_node_count = max(min_count, math.ceil(min_probability * num_tokens))
        if min_node_count > min_count and depth < max_depth:
            candidates = _find_rare_candidates(
                level_counts, nodes, min_count, min_node_count
            )
        nodes = nodes.grown(_find_frequent_contexts(levels[-1], min_node_count))

    successors = union_all(levels)
    total, distinct, singletons, doubletons = _compute_successor_stats(
        successors, nodes
    )
    discount = estimate_discount(singletons, doubletons)
    tree = SuffixTree(nodes, max_depth, total, distinct, discount, retained=total > 0)
    with shuffle_cleanup(spark):
        divergence = _compute_log_ratios(successors, tree, num_shards) / np.maximum(
            total, 1
        )
    keep_mask = (total > 0) & (divergence >= min_divergence)

    gains = successors.limit(0)
    gain_filter = KeyFilter()
    if min_node_count > min_count:
        counts = union_all(levels[:-1] + rare_levels)
        gains = materialize(
            _test_rare_contexts(counts, tree, num_shards, min_count, min_divergence)
        )
        retained = get_retained_rare_contexts(gains)
        gain_filter = _build_key_filter(
            retained, lambda batches: (b["key"].to_numpy() for b in batches)
        )
        keep_mask[retained.select("stem").distinct().toArrow()["stem"].to_numpy()] = (
            True
        )
    return LanguageModel(
        tree.pruned(keep_mask), successors, gains, gain_filter, num_shards
    )


def get_retained_rare_contexts(gains: DataFrame) -> DataFrame:
    """Return the ``key`` and ``stem`` of each context in a model's ``gains``."""

    def extract_contexts(batches: Batches) -> Iterator[Columns]:
        for symbols, keys, _, stems in _receive_tables(batches):
            yield keys[symbols == ANY_SYMBOL], stems[symbols == ANY_SYMBOL]

    return map_partitions(gains, extract_contexts, "key long, stem long")


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each full text, predicting every token from its longest retained suffix.

    Returns ``doc_id``, ``n_tokens`` (words plus an end token), ``n_known`` (tokens seen in
    training), ``base_score`` (log10 probability under add-one unigrams) and ``score`` (under the
    tree). Every row is scored on its own text, even if its id is null or duplicated. Null or empty
    text counts as one end token. Other columns are ignored. A model fitted on an empty corpus
    scores everything 0.
    """
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text())
    # Ids compress far better than hashes, so use the id as the key when it is unique and non-null.
    ambiguous_ids = cut_lineage(
        texts.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL")
    )
    if ambiguous_ids.isEmpty():
        return _score_texts(texts.toDF("key", "text"), model).withColumnRenamed(
            "key", "doc_id"
        )
    keyed_by_id = exclude_by_ids(texts, ambiguous_ids).withColumn(
        "key", F.col("doc_id")
    )
    keyed_by_hash = filter_by_ids(texts, ambiguous_ids).withColumn("key", row_key())
    scores = _score_texts(
        keyed_by_id.union(keyed_by_hash.distinct()).drop("doc_id"), model
    )
    return lookup_join(
        keyed_by_id.union(keyed_by_hash).drop("text"), scores, "key"
    ).drop("key")


def _score_texts(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute token counts and scores for each ``text``, identified by its unique ``key``."""
    tree_bc = broadcast_model(texts.sparkSession, model.tree)
    num_shards = model.shards

    def make_sums_parcel(sums: np.ndarray) -> packets.Parcel:
        return sums, packets.assign_shards(sums[0], num_shards), _SUMS

    def emit_requests(batches: Batches) -> Iterator[packets.Parcel]:
        tree = tree_bc.value
        for chunk in chunk_batches(batches, size=_PART_BYTES):
            hashes, lengths = token_hashes(chunk["text"])
            symbols = tree.nodes.symbols(hashes)
            ids = chunk["key"].to_numpy().repeat(lengths)
            states = tree.states(list(tree.nodes.histories(symbols, tree.depth)))
            node_ids = tree.nodes.find(states, symbols)
            costs = [
                node_ids != NO_NODE,
                *tree.node_costs.take(np.maximum(node_ids, ROOT), axis=1),
            ]
            doc_starts = np.cumsum(lengths) - lengths
            sums = [
                np.add.reduceat(column, doc_starts, dtype=np.int64) for column in costs
            ]
            yield make_sums_parcel(
                np.stack([ids[doc_starts], *sums, np.zeros_like(doc_starts)])
            )
            unmatched_idx = np.flatnonzero(node_ids == NO_NODE)
            tokens = np.stack(
                [
                    ids[unmatched_idx],
                    symbols[unmatched_idx],
                    states[unmatched_idx],
                    np.ones_like(unmatched_idx),
                ]
            )
            tokens = packets.sum_by_key(tokens, keys=3)
            partition_keys = tree.nodes.anchors(tokens[2], tokens[1])
            yield tokens, packets.assign_shards(partition_keys, num_shards), _REQUESTS

    def resolve_requests(batches: Batches) -> Iterator[packets.Parcel]:
        successors = EMPTY_FOLLOWER_COUNTS
        for _, kind, tables in packets.read_packets(batches):
            if kind == _COUNTS:
                counts = np.hstack(list(tables))
                successors = FollowerCounts(
                    counts.compress(tree_bc.value.retained[counts[1]], axis=1)
                )
            elif kind == _REQUESTS:
                for tokens in packets.concat_small_tables(tables):
                    yield make_sums_parcel(
                        _sum_document_costs(tokens, tree_bc.value, successors)
                    )
            else:
                yield make_sums_parcel(packets.sum_tables_by_key(tables, keys=1))

    def aggregate_scores(batches: Batches) -> Iterator[Columns]:
        for _, _, tables in packets.read_packets(batches):
            ids, num_tokens, num_known, base_cost, cost, gain = (
                packets.sum_tables_by_key(tables, keys=1)
            )
            yield ids, num_tokens, num_known, -base_cost / LOG_SCALE, (
                gain - cost
            ) / LOG_SCALE

    requests = model.followers.union(packets.address(texts, emit_requests, num_shards))
    partial_sums = packets.address(
        packets.repartition_by_shard(requests, num_shards), resolve_requests, num_shards
    )
    if model.gaining.words is not None:
        # Materialize first so that the two token shuffles never use disk at the same time.
        partial_sums = partial_sums.union(
            materialize(_look_up_gains(texts, model, tree_bc))
        )
    schema = "key long, n_tokens long, n_known long, base_score double, score double"
    return map_partitions(
        packets.repartition_by_shard(partial_sums, num_shards), aggregate_scores, schema
    )


def _look_up_gains(
    texts: DataFrame, model: LanguageModel, tree_bc: Broadcast[SuffixTree]
) -> DataFrame:
    """Return packets with each text's score gain from the retained rare contexts."""
    gain_filter_bc = broadcast_model(texts.sparkSession, model.gaining)
    num_shards = model.shards

    def emit_requests(batches: Batches) -> Iterator[packets.Parcel]:
        nodes = tree_bc.value.nodes
        depth = tree_bc.value.depth
        for chunk in chunk_batches(batches, size=_PART_BYTES):
            hashes, lengths = token_hashes(chunk["text"])
            symbols = nodes.symbols(hashes)
            ids = chunk["key"].to_numpy().repeat(lengths)
            histories = list(nodes.histories(symbols, depth))
            positions, stems, older_tokens = rare_contexts.longest_occurrences(
                symbols, histories, gain_filter_bc.value
            )
            owner_shards = packets.assign_shards(
                rare_contexts.context_partition_keys(stems, older_tokens), num_shards
            )
            yield np.vstack(
                [ids[positions], symbols[positions], stems, older_tokens]
            ), owner_shards, _GAIN_REQUESTS

    def resolve_requests(batches: Batches) -> Iterator[packets.Parcel]:
        gains = EMPTY_FOLLOWER_COUNTS
        for _, kind, tables in packets.read_packets(batches):
            if kind == _GAINS:
                gains = FollowerCounts(np.hstack([table[:3] for table in tables]))
                continue
            for tokens in packets.concat_small_tables(tables):
                sums = _sum_document_gains(tokens, tree_bc.value.nodes, gains)
                yield sums, packets.assign_shards(sums[0], num_shards), _SUMS

    requests = model.gains.union(packets.address(texts, emit_requests, num_shards))
    return packets.address(
        packets.repartition_by_shard(requests, num_shards), resolve_requests, num_shards
    )


def _count_successors(
    texts: DataFrame, nodes: Nodes, candidates: KeyFilter, depth: int, num_shards: int
) -> DataFrame:
    """Return (symbol, context, count) packets for the nodes and rare candidates at ``depth``."""
    contexts_bc = broadcast_model(texts.sparkSession, (nodes, candidates))

    def extract_successors(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        local_nodes, local_candidates = contexts_bc.value
        symbols = local_nodes.symbols(token_hashes(batch["text"])[0])
        histories = list(local_nodes.histories(symbols, depth))
        positions = np.flatnonzero(histories[-1] != NO_NODE)
        node_successors = np.stack(
            [symbols[positions], histories[-1][positions], np.ones_like(positions)]
        )
        positions, stems, older_tokens = rare_contexts.occurrences(
            local_nodes, symbols, histories, local_candidates
        )
        return node_successors, np.vstack(
            [symbols[positions], stems, older_tokens, np.ones_like(positions)]
        )

    def count_partition(batches: Batches) -> Iterator[packets.Parcel]:
        local_nodes, _ = contexts_bc.value
        for chunk in chunk_batches(batches, size=_CHUNK_BYTES):
            node_successors, rare_successors = map(
                np.hstack,
                zip(*map(extract_successors, chunk_batches([chunk], size=_PART_BYTES))),
            )
            table = packets.sum_by_key(node_successors, keys=2)
            partition_keys = local_nodes.anchors(table[1], table[0])
            yield table, packets.assign_shards(partition_keys, num_shards), _COUNTS

            table = packets.sum_by_key(rare_successors, keys=depth + 2)
            # Co-locate a successor with its stem's counts, unless the broadcast nodes have them all.
            route_to_owner = local_nodes.find(table[1], table[0]) != NO_NODE
            stem_rows = table.compress(~route_to_owner, axis=1)
            owner_rows = table.compress(route_to_owner, axis=1)
            partition_keys = local_nodes.anchors(stem_rows[1], stem_rows[0])
            owner_keys = rare_contexts.context_partition_keys(
                owner_rows[1], owner_rows[2:-1]
            )
            yield stem_rows, packets.assign_shards(
                partition_keys, num_shards
            ), _RARE_COUNTS + 2 * depth
            yield owner_rows, packets.assign_shards(
                owner_keys, num_shards
            ), _RARE_COUNTS + 2 * depth + 1

    def merge_counts(batches: Batches) -> Iterator[Columns]:
        for shard, kind, tables in packets.read_packets(batches):
            table = packets.sum_tables_by_key(
                tables, keys=2 if kind == _COUNTS else depth + 2
            )
            if _is_on_owner_shard(kind):
                # Group successors by context so that the repeated context values compress well.
                contexts = pd.factorize(
                    rare_contexts.context_partition_keys(table[1], table[2:-1])
                )[0]
                table = table.take(stable_argsort(contexts), axis=1)
            yield packets.send(table, np.full(table.shape[1], shard), kind)

    partial_counts = packets.address(texts, count_partition, num_shards)
    return map_partitions(
        packets.repartition_by_shard(partial_counts, num_shards),
        merge_counts,
        packets.SCHEMA,
    )


def _is_on_owner_shard(kind: int | Column) -> bool | Column:
    return (kind > _RARE_COUNTS) & ((kind - _RARE_COUNTS) % 2 == 1)


def _receive_tables(batches: Batches) -> Iterable[np.ndarray]:
    for _, runs in groupby(packets.read_packets(batches), itemgetter(1)):
        yield from packets.concat_small_tables(
            table for _, _, run in runs for table in run
        )


def _find_frequent_contexts(successors: DataFrame, min_count: int) -> np.ndarray:
    def filter_frequent(batches: Batches) -> Iterator[Columns]:
        for table in _receive_tables(batches):
            yield table.compress(table[2] >= min_count, axis=1)

    frequent = map_partitions(
        successors, filter_frequent, "symbol long, context long, count long"
    ).toArrow()
    return packets.sum_by_key(
        np.stack([column.to_numpy() for column in frequent.columns]), keys=2
    )


def _build_key_filter(
    df: DataFrame, extract_keys: Callable[[Batches], Iterable[np.ndarray]]
) -> KeyFilter:
    """Build a filter over all extracted keys, collecting at most one row per bitset word."""
    bitmasks = map_partitions(
        df,
        lambda batches: map(KeyFilter.marks, extract_keys(batches)),
        "word long, bits long",
    )
    words = bitmasks.groupBy("word").agg(F.bit_or("bits")).toArrow()
    return KeyFilter.of_marks(*(column.to_numpy() for column in words.columns))


def _find_rare_candidates(
    counts: DataFrame, nodes: Nodes, min_count: int, min_node_count: int
) -> KeyFilter:
    """Find next-level contexts that are frequent enough to test but too rare to be nodes."""
    nodes_bc = broadcast_model(counts.sparkSession, nodes)

    def extract_keys(batches: Batches) -> Iterator[np.ndarray]:
        for table in _receive_tables(batches):
            candidates = table.compress(
                (table[-1] >= min_count) & (table[-1] < min_node_count), axis=1
            )
            contexts = rare_contexts.context_keys(
                nodes_bc.value, candidates[1], candidates[2:-1]
            )
            yield extended_keys(contexts, candidates[0])

    return _build_key_filter(counts, extract_keys)


def _test_rare_contexts(
    counts: DataFrame,
    tree: SuffixTree,
    num_shards: int,
    min_count: int,
    min_divergence: float,
) -> DataFrame:
    """Shuffle rare-context successors to their owner shards and return retained gains as packets."""
    tree_bc = broadcast_model(counts.sparkSession, tree)

    def route_to_owners(batches: Batches) -> Iterator[packets.Parcel]:
        successors = EMPTY_FOLLOWER_COUNTS
        for _, kind, tables in packets.read_packets(batches):
            if kind == _COUNTS:
                successors = FollowerCounts(np.hstack(list(tables)))
                continue
            for table in packets.concat_small_tables(tables):
                owner_shards = packets.assign_shards(
                    rare_contexts.context_partition_keys(table[1], table[2:-1]),
                    num_shards,
                )
                enriched = rare_contexts.with_stem_counts(
                    table, tree_bc.value.nodes, successors
                )
                yield enriched, owner_shards, kind

    def concat_level(
        runs: Iterable[tuple[int, int, Iterator[np.ndarray]]],
    ) -> np.ndarray:
        # For successors already on their owner shard, the broadcast nodes have all stem counts.
        return np.hstack(
            [
                (
                    np.pad(table, [(0, len(table) - 3), (0, 0)])
                    if _is_on_owner_shard(kind)
                    else table
                )
                for _, kind, tables in runs
                for table in tables
            ]
        )

    def compute_gains(batches: Batches) -> Iterator[Columns]:
        for shard, runs in groupby(packets.read_packets(batches), itemgetter(0)):
            runs_by_depth = groupby(runs, lambda run: (run[1] - _RARE_COUNTS) // 2)
            levels = (concat_level(level_runs) for _, level_runs in runs_by_depth)
            gains = rare_contexts.retained_gains(
                levels, tree_bc.value, min_count, min_divergence
            )
            for table in gains:
                yield packets.send(table, np.full(table.shape[1], shard), _GAINS)

    is_on_owner = _is_on_owner_shard(F.col("kind"))
    routed = packets.address(
        packets.repartition_by_shard(counts.where(~is_on_owner), num_shards),
        route_to_owners,
        num_shards,
    )
    colocated = packets.repartition_by_shard(
        routed.union(counts.where(is_on_owner)), num_shards
    )
    return map_partitions(colocated, compute_gains, packets.SCHEMA)


def _compute_successor_stats(successors: DataFrame, nodes: Nodes) -> np.ndarray:
    """Count each node's total, distinct, singleton and doubleton successors."""

    def accumulate(sums: np.ndarray, batches: Batches) -> None:
        for _, contexts, counts in _receive_tables(batches):
            for stat, values in zip(
                sums, (counts, counts > 0, counts == 1, counts == 2)
            ):
                np.add.at(stat, contexts, values.astype(np.int64))

    return sum_over_partitions(successors, accumulate, (4, len(nodes)))


def _compute_log_ratios(
    successors: DataFrame, tree: SuffixTree, num_shards: int
) -> np.ndarray:
    """Compute each node's leave-one-out log-likelihood ratio against its parent, in nats."""
    tree_bc = broadcast_model(successors.sparkSession, tree)

    def accumulate(sums: np.ndarray, batches: Batches) -> None:
        predict = tree_bc.value.probability
        parent = tree_bc.value.nodes.parent
        for _, _, run in packets.read_packets(batches):
            levels = list(run)
            shard_counts = FollowerCounts(np.hstack(levels))
            for table in levels:
                symbols, contexts, counts = table.compress(table[1] != ROOT, axis=1)
                node_probs = predict(contexts, symbols, shard_counts, left_out=1)
                parent_probs = predict(
                    parent[contexts], symbols, shard_counts, left_out=1
                )
                np.add.at(sums, contexts, counts * np.log(node_probs / parent_probs))

    return sum_over_partitions(
        packets.repartition_by_shard(successors, num_shards),
        accumulate,
        (len(tree.nodes),),
        np.float64,
    )


def _sum_document_gains(
    tokens: np.ndarray, nodes: Nodes, gains: FollowerCounts
) -> np.ndarray:
    """Aggregate (document, symbol, stem, older tokens) rows into a score gain per document."""
    token_gains = np.zeros(tokens.shape[1], np.int64)
    for last_column in range(3, len(tokens)):
        positions = np.flatnonzero(tokens[last_column])
        requests = tokens[1 : last_column + 1].take(positions, axis=1)
        keys = rare_contexts.context_keys(nodes, requests[1], requests[2:])
        token_gains[positions] += gains.count(
            keys, np.array([ANY_SYMBOL])
        ) + gains.count(keys, requests[0])
    ids, sums = packets.sum_by_key(np.stack([tokens[0], token_gains]), keys=1)
    return np.vstack([ids, np.zeros((4, len(ids)), np.int64), sums])


def _sum_document_costs(
    tokens: np.ndarray, tree: SuffixTree, shard_counts: FollowerCounts
) -> np.ndarray:
    """Sum tokens and costs per document from (document, symbol, state, count) rows; gain is zero."""
    ids, symbols, states, counts = tokens
    sums = packets.sum_by_key(
        np.vstack([ids, counts, counts * tree.costs(states, symbols, shard_counts)]),
        keys=1,
    )
    return np.pad(sums, [(0, 1), (0, 0)])
