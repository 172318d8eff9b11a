"""Tests for generic DataFrame operators against plain Python reference results."""

import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from filinghouse.operators.ancestry import find_roots
from filinghouse.operators.changes import compare_snapshots, diff_snapshots
from filinghouse.operators.frequent import frequent_keys
from filinghouse.operators.joins import (
    broadcast_if_small,
    join_group_aggregates,
    lookup_join,
)
from filinghouse.operators.keys import with_dense_id
from filinghouse.operators.latest import latest_per_key
from filinghouse.operators.ordered import exact_median, value_at, with_counts_below
from filinghouse.operators.pivot import pivot_max
from filinghouse.schemas import INT, LONG, TEXT, schema_of
from tests.support import (
    assert_contiguous_ids,
    get_executed_plan,
    sort_rows,
    collect_sorted,
    df_from_tuples,
)

KEY_VALUE_SCHEMA = schema_of(key=TEXT, value=LONG)


def test_dense_ids_are_contiguous_across_skewed_and_empty_partitions(spark):
    df = spark.range(5000, numPartitions=23).filter(
        "id < 300 OR id > 4000 AND id % 7 = 0"
    )
    numbered_df = with_dense_id(
        df.select(F.lit("copy").alias("text"), "id"), "number", after=40
    )
    assert numbered_df.columns == ["number", "text", "id"]
    assert collect_sorted(numbered_df, "id") == collect_sorted(df)
    assert_contiguous_ids(numbered_df, "number", start=41)


def test_ordered_ids_do_not_depend_on_partitioning(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    for num_partitions in (1, 13):
        numbered_df = with_dense_id(
            spark.range(500).repartition(num_partitions), "number", ["id"]
        )
        assert collect_sorted(numbered_df) == [
            (number + 1, number) for number in range(500)
        ]


def test_dense_ids_are_contiguous_and_stable_for_nondeterministic_input(spark):
    nondeterministic_df = spark.range(2000, numPartitions=5).filter(
        "reflect('java.lang.Math', 'random') < 0.5"
    )
    numbered_df = with_dense_id(nondeterministic_df, "number")
    assert_contiguous_ids(numbered_df, "number")
    assert collect_sorted(numbered_df, "id", "number") == collect_sorted(
        numbered_df, "id", "number"
    )


def test_downstream_filter_does_not_change_ids(spark):
    numbered_df = with_dense_id(spark.range(100, numPartitions=4), "number")
    assert collect_sorted(numbered_df.filter("id = 60")) == [(61, 60)]


def test_latest_per_key_returns_entire_row_and_sorts_nulls_last(spark):
    df = df_from_tuples(
        spark,
        schema_of(key=TEXT, year=INT, name=TEXT),
        *[("a", 2022, "old"), ("a", 2023, None), ("a", None, "undated")],
        *[("b", None, "x"), ("b", None, "Z"), ("b", None, None)],
        *[(None, 2020, "￮"), (None, 2020, "\U00010330")],
    )
    assert collect_sorted(
        latest_per_key(df.repartition(5), ["key"], ["year", "name"])
    ) == [
        (None, 2020, "\U00010330"),
        ("a", 2023, None),
        ("b", None, "x"),
    ]


def test_pivot_keeps_keys_without_matching_labels(spark):
    df = df_from_tuples(
        spark,
        schema_of(key=TEXT, label=TEXT, value=LONG),
        *[("a", "Loss", -5), ("a", "Loss", -9), ("a", "Loss", None), ("b", "loss", 1)],
    )
    assert collect_sorted(pivot_max(df, "key", "label", "value", {"loss": "Loss"})) == [
        ("a", -5),
        ("b", None),
    ]


def test_null_keys_match_in_group_joins_but_not_in_lookup_joins(spark):
    df = df_from_tuples(
        spark, KEY_VALUE_SCHEMA, (None, 1), ("a", 2), ("a", 2), ("b", 3)
    )
    lookup_df = df_from_tuples(
        spark, schema_of(key=TEXT, found=TEXT), (None, "none"), ("a", "A")
    )
    matched = [("a", 2, "A"), ("a", 2, "A")]
    assert collect_sorted(lookup_join(df, lookup_df, "key")) == [
        (None, 1, None),
        *matched,
        ("b", 3, None),
    ]
    assert collect_sorted(join_group_aggregates(df, lookup_df, ["key"])) == [
        (None, 1, "none"),
        *matched,
    ]


@pytest.mark.parametrize(("max_rows", "is_broadcast"), [(10, True), (9, False)])
def test_broadcasts_only_within_row_limit(spark, settings, max_rows, is_broadcast):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    joined_df = spark.range(100).join(
        broadcast_if_small(spark.range(10), max_rows), "id"
    )
    assert ("BroadcastHashJoin" in get_executed_plan(joined_df)) is is_broadcast
    assert joined_df.count() == 10


def test_snapshot_diff_distinguishes_missing_rows_from_null_values(spark):
    before_df = df_from_tuples(
        spark, KEY_VALUE_SCHEMA, ("same", None), ("changed", None), ("gone", None)
    )
    after_df = df_from_tuples(
        spark, KEY_VALUE_SCHEMA, ("same", None), ("changed", 0), ("new", None)
    )
    expected_changes = [
        ("changed", "updated"),
        ("gone", "deleted"),
        ("new", "inserted"),
    ]
    assert (
        collect_sorted(diff_snapshots(before_df, after_df, "key"), "key", "action")
        == expected_changes
    )
    expected_comparison = [*expected_changes, ("same", "unchanged")]
    assert (
        collect_sorted(compare_snapshots(before_df, after_df, "key"), "key", "action")
        == expected_comparison
    )


def test_ranks_and_medians_are_exact(spark):
    rng = random.Random(3)
    groups = {
        None: [rng.randrange(-50, 50) for _ in range(400)],
        "close": [10**9 + rng.randrange(300) for _ in range(301)],
        "wide": [
            -(2**63),
            2**63 - 1,
            *(rng.randrange(-(10**12), 10**12) for _ in range(200)),
        ],
        "single": [0],
    }
    df = df_from_tuples(
        spark,
        KEY_VALUE_SCHEMA,
        *((key, value) for key in groups for value in groups[key]),
    )
    ranked_df = with_counts_below(
        df.groupBy("key", "value").count(), ["key"], "value", ["count"]
    )

    assert collect_sorted(
        ranked_df, "key", "value", "count_below", "count_total"
    ) == sort_rows(
        (key, value, sum(other < value for other in values), len(values))
        for key, values in groups.items()
        for value in set(values)
    )
    stats_df = ranked_df.groupBy("key").agg(
        exact_median("value", "count"), value_at(F.lit(2), "value", "count")
    )
    assert collect_sorted(stats_df) == sort_rows(
        (key, float(statistics.median(values)), [*sorted(values), None][1])
        for key, values in groups.items()
    )


def test_find_roots_resolves_long_chains_and_excludes_cycles(spark):
    rng = random.Random(5)
    parents = {node: node - 1 for node in range(1, 70)}
    parents |= {100: 101, 101: 102, 102: 100, 103: 100, 104: 105, 105: 104}
    parents |= {node: rng.randrange(300) for node in range(200, 280)}
    expected = []
    for node in parents:
        path = [node]
        while path[-1] in parents and len(path) <= len(parents):
            path.append(parents[path[-1]])
        if path[-1] not in parents:
            expected.append((node, path[-1], len(path) - 1))

    edges_df = df_from_tuples(spark, schema_of(child=INT, parent=INT), *parents.items())
    assert collect_sorted(find_roots(edges_df, "child", "parent")) == sort_rows(
        expected
    )


def test_finds_frequent_keys_regardless_of_partition_distribution(spark):
    key = F.expr(
        "CASE WHEN id % 50 = 0 THEN 'spread' WHEN id BETWEEN 7000 AND 7204 THEN 'in one place' "
        "WHEN id % 110 = 1 THEN 'just short' WHEN id % 97 > 0 THEN string(id) END"
    )
    df = spark.range(20_000, numPartitions=9).select(key.alias("key"))
    counts = Counter(key for (key,) in df.collect() if key is not None)
    expected = [
        (key, n, counts.total())
        for key, n in counts.items()
        if n * 100 >= counts.total()
    ]
    assert len(expected) == 2
    assert collect_sorted(frequent_keys(df, "key", 0.01)) == sort_rows(expected)
