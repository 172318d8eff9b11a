"""Tests for catalog tables, including upserts and deletes."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from filinghouse.functions.values import exact_sum
from filinghouse.schemas import INT, LONG, TEXT, schema_of
from filinghouse.sources.keyed import KeyedTable
from filinghouse.sources.tables import Table
from filinghouse.steps import InputError
from tests.support import collect_sorted, df_from_tuples

SCHEMA = schema_of(key=TEXT, value=INT)
SPECIAL_CHARS_KEY = "a/b c%2F+ä='.csv"


@pytest.fixture
def table(spark, tmp_path, namespace):
    return Table(
        spark, str(tmp_path), namespace, "things", SCHEMA, partition_by=("key",)
    )


@pytest.fixture
def left_behind(spark, table):
    """Return a table that has data files but is not registered in this session's catalog."""
    df = df_from_tuples(spark, SCHEMA, ("kept", 1), (SPECIAL_CHARS_KEY, 2))
    df.write.partitionBy("key").parquet(table.location)
    return table


@pytest.fixture
def keyed(table):
    return KeyedTable(table, ["key"])


def test_new_table_is_empty_with_declared_schema(table):
    assert not table.is_stored()
    assert table.read().schema == SCHEMA
    assert table.read().isEmpty()


def test_append_resolves_columns_by_name_and_rejects_missing_columns(spark, table):
    df = df_from_tuples(spark, SCHEMA, ("007", 1))
    table.append(df.select("value", "key"))
    table.append(df)
    assert collect_sorted(table.read()) == [("007", 1), ("007", 1)]
    with pytest.raises(ValueError, match="value"):
        table.append(df.drop("value"))


def test_replace_where_clears_matching_partitions_without_new_rows(spark, table):
    table.append(
        df_from_tuples(spark, SCHEMA, ("kept", 1), ("again", 2), (SPECIAL_CHARS_KEY, 3))
    )
    partition_filter = F.col("key").isin(
        "again", SPECIAL_CHARS_KEY, "new", "never there"
    )
    table.replace_where(
        df_from_tuples(spark, SCHEMA, ("again", 4), ("new", 5)), partition_filter
    )
    assert collect_sorted(table.read()) == [("again", 4), ("kept", 1), ("new", 5)]


def test_failed_overwrite_preserves_existing_rows(spark, table):
    df = df_from_tuples(spark, SCHEMA, ("a", 1))
    table.append(df)
    failing_df = df.repartition(1).withColumn(
        "value", F.raise_error(F.lit("lost")).cast(INT)
    )
    with pytest.raises(Exception, match="lost"):
        table.replace_where(failing_df, F.col("key") == "a")
    assert collect_sorted(table.read()) == [("a", 1)]


def test_unpartitioned_table_can_be_emptied_and_dropped(spark, table):
    unpartitioned_table = replace(table, partition_by=())
    df = df_from_tuples(spark, SCHEMA, ("a", 1))
    unpartitioned_table.overwrite(df)
    assert collect_sorted(spark.table(unpartitioned_table.full_name)) == [("a", 1)]
    unpartitioned_table.overwrite(df.filter("value > 1"))
    assert unpartitioned_table.read().isEmpty()

    unpartitioned_table.overwrite(df)
    unpartitioned_table.drop()
    assert unpartitioned_table.read().isEmpty()


def test_exact_sum_raises_on_final_but_not_intermediate_overflow(spark):
    amounts_df = df_from_tuples(
        spark, schema_of(amount=LONG), *zip([2**63 - 1, 5, -10, None])
    )
    assert collect_sorted(amounts_df.agg(exact_sum("amount"))) == [(2**63 - 6,)]
    with pytest.raises(Exception, match="beyond 64 bits"):
        amounts_df.filter("amount > 0").agg(exact_sum("amount")).collect()


def test_drop_deletes_data_without_affecting_other_tables(spark, table):
    other_table = replace(table, name="others")
    table.drop()
    for target in (table, other_table):
        target.append(df_from_tuples(spark, SCHEMA, ("a", 1)))
    table.drop()
    assert not Path(table.location).exists()
    assert table.read().isEmpty()
    assert collect_sorted(other_table.read()) == [("a", 1)]


def test_reads_and_replaces_files_from_previous_session(spark, left_behind):
    assert collect_sorted(left_behind.read()) == [(SPECIAL_CHARS_KEY, 2), ("kept", 1)]
    left_behind.replace_where(
        df_from_tuples(spark, SCHEMA, ("new", 3)), F.col("key") != "kept"
    )
    on_disk_df = spark.read.parquet(left_behind.location)
    assert collect_sorted(left_behind.read()) == [("kept", 1), ("new", 3)]
    assert collect_sorted(on_disk_df, "key", "value") == [("kept", 1), ("new", 3)]


def test_drop_rejects_externally_created_directory(left_behind):
    for _ in ("before attaching", "after attaching"):
        with pytest.raises(InputError, match="left alone"):
            left_behind.drop()
        assert left_behind.read().count() == 2


def test_namespace_cannot_be_shared_across_warehouse_roots(table, tmp_path):
    table.create_if_absent()
    with pytest.raises(InputError, match="another warehouse"):
        replace(table, root=str(tmp_path / "elsewhere")).drop()


def test_merge_inserts_updates_and_deletes_by_key(spark, keyed):
    keyed.merge(
        df_from_tuples(spark, SCHEMA, ("a", 1), ("b", 2), ("b", 3), ("c", 4), ("", 5))
    )
    pre_merge_df = keyed.read()
    changes_df = df_from_tuples(
        spark, SCHEMA, ("b", 6), ("c", None), ("d", 7), ("d", 7), ("e", None)
    )
    for _ in range(2):
        keyed.merge(changes_df, delete_where=F.col("value").isNull())
        assert collect_sorted(keyed.read()) == [
            ("", 5),
            ("a", 1),
            ("b", 6),
            ("d", 7),
            ("d", 7),
        ]
    assert pre_merge_df.count() == 5


def test_merge_writes_only_changed_keys(spark, keyed):
    keyed.merge(df_from_tuples(spark, SCHEMA, *((str(i), i) for i in range(100))))
    base_files = set(keyed.table.read().inputFiles())
    keyed.merge(df_from_tuples(spark, SCHEMA, ("1", -1)))
    assert base_files < set(keyed.table.read().inputFiles())
    assert keyed.table.read().count() == 101


def test_compacts_small_changes_without_rewriting_base_files(spark, keyed):
    expected = {str(i): i for i in range(200)}
    keyed.merge(df_from_tuples(spark, SCHEMA, *expected.items()))
    base_files = set(keyed.table.read().inputFiles())
    for i in range(20):
        key = str(i % 18)
        value = None if i % 5 == 0 else -i
        expected[key] = value
        keyed.merge(
            df_from_tuples(spark, SCHEMA, (key, value)),
            delete_where=F.col("value").isNull(),
        )
        keyed.compact()
    assert len(keyed.versions()) == 6
    assert base_files < set(keyed.table.read().inputFiles())
    assert dict(collect_sorted(keyed.read())) == {
        k: v for k, v in expected.items() if v is not None
    }


def test_compaction_preserves_rows_at_every_step(spark, keyed, monkeypatch):
    keyed.merge(df_from_tuples(spark, SCHEMA, ("a", 1), ("b", 2), ("c", 3)))
    keyed.merge(
        df_from_tuples(spark, SCHEMA, ("a", 0), ("b", 0)), delete_where=F.lit(True)
    )
    keyed.merge(df_from_tuples(spark, SCHEMA, ("b", 4)))
    observed_states = []
    original_empty_partitions = Table.empty_partitions

    def spy_empty_partitions(table, partitions):
        observed_states.append(collect_sorted(keyed.read()))
        original_empty_partitions(table, partitions)

    monkeypatch.setattr(Table, "empty_partitions", spy_empty_partitions)
    keyed.compact(max_versions=3)
    assert keyed.versions() == [1, 2, 3]
    keyed.compact(max_versions=2)
    assert keyed.versions() == [4]
    assert [*observed_states, collect_sorted(keyed.read())] == [
        [("b", 4), ("c", 3)]
    ] * 4
