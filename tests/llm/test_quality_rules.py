"""Tests for quality metrics against SQL, and rule ordering. The low-quality texts are synthetic."""

import random

import duckdb
import pandas as pd
from pyspark.sql import functions as F

from filinghouse.llm import quality_rules, queries
from filinghouse.llm.quality_rules import (
    RULES,
    Rule,
    order_rules_by_efficiency,
    first_rejection,
)
from filinghouse.statements import statement
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_pandas,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, get_executed_plan, collect_sorted

LOW_QUALITY_TEXTS = {
    "few_words": prose(0, 19),
    "repeated_windows": f"{prose(0, 10)} {prose(1, 30)} {prose(0, 10)}",
    "many_symbols": prose(0).replace(" ", " | "),
    "capitals": prose(0).upper(),
    "few_letters": " ".join(map(str, range(1000, 1040))),
    "odd_word_length": " ".join(prose(seed, 9).replace(" ", "") for seed in range(30)),
    "repeated_lines": "\n".join(f"{'x' * 30}\n{prose(seed, 2)}" for seed in range(20)),
}


def test_quality_metrics_match_reference_sql(spark, small_data, tmp_path):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *LOW_QUALITY_TEXTS.values(),
        *read_pandas(small_data, "documents").text,
    ]
    texts += [" ".join(rng.choices("ab", k=size)) for size in range(80)]
    texts += [
        f"{prose(0, 9)} {prose(1, n_words)} {prose(0, 9)}" for n_words in (41, 42)
    ]
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    connection = duckdb.connect()
    connection.register(
        "documents", pd.DataFrame({"doc_id": range(len(texts)), "text": texts})
    )

    results_df = queries.rule_verdicts(spark, str(tmp_path))
    rows = results_df.collect()
    expected = connection.sql(statement("text_measures")).fetchall()
    assert_same_rows([row[:-1] for row in rows], expected)
    assert not any(
        keyword in get_executed_plan(results_df)
        for keyword in ("Python", "Arrow", "Exchange")
    )
    filtered_df = quality_rules.filter_by_rules(
        queries.read_table(spark, str(tmp_path), "documents")
    )
    assert collect_sorted(filtered_df, "doc_id") == sorted(
        (row.doc_id,) for row in rows if row.kept
    )


def test_each_rule_rejects_its_low_quality_text_and_accepts_prose(spark):
    docs = documents(
        spark, enumerate([*LOW_QUALITY_TEXTS.values(), None, prose(0, 20)])
    )
    failed_rules = [
        name for _, name in collect_sorted(docs, "doc_id", first_rejection(RULES))
    ]
    assert failed_rules == [*LOW_QUALITY_TEXTS, "few_words", None]


def test_rules_short_circuit_after_first_rejection(spark):
    raising_rule = Rule("explosive", lambda text, _: F.raise_error(text).isNull())
    docs = documents(spark, [(1, "short")])
    assert collect_sorted(docs, first_rejection([RULES[0], raising_rule])) == [
        ("few_words",)
    ]


def test_rules_are_ordered_by_marginal_rejections_per_cost(spark):
    costs = {"idle": 3, "dear": 100, "twin": 2, "best": 1, "other": 4}
    outcomes = {
        frozenset(["best", "twin"]): 50,
        frozenset(["dear"]): 60,
        frozenset(["other"]): 9,
    }
    assert order_rules_by_efficiency(costs, outcomes) == [
        "best",
        "other",
        "dear",
        "twin",
        "idle",
    ]
    uppercase_docs = documents(
        spark, [(seed, prose(seed).upper()) for seed in range(20)]
    )
    assert quality_rules.plan_cascade(uppercase_docs)[0].name == "capitals"


def test_handles_conflicting_columns_duplicate_rows_and_empty_input(spark):
    docs = add_conflicting_columns(
        documents(spark, [(None, prose(0))] * 2), "words", "kept", "N_WORDS"
    )
    metrics_df = quality_rules.with_quality_metrics(docs)
    assert (
        collect_sorted(metrics_df, "words", "n_words", "kept")
        == [("extra", 60, True)] * 2
    )
    assert quality_rules.with_quality_metrics(documents(spark, [])).isEmpty()
