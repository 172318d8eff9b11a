"""Rejecting junk by cheap rules, tried in the order that saves the most work.

Everything here is a built-in expression on one row: no Python runs on the executors, and the
documents are never shuffled.
"""

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filinghouse.llm.expressions import let, one_based_indices
from filinghouse.llm.sampling import sample_texts
from filinghouse.scratch import cut_lineage

WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

_SPACES = r"\x20\x09-\x0D"
_SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Rule:
    """``rejects`` takes the text and the array of its words. A null answer rejects nothing."""

    name: str
    rejects: Callable[[Column, Column], Column]


def split_words(text: Column) -> Column:
    """The runs of characters between ASCII white space."""
    return F.array_remove(F.split(text, f"[{_SPACES}]"), "")


def word_char_count(words: Column) -> Column:
    """The code points in the words."""
    return F.length(F.array_join(words, ""))


def symbol_count(text: Column) -> Column:
    """The characters that are one of ``#*$%&|<>``."""
    return F.octet_length(text) - F.octet_length(
        F.regexp_replace(text, f"[{_SYMBOLS}]+", "")
    )


def non_blank_lines(text: Column) -> Column:
    """The lines that hold a word."""
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{_SPACES}]"))


def duplicate_count(items: Column) -> Column:
    """The items of an array that equal an earlier one."""
    return let(items, lambda bound: F.size(bound) - F.size(F.array_distinct(bound)))


def repeated_word_count(words: Column) -> Column:
    """The words that lie in a window of eight which occurs twice or more, first time included.

    Hashes clear most texts. The others are sorted by the windows themselves, so the count is exact.
    """
    starts = one_based_indices(F.size(words) - WINDOW_WORDS + 1)

    def window(start: Column) -> Column:
        return F.slice(words, start, WINDOW_WORDS)

    def starts_of_repeats(ordered: Column) -> Column:
        def has_twin(item: Column, at: Column) -> Column:
            return item.text.isin(
                F.get(ordered, at - 1).text, F.get(ordered, at + 1).text
            )

        return F.sort_array(F.filter(ordered, has_twin).start)

    def covered(firsts: Column) -> Column:
        steps = F.transform(firsts, lambda first, at: first - F.get(firsts, at - 1))
        return F.aggregate(
            steps, F.lit(0), lambda n, step: n + F.least(step, F.lit(WINDOW_WORDS))
        )

    hashes = F.transform(starts, lambda start: F.xxhash64(window(start)))
    windows = F.transform(
        starts,
        lambda start: F.struct(
            F.concat_ws(" ", window(start)).alias("text"), start.alias("start")
        ),
    )
    exact = let(let(F.sort_array(windows), starts_of_repeats), covered)
    return F.when(duplicate_count(hashes) > 0, exact).otherwise(0)


def _has_too_few_words(n_words: Column) -> Column:
    return n_words < MIN_WORDS


def _is_too_repetitive(n_repeated: Column, n_words: Column) -> Column:
    return 100 * n_repeated.cast("long") > MAX_REPEATED_PERCENT * n_words.cast("long")


def _matching_char_ratio(pattern: str, text: Column) -> Column:
    return 1 - F.try_divide(
        F.length(F.regexp_replace(text, pattern, "")), F.length(text)
    )


def _has_abnormal_word_length(_: Column, words: Column) -> Column:
    return ~let(
        F.try_divide(word_char_count(words), F.size(words)),
        lambda mean: mean.between(2, 20),
    )


def _has_mostly_duplicate_lines(text: Column, _: Column) -> Column:
    def size(lines: Column) -> Column:
        return F.octet_length(F.array_join(lines, ""))

    return let(
        non_blank_lines(text),
        lambda lines: size(F.array_distinct(lines)) < size(lines) / 2,
    )


BASE_RULES = (
    Rule("few_words", lambda _, words: _has_too_few_words(F.size(words))),
    Rule(
        "repeated_windows",
        lambda _, w: _is_too_repetitive(repeated_word_count(w), F.size(w)),
    ),
)
STYLE_RULES = (
    Rule("many_symbols", lambda text, words: symbol_count(text) > 0.3 * F.size(words)),
    Rule("capitals", lambda text, _: _matching_char_ratio(r"\p{Lu}+", text) > 0.3),
    Rule(
        "few_letters",
        lambda text, _: _matching_char_ratio(rf"[^{_SPACES}\p{{L}}\p{{M}}]+", text)
        > 0.5,
    ),
    Rule("odd_word_length", _has_abnormal_word_length),
    Rule("repeated_lines", _has_mostly_duplicate_lines),
)
RULES = BASE_RULES + STYLE_RULES


def plan_cascade(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_bytes: int = 2 << 20
) -> list[Rule]:
    """Order the rules by rejections per second, as measured on at most ``sample_bytes`` of text.

    The order changes how much work is done and which rule is named, never what is kept.
    """
    if len(rules) < 2:
        return list(rules)
    text, words = F.col("text"), F.col("words")
    sample = sample_texts(docs, sample_bytes).coalesce(1)
    sample = cut_lineage(sample.withColumn("words", split_words(text)))

    def seconds(test: Column) -> float:
        job = sample.select(test).write.format("noop").mode("append")
        began = time.perf_counter()
        job.save()
        return time.perf_counter() - began

    tests = {rule.name: rule.rejects(text, words) for rule in rules}
    fired = F.array_compact(
        F.array(*(F.when(test, name) for name, test in tests.items()))
    )
    outcomes = {
        frozenset(names): n for names, n in sample.groupBy(fired).count().collect()
    }
    overhead = min(seconds(F.octet_length(text) + F.size(words)) for _ in range(2))
    costs = {
        name: max(seconds(test) - overhead, overhead / 10)
        for name, test in tests.items()
    }
    by_name = {rule.name: rule for rule in rules}
    return [by_name[name] for name in order_rules_by_efficiency(costs, outcomes)]


def order_rules_by_efficiency(
    costs: Mapping[str, float], outcomes: Mapping[frozenset[str], int]
) -> list[str]:
    """Take, again and again, the rule that rejects most of the remaining texts for its cost.

    ``outcomes`` counts sampled texts by the set of rules that reject them, so a rule gets no credit
    for texts that an earlier one removes. Of rules that reject nothing, the cheapest comes first.
    """
    order: list[str] = []

    def merit(name: str) -> tuple[float, float]:
        new = sum(
            n
            for fired, n in outcomes.items()
            if name in fired and fired.isdisjoint(order)
        )
        return new / costs[name], -costs[name]

    for _ in costs:
        order.append(max((name for name in costs if name not in order), key=merit))
    return order


def first_rejection(cascade: Sequence[Rule]) -> Column:
    """The name of the first rule that rejects ``text``, or null. Later rules are not evaluated."""
    text = _text()
    return let(split_words(text), lambda words: _first_rejection(cascade, text, words))


def filter_by_rules(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The rows that no rule rejects, with their columns as they are. A null text is empty."""
    return docs.filter(first_rejection(plan_cascade(docs, rules)).isNull())


def with_quality_metrics(
    docs: DataFrame, rules: Sequence[Rule] = STYLE_RULES
) -> DataFrame:
    """Add the measures of each whole text, and the verdict.

    The measures are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words``. They settle the base rules, as ``base_failed``. Texts that pass go down the
    cascade of ``rules``, and are ``kept`` if none rejects them. A null or empty text measures 0
    throughout and fails. Each row is judged alone, so repeated rows get equal results.
    """
    cascade, text = plan_cascade(docs, rules), _text()

    def judge(words: Column, repeated: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": word_char_count(words),
            "n_symbols": symbol_count(text),
            "n_dup_lines": duplicate_count(non_blank_lines(text)),
            "n_repeat_words": repeated,
        }
        failed = _has_too_few_words(F.size(words)) | _is_too_repetitive(
            repeated, F.size(words)
        )
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items()),
            failed.alias("base_failed"),
            (~failed & _first_rejection(cascade, text, words).isNull()).alias("kept"),
        )

    verdict = let(
        split_words(text),
        lambda words: let(repeated_word_count(words), lambda n: judge(words, n)),
    )
    fields = F.inline(F.array(verdict))
    names = docs.select(fields).columns
    return docs.drop(*names).select("*", fields)


def _text() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def _first_rejection(cascade: Sequence[Rule], text: Column, words: Column) -> Column:
    answers = (F.when(rule.rejects(text, words), rule.name) for rule in cascade)
    return F.coalesce(*answers, F.lit(None).cast("string"))
