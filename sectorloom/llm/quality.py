"""Heuristic quality rules, applied as a short-circuit cascade. Only SQL functions are used.

Each rule's cost and rejections are measured on a sample. The rules are then ordered by rejections
per second and compiled into one ``CASE`` expression, so a document pays only for the rules up to
the first that rejects it. The order never changes which documents are kept.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectorloom.llm import corpus

WHITESPACE_CHARS = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 5
SAMPLE_ROWS = 500

# Timing can't tell costs per document below this apart.
MIN_COST_SECONDS = 1e-6


def _evaluate_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often ``use`` reads it."""
    return F.transform(F.array(value), use)[0]


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def _non_blank_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _count_duplicates(items: Column) -> Column:
    return _evaluate_once(
        items, lambda each: F.size(each) - F.size(F.array_distinct(each))
    )


def _match_counter(pattern: str) -> Callable[[Column], Column]:
    return lambda text: F.regexp_count(text, F.lit(pattern))


def _count_word_chars(text: Column) -> Column:
    return F.length(
        reduce(
            lambda rest, space: F.replace(rest, F.lit(space)), WHITESPACE_CHARS, text
        )
    )


def _count_repeated_words(text: Column) -> Column:
    """The words that lie in a window of five which the text has more than once."""

    def windows(words: Column) -> Column:
        n_windows = F.greatest(F.size(words) - REPEAT_WINDOW + 1, F.lit(0))
        shifted = (
            F.slice(words, n + 1, n_windows).alias(f"w{n}")
            for n in range(REPEAT_WINDOW)
        )
        return F.arrays_zip(*shifted)

    def spelled(window: Column, at: Column) -> Column:
        words = F.concat_ws(" ", *(window[f"w{n}"] for n in range(REPEAT_WINDOW)))
        return F.struct(words.alias("words"), at.alias("start"))

    def starts_of_repeats(ordered: Column) -> Column:
        def has_twin(item: Column, at: Column) -> Column:
            return item["words"].isin(
                *(F.get(ordered, at + step)["words"] for step in (-1, 1))
            )

        return F.sort_array(F.filter(ordered, has_twin)["start"])

    def covered(starts: Column) -> Column:
        width = F.lit(REPEAT_WINDOW)
        own = F.transform(
            starts, lambda start, at: F.least(F.get(starts, at + 1) - start, width)
        )
        return F.aggregate(own, F.lit(0), lambda total, n: total + n)

    def count(each: Column) -> Column:
        # Distinct hashes prove that nothing repeats, which spares most texts the sort.
        is_clear = (
            _count_duplicates(F.transform(each, lambda window: F.xxhash64(window))) == 0
        )
        starts = _evaluate_once(
            F.sort_array(F.transform(each, spelled)), starts_of_repeats
        )
        return F.when(is_clear, 0).otherwise(_evaluate_once(starts, covered))

    return _evaluate_once(_evaluate_once(_words(text), windows), count)


# What rules can ask about a text. Words end at ASCII white space, and a line needs a word.
MEASURES: dict[str, Callable[[Column], Column]] = {
    "n_words": _match_counter(WORD_PATTERN),
    "word_chars": _count_word_chars,
    "n_symbols": _match_counter(SYMBOL_PATTERN),
    "n_lines": lambda text: F.size(_non_blank_lines(text)),
    "n_dup_lines": lambda text: _count_duplicates(_non_blank_lines(text)),
    "n_repeat_words": _count_repeated_words,
    "n_doubled_words": _match_counter(r"(?<!\S)(\S++)\s++(?=\1(?!\S))"),
    "n_shouted_words": _match_counter(r"\p{Lu}{2,}"),
    "n_digits": _match_counter("[0-9]"),
    "n_ellipsis_lines": _match_counter(r"(?m)\.\.\.$|…$"),
}

# Gives a measure by name, or the text itself for "text".
Measure = Callable[[str], Column]


class Rule(NamedTuple):
    """A named condition on a text's measures under which the text is rejected."""

    name: str
    rejects: Callable[[Measure], Column]


class RuleEstimate(NamedTuple):
    """A rule's seconds per document, and the share of the sample that it rejects.

    ``new_rejections`` leaves out the documents that rules before it in the cascade reject.
    """

    rule: Rule
    seconds: float
    rejections: float
    new_rejections: float


def exceeds(part: str, percent: int, whole: str) -> Callable[[Measure], Column]:
    """Whether one measure is over a percentage of another, which a zero spares computing."""
    return lambda of: _evaluate_once(
        of(part), lambda n: (n > 0) & (100 * n > percent * of(whole))
    )


BASE_RULES = (
    Rule("too_short", lambda of: of("n_words") < 10),
    Rule("repeated_words", exceeds("n_repeat_words", 20, "n_words")),
)

# Most thresholds are those of Rae et al. (2021) and Raffel et al. (2020).
RULES = (
    *BASE_RULES,
    Rule("repeated_lines", exceeds("n_dup_lines", 30, "n_lines")),
    Rule("doubled_words", exceeds("n_doubled_words", 30, "n_words")),
    Rule("symbols", exceeds("n_symbols", 10, "n_words")),
    Rule("shouting", exceeds("n_shouted_words", 50, "n_words")),
    Rule("digits", exceeds("n_digits", 50, "word_chars")),
    Rule("ellipses", exceeds("n_ellipsis_lines", 30, "n_lines")),
    Rule("short_words", exceeds("n_words", 50, "word_chars")),
    Rule("long_words", exceeds("word_chars", 1500, "n_words")),
    Rule("placeholder", lambda of: of("text").rlike("[Ll]orem ipsum")),
)


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    *,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
    seed: int = 0,
) -> list[RuleEstimate]:
    """Time every rule on about ``sample_rows`` random documents, and order the rules.

    Measures named in ``report`` are computed for every document anyway, so they cost a rule
    nothing. With an empty table the rules stay as they are.
    """
    share = min(sample_rows / max(docs.count(), 1), 1.0)
    texts = docs.select("text").sample(fraction=share, seed=seed)
    # One task runs the whole sample, so that the clock shows a rule's own work.
    sample = _with_measures(texts.repartition(1), report).persist()
    try:
        flags = [_rejection_condition(rule, report) for rule in rules]
        patterns = {
            tuple(key): n
            for key, n in sample.groupBy(F.array(*flags)).count().collect()
        }
        n_rows = max(sum(patterns.values()), 1)
        overhead = min(
            _time_expression(sample, F.col("text").isNull()) for _ in range(2)
        )
        costs = [
            max((_time_expression(sample, flag) - overhead) / n_rows, MIN_COST_SECONDS)
            for flag in flags
        ]
    finally:
        sample.unpersist()
    return order_rules(rules, costs, patterns)


def order_rules(
    rules: Sequence[Rule],
    costs: Sequence[float],
    patterns: Mapping[tuple[bool, ...], int],
) -> list[RuleEstimate]:
    """Keep taking the rule that rejects most of the remaining documents for its cost.

    ``patterns`` counts the documents by which rules reject them, so a rule gets no credit for
    what an earlier one has caught (Babu et al., 2004).
    """
    total = max(sum(patterns.values()), 1)

    def share(counts: Mapping[tuple[bool, ...], int], n: int) -> float:
        return sum(count for flags, count in counts.items() if flags[n]) / total

    cascade, waiting, remaining = [], list(range(len(rules))), patterns
    while waiting:
        best = waiting[0]
        if patterns:
            best = max(
                waiting, key=lambda n: (share(remaining, n) / costs[n], -costs[n])
            )
        shares = share(patterns, best), share(remaining, best)
        cascade.append(RuleEstimate(rules[best], costs[best], *shares))
        waiting.remove(best)
        remaining = {
            flags: count for flags, count in remaining.items() if not flags[best]
        }
    return cascade


def apply_cascade(
    docs: DataFrame, rules: Sequence[Rule], *, report: Sequence[str] = ()
) -> DataFrame:
    """Add the measures in ``report``, ``rejected_by`` (the first rule that rejects) and ``kept``.

    Every row is judged by itself and whole, without a shuffle. A null text counts as empty, and a
    rule that gives null does not reject. Columns named like a result are replaced, and an empty
    table stays empty.
    """
    outcome = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in rules:
        outcome = outcome.when(_rejection_condition(rule, report), rule.name)
    judged = _with_measures(docs, report).withColumn("rejected_by", outcome)
    return judged.withColumn("kept", F.col("rejected_by").isNull())


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    *,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """:func:`apply_cascade` in the order that :func:`plan_cascade` finds.

    Where several rules reject a document, ``rejected_by`` depends on the timings. To fix it, plan
    once and apply that order.
    """
    cascade = plan_cascade(docs, rules, report=report, sample_rows=sample_rows)
    return apply_cascade(docs, [estimate.rule for estimate in cascade], report=report)


def _compute_measure(name: str) -> Column:
    text = corpus.sanitize_text()
    return text if name == "text" else MEASURES[name](text).cast("long")


def _with_measures(docs: DataFrame, names: Sequence[str]) -> DataFrame:
    return docs.withColumns({name: _compute_measure(name) for name in names})


def _rejection_condition(rule: Rule, reported: Sequence[str]) -> Column:
    return rule.rejects(
        lambda name: F.col(name) if name in reported else _compute_measure(name)
    )


def _time_expression(sample: DataFrame, flag: Column) -> float:
    """How long a second run over the sample takes; the first one plans and compiles."""
    total = sample.agg(F.count_if(flag))
    total.collect()
    started = time.perf_counter()
    total.collect()
    return time.perf_counter() - started
