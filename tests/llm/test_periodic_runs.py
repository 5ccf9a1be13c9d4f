"""Test periodic run detection against a brute-force search over all periods and positions."""

import hashlib
import itertools
import random

import numpy as np
import pytest

from sectorloom.llm import jobs
from sectorloom.llm.periodic_runs import find_runs
from sectorloom.llm.suffix_index import NOT_FOUND, WaveletTree
from tests.helpers import (
    add_input_files,
    make_arrow_table,
    assert_identical,
    read_input,
    to_tuples,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs_df,
    get_physical_plan,
    random_text,
    with_conflicting_columns,
)


def reference_runs(words, min_words=6, min_repeats=4):
    min_period_by_span = {}
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        for is_match, group in itertools.groupby(
            a == b for a, b in zip(words, words[period:])
        ):
            size = len([*group])
            if is_match and size + period >= max(min_words, min_repeats * period):
                min_period_by_span.setdefault((start, size + period), period)
            start += size
    return sorted(
        ((*span, period) for span, period in min_period_by_span.items()),
        key=lambda r: r[::2],
    )


def reference_remove_runs(words, runs):
    removed_positions = {
        i for start, size, period in runs for i in range(start + period, start + size)
    }
    return [word for i, word in enumerate(words) if i not in removed_positions]


def reference_summary(text):
    words = (text or "").encode().split()
    runs = reference_runs(words)
    longest = max(runs, key=lambda run: run[1], default=None)
    return (
        len(runs),
        *((*longest, 1000 * longest[1] // longest[2]) if runs else [None] * 4),
        hashlib.sha256(b"".join(b"%d,%d,%d\n" % run for run in runs)).hexdigest(),
        hashlib.sha256(b" ".join(reference_remove_runs(words, runs))).hexdigest(),
    )


def make_nested_repeats(rng, depth):
    if not depth:
        return rng.choices("abc", k=rng.randint(1, 3))
    pattern = make_nested_repeats(rng, depth - 1) + rng.choices(
        "abc", k=rng.randint(0, 2)
    )
    repeated = pattern * rng.randint(1, 7)
    return (
        repeated[rng.randrange(len(pattern)) :] + pattern[: rng.randrange(len(pattern))]
    )


@pytest.mark.parametrize("limits", [(6, 4), (1, 3), (20, 5)])
def test_runs_match_reference_for_short_texts_and_nested_repeats(spark, limits):
    rng = random.Random(0)
    fibonacci = ["a", "ab"]
    while len(fibonacci[-1]) < 600:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    texts = [*itertools.product("ab", repeat=12), *fibonacci]
    texts += [
        make_nested_repeats(rng, n % 4) + make_nested_repeats(rng, n % 3)
        for n in range(1_500)
    ]
    actual = collect_by_id(
        find_runs(make_docs_df(spark, map(" ".join, texts)), *limits)
    )
    for n, words in enumerate(texts):
        runs = reference_runs(words, *limits)
        assert to_tuples(actual[n].runs) == runs
        assert actual[n].collapsed == " ".join(reference_remove_runs(words, runs))


def test_collapsing_preserves_whitespace_and_is_case_sensitive(spark):
    texts = [" Top:\n\nné  ja né\tja né ja\nné ja né\n\nend ", "a a a A a a a"]
    actual = collect_by_id(find_runs(make_docs_df(spark, texts)))
    assert (to_tuples(actual[0].runs), actual[0].collapsed) == (
        [(1, 9, 2)],
        " Top:\n\nné  ja\n\nend ",
    )
    assert (actual[1].runs, actual[1].collapsed) == ([], texts[1])


def test_handles_edge_case_long_and_duplicate_rows(spark):
    pattern = random_text(50_000, "long")
    texts = [
        *EDGE_CASE_TEXTS,
        "x x x",
        "x x x",
        "z " * 200_000,
        f"| {' '.join([pattern] * 4)} |",
    ]
    docs = with_conflicting_columns(
        make_docs_df(spark, texts), "runs", "collapsed", "_found"
    )
    runs_df = find_runs(docs.union(docs))
    assert runs_df.columns == docs.columns and "Exchange" not in get_physical_plan(
        runs_df
    )
    rows = sorted(runs_df.collect())
    assert rows[::2] == rows[1::2] and {row["_found"] for row in rows} == {"extra"}
    *rows_without_runs, short_period, long_period = rows[::2]
    assert [(row.runs, row.collapsed) for row in rows_without_runs] == [
        ([], text or "") for text in texts[:-2]
    ]
    assert (to_tuples(short_period.runs), short_period.collapsed) == (
        [(0, 200_000, 1)],
        "z ",
    )
    assert (to_tuples(long_period.runs), long_period.collapsed) == (
        [(1, 200_000, 50_000)],
        f"| {pattern} |",
    )


def test_handles_empty_input_and_null_text(spark):
    assert find_runs(make_docs_df(spark, [])).collect() == []
    assert to_tuples(find_runs(make_docs_df(spark, [None]))) == [(0, None, [], "")]


def test_rejects_min_repeats_below_three(spark):
    with pytest.raises(ValueError, match="three periods"):
        find_runs(make_docs_df(spark, []), min_repeats=2)


@pytest.mark.parametrize("top", [1, 2, 64, 100])
def test_wavelet_tree_range_successor_matches_linear_scan(top):
    rng = np.random.default_rng(top)
    values = rng.integers(0, top, 300)
    lower_bounds = rng.integers(0, 3 * top, 2_000)
    spans = np.sort(rng.integers(0, 301, (2, 2_000)), axis=0)
    expected = [
        min((value for value in values[start:end] if value >= low), default=NOT_FOUND)
        for start, end, low in zip(*spans, lower_bounds)
    ]
    assert WaveletTree(values).successor(spans, lower_bounds).tolist() == expected


def test_repetition_report_matches_reference_including_ties(spark, tiny_data, tmp_path):
    docs = to_tuples(read_input(tiny_data, "documents").select(["doc_id", "text"]))
    docs += [
        (-1, None),
        (-2, "a b " * 4 + "c " * 8),
        (-3, "c " * 6 + "a b d " * 4 + "a"),
    ]
    data = add_input_files(
        tmp_path, documents=make_arrow_table(docs, "doc_id long, text string")
    )
    expected = [(doc_id, *reference_summary(text)) for doc_id, text in docs]
    assert_identical(jobs.repetition_report(spark, data), expected)
