"""Test that the distributed trie produces the same code lengths as a reference PPM coder."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sectorloom.llm import language_model
from tests.helpers import assert_same_rows, make_df
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs_df,
    random_text,
    with_conflicting_columns,
)


def reference_ppm(train_texts, order):
    def iter_contexts(text):
        data = b"\xff" * order + (text or "").encode() + b"\xfe"
        for pos in range(order, len(data)):
            yield [data[pos - n : pos] for n in range(order, -1, -1)], data[pos]

    trie = defaultdict(Counter)
    for text in train_texts:
        for contexts, symbol in iter_contexts(text):
            for context in contexts:
                trie[context][symbol] += 1

    def probability(contexts, symbol):
        escape_prob, excluded = 1.0, set()
        for counts in filter(None, map(trie.get, contexts)):
            total = len(counts) + sum(
                n for other, n in counts.items() if other not in excluded
            )
            if symbol in counts:
                return escape_prob * counts[symbol] / total
            escape_prob *= len(counts) / total
            excluded |= set(counts)
        return escape_prob / (256 - len(excluded))

    return lambda text: sum(
        math.log10(probability(*step)) for step in iter_contexts(text)
    )


def reference_unigram(train_texts):
    def tokenize(text):
        return [*(text or "").encode().lower().split(), None]

    counts = Counter(token for text in train_texts for token in tokenize(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)

    def score(text):
        token_counts = [counts[token] for token in tokenize(text)]
        log_prob = sum(math.log10((n + 0.1) / smoothed_total) for n in token_counts)
        return (
            len(token_counts),
            sum(n > 0 for n in token_counts),
            counts.total(),
            log_prob,
        )

    return score


def test_scores_match_reference_for_edge_case_long_and_duplicate_docs(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[::-1],
        "KA Lo ZÉ zé " + "x" * 100,
        random_text(15_000, "long"),
    ]
    texts += [random_text(40, n % 9) for n in range(12)]
    docs = make_docs_df(spark, texts)
    null_id_df = make_df(spark, [(None, "no id")], "doc_id long, text string")
    input_df = with_conflicting_columns(
        docs.union(docs).union(null_id_df), "learned", "block", "score", "term"
    )
    is_train = F.when(F.col("doc_id") % 3 != 1, True)
    actual = language_model.score_documents(input_df, is_train, block_bytes=10_000)

    train_texts = [text for n, text in enumerate(texts) if n % 3 != 1]
    ppm = reference_ppm(train_texts, language_model.ORDER)
    unigram = reference_unigram(train_texts)
    assert_same_rows(
        actual.select(
            "doc_id", "score", "n_tokens", "n_known", "train_tokens", "base_score"
        ),
        [(n, ppm(text), *unigram(text)) for n, text in enumerate(texts)],
    )


def test_escape_and_exclusion_match_hand_computed_probabilities(spark):
    counts = {b"ab": 2, b"cb": 1, b"cd": 3, b"ad": 0, b"az": 0, b"zb": 0}
    rows = [(int.from_bytes(term, "big"), n) for term, n in counts.items()]
    actual = language_model.symbol_probabilities(
        make_df(spark, rows, "term long, count long"), 1
    )
    # Counts in context "a": b=2, escape=1. Counts in the empty context: b=3, d=3, escape=2.
    expected = [2 / 3, 1 / 6, 3 / 6, 1 / 3 * 3 / 5, 1 / 3 * 2 / 5 / 254, 3 / 8]
    assert_same_rows(
        actual, [(term, math.log10(p)) for (term, _), p in zip(rows, expected)]
    )


def test_pretrained_model_scores_unseen_in_domain_text_higher(spark):
    train_texts = [random_text(2_000, "training")]
    counts = language_model.count_contexts(make_docs_df(spark, train_texts), order=2)
    texts = [random_text(100, "other"), random_text(100, "other")[::-1]]
    docs = make_docs_df(spark, texts)
    actual = collect_by_id(
        language_model.score_documents(docs, False, pretrained=counts, order=2)
    )
    assert [actual[n].score for n in (0, 1)] == pytest.approx(
        [*map(reference_ppm(train_texts, 2), texts)]
    )
    assert 3 * actual[0].bits_per_byte < actual[1].bits_per_byte


def test_handles_empty_training_set_and_empty_input(spark):
    (row,) = language_model.score_documents(
        make_docs_df(spark, ["ab"]), False, order=0
    ).collect()
    assert (row.bits_per_byte, row.train_tokens, row.base_score) == pytest.approx(
        (8, 0, 0)
    )
    assert (
        language_model.score_documents(make_docs_df(spark, []), order=1).collect() == []
    )
