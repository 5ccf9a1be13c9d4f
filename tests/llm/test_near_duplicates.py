"""Test near-duplicate clustering against a brute-force pairwise comparison."""

import itertools
import math
import random
from collections import Counter
from unittest import mock

import numpy as np
import pytest

from sectorloom.llm import corpus, near_duplicates, shingles
from sectorloom.llm.components import find_connected_components
from sectorloom.llm.near_duplicates import NearDuplicateSettings
from tests.helpers import assert_identical, make_df
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    random_text,
    with_conflicting_columns,
    words,
)


def reference_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(roots[node] for node in edge)
        roots = {node: low if root == high else root for node, root in roots.items()}
    return roots


def reference_shingle_counts(text):
    tokens = text.encode().lower().split()
    return Counter(tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1)))


def reference_clusters(texts, threshold=0.8, rare_share=0.001):
    bags = {text or "": reference_shingle_counts(text or "") for text in texts}
    doc_freq = Counter(shingle for bag in bags.values() for shingle in bag)
    min_freq = rare_share * len(bags)
    idf = {
        shingle: 1 + math.log(len(bags) / max(n, min_freq))
        for shingle, n in doc_freq.items()
    }
    weighted = [
        Counter({s: n * idf[s] for s, n in bags[text or ""].items()}) for text in texts
    ]
    edges = [
        (m, n)
        for (m, left), (n, right) in itertools.combinations(enumerate(weighted), 2)
        if (intersection := (left & right).total())
        and intersection >= threshold * (left | right).total()
    ]
    return [
        (n, root, n == root)
        for n, root in reference_connected_components(range(len(texts)), edges).items()
    ]


def replace_random_words(tokens, n_edits, seed):
    positions = random.Random(seed).sample(range(len(tokens)), n_edits)
    return [f"edit{seed}" if i in positions else word for i, word in enumerate(tokens)]


@pytest.mark.parametrize("slice_texts", [500, 3])
def test_clusters_match_reference_with_transitive_matches_and_skewed_buckets(
    spark, slice_texts
):
    chain = [words(300, "chain")]
    for n in range(12):
        chain.append(replace_random_words(chain[-1], 3, n))
    variants = [
        replace_random_words(words(400, "family"), 1 + n % 3, n) for n in range(40)
    ]
    pairs = [
        replace_random_words(words(150, n), k, n)
        for n in range(12)
        for k in (0, n // 2)
    ]
    texts = [" ".join(tokens) for tokens in (*chain, *variants, *pairs)]
    texts += [
        f"{random_text(25, 'licence')} {random_text(30, -n)}" for n in range(1, 60)
    ] + 50 * texts[:1]
    random.Random(0).shuffle(texts)
    settings = NearDuplicateSettings(slice_texts=slice_texts)
    expected = reference_clusters(texts)
    assert_identical(
        near_duplicates.find_duplicate_clusters(make_docs_df(spark, texts), settings),
        expected,
    )
    assert 73 < sum(kept for *_, kept in expected) < len(set(texts))


def test_deduplicates_edge_case_long_and_duplicate_rows(spark):
    long_text = random_text(60_000, "long")
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE ",
        "a b c d",
        "a b c",
        "a b " * 50,
        "a b " * 55,
        "a b " * 100,
    ]
    texts += [
        long_text,
        f"{long_text} and more",
        f"{long_text[:9_000]} {random_text(9_000, 'other')}",
    ]
    docs = make_docs_df(spark, texts)
    null_id_df = make_df(spark, [(None, "no id")], "doc_id long, text string")
    input_df = with_conflicting_columns(
        docs.union(docs).union(null_id_df), "kept", "class_id", "digest", "_is_copy"
    )
    deduplicated_df = near_duplicates.drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert_identical(
        deduplicated_df.select("doc_id"),
        [(n,) for n, _, kept in reference_clusters(texts) if kept],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        near_duplicates.find_duplicate_clusters(make_docs_df(spark, [])).collect() == []
    )


@pytest.mark.parametrize("max_broadcast", [2, 1])
def test_broadcast_and_joined_idf_weights_are_exact_above_min_frequency(
    spark, max_broadcast
):
    texts = [f"all {'half' * (n < 50)} {'few' * (n < 10)} own{n}" for n in range(100)]
    settings = NearDuplicateSettings(
        shingle_words=1, rare_share=0.1, max_broadcast=max_broadcast
    )
    with corpus.scratch(spark) as store:
        df, idf_weights = near_duplicates.compute_idf_weights(
            make_docs_df(spark, texts), settings, store
        )
        (bag,) = idf_weights.bags(
            *df.where("doc_id = 0").toArrow().combine_chunks().to_batches()
        )
    assert ("common" in df.columns) == (max_broadcast == 1)
    max_idf = 1 + math.log(10)
    assert sorted(bag.idf * max_idf) == pytest.approx(
        [1, 1 + math.log(2), max_idf, max_idf]
    )


def test_clusters_with_clamped_frequencies_joined_weights_and_many_exact_duplicates(
    spark,
):
    texts = [
        " ".join(replace_random_words(words(120, n % 10), n // 10 % 4, n))
        for n in range(80)
    ]
    texts += [
        f"{random_text(90, 'template')} {random_text(n % 9 + 1, -n)}"
        for n in range(1, 40)
    ]
    texts += [None, random_text(5_000, "unrelated")]
    expected = reference_clusters(texts, rare_share=0.1)
    assert expected != reference_clusters(texts)

    settings = NearDuplicateSettings(rare_share=0.1, slice_texts=20, max_broadcast=0)
    actual = near_duplicates.find_duplicate_clusters(
        make_docs_df(spark, texts + 250 * texts[-1:]), settings
    )
    duplicates = [(len(texts) + n, len(texts) - 1, False) for n in range(250)]
    assert_identical(actual, expected + duplicates)


def test_lsh_band_count_adapts_to_lower_threshold(spark):
    settings = NearDuplicateSettings(threshold=0.5, slice_texts=10)
    assert (settings.bands, NearDuplicateSettings().bands) == (48, 24)
    texts = [
        " ".join(replace_random_words(words(100, n % 12), n // 12, n))
        for n in range(150)
    ]
    expected = reference_clusters(texts, threshold=0.5)
    assert_identical(
        near_duplicates.find_duplicate_clusters(make_docs_df(spark, texts), settings),
        expected,
    )
    assert (
        12
        < sum(kept for *_, kept in expected)
        < sum(kept for *_, kept in reference_clusters(texts))
    )


@pytest.mark.parametrize("n_pages", [1_500, 6_000])
def test_row_replication_is_bounded_for_templated_pages(spark, n_pages):
    # All shingles have equal weight here, so two pages match if their suffixes total at most 24 words.
    suffix_lengths = [10 + n % 30 for n in range(n_pages)]
    template = random_text(100, "template")
    texts = [
        template + "".join(f" {n}x{k}" for k in range(size))
        for n, size in enumerate(suffix_lengths)
    ]
    original_verify = near_duplicates._verify
    row_counts = []

    def verify_spy(tiles, *args):
        row_counts.append(tiles.count())
        return original_verify(tiles, *args)

    with mock.patch.object(near_duplicates, "_verify", verify_spy):
        settings = NearDuplicateSettings(rare_share=1)
        actual = near_duplicates.find_duplicate_clusters(
            make_docs_df(spark, texts), settings
        )
    expected = [(n, 0 if size <= 14 else n) for n, size in enumerate(suffix_lengths)]
    assert_identical(actual.drop("kept"), expected)
    assert sum(row_counts) < 2 * n_pages


@pytest.mark.parametrize("levels", [[1.0], [0.2, 1.0, 1.0, 3.0], [0.1, 0.5, 7.0]])
def test_minhash_collision_rate_matches_weighted_jaccard(levels):
    rng = np.random.default_rng(0)
    keys = rng.integers(-(2**63), 2**63, 80)
    left, right = rng.choice(levels, (2, 80))
    left[:10] = right[-10:] = 0
    minhash = shingles.WeightedMinHash(40_000)
    signatures = [
        minhash.signature(keys[weights > 0], weights[weights > 0])
        for weights in (left, right)
    ]
    expected = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    assert np.equal(*signatures).mean() == pytest.approx(expected, abs=0.01)


def test_connected_components_of_paths_stars_and_cycles(spark):
    rng = random.Random(0)
    path = rng.sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((n, 99) for n in range(50, 100)),
        (-1, 200),
        (200, -1),
    ]
    with corpus.scratch(spark) as store:
        actual = find_connected_components(
            make_df(spark, edges, "a long, b long"), store
        ).collect()
        assert store.exists("edges")
    assert not store.exists("edges")
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert_identical(actual, [pair for pair in expected.items() if pair[0] != pair[1]])
