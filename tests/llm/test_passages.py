"""Test that chunking is shift-resistant and that only long repeated passages are removed."""

import random

import pytest

from sectorloom.llm import passages
from tests.helpers import make_df
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs_df,
    random_text,
    with_conflicting_columns,
    words,
)


def chunks(text):
    data = text.encode()
    starts, _ = passages.word_spans(data)
    boundaries = starts[passages.find_chunk_boundaries(data, starts)[0]]
    return {data[start:end] for start, end in zip(boundaries, boundaries[1:])}


def reference_deduplicate_passages(texts, window_size):
    """Yield each text's words, excluding those in a previously seen window of `window_size` words."""
    seen = set()
    for tokens in (text.split() for text in texts):
        duplicate_positions = set()
        for i in range(len(tokens) - window_size + 1):
            if (window := tuple(tokens[i : i + window_size])) in seen:
                duplicate_positions.update(range(i, i + window_size))
            seen.add(window)
        yield [word for i, word in enumerate(tokens) if i not in duplicate_positions]


def test_gear_hashes_match_rolling_hash_reference():
    data, expected = random_text(50, 0).encode(), [0]
    for byte in data:
        expected.append((2 * expected[-1] + int(passages.GEAR_TABLE[byte])) % 2**16)
    assert passages.gear_hashes(data).tolist() == expected


def test_insertion_changes_only_nearby_chunks():
    text = random_text(2_000, 0)
    before = chunks(text)
    after = chunks(f"{text[:900]} some new words {text[900:]}")
    assert len(before) > 150
    assert len(before - after) <= 4


@pytest.mark.parametrize("alphabet", [words(500, "alphabet"), list("abcdefgh")])
def test_texts_with_fifty_word_overlap_share_a_chunk(alphabet):
    for seed in range(300):
        shared = " ".join(random.Random(seed).choices(alphabet, k=50))
        texts = [
            f"{random_text(30, (seed, n))} {shared} {random_text(30, (n, seed))}"
            for n in "ab"
        ]
        assert chunks(texts[0]) & chunks(texts[1]) & chunks(shared)


def test_removed_passages_match_sliding_window_reference(spark):
    shared = [random_text(length, length) for length in (30, 49, 50, 51, 64, 300)]
    texts = [
        f"{random_text(n * 7 % 40, n)} <{n}> {shared[n % 6]} [{n}] {random_text(n * 11 % 90, -n)}"
        for n in range(1, 90)
    ]
    texts += [
        shared[2],
        texts[4],
        f"{random_text(80, 'own')} | {random_text(80, 'own')}",
    ]
    texts += [f"{random_text(150_000, 'long')} / {shared[5]}"]
    actual = collect_by_id(
        passages.remove_repeated_passages(make_docs_df(spark, texts))
    )
    for n, (text, expected) in enumerate(
        zip(texts, reference_deduplicate_passages(texts, 50))
    ):
        assert actual[n].text.split() == expected
        assert actual[n].removed.n_words == len(text.split()) - len(expected)
        for start, end in reversed(actual[n].removed.spans):
            text = text[:start] + text[end:]
        assert actual[n].text == text
    assert sum(row.removed.n_words > 0 for row in actual.values()) > 50


def test_adjacent_short_repeats_are_removed_only_when_their_concatenation_repeats(
    spark,
):
    lines = [random_text(40, f"line {n}") for n in range(3)]
    boundary_texts = [
        " ".join(" ".join(lines).split()[boundary - 24 : boundary + 24])
        for boundary in (40, 80)
    ]
    parts = enumerate([*lines, *boundary_texts])
    texts = [
        f"{random_text(30, n)} <{n}> {part} [{n}] {random_text(30, -n - 1)}"
        for n, part in parts
    ]
    texts += [" ".join(lines), f"again {' '.join(lines)} !"]
    actual = collect_by_id(
        passages.remove_repeated_passages(make_docs_df(spark, texts))
    )
    assert [actual[n].text for n in range(len(texts))] == [*texts[:-1], "again  !"]


@pytest.mark.parametrize("min_words", [11, 50])
def test_spliced_texts_match_sliding_window_reference(spark, min_words):
    rng = random.Random(min_words)
    spliced = [words(300, "origin"), rng.choices("ab", k=300), list("xyz") * 60]
    for _ in range(400):
        tokens = []
        for source in rng.choices(spliced, k=rng.randint(1, 5)):
            tokens += source[rng.randrange(len(source)) :][
                : rng.randint(1, 3 * min_words)
            ]
            tokens += words(rng.choice([0, 0, 1, 60]), rng.random())
        spliced.append(tokens)
    rng.shuffle(spliced)
    texts = [" ".join(tokens) for tokens in spliced]
    actual = collect_by_id(
        passages.remove_repeated_passages(make_docs_df(spark, texts), min_words)
    )
    remaining_words = [actual[n].text.split() for n in range(len(texts))]
    assert remaining_words == [*reference_deduplicate_passages(texts, min_words)]
    assert 50 < sum(row.removed.n_words > 0 for row in actual.values()) < 350


def test_handles_edge_case_and_duplicate_rows(spark):
    cjk_text = "".join(chr(0x4E00 + 37 * n % 997) for n in range(80))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        random_text(90, 0),
        cjk_text,
        f"あ{cjk_text}い",
        "a " * 5_000,
    ]
    docs = make_docs_df(spark, texts)
    null_id_df = make_df(spark, [(None, "no id")], "doc_id long, text string")
    input_df = with_conflicting_columns(
        docs.union(docs).union(null_id_df), "_repeats", "digest", "row", "removed"
    )
    actual = collect_by_id(passages.remove_repeated_passages(input_df))
    *other_texts, periodic_text = (actual[n].text for n in range(len(actual)))
    assert other_texts == [*texts[:-2], "あい"]
    assert 0 < len(periodic_text.split()) < 50
    assert {row["_repeats"] for row in actual.values()} == {"extra"}


def test_empty_input_returns_no_rows(spark):
    assert passages.remove_repeated_passages(make_docs_df(spark, [])).collect() == []
