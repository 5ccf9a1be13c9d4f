"""Test that sequence packing preserves all tokens, limits padding and balances cost."""

import math
import os
from collections import defaultdict

import numpy as np
import pytest
import tokenizers
from hypothesis import given
from hypothesis import strategies as st

from sectorloom.llm import jobs, packing
from sectorloom.llm.packing import PackingSettings
from tests.helpers import assert_identical, make_df
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    random_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def tokenizer(spark):
    return jobs.load_tokenizer(spark, jobs.PACKING_VOCABULARY)


def reference_packing(lengths, settings):
    capacity = settings.max_tokens
    pieces = [
        (min(capacity, n - pos), d, pos)
        for d, n in enumerate(lengths)
        for pos in range(0, n, capacity)
    ]
    sequences = range(math.ceil(sum(lengths) / capacity))
    cost = [0.0 for _ in sequences]
    used = [0 for _ in sequences]
    while pieces:
        length, document, start = piece = min(pieces, key=lambda p: (-p[0], *p[1:]))
        pieces.remove(piece)
        if candidates := [s for s in sequences if used[s] + length <= capacity]:
            target = min(candidates, key=cost.__getitem__)
        else:
            target = min(sequences, key=lambda s: (used[s], cost[s]))
            pieces.append(
                (
                    length - capacity + used[target],
                    document,
                    start + capacity - used[target],
                )
            )
            length = capacity - used[target]
        yield document, start, length, target, used[target]
        used[target] += length
        cost[target] += settings.cost(length)


@given(st.lists(st.integers(1, 40), max_size=40))
def test_heap_based_placement_matches_linear_scan(lengths):
    settings = PackingSettings(max_tokens=16, attention=0.5)
    assert [*packing.plan_placements(lengths, settings)] == [
        *reference_packing(lengths, settings)
    ]


def test_placement_prefers_lower_cost_over_fewer_tokens():
    def assign_sequences(attention):
        settings = PackingSettings(max_tokens=16, attention=attention)
        return [
            placement.sequence
            for placement in packing.plan_placements([10, 6, 5, 2], settings)
        ]

    assert assign_sequences(0.0) == [0, 1, 1, 0]
    assert assign_sequences(1.0) == [0, 1, 1, 1]


def test_packs_every_token_exactly_once_without_gaps(spark, tokenizer):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(30_000, "long"),
        *(random_text(3 * n, n) for n in range(150)),
    ]
    settings = PackingSettings(block_bytes=200_000)
    docs = make_docs_df(spark, texts)
    null_id_df = make_df(spark, [(None, "no id")], "doc_id long, text string")
    input_df = with_conflicting_columns(
        docs.union(docs).union(null_id_df), "block", "offset", "length"
    )
    pieces = (
        packing.pack_documents(input_df, tokenizer, settings)
        .orderBy("doc_id", "start")
        .collect()
    )
    assert_identical(
        packing.pack_documents(docs.repartition(5), tokenizer, settings), pieces
    )

    path = os.path.join(os.environ["TOKENIZER_DIR"], jobs.PACKING_VOCABULARY)
    reference = tokenizers.Tokenizer.from_file(path)
    reference.encode_special_tokens = True
    expected = [
        [*reference.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]
    ids_by_doc = defaultdict(list)
    sequence_lengths = defaultdict(int)
    for piece in pieces:
        assert piece.start == len(ids_by_doc[piece.doc_id])
        assert piece.doc_tokens == len(expected[piece.doc_id])
        assert len(piece.token_ids) == 4 * piece.length > 0
        ids_by_doc[piece.doc_id] += np.frombuffer(piece.token_ids, "<u4").tolist()
    assert ids_by_doc == dict(enumerate(expected))
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) == 1024
    assert sum(sequence_lengths.values()) > 1024 * (len(sequence_lengths) - 3)


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    def pack_ids(*values):
        return np.array(values, "<u4").tobytes()

    rows = [
        (1, 2, 8, 1, pack_ids(7)),
        (1, 0, 9, 2, pack_ids(5, 6)),
        (2, 0, 3, 4, pack_ids(1, 2, 3, 4)),
    ]
    schema = "sequence_id long, offset long, doc_id long, length long, token_ids binary"
    settings = PackingSettings(max_tokens=8, end_id=300, attention=1.0)
    assert_identical(
        packing.assemble_sequences(make_df(spark, rows, schema), settings),
        [
            (1, pack_ids(5, 6, 7, *[300] * 5), 3, [9, 8], [2, 1], 8.0),
            (2, rows[2][4], 4, [3], [4], 20.0),
        ],
    )


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert packing.pack_documents(make_docs_df(spark, []), tokenizer).collect() == []
