"""Test that the BPE transducer matches tiktoken and that decoding restores the original text."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sectorloom.llm import jobs, tokens, transducer
from tests.helpers import make_df
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    random_text,
    with_conflicting_columns,
)

BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}


def vocabulary(filename):
    return tokens.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], filename))


@pytest.fixture(scope="module")
def ranks():
    return vocabulary(jobs.MULTILINGUAL_VOCABULARY)


@pytest.fixture(scope="module")
def tokenizer(spark, ranks):
    return tokens.Tokenizer(spark, ranks)


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "expected",
        pat_str=tokens.SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


def ids_of(value):
    return np.frombuffer(value, tokens.TOKEN_TYPE).tolist()


@settings(deadline=None, max_examples=300, derandomize=True)
@given(
    st.lists(
        st.text(" \n\t\x1c\x85\xa0\u2003\u3000'stlare1²é東🙂.-", max_size=30),
        max_size=40,
    )
)
def test_batch_encoding_matches_per_text_encoding(tokenizer, library, texts):
    encoded = tokenizer.encode_texts(pa.array(texts, pa.string())).to_pylist()
    assert [*map(ids_of, encoded)] == [*map(library.encode_ordinary, texts)]


def test_round_trips_edge_case_long_and_duplicate_rows(spark, tokenizer, library):
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 20_001,
        " " * 5_000 + "x",
        "🙂東" * 4_000,
        random_text(100_000, 0),
    ]
    docs = with_conflicting_columns(make_docs_df(spark, texts), "token_ids", "n_tokens")
    encoded = tokens.with_token_ids(docs.union(docs).coalesce(2), tokenizer)
    rows = encoded.withColumn("decoded", tokenizer.decode(F.col("token_ids"))).collect()
    assert len(rows) == 2 * len(texts)
    for row in rows:
        expected = library.encode_ordinary(row.text or "")
        assert (ids_of(row.token_ids), row.n_tokens) == (expected, len(expected))
        assert row.decoded == (row.text or "")
    assert tokens.with_token_ids(docs.limit(0), tokenizer).collect() == []


def test_decode_replaces_unknown_ids_and_truncated_utf8(spark, tokenizer, ranks):
    ids = np.array(
        [ranks[b"a"], 4_000_000_000, ranks[b"\xe6"]], tokens.TOKEN_TYPE
    ).tobytes()
    df = make_df(spark, [(ids,), (None,)], "ids binary").coalesce(1)
    assert [row[0] for row in df.select(tokenizer.decode(F.col("ids"))).collect()] == [
        "a��",
        "",
    ]


@pytest.mark.parametrize("seed", range(20))
def test_matches_tiktoken_on_random_vocabularies_with_unreachable_tokens(seed):
    rng = random.Random(seed)
    random_tokens = {
        bytes(rng.choices(b"abc", k=rng.randint(2, 5))): None for _ in range(40)
    }
    ranks = BYTE_VOCAB | {token: rank for rank, token in enumerate(random_tokens, 256)}
    encoder = transducer.Transducer(
        ranks, transducer.unreachable_tokens(ranks), max_states=20
    )
    reference = tiktoken.Encoding(
        "expected", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
    )
    for n_pieces in (3, 200):
        pieces = [
            bytes(rng.choices(b"abc", k=rng.randint(1, 25))) for _ in range(n_pieces)
        ]
        expected_per_piece = [
            reference.encode_ordinary(piece.decode()) for piece in pieces
        ]
        assert encoder.encode([*map(bytes.decode, pieces)]).tolist() == sum(
            expected_per_piece, []
        )


def test_transducer_emits_tokens_incrementally_and_reuses_states(ranks):
    encoder = transducer.Transducer(ranks, transducer.unreachable_tokens(ranks))
    assert encoder.n_states == 1
    piece = b"internationalisation" * 5_000
    emitted_ids = encoder.emitted(np.frombuffer(piece, np.uint8))
    all_ids = encoder.encode([piece.decode()])
    assert emitted_ids.tolist() == all_ids[: len(emitted_ids)].tolist()
    assert len(all_ids) - len(emitted_ids) <= 3
    assert encoder.n_states < 100


@given(
    st.lists(
        st.binary(max_size=4)
        | st.sampled_from([b"\xf0\x9f", b"\x99", b"\x82", b"\xe6"])
    )
)
def test_stream_decoder_handles_arbitrary_chunk_boundaries(chunks):
    decoder = tokens.Utf8StreamDecoder()
    decoded = "".join(map(decoder.feed, chunks)) + decoder.finish()
    assert decoded == b"".join(chunks).decode(errors="replace")


def test_decode_stream_buffers_incomplete_characters(tokenizer, ranks):
    ids = np.array([ranks[bytes([byte])] for byte in "a🙂".encode()])
    assert [*tokenizer.decode_stream(ids, per_feed=1)] == ["a", "", "", "", "🙂", ""]


def test_json_and_tiktoken_formats_load_identical_ranks():
    assert vocabulary("byte_bpe_50k.json") == vocabulary("byte_bpe_50k.tiktoken")


def test_rejects_vocabulary_with_missing_byte_tokens(spark):
    with pytest.raises(ValueError, match="every byte"):
        tokens.Tokenizer(spark, {b"a": 0})
