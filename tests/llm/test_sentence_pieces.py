"""Test that token IDs from the chunk lookup table match SentencePiece encoding of the full text."""

import hashlib
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from sectorloom.llm import jobs, sentence_pieces
from sectorloom.llm.sentence_pieces import SentencePieceTokenizer
from tests.helpers import assert_identical, make_df, read_input, to_tuples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    random_text,
    with_conflicting_columns,
)

MODEL_PATH = jobs.tokenizer_path(jobs.SENTENCEPIECE_MODEL)

# Serialised protobuf fields that modify a model when appended to its file.
REMOVE_EXTRA_WHITESPACES = b"\x1a\x02\x20\x01"
NO_DUMMY_PREFIX = b"\x1a\x02\x18\x00"
MULTIWORD_PIECE = b"\x0a\x07\x0a\x05" + "a▁b".encode()


def write_modified_model(directory, field):
    (directory / "changed.model").write_bytes(Path(MODEL_PATH).read_bytes() + field)
    return str(directory / "changed.model")


@pytest.mark.parametrize("field", [b"", REMOVE_EXTRA_WHITESPACES, NO_DUMMY_PREFIX])
def test_matches_sentencepiece_on_whitespace_special_tokens_and_rare_characters(
    spark, tmp_path, field
):
    rng = random.Random(0)
    parts = [
        *"   ▁\n\t\r\x00é東🙂\U000e0041� .",
        " " * 17,
        "the",
        "ing",
        "12",
        "<s>",
        "<0x41>",
    ]
    texts = ["".join(rng.choices(parts, k=n % 30)) for n in range(2_000)]
    path = write_modified_model(tmp_path, field)
    reference = SentencePieceProcessor(model_file=path)
    tokenizer = SentencePieceTokenizer(spark, path)
    encoded = tokenizer.encode(
        make_docs_df(spark, texts),
        add_begin=True,
        add_end=False,
        block_bytes=20_000,
        blocks_per_table=4,
    )
    expected = [reference.encode(text, add_bos=True) for text in texts]
    assert_identical(
        encoded.withColumn("decoded", tokenizer.decode(F.col("token_ids"))),
        [(n, ids, reference.decode(ids)) for n, ids in enumerate(expected)],
    )


def test_encodes_edge_case_long_and_duplicate_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(200_000, "long"),
        "東京" * 40_000,
        " " * 10_000,
    ]
    rows = [*enumerate(texts), *enumerate(texts), (None, "no id"), (0, "same id")]
    docs = with_conflicting_columns(
        make_df(spark, rows, "doc_id long, text string"), "block", "token_ids"
    )
    reference = SentencePieceProcessor(model_file=MODEL_PATH)
    expected = [
        (doc_id, reference.encode(text or "", add_eos=True)) for doc_id, text in rows
    ]
    assert_identical(SentencePieceTokenizer(spark, MODEL_PATH).encode(docs), expected)


def test_each_distinct_chunk_is_segmented_once(spark, monkeypatch):
    original_segment = sentence_pieces._segment
    chunk_count = spark.sparkContext.accumulator(0)

    def segment_spy(chunks, model):
        chunk_count.add(len(chunks))
        return original_segment(chunks, model)

    monkeypatch.setattr(sentence_pieces, "_segment", segment_spy)
    texts = [random_text(300, n) for n in range(200)]
    SentencePieceTokenizer(spark, MODEL_PATH).encode(
        make_docs_df(spark, texts), block_bytes=40_000
    ).collect()
    assert chunk_count.value == len({word for text in texts for word in text.split()})


def test_texts_are_normalised_and_shuffled_once(spark):
    encoded = SentencePieceTokenizer(spark, MODEL_PATH).encode(
        make_docs_df(spark, [random_text(50, n) for n in range(20)])
    )
    encoded.collect()
    plan = (
        encoded._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert plan.count("ArrowEvalPython") == plan.count("ReusedExchange") == 1


def test_handles_empty_input_and_null_text(spark):
    tokenizer = SentencePieceTokenizer(spark, MODEL_PATH)
    assert tokenizer.encode(make_docs_df(spark, [])).collect() == []
    assert to_tuples(tokenizer.encode(make_docs_df(spark, [None]))) == [
        (0, [tokenizer.end_id])
    ]


def test_decode_handles_null_empty_and_truncated_utf8(spark):
    lead_byte_id = SentencePieceProcessor(model_file=MODEL_PATH).piece_to_id("<0xC3>")
    ids_df = make_df(
        spark, enumerate([None, [], [1, 2], [lead_byte_id]]), "n long, ids array<int>"
    )
    decoded = ids_df.select(
        "n", SentencePieceTokenizer(spark, MODEL_PATH).decode(F.col("ids"))
    )
    assert_identical(decoded, enumerate([None, "", "", "�"]))


def test_rejects_model_with_multiword_pieces(spark, tmp_path):
    with pytest.raises(ValueError, match="a▁b"):
        SentencePieceTokenizer(spark, write_modified_model(tmp_path, MULTIWORD_PIECE))


def test_round_trip_job_digests_match_sentencepiece(spark, tiny_data):
    reference = SentencePieceProcessor(model_file=MODEL_PATH)
    expected = []
    for doc_id, text in to_tuples(
        read_input(tiny_data, "documents").select(["doc_id", "text"])
    ):
        ids = reference.encode(text or "", add_eos=True)
        hash_inputs = " ".join(map(str, ids)), reference.decode(ids)
        digests = (hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs)
        expected.append((doc_id, len(ids), *digests))
    assert_identical(jobs.piece_round_trip(spark, tiny_data), expected)
