"""Test that the bulk tokenizer used for packing produces the same token IDs as the transducer."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sectorloom.llm import jobs, tokens
from tests.llm.samples import EDGE_CASE_TEXTS, random_text

OVERLONG_WORD = "ab" * tokens.MAX_TIKTOKEN_WORD_BYTES
FRAGMENTS = [" ", "  ", "\n", "\u2003", "the", "'ll", "42", "?!", "東京", "🙂", "é"]


@pytest.fixture(scope="module")
def assert_same_ids(spark):
    reference_tokenizer = jobs.load_tokenizer(spark, jobs.PACKING_VOCABULARY)
    bulk_tokenizer = jobs.load_tokenizer(spark, jobs.PACKING_VOCABULARY, bulk=True)

    def assert_encodings_match(texts):
        texts = pa.array(texts, pa.string())
        assert bulk_tokenizer.encode_texts(texts) == reference_tokenizer.encode_texts(
            texts
        )

    return assert_encodings_match


def test_ids_match_for_edge_cases_and_overlong_words(assert_same_ids):
    assert_same_ids(
        [
            *EDGE_CASE_TEXTS[1:],
            f"before {OVERLONG_WORD} after",
            " " * 20_000,
            random_text(2_000, 0),
        ]
    )
    for texts in ([], [""], [OVERLONG_WORD]):
        assert_same_ids(texts)


@settings(deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=6)
)
def test_ids_match_for_random_fragment_combinations(assert_same_ids, texts):
    assert_same_ids(texts)
