"""Document scoring with prediction by partial matching (PPM) and a word unigram baseline.

The model is a trie of byte contexts with Moffat's escape method C and symbol exclusion (Cleary and
Witten, 1984; Moffat, 1990). The trie is stored as a table, so neither it nor the vocabulary has to
fit on one machine. Documents are partitioned into blocks; each block looks up its distinct terms
with a join and sums their values per document. A frequent term thus costs one row per block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sectorloom.llm import arrays, corpus

ORDER = 4
MAX_ORDER = 6
BLOCK_BYTES = 16 * 2**20

# Additive smoothing constant for the unigram baseline's word counts.
SMOOTHING = 0.1

# Sentinel bytes that never occur in UTF-8. One pads the initial context; the other ends the text.
BEFORE_TEXT, END_OF_TEXT = b"\xff", b"\xfe"

# Maps texts to a flat array of 64-bit term keys and each text's offsets into that array.
TermExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def count_contexts(
    docs: DataFrame, is_train: Column | bool = True, order: int = ORDER
) -> DataFrame:
    """Return the trie's deepest level as ``term, count``, which can be saved for later scoring.

    A term is ``order`` bytes of context plus the next byte, encoded as a big-endian integer. Only
    documents where ``is_train`` is true are counted; terms seen only in the others get count 0.
    """
    return _count_terms(docs, is_train, _byte_ngram_extractor(order))


def _count_terms(
    docs: DataFrame, is_train: Column | bool, extractor: TermExtractor
) -> DataFrame:
    corpus.limit_arrow_batch_size(docs.sparkSession)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _count_batch_terms(extractor, batch).to_batches()

    texts = docs.select(
        corpus.sanitize_text().alias("text"), _null_to_false(is_train).alias("learned")
    )
    partial_counts = texts.mapInArrow(count_partition, "term long, count long")
    return partial_counts.groupBy("term").agg(F.sum("count").alias("count"))


def symbol_probabilities(counts: DataFrame, order: int = ORDER) -> DataFrame:
    """Return the log10 probability of the last byte of each term in ``counts`` as ``value``.

    In a context with T observed bytes, D of them distinct, a byte seen c times has probability
    c / (T + D). The model escapes to the next shorter context with probability D / (T + D),
    excluding the bytes already observed. The empty context backs off to a uniform distribution over
    256 bytes. A node has at most 256 children, which bounds skew in window and join keys.
    """
    levels = [counts]
    for context_length in reversed(range(order)):
        lower_order = levels[-1].groupBy(_term_suffix(context_length + 1).alias("term"))
        levels.append(lower_order.agg(F.sum("count").alias("count")))

    context_window = Window.partitionBy(F.shiftright("term", 8))
    count, seen = F.col("count"), F.col("count") > 0
    escape_count = F.count_if(seen).over(context_window)
    mass = F.sum(count).over(context_window) + escape_count
    excluded = F.sum(F.when(seen, F.col("shorter_count"))).over(context_window)
    backoff = (
        escape_count / mass * F.col("shorter_mass") / (F.col("shorter_mass") - excluded)
    )
    log_prob = (
        F.when(seen, F.log10(count / mass))
        .when(mass > 0, F.log10(backoff) + F.col("shorter_value"))
        .otherwise(F.col("shorter_value"))
    )

    uniform = {
        "shorter_count": 1,
        "shorter_mass": 256,
        "shorter_value": -math.log10(256),
    }
    nodes = None
    for context_length, level in enumerate(reversed(levels)):
        if nodes is None:
            level = level.withColumns(
                {name: F.lit(value) for name, value in uniform.items()}
            )
        else:
            lower_order = nodes.toDF("suffix", *uniform)
            level = level.withColumn("suffix", _term_suffix(context_length)).join(
                lower_order, "suffix"
            )
        nodes = level.select(
            "term", "count", mass.alias("mass"), log_prob.alias("value")
        )
    return nodes.select("term", "value")


def score_documents(
    docs: DataFrame,
    is_train: Column | bool = True,
    *,
    pretrained: DataFrame | None = None,
    order: int = ORDER,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on the documents where ``is_train`` is true, then score every document.

    ``pretrained`` adds counts of the same order from :func:`count_contexts`; with
    ``is_train=False`` the PPM model uses only those counts. The result has one row per document:

    * ``doc_id``, and ``learned``: whether the document was used for training;
    * ``score``: the PPM log10 probability of its ``n_bytes`` bytes and end-of-text marker, and
      ``bits_per_byte``: the equivalent code length per symbol;
    * ``base_score``: the sum over its ``n_tokens`` tokens of log10((c + 0.1) / (N + 0.1 (V + 1))).
      Tokens are the ASCII-lowercased words plus an end-of-text marker. N is ``train_tokens``, V is
      the training vocabulary size and c is the token's training count; ``n_known`` tokens have
      c > 0. Words are identified by a 64-bit hash.

    A null text is treated as empty, so only its end marker is scored. A null ``is_train`` is
    treated as false. Without training data, every symbol costs eight bits. Rows with a null ID are
    dropped, the rest are deduplicated by ID, and other columns are ignored. Long texts are not
    truncated, and empty input produces empty output.
    """
    spark = docs.sparkSession
    columns = corpus.sanitize_text().alias("text"), _null_to_false(is_train).alias(
        "learned"
    )
    docs = corpus.deduplicate_by_id(docs.select(F.col("doc_id").cast("long"), *columns))
    n_blocks = max(
        corpus.estimate_block_count(docs, block_bytes),
        spark.sparkContext.defaultParallelism,
    )
    blocks = corpus.assign_blocks(docs, n_blocks)

    with corpus.scratch(spark) as store:
        counts = count_contexts(docs, F.col("learned"), order)
        if pretrained is not None:
            combined = counts.unionByName(pretrained.select("term", "count"))
            counts = combined.groupBy("term").agg(F.sum("count").alias("count"))
        model = store.save(
            "model", symbol_probabilities(store.save("counts", counts), order)
        )
        word_counts = store.save(
            "words", _count_terms(docs, F.col("learned"), _extract_word_terms)
        )
        # Compute both scores in one query plan so that they share a single shuffle of the texts.
        sums = _code_lengths(blocks, n_blocks, model, order)
        sums = corpus.materialize(
            sums.join(_sum_word_scores(blocks, n_blocks, word_counts), "doc_id")
        )

    totals = (
        sums.where("learned").agg(F.sum("n_tokens"), F.sum("vocabulary_share")).first()
    )
    train_tokens, vocab_size = (round(total or 0) for total in totals)
    log_total = math.log10(train_tokens + SMOOTHING * (vocab_size + 1))
    return sums.select(
        "doc_id",
        "learned",
        (F.col("n_symbols") - 1).alias("n_bytes"),
        "score",
        (-F.col("score") * math.log2(10) / F.col("n_symbols")).alias("bits_per_byte"),
        "n_tokens",
        F.col("n_known").cast("long"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") - F.col("n_tokens") * log_total).alias("base_score"),
    )


def _code_lengths(
    blocks: DataFrame, n_blocks: int, model: DataFrame, order: int
) -> DataFrame:
    extractor = _byte_ngram_extractor(order)
    term_values = _distinct_block_terms(blocks, extractor).join(model, "term")
    sums = _sum_term_metrics(blocks, n_blocks, extractor, term_values, score=np.asarray)
    return sums.withColumnRenamed("n_terms", "n_symbols").drop("learned")


def _sum_word_scores(
    blocks: DataFrame, n_blocks: int, word_counts: DataFrame
) -> DataFrame:
    return _sum_term_metrics(
        blocks,
        n_blocks,
        _extract_word_terms,
        _distinct_block_terms(blocks, _extract_word_terms).join(
            word_counts.toDF("term", "value"), "term"
        ),
        log_counts=lambda count: np.log10(count + SMOOTHING),
        n_known=np.sign,
        # Each word's shares sum to 1 over the training set, so the total is the vocabulary size.
        vocabulary_share=lambda count: 1 / np.maximum(count, 1),
    ).withColumnRenamed("n_terms", "n_tokens")


def _distinct_block_terms(blocks: DataFrame, extractor: TermExtractor) -> DataFrame:
    """Return the distinct terms in each block.

    The result is joined to a materialized table, so Spark can split skewed join keys.
    """

    def get_distinct_terms(block: pa.Table) -> pa.Table:
        terms = _count_batch_terms(extractor, block)["term"]
        return pa.table(
            {"term": terms, "block": pa.repeat(block["block"][0], len(terms))}
        )

    return blocks.groupBy("block").applyInArrow(
        get_distinct_terms, "term long, block int"
    )


def _sum_term_metrics(
    blocks: DataFrame,
    n_blocks: int,
    extractor: TermExtractor,
    term_values: DataFrame,
    **metrics: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Apply each metric to the ``value`` of every term and sum the results per document."""

    def aggregate_block(block: pa.Table, lookup: pa.Table) -> pa.Table:
        index = pd.Index(lookup["term"].to_numpy())
        values = lookup["value"].to_numpy().astype(float)
        tables = {name: metric(values) for name, metric in metrics.items()}
        parts = []
        for keys, offsets in map(extractor, arrays.slices(block["text"])):
            idx = index.get_indexer(keys)
            sums = {
                name: arrays.segment_sums(table[idx], offsets)
                for name, table in tables.items()
            }
            parts.append(pa.table({"n_terms": np.diff(offsets), **sums}))
        result = pa.concat_tables(parts).append_column("doc_id", block["doc_id"])
        return result.append_column("learned", block["learned"])

    columns = ["n_terms long", *(f"{name} double" for name in metrics)]
    term_values = corpus.repartition_by_block(
        term_values.select("block", "term", "value"), n_blocks
    )
    return (
        blocks.groupBy("block")
        .cogroup(term_values.groupBy("block"))
        .applyInArrow(
            aggregate_block, ", ".join([*columns, "doc_id long", "learned boolean"])
        )
    )


def _count_batch_terms(
    extractor: TermExtractor, docs: pa.Table | pa.RecordBatch
) -> pa.Table:
    def sum_by_key(
        keys: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        codes, unique_keys = pd.factorize(keys, size_hint=2**17)
        return unique_keys, np.bincount(codes, weights).astype(np.int64)

    train_mask = docs["learned"].to_numpy(zero_copy_only=False)
    parts = [(np.zeros(0, np.int64),) * 2]
    for keys, offsets in map(extractor, arrays.slices(docs["text"])):
        slice_mask, train_mask = np.split(train_mask, [len(offsets) - 1])
        parts.append(sum_by_key(keys, np.repeat(slice_mask, np.diff(offsets))))
    return pa.table(sum_by_key(*map(np.concatenate, zip(*parts))), ["term", "count"])


def _byte_ngram_extractor(order: int) -> TermExtractor:
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 0 to {MAX_ORDER}")
    return partial(_extract_byte_ngrams, order=order)


def _extract_byte_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    parts = BEFORE_TEXT * order, texts.cast(pa.binary()), END_OF_TEXT
    data, offsets = arrays.byte_view(pc.binary_join_element_wise(*parts, b""))
    keys = arrays.sliding_8byte_windows(data, ">u8")[: len(data) - order] >> 8 * (
        7 - order
    )
    keys = keys[data[order:] != BEFORE_TEXT[0]]
    return keys.view(np.int64), offsets - order * np.arange(len(offsets))


def _extract_word_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes, offsets = arrays.word_hashes(texts)
    return np.insert(hashes, offsets[1:], 0).view(np.int64), offsets + np.arange(
        len(offsets)
    )


def _term_suffix(n_bytes: int) -> Column:
    return F.col("term").bitwiseAND(256**n_bytes - 1)


def _null_to_false(condition: Column | bool) -> Column:
    return F.coalesce(F.lit(condition), F.lit(False))
