"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory.
All stages except the last preserve the input schema and keep ``n_chars`` in sync with the text.
Null and empty texts are never flagged for toxicity or secrets; they count as duplicates, so only
one is kept. From the second stage on, rows with a null id are dropped and ids are deduplicated.
Empty input gives empty output. Every stage processes each text in one task, however long it is.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorloom.llm import (
    corpus,
    credentials,
    jobs,
    near_duplicates,
    packing,
    passages,
    toxicity,
)
from sectorloom.sources.store import TableStore
from sectorloom.sources.tables import get_table_version


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the toxicity model on the documents and their labels, then drop those it flags."""
    model = toxicity.fit_toxicity(docs, jobs.load_training_labels(spark, sf_dir))
    return docs.where(model.score(corpus.sanitize_text()) < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each cluster."""
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of long passages, and drop documents left blank as a result."""
    report_col = corpus.unique_column_name(docs, "removed")
    deduped_df = passages.remove_repeated_passages(docs, report=report_col)
    filtered_df = deduped_df.where(
        (F.col(report_col)["n_words"] == 0) | F.col("text").rlike(r"\S")
    )
    return _update_char_count(filtered_df.drop(report_col))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret and its linked credential parts with a placeholder."""
    return _update_char_count(credentials.redact_secrets(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents, returning one row per piece with its position and token ids."""
    tokenizer = jobs.load_tokenizer(spark, jobs.PACKING_VOCABULARY, bulk=True)
    return jobs.build_piece_manifest(
        packing.pack_documents(docs, tokenizer), "token_ids"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("secret_scan", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, *, output: str | None = None) -> DataFrame:
    """Filter, deduplicate, redact and pack ``documents``, saving each stage under its name.

    A rerun with the same ``output`` resumes from the first incomplete stage, unless any document
    or label file has changed.
    """
    store = TableStore(spark, output)
    version = get_table_version(spark, sf_dir, "documents", "labels")
    docs = jobs.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store.stage(name, partial(stage, spark, docs, sf_dir), version)
    return docs


def _update_char_count(docs: DataFrame) -> DataFrame:
    dtype = dict(docs.dtypes).get("n_chars")
    if dtype not in ("int", "bigint"):
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(dtype))
