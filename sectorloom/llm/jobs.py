"""Jobs that run each corpus operator on a full table, given a SparkSession and a data directory."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorloom.llm import (
    corpus,
    credentials,
    language_model,
    near_duplicates,
    packing,
    passages,
    periodic_runs,
    quality,
    sentence_pieces,
    tokens,
    toxicity,
    urls,
    vector_search,
    whitening,
)

__all__ = [
    "nearest_embeddings",
    "deduplicated_passages",
    "token_round_trip",
    "language_model_scores",
    "quality_verdicts",
    "url_verdicts",
    "near_duplicate_classes",
    "toxicity_scores",
    "packed_pieces",
    "secret_findings",
    "repetition_report",
    "whitened_embeddings",
    "piece_round_trip",
]

MULTILINGUAL_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
PACKING_VOCABULARY = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"

LANGUAGE_MODEL_FOLDS = 10
TOXICITY_FOLDS = 5

QUALITY_MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

URL_RULES = (
    urls.UrlRule("block", "net", "/"),
    urls.UrlRule("allow", "example.net", "/en/"),
    urls.UrlRule("block", "example.com", "/de/"),
    urls.UrlRule("allow", "org", "/fr/"),
)


def nearest_embeddings(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 20,
    query_every: int = 20,
    scale: int = 64,
) -> DataFrame:
    """Find the exact top-k neighbors by inner product for every ``query_every``-th embedding.

    Components are quantized to ``floor(scale * x)`` so that scores are integers and ties are exact.
    """

    def quantize(component: Column) -> Column:
        value = component.cast("double")
        return F.when(F.abs(value) < float("inf"), F.floor(scale * value))

    vectors = read(spark, data_dir, "embeddings")
    vectors = vectors.select(
        "vec_id", F.transform("embedding", quantize).alias("embedding")
    )
    return vector_search.top_k(
        vectors.where(F.col("vec_id") % query_every == 0), vectors, k
    )


def deduplicated_passages(
    spark: SparkSession, data_dir: str, *, min_words: int = passages.MIN_WORDS
) -> DataFrame:
    """Remove long passages from each document if they appeared earlier in the corpus."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return passages.remove_repeated_passages(docs, min_words).select(
        "doc_id",
        "text",
        F.col("removed.n_words").alias("removed_words"),
        F.col("removed.spans").alias("removed_spans"),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, *, vocabulary: str = MULTILINGUAL_VOCABULARY
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of both outputs."""
    round_trip = load_tokenizer(spark, vocabulary).round_trip(corpus.sanitize_text())
    tokenized = read(spark, data_dir, "documents").select(
        "doc_id", round_trip.alias("both")
    )
    return tokenized.select(
        "doc_id",
        tokens.token_count(F.col("both.token_ids")).alias("n_tokens"),
        F.sha2("both.token_ids", 256).alias("ids_sha256"),
        F.sha2("both.decoded", 256).alias("decoded_sha256"),
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, *, order: int = language_model.ORDER
) -> DataFrame:
    """Score each document with a PPM model and a unigram baseline, both trained on a 90% split."""
    docs = read(spark, data_dir, "documents")
    held_out = corpus.is_held_out(LANGUAGE_MODEL_FOLDS)
    return language_model.score_documents(docs, ~held_out, order=order).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "n_bytes",
        "bits_per_byte",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and whether it passes the quality rule cascade."""
    evaluated = quality.evaluate_quality(
        read(spark, data_dir, "documents"), report=QUALITY_MEASURES
    )
    base_failed = F.greatest(*(rule.rejects(F.col) for rule in quality.BASE_RULES))
    return evaluated.select(
        "doc_id", *QUALITY_MEASURES, base_failed.alias("base_failed"), "kept"
    )


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    *,
    blocklist: DataFrame | str | None = None,
    rules: Sequence[urls.UrlRule] = URL_RULES,
) -> DataFrame:
    """Classify each page as allowed or blocked using host and path rules and a URL blocklist.

    ``blocklist`` is a DataFrame with a ``url`` column, or a path to files with one URL per line.
    """
    pages = read(spark, data_dir, "pages").select("page_id", "url")
    if not isinstance(blocklist, DataFrame):
        blocklist = (
            spark.read.text(blocklist).toDF("url") if blocklist else pages.limit(0)
        )
    classified = urls.classify_urls(
        pages, blocklist, [urls.UrlRule(*rule) for rule in rules]
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "canonical_url", "listed"
    )


def near_duplicate_classes(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: near_duplicates.NearDuplicateSettings = near_duplicates.NearDuplicateSettings(),
) -> DataFrame:
    """Cluster exact and near-duplicate documents, and flag the one to keep in each cluster."""
    return near_duplicates.find_duplicate_clusters(
        read(spark, data_dir, "documents"), settings
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out 20% of the labels for evaluation."""
    docs = read(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(docs, load_training_labels(spark, data_dir))
    held_out = corpus.is_held_out(TOXICITY_FOLDS).alias("held_out")
    return toxicity.with_toxicity(docs, model).select(
        "doc_id", held_out, "score", "predicted"
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    *,
    vocabulary: str = PACKING_VOCABULARY,
    settings: packing.PackingSettings = packing.PackingSettings(),
) -> DataFrame:
    """Pack all documents into training sequences, and list every piece with its checksum."""
    docs = read(spark, data_dir, "documents")
    tokenizer = load_tokenizer(spark, vocabulary, bulk=True)
    return build_piece_manifest(packing.pack_documents(docs, tokenizer, settings))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets as ``kind:start:end`` spans, without exposing their values."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return F.array_join(spans, ",")

    base_kinds = [detector.kind for detector in credentials.BASE_DETECTORS]
    return credentials.find_secrets(read(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
        F.size(F.filter("findings", lambda f: f["linked"]))
        .cast("long")
        .alias("n_linked"),
    )


def repetition_report(
    spark: SparkSession,
    data_dir: str,
    *,
    min_words: int = periodic_runs.MIN_WORDS,
    min_repeats: int = periodic_runs.MIN_REPEATS,
) -> DataFrame:
    """Find runs of consecutively repeated text and report the longest in each document."""
    docs = read(spark, data_dir, "documents")
    return summarize_runs(periodic_runs.find_runs(docs, min_words, min_repeats))


def whitened_embeddings(
    spark: SparkSession,
    data_dir: str,
    *,
    scale: int = 1024,
    zero_point: int = 100_000,
    settings: whitening.WhiteningSettings = whitening.WhiteningSettings(),
) -> DataFrame:
    """Return each finite embedding's whitened coordinates on the leading principal components.

    Values are quantized to fixed point as ``floor(scale * x) + zero_point``. This makes
    ``deviation`` exact: it is the squared distance from the mean times n squared, or null if that
    overflows a long.
    """
    quantized = F.transform(
        "embedding", lambda x: F.floor(scale * x.cast("double")) + zero_point
    )
    vectors = read(spark, data_dir, "embeddings").where(
        whitening.is_valid_vector(F.col("embedding"))
    )
    vectors = vectors.select("vec_id", quantized.alias("embedding"))
    model = whitening.fit_whitening(vectors, settings=settings)

    n = F.lit(model.n).cast("long")
    sums = F.lit(model.sums.tolist()).cast("array<long>")
    diffs = F.zip_with("embedding", sums, lambda x, total: n * F.zeroifnull(x) - total)
    zero = F.lit(0).cast("long")
    deviation = F.aggregate(
        diffs, zero, lambda acc, x: F.try_add(acc, F.try_multiply(x, x))
    )
    coordinates = model.whiten(F.col("embedding")).alias("coordinates")
    return (
        vectors.select("vec_id", deviation.alias("deviation"), coordinates)
        .select(
            "vec_id",
            "deviation",
            F.posexplode("coordinates").alias("place", "whitened"),
        )
        .select(
            "vec_id",
            (F.col("place") + 1).alias("component"),
            n.alias("n"),
            "deviation",
            "whitened",
            F.lit(model.explained.tolist())
            .cast("array<double>")[F.col("place")]
            .alias("explained"),
            F.lit(model.identity_error).alias("identity_error"),
        )
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, *, model: str = SENTENCEPIECE_MODEL
) -> DataFrame:
    """Encode and decode each document with SentencePiece, returning digests of both outputs."""
    tokenizer = sentence_pieces.SentencePieceTokenizer(spark, tokenizer_path(model))
    serialized_ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return tokenizer.encode(read(spark, data_dir, "documents")).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(serialized_ids, 256).alias("ids_sha256"),
        F.sha2(tokenizer.decode(F.col("token_ids")), 256).alias("decoded_sha256"),
    )


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the toxicity labels, excluding the held-out split."""
    return read(spark, data_dir, "labels").where(~corpus.is_held_out(TOXICITY_FOLDS))


def tokenizer_path(name: str) -> str:
    """Return a tokenizer's file path, resolving relative paths against ``TOKENIZER_DIR`` if set."""
    return os.path.join(os.environ.get("TOKENIZER_DIR", ""), name)


def load_tokenizer(
    spark: SparkSession, vocabulary: str, *, bulk: bool = False
) -> tokens.Tokenizer:
    """Load a byte-level tokenizer from a vocabulary file."""
    ranks = tokens.read_ranks(tokenizer_path(vocabulary))
    return (tokens.BulkTokenizer if bulk else tokens.Tokenizer)(spark, ranks)


def build_piece_manifest(pieces: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each packed piece's source span, sequence position and token ID checksum."""
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        *extra_cols,
    )


def summarize_runs(docs_with_runs: DataFrame) -> DataFrame:
    """Return each document's run count, longest run, and digests of its runs and collapsed text.

    Ties for the longest run go to the earliest. Whitespace in the collapsed text is normalized to
    single spaces between words before hashing.
    """
    ranked = F.transform("runs", lambda run: F.struct(-run["length"], run.alias("run")))
    longest = F.array_min(ranked)["run"]
    fields = periodic_runs.RUN_FIELDS
    line_format = F.lit("%s,%s,%s\n")
    lines = F.transform(
        "runs", lambda run: F.printf(line_format, *map(run.getField, fields))
    )
    normalized = F.trim(
        F.regexp_replace("collapsed", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return docs_with_runs.withColumns({name: longest[name] for name in fields}).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *fields,
        F.expr("1000 * length div period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2(normalized, 256).alias("collapsed_sha256"),
    )
