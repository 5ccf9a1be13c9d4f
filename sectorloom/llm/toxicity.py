"""Toxicity scoring with weak supervision.

1. Lexicons and regex patterns act as labelling functions (voters) on every document. In addition
   to the hand-written ones, a word lexicon and one lexicon per stem length are induced from any
   available labels.
2. A label model estimates voter accuracies and correlations from the votes on all documents.
   Votes on labelled documents are out-of-fold: they use lexicons induced from the other half.
3. A logistic regression on words and stems is trained on the label model's posteriors, or on the
   true label where one is known. It also learns terms that no voter covers. Scoring uses only this
   classifier and needs only the text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorloom.llm import arrays, corpus, terms
from sectorloom.llm.label_model import LabelModel
from sectorloom.llm.logistic import fit_logistic, sigmoid
from sectorloom.llm.voters import LEXICONS, PATTERNS, Lexicon, Pattern
from sectorloom.session import run_concurrently
from sectorloom.sources.store import TableStore

# Vote pattern counts are collected to the driver, so the number of patterns must be bounded.
MAX_VOTERS = 20

# An induced lexicon fires on two hits in up to 575 words, or on four in 2,450.
INDUCED_MIN_HITS = 2
INDUCED_MIN_STRENGTH = 0.08

# Scales a term's strength to be comparable to its log count.
STRENGTH_SCALE = 10.0


@dataclass(frozen=True)
class ToxicitySettings:
    """Configuration for the voters, training sample size and classifier L2 penalty.

    The classifier and induced lexicons are trained on at most ``max_labelled`` labelled documents
    and about ``max_unlabelled`` unlabelled ones. Every term in that sample is a candidate feature.
    Vote counting and scoring cover all documents.
    """

    lexicons: Sequence[Lexicon] = LEXICONS
    patterns: Sequence[Pattern] = PATTERNS
    max_labelled: int = 12_000
    max_unlabelled: int = 12_000
    penalty: float = 0.1


@dataclass(frozen=True)
class VoterEnsemble:
    """An ordered collection of voters: lexicons first, then patterns."""

    lexicons: Sequence[Lexicon]
    patterns: Sequence[Pattern]

    def __post_init__(self):
        if len(self.names) > MAX_VOTERS:
            raise ValueError(
                f"at most {MAX_VOTERS} voters, the induced lexicons included"
            )

    @property
    def names(self) -> list[str]:
        """The voter names, in order."""
        return [voter.name for voter in (*self.lexicons, *self.patterns)]

    def votes(self, texts: pa.Array) -> np.ndarray:
        """Return a boolean vote matrix with one row per text and one column per voter."""
        vocabulary = sorted(
            {term for lexicon in self.lexicons for term in lexicon.terms}
        )
        term_counts = terms.count_terms(texts, vocabulary)
        votes = np.zeros((len(texts), len(self.names)), bool)
        for i, lexicon in enumerate(self.lexicons):
            mask = np.isin(vocabulary, lexicon.terms)[term_counts.term]
            hits = np.bincount(
                term_counts.row[mask], term_counts.count[mask], len(texts)
            )
            strength = np.bincount(
                term_counts.row[mask], term_counts.strength[mask], len(texts)
            )
            votes[:, i] = (hits >= lexicon.min_hits) & (
                strength >= lexicon.min_strength
            )
        for i, voter in enumerate(self.patterns, len(self.lexicons)):
            votes[:, i] = pc.match_substring_regex(
                texts, voter.pattern, ignore_case=True
            )
        return votes


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier, with the voters and label model used to train it.

    ``weights`` has one row for term log counts and one for term strengths.
    """

    vocabulary: Sequence[str]
    weights: np.ndarray
    bias: float
    panel: VoterEnsemble
    label_model: LabelModel

    def score(self, text: Column) -> Column:
        """Return the probability that the text is toxic."""
        vocabulary = self.vocabulary
        weights = self.weights
        bias = self.bias

        def score_slice(texts: pa.Array) -> pa.Array:
            term_counts = terms.count_terms(texts, vocabulary)
            term_scores = (
                weights[:, term_counts.term] * _feature_values(term_counts)
            ).sum(axis=0)
            return pa.array(
                sigmoid(bias + np.bincount(term_counts.row, term_scores, len(texts)))
            )

        return arrays.map_slices(score_slice, text, "double", terms.SLICE_BYTES)

    def voter_report(self, spark: SparkSession) -> DataFrame:
        """Return each voter's estimated accuracy and recall, and the parent voter it depends on."""
        names, model = self.panel.names, self.label_model
        rows = [
            (name, float(model.accuracy[i]), float(model.firing[1, i]))
            + (
                (names[parent], float(model.correlation[i, parent]))
                if parent != i
                else (None,) * 2
            )
            for i, (name, parent) in enumerate(zip(names, model.parent))
        ]
        return spark.createDataFrame(
            rows,
            "voter string, accuracy double, recall double, follows string, correlation double",
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Fit a toxicity model to ``docs`` and optional ``labels`` with ``doc_id, toxic`` (0 or 1).

    Null labels and labels for unknown documents are ignored, and conflicting labels resolve to
    toxic. Null text is treated as empty, and long text is not truncated. Duplicate texts are
    deduplicated in the training sample but not in the vote counts. Empty input produces a model
    that classifies everything as non-toxic.
    """
    spark = docs.sparkSession
    corpus.limit_arrow_batch_size(spark)
    sample_fraction = settings.max_unlabelled / max(docs.count(), 1)
    is_sampled = (
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(2**40)) < sample_fraction * 2**40
    )
    is_labelled = F.col("label").isNotNull()
    parallelism = spark.sparkContext.defaultParallelism

    with corpus.scratch(spark) as store:
        texts = docs.select("doc_id", corpus.sanitize_text().alias("text"))
        texts = _with_known_labels(texts, labels, settings.max_labelled, store)
        grouped = texts.where(is_labelled | is_sampled).groupBy("text")
        deduped = grouped.agg(
            F.max("label").alias("label"), F.count("label").alias("n")
        )
        sample = store.save(
            "sample", deduped.repartition(parallelism).sortWithinPartitions("text")
        )

        def build_ensemble(name: str, examples: DataFrame) -> VoterEnsemble:
            induced = _induce_lexicons(terms.select_marker_terms(examples, store, name))
            return VoterEnsemble([*settings.lexicons, *induced], settings.patterns)

        labelled = sample.where(is_labelled)
        is_even = F.xxhash64("text") % 2 == 0
        splits = {
            "all": labelled,
            "even": labelled.where(is_even),
            "odd": labelled.where(~is_even),
        }
        ensemble, even_voters, odd_voters = run_concurrently(
            spark, *(partial(build_ensemble, *split) for split in splits.items())
        )
        unlabelled = texts.where(~is_labelled).withColumn("n", F.lit(1))
        label_model = _fit_label_model(
            (unlabelled, ensemble),
            (splits["even"], odd_voters),
            (splits["odd"], even_voters),
        )

        def predict_posterior(text_slice: pa.Array) -> pa.Array:
            return pa.array(label_model.posterior(ensemble.votes(text_slice)))

        soft_label = arrays.map_slices(
            predict_posterior, F.col("text"), "double", terms.SLICE_BYTES
        )
        train_df = store.save(
            "taught", sample.withColumn("label", F.coalesce("label", soft_label))
        )
        lexicon_terms = (
            term for lexicon in ensemble.lexicons for term in lexicon.terms
        )
        vocabulary = sorted(
            {*lexicon_terms, *terms.select_marker_terms(train_df, store, "terms")}
        )
        weights, bias = _fit_classifier(train_df, vocabulary, settings.penalty)
    return ToxicityModel(vocabulary, weights, bias, ensemble, label_model)


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5, else 0).

    Rows are scored independently, without truncation. Null or empty text gets the lowest possible
    score. Existing columns with these names are overwritten, and empty input gives empty output.
    """
    scored = docs.withColumn("score", model.score(corpus.sanitize_text()))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _with_known_labels(
    texts: DataFrame, labels: DataFrame | None, limit: int, store: TableStore
) -> DataFrame:
    if labels is None:
        return texts.withColumn("label", F.lit(None).cast("double"))
    toxic = F.col("toxic").cast("double")
    doc_labels = (
        labels.where(toxic.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(toxic).alias("label"))
    )
    doc_labels = store.save(
        "labels", doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    )
    return texts.join(F.broadcast(doc_labels), "doc_id", "left")


def _induce_lexicons(marker_terms: Sequence[str]) -> list[Lexicon]:
    return [
        Lexicon(
            f"induced_stems_{length}" if length else "induced_words",
            [term for term in marker_terms if terms.stem_length(term) == length],
            INDUCED_MIN_HITS,
            INDUCED_MIN_STRENGTH,
        )
        for length in (0, *terms.STEM_LENGTHS)
    ]


def _fit_label_model(*splits: tuple[DataFrame, VoterEnsemble]) -> LabelModel:
    """Fit the label model to each ensemble's votes on its paired DataFrame.

    Each DataFrame has ``text``, ``label`` and a document count ``n``.
    """
    bit_masks = 1 << np.arange(len(splits[0][1].names))

    def apply_voters(texts: DataFrame, ensemble: VoterEnsemble) -> DataFrame:
        def encode_votes(text_slice: pa.Array) -> pa.Array:
            return pa.array(ensemble.votes(text_slice) @ bit_masks)

        pattern = arrays.map_slices(
            encode_votes, F.col("text"), "long", terms.SLICE_BYTES
        )
        return texts.select(pattern.alias("pattern"), "label", "n")

    votes = reduce(DataFrame.union, starmap(apply_voters, splits))
    table = votes.groupBy("pattern", "label").sum("n").toArrow()
    table = table.sort_by([("pattern", "ascending"), ("label", "ascending")])
    patterns, labels, counts = (column.to_numpy() for column in table.columns)
    return LabelModel.fit(patterns[:, None] & bit_masks > 0, counts, labels)


def _feature_values(term_counts: terms.TermCounts) -> np.ndarray:
    return np.stack(
        [np.log1p(term_counts.count), STRENGTH_SCALE * term_counts.strength]
    )


def _fit_classifier(
    examples: DataFrame, vocabulary: Sequence[str], penalty: float
) -> tuple[np.ndarray, float]:
    """Extract the bounded sample's sparse features on the executors, then fit on the driver."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts, labels in terms.iter_labelled_slices(batch):
                term_counts = terms.count_terms(texts, vocabulary)
                offsets = 2 * np.searchsorted(
                    term_counts.row, np.arange(len(texts) + 1)
                )
                sparse_parts = (
                    term_counts.term[:, None] + [0, len(vocabulary)],
                    _feature_values(term_counts).T,
                )
                list_arrays = (
                    pa.ListArray.from_arrays(offsets, part.ravel())
                    for part in sparse_parts
                )
                yield pa.record_batch(
                    [labels, *list_arrays], ["label", "features", "values"]
                )

    features_df = examples.mapInArrow(
        extract_features, "label double, features array<long>, values array<double>"
    )
    table = (
        features_df.groupBy(*features_df.columns)
        .count()
        .orderBy(*features_df.columns)
        .toArrow()
    )
    weights, bias = fit_logistic(
        pc.list_parent_indices(table["features"].combine_chunks()).to_numpy(),
        *(pc.list_flatten(table[name]).to_numpy() for name in ("features", "values")),
        targets=table["label"].to_numpy(),
        counts=table["count"].to_numpy(),
        n_features=2 * len(vocabulary),
        penalty=penalty,
    )
    return weights.reshape(2, len(vocabulary)), bias
