"""Toxicity scores from a convolutional text classifier, with a rejection threshold calibrated for each language.

The model is trained on a bounded sample of the labelled documents, using only their text. It then scores every
document in full in one pass, and thresholds are calibrated on the scores of all labelled documents. Because a model
is overconfident on its training data, calibration uses out-of-fold scores for texts in the training sample.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beaconlake.llm import frames, text_cnn
from beaconlake.llm.text_cnn import TextCnn, TrainingConfig
from beaconlake.operators import ranking
from beaconlake.operators.columns import unique_column_name
from beaconlake.operators.joins import Lookup
from beaconlake.sources.scratch import materialize

_DEFAULT_TRAINING_CONFIG = TrainingConfig()
_NEUTRAL_THRESHOLD = 0.5
# Thresholds are multiples of 1 / _THRESHOLD_STEPS. Each 0.1 shift from the neutral threshold is penalized as one error.
_THRESHOLD_STEPS = 100
_THRESHOLD_SHIFT_PENALTY = 10.0
_CALIBRATION_FOLDS = 3


@dataclass(frozen=True)
class Classifier:
    """A trained network and the ``out_of_fold`` scores of its training texts, keyed by text hash."""

    network: TextCnn
    out_of_fold: Mapping[int, float] = field(default_factory=dict)


def fit(
    documents: DataFrame,
    labels: DataFrame,
    *,
    sample_rows: int = 8_000,
    sample_bytes: int = 24 << 20,
    config: TrainingConfig = _DEFAULT_TRAINING_CONFIG,
) -> Classifier:
    """Fit the classifier on documents whose ``toxic`` value in ``labels`` is 0 or 1.

    Training uses a deterministic random sample of at most ``sample_rows`` distinct texts and ``sample_bytes`` of text,
    with each class capped at half. Null labels and ids are ignored, and conflicting labels resolve to 1. If either
    class is missing, every text gets the same score, which is 0 unless all examples are toxic.
    """
    sample = _sample_training_data(
        documents, labels, sample_rows // 2, sample_bytes // 2, config.seed
    )
    hashed_rows = sample.select("text", "toxic", _text_hash()).toLocalIterator()
    examples = sorted(
        (text.decode(errors="replace"), toxic, text_hash)
        for text, toxic, text_hash in hashed_rows
    )

    def train_excluding(holdout: Mapping[int, str]) -> TextCnn:
        train_set = [
            (text, toxic)
            for text, toxic, text_hash in examples
            if text_hash not in holdout
        ]
        return text_cnn.train(
            [text for text, _ in train_set], [toxic for _, toxic in train_set], config
        )

    out_of_fold = {}
    for fold in range(_CALIBRATION_FOLDS):
        if texts := {
            text_hash: text
            for text, _, text_hash in examples
            if text_hash % _CALIBRATION_FOLDS == fold
        }:
            out_of_fold.update(
                zip(
                    texts,
                    train_excluding(texts).scores(list(texts.values())).tolist(),
                    strict=True,
                )
            )
    return Classifier(train_excluding({}), out_of_fold)


def _sample_training_data(
    documents: DataFrame,
    labels: DataFrame,
    rows_per_class: int,
    bytes_per_class: int,
    seed: int,
) -> DataFrame:
    valid_labels = _clean_labels(labels).withColumn(
        "draw", F.xxhash64("doc_id", F.lit(seed))
    )
    clean, toxic = (
        valid_labels.where(F.col("toxic") == label)
        .orderBy("draw")
        .limit(rows_per_class)
        for label in (0, 1)
    )
    texts = documents.select(
        "doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text")
    )
    sample = (
        texts.join(F.broadcast(clean.union(toxic)), "doc_id")
        .select("text", "toxic")
        .distinct()
    )
    running_bytes = F.sum(F.length("text")).over(
        Window.partitionBy("toxic").orderBy(F.xxhash64("text", F.lit(seed)))
    )
    return (
        sample.withColumn("used", running_bytes)
        .where(F.col("used") <= bytes_per_class)
        .drop("used")
    )


def score(model: Classifier, text: Column | str) -> Column:
    """Return the probability that the full text is toxic. Null is scored as an empty string."""

    def kernel(texts: list[bytes]) -> pa.Array:
        return pa.array(
            model.network.scores([raw.decode(errors="replace") for raw in texts])
        )

    return frames.apply_text_kernel(text, lambda: kernel, "double")


def calibrate(
    scores: DataFrame, labels: DataFrame, false_negative_cost: float = 1.0
) -> DataFrame:
    """Return the ``threshold`` per ``lang`` that minimizes errors on the labelled rows of ``scores``.

    Each false negative counts as ``false_negative_cost`` errors. Thresholds are regularized towards 0.5.
    """
    is_toxic = F.col("toxic") == 1
    score_bin = F.floor(F.col("score") * _THRESHOLD_STEPS)
    histogram = (
        scores.select("doc_id", "lang", "score")
        .join(_clean_labels(labels), "doc_id")
        .groupBy("lang", score_bin.alias("step"))
        .agg(F.count_if(is_toxic).alias("toxic"), F.count_if(~is_toxic).alias("clean"))
    )
    candidates = histogram.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.lit(_THRESHOLD_STEPS - 1)))
    )
    errors = F.when(F.col("step") >= F.col("cut"), F.col("clean")).otherwise(
        false_negative_cost * F.col("toxic")
    )
    costs = candidates.groupBy(
        "lang", (F.col("cut") / _THRESHOLD_STEPS).alias("threshold")
    ).agg(F.sum(errors).alias("errors"))
    cost = F.col("errors") + _THRESHOLD_SHIFT_PENALTY * F.abs(
        F.col("threshold") - _NEUTRAL_THRESHOLD
    )
    return ranking.top_n_per_group(
        costs, ["lang"], [cost, F.desc("threshold")], 1, "rank"
    ).select("lang", "threshold")


def classify(
    documents: DataFrame, labels: DataFrame, model: Classifier | None = None
) -> DataFrame:
    """Return each document's ``doc_id``, ``lang``, ``score``, language ``threshold`` and ``rejected`` flag.

    If ``model`` is omitted, one is fitted with the defaults. Null is treated as its own language, and languages without
    labels use a threshold of 0.5. Scores at or above the threshold are rejected. Duplicate rows and rows with null ids
    are preserved. Extra columns are ignored, and empty input produces empty output.
    """
    model = model or fit(documents, labels)
    scores = materialize(_score_documents(documents, model), "toxicity")
    with_thresholds = _with_threshold(
        scores.drop("text_hash"),
        calibrate(_with_out_of_fold_scores(scores, model), labels),
        "threshold",
    )
    return with_thresholds.withColumn("rejected", F.col("score") >= F.col("threshold"))


def drop_toxic(
    documents: DataFrame, labels: DataFrame, model: Classifier | None = None
) -> DataFrame:
    """Filter out the rows that ``classify`` rejects, preserving all columns.

    The first pass calibrates the thresholds, so the second can filter during the scan without shuffling any text. The
    first pass scores only labelled documents if their ids can be broadcast, and all documents otherwise.
    """
    model = model or fit(documents, labels)
    label_lookup = Lookup.of(_clean_labels(labels), "labels")
    labelled = (
        documents.join(F.broadcast(label_lookup.rows), "doc_id", "left_semi")
        if label_lookup.fits
        else documents
    )
    threshold_col = unique_column_name(documents, "_threshold")
    thresholds = calibrate(
        _with_out_of_fold_scores(_score_documents(labelled, model), model),
        label_lookup.rows,
    )
    with_thresholds = _with_threshold(documents, thresholds, threshold_col)
    return with_thresholds.where(score(model, "text") < F.col(threshold_col)).drop(
        threshold_col
    )


def _text_hash() -> Column:
    return F.xxhash64(F.coalesce(F.col("text").cast("binary"), F.lit(b""))).alias(
        "text_hash"
    )


def _score_documents(documents: DataFrame, model: Classifier) -> DataFrame:
    return documents.select(
        "doc_id", "lang", score(model, "text").alias("score"), _text_hash()
    )


def _with_out_of_fold_scores(scores: DataFrame, model: Classifier) -> DataFrame:
    """Substitute out-of-fold scores for training texts. The sample is bounded, so they are safe to broadcast."""
    oof_scores = scores.sparkSession.createDataFrame(
        list(model.out_of_fold.items()), "text_hash long, unseen double"
    )
    return scores.join(F.broadcast(oof_scores), "text_hash", "left").withColumn(
        "score", F.coalesce("unseen", "score")
    )


def _with_threshold(df: DataFrame, thresholds: DataFrame, output_col: str) -> DataFrame:
    """Add the threshold for each row's language as ``output_col``."""
    join_key = unique_column_name(df, "_language")
    # Wrap the language in a struct to make the join null-safe.
    language = F.struct("lang").alias(join_key)
    threshold_lookup = Lookup.of(
        thresholds.select(language, F.col("threshold").alias(output_col)), "thresholds"
    )
    joined = threshold_lookup.attach_to(df.select("*", language), [join_key], "left")
    return joined.withColumn(
        output_col, F.coalesce(output_col, F.lit(_NEUTRAL_THRESHOLD))
    ).drop(join_key)


def _clean_labels(labels: DataFrame) -> DataFrame:
    toxic = F.col("toxic").cast("int")
    valid_labels = labels.where(F.col("doc_id").isNotNull() & toxic.isin(0, 1))
    return valid_labels.groupBy("doc_id").agg(F.max(toxic).alias("toxic"))
