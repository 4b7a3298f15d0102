"""Classify bill outcomes with a model trained on human-reviewed labels.

The fixed rules miss phrases such as "matéria aprovada" and misclassify "não foi aprovado" as an
approval. The model uses unigrams and bigrams from all the speech about the bill.
"""

import datetime as dt
import logging
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, NGram
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    concat,
    count,
    count_if,
    lit,
    max_by,
)

from plenaria.functions.outcomes import percentage
from plenaria.functions.text import extract_words
from plenaria.labels import STATUSES, UNIDENTIFIED
from plenaria.operators.mentions import extract_bill_speech, classify_status
from plenaria.rules import DEFAULT_RULES, Rules
from plenaria.scale.scratch import materialize
from plenaria.sources.store import write_snapshot

logger = logging.getLogger(__name__)

MODEL = "model"

_MENTION_KEY = ["transcript_id", "bill_id"]
_N_FEATURES = 2**16


class Accuracy(NamedTuple):
    """Accuracy of the model and the fixed rules on the labelled holdout mentions."""

    n_labelled: int
    model: float | None
    rules: float | None


class LearnedOutcomes(NamedTuple):
    """Predictions for every first mention, and their holdout accuracy."""

    predictions: DataFrame
    accuracy: Accuracy


def learn_outcomes(
    transcripts: DataFrame,
    reviews: DataFrame,
    output_dir: str,
    held_out_from: dt.datetime,
    rules: Rules = DEFAULT_RULES,
) -> LearnedOutcomes:
    """Train on transcripts received before ``held_out_from``, save the model, and score them all.

    If the training set is empty, no model is saved and every outcome is unidentified.
    """
    examples = materialize(
        extract_bill_speech(transcripts, rules)
        .withColumn("held_out", col("received_at") >= held_out_from)
        .join(get_latest_labels(reviews), _MENTION_KEY, "left")
    )
    training = examples.filter("NOT held_out AND reviewed_status IS NOT NULL")
    with write_snapshot(transcripts.sparkSession, output_dir) as snapshot_dir:
        if training.isEmpty():
            predicted = examples.withColumn("predicted_status", lit(UNIDENTIFIED))
        else:
            train(training).save(f"{snapshot_dir}/{MODEL}")
            predicted = predict(PipelineModel.load(f"{snapshot_dir}/{MODEL}"), examples)
        output_columns = (
            *_MENTION_KEY,
            "held_out",
            "reviewed_status",
            "predicted_status",
            "rule_status",
        )
        predicted.select(*output_columns).write.parquet(f"{snapshot_dir}/predictions")
    predictions = transcripts.sparkSession.read.parquet(f"{snapshot_dir}/predictions")
    accuracy = evaluate_holdout(predictions)
    logger.info("%s: %s", snapshot_dir, accuracy)
    return LearnedOutcomes(predictions, accuracy)


def get_latest_labels(reviews: DataFrame) -> DataFrame:
    """Return the latest valid ``reviewed_status`` for each bill in each transcript."""
    return (
        reviews.filter(col("reviewed_status").isin(*STATUSES))
        .groupBy(*_MENTION_KEY)
        .agg(max_by("reviewed_status", "review_id").alias("reviewed_status"))
    )


def rule_accuracy(
    transcripts: DataFrame, reviews: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each fixed outcome rule's match count and accuracy against the reviewed labels."""
    classified = classify_status(transcripts, rules).join(
        get_latest_labels(reviews), _MENTION_KEY, "left"
    )
    counts = classified.groupBy("rule_no", "status").agg(
        count("*").alias("n_mentions"),
        count("reviewed_status").alias("n_labelled"),
        count_if(col("status") == col("reviewed_status")).alias("n_right"),
    )
    return counts.withColumn("accuracy_pct", percentage("n_right", "n_labelled"))


def train(labelled: DataFrame) -> PipelineModel:
    """Fit a classifier to rows with ``speech`` and a ``reviewed_status``.

    Complement naive Bayes trains in one pass and only sums counts, so the model does not depend on
    partitioning. It also handles class imbalance, which matters because rejections are rare.
    """
    status_rows = labelled.select("reviewed_status").distinct().collect()
    statuses = sorted(row.reviewed_status for row in status_rows)
    label = array_position(lit(statuses), col("reviewed_status")) - 1
    examples = _with_features(labelled).withColumn("label", label)
    classifier = NaiveBayes(modelType="complement").fit(examples)
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_status", labels=statuses
    )
    return PipelineModel([classifier, label_decoder])


def predict(model: PipelineModel, speech: DataFrame) -> DataFrame:
    """Add a ``predicted_status`` column to the output of ``extract_bill_speech``."""
    return model.transform(_with_features(speech)).select(
        *speech.columns, "predicted_status"
    )


def evaluate_holdout(predictions: DataFrame) -> Accuracy:
    """Compute the accuracy of the model and the fixed rules on the labelled holdout set."""
    labelled = predictions.filter("held_out AND reviewed_status IS NOT NULL")
    accuracies = (
        avg((col(prediction_col) == col("reviewed_status")).cast("double"))
        for prediction_col in ("predicted_status", "rule_status")
    )
    return Accuracy(*labelled.agg(count("*"), *accuracies).first())


def _with_features(speech: DataFrame) -> DataFrame:
    with_bigrams = NGram(inputCol="words", outputCol="pairs", n=2).transform(
        speech.withColumn("words", extract_words("speech"))
    )
    hasher = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_N_FEATURES, binary=True
    )
    return hasher.transform(with_bigrams.withColumn("terms", concat("words", "pairs")))
