"""Machine learning queries: outcome classification, forecasting, NER and topic modeling."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from plenaria.learning import approval, entities, outcomes, topics
from plenaria.queries import inputs
from plenaria.scale.scratch import new_scratch_path
from plenaria.sources.store import read_output
from plenaria.sources.tables import read_table


def learned_status(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    held_out_from: dt.datetime = dt.datetime(2026, 1, 1, tzinfo=dt.UTC),
) -> DataFrame:
    """Predict each bill's outcome per transcript using a model trained on human labels."""
    training_result = outcomes.learn_outcomes(
        inputs.transcripts(spark, data_dir),
        read_table(spark, data_dir, "status_reviews"),
        output_dir or new_scratch_path(spark),
        held_out_from,
    )
    return training_result.predictions.drop("rule_status")


def rule_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the accuracy of each outcome rule against human labels."""
    reviews = read_table(spark, data_dir, "status_reviews")
    return outcomes.rule_accuracy(inputs.transcripts(spark, data_dir), reviews)


def approval_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_before: dt.date = dt.date(2025, 7, 1),
    forecast_from: dt.date = dt.date(2026, 1, 1),
) -> DataFrame:
    """Return each new bill's probability of approval within 180 days and its actual outcome."""
    events = inputs.events(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark)
    return approval.forecast_approvals(
        events, output_dir, train_before, forecast_from
    ).bills


def named_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the people, places and organizations named in each transcript."""
    return entities.named_entities(inputs.transcripts(spark, data_dir))


def entity_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate entity recall and type accuracy against human annotations."""
    reviews = read_table(spark, data_dir, "entity_reviews")
    return entities.evaluate_entities(named_entities(spark, data_dir), reviews)


def bill_topics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a topic model, and return the debate topic of each cited bill."""
    transcripts = inputs.transcripts(spark, data_dir)
    return topics.fit_bill_topics(transcripts, output_dir or new_scratch_path(spark))


def topic_summary(
    spark: SparkSession, data_dir: str, topics_dir: str | None = None
) -> DataFrame:
    """Return the bill count and approval rate per topic, reading ``topics_dir`` if given."""
    return topics.topic_summary(_load_or_compute_topics(spark, data_dir, topics_dir))


def topic_subjects(
    spark: SparkSession, data_dir: str, topics_dir: str | None = None
) -> DataFrame:
    """Map each topic to its best-fitting clerk-assigned subject and count the matching bills."""
    subject_labels = read_table(spark, data_dir, "subject_reviews")
    return topics.map_topics_to_subjects(
        _load_or_compute_topics(spark, data_dir, topics_dir), subject_labels
    )


def _load_or_compute_topics(
    spark: SparkSession, data_dir: str, topics_dir: str | None
) -> DataFrame:
    return (
        read_output(spark, topics_dir) if topics_dir else bill_topics(spark, data_dir)
    )
