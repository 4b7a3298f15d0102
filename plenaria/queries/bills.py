"""Bill queries: history, status transitions and search."""

from pyspark.sql import DataFrame, SparkSession

from plenaria.operators import bills, estimates
from plenaria.queries import examples, inputs


def bill_lifecycle(
    spark: SparkSession, data_dir: str, bill_id: str | None = None
) -> DataFrame:
    """Return each bill's author, current status and days in process."""
    return bills.bill_lifecycle(inputs.events(spark, data_dir), bill_id)


def bill_timeline(
    spark: SparkSession, data_dir: str, bill_id: str | None = None
) -> DataFrame:
    """Return each bill's events in chronological order."""
    return bills.bill_timeline(inputs.events(spark, data_dir), bill_id)


def search_history(
    spark: SparkSession, data_dir: str, term: str = examples.HISTORY_SEARCH_TERM
) -> DataFrame:
    """Return events whose bill, author or status matches ``term``, as a history per bill."""
    return bills.search_history(inputs.events(spark, data_dir), term)


def search_summary(
    spark: SparkSession, data_dir: str, term: str = examples.SUMMARY_SEARCH_TERM
) -> DataFrame:
    """Return one summary row per bill that matches ``term``."""
    return bills.summarize_bill_search(inputs.events(spark, data_dir), term)


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize transitions between consecutive bill statuses."""
    return bills.status_transitions(inputs.events(spark, data_dir))


def stalled_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open bills with no activity for more than 90 days."""
    return bills.stalled_bills(inputs.events(spark, data_dir))


def time_to_approval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approved bill counts and time to approval per council and year."""
    return bills.time_to_approval(inputs.events(spark, data_dir))


def approx_days_in_process(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of days in process, grouped by current bill status."""
    return estimates.approx_days_in_process(inputs.events(spark, data_dir))
