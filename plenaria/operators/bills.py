"""Bill lifecycles, timelines and status transitions, derived from events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    isnotnull,
    lit,
    map_from_arrays,
    max_by,
    median,
    min_by,
    struct,
    try_element_at,
    when,
    year,
)

from plenaria import labels
from plenaria.columns import BILL_KEY, CHRONOLOGICAL_ORDER, COUNCIL_KEY
from plenaria.functions.outcomes import is_approved, percentage
from plenaria.operators.filters import get_latest_dates, filter_by_value, search_events
from plenaria.scale.groups import with_row_number, with_previous_row
from plenaria.scale.joins import lookup


def has_bill() -> Column:
    """Return whether an event has a non-empty ``bill_id``."""
    return col("bill_id") != ""


def first_approval_date() -> Column:
    """Return an aggregate expression for a bill's first approval date, null if never approved."""
    return F.min(when(is_approved(), col("session_date")))


def bill_lifecycle(events: DataFrame, bill_id: str | None = None) -> DataFrame:
    """Return first author, last status and days in process of one or all bills. Accepts streams."""
    days_in_process = datediff("last_date", "first_date").alias("days_in_process")
    return _aggregate_first_and_last(
        filter_by_value(events, "bill_id", bill_id), CHRONOLOGICAL_ORDER
    ).select(
        *BILL_KEY,
        "author",
        "current_status",
        "first_date",
        "last_date",
        days_in_process,
        "n_events"
    )


def bill_timeline(events: DataFrame, bill_id: str | None = None) -> DataFrame:
    """Return the events of one or all bills, numbered by date, each with a status marker."""
    markers = map_from_arrays(
        lit(list(labels.STATUS_MARKERS)), lit(list(labels.STATUS_MARKERS.values()))
    )
    marker = coalesce(
        try_element_at(markers, "status"), lit(labels.DEFAULT_STATUS_MARKER)
    )
    return with_row_number(
        filter_by_value(events, "bill_id", bill_id),
        BILL_KEY,
        CHRONOLOGICAL_ORDER,
        "step",
    ).select(
        "row_id",
        *BILL_KEY,
        "step",
        "session_date",
        "status",
        marker.alias("marker"),
        "source_file"
    )


def search_history(events: DataFrame, term: str) -> DataFrame:
    """Return the events matching ``term``, numbered by date within each bill."""
    hits = search_events(events, term).select(
        "row_id",
        "council_id",
        "session_date",
        "bill_id",
        "author",
        "status",
        "source_file",
    )
    return with_row_number(hits, BILL_KEY, CHRONOLOGICAL_ORDER, "step")


def summarize_bill_search(events: DataFrame, term: str) -> DataFrame:
    """Return one summary row per bill with events matching ``term``."""
    return summarize_hits(search_events(events, term))


def summarize_hits(hits: DataFrame, group_cols: Sequence[str] = BILL_KEY) -> DataFrame:
    """Summarize search hits per group, taking the first author and last status by ``row_id``."""
    return _aggregate_first_and_last(hits, ["row_id"], group_cols).withColumnRenamed(
        "n_events", "n_hits"
    )


def status_transitions(events: DataFrame) -> DataFrame:
    """Return the count and mean duration in days of each status transition, across all councils."""
    status_events = events.filter(has_bill() & (col("status") != "")).select(
        *BILL_KEY, *CHRONOLOGICAL_ORDER, "status"
    )
    transitions = with_previous_row(
        status_events, BILL_KEY, CHRONOLOGICAL_ORDER, ["status", "session_date"]
    )
    return (
        transitions.filter(isnotnull("previous"))
        .groupBy(
            col("previous.status").alias("from_status"),
            col("status").alias("to_status"),
        )
        .agg(
            count("*").alias("n_moves"),
            count_distinct(*BILL_KEY).alias("n_bills"),
            avg(datediff("session_date", "previous.session_date")).alias("mean_days"),
        )
    )


def stalled_bills(events: DataFrame, max_idle_days: int = 90) -> DataFrame:
    """Return bills last known to be in committee or discussion and idle over ``max_idle_days``."""
    has_known_status = ~col("status").isin("", labels.UNIDENTIFIED)
    bills = (
        events.filter(has_bill())
        .groupBy(*BILL_KEY)
        .agg(
            max_by(
                "status", when(has_known_status, struct(*CHRONOLOGICAL_ORDER))
            ).alias("known_status"),
            F.max("session_date").alias("last_date"),
        )
        .filter(col("known_status").isin(labels.REFERRED, labels.DISCUSSING))
    )
    return (
        lookup(bills, get_latest_dates(events), COUNCIL_KEY, "inner")
        .select(*bills.columns, datediff("latest_date", "last_date").alias("days_idle"))
        .filter(col("days_idle") > max_idle_days)
    )


def time_to_approval(events: DataFrame) -> DataFrame:
    """Return approval rate and days to approval per council and year of a bill's first event."""
    first_date = F.min("session_date")
    bills = (
        events.filter(has_bill())
        .groupBy(*BILL_KEY)
        .agg(
            year(first_date).alias("first_year"),
            datediff(first_approval_date(), first_date).alias("wait"),
        )
    )
    # The exact median keeps one counter per distinct number of days, not one entry per bill.
    yearly_stats = bills.groupBy(*COUNCIL_KEY, "first_year").agg(
        count("*").alias("n_bills"),
        count("wait").alias("n_approved"),
        median("wait").alias("median_days"),
        F.max("wait").alias("max_days"),
    )
    approval_pct = percentage("n_approved", "n_bills").alias("approval_pct")
    return yearly_stats.select(
        *COUNCIL_KEY,
        "first_year",
        "n_bills",
        "n_approved",
        approval_pct,
        "median_days",
        "max_days"
    )


def _aggregate_first_and_last(
    events: DataFrame, order: Sequence[str], group_cols: Sequence[str] = BILL_KEY
) -> DataFrame:
    sort_key = struct(*order)
    return events.groupBy(*group_cols).agg(
        min_by("author", sort_key).alias("author"),
        max_by("status", sort_key).alias("current_status"),
        F.min("session_date").alias("first_date"),
        F.max("session_date").alias("last_date"),
        count("*").alias("n_events"),
    )
