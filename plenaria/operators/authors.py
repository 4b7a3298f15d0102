"""Activity and approval metrics per author. Names are matched exactly, and counts are of events.

Passing ``author`` restricts the result to that author.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, count_if, desc

from plenaria.columns import AUTHOR_KEY, COUNCIL_KEY
from plenaria.functions.outcomes import is_approved, percentage
from plenaria.operators.filters import filter_by_value
from plenaria.operators.overview import (
    detail_sort_order,
    monthly_counts,
    status_distribution,
)
from plenaria.scale.groups import with_row_number, top_k_per_group


def aggregate_activity_metrics(
    events: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return the event count, approval rate and first and last session dates per group."""
    totals = events.groupBy(*group_cols).agg(
        count("*").alias("n_events"),
        count_if(is_approved()).alias("n_approved"),
        F.min("session_date").alias("first_date"),
        F.max("session_date").alias("last_date"),
    )
    approval_pct = percentage("n_approved", "n_events").alias("approval_pct")
    return totals.select(
        *group_cols, "n_events", "n_approved", approval_pct, "first_date", "last_date"
    )


def author_profile(events: DataFrame, author: str | None = None) -> DataFrame:
    """Return the metrics from ``aggregate_activity_metrics`` for each author."""
    return aggregate_activity_metrics(
        filter_by_value(events, "author", author), AUTHOR_KEY
    )


def author_status_distribution(
    events: DataFrame, author: str | None = None
) -> DataFrame:
    """Return the distribution of event statuses for each author."""
    return status_distribution(filter_by_value(events, "author", author), AUTHOR_KEY)


def author_monthly_counts(events: DataFrame, author: str | None = None) -> DataFrame:
    """Count events per author and month."""
    return monthly_counts(filter_by_value(events, "author", author), AUTHOR_KEY)


def author_bills(events: DataFrame, author: str | None = None) -> DataFrame:
    """Return each author's events, numbered by ``position`` from newest to oldest."""
    details = events.select(
        "row_id", "council_id", "session_date", "bill_id", "author", "status"
    )
    return with_row_number(
        filter_by_value(details, "author", author),
        AUTHOR_KEY,
        detail_sort_order(),
        "position",
    )


def top_authors(events: DataFrame, k: int = 10) -> DataFrame:
    """Return each council's top ``k`` authors by event count."""
    order = [desc("n_events"), asc_nulls_last("author")]
    ranked = top_k_per_group(author_profile(events), COUNCIL_KEY, order, k)
    return ranked.select(*COUNCIL_KEY, "position", "author", "n_events")


def author_approval_rates(events: DataFrame, min_events: int = 3) -> DataFrame:
    """Return approval rates, excluding authors with too few events for a meaningful rate."""
    active_authors = author_profile(events).filter(col("n_events") >= min_events)
    return active_authors.drop("first_date", "last_date")


def top_approval_rates(
    events: DataFrame, k: int = 10, min_events: int = 3
) -> DataFrame:
    """Return each council's top ``k`` authors from ``author_approval_rates``."""
    order = [desc("approval_pct"), asc_nulls_last("author")]
    ranked = top_k_per_group(
        author_approval_rates(events, min_events), COUNCIL_KEY, order, k
    )
    return ranked.select(
        *COUNCIL_KEY, "position", "author", "n_events", "n_approved", "approval_pct"
    )
