"""Build the dashboard's author and bill detail pages for a batch of requests.

A request is a saved view or one user's filters for a council; ``by`` lists the key columns that
identify a request.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when

from plenaria.columns import BILL_KEY
from plenaria.operators import authors, bills, overview
from plenaria.scale.groups import with_row_number
from plenaria.scale.joins import lookup
from plenaria.scale.scratch import materialize


class AuthorPages(NamedTuple):
    """Author page data: events (newest first) with metrics, status distribution and monthly counts."""

    events: DataFrame
    statuses: DataFrame
    months: DataFrame


class BillPages(NamedTuple):
    """Bill page data: history with metrics, search hits and a per-bill summary of the hits."""

    history: DataFrame
    hits: DataFrame
    hit_summary: DataFrame


def author_pages(selected: DataFrame, by: Sequence[str]) -> AuthorPages:
    """Build a page for each author in each request's ``selected`` events, using only those events."""
    page_key = [*by, "author"]
    detail_columns = ["row_id", "session_date", "bill_id", "status"]
    events = materialize(
        selected.filter(isnotnull("author")).select(*page_key, *detail_columns)
    )
    numbered = with_row_number(
        events, page_key, overview.detail_sort_order(), "position"
    )
    metrics = authors.aggregate_activity_metrics(events, page_key).drop("n_approved")
    return AuthorPages(
        lookup(
            numbered.select(*page_key, "position", *detail_columns), metrics, page_key
        ),
        overview.status_distribution(events, page_key),
        overview.monthly_counts(events, page_key),
    )


def bill_pages(
    events: DataFrame, selected: DataFrame, hits: DataFrame, by: Sequence[str]
) -> BillPages:
    """Build a page for each bill in each request's ``selected`` events or search ``hits``.

    A page shows the bill's full history from ``events``, computed once and shared across requests.
    """
    page_key = list(dict.fromkeys([*by, *BILL_KEY]))
    hits = materialize(
        hits.select(
            *page_key, "row_id", "session_date", "author", "status", "source_file"
        )
    )
    matches = selected.select(*page_key, lit("filter").alias("way")).union(
        hits.select(*page_key, lit("search"))
    )
    found_by = when(F.min("way") == F.max("way"), F.min("way")).otherwise("both")
    distinct_matches = matches.filter(isnotnull("bill_id")).distinct()
    requested_bills = materialize(
        distinct_matches.groupBy(*page_key).agg(found_by.alias("found_by"))
    )

    bill_events = lookup(
        events, requested_bills.select(*BILL_KEY).distinct(), BILL_KEY, "left_semi"
    )
    history = materialize(bill_events.drop("votes", "attendees"))
    metrics = bills.bill_lifecycle(history).select(
        *BILL_KEY,
        col("author").alias("first_author"),
        "current_status",
        "days_in_process"
    )
    pages = lookup(
        bills.bill_timeline(history),
        lookup(requested_bills, metrics, BILL_KEY),
        BILL_KEY,
        "inner",
    )
    timeline_columns = [
        "step",
        "row_id",
        "session_date",
        "status",
        "marker",
        "source_file",
    ]
    return BillPages(
        pages.select(
            *by,
            "bill_id",
            "found_by",
            *timeline_columns,
            *metrics.drop(*BILL_KEY).columns
        ),
        hits,
        bills.summarize_hits(hits, [*by, "bill_id"]),
    )
