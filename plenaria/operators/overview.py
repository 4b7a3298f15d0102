"""Council overview: headline metrics, status distribution, activity over time and the event list."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc_nulls_last,
    element_at,
    explode,
    isnull,
    lit,
    map_from_entries,
    month,
    nullifzero,
    regexp_extract,
    struct,
    trunc,
    try_element_at,
    when,
    year,
    zeroifnull,
)

from plenaria.columns import CHRONOLOGICAL_ORDER, COUNCIL_KEY
from plenaria.functions.outcomes import is_approved, percentage
from plenaria.labels import MONTH_LABELS
from plenaria.scale.groups import with_row_number, top_k_per_group
from plenaria.scale.joins import lookup

SORT_COLUMNS = ("session_date", "bill_id", "author", "status")
DETAIL_COLUMNS = (*SORT_COLUMNS, "attendees", "source_file")


def date_bounds(events: DataFrame) -> DataFrame:
    """Return each council's first and last session dates and its total event count."""
    return events.groupBy(*COUNCIL_KEY).agg(
        F.min("session_date").alias("first_date"),
        F.max("session_date").alias("last_date"),
        count("*").alias("n_total"),
    )


def headline_figures(
    selected: DataFrame, totals: DataFrame, by: Sequence[str] = COUNCIL_KEY
) -> DataFrame:
    """Add the headline metrics of the ``selected`` events to each row of ``totals``.

    ``totals`` has one row per ``by`` key with ``n_total``, the event count before filtering.
    ``delta`` is ``n_events - n_total``, or null if nothing was filtered out. Groups with no selected
    events get zero counts. Ties for the most active author are broken by code-point order.
    """
    count_columns = ["n_events", "n_bills", "n_sessions", "n_approved", "top_events"]
    return (
        lookup(totals, _aggregate_event_stats(selected, by), by)
        .fillna(0, count_columns)
        .select(
            *(column for column in totals.columns if column != "n_total"),
            "n_events",
            nullifzero(col("n_events") - col("n_total")).alias("delta"),
            "n_bills",
            "n_sessions",
            "n_approved",
            percentage("n_approved", "n_events", if_empty=0.0).alias("approval_pct"),
            "top_author",
            "top_events",
            regexp_extract("top_author", r"(?U)\A\S*", 0).alias("top_first_name"),
        )
    )


def status_distribution(
    events: DataFrame, by: Sequence[str] = COUNCIL_KEY
) -> DataFrame:
    """Return the count and percentage of events per status within each group."""
    return (
        events.groupBy(*by, "status")
        .agg(count("*").alias("n_events"))
        .withColumn("n_total", F.sum("n_events").over(Window.partitionBy(*by)))
        .select(
            *by, "status", "n_events", percentage("n_events", "n_total").alias("pct")
        )
    )


def month_start() -> Column:
    """Truncate ``session_date`` to the first day of its month."""
    return trunc("session_date", "month").alias("month_start")


def monthly_counts(events: DataFrame, by: Sequence[str] = COUNCIL_KEY) -> DataFrame:
    """Count events per group and month, omitting months without events."""
    return events.groupBy(*by, month_start()).agg(count("*").alias("n_events"))


def monthly_status(events: DataFrame) -> DataFrame:
    """Aggregate event counts, approvals and the latest session date per council and month.

    Supports streaming DataFrames.
    """
    monthly_stats = events.groupBy(*COUNCIL_KEY, month_start()).agg(
        count("*").alias("n_events"),
        count_if(is_approved()).alias("n_approved"),
        F.max("session_date").alias("last_date"),
    )
    approval_pct = percentage("n_approved", "n_events").alias("approval_pct")
    return monthly_stats.select(
        *COUNCIL_KEY, "month_start", "n_events", "n_approved", approval_pct, "last_date"
    )


def activity_cells(events: DataFrame) -> DataFrame:
    """Count events with a bill by month number and year, returning one row per heat map cell.

    A council's grid is the cross product of the months and years in which it has any event. Empty
    cells are filled with 0.
    """
    counts = events.groupBy(
        *COUNCIL_KEY,
        year("session_date").alias("session_year"),
        month("session_date").alias("session_month"),
    ).agg(count("bill_id").alias("n_events"))
    # These collections hold at most one entry per calendar month, regardless of event volume.
    grids = counts.groupBy(*COUNCIL_KEY).agg(
        collect_set("session_year").alias("years"),
        collect_set("session_month").alias("months"),
        map_from_entries(collect_list(struct(_year_month_key(), "n_events"))).alias(
            "cells"
        ),
    )
    return (
        grids.withColumn("session_year", explode("years"))
        .withColumn("session_month", explode("months"))
        .select(
            *COUNCIL_KEY,
            "session_month",
            "session_year",
            element_at(lit(MONTH_LABELS), col("session_month")).alias("month_label"),
            zeroifnull(try_element_at("cells", _year_month_key())).alias("n_events"),
        )
    )


def activity_pivot(cells: DataFrame) -> DataFrame:
    """Pivot ``activity_cells`` to one column per year; years outside a council's grid are null."""
    by_month = cells.groupBy(*COUNCIL_KEY, "session_month", "month_label")
    return by_month.pivot("session_year").sum("n_events")


def detail_sort_order(
    by: str = "session_date", ascending: bool = False
) -> list[Column]:
    """Return the sort order for the event list, with nulls last and ties broken by ``row_id``."""
    if by not in SORT_COLUMNS:
        raise ValueError(
            f"cannot sort by {by!r}; choose one of {', '.join(SORT_COLUMNS)}"
        )
    return [asc_nulls_last(by) if ascending else desc_nulls_last(by), asc("row_id")]


def detail_table(
    events: DataFrame, by: str = "session_date", ascending: bool = False
) -> DataFrame:
    """Return each council's event list, with each row's ``position`` in the given sort order."""
    details = events.select(*COUNCIL_KEY, "row_id", *DETAIL_COLUMNS)
    return with_row_number(
        details, COUNCIL_KEY, detail_sort_order(by, ascending), "position"
    )


def earliest_events(events: DataFrame, n: int = 30) -> DataFrame:
    """Return each council's ``n`` earliest events, which helps to spot misdated sessions."""
    output_columns = (
        "row_id",
        "session_date",
        "bill_id",
        "author",
        "status",
        "source_file",
    )
    return top_k_per_group(events, COUNCIL_KEY, CHRONOLOGICAL_ORDER, n).select(
        *COUNCIL_KEY, "position", *output_columns
    )


def _year_month_key() -> Column:
    return col("session_year") * 100 + col("session_month")


def _aggregate_event_stats(events: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute event totals, distinct bill and session counts, and the top author in a single pass."""
    dimensions = ("bill_id", "session_date", "author")
    # Unlike grouping sets, replicating rows with explode needs no shuffle if the events are bucketed.
    dimension_index = col("_facet")
    grouping_columns = [
        when(dimension_index == i, col(name)).alias(name)
        for i, name in enumerate(dimensions)
    ]
    value_counts = (
        events.withColumn("approved", is_approved())
        .withColumn("_facet", explode(lit(list(range(len(dimensions))))))
        .groupBy(
            *by,
            (dimension_index == dimensions.index("author")).alias("is_author"),
            *grouping_columns,
        )
        .agg(count("*").alias("n"), count_if("approved").alias("n_approved"))
    )
    is_author = col("is_author")
    event_count = col("n")
    author_sort_key = when(is_author, struct(-event_count, isnull("author"), "author"))
    return value_counts.groupBy(*by).agg(
        F.sum(when(is_author, event_count)).alias("n_events"),
        count("bill_id").alias("n_bills"),
        count("session_date").alias("n_sessions"),
        F.sum(when(is_author, col("n_approved"))).alias("n_approved"),
        F.min(author_sort_key)["author"].alias("top_author"),
        F.max(when(is_author, event_count)).alias("top_events"),
    )
