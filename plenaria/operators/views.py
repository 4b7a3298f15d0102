"""Evaluate all saved views in one batch by joining the views table to the events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_size,
    asc,
    asc_nulls_last,
    coalesce,
    col,
    datediff,
    desc_nulls_last,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from plenaria.columns import COUNCIL_KEY, VIEW_KEY
from plenaria.functions.text import contains_pattern, is_valid_pattern
from plenaria.operators.bills import summarize_hits
from plenaria.operators.filters import get_latest_dates, build_facets
from plenaria.operators.overview import DETAIL_COLUMNS, date_bounds, headline_figures
from plenaria.scale.groups import with_row_number
from plenaria.scale.joins import lookup
from plenaria.scale.scratch import materialize

_SEARCH_COLUMNS = ("bill_id", "author", "status")


def find_invalid_views(views: DataFrame, field: str) -> DataFrame:
    """The views whose ``bill_pattern`` or ``search_term`` is not a regular expression."""
    return views.filter(isnotnull(field) & ~is_valid_pattern(col(field))).select(
        *VIEW_KEY,
        *COUNCIL_KEY,
        lit(field).alias("field"),
        col(field).alias("expression"),
    )


def select_view_events(views: DataFrame, events: DataFrame) -> DataFrame:
    """Return one row per view and matching event. An invalid pattern matches nothing."""
    return _join_events_in_period(views, events).filter(_matches_view_filters())


def view_detail_tables(views: DataFrame, events: DataFrame) -> DataFrame:
    """Build each view's event list, with each row's ``position`` in the view's sort order."""
    sort_column = col("sort_column")
    sort_key = (
        when(sort_column == "bill_id", col("bill_id"))
        .when(sort_column == "author", col("author"))
        .when(sort_column == "status", col("status"))
        .otherwise(col("session_date").cast("string"))
    )
    is_ascending = col("sort_ascending").eqNullSafe(True)
    # A single sort handles both directions because each view populates only one of the two sort keys.
    detail_rows = select_view_events(views, events).select(
        *VIEW_KEY,
        "row_id",
        *DETAIL_COLUMNS,
        when(is_ascending, sort_key).alias("rising"),
        when(~is_ascending, sort_key).alias("falling"),
    )
    sort_order = [asc_nulls_last("rising"), desc_nulls_last("falling"), asc("row_id")]
    return with_row_number(
        materialize(detail_rows), VIEW_KEY, sort_order, "position"
    ).select(*VIEW_KEY, "position", "row_id", *DETAIL_COLUMNS)


def view_kpis(views: DataFrame, events: DataFrame) -> DataFrame:
    """Compute the KPIs for every view, including views with no matching events."""
    totals = lookup(views, date_bounds(events), COUNCIL_KEY).select(
        *VIEW_KEY, zeroifnull("n_total").alias("n_total")
    )
    return headline_figures(select_view_events(views, events), totals, VIEW_KEY).drop(
        "top_first_name"
    )


def view_facets(views: DataFrame, events: DataFrame) -> DataFrame:
    """Build each view's filter facets, with each value's ``position`` within its facet."""
    author_search = coalesce("author_search", lit(""))
    return build_facets(
        _join_events_in_period(views, events),
        VIEW_KEY,
        author_search,
        _matches_view_filters(),
    )


def search_view_events(views: DataFrame, events: DataFrame) -> DataFrame:
    """Return one row per view and event matching its search term, ignoring its other filters."""
    event_values = events.withColumn("value", explode(array(*_SEARCH_COLUMNS)))
    searches = views.select(*VIEW_KEY, *COUNCIL_KEY, "search_term")
    matches = _find_matching_values(searches, "search_term", event_values, "value")
    hits = lookup(event_values, matches, [*COUNCIL_KEY, "value"], "inner").drop(
        "value", "votes", "attendees"
    )
    return lookup(hits.distinct(), searches, [*COUNCIL_KEY, "search_term"], "inner")


def view_searches(views: DataFrame, events: DataFrame) -> DataFrame:
    """Summarize the results of ``search_view_events`` per view and bill."""
    return summarize_hits(
        search_view_events(views, events.drop("source_file")), [*VIEW_KEY, "bill_id"]
    )


def _find_matching_values(
    views: DataFrame, pattern_column: str, df: DataFrame, value_column: str
) -> DataFrame:
    """Match each council's valid patterns to its values, evaluating each distinct pair once."""
    patterns = (
        views.filter(col(pattern_column) != "")
        .select(*COUNCIL_KEY, pattern_column)
        .distinct()
    )
    valid_patterns = materialize(patterns.filter(is_valid_pattern(col(pattern_column))))
    values = df.select(*COUNCIL_KEY, value_column).distinct()
    return materialize(
        lookup(values, valid_patterns, COUNCIL_KEY, "inner").filter(
            contains_pattern(value_column, col(pattern_column))
        )
    )


def _join_events_in_period(views: DataFrame, events: DataFrame) -> DataFrame:
    date = col("session_date")
    in_relative_period = datediff("latest_date", date) <= col("period_days")
    in_custom_period = date.between(
        coalesce("start_date", date), coalesce("end_date", date)
    )
    in_period = when(isnull("period_days"), in_custom_period).otherwise(
        in_relative_period
    )
    views_with_latest_date = materialize(
        views.join(get_latest_dates(events), list(COUNCIL_KEY))
    )
    view_events = lookup(events, views_with_latest_date, COUNCIL_KEY, "inner").filter(
        in_period
    )
    matching_bills = _find_matching_values(views, "bill_pattern", events, "bill_id")
    return lookup(
        view_events,
        matching_bills.withColumn("fits_pattern", lit(True)),
        matching_bills.columns,
    )


def _matches_view_filters() -> Column:
    def matches_selection(value_column: str, selection_column: str) -> Column:
        is_selection_empty = zeroifnull(array_size(selection_column)) == 0
        return is_selection_empty | array_contains(selection_column, col(value_column))

    has_no_pattern = coalesce("bill_pattern", lit("")) == ""
    return (
        matches_selection("author", "authors")
        & matches_selection("status", "statuses")
        & (has_no_pattern | isnotnull("fits_pattern"))
    )
