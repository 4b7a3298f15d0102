"""Event filtering and search for the dashboard."""

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_sub,
    explode,
    isnotnull,
    lit,
    lower,
    map_from_arrays,
    when,
)

from plenaria.columns import COUNCIL_KEY
from plenaria.functions.outcomes import is_approved, is_complete
from plenaria.functions.text import contains_pattern
from plenaria.scale.groups import with_row_number
from plenaria.scale.joins import lookup
from plenaria.scale.scratch import materialize


@dataclass(frozen=True)
class Selection:
    """User-selected filter criteria, combined with AND. An empty filter matches all events.

    Attributes:
        last_days: A lookback window ending at each council's latest session. Overrides ``start``
            and ``end``.
        start, end: A custom date range, inclusive at both ends.
        authors, statuses: The accepted values, matched exactly.
        bill_pattern: A case-insensitive regular expression to search for in the bill ID.
    """

    last_days: int | None = None
    start: dt.date | None = None
    end: dt.date | None = None
    authors: Sequence[str] = ()
    statuses: Sequence[str] = ()
    bill_pattern: str | None = None


def filter_events(events: DataFrame, event_filter: Selection) -> DataFrame:
    """Return the events that match ``event_filter``."""
    return _apply_period_filter(events, event_filter).filter(
        _matches_field_filters(event_filter)
    )


def prefilter_by_period(raw_events: DataFrame, event_filter: Selection) -> DataFrame:
    """Prefilter stored rows by the custom date range, ahead of cleaning and full filtering.

    ISO dates sort lexicographically, and only a comparison on the stored string is pushed down to
    the file scan.
    """
    if event_filter.last_days is not None:
        return raw_events
    start, end = (
        day and day.isoformat() for day in (event_filter.start, event_filter.end)
    )
    return filter_period(raw_events, start, end)


def filter_period(
    events: DataFrame, start: dt.date | str | None, end: dt.date | str | None
) -> DataFrame:
    """Return events from ``start`` to ``end`` inclusive; ``None`` leaves that side unbounded."""
    if start is not None:
        events = events.filter(col("session_date") >= start)
    if end is not None:
        events = events.filter(col("session_date") <= end)
    return events


def get_latest_dates(events: DataFrame) -> DataFrame:
    """Return each council's ``latest_date``, used instead of today so that old data still shows."""
    return events.groupBy(*COUNCIL_KEY).agg(F.max("session_date").alias("latest_date"))


def filter_recent(
    events: DataFrame, periods: Sequence[int] = (30, 90, 180)
) -> DataFrame:
    """For each of ``periods``, return events within that many days of the council's latest session."""
    # Materialize the dates so their size is known; broadcasting them avoids shuffling the events.
    return (
        lookup(events, materialize(get_latest_dates(events)), COUNCIL_KEY, "inner")
        .withColumn("period_days", explode(lit(list(periods))))
        .withColumn("period_start", date_sub("latest_date", "period_days"))
        .filter("session_date >= period_start")
        .select("period_days", "period_start", *events.columns)
    )


def filter_authors(events: DataFrame, authors: Sequence[str]) -> DataFrame:
    """Return events by the given authors, or all events if ``authors`` is empty."""
    return filter_events(events, Selection(authors=authors))


def filter_statuses(events: DataFrame, statuses: Sequence[str]) -> DataFrame:
    """Return events with the given statuses, or all events if ``statuses`` is empty."""
    return filter_events(events, Selection(statuses=statuses))


def filter_bill(events: DataFrame, pattern: str | None) -> DataFrame:
    """Return events whose bill ID contains a match for ``pattern``, or all events if it is empty."""
    return filter_events(events, Selection(bill_pattern=pattern))


def filter_by_value(events: DataFrame, field: str, value: object) -> DataFrame:
    """Return events where ``field`` equals ``value``, or all events if ``value`` is ``None``."""
    return events if value is None else events.filter(col(field) == value)


def get_facet_values(
    events: DataFrame, event_filter: Selection, author_search: str = ""
) -> DataFrame:
    """Return each council's facet values for a filter, with each value's ``position`` in its facet."""
    period_events = _apply_period_filter(events, event_filter)
    return build_facets(
        period_events,
        COUNCIL_KEY,
        lit(author_search),
        _matches_field_filters(event_filter),
    )


def build_facets(
    period_events: DataFrame,
    by: Sequence[str],
    author_search: Column,
    is_selected: Column,
) -> DataFrame:
    """Build the sorted status, author and bill facet values for each group of events.

    Statuses and authors come from the whole period, so that users can broaden their selection.
    ``author_search`` is a literal substring that filters only the authors. Bills come from the
    selected events.
    """
    matches_author_search = lower("author").contains(lower(author_search))
    facets = {
        "status": col("status"),
        "author": when(matches_author_search, col("author")),
        "bill": when(is_selected, col("bill_id")),
    }
    facet_map = map_from_arrays(lit(list(facets)), array(*facets.values()))
    facet_values = materialize(
        period_events.select(*by, explode(facet_map).alias("facet", "facet_value"))
        .filter(isnotnull("facet_value"))
        .distinct()
    )
    numbered = with_row_number(
        facet_values, [*by, "facet"], ["facet_value"], "position"
    )
    return numbered.withColumn("position", col("position").cast("int"))


def matches_search(term: str) -> Column:
    """Return whether the regular expression occurs in an event's bill ID, author or status."""
    return (
        contains_pattern("bill_id", term)
        | contains_pattern("author", term)
        | contains_pattern("status", term)
    )


def search_events(events: DataFrame, term: str | None) -> DataFrame:
    """Return events that match the search term. An empty term matches nothing."""
    return events.filter(matches_search(term) if term else lit(False))


def approved_events(events: DataFrame) -> DataFrame:
    """Return events that count as approvals."""
    return events.filter(is_approved())


def complete_events(raw_events: DataFrame) -> DataFrame:
    """Return events with both an identified outcome and an identified roll call."""
    return raw_events.filter(is_complete())


def _apply_period_filter(events: DataFrame, event_filter: Selection) -> DataFrame:
    if event_filter.last_days is None:
        return filter_period(events, event_filter.start, event_filter.end)
    return filter_recent(events, [event_filter.last_days]).select(events.columns)


def _matches_field_filters(event_filter: Selection) -> Column:
    condition = lit(True)
    if event_filter.authors:
        condition &= col("author").isin(*event_filter.authors)
    if event_filter.statuses:
        condition &= col("status").isin(*event_filter.statuses)
    if event_filter.bill_pattern:
        condition &= contains_pattern("bill_id", event_filter.bill_pattern)
    return condition
