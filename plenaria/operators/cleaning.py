"""Convert the raw, manually edited event table into typed events."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_format, month, quarter, struct, year

from plenaria.columns import EVENT_KEY
from plenaria.functions.dates import is_iso_date
from plenaria.functions.text import strip
from plenaria.rules import DEFAULT_RULES
from plenaria.scale.groups import first_per_key, split_by_key_uniqueness

_POSITION_COLUMNS = ("transcript_id", "bill_no", "row_id", "line_id")


def parse_dates(raw_events: DataFrame, min_date: dt.date | None = None) -> DataFrame:
    """Parse ``session_date``, keeping rows with a valid ``yyyy-MM-dd`` date >= ``min_date``."""
    raw_date = col("session_date")
    if min_date is not None:
        # ISO dates sort lexicographically, and filtering the raw string allows predicate pushdown.
        raw_events = raw_events.filter(raw_date >= min_date.isoformat())
    return raw_events.filter(is_iso_date(raw_date)).withColumn(
        "session_date", raw_date.try_cast("date")
    )


def trim_fields(raw_events: DataFrame) -> DataFrame:
    """Trim whitespace from ``bill_id``, ``author`` and ``status``, preserving nulls."""
    return raw_events.withColumns(
        {field: strip(field) for field in ("bill_id", "author", "status")}
    )


def clean_events(
    raw_events: DataFrame, min_date: dt.date = DEFAULT_RULES.first_day
) -> DataFrame:
    """Clean events for the dashboard, dropping dates before the term as transcription errors."""
    return trim_fields(parse_dates(raw_events, min_date))


def with_calendar_columns(events: DataFrame) -> DataFrame:
    """Add the session's year, month, English month name and quarter."""
    return events.withColumns(
        {
            "session_year": year("session_date"),
            "session_month": month("session_date"),
            "month_name": date_format("session_date", "MMMM"),
            "session_quarter": quarter("session_date"),
        }
    )


def to_storage_format(events: DataFrame) -> DataFrame:
    """Convert typed events to the storage schema by casting ``session_date`` to a string."""
    return events.withColumn("session_date", col("session_date").cast("string"))


def with_row_id(events: DataFrame) -> DataFrame:
    """Add the ``row_id`` tiebreaker used by operators to a loaded, extracted or merged table."""
    order = [name for name in _POSITION_COLUMNS if name in events.columns] or EVENT_KEY
    return events.withColumn(
        "row_id", col(order[0]) if len(order) == 1 else struct(*order)
    )


def dedupe_events(
    events: DataFrame, order: str = "row_id", is_stored: bool = False
) -> DataFrame:
    """Deduplicate events, keeping the first row per bill and file. Null keys compare as equal.

    With ``is_stored``, the input is scanned several times to shuffle only possible duplicates.
    """
    if not is_stored:
        return first_per_key(events, EVENT_KEY, [order])
    unique_rows, possible_duplicates = split_by_key_uniqueness(events, EVENT_KEY)
    return unique_rows.unionByName(
        first_per_key(possible_duplicates, EVENT_KEY, [order])
    )
