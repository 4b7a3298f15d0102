"""Outputs for consumers outside Spark: the event CSV, the report and dashboard view exports."""

import datetime as dt
import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from plenaria.columns import CHRONOLOGICAL_ORDER, COUNCIL_KEY
from plenaria.labels import CALENDAR_HEADINGS, EVENT_HEADINGS
from plenaria.operators.cleaning import (
    with_calendar_columns,
    dedupe_events,
    parse_dates,
)
from plenaria.operators.filters import Selection, filter_events
from plenaria.operators.overview import detail_sort_order
from plenaria.operators.quality import build_summary_report
from plenaria.scale.groups import with_row_number
from plenaria.sources.event_csv import EVENT_CSV, read_event_csv, write_event_csv
from plenaria.sources.store import (
    write_snapshot,
    build_parquet_writes,
    run_concurrently,
    write_parquet,
)

logger = logging.getLogger(__name__)

# Report tables published alongside the event CSV.
DETAIL_TABLE = "PLs"
SUMMARY_TABLE = "Resumo"

_EXPORT_HEADINGS = EVENT_HEADINGS | CALENDAR_HEADINGS


def publish_report(
    stored: DataFrame, output_dir: str, per_council: bool = False
) -> str | None:
    """Publish all events with a valid date, regardless of age, deduplicated by bill and file.

    Returns the new snapshot directory. If no event has a valid date, nothing is written, the
    previous snapshot is preserved, and ``None`` is returned.
    """
    dated = parse_dates(stored)
    if dated.isEmpty():
        logger.warning("no events: %s is left as it is", output_dir)
        return None
    events = dedupe_events(dated, is_stored=True)
    return publish_events(events, output_dir, CHRONOLOGICAL_ORDER, per_council)


def publish_events(
    events: DataFrame,
    output_dir: str,
    order_by: Sequence[str],
    per_council: bool = False,
    extra_tables: Mapping[str, DataFrame] | None = None,
) -> str:
    """Atomically replace the detail table, event CSV, summary table and any extra tables.

    The detail table is written first and the CSV and summary derive from it, keeping them consistent.
    """
    spark = events.sparkSession
    with write_snapshot(spark, output_dir) as snapshot_dir:
        write_parquet(events, f"{snapshot_dir}/{DETAIL_TABLE}")
        detail = spark.read.schema(events.schema).parquet(
            f"{snapshot_dir}/{DETAIL_TABLE}"
        )
        write_csv = partial(
            write_event_csv,
            detail,
            f"{snapshot_dir}/{EVENT_CSV}",
            order_by,
            per_council,
        )
        tables = {SUMMARY_TABLE: build_summary_report(detail), **(extra_tables or {})}
        run_concurrently(
            spark, [write_csv, *build_parquet_writes(snapshot_dir, tables)]
        )
    return snapshot_dir


def export_view(
    events: DataFrame,
    output_dir: str,
    day: dt.date,
    selection: Selection,
    sort_by: str = "session_date",
    ascending: bool = False,
    per_council: bool = False,
) -> str:
    """Export the filtered events with calendar columns as CSV to ``eventos_<yyyyMMdd>``.

    Overwrites any earlier export for the same ``day``. Returns the directory of the CSV files.
    """
    order_by = detail_sort_order(sort_by, ascending)
    export_df = with_calendar_columns(filter_events(events, selection))
    with write_snapshot(
        events.sparkSession, f"{output_dir}/eventos_{day:%Y%m%d}"
    ) as snapshot_dir:
        write_event_csv(
            export_df, snapshot_dir, order_by, per_council, _EXPORT_HEADINGS
        )
    return snapshot_dir


def read_export(
    spark: SparkSession, export_dir: str, per_council: bool = False
) -> DataFrame:
    """Read an export with typed columns and a per-council row number in ``position``."""
    df = read_event_csv(spark, export_dir, per_council, _EXPORT_HEADINGS)
    int_columns = ("session_year", "session_month", "session_quarter")
    return (
        with_row_number(df, COUNCIL_KEY, ["row_id"], "position")
        .select(*COUNCIL_KEY, "position", *_EXPORT_HEADINGS)
        .withColumn("session_date", col("session_date").cast("date"))
        .withColumns({column: col(column).cast("int") for column in int_columns})
    )
