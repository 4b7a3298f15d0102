"""Event base queries: data quality checks and the load, repair and publish jobs."""

from pyspark.sql import DataFrame, SparkSession

from plenaria.operators import (
    cleaning,
    extraction,
    filters,
    overview,
    quality,
    reconciliation,
    recordings,
)
from plenaria.plans import event_base, reports
from plenaria.plans.dashboard import refresh_dashboard
from plenaria.queries import inputs
from plenaria.scale.scratch import materialize, new_scratch_path
from plenaria.sources.event_csv import find_malformed_lines
from plenaria.sources.tables import read_table


def load_event_base(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load and clean events from each council's complete CSV, falling back to its basic CSV."""
    lines = read_table(spark, data_dir, "event_csv_lines")
    return event_base.load_event_base(
        lines, output_dir or new_scratch_path(spark)
    ).events


def malformed_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return malformed lines and rejection reasons for all source CSVs, including fallback files."""
    return find_malformed_lines(read_table(spark, data_dir, "event_csv_lines"))


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid events with typed, trimmed values and calendar columns."""
    return cleaning.with_calendar_columns(inputs.events(spark, data_dir))


def dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate stored events by bill and file, keeping the first."""
    return cleaning.dedupe_events(inputs.stored(spark, data_dir), is_stored=True)


def duplicate_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of duplicates and conflicting duplicates per council."""
    return quality.duplicate_stats(inputs.stored(spark, data_dir))


def complete_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored events that have both an outcome and a roll call."""
    return filters.complete_events(inputs.stored(spark, data_dir))


def quality_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of complete events, per council and overall."""
    return quality.quality_score(inputs.stored(spark, data_dir))


def earliest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each council's 30 earliest events, including those before the legislative term."""
    return overview.earliest_events(
        cleaning.parse_dates(inputs.stored(spark, data_dir))
    )


def same_session_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group files that are recordings of the same session."""
    return recordings.same_session_recordings(inputs.events(spark, data_dir))


def validate_event_base(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid events and return one row per rule violation."""
    stored = inputs.stored(spark, data_dir)
    result = event_base.validate_event_base(
        stored, output_dir or new_scratch_path(spark)
    )
    return quality.explode_violations(result.quarantine)


def reconcile_event_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-file differences between a fresh extraction and the stored events."""
    extracted = extraction.extract_events(
        *inputs.read_extraction_inputs(spark, data_dir)
    )
    return reconciliation.reconcile_event_base(
        inputs.stored(spark, data_dir), extracted
    )


def merge_extracted_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate stored events by bill and file, insert new extracted events, and return all."""
    target = event_base.EventBase(spark, output_dir or new_scratch_path(spark))
    if not target.table.exists():
        target.merge(inputs.stored(spark, data_dir))
    sessions = extraction.parse_sessions(
        *inputs.read_extraction_inputs(spark, data_dir)
    )
    target.merge(materialize(extraction.explode_session_events(sessions)))
    return target.with_origin()


def replace_reextracted_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replace the events of every file that can be re-extracted and return the updated table."""
    target = event_base.EventBase(spark, output_dir or new_scratch_path(spark))
    if not target.table.exists():
        target.load(inputs.stored(spark, data_dir))
    target.replace_files(
        extraction.parse_sessions(*inputs.read_extraction_inputs(spark, data_dir))
    )
    return target.table.read().drop("bill_no")


def publish_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the event report and return its 11-metric summary per council."""
    stored = inputs.stored(spark, data_dir)
    snapshot_dir = reports.publish_report(stored, output_dir or new_scratch_path(spark))
    if snapshot_dir is None:
        return quality.build_summary_report(cleaning.parse_dates(stored.limit(0)))
    return spark.read.parquet(f"{snapshot_dir}/{reports.SUMMARY_TABLE}")


def reload_published_base(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish and reload the event CSV, refresh the dashboard from it, and return the events."""
    stored = inputs.stored(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark)
    if reports.publish_report(stored, f"{output_dir}/report") is None:
        return clean_events(spark, data_dir).withColumnRenamed("row_id", "line_id")
    result = event_base.load_csv_folder(
        spark, f"{output_dir}/report", f"{output_dir}/loaded"
    )
    events = cleaning.with_row_id(result.events)
    refresh_dashboard(events, f"{output_dir}/dashboard", filters.Selection())
    return result.events
