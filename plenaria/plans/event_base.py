"""Event base maintenance jobs: CSV load, validation, merge and backfill."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, isnull, lit, when

from plenaria.columns import COUNCIL_KEY, EVENT_FIELDS, EVENT_KEY, FILE_KEY
from plenaria.operators import quality
from plenaria.operators.cleaning import (
    to_storage_format,
    with_calendar_columns,
    clean_events,
)
from plenaria.operators.extraction import PROCESSED, explode_session_events
from plenaria.rules import DEFAULT_RULES, Rules
from plenaria.scale.groups import first_per_key
from plenaria.scale.joins import lookup
from plenaria.scale.scratch import materialize
from plenaria.sources import event_csv
from plenaria.sources.store import StoredTable, publish_tables

logger = logging.getLogger(__name__)

# Extracted rows have a transcript_id; rows imported from the source event base have a row_id. Nulls
# sort first, so ordering by these columns puts imported rows before extracted ones.
_PROVENANCE_TYPES = {"transcript_id": "bigint", "bill_no": "int", "row_id": "bigint"}


class LoadResult(NamedTuple):
    """Output of a CSV load: cleaned events, malformed lines and skipped folders."""

    events: DataFrame
    malformed: DataFrame
    stray_folders: DataFrame


class ValidationResult(NamedTuple):
    """Quarantined rows and the violation count per rule."""

    quarantine: DataFrame
    rule_counts: dict[str, int]


class MergeResult(NamedTuple):
    """Counts of rows inserted and duplicates skipped by a merge."""

    n_added: int
    n_duplicates: int


class BackfillResult(NamedTuple):
    """Counts of files replaced, rows deleted and rows inserted by a backfill."""

    n_files: int
    n_removed: int
    n_added: int


def load_csv_folder(
    spark: SparkSession, path: str, output_dir: str, rules: Rules = DEFAULT_RULES
) -> LoadResult:
    """Load events from ``path``, which holds either a job's CSV output or council-supplied files.

    CSV folders that do not map to a council are reported and skipped without failing the load.
    """
    csv_output_path = event_csv.find_csv_output(spark, path)
    if csv_output_path:
        events = event_csv.read_exported_events(spark, csv_output_path)
        malformed = events.limit(0).select(
            "line_id", *COUNCIL_KEY, lit("").alias("reason")
        )
    else:
        events, malformed = _parse_preferred_csv(event_csv.read_csv_lines(spark, path))
    skipped_folders = event_csv.stray_folders(spark, *{path, csv_output_path or path})
    result = _write_load_result(
        LoadResult(events, malformed, skipped_folders), output_dir, rules
    )
    if count := result.stray_folders.count():
        logger.warning("%d folders belong to no council and were passed over", count)
    return result


def load_event_base(
    lines: DataFrame, output_dir: str, rules: Rules = DEFAULT_RULES
) -> LoadResult:
    """Parse and clean each council's preferred CSV, and write the events for the dashboard."""
    empty_folders_df = event_csv.stray_folders(lines.sparkSession)
    return _write_load_result(
        LoadResult(*_parse_preferred_csv(lines), empty_folders_df), output_dir, rules
    )


def validate_event_base(
    stored: DataFrame, output_dir: str, rules: Rules = DEFAULT_RULES
) -> ValidationResult:
    """Copy rows that fail validation to a quarantine table for repair."""
    table = StoredTable(stored.sparkSession, output_dir)
    table.replace(quality.find_invalid_events(stored, rules))
    quarantine = table.read()
    rule_counts = dict(
        quality.explode_violations(quarantine).groupBy("rule_name").count().collect()
    )
    logger.info("broken rules: %s", rule_counts)
    return ValidationResult(quarantine, rule_counts)


class EventBase:
    """A persisted event table that supports merging and backfilling extracted events."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = StoredTable(spark, path)

    def load(self, stored: DataFrame) -> None:
        """Overwrite the table with all rows of ``stored``."""
        self.table.replace(_to_event_base_schema(stored))

    def merge(self, events: DataFrame) -> MergeResult:
        """Insert the first event for each new key. Existing rows are never rewritten.

        ``events`` is scanned several times, so it should be materialized.
        """
        incoming = _to_event_base_schema(events)
        inserts = first_per_key(incoming, EVENT_KEY, list(_PROVENANCE_TYPES))
        n_before = 0
        if self.table.exists():
            existing = self.table.read()
            n_before = existing.count()
            # Semi-join on the incoming keys first so a small merge never shuffles the target table.
            incoming_keys = incoming.select(*EVENT_KEY).distinct()
            matched_keys = lookup(
                existing.select(*EVENT_KEY), incoming_keys, EVENT_KEY, "left_semi"
            ).distinct()
            inserts = lookup(inserts, matched_keys, EVENT_KEY, "left_anti")
        self.table.add(inserts)
        n_added = self.table.read().count() - n_before
        result = MergeResult(n_added, incoming.count() - n_added)
        logger.info("%s: %s", self.table.path, result)
        return result

    def replace_files(self, sessions: DataFrame) -> BackfillResult:
        """Replace each file's events with those from its latest dated transcript in ``sessions``.

        Deletes and inserts are committed atomically, so a failure never leaves a file partly replaced.
        """
        dated = sessions.filter(col("outcome") == PROCESSED)
        latest = materialize(first_per_key(dated, FILE_KEY, [desc("transcript_id")]))
        existing = self.table.read()
        inserts = _to_event_base_schema(explode_session_events(latest))
        unchanged = lookup(existing, latest.select(*FILE_KEY), FILE_KEY, "left_anti")
        self.table.replace(unchanged.unionByName(inserts))
        n_added = inserts.count()
        n_removed = existing.count() + n_added - self.table.read().count()
        result = BackfillResult(latest.count(), n_removed, n_added)
        logger.info("%s: %s", self.table.path, result)
        return result

    def with_origin(self) -> DataFrame:
        """Return the events with an ``origin`` column: "stored" (imported) or "extracted"."""
        origin = when(isnull("transcript_id"), "stored").otherwise("extracted")
        return self.table.read().select(
            *COUNCIL_KEY, *EVENT_FIELDS, origin.alias("origin")
        )


def _write_load_result(result: LoadResult, output_dir: str, rules: Rules) -> LoadResult:
    cleaned = result._replace(
        events=with_calendar_columns(clean_events(result.events, rules.first_day))
    )
    published = LoadResult(
        **publish_tables(result.events.sparkSession, output_dir, cleaned._asdict())
    )
    if count := published.malformed.count():
        logger.warning("%d malformed lines were set aside", count)
    return published


def _parse_preferred_csv(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    if lines.isEmpty():
        raise FileNotFoundError(
            "no event CSV found: no council has a complete or a basic file"
        )
    preferred_lines = event_csv.select_preferred_lines(lines)
    return event_csv.parse_lines(preferred_lines), event_csv.find_malformed_lines(
        preferred_lines
    )


def _to_event_base_schema(events: DataFrame) -> DataFrame:
    null_columns = {
        name: lit(None).cast(dtype) for name, dtype in _PROVENANCE_TYPES.items()
    }
    df = to_storage_format(events).withColumnRenamed("line_id", "row_id")
    df = df.withColumns(
        {name: null_columns[name] for name in null_columns if name not in df.columns}
    )
    return df.select("row_id", "transcript_id", *COUNCIL_KEY, *EVENT_FIELDS, "bill_no")
