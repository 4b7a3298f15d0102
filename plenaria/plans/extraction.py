"""Extraction jobs: batch runs over inbox folders, full rebuilds and incremental runs."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, min_by, struct, zeroifnull

from plenaria.columns import COUNCIL_KEY, EVENT_KEY
from plenaria.operators import extraction
from plenaria.operators.dating import files_per_date
from plenaria.operators.inbox import scan_transcripts
from plenaria.plans.reports import publish_events
from plenaria.rules import DEFAULT_RULES, Rules
from plenaria.scale.scratch import materialize
from plenaria.sources.folders import read_files
from plenaria.sources.store import StoredTable

logger = logging.getLogger(__name__)

# Sort order for extracted events within a council, independent of input file order.
EVENT_ORDER = ("session_date", "source_file", "transcript_id", "bill_no")


class ExtractionResult(NamedTuple):
    """A run's events, per-file outcomes and output folder (``None`` if there were no events)."""

    events: DataFrame
    outcomes: DataFrame
    folder: str | None


class RebuildResult(NamedTuple):
    """The rebuilt events, their count, and the number of duplicates dropped from repeated loads."""

    events: DataFrame
    n_events: int
    n_duplicates: int


class RetryResult(NamedTuple):
    """Counts from a retry: newly dated transcripts, added events and still-undated transcripts."""

    n_dated: int
    n_events: int
    n_undated: int


def run_extraction(
    inbox_dir: str,
    roster: DataFrame,
    titles: DataFrame,
    output_dir: str,
    rules: Rules = DEFAULT_RULES,
    per_council: bool = False,
) -> ExtractionResult:
    """Extract events from transcript folders and publish the event CSV, report and audit tables.

    Unreadable and undated files are reported without failing the run. If no events are found,
    nothing is written and the previous output is preserved.
    """
    transcripts = scan_transcripts(read_files(roster.sparkSession, inbox_dir))
    sessions = materialize(
        extraction.parse_sessions(transcripts, roster, titles, rules)
    )
    events = extraction.explode_session_events(sessions)
    outcomes = extraction.file_outcomes(sessions)
    _log_outcomes(outcomes)
    if events.isEmpty():
        logger.warning("no events: %s is left as it is", output_dir)
        return ExtractionResult(events, outcomes, None)
    audit_tables = {
        "file_outcomes": outcomes.drop("transcript_id"),
        "run_totals": extraction.extraction_stats(outcomes),
        "files_per_date": files_per_date(outcomes),
    }
    snapshot_dir = publish_events(
        events, output_dir, EVENT_ORDER, per_council, audit_tables
    )
    return ExtractionResult(events, outcomes, snapshot_dir)


def rebuild_events(
    transcripts: DataFrame,
    roster: DataFrame,
    titles: DataFrame,
    output_dir: str,
    rules: Rules = DEFAULT_RULES,
) -> RebuildResult:
    """Rebuild the event table from the full archive, skipping the write if there are no events."""
    sessions = extraction.parse_sessions(transcripts, roster, titles, rules)
    # Materialize after deduplication because the global sort scans its input twice.
    deduplicated = materialize(
        extraction.explode_session_events(sessions)
        .groupBy(*EVENT_KEY)
        .agg(
            min_by(struct("*"), "transcript_id").alias("event"),
            F.count("*").alias("n_loads"),
        )
    )
    events = deduplicated.select("event.*")
    n_events, n_duplicates = deduplicated.agg(
        F.count("*"), F.sum(col("n_loads") - 1)
    ).first()
    if not n_events:
        logger.warning("no events: %s is left as it is", output_dir)
        return RebuildResult(events, 0, 0)
    table = StoredTable(transcripts.sparkSession, output_dir)
    table.replace(events.orderBy(*COUNCIL_KEY, *EVENT_ORDER))
    logger.info("stored %d events, removed %d duplicates", n_events, n_duplicates)
    return RebuildResult(table.read(), n_events, n_duplicates)


class IncrementalExtraction:
    """Incremental extraction that processes each transcript exactly once across reruns and failures.

    Attributes:
        events: Events extracted from all processed transcripts.
        finished: Checkpoint table with each processed transcript's outcome and run number.
        undated: Parsed sessions for transcripts that had no date when they were processed.
    """

    def __init__(
        self,
        roster: DataFrame,
        titles: DataFrame,
        output_dir: str,
        rules: Rules = DEFAULT_RULES,
    ) -> None:
        self._roster = roster
        self._titles = titles
        self._rules = rules
        spark = roster.sparkSession
        self.events = StoredTable(spark, f"{output_dir}/events")
        self.finished = StoredTable(
            spark, f"{output_dir}/finished", key=["transcript_id"]
        )
        self.undated = StoredTable(spark, f"{output_dir}/undated")

    def run(self, transcripts: DataFrame) -> None:
        """Process all pending transcripts. Safe to rerun after a failure."""
        sessions = self.read_pending(transcripts)
        self.store_events(sessions)
        self.record_finished(sessions)

    def retry_undated(self) -> RetryResult:
        """Reprocess undated transcripts that a title can now date, without rereading their text.

        Writes nothing if none can be dated. Safe to rerun after a failure.
        """
        undated_ids = self.finished.read().filter(col("outcome") == extraction.NO_DATE)
        undated_sessions = self.undated.read().join(
            undated_ids, "transcript_id", "left_semi"
        )
        sessions = materialize(
            extraction.retry_undated_sessions(
                undated_sessions, self._titles, self._rules
            )
        )
        is_dated = col("outcome") == extraction.PROCESSED
        count_exprs = [
            count_if(is_dated),
            zeroifnull(F.sum("n_bills")),
            count_if(~is_dated),
        ]
        result = RetryResult(
            *extraction.file_outcomes(sessions).agg(*count_exprs).first()
        )
        if result.n_dated:
            self.store_events(sessions.filter(is_dated))
            self.record_finished(sessions.filter(is_dated))
        logger.info("%s: %s", self.events.path, result)
        return result

    def read_pending(self, transcripts: DataFrame) -> DataFrame:
        """Step 1: parse the transcripts that are not yet marked as finished."""
        if self.finished.exists():
            # Anti-join on IDs first: a small set of pending IDs can be broadcast to avoid shuffling
            # transcript text, and filtering on the minimum ID lets the scan skip earlier files.
            ids = transcripts.select("transcript_id")
            pending_ids = materialize(
                ids.join(self.finished.read(), "transcript_id", "left_anti")
            )
            (min_pending_id,) = pending_ids.agg(F.min("transcript_id")).first()
            candidates = transcripts.filter(col("transcript_id") >= lit(min_pending_id))
            transcripts = candidates.join(pending_ids, "transcript_id", "left_semi")
        sessions = extraction.parse_sessions(
            transcripts, self._roster, self._titles, self._rules
        )
        return materialize(sessions)

    def store_events(self, sessions: DataFrame) -> None:
        """Step 2: write events and undated sessions, overwriting any failed attempt's output."""
        run_no = self._run_no()
        self.events.add(extraction.explode_session_events(sessions), run_no)
        self.undated.add(sessions.filter(col("outcome") == extraction.NO_DATE), run_no)

    def record_finished(self, sessions: DataFrame) -> None:
        """Step 3: mark the transcripts as finished, which commits the run."""
        outcomes = extraction.file_outcomes(sessions)
        self.finished.add(outcomes.withColumn("run_no", lit(self._run_no())))
        _log_outcomes(outcomes)

    def progress(self) -> DataFrame:
        """Return the run number, outcome and stored event count for each finished transcript."""
        event_counts = self.events.read().groupBy("transcript_id").count()
        return (
            self.finished.read()
            .join(event_counts, "transcript_id", "left")
            .select(
                "transcript_id",
                "run_no",
                "outcome",
                zeroifnull("count").alias("n_events"),
            )
        )

    def events_by_run(self) -> DataFrame:
        """Return the stored events with the ``run_no`` of the run that dated their transcript."""
        runs = self.finished.read().select("transcript_id", "run_no")
        return self.events.read().join(runs, "transcript_id")

    def _run_no(self) -> int:
        return self.finished.last_commit() + 1


def _log_outcomes(outcomes: DataFrame) -> None:
    for outcome, count in outcomes.groupBy("outcome").count().collect():
        level = logging.INFO if outcome == extraction.PROCESSED else logging.WARNING
        logger.log(level, "%d transcripts with outcome %s", count, outcome)
