"""Streaming jobs over stored events.

Sessions can be entered months late and dates mistyped by years, so there is no watermark: state
is retained indefinitely, as a few fields per month, bill or key. ``session.build_session``
configures the RocksDB state store, so the state does not have to fit in memory.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, lit, min_by, struct

from plenaria.columns import BILL_KEY, COUNCIL_KEY, EVENT_KEY
from plenaria.operators.bills import bill_lifecycle
from plenaria.operators.cleaning import clean_events
from plenaria.operators.overview import monthly_status
from plenaria.rules import DEFAULT_RULES, Rules
from plenaria.sources.store import StoredTable
from plenaria.streaming.sinks import (
    RunningJob,
    commit_batch,
    start_foreach_batch,
    start_upsert_stream,
)


def stream_monthly_status(
    stored: DataFrame,
    output_dir: str,
    every: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> RunningJob:
    """Upsert each council's monthly event count and approval rate as events arrive."""
    monthly_df = monthly_status(clean_events(stored, rules.first_day))
    return start_upsert_stream(
        monthly_df, [*COUNCIL_KEY, "month_start"], output_dir, "months", every
    )


def stream_bill_status(
    stored: DataFrame,
    output_dir: str,
    every: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> RunningJob:
    """Upsert each bill's author, status and days in process, handling out-of-order events."""
    bills_df = bill_lifecycle(clean_events(stored, rules.first_day))
    return start_upsert_stream(bills_df, BILL_KEY, output_dir, "bills", every)


def stream_dedupe_events(
    stored: DataFrame, output_dir: str, every: str | None = None
) -> RunningJob:
    """Append the first event per bill and file, dropping duplicates however late they arrive.

    ``dropDuplicates`` detects new keys but keeps an arbitrary row within a batch. It is therefore
    applied to the keys only, and each batch then selects the lowest ``row_id`` for each new key.
    """
    table = StoredTable(stored.sparkSession, f"{output_dir}/events")
    events_df = stored.select(*EVENT_KEY, struct("*").alias("event"))
    new_keys_df = (
        stored.select(*EVENT_KEY).dropDuplicates().withColumn("is_new", lit(True))
    )

    def append_new_events(batch_df: DataFrame, commit_number: int) -> None:
        deduplicated_df = batch_df.groupBy(*EVENT_KEY).agg(
            min_by("event", "event.row_id").alias("event"),
            bool_or("is_new").alias("is_new"),
        )
        commit_batch(
            table, deduplicated_df.filter("is_new").select("event.*"), commit_number
        )

    combined_df = events_df.unionByName(new_keys_df, allowMissingColumns=True)
    return RunningJob(
        start_foreach_batch(combined_df, append_new_events, output_dir, every), table
    )
