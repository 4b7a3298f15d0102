"""Streaming sinks that write to a ``StoredTable``, one commit per micro-batch.

The commit number is derived from the batch ID, so replaying a batch after a failure is idempotent.
Recent small commits are compacted periodically, without rewriting the rest of the table.
"""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from plenaria.sources.store import StoredTable

_COMMITS_BETWEEN_MERGES = 10


class RunningJob(NamedTuple):
    """A started streaming query and its target table."""

    query: StreamingQuery
    table: StoredTable

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read the table."""
        self.query.awaitTermination()
        return self.table.read()


def await_all(jobs: Sequence[RunningJob]) -> None:
    """Wait for all jobs to terminate, raising as soon as any of them fails."""
    while jobs:
        jobs = [job for job in jobs if not job.query.awaitTermination(timeout=1)]


def commit_batch(
    table: StoredTable, rows: DataFrame, number: int, compact_every: int | None = None
) -> None:
    """Commit a micro-batch to ``table`` and periodically compact the recent commits."""
    table.add(rows, number)
    if number % (compact_every or _COMMITS_BETWEEN_MERGES) == 0:
        table.merge_recent()


def start_foreach_batch(
    rows: DataFrame,
    commit_fn: Callable[[DataFrame, int], None],
    output_dir: str,
    every: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``commit_fn`` with each micro-batch and its commit number."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        rows.writeStream.outputMode(mode)
        .foreachBatch(lambda batch_df, batch_id: commit_fn(batch_df, batch_id + 1))
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def start_upsert_stream(
    aggregate_df: DataFrame,
    key: Sequence[str],
    output_dir: str,
    name: str,
    every: str | None,
    compact_every: int | None = None,
) -> RunningJob:
    """Start a query that upserts the changed rows of a streaming aggregate into table ``name``."""
    table = StoredTable(aggregate_df.sparkSession, f"{output_dir}/{name}", key)
    upsert_batch = partial(commit_batch, table, compact_every=compact_every)
    return RunningJob(
        start_foreach_batch(aggregate_df, upsert_batch, output_dir, every, "update"),
        table,
    )
