"""Streaming jobs over transcripts."""

import datetime as dt
import math
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    isnotnull,
    isnull,
    length,
    lit,
    make_interval,
    unix_seconds,
    zeroifnull,
)

from plenaria.functions.bills import build_mention_pattern
from plenaria.functions.dates import extract_spoken_date, to_utc_date
from plenaria.operators import dating, extraction
from plenaria.operators.aliases import build_alias_index
from plenaria.rules import DEFAULT_RULES, Rules
from plenaria.scale.scratch import materialize
from plenaria.sources.store import StoredTable
from plenaria.streaming.sinks import (
    RunningJob,
    commit_batch,
    start_foreach_batch,
    start_upsert_stream,
)


def stream_extract_events(
    transcripts: DataFrame,
    roster: DataFrame,
    titles: DataFrame,
    output_dir: str,
    every: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> RunningJob:
    """Extract events from incoming transcripts and append them to the ``events`` table.

    ``roster`` and ``titles`` are static. Transcripts that are unreadable or cannot be dated are
    recorded in the ``skipped`` table.
    """
    events_table = StoredTable(transcripts.sparkSession, f"{output_dir}/events")
    skipped_table = StoredTable(transcripts.sparkSession, f"{output_dir}/skipped")
    static_lookups = build_alias_index(roster).stored(), materialize(titles)

    def process_batch(batch_df: DataFrame, commit_number: int) -> None:
        sessions_df = extraction.parse_sessions(
            batch_df, *static_lookups, rules
        ).persist()
        try:
            commit_batch(
                events_table,
                extraction.explode_session_events(sessions_df),
                commit_number,
            )
            outcomes_df = extraction.file_outcomes(sessions_df)
            commit_batch(
                skipped_table,
                outcomes_df.filter(col("outcome") != extraction.PROCESSED),
                commit_number,
            )
        finally:
            sessions_df.unpersist()

    return RunningJob(
        start_foreach_batch(transcripts, process_batch, output_dir, every), events_table
    )


def stream_intake_counts(
    transcripts: DataFrame,
    output_dir: str,
    every: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> RunningJob:
    """Upsert transcript counts and data quality metrics per UTC arrival date.

    The state is one row per day, so no watermark is needed and late rows are always counted.
    """
    daily_df = transcripts.groupBy(
        to_utc_date("received_at").alias("received_day")
    ).agg(
        count("*").alias("n_transcripts"),
        count_if(isnull("text")).alias("n_unreadable"),
        count(extract_spoken_date("text", rules)).alias("n_body_dated"),
        count_if(col("text").rlike(build_mention_pattern(rules))).alias("n_with_bills"),
        zeroifnull(F.sum(length("text"))).alias("n_chars"),
    )
    return start_upsert_stream(daily_df, ["received_day"], output_dir, "days", every)


def stream_title_dating(
    transcripts: DataFrame,
    pages: DataFrame,
    output_dir: str,
    every: str | None = None,
    rules: Rules = DEFAULT_RULES,
    max_wait: dt.timedelta = dt.timedelta(hours=168),
    max_disorder: str | None = None,
) -> RunningJob:
    """Join transcripts without a spoken date to each dated page fetched within ``max_wait``.

    By default all undated transcripts and dated pages stay in state, so the two streams may arrive
    in any order. Set ``max_disorder`` (such as "1 day") to apply a watermark with that delay to
    both streams: state then expires, but a row that arrives later than that may miss its match.
    """
    undated_df = dating.filter_awaiting_title(transcripts, rules).select(
        "transcript_id", "video_id", "received_at"
    )
    dated_pages_df = (
        dating.with_title_date(dating.parse_video_pages(pages, rules), rules)
        .filter(isnotnull("title_date"))
        .select(
            "page_id", col("video_id").alias("page_video"), "fetched_at", "title_date"
        )
    )
    if max_disorder:
        undated_df = undated_df.withWatermark("received_at", max_disorder)
        dated_pages_df = dated_pages_df.withWatermark("fetched_at", max_disorder)
    matches_df = _join_pages_within_window(
        undated_df, dated_pages_df.dropDuplicates(["page_id", "fetched_at"]), max_wait
    )
    table = StoredTable(transcripts.sparkSession, f"{output_dir}/matches")
    append_batch = partial(commit_batch, table)
    return RunningJob(
        start_foreach_batch(matches_df, append_batch, output_dir, every), table
    )


def _join_pages_within_window(
    undated_df: DataFrame, pages: DataFrame, max_wait: dt.timedelta
) -> DataFrame:
    """Join each transcript to its video's pages fetched up to ``max_wait`` after it was received.

    Timestamps are bucketed by ``max_wait``, so a match is in the transcript's bucket or the next.
    Adding the bucket to the join key reduces skew from repeatedly ingested videos, and compares
    each transcript only with fetches that are close in time.
    """

    def time_bucket(timestamp_col: str) -> Column:
        return floor(unix_seconds(timestamp_col) / math.ceil(max_wait.total_seconds()))

    candidate_bucket = explode(
        array(time_bucket("received_at"), time_bucket("received_at") + 1)
    )
    # Use seconds, because Spark adds whole days in local time, which daylight saving time shifts.
    deadline = col("received_at") + make_interval(secs=lit(max_wait.total_seconds()))
    matches_df = undated_df.withColumn("period", candidate_bucket).join(
        pages.withColumn("page_period", time_bucket("fetched_at")),
        expr("video_id = page_video AND period = page_period")
        & col("fetched_at").between(col("received_at"), deadline),
    )
    return matches_df.select("transcript_id", "page_id", "video_id", "title_date")
