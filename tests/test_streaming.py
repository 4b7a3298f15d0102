"""Check that streaming output matches batch output regardless of batching, order and restarts."""

import datetime as dt
from functools import partial

import pytest

from plenaria.operators import bills, cleaning, extraction, overview
from plenaria.queries import inputs
from plenaria.sources.store import read_output
from plenaria.sources.tables import stream_table
from plenaria.streaming import events, sinks, transcripts
from tests import made_up
from tests.made_up import NOON
from tests.support import assert_same_rows, settings, collect_sorted

VIDEO_ID = "aaaaaaaaa_-"
WEEK = dt.timedelta(hours=168)
MICROSECOND = dt.timedelta(microseconds=1)


class StreamHarness:
    """Writes synthetic rows to source directories and restarts a streaming job after each batch."""

    def __init__(self, spark, base_dir, start, *tables):
        self.spark = spark
        self.folder = base_dir
        self.start = start
        self.tables = tables
        for table in tables:
            (base_dir / table).mkdir()

    def deliver(self, *rows_per_table):
        for table, rows in zip(self.tables, rows_per_table):
            if rows:
                df = made_up.table(self.spark, table, rows).coalesce(2)
                df.write.mode("append").parquet(f"{self.folder}/{table}")
        streams = [
            stream_table(self.spark, f"{self.folder}/{name}", name)
            for name in self.tables
        ]
        self.job = self.start(*streams, f"{self.folder}/out")
        return self.job.result()

    def forget_last_batch(self):
        """Simulate a crash between writing the last micro-batch and committing its checkpoint."""
        commits_dir = self.folder / "out" / "checkpoint" / "commits"
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink()

    def deliver_with_a_failure(self, rows):
        self.deliver(rows[:5])
        self.deliver(rows[5 : len(rows) // 2])
        self.forget_last_batch()
        return self.deliver(rows[len(rows) // 2 :])


@pytest.fixture(autouse=True)
def small_state_in_a_zone_whose_clocks_change_that_week(spark):
    conf = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.session.timeZone": "America/New_York",
    }
    with settings(spark, conf):
        yield


@pytest.mark.parametrize(
    ("start", "batch"),
    [
        (events.stream_monthly_status, overview.monthly_status),
        (events.stream_bill_status, bills.bill_lifecycle),
    ],
)
def test_aggregations_handle_out_of_order_rows(
    spark, odd_tables, odd_dir, tmp_path, start, batch
):
    harness = StreamHarness(spark, tmp_path, start, "bill_events")
    actual = harness.deliver_with_a_failure(odd_tables["bill_events"])
    assert_same_rows(actual.collect(), batch(inputs.events(spark, odd_dir)).collect())


def test_deduplication_keeps_first_event_per_key(spark, odd_tables, odd_dir, tmp_path):
    harness = StreamHarness(spark, tmp_path, events.stream_dedupe_events, "bill_events")
    rows = sorted(odd_tables["bill_events"])
    midpoint = len(rows) // 2
    actual = harness.deliver_with_a_failure(rows[:midpoint] + rows[midpoint:][::-1])
    expected = cleaning.dedupe_events(inputs.stored(spark, odd_dir)).collect()
    assert len(expected) < len(rows)
    assert_same_rows(actual.collect(), expected)


def test_extraction_appends_events_and_records_skipped_files(
    spark, odd_tables, odd_dir, tmp_path
):
    transcripts_df, roster, titles = inputs.read_extraction_inputs(spark, odd_dir)

    def start(stream, output_dir):
        return transcripts.stream_extract_events(stream, roster, titles, output_dir)

    harness = StreamHarness(spark, tmp_path, start, "transcripts")
    actual = harness.deliver_with_a_failure(odd_tables["transcripts"])
    sessions = extraction.parse_sessions(transcripts_df, roster, titles)
    assert_same_rows(
        actual.collect(), extraction.explode_session_events(sessions).collect()
    )
    assert_same_rows(
        read_output(spark, f"{tmp_path}/out/skipped").collect(),
        extraction.file_outcomes(sessions)
        .filter("outcome IN ('error', 'no_date')")
        .collect(),
    )


def test_late_transcript_is_counted_by_utc_event_date(spark, tmp_path):
    midnight = dt.datetime(2025, 3, 7, tzinfo=dt.UTC)
    text = "7 de março de 2025, PL 7/2025 👏"
    harness = StreamHarness(
        spark, tmp_path, transcripts.stream_intake_counts, "transcripts"
    )
    harness.deliver(
        [(1, 1, "a", midnight, text), (2, 1, "b", midnight + 52 * WEEK, "")]
    )
    daily_counts = harness.deliver(
        [(3, 1, "c", midnight, "PL 8/2025"), (4, 1, "d", midnight - MICROSECOND, None)]
    )
    assert collect_sorted(daily_counts) == [
        (dt.date(2025, 3, 6), 1, 1, 0, 0, 0),
        (dt.date(2025, 3, 7), 2, 0, 1, 2, len(text) + 9),
        (dt.date(2026, 3, 6), 1, 0, 0, 0, 0),
    ]


def make_pending_transcript(transcript_id, received_at, text=""):
    return (transcript_id, 1, f"video-{VIDEO_ID}.txt", received_at, text)


def fetch(page_id, fetched_at, title="07/03/2025"):
    return made_up.make_page_row(page_id, VIDEO_ID, title, fetched_at)


def test_title_join_matches_within_one_week_regardless_of_arrival_order(
    spark, tmp_path
):
    harness = StreamHarness(
        spark, tmp_path, transcripts.stream_title_dating, "transcripts", "video_pages"
    )
    far_future = NOON + 99 * WEEK
    early_pages = [fetch(1, NOON), fetch(2, NOON - MICROSECOND), fetch(9, far_future)]
    harness.deliver([make_pending_transcript(9, far_future)], early_pages)
    texts = {1: "", 2: None, 3: "1 de maio de 2025"}
    harness.deliver(
        [make_pending_transcript(i, NOON, text) for i, text in texts.items()], []
    )
    harness.forget_last_batch()
    late_pages = [
        fetch(1, NOON),
        fetch(3, NOON + WEEK),
        fetch(4, NOON + WEEK + MICROSECOND),
    ]
    matches = harness.deliver(
        [], [*late_pages, *late_pages, fetch(5, NOON, "sem data")]
    )
    assert collect_sorted(matches, "transcript_id", "page_id") == [
        (1, 1),
        (1, 3),
        (9, 9),
    ]


def test_title_dating_evicts_old_state_when_watermark_is_set(spark, tmp_path):
    start = partial(transcripts.stream_title_dating, max_disorder="1 day")
    harness = StreamHarness(spark, tmp_path, start, "transcripts", "video_pages")
    for week in (0, 10):
        received_at = NOON + week * WEEK
        matches = harness.deliver(
            [make_pending_transcript(week, received_at)],
            [fetch(week, received_at + WEEK)],
        )
    assert collect_sorted(matches, "transcript_id", "page_id") == [(0, 0), (10, 10)]
    state_sizes = [
        operator["numRowsTotal"]
        for operator in harness.job.query.lastProgress["stateOperators"]
    ]
    assert sorted(state_sizes) == [
        1,
        3,
    ], "only the last page, and the last transcript in its two periods"


def test_job_keeps_running_with_trigger_interval(spark, tmp_path):
    source_dir = f"{tmp_path}/events"
    made_up.stored(spark, {}).write.parquet(source_dir)
    stream = stream_table(spark, source_dir, "bill_events", files_per_batch=1)
    job = events.stream_monthly_status(
        stream, f"{tmp_path}/out", every="100 milliseconds"
    )
    try:
        job.query.processAllAvailable()
        made_up.stored(spark, {"row_id": 2}).write.mode("append").parquet(source_dir)
        job.query.processAllAvailable()
    finally:
        job.query.stop()
    assert collect_sorted(job.table.read(), "n_events") == [(2,)]


def test_append_sink_merges_commits_periodically(
    spark, odd_tables, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(sinks, "_COMMITS_BETWEEN_MERGES", 2)
    harness = StreamHarness(spark, tmp_path, events.stream_dedupe_events, "bill_events")
    actual = harness.deliver_with_a_failure(sorted(odd_tables["bill_events"]))
    expected = cleaning.dedupe_events(inputs.stored(spark, odd_dir))
    assert_same_rows(actual.collect(), expected.collect())
    assert len({file.rpartition("/")[0] for file in actual.inputFiles()}) == 2


def test_upsert_sink_compacts_periodically(spark, tmp_path):
    def start(stream, output_dir):
        counts = stream.groupBy("council_id").count()
        return sinks.start_upsert_stream(
            counts, ["council_id"], output_dir, "n", None, compact_every=2
        )

    harness = StreamHarness(spark, tmp_path, start, "roster")
    harness.deliver([(1, 1, "a", []), (2, 2, "b", [])])
    actual = harness.deliver([(3, 1, "c", [])])
    assert collect_sorted(actual) == [(1, 2), (2, 1)]
    assert all("-full-" in file for file in actual.inputFiles())
