"""Tests for jobs that modify stored events, using synthetic transcripts."""

import pytest
from pyspark.sql.functions import col

from plenaria import labels
from plenaria.operators import quality
from plenaria.operators.dating import title_dates
from plenaria.operators.extraction import parse_sessions, explode_session_events
from plenaria.plans import event_base, extraction
from plenaria.scale.scratch import materialize
from plenaria.sources import filesystem
from plenaria.sources.store import read_output
from tests import made_up
from tests.made_up import NOON
from tests.support import collect_sorted

DATE_PREFIX = "9 de maio de 2025. "
GAP = "." * 600
TRANSCRIPT_ROWS = [
    (
        1,
        1,
        "a.txt",
        NOON,
        f"{DATE_PREFIX}PL 1/2025 da vereadora Ana{GAP}PL 2/2025 da vereadora Ana",
    ),
    (
        2,
        1,
        "a.txt",
        NOON,
        f"{DATE_PREFIX}PL 2/2025 do vereador José{GAP}PL 3/2025 do vereador José",
    ),
    (3, 1, "a.txt", NOON, "PL 4/2025 da vereadora Ana, sem data"),
    (4, 1, "b.txt", NOON, f"{DATE_PREFIX}Nenhum projeto."),
    (5, 1, "c.txt", NOON, None),
]
EXISTING_EVENTS = [
    {"source_file": "a.txt", "bill_id": "1/2025", "author": "primeiro"},
    {"source_file": "a.txt", "bill_id": "1/2025", "author": "repetido"},
    {"source_file": "b.txt", "author": "em b"},
    {"source_file": "c.txt", "author": "em c"},
    {"source_file": None, "bill_id": None, "author": "sem chave"},
]


@pytest.fixture(scope="module")
def tables(spark):
    titles = title_dates(made_up.table(spark, "video_pages", []))
    return (
        made_up.table(spark, "transcripts", TRANSCRIPT_ROWS),
        made_up.roster(spark),
        titles,
    )


@pytest.fixture(scope="module")
def sessions(tables):
    return materialize(parse_sessions(*tables))


def test_rebuild_keeps_first_load_per_bill_and_skips_empty_overwrite(
    spark, tables, tmp_path
):
    transcripts, roster, titles = tables
    assert extraction.rebuild_events(*tables, str(tmp_path))[1:] == (3, 1)
    empty_result = extraction.rebuild_events(
        transcripts, roster.limit(0), titles, str(tmp_path)
    )
    assert empty_result[1:] == (0, 0)
    assert collect_sorted(
        read_output(spark, str(tmp_path)), "bill_id", "transcript_id", "author"
    ) == [
        ("1/2025", 1, "Ana Reis"),
        ("2/2025", 1, "Ana Reis"),
        ("3/2025", 2, "José Lima"),
    ]


def test_merge_inserts_only_new_keys_and_is_idempotent(spark, sessions, tmp_path):
    event_store = event_base.EventBase(spark, str(tmp_path))
    stored_df = made_up.stored(spark, *EXISTING_EVENTS)
    assert event_store.merge(stored_df) == (4, 1)
    assert event_store.merge(explode_session_events(sessions)) == (2, 2)
    assert event_store.merge(explode_session_events(sessions)) == (0, 4)
    assert event_store.merge(stored_df) == (0, 5)
    assert collect_sorted(
        event_store.with_origin(), "source_file", "bill_id", "author", "origin"
    ) == [
        (None, None, "sem chave", "stored"),
        ("a.txt", "1/2025", "primeiro", "stored"),
        ("a.txt", "2/2025", "Ana Reis", "extracted"),
        ("a.txt", "3/2025", "José Lima", "extracted"),
        ("b.txt", "7/2025", "em b", "stored"),
        ("c.txt", "7/2025", "em c", "stored"),
    ]


def test_backfill_atomically_replaces_events_by_source_file(
    spark, sessions, tmp_path, monkeypatch
):
    event_store = event_base.EventBase(spark, str(tmp_path))
    event_store.load(made_up.stored(spark, *EXISTING_EVENTS))
    rows_before = collect_sorted(event_store.table.read())

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(filesystem, "touch", raise_interrupted)
        event_store.replace_files(sessions)
    assert collect_sorted(event_store.table.read()) == rows_before

    assert event_store.replace_files(sessions) == (2, 3, 2)
    assert event_store.replace_files(sessions) == (2, 2, 2)
    assert collect_sorted(
        event_store.table.read(), "row_id", "transcript_id", "session_date", "bill_id"
    ) == [
        (None, 2, "2025-05-09", "2/2025"),
        (None, 2, "2025-05-09", "3/2025"),
        (4, None, "2025-03-07", "7/2025"),
        (5, None, "2025-03-07", None),
    ]


def test_interrupted_extraction_resumes_without_data_loss_or_duplicates(
    tables, sessions, tmp_path
):
    transcripts, roster, titles = tables

    def create_job():
        return extraction.IncrementalExtraction(roster, titles, str(tmp_path))

    create_job().run(transcripts.filter(col("transcript_id").isin(2, 5)))
    interrupted_job = create_job()
    pending_df = interrupted_job.read_pending(transcripts)
    assert collect_sorted(pending_df, "transcript_id") == [(1,), (3,), (4,)]
    interrupted_job.store_events(pending_df)

    for _ in range(2):
        job = create_job()
        job.run(transcripts)
        assert collect_sorted(job.events.read()) == collect_sorted(
            explode_session_events(sessions)
        )
        assert collect_sorted(job.progress()) == [
            (1, 2, "processed", 2),
            (2, 1, "processed", 2),
            (3, 2, "no_date", 0),
            (4, 2, "processed", 0),
            (5, 1, "error", 0),
        ]


def test_invalid_rows_are_quarantined_unchanged_with_all_violations(spark, tmp_path):
    stored_df = made_up.stored(
        spark,
        {"status": f"\xa0{labels.REJECTED}\t"},
        {"bill_id": " 7/2025", "session_date": "2031-01-01"},
        dict.fromkeys(["session_date", "bill_id", "author", "status", "source_file"]),
    )
    audit = event_base.validate_event_base(stored_df, str(tmp_path))
    null_violations = [
        "bad_date",
        "bad_bill",
        "missing_author",
        "unknown_status",
        "missing_source",
    ]
    assert collect_sorted(audit.quarantine, "row_id", "bill_id", "broken_rules") == [
        (2, " 7/2025", ["date_out_of_range", "repeated_key"]),
        (3, None, null_violations),
    ]
    assert audit.rule_counts == dict.fromkeys(
        [*null_violations, "date_out_of_range", "repeated_key"], 1
    )


def test_validation_joins_only_candidate_duplicates(spark, monkeypatch):
    join_row_counts = []
    original_lookup = quality.lookup
    monkeypatch.setattr(
        quality,
        "lookup",
        lambda *a: join_row_counts.append(a[0].count()) or original_lookup(*a),
    )
    bill_ids = ["7/2024", " 7/2024", None, None, *(f"{n}/2025" for n in range(200))]
    invalid_df = quality.find_invalid_events(
        made_up.stored(spark, *({"bill_id": b} for b in bill_ids))
    )
    expected = [
        (2, "repeated_key"),
        (3, "bad_bill"),
        (4, "bad_bill"),
        (4, "repeated_key"),
    ]
    assert (
        collect_sorted(quality.explode_violations(invalid_df), "row_id", "rule_name")
        == expected
    )
    assert join_row_counts == [4]
