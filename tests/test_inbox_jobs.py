"""Tests for jobs that read directories on disk, using synthetic valid and corrupt files."""

import datetime as dt
import errno
import os
from unittest import mock

import pyarrow as pa
import pytest
from pyarrow import fs

from plenaria import labels
from plenaria.operators.dating import title_dates
from plenaria.operators.inbox import scan_transcripts
from plenaria.plans import archive, extraction
from plenaria.sources import folders
from plenaria.sources.folders import read_files
from plenaria.sources.store import read_output
from tests import made_up
from tests.made_up import BOM, NOON
from tests.support import read_csv_rows, collect_sorted

VIDEO_ID = "aaaaaaaaa_-"
SESSION_TEXT = (
    "Em 9 de maio de 2025, chamada dos vereadores: Éder, Ana. Hino.\r\n"
    f"PL 8/2025 da vereadora Ana, aprovado{'.' * 3000}\r"
    "PL 7/2025 do vereador José.\r\nPL 9/2025"
)
FILES = {
    "1/sessão+1, 100%25: [a].txt": SESSION_TEXT.encode(),
    f"1/video-{VIDEO_ID}.txt": b"PL 1/2024 da vereadora Zilda, rejeitado",
    "1/_sem data.txt": f"{BOM}a\r\nb\rc".encode(),
    "1/.vazio.txt": b"",
    "1/latin.txt": "sessão".encode("latin-1"),
    "1/ATA.TXT": SESSION_TEXT.encode(),
    "1/antigas.txt/ata.txt": SESSION_TEXT.encode(),
    "2/notas.md": b"#",
    "not a council/ata.txt": SESSION_TEXT.encode(),
    "solto.txt": SESSION_TEXT.encode(),
}


def write_files(root, files):
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
        os.utime(root / name, (NOON.timestamp(), NOON.timestamp()))
    return str(root)


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "caixa de entrada" / "3").mkdir(parents=True)
    return write_files(tmp_path / "caixa de entrada", FILES)


@pytest.fixture
def titles(spark):
    page_row = made_up.make_page_row(1, VIDEO_ID, "Sessão 02/01/24")
    return title_dates(made_up.table(spark, "video_pages", [page_row]))


def test_stores_all_top_level_transcripts_in_council_directories(
    spark, inbox, tmp_path
):
    transcripts = archive.store_transcripts(spark, inbox, f"{tmp_path}/texts")
    assert collect_sorted(
        transcripts, "council_id", "source_file", "text", "error"
    ) == [
        (1, ".vazio.txt", "", None),
        (1, "_sem data.txt", f"{BOM}a\nb\nc", None),
        (1, "latin.txt", None, "the file is not valid UTF-8"),
        (1, "sessão+1, 100%25: [a].txt", "\n".join(SESSION_TEXT.splitlines()), None),
        (1, f"video-{VIDEO_ID}.txt", "PL 1/2024 da vereadora Zilda, rejeitado", None),
    ]


def test_reports_file_deleted_after_listing(spark, tmp_path):
    files_df = read_files(
        spark, write_files(tmp_path, {"1/a.txt": b"a", "1/b.txt": b"b"})
    )
    (tmp_path / "1/a.txt").unlink()
    assert collect_sorted(scan_transcripts(files_df), "text", "error") == [
        (None, f"the file could not be read: {os.strerror(errno.ENOENT)}"),
        ("b", None),
    ]


def test_all_three_jobs_report_invalid_filenames_and_read_errors(
    spark, titles, tmp_path
):
    latin1_name = os.fsdecode("1/sessão.txt".encode("latin-1"))
    inbox = write_files(
        tmp_path / "inbox", {"1/ata.txt": SESSION_TEXT.encode(), latin1_name: b"a"}
    )
    (tmp_path / "inbox/1/loop.txt").symlink_to("loop.txt")
    expected_errors = [
        ("loop.txt", f"the file could not be read: {os.strerror(errno.ELOOP)}"),
        ("sess\\xe3o.txt", "the file's name is not valid UTF-8"),
    ]
    transcripts = archive.store_transcripts(spark, inbox, f"{tmp_path}/texts")
    assert collect_sorted(transcripts, "source_file", "error") == [
        ("ata.txt", None),
        *expected_errors,
    ]
    roster = made_up.roster(spark)
    problems_df = archive.diagnose_folders(spark, inbox, roster).problems
    assert collect_sorted(problems_df, "file_name", "error") == expected_errors
    result = extraction.run_extraction(inbox, roster, titles, f"{tmp_path}/out")
    assert collect_sorted(result.outcomes, "outcome", "n_bills") == [
        ("error", 0)
    ] * 2 + [("processed", 2)]


def test_retries_failed_read_before_reporting_error(monkeypatch):
    monkeypatch.setattr(folders.time, "sleep", lambda seconds: None)
    mock_fs = mock.Mock()
    timeout_error = OSError("the store timed out")
    mock_fs.open_input_stream.side_effect = [
        timeout_error,
        pa.BufferReader(b"a"),
        *[timeout_error] * 3,
    ]
    assert folders.read_file(mock_fs, "a.txt") == (b"a", None)
    assert folders.read_file(mock_fs, "a.txt") == (
        None,
        f"the file could not be read: {timeout_error}",
    )


def test_lists_directory_in_bounded_batches(tmp_path, monkeypatch):
    monkeypatch.setattr(folders, "_ENTRIES_PER_BATCH", 4)
    write_files(tmp_path, {f"1/{i}.txt": b"" for i in range(10)})
    local_fs = fs.LocalFileSystem()
    fake_remote_fs = fs.SubTreeFileSystem(str(tmp_path), local_fs)
    for filesystem, directory in [(local_fs, f"{tmp_path}/1"), (fake_remote_fs, "1")]:
        assert [
            batch.num_rows for batch in folders.list_dir(filesystem, directory)
        ] == [4, 4, 2]


def test_diagnosis_reports_missing_folders_missing_transcripts_and_unreadable_files(
    spark, inbox
):
    councils_df = spark.createDataFrame([(1,), (4,), (4,)], "council_id BIGINT")
    diagnosis = archive.diagnose_folders(spark, inbox, councils_df)
    assert collect_sorted(diagnosis.problems, "council_id", "file_name", "problem") == [
        (1, "latin.txt", "unreadable_file"),
        (2, None, "no_transcripts"),
        (3, None, "no_transcripts"),
        (4, None, "missing_folder"),
    ]
    stats_by_file = {row.file_name: row[2:] for row in diagnosis.files.collect()}
    assert stats_by_file[".vazio.txt"] == (True, 0, 6, 5, True, 0, "")
    assert stats_by_file["latin.txt"] == (True, 6, 6, 5, False, None, None)
    assert stats_by_file["notas.md"] == (False, 1, 1, 0, None, None, None)


def test_missing_inbox_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="does not exist"):
        read_files(spark, f"{tmp_path}/missing")


def test_extraction_writes_csv_report_and_audit_tables(spark, inbox, titles, tmp_path):
    output_dir = f"{tmp_path}/out"
    result = extraction.run_extraction(inbox, made_up.roster(spark), titles, output_dir)

    session_fields = ["N/A", "Ana Reis, Éder Sá", "sessão+1, 100%25: [a].txt"]
    video_fields = ["N/A", labels.NO_ROLL_CALL, f"video-{VIDEO_ID}.txt"]
    assert read_csv_rows(f"{result.folder}/events_csv") == [
        [
            "Câmara",
            "Data Sessão",
            "PL",
            "Autor",
            "Status",
            "Votos",
            "Presentes",
            "Fonte",
        ],
        ["1", "2024-01-02", "1/2024", "Zilda Prado", labels.REJECTED, *video_fields],
        ["1", "2025-05-09", "8/2025", "Ana Reis", labels.APPROVED, *session_fields],
        [
            "1",
            "2025-05-09",
            "7/2025",
            "José Lima",
            labels.UNIDENTIFIED,
            *session_fields,
        ],
    ]
    assert collect_sorted(read_output(spark, f"{output_dir}/run_totals")) == [
        (council_id, 2, 2, 1, 1, 1, 3, 1) for council_id in (None, 1)
    ]
    expected_counts = {"PLs": 3, "Resumo": 11, "file_outcomes": 5, "files_per_date": 2}
    assert {
        name: read_output(spark, f"{output_dir}/{name}").count()
        for name in expected_counts
    } == expected_counts


def test_extraction_without_events_preserves_previous_output(
    spark, inbox, titles, tmp_path
):
    output_dir = tmp_path / "out"
    extraction.run_extraction(inbox, made_up.roster(spark), titles, str(output_dir))
    paths_before = sorted(output_dir.rglob("*"))
    result = extraction.run_extraction(
        inbox, made_up.roster(spark).limit(0), titles, str(output_dir)
    )
    assert (result.folder, result.outcomes.count()) == (None, 5)
    assert sorted(output_dir.rglob("*")) == paths_before


def test_late_arriving_title_yields_events_exactly_once_across_failure_and_rerun(
    spark, tmp_path
):
    rows = [
        (
            1,
            1,
            f"video-{VIDEO_ID}.txt",
            NOON,
            "PL 1/2024 da vereadora Zilda, rejeitado",
        ),
        (2, 1, "ata.txt", NOON, "9 de maio de 2025. PL 8/2025 da vereadora Ana"),
        (3, 1, "sem video.txt", NOON, "PL 9/2025 da vereadora Ana"),
    ]
    transcripts = made_up.table(spark, "transcripts", rows)
    roster = made_up.roster(spark)
    pages = made_up.table(
        spark,
        "video_pages",
        [made_up.make_page_row(1, VIDEO_ID, "Sessão 02/01/24")] * 2,
    )
    extraction.IncrementalExtraction(roster, pages.limit(0), str(tmp_path)).run(
        transcripts
    )

    job = extraction.IncrementalExtraction(roster, pages, str(tmp_path))
    with mock.patch.object(job, "record_finished", side_effect=InterruptedError):
        with pytest.raises(InterruptedError):
            job.retry_undated()
    assert job.retry_undated() == (1, 1, 1)
    paths_before = sorted(tmp_path.rglob("*"))
    assert job.retry_undated() == (0, 0, 1)
    assert sorted(tmp_path.rglob("*")) == paths_before
    assert collect_sorted(job.events_by_run(), "bill_id", "session_date", "run_no") == [
        ("1/2024", dt.date(2024, 1, 2), 2),
        ("8/2025", dt.date(2025, 5, 9), 1),
    ]
    assert collect_sorted(job.progress(), "outcome") == [
        ("no_date",),
        ("processed",),
        ("processed",),
    ]


def test_archive_upsert_keeps_latest_readable_version(spark, tmp_path):
    hour = dt.timedelta(hours=1)
    existing_rows = [
        (1, 1, "older.txt", NOON - hour, "archive"),
        (2, 1, "tied.txt", NOON, "archive"),
        (3, 1, "newer.txt", NOON + hour, "first load"),
        (4, 1, "newer.txt", NOON + hour, "second load"),
        (5, 1, "broken.txt", NOON - hour, "archive"),
        (6, 1, "was unreadable.txt", NOON + hour, None),
    ]
    files = {f"1/{name}": b"inbox" for _, _, name, _, _ in existing_rows} | {
        "1/broken.txt": b"\xff"
    }
    inbox_df = read_files(spark, write_files(tmp_path / "inbox", files))
    transcript_archive = archive.TranscriptArchive(spark, f"{tmp_path}/archive")
    transcript_archive.load(made_up.table(spark, "transcripts", existing_rows))

    assert collect_sorted(transcript_archive.merge(inbox_df), "source_file") == [
        ("broken.txt",)
    ]
    expected = [
        ("broken.txt", "archive", "kept"),
        ("newer.txt", "second load", "kept"),
        ("older.txt", "inbox", "updated"),
        ("tied.txt", "inbox", "updated"),
        ("was unreadable.txt", "inbox", "inserted"),
    ]
    assert (
        collect_sorted(
            transcript_archive.table.read(), "source_file", "text", "change_kind"
        )
        == expected
    )
    rows_after_first_merge = collect_sorted(transcript_archive.table.read())
    assert [row[0] > 6 for row in rows_after_first_merge] == [
        False,
        False,
        True,
        True,
        True,
    ]
    transcript_archive.merge(inbox_df)
    assert collect_sorted(transcript_archive.table.read()) == rows_after_first_merge


def test_reads_files_lazily_in_bounded_batches(tmp_path):
    contents = {f"1/{n}.txt": bytes([65 + n]) * 400_000 for n in range(10)}
    write_files(tmp_path, contents)
    paths = [f"{tmp_path}/{name}" for name in contents]
    listing = pa.record_batch({"path": paths, "problem": pa.nulls(10, pa.string())})
    with mock.patch.object(
        folders, "read_file", wraps=folders.read_file
    ) as read_file_spy:
        batches = folders.read_listed_files(fs.LocalFileSystem(), listing)
        first_batch = next(batches)
        assert read_file_spy.call_count == len(first_batch) == 3
        result = pa.Table.from_batches([first_batch, *batches]).to_pydict()
    assert result == {
        "path": paths,
        "content": list(contents.values()),
        "problem": [None] * 10,
    }
