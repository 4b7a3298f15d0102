"""End-to-end tests that chain CLI commands on synthetic council data."""

import re

import pytest

from plenaria.cli import main
from plenaria.sources.store import get_current_snapshot, read_output
from tests import made_up
from tests.support import read_csv_rows, settings, collect_sorted

SESSION_TEXT = "9 de maio de 2031. PL 7/2031 da vereadora Ana, aprovado."


@pytest.fixture
def run(spark, tmp_path):
    """Yield a CLI runner that expands ``~`` to a temporary directory with sample inputs."""
    (tmp_path / "inbox" / "1").mkdir(parents=True)
    (tmp_path / "inbox" / "1" / "nova.txt").write_text(SESSION_TEXT, encoding="utf-8")
    tables = {
        "roster": made_up.roster(spark),
        "pages": made_up.table(spark, "video_pages", []),
        "transcripts": made_up.transcripts(spark, SESSION_TEXT),
        "events": made_up.stored(spark, {"author": "Zé"}, {"author": "Zé"}),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{tmp_path}/{name}")
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        yield lambda command: main(command.replace("~", str(tmp_path)).split())


SOURCE_ARGS = "--roster ~/roster --pages ~/pages --term 2025 2032"


def test_diagnose_extract_load_and_export(spark, run, tmp_path):
    run("diagnose --inbox ~/inbox --roster ~/roster --output ~/diagnosis")
    run(f"extract --inbox ~/inbox {SOURCE_ARGS} --output ~/report")
    run("load --csv ~/report/events_csv --output ~/loaded")
    assert collect_sorted(
        read_output(spark, f"{tmp_path}/loaded/events"), "bill_id"
    ) == [("7/2031",)]
    run(
        "export --events ~/report/PLs --output ~ --day 2031-06-01 --last-days 30 --bill ^7/"
    )
    _, row = read_csv_rows(get_current_snapshot(spark, f"{tmp_path}/eventos_20310601"))
    assert row[:4] == ["1", "2031-05-09", "7/2031", "Ana Reis"]
    assert collect_sorted(
        read_output(spark, f"{tmp_path}/diagnosis/files"), "preview"
    ) == [(SESSION_TEXT,)]


def test_merge_and_refresh_dashboard(spark, run, tmp_path):
    run(
        f"merge --events ~/events --transcripts ~/transcripts {SOURCE_ARGS} --output ~/base"
    )
    run("refresh --events ~/base --output ~/dashboard")
    headline_df = read_output(spark, f"{tmp_path}/dashboard/headline")
    assert collect_sorted(
        headline_df, "n_events", "approval_pct", "top_first_name"
    ) == [(2, 50.0, "Ana")]


def test_upsert_backfill_and_validate(spark, run, tmp_path):
    run("upsert --transcripts ~/transcripts --inbox ~/inbox --output ~/archive")
    run(
        f"backfill --events ~/events --transcripts ~/archive {SOURCE_ARGS} --output ~/base"
    )
    run("validate --events ~/base --output ~/quarantine")
    assert collect_sorted(
        read_output(spark, f"{tmp_path}/quarantine"), "source_file", "broken_rules"
    ) == [
        (file, ["date_out_of_range", "bad_bill"]) for file in ("ata-0.txt", "nova.txt")
    ]


def test_incremental_extraction_round_trips_through_published_report(
    spark, run, tmp_path
):
    run(f"extract-new --transcripts ~/transcripts {SOURCE_ARGS} --output ~/new")
    run(f"retry-undated {SOURCE_ARGS} --output ~/new")
    run("publish --events ~/new/events --output ~/report")
    run("load --csv ~/report --output ~/loaded")
    run("refresh --events ~/loaded/events --output ~/dashboard")
    loaded_df = read_output(spark, f"{tmp_path}/loaded/events")
    assert collect_sorted(loaded_df, "line_id", "bill_id", "month_name") == [
        (1, "7/2031", "May")
    ]
    assert collect_sorted(
        read_output(spark, f"{tmp_path}/dashboard/headline"), "n_approved"
    ) == [(1,)]


def test_commands_accept_author_bill_and_search_options(spark, run, tmp_path):
    rows = [
        {"author": "Zé", "session_date": "2025-01-01"},
        {"author": "Zé", "bill_id": "8/2025"},
        {"author": "Lia"},
        {"author": "Zé", "council_id": 2},
    ]
    made_up.stored(spark, *rows).write.parquet(f"{tmp_path}/bill_events.parquet")

    def run_and_collect(command, table, *columns):
        run(f"{command} --output ~/answer")
        return collect_sorted(
            read_output(spark, f"{tmp_path}/answer/{table}"), *columns
        )

    page_suffix = "-page --events ~/bill_events.parquet --council 1"
    assert run_and_collect(
        f"author{page_suffix} --last-days 30 --author Zé", "events", "row_id"
    ) == [(2,)]
    assert run_and_collect(
        f"bill{page_suffix} --bill-id 8/2025", "history", "row_id"
    ) == [(2,)]
    search_results = run_and_collect(
        f"bill{page_suffix} --search ^li", "history", "row_id", "found_by"
    )
    assert search_results == [(1, "search"), (3, "search")]
    assert run_and_collect(
        "query search_summary --data ~ --search ^8/", "", "bill_id"
    ) == [("8/2025",)]
    assert run_and_collect(
        "query filter_events --data ~ --authors Lia", "", "row_id"
    ) == [(3,)]
    assert run_and_collect(
        "query author_bills --data ~ --author Lia", "", "row_id"
    ) == [(3,)]
    assert run_and_collect(
        "query bill_timeline --data ~ --bill-id 8/2025", "", "row_id"
    ) == [(2,)]
    with pytest.raises(SystemExit, match="top_authors takes no term"):
        run("query top_authors --data ~ --search x")


def test_query_with_output_persists_model(run, odd_dir, tmp_path):
    run(f"query learned_status --data {odd_dir} --output ~/learned")
    assert list(tmp_path.glob("learned/job/*/model/metadata"))


def test_rebuild_and_headlines_process_full_archive(spark, run, tmp_path):
    run(f"rebuild --transcripts ~/transcripts {SOURCE_ARGS} --output ~/rebuilt")
    run(f"headlines --transcripts ~/transcripts {SOURCE_ARGS} --output ~/figures")
    assert collect_sorted(read_output(spark, f"{tmp_path}/rebuilt"), "author") == [
        ("Ana Reis",)
    ]
    assert collect_sorted(
        read_output(spark, f"{tmp_path}/figures/headline"), "n_approved"
    ) == [(1,)]


def test_streaming_commands_process_available_data(spark, run, tmp_path):
    run("follow-events --events ~/events --output ~/live")
    run(f"follow-transcripts --transcripts ~/transcripts {SOURCE_ARGS} --output ~/live")
    for (
        table
    ) in (
        "base/events monthly/months status/bills intake/days extraction/events".split()
    ):
        assert read_output(spark, f"{tmp_path}/live/{table}").count() == 1


def test_help_lists_query_descriptions(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert re.search(
        r"top_authors +Each council's ten most active", capsys.readouterr().out
    )


def test_prints_query_result_and_reports_invalid_input(run, odd_dir, capsys):
    run(f"query quality_score --data {odd_dir}")
    assert "quality_pct" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="there is no table at"):
        run("publish --events ~/missing --output ~/report")
    with pytest.raises(SystemExit, match="not a regular expression"):
        run("refresh --events ~/events --bill (7 --output ~/dashboard")
