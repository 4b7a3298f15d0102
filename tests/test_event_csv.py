"""Tests for reading and writing event CSVs, using synthetic valid and malformed rows."""

import csv
import datetime as dt
import random
from pathlib import Path

import pytest

from plenaria import labels
from plenaria.columns import EVENT_FIELDS
from plenaria.operators import cleaning
from plenaria.operators.cleaning import clean_events
from plenaria.operators.filters import Selection
from plenaria.plans import event_base, reports
from plenaria.sources import event_csv
from plenaria.sources.store import get_current_snapshot, read_output
from tests import made_up
from tests.support import read_csv_rows, settings, collect_sorted

HEADER = "Data Sessão,PL,Autor,Status,Votos,Presentes,Fonte"


def generate_random_fields(rng, alphabet):
    return ["".join(rng.choices(alphabet, k=rng.randrange(5))) for _ in EVENT_FIELDS]


def deliver(root, council, kind, *lines):
    (root / str(council)).mkdir(parents=True, exist_ok=True)
    (root / str(council) / f"{kind}.csv").write_bytes("\r\n".join(lines).encode())


@pytest.mark.parametrize("per_council", [False, True])
def test_round_trip_preserves_arbitrary_text_and_row_order(
    spark, tmp_path, per_council
):
    rng = random.Random(1)
    rows = [
        (i, i % 3, *generate_random_fields(rng, 'aé ,""\\\n\r\t#\0👏'))
        for i in range(600)
    ]
    csv_dir = str(tmp_path / "csv")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        stored_df = made_up.table(spark, "bill_events", rng.sample(rows, len(rows)))
        event_csv.write_event_csv(
            stored_df, csv_dir, ["row_id"], per_council=per_council
        )
    result_df = event_csv.read_event_csv(spark, csv_dir, per_council=per_council)
    assert [row[1:] for row in result_df.orderBy("council_id", "row_id").collect()] == [
        (council_id, *(field or None for field in fields))
        for _, council_id, *fields in sorted(rows, key=lambda row: row[1])
    ]


def test_parsing_well_formed_lines_matches_csv_module(spark):
    rng = random.Random(2)

    def format_field(field):
        skip_quoting = not set(field) & set(',"') and rng.random() < 0.7
        return field if skip_quoting else '"' + field.replace('"', '""') + '"'

    lines = [
        ",".join(map(format_field, generate_random_fields(rng, 'aé ,""\\\t#\0')))
        for _ in range(2000)
    ]
    rows = [(i, 1, "basic", line) for i, line in enumerate(lines)]
    lines_df = made_up.table(spark, "event_csv_lines", rows)
    assert collect_sorted(event_csv.parse_lines(lines_df)) == [
        (i, 1, *(field or None for field in fields))
        for i, fields in enumerate(csv.reader(lines))
    ]


def test_load_prefers_complete_file_and_quarantines_malformed_lines(spark, tmp_path):
    valid_line = '2025-03-07, 7/2025 ,Ana,"Adiado, com vista",N/A,"Rui ""Tatu"", Ana",'
    root = tmp_path / "delivered"
    deliver(root, 1, "basic", HEADER, valid_line.replace("Ana", "ignored"))
    deliver(
        *(
            root,
            1,
            "complete",
            made_up.BOM + HEADER,
            "",
            '2025-03-07,"a,b",c',
            HEADER,
            valid_line,
        ),
        *(
            valid_line + ",extra",
            valid_line + '"open',
            valid_line + 'a"b',
            valid_line.replace("2025-", "2015-"),
        ),
    )
    deliver(root, 2, "basic", HEADER, valid_line)
    deliver(root, 3, "basic", HEADER, valid_line)
    deliver(root, 3, "complete", HEADER)
    deliver(root, "backup2024", "complete", HEADER, valid_line)

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        result = event_base.load_csv_folder(spark, str(root), f"{tmp_path}/out")

    fields = (
        dt.date(2025, 3, 7),
        "7/2025",
        "Ana",
        "Adiado, com vista",
        "N/A",
        'Rui "Tatu", Ana',
    )
    assert collect_sorted(read_output(spark, f"{tmp_path}/out/events")) == [
        (4, 2, *fields, None, 2025, 3, "March", 1),
        (11, 1, *fields, None, 2025, 3, "March", 1),
    ]
    assert collect_sorted(result.stray_folders) == [(f"file:{root}/backup2024",)]
    assert collect_sorted(
        read_output(spark, f"{tmp_path}/out/malformed"), "line_no", "reason"
    ) == [
        (3, "expected 7 fields, found 3"),
        (6, "expected 7 fields, found 8"),
        (7, "a quote is unclosed or does not enclose a whole field"),
        (8, "a quote is unclosed or does not enclose a whole field"),
    ]


@pytest.mark.parametrize("per_council", [False, True])
def test_published_csv_loads_from_report_directory(spark, tmp_path, per_council):
    rows = [
        {"council_id": 2, "author": 'Rui "Tatu",\nNeto'},
        {
            "council_id": 1,
            "session_date": "2025-09-01",
            "bill_id": " 8/2025",
            "author": "",
        },
        {"council_id": 1},
    ]
    report_dir = tmp_path / "report 1, 100%"
    reports.publish_report(made_up.stored(spark, *rows), str(report_dir), per_council)
    (csv_dir,) = report_dir.glob(f"*/{event_csv.EVENT_CSV}")
    deliver(csv_dir, "council_id=old", "part-00000", "not an event")

    result = event_base.load_csv_folder(spark, str(report_dir), f"{tmp_path}/out")
    assert collect_sorted(
        result.events, "line_id", "council_id", "bill_id", "author"
    ) == [
        (1, 1, "7/2025", "Ana Reis"),
        (2, 1, "8/2025", None),
        (3, 2, "7/2025", 'Rui "Tatu",\nNeto'),
    ]
    assert result.malformed.isEmpty()
    assert result.stray_folders.first().folder.endswith("council_id=old")


def test_load_without_input_files_raises_descriptive_error(spark, tmp_path):
    for input_dir in (tmp_path, tmp_path / "missing"):
        with pytest.raises(FileNotFoundError, match="no event CSV"):
            event_csv.read_csv_lines(spark, str(input_dir))
    with pytest.raises(FileNotFoundError, match="no event CSV"):
        event_base.load_event_base(
            made_up.table(spark, "event_csv_lines", []), str(tmp_path)
        )


def test_report_csv_detail_and_summary_are_consistent(spark, tmp_path):
    rows = [{"bill_id": f"{n}/2025", "status": labels.UNIDENTIFIED} for n in range(15)]
    oldest_row = {
        "session_date": "2015-03-16",
        "bill_id": "99/2025",
        "status": labels.APPROVED,
    }
    stored_df = made_up.stored(
        spark, *rows, oldest_row, oldest_row, {"session_date": "sem data"}
    )

    snapshot_dir = reports.publish_report(stored_df, str(tmp_path), per_council=True)

    header, first_row, *other_rows = read_csv_rows(
        f"{snapshot_dir}/{event_csv.EVENT_CSV}/council_id=1"
    )
    assert (",".join(header), first_row[:2], len(other_rows)) == (
        HEADER,
        ["2015-03-16", "99/2025"],
        15,
    )
    assert read_output(spark, f"{tmp_path}/PLs").count() == 16
    assert [
        row[3] for row in collect_sorted(read_output(spark, f"{tmp_path}/Resumo"))
    ] == [
        *(
            "16",
            "16",
            "1",
            "16/03/2015",
            "07/03/2025",
            "3644",
            "1",
            "0",
            "0",
            "15",
            "6.2%",
        )
    ]


def test_empty_report_does_not_overwrite_previous_report(spark, tmp_path):
    reports.publish_report(made_up.stored(spark, {}), str(tmp_path))
    paths_before = sorted(tmp_path.rglob("*"))
    undated_df = made_up.stored(spark, {"session_date": ""})
    assert reports.publish_report(undated_df, str(tmp_path)) is None
    assert sorted(tmp_path.rglob("*")) == paths_before


def test_same_day_export_overwrites_previous_export(spark, tmp_path):
    rows = [{"author": author} for author in ("Éder", None, "Ana", "Zé")]
    events = clean_events(made_up.stored(spark, *rows))
    export_date = dt.date(2026, 2, 3)
    reports.export_view(events, str(tmp_path), export_date, Selection(authors=["Zé"]))
    reports.export_view(
        events, str(tmp_path), export_date, Selection(), "author", ascending=True
    )

    snapshot_dir = get_current_snapshot(spark, f"{tmp_path}/eventos_20260203")
    header, *lines = read_csv_rows(snapshot_dir)
    assert ",".join(header) == f"Câmara,{HEADER},Ano,Mês,Mês_Nome,Trimestre"
    assert [line[3] for line in lines] == ["Ana", "Zé", "Éder", ""]
    assert [path.name for path in tmp_path.iterdir()] == ["eventos_20260203"]


def test_large_export_is_split_into_small_files_preserving_order(spark, tmp_path):
    rows = [
        {"bill_id": f"{n}/2025", "attendees": "Ana Reis; " * 100} for n in range(300)
    ]
    events = clean_events(made_up.stored(spark, *rows))
    with settings(spark, {"spark.plenaria.pieceBytes": "10000"}):
        export_dir = reports.export_view(
            events, str(tmp_path), dt.date(2026, 1, 2), Selection()
        )
    file_sizes = [
        part.stat().st_size
        for part in Path(export_dir.removeprefix("file:")).glob("*.csv")
    ]
    assert max(file_sizes) < 20_000
    exported_rows = collect_sorted(
        reports.read_export(spark, export_dir), "position", "bill_id"
    )
    assert exported_rows == [(n + 1, f"{n}/2025") for n in range(300)]


def test_publish_ranks_only_candidate_duplicates(spark, tmp_path, monkeypatch):
    ranked_dfs = []
    first_per_key = cleaning.first_per_key
    monkeypatch.setattr(
        cleaning,
        "first_per_key",
        lambda *a: ranked_dfs.append(a[0]) or first_per_key(*a),
    )
    bill_ids = ["7/2024", "7/2024", None, None, *(f"{n}/2025" for n in range(200))]
    stored_df = made_up.stored(spark, *({"bill_id": bill_id} for bill_id in bill_ids))
    snapshot_dir = reports.publish_report(stored_df, str(tmp_path))
    detail_df = spark.read.parquet(f"{snapshot_dir}/{reports.DETAIL_TABLE}")
    assert collect_sorted(detail_df, "row_id") == [(n,) for n in (1, 3, *range(5, 205))]
    assert [df.count() for df in ranked_dfs] == [4]
