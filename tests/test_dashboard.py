"""Tests for cleaning, filters and metrics on synthetic events that are easy to verify by hand."""

from datetime import date

import pytest

from plenaria import labels
from plenaria.operators import bills, filters, overview, partnerships, views
from plenaria.operators.cleaning import clean_events
from plenaria.operators.filters import Selection
from plenaria.plans import dashboard
from plenaria.sources.store import read_output
from tests import made_up
from tests.support import recorded_shuffles, settings, collect_sorted

FIELDS = ("council_id", "session_date", "bill_id", "author", "status")
ROWS = [
    (1, "2025-09-23", "26/2025", "Zilda Prado", labels.UNIDENTIFIED),
    (1, "2025-08-24", "26/2025", "Ana Reis", labels.APPROVED),
    (1, "2025-08-24", "226/2025", "Zilda Prado", "APROVADO"),
    (1, "2025-08-23", None, None, None),
    (1, "2024-02-23", "pl 3/2024", "Éder Sá", labels.REFERRED),
    (1, "2025-09-23", "4/2025", "Ana Reis", labels.REJECTED),
    (2, "2026-01-05", "26/2025", "Ana Reis", labels.DISCUSSING),
]


@pytest.fixture(scope="module")
def events(spark):
    return clean_events(
        made_up.stored(spark, *(dict(zip(FIELDS, row)) for row in ROWS))
    )


def collect_row_ids(df):
    return [row_id for (row_id,) in collect_sorted(df, "row_id")]


def test_cleaning_keeps_only_valid_iso_dates_from_term_start(spark):
    invalid_dates = [
        "junk",
        None,
        "2023-12-31",
        "2025-02-29",
        "2025-3-7",
        "2025-03-07\n",
        "2025-03-07T",
    ]
    rows = [
        {"session_date": text} for text in ["2024-01-01", "9999-12-31", *invalid_dates]
    ]
    assert collect_row_ids(clean_events(made_up.stored(spark, *rows))) == [1, 2]


def test_cleaning_trims_only_whitespace(spark):
    cases = {
        "\xa0\t Zé\N{EM SPACE}\n": "Zé",
        "à ": "à",
        " ": "",
        None: None,
        "a b\x1f": "a b\x1f",
    }
    cleaned_df = clean_events(
        made_up.stored(spark, *({"author": author} for author in cases))
    )
    assert [
        author for _, author in collect_sorted(cleaned_df, "row_id", "author")
    ] == list(cases.values())


@pytest.mark.parametrize(
    ("selection", "expected"),
    [
        (Selection(authors=[], bill_pattern=""), [1, 2, 3, 4, 5, 6, 7]),
        (Selection(last_days=30, end=date(2024, 1, 1)), [1, 2, 3, 6, 7]),
        (Selection(start=date(2025, 8, 23), end=date(2025, 8, 24)), [2, 3, 4]),
        (Selection(authors=["Ana Reis", "éder sá"]), [2, 6, 7]),
        (Selection(statuses=[labels.APPROVED]), [2]),
        (Selection(bill_pattern="26/2025"), [1, 2, 3, 7]),
        (Selection(bill_pattern="^PL|^4"), [5, 6]),
    ],
)
def test_filter_events_returns_matching_rows(events, selection, expected):
    assert collect_row_ids(filters.filter_events(events, selection)) == expected


def test_individual_filters_can_be_chained(events):
    filtered_df = (
        events.transform(filters.filter_authors, ["Ana Reis"])
        .transform(filters.filter_statuses, [labels.APPROVED, labels.REJECTED])
        .transform(filters.filter_bill, "^26")
    )
    assert collect_row_ids(filtered_df) == [2]


def test_author_filter_narrows_only_bill_facet_and_search_only_author_facet(events):
    selection = Selection(end=date(2025, 8, 24), authors=["Ana Reis"])
    facets_df = filters.get_facet_values(events, selection, author_search="A P")
    assert collect_sorted(facets_df, "facet", "position", "facet_value") == [
        ("author", 1, "Zilda Prado"),
        ("bill", 1, "26/2025"),
        ("status", 1, "APROVADO"),
        ("status", 2, labels.APPROVED),
        ("status", 3, labels.REFERRED),
    ]


def test_search_ignores_case_but_not_accents_and_empty_term_matches_nothing(events):
    row_ids_by_term = {
        term: collect_row_ids(filters.search_events(events, term))
        for term in ("ÉDER|4/", "eder", "")
    }
    assert row_ids_by_term == {"ÉDER|4/": [5, 6], "eder": [], "": []}


def test_lifecycle_orders_by_date_and_search_summary_by_row_id(events):
    bill_df = events.filter("council_id = 1 AND bill_id = '26/2025'")
    columns = ("author", "current_status")
    assert collect_sorted(bills.bill_lifecycle(bill_df), *columns) == [
        ("Ana Reis", labels.UNIDENTIFIED)
    ]
    assert collect_sorted(bills.summarize_bill_search(bill_df, "26"), *columns) == [
        ("Zilda Prado", labels.APPROVED)
    ]


def test_reversed_pairs_rank_separately_but_are_summed_in_frequencies(events):
    assert collect_sorted(partnerships.top_pairs(events), "label", "frequency") == [
        ("Ana Reis & Zilda Prado", 1),
        ("Zilda Prado & Ana Reis", 1),
    ]
    frequencies_df = partnerships.compute_pair_frequencies(events)
    assert collect_sorted(frequencies_df) == [(1, "Ana Reis", "Zilda Prado", 2, 1, 1)]


def test_activity_pivot_has_one_column_per_year_and_labels_months_by_number(events):
    pivot_df = overview.activity_pivot(overview.activity_cells(events))
    assert pivot_df.columns[3:] == ["2024", "2025", "2026"]
    assert collect_sorted(pivot_df) == [
        (1, 2, "Fev", 1, 0, None),
        (1, 8, "Ago", 0, 2, None),
        (1, 9, "Set", 0, 2, None),
        (2, 1, "Jan", None, None, 1),
    ]


def test_detail_table_rejects_unsupported_sort_column(events):
    with pytest.raises(ValueError, match="cannot sort by 'votes'"):
        overview.detail_table(events, "votes")


def test_refresh_overwrites_all_tables_and_keeps_bill_timeline_unfiltered(
    spark, events, tmp_path
):
    initial_tables = dashboard.refresh_dashboard(events, str(tmp_path), Selection())
    empty_tables = [name for name, df in initial_tables.items() if df.isEmpty()]
    assert empty_tables == ["top_approval_rates"], "no author here has three events"
    dashboard.refresh_dashboard(
        events, str(tmp_path), Selection(authors=["Zilda Prado"])
    )

    assert [
        row[3:] for row in collect_sorted(read_output(spark, f"{tmp_path}/headline"))
    ] == [
        (2, -4, 2, 2, 1, 50.0, "Zilda Prado", 2, "Zilda"),
        (0, -1, 0, 0, 0, 0.0, None, 0, None),
    ]
    expected_counts = {
        "detail": 2,
        "author_profile": 1,
        "top_pairs": 0,
        "bill_timeline": len(ROWS),
    }
    assert {
        name: read_output(spark, f"{tmp_path}/{name}").count()
        for name in expected_counts
    } == expected_counts


def test_invalid_view_is_reported_without_affecting_valid_views(
    spark, events, tmp_path
):
    patterns_by_view = {1: ("(26", "rejeit"), 2: ("^4", "*26"), 3: (None, "")}
    rows = [
        (i, 1, *[None] * 6, *patterns, None, None)
        for i, patterns in patterns_by_view.items()
    ]
    views_df = made_up.table(spark, "saved_views", rows)
    for field, expected in {
        "bill_pattern": (1, "(26"),
        "search_term": (2, "*26"),
    }.items():
        invalid_df = dashboard.report_invalid_views(views_df, field, str(tmp_path))
        assert collect_sorted(invalid_df, "view_id", "expression") == [expected]
    assert collect_sorted(views.view_kpis(views_df, events), "view_id", "n_events") == [
        (1, 0),
        (2, 1),
        (3, 6),
    ]
    assert collect_sorted(
        views.view_searches(views_df, events), "view_id", "bill_id"
    ) == [(1, "4/2025")]


def test_refresh_does_not_reshuffle_events_per_table(spark, events, tmp_path):
    with recorded_shuffles() as shuffles:
        tables = dashboard.refresh_dashboard(events, f"{tmp_path}/plain", Selection())
    assert not {"row_id", "bill_id", "author_1"} & set().union(*shuffles)
    with settings(spark, {"spark.plenaria.maxGroupRows": "3"}):
        split_tables = dashboard.refresh_dashboard(
            events, f"{tmp_path}/split", Selection()
        )
    assert collect_sorted(tables["top_pairs"]) == collect_sorted(
        partnerships.top_pairs(events)
    )
    assert collect_sorted(tables["detail"]) == collect_sorted(
        overview.detail_table(events)
    )
    for name, df in tables.items():
        assert collect_sorted(split_tables[name]) == collect_sorted(df), name
