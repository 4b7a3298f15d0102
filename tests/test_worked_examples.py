"""Check query results on a small synthetic dataset against hand-computed values."""

from datetime import date

import pytest

from plenaria.labels import (
    APPROVED,
    DISCUSSING,
    NO_ROLL_CALL,
    REFERRED,
    REJECTED,
    UNIDENTIFIED,
)
from plenaria.queries.catalog import QUERIES
from tests import made_up
from tests.made_up import VIDEO_URL_PREFIX, NOON
from tests.support import assert_same_rows, precompute_results, collect_sorted

ANA = "Ana Reis"
ZILDA = "Zilda Prado"
JOSE = "José Lima"
EDER = "Éder Sá"
JAN = date(2025, 1, 10)
FEB = date(2025, 2, 9)
JUN = date(2025, 6, 9)
TITLED, FAILED, UNFETCHED = (letter * 11 for letter in "abc")

# Events for council 1: (row_id, session_date, bill_id, author, status, attendees, source_file).
EVENTS = [
    (1, JAN, "1/2025", ANA, DISCUSSING, f"{ANA}, {ZILDA}", "jan.txt"),
    (2, JAN, "2/2025", ZILDA, REFERRED, f"{ANA}, {ZILDA}", "jan.txt"),
    (3, FEB, "1/2025", ANA, APPROVED, f"{ANA}, Rui, josé", "fev.txt"),
    (4, FEB, "1/2025", "ana", "aprovado", NO_ROLL_CALL, "fev-2.txt"),
    (5, FEB, "2/2025", ZILDA, UNIDENTIFIED, f"{ANA}, Rui, josé", "fev.txt"),
    (6, JUN, "26/2025", ANA, REJECTED, f"{ANA}, Rui, {EDER}", "jun.txt"),
    (7, JUN, "26/2025", ANA, DISCUSSING, f"{ANA}, Rui, {EDER}", "jun.txt"),
    (8, date(2015, 3, 1), "9/2015", EDER, APPROVED, ANA, "velho.txt"),
    (9, "sem data", "9/2015", EDER, APPROVED, ANA, "outro.txt"),
]
JANUARY_SESSION_TEXT = (" " * 3000).join(
    [
        "10 de janeiro de 2025. PL 1/2025 da vereadora Ana, rejeitado.",
        "PL 3/2025 do vereador José, aprovado.",
    ]
)
TABLES = {
    "bill_events": [
        (row_id, 1, str(day), *row[:3], "N/A", *row[3:]) for row_id, day, *row in EVENTS
    ],
    "roster": [
        *(
            (member_id, 1, *member)
            for member_id, member in enumerate(made_up.MEMBERS, start=1)
        ),
        (5, 1, "Ana Luz", ["ANA", "Ana"]),
    ],
    "transcripts": [
        (1, 1, "jan.txt", NOON, JANUARY_SESSION_TEXT),
        *(
            (n, 1, f"video-{v}.txt", NOON, "")
            for n, v in enumerate([TITLED, FAILED, FAILED], 2)
        ),
        (5, 1, f"video-{UNFETCHED}.txt", NOON, ""),
    ],
    "video_pages": [
        made_up.make_page_row(1, TITLED, "Sessão 09/02/25"),
        *[(2, VIDEO_URL_PREFIX + FAILED, NOON, 503, None)] * 2,
        (3, VIDEO_URL_PREFIX + FAILED, NOON, 429, None),
    ],
    "saved_views": [
        (
            1,
            1,
            None,
            JAN,
            FEB,
            "ANA",
            [ANA, ZILDA],
            None,
            "^[12]/",
            "rejeit",
            "status",
            True,
        ),
        (2, 1, 30, None, None, None, None, None, None, "zilda|26/", None, None),
    ],
    "status_reviews": [
        (1, 1, "1/2025", APPROVED),
        (2, 1, "1/2025", REJECTED),
        (3, 1, "3/2025", REFERRED),
    ],
}

# Query name -> (space-separated columns to compare, all expected rows for those columns).
EXPECTED = {
    "ambiguous_aliases": ("alias n_members credited_member", [("ana", 2, ANA)]),
    "approved_events": ("row_id", [(3,), (4,)]),
    "attach_titles": (
        "transcript_id video_id title_date",
        [(2, TITLED, FEB), (3, FAILED, None), (4, FAILED, None), (5, UNFETCHED, None)],
    ),
    "author_approval_rates": ("author n_events approval_pct", [(ANA, 4, 25.0)]),
    "author_bills": (
        "author position row_id",
        [(ANA, 1, 6), (ANA, 2, 7), (ANA, 3, 3), (ANA, 4, 1)]
        + [(ZILDA, 1, 5), (ZILDA, 2, 2), ("ana", 1, 4)],
    ),
    "author_monthly_counts": (
        "author month_start n_events",
        [(author, date(2025, 1, 1), 1) for author in (ANA, ZILDA)]
        + [(author, date(2025, 2, 1), 1) for author in (ANA, ZILDA, "ana")]
        + [(ANA, date(2025, 6, 1), 2)],
    ),
    "author_pages": (
        "view_id author position row_id n_events approval_pct first_date last_date",
        [(1, ANA, 1, 3, 2, 50.0, JAN, FEB), (1, ANA, 2, 1, 2, 50.0, JAN, FEB)]
        + [(1, ZILDA, 1, 5, 2, 0.0, JAN, FEB), (1, ZILDA, 2, 2, 2, 0.0, JAN, FEB)]
        + [(2, ANA, 1, 6, 2, 0.0, JUN, JUN), (2, ANA, 2, 7, 2, 0.0, JUN, JUN)],
    ),
    "author_status_distribution": (
        "author status pct",
        [(ANA, DISCUSSING, 50.0), (ANA, APPROVED, 25.0), (ANA, REJECTED, 25.0)]
        + [
            (ZILDA, REFERRED, 50.0),
            (ZILDA, UNIDENTIFIED, 50.0),
            ("ana", "aprovado", 100.0),
        ],
    ),
    "bill_pages": (
        "view_id found_by step row_id marker first_author current_status days_in_process",
        [
            (1, "filter", 1, 1, "💬", ANA, "aprovado", 30),
            (1, "filter", 2, 3, "✅", ANA, "aprovado", 30),
            (1, "filter", 3, 4, "📋", ANA, "aprovado", 30),
            (1, "filter", 1, 2, "📤", ZILDA, UNIDENTIFIED, 30),
            (1, "filter", 2, 5, "❓", ZILDA, UNIDENTIFIED, 30),
            (1, "search", 1, 6, "❌", ANA, DISCUSSING, 0),
            (1, "search", 2, 7, "💬", ANA, DISCUSSING, 0),
            (2, "search", 1, 2, "📤", ZILDA, UNIDENTIFIED, 30),
            (2, "search", 2, 5, "❓", ZILDA, UNIDENTIFIED, 30),
            (2, "both", 1, 6, "❌", ANA, DISCUSSING, 0),
            (2, "both", 2, 7, "💬", ANA, DISCUSSING, 0),
        ],
    ),
    "complete_events": ("row_id", [(1,), (2,), (3,), (6,), (7,), (8,), (9,)]),
    "duplicate_stats": ("n_before n_after n_removed n_conflicting", [(9, 8, 1, 1)]),
    "earliest_events": (
        "position row_id",
        list(enumerate([8, 1, 2, 3, 4, 5, 6, 7], start=1)),
    ),
    "member_attendance_rates": (
        "member_name n_sessions n_present longest_absence",
        [
            (ANA, 3, 3, 0),
            (ZILDA, 3, 1, 2),
            (EDER, 3, 1, 2),
            (JOSE, 3, 0, 3),
            ("Ana Luz", 3, 0, 3),
        ],
    ),
    "member_scorecard": (
        "member_name n_bills n_approved approval_pct council_rank",
        [(ANA, 2, 1, 50.0, 1), (ZILDA, 1, 0, 0.0, 2)]
        + [(name, 0, 0, None, 2) for name in (JOSE, EDER, "Ana Luz")],
    ),
    "monthly_counts": (
        "month_start n_events",
        [(date(2025, 1, 1), 2), (date(2025, 2, 1), 3), (date(2025, 6, 1), 2)],
    ),
    "pending_title_lookups": (
        "video_id n_transcripts n_fetches last_http_status",
        [(FAILED, 2, 2, 429), (UNFETCHED, 1, 0, None)],
    ),
    "reconcile_event_base": (
        "source_file bill_id verdict changed_fields new_status",
        [
            ("jan.txt", "1/2025", "changed", "status", REJECTED),
            ("jan.txt", "2/2025", "only_stored", None, None),
            ("jan.txt", "3/2025", "only_new", None, APPROVED),
        ],
    ),
    "reload_published_base": (
        "line_id bill_id month_name",
        [(2, "1/2025", "January"), (3, "2/2025", "January"), (4, "1/2025", "February")]
        + [
            (5, "1/2025", "February"),
            (6, "2/2025", "February"),
            (7, "26/2025", "June"),
        ],
    ),
    "rule_accuracy": (
        "status n_labelled accuracy_pct",
        [(REJECTED, 1, 100.0), (APPROVED, 1, 0.0)],
    ),
    "same_session_recordings": (
        "source_file main_file n_files n_bills",
        [("fev.txt", "fev-2.txt", 2, 2), ("fev-2.txt", "fev-2.txt", 2, 2)]
        + [("jan.txt", "jan.txt", 1, 2), ("jun.txt", "jun.txt", 1, 1)],
    ),
    "search_history": ("bill_id step row_id", [("26/2025", 1, 6), ("26/2025", 2, 7)]),
    "stalled_bills": (
        "bill_id known_status last_date days_idle",
        [("2/2025", REFERRED, FEB, 120)],
    ),
    "status_distribution": (
        "status n_events pct",
        [(DISCUSSING, 2, 200 / 7)]
        + [
            (name, 1, 100 / 7)
            for name in (APPROVED, "aprovado", REFERRED, REJECTED, UNIDENTIFIED)
        ],
    ),
    "status_transitions": (
        "from_status to_status n_moves mean_days",
        [(DISCUSSING, APPROVED, 1, 30.0), (APPROVED, "aprovado", 1, 0.0)]
        + [(REFERRED, UNIDENTIFIED, 1, 30.0), (REJECTED, DISCUSSING, 1, 0.0)],
    ),
    "time_to_approval": (
        "first_year n_bills n_approved median_days max_days",
        [(2025, 3, 1, 30.0, 30)],
    ),
    "unlisted_attendees": (
        "attendee n_sessions first_date last_date",
        [("Rui", 2, FEB, JUN)],
    ),
    "view_detail_tables": (
        "view_id position row_id",
        [(1, 1, 3), (1, 2, 1), (1, 3, 2), (1, 4, 5), (2, 1, 6), (2, 2, 7)],
    ),
    "view_facets": (
        "view_id facet position facet_value",
        [(1, "author", 1, ANA), (1, "author", 2, "ana")]
        + [(1, "bill", 1, "1/2025"), (1, "bill", 2, "2/2025")]
        + [
            (1, "status", 1, APPROVED),
            (1, "status", 2, DISCUSSING),
            (1, "status", 3, REFERRED),
        ]
        + [(1, "status", 4, UNIDENTIFIED), (1, "status", 5, "aprovado")]
        + [(2, "author", 1, ANA), (2, "bill", 1, "26/2025")]
        + [(2, "status", 1, DISCUSSING), (2, "status", 2, REJECTED)],
    ),
}


class TestWorkedExamples:
    @pytest.fixture(scope="class")
    @staticmethod
    def results(request, spark, tmp_path_factory):
        data_dir = made_up.write_tables(tmp_path_factory.mktemp("worked"), TABLES)

        def run_query(name):
            return collect_sorted(
                QUERIES[name](spark, data_dir), *EXPECTED[name][0].split()
            )

        yield from precompute_results(request, run_query)

    @pytest.mark.parametrize("name", EXPECTED)
    def test_query(self, results, name):
        assert_same_rows(results[name].result(), EXPECTED[name][1])
