"""Tests for video id, title and date extraction. All texts are synthetic."""

from datetime import date

import pytest

from plenaria.operators import dating
from plenaria.rules import Rules
from tests import made_up
from tests.made_up import VIDEO_URL_PREFIX, NOON
from tests.support import collect_sorted

A, B = "aaaaaaaaa_-", "BBBBBBBBB01"
MARCH_7 = date(2025, 3, 7)


def collect_results_by_text(spark, operator, cases):
    rows = collect_sorted(operator(made_up.transcripts(spark, *cases)))
    return dict(zip(cases, (value for _, value in rows), strict=True))


def make_pages_df(spark, titles):
    rows = [
        made_up.make_page_row(i, f"{i:011d}", title) for i, title in enumerate(titles)
    ]
    return made_up.table(spark, "video_pages", rows)


def test_header_url_takes_precedence_over_file_name(spark):
    file_name = f"video-{B}-legenda.txt"
    rows = [
        (1, 1, file_name, NOON, "\n" * 4 + f"{VIDEO_URL_PREFIX}{A}&t=5s"),
        (2, 1, file_name, NOON, "\n" * 5 + VIDEO_URL_PREFIX + A),
        (3, 1, file_name, NOON, None),
        (
            4,
            1,
            file_name.capitalize(),
            NOON,
            f"{VIDEO_URL_PREFIX}curto https://videosXexample/watch?v={A}",
        ),
    ]
    assert collect_sorted(
        dating.extract_video_ids(made_up.table(spark, "transcripts", rows))
    ) == [
        (1, A, "url"),
        (2, B, "file_name"),
        (3, B, "file_name"),
        (4, None, None),
    ]


def test_decodes_titles_only_if_valid_json(spark):
    cases = {
        " março ": " março ",
        "mar\\u00e7o \\ud83d\\udd34 1\\/2": "março 🔴 1/2",
        "mar\\u00e7o \\": "mar\\u00e7o \\",
        "d\\'água 1\\/2": "d\\'água 1\\/2",
        "tab\t1\\/2": "tab\t1\\/2",
    }
    titles = collect_sorted(
        dating.extract_page_titles(make_pages_df(spark, cases)), "page_id", "title"
    )
    assert titles == list(enumerate(cases.values()))


def test_uses_title_from_earliest_valid_fetch(spark):
    rows = [
        (1, VIDEO_URL_PREFIX + A, NOON, 429, '"title":"Erro"'),
        (2, VIDEO_URL_PREFIX + A, NOON, 200, None),
        (3, VIDEO_URL_PREFIX + A, NOON, 200, "<title>Canal</title>"),
        made_up.make_page_row(5, A, "mais tarde"),
        *[made_up.make_page_row(4, A, "Sessão")] * 2,
    ]
    titles_df = dating.extract_page_titles(made_up.table(spark, "video_pages", rows))
    assert collect_sorted(titles_df) == [(A, 4, "Sessão")]


def test_title_formats_are_tried_in_order(spark):
    cases = {
        "Sessão 07.03-2025": (1, MARCH_7),
        "07/03/25": (2, MARCH_7),
        "7 de MARÇO de 2025": (3, MARCH_7),
        "30/05/2019, reprise em 7 de março de 2025": (3, MARCH_7),
        "31/04/2025, ou 7 de março de 2025": (1, None),
        "2025-08-26": (2, date(2026, 8, 25)),
        "07/03/2023 e 08/03/2025": (None, None),
        "07/03/25ª": (None, None),
        "7/3/2025": (None, None),
    }
    rows = dating.title_dates(make_pages_df(spark, cases)).collect()
    assert {row.title: (row.format_no, row.title_date) for row in rows} == cases


def test_uses_first_plausible_spoken_date(spark):
    spoken_date = "7 de março de 2025"
    cases = {
        "em 07\xa0DE\nMARÇO  DE 2025": MARCH_7,
        f"45 de maio de 2025, {spoken_date}": MARCH_7,
        f"31 de fevereiro de 2025, {spoken_date}": None,
        f"10{spoken_date}9": MARCH_7,
        "👏" * (5000 - len(spoken_date)) + spoken_date: MARCH_7,
        "👏" * (5001 - len(spoken_date)) + spoken_date: None,
        "1º de maio de 2025, 07/03/2025, 7 de março de 2023": None,
        "": None,
        None: None,
    }
    assert collect_results_by_text(spark, dating.body_dates, cases) == cases


def test_numeric_dates_are_reformatted_without_validation(spark):
    cases = {
        "reunião de 02/10/2025, adiada de 01/10/2025": "2025-10-02",
        "x" * 200_000 + "177/88/20194": "2019-88-77",
        "2/10/2025": None,
        None: None,
    }
    assert collect_results_by_text(spark, dating.numeric_dates, cases) == cases


def test_falls_back_to_title_date_only_for_non_null_text_without_valid_body_date(spark):
    texts = ["1 de maio de 2025", "31 de abril de 2025", "", None]
    rows = [(i, 1, f"video-{A}.txt", NOON, text) for i, text in enumerate(texts)]
    transcripts_df = made_up.table(
        spark, "transcripts", [*rows, (4, 1, "ata.txt", NOON, "")]
    )
    page_rows = [
        made_up.make_page_row(1, A, "07/03/2025"),
        made_up.make_page_row(2, A, "08/03/2025"),
    ]
    titles_df = dating.title_dates(made_up.table(spark, "video_pages", page_rows))
    assert collect_sorted(dating.resolve_session_dates(transcripts_df, titles_df)) == [
        (0, date(2025, 5, 1), "corpo"),
        (1, MARCH_7, "título"),
        (2, MARCH_7, "título"),
        (3, None, None),
        (4, None, None),
    ]
    conflicts_df = dating.find_date_conflicts(transcripts_df, titles_df)
    assert collect_sorted(conflicts_df) == [(0, A, date(2025, 5, 1), MARCH_7, -55)]


def test_supports_custom_term_and_video_site(spark):
    rules = Rules(first_year=2029, last_year=2032, video_link="tv.example/v/")
    texts = "2 de maio de 2031", f"tv.example/v/{A} 2 de maio de 2025"
    page_row = (1, f"tv.example/v/{A}", NOON, 200, '"title":"03/05/30"')
    titles_df = dating.title_dates(
        made_up.table(spark, "video_pages", [page_row]), rules
    )
    session_dates_df = dating.resolve_session_dates(
        made_up.transcripts(spark, *texts), titles_df, rules
    )
    assert collect_sorted(session_dates_df) == [
        (0, date(2031, 5, 2), "corpo"),
        (1, date(2030, 5, 3), "título"),
    ]


def test_rejects_last_year_before_first_year():
    with pytest.raises(ValueError, match="range of years"):
        Rules(first_year=2026, last_year=2024)
