"""Tests for roll call parsing, member matching and author attribution, using synthetic data."""

import random

import pytest

from plenaria.labels import NO_ROLL_CALL
from plenaria.operators import speakers
from plenaria.scale import limits
from tests import made_up
from tests.support import settings, collect_sorted

JOIN_STRATEGY_CONFS = {
    "broadcast": {},
    "salted": {
        limits.MAX_BROADCAST_BYTES.setting: "0",
        limits.MAX_TEXTS_PER_KEY.setting: "2",
    },
    "shortlisted": {limits.MAX_ALIASES_PER_ROW.setting: "1"},
}


@pytest.fixture(params=JOIN_STRATEGY_CONFS)
def each_route(spark, request):
    with settings(spark, JOIN_STRATEGY_CONFS[request.param]):
        yield


def test_extracts_only_first_roll_call_and_requires_end_marker(spark):
    texts = (
        "a CHAMADA\ndos\xa0vereadores: Ana. Não impeço. chamada dos vereadores: Zilda. Hino",
        "Questão de ordem. " + "chamada dos vereadores: Ana. " * 100_000,
        None,
    )
    assert collect_sorted(
        speakers.extract_roll_call_blocks(made_up.transcripts(spark, *texts))
    ) == [
        (0, "CHAMADA\ndos\xa0vereadores: Ana. Não impeço"),
        (1, None),
        (2, None),
    ]


@pytest.mark.usefixtures("each_route")
def test_attendance_lists_distinct_whole_word_matches_in_roster_order(spark):
    texts = (
        "chamada dos vereadores: ÉDER SÁ,\nJosé ausente, Mariana, Ana_. Peço silêncio, Zilda",
        "chamada dos vereadores: Eder, Jose. Hino",
        "chamada dos vereadores: Ana",
        None,
    )
    attendance = speakers.extract_attendance(
        made_up.transcripts(spark, *texts), made_up.roster(spark)
    )
    assert collect_sorted(attendance) == [
        (0, "José Lima, Éder Sá", 2),
        *((i, NO_ROLL_CALL, 0) for i in (1, 2, 3)),
    ]


@pytest.mark.usefixtures("each_route")
def test_only_name_directly_before_ausente_is_marked_absent(spark):
    text = (
        "chamada dos vereadores: Zilda, presente. JOSÉ,\nausente. "
        "Mariana ausenteAna ausente. Éder Hino"
    )
    absences = speakers.extract_declared_absences(
        made_up.transcripts(spark, text), made_up.roster(spark)
    )
    assert collect_sorted(absences) == [(0, 2, "José Lima", True)]


@pytest.mark.usefixtures("each_route")
def test_absences_handle_status_before_names_and_exclude_late_arrivals(spark):
    cases = {
        "Ana, ausente. José, presente. Chegou agora: Ana, presente.": [],
        "Presente a vereadora Ana, ausente o vereador José.": [("José Lima", True)],
        "Presentes: Ana\nAusentes: José.": [("José Lima", True)],
        "Ausentes: Dra. Zilda e Éder. Ana lê a ata.": [
            ("Zilda Prado", True),
            ("Éder Sá", True),
        ],
        "Presentes: Zilda\nAna Reis, ausente.": [("Ana Reis", True)],
        "vereador josé ausente vereadora zilda presente": [("José Lima", True)],
        "Sá, ausente.": [("Lia Sá", False), ("Rui Sá", False)],
        "Sá, ausente. Rui Sá, presente. Éder Sá, presente.": [("Lia Sá", False)],
    }
    shared_alias_members = [
        (8, 1, "Rui Sá", ["Rui Sá", "Sá"]),
        (9, 1, "Lia Sá", ["Sá"]),
    ]
    roster = made_up.roster(spark).union(
        made_up.table(spark, "roster", shared_alias_members)
    )
    transcripts = made_up.transcripts(
        spark, *(f"chamada dos vereadores. {case} Hino" for case in cases)
    )
    absences = speakers.extract_declared_absences(transcripts, roster)
    assert collect_sorted(absences, "transcript_id", "member_name", "is_certain") == [
        (transcript_id, *member)
        for transcript_id, members in enumerate(cases.values())
        for member in members
    ]


@pytest.mark.usefixtures("each_route")
def test_authors_are_attributed_by_tier_then_roster_order(spark):
    def place_at(offset, phrase, prefix="PL 7/2025"):
        return prefix.ljust(offset, "👏") + phrase

    author_prefix = "PL 7/2025, autor: vereador"
    cases = {
        "PL 7/2025 de autoria da vereadora Ana e de Zilda": ("Zilda Prado", 1),
        "PL 7/2025 de autoria\nda vereadora Ana e de Zilda": ("Ana Reis", 2),
        "PL 7/2025, vereadora Zilda.\nAutoriza os vereadores, diz Éder": ("Éder Sá", 1),
        "PL 7/2025 de autoria de Ana": (None, None),
        "PL 7/2025 autor vereadorAna": (None, None),
        "PL 7/2025 vereador Éder e vereador\xa0\nJOSÉ": ("José Lima", 2),
        "PL 7/2025 vereador, José": (None, None),
        place_at(149, "vereador José"): ("José Lima", 2),
        place_at(150, "vereador José"): (None, None),
        place_at(149, "vereadora" + " " * 39 + "Anabela"): ("Ana Reis", 2),
        place_at(497, "Anabela", author_prefix): ("Ana Reis", 1),
        place_at(498, "Ana", author_prefix): (None, None),
        place_at(600, "PL 7/2025 de autoria da vereadora Ana"): (None, None),
    }
    authors = speakers.attribute_authors(
        made_up.transcripts(spark, *cases), made_up.roster(spark)
    )
    assert [row[2:] for row in collect_sorted(authors)] == list(cases.values())


@pytest.mark.usefixtures("each_route")
def test_match_members_equals_brute_force_search(spark):
    rng = random.Random(5)

    def random_text(length):
        return "".join(
            rng.choices("aabBÉé_1  ..$\\👏\n" + made_up.COMBINING_ACUTE, k=length)
        )

    def is_word_char(char):
        return char.isalnum() or char == "_"

    texts = [random_text(rng.randrange(60)) for _ in range(150)]
    member_aliases = [
        [random_text(rng.randrange(4)) for _ in range(2)] for _ in range(60)
    ]
    expected = []
    for transcript_id, text in enumerate(texts):
        padded = f" {text.lower()} "
        for member_id, aliases in enumerate(member_aliases):
            offsets = [
                offset
                for alias in filter(None, aliases)
                for offset in range(len(text) - len(alias) + 1)
                if padded.startswith(alias.lower(), offset + 1)
                and not (
                    is_word_char(padded[offset])
                    or is_word_char(padded[offset + len(alias) + 1])
                )
            ]
            expected += (
                [(transcript_id, member_id, "same name", min(offsets))]
                if offsets
                else []
            )

    roster = made_up.table(
        spark, "roster", [(i, 1, "same name", a) for i, a in enumerate(member_aliases)]
    )
    assert len(expected) > 500
    assert (
        collect_sorted(
            speakers.match_members(made_up.transcripts(spark, *texts), roster)
        )
        == expected
    )
