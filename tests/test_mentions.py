"""Tests for extracting bill mentions, contexts, outcomes and votes from synthetic text."""

from plenaria import labels
from plenaria.operators import mentions
from plenaria.rules import Rules
from tests import made_up
from tests.support import collect_sorted


def test_extracts_supported_citation_formats_with_code_point_offsets(spark):
    text = "😀 PL 7/2025 e Projeto\nde\xa0Lei NÚMERO 007/2024, CPL nº7/20259"
    unsupported_text = "PL 1234/2025 PL 7/2023 PL n° 7/2025 PL7/2025 PL numero 7/2025"
    assert collect_sorted(
        mentions.bill_mentions(
            made_up.transcripts(spark, text, unsupported_text, "", None)
        )
    ) == [
        (0, 1, "7/2025", 2),
        (0, 2, "007/2024", text.index("Projeto")),
        (0, 3, "7/2025", text.index("CPL") + 1),
    ]


def test_offsets_are_correct_when_lowercasing_changes_text_length(spark):
    transcripts = made_up.transcripts(spark, "İİİ ẞ X PL 7/2025 PL 7/2025", "PL 8/2025")
    assert collect_sorted(mentions.first_mentions(transcripts)) == [
        (0, "7/2025", 8),
        (1, "8/2025", 0),
    ]


def test_contexts_match_exact_slices_of_long_text(spark):
    text = "".join(
        f"PL {n}/2025" + "Aé👏\n"[n % 4] * (n * 7 % 1100) for n in range(1000)
    )
    contexts = mentions.mention_contexts(made_up.transcripts(spark, text)).collect()
    assert len(contexts) == 1000
    for row in contexts:
        assert row.pos == text.index(f"PL {row.bill_id}")
        assert row.context == text[max(row.pos - 1000, 0) : row.pos + 2000]


def test_context_window_is_configurable(spark):
    transcripts = made_up.transcripts(spark, "x" * 996 + "abcPL 7/2025 aprovado")
    rules = Rules(context_before=2, context_after=12)
    assert collect_sorted(mentions.mention_contexts(transcripts, rules), "context") == [
        ("bcPL 7/2025 ap",)
    ]
    assert collect_sorted(mentions.classify_status(transcripts, rules), "rule_no") == [
        (6,)
    ]


def test_first_matching_rule_determines_status(spark):
    cases = {
        "PL 7/2025 não foi APROVADO, foi rejeitado": (1, labels.APPROVED),
        "o ofício 17/2025 foi aprovado. PL 7/2025": (1, labels.APPROVED),
        "PL 7/2025" + "." * 1983 + "aprovado": (1, labels.APPROVED),
        "PL 7/2025" + "." * 1984 + "aprovado": (6, labels.UNIDENTIFIED),
        "Em\nvotação, aprovado. PL 7/2025": (2, labels.APPROVED),
        "Em votação,\x85aprovado. PL 7/2025": (2, labels.APPROVED),
        "Em votação,\naprovado. PL 7/2025": (6, labels.UNIDENTIFIED),
        "PL 7/2025 em discussão, rejeitado": (3, labels.REJECTED),
        "rejeitado" + "👏" * 991 + "PL 7/2025": (3, labels.REJECTED),
        "rejeitado" + "👏" * 992 + "PL 7/2025": (6, labels.UNIDENTIFIED),
        "PL 7/2025 em discussão, encaminhado ÀS comissões": (4, labels.REFERRED),
        "PL 7/2025 em discussao": (5, labels.DISCUSSING),
        "PL 7/2025 aprovada e encaminhado para a comissão": (6, labels.UNIDENTIFIED),
    }
    rows = collect_sorted(mentions.classify_status(made_up.transcripts(spark, *cases)))
    assert [row[2:] for row in rows] == list(cases.values())


def test_formal_citation_is_case_sensitive_and_accepts_any_year(spark):
    texts = (
        "lido o Projeto de Lei nº 123/2024 e o Projeto de Lei nº 9/2024",
        "projeto de lei nº 1/2025, PL 2/2025, Projeto de Lei n° 01234/1999",
        "Projeto de  Lei nº 1/2025",
        None,
    )
    bill_ids_df = mentions.extract_first_bill_ids(made_up.transcripts(spark, *texts))
    assert collect_sorted(bill_ids_df) == [
        (0, "123/2024"),
        (1, "01234/1999"),
        (2, None),
        (3, None),
    ]


def test_vote_blocks_end_at_nearest_outcome(spark):
    text = (
        "Começa a VOTAÇÃO do projeto 123/2024.\nRepete-se a votação do projeto. Aprovado. "
        "Agora a votação do projetorejeitado. Fica para depois a votação do projeto 9/2025."
    )
    assert collect_sorted(
        mentions.vote_blocks(made_up.transcripts(spark, text, None))
    ) == [
        (
            0,
            1,
            "VOTAÇÃO do projeto 123/2024.\nRepete-se a votação do projeto. ",
            "aprovado",
        ),
        (0, 2, "votação do projeto", "rejeitado"),
    ]


def test_many_unterminated_votes_return_no_blocks(spark):
    transcripts = made_up.transcripts(spark, "votação do projeto " * 200_000)
    assert mentions.vote_blocks(transcripts).isEmpty()


def test_mention_dense_text_is_fully_indexed(spark):
    transcripts = made_up.transcripts(
        spark, "PL 7/2025 " * 200_000 + "PL 8/2025 rejeitado"
    )
    assert collect_sorted(mentions.first_mentions(transcripts), "pos") == [
        (0,),
        (2_000_000,),
    ]
    assert collect_sorted(mentions.classify_status(transcripts), "rule_no") == [
        (3,),
        (6,),
    ]


def test_missed_references_exclude_bills_cited_in_supported_format(spark):
    text = "pl7/2025, PL 7/2025, Projeto de Lei\nComplementar 8/2025, PL n° 8/2025, PL 1234/2025"
    assert collect_sorted(
        mentions.find_missed_bill_references(made_up.transcripts(spark, text, None))
    ) == [
        (0, "1234/2025", 1, "PL 1234/2025"),
        (0, "8/2025", 2, "Projeto de Lei\nComplementar 8/2025"),
    ]
