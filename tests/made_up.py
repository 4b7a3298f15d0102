"""Small input tables covering edge cases. All names, speeches and malformed files are synthetic."""

import datetime as dt
import json
import random
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plenaria import labels
from plenaria.sources.event_csv import HEADER_LINE
from plenaria.sources.tables import SCHEMAS

NOON = dt.datetime(2025, 3, 7, 12, tzinfo=dt.UTC)
VIDEO_URL_PREFIX = "https://videos.example/watch?v="
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
COMBINING_ACUTE = "\N{COMBINING ACUTE ACCENT}"

# Deliberately unsorted, with accents at word boundaries and names that are substrings of others.
MEMBERS = [
    ("Zilda Prado", ["Zilda Prado", "Zilda", "doutora Zilda"]),
    ("José Lima", ["José Lima", "José"]),
    ("Ana Reis", ["Ana Reis", "Ana"]),
    ("Éder Sá", ["Éder Sá", "Éder"]),
]
_EDGE_CASE_MEMBERS = [
    ("Mariana Luz", ["Mariana", "Ana", "Ana"]),
    ('Rui "Tatu" Neto', ['"Tatu"', "Rui Jr.", None]),
    ("Dr. B. (Beto)", ["Dr. B.", "(Beto)", ""]),
    ("Jose Lima", ["Jose", " Lima"]),
    ("Sem Apelido", []),
]

# Skewed keys: the first council holds half of all rows. The last council has no roster.
_COUNCIL_IDS = [7, 7, 7, -3, 2**63 - 1, 0]
_VIDEO_IDS = [f"{letter * 9}_-" for letter in "abcdefghijklmnopqrstuvwxyzABCD"]
_FILE_NAMES = [f"video-{video_id}-legenda.txt" for video_id in _VIDEO_IDS] + [
    *("ata+anexos, 100%25.txt", "_rascunho.txt", ".oculto.txt", "sessão 10:30 [a].txt"),
    *("notas.md", "ATA.TXT", "velho.txt.bak", "video-curto.txt"),
]
_SEPARATORS = [" "] * 12 + [
    "",
    "  ",
    "\n",
    "\xa0",
    "\t",
    "\x85",
    "\N{LINE SEPARATOR}",
    ", ",
    ". ",
]
_PADDING = [""] * 12 + [" ", "\t", "\xa0", "\N{IDEOGRAPHIC SPACE}\n"]
_BILL_IDS = [
    "7/2025",
    "007/2025",
    "26/2025",
    "226/2025",
    "1/2024",
    "31/2026",
    "1234/2025",
    "7/2023",
]
_NAMES = [
    *(
        "Zilda",
        "Zilda Prado",
        "ZILDA PRADO",
        "Zilda Prata",
        "Zilda Prad",
        "Zilda Pradoo",
        "José",
    ),
    *(
        f"Jose{COMBINING_ACUTE}",
        "Jose Lima",
        "José Lima",
        "Ana",
        "Ana Reis",
        "Mariana",
        "Ana_",
        "Ana2",
    ),
    *(
        "ÉDER",
        "Éder Sá",
        "Rui Jr.",
        "Rui Jr.x",
        '"Tatu"',
        'Rui "Tatu" Neto',
        "Dr. B.",
        "(Beto)",
    ),
    *("Lima", "Poder Executivo", "Mesa Diretora", "A", "B"),
]
_PHRASES = [
    *(
        "de autoria do vereador",
        "autoriza",
        "Autor:",
        "vereador",
        "vereadora",
        "vereadores",
    ),
    *(
        "chamada dos vereadores",
        "questão",
        "impeço",
        "execução",
        "hino",
        "votação do projeto",
    ),
    *(
        "em votação",
        "aprovado",
        "não foi aprovado",
        "aprovada",
        "rejeitado",
        "em discussao",
    ),
    *("encaminhado para comissão", "encaminhadas à CCJ", "encaminhado para a comissão"),
    *("em discussão", "02/10/2025", "77/88/20194", "👏", "🎵🎵", "\\", "$1", "X", "B"),
]
_SPOKEN_DATES = [
    *(
        "7 de março de 2025",
        "07 DE MARÇO DE 2025",
        "31 de abril de 2024",
        "45 de maio de 2026",
    ),
    *(
        "1º de maio de 2025",
        "129 de fevereiro de 2024",
        "3 de julho de 2023",
        "0 de maio de 2025",
    ),
]
_CITATIONS = [
    *(
        "PL {}",
        "PL {}",
        "pl nº {}",
        "Projeto de Lei nº {}",
        "Projeto de Lei n° {}",
        "CPL {}",
    ),
    *(
        "projeto de lei número {}",
        "Projeto de Lei Complementar {}",
        "PL{}",
        "PL numero {}",
    ),
]
_TITLES = [
    *(
        "Sessão 07/03/2025",
        "07.03-25 ao vivo",
        "2025-08-26",
        "07/03/2023 e 08/03/2025",
        "Aviso",
    ),
    *("31/04/2025, ou 1 de maio de 2025", "07/03/25x", r"08\/03\/2025", "cortado \\"),
    "tab\t09/03/25",
    *(json.dumps(title)[1:-1] for title in ("9 de março de 2026", "🔴 10-03-2024")),
    r"d\'água 01/01/24",
]
_DATES = [
    f"202{y}-0{month}-{day}" for y in (4, 5) for month in (3, 9) for day in ("01", "28")
]
_EDGE_CASE_DATES = [
    *(
        "2024-01-01",
        "2025-12-31",
        "2026-02-03",
        "2026-06-30",
        "2031-01-05",
        "2023-12-31",
    ),
    *(
        "0001-01-01",
        "1582-10-10",
        "0000-01-01",
        "2025-02-29",
        "2025-3-7",
        " 2025-03-07",
    ),
    *("2025-03-07\n", "", None, "2025-03-07 00:00:00", "07/03/2025", "2025-03-7T"),
]
_STATUSES = [
    *labels.STATUSES * 3,
    *("APROVADO", "Não aprovado", "Aprovada", "Adiado, com vista", "", None),
]
_FREE_TEXTS = [
    *(" N/A ", "", None, 'a "b", c', "a\\", '\\"'),
    *("a\nb", "a\r\nb", "a\rb", "#", '""', " "),
]
_PATTERNS = [
    *(None, "", "", "^[0-9]{2}/", "2024|2026", "PL", "éder", "COMISSÃO", "."),
    *("(7/2025", "*7"),
]


def table(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from rows using the named input table's schema."""
    return spark.createDataFrame(_make_arrow_table(name, rows), SCHEMAS[name])


def transcripts(spark: SparkSession, *texts: str | None) -> DataFrame:
    """Create one transcript per text for council 1, with ids starting at 0."""
    rows = [(i, 1, f"ata-{i}.txt", NOON, text) for i, text in enumerate(texts)]
    return table(spark, "transcripts", rows)


def roster(spark: SparkSession) -> DataFrame:
    """Create the roster of council 1 from ``MEMBERS``."""
    return table(
        spark, "roster", [(i, 1, *member) for i, member in enumerate(MEMBERS, start=1)]
    )


def make_page_row(
    page_id: int, video_id: str, title: str, fetched_at: dt.datetime = NOON
) -> tuple:
    """Build a ``video_pages`` row for a successful fetch."""
    return (
        page_id,
        VIDEO_URL_PREFIX + video_id,
        fetched_at,
        200,
        f'<title>Canal</title>{{"title":"{title}"}}',
    )


def stored(spark: SparkSession, *overrides: Mapping[str, object]) -> DataFrame:
    """Create one bill event per mapping by overriding valid defaults. Row ids start at 1."""
    defaults = {
        "council_id": 1,
        "session_date": "2025-03-07",
        "bill_id": "7/2025",
        "author": "Ana Reis",
        "status": labels.DISCUSSING,
        "votes": labels.NO_VOTES,
        "attendees": "Ana Reis",
        "source_file": "ata-0.txt",
    }
    rows = [
        {"row_id": i, **defaults, **override}
        for i, override in enumerate(overrides, start=1)
    ]
    return table(spark, "bill_events", [tuple(row.values()) for row in rows])


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[tuple]]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    for name in SCHEMAS:
        pq.write_table(
            _make_arrow_table(name, tables.get(name, ())), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate random rows for every input table, in arbitrary order."""
    rng = random.Random(seed)
    choice = rng.choice

    def generate_rows(n: int, make_row) -> list[tuple]:
        return [(rng.randrange(-(2**63), 2**63), *make_row()) for _ in range(n)]

    def generate_timestamp() -> dt.datetime:
        midnight = choice([dt.datetime(2025, 7, 1), dt.datetime(2026, 1, 1)]).replace(
            tzinfo=dt.UTC
        )
        offset = dt.timedelta(hours=84 * rng.randint(-2, 2))
        return midnight + offset + dt.timedelta(microseconds=choice([0, 0, 1, -1]))

    def generate_page_fields() -> tuple:
        _, url, fetched_at, _, html = make_page_row(
            0, choice(_VIDEO_IDS), choice(_TITLES), generate_timestamp()
        )
        url = choice([url] * 9 + [VIDEO_URL_PREFIX])
        status = choice([200] * 5 + [404, None])
        return url, fetched_at, status, choice([html] * 9 + [None])

    def generate_file_content() -> bytes:
        text = choice(["", BOM]) + generate_speech(rng).replace(
            "\n", choice(["\n", "\r\n", "\r"])
        )
        edge_cases = [b"", "sessão".encode("latin-1"), text.encode() + b"\xc3"]
        return choice([text.encode()] * 6 + edge_cases)

    def generate_view_fields() -> tuple:
        start, end = (
            choice([None, dt.date.fromisoformat(choice(_DATES))]) for _ in range(2)
        )
        return (
            *(
                choice([*_COUNCIL_IDS, 99]),
                choice([None, None, None, 0, 180, 2400, -1]),
                start,
                end,
            ),
            choice([None, "", "É", "a ", "."]),
            choice([None, [], [], [None], rng.choices(_NAMES, k=9)]),
            choice([None, [], rng.choices(_STATUSES, k=5)]),
            *(choice(_PATTERNS), choice(_PATTERNS)),
            *(
                choice(["bill_id", "author", "status", "votes", None]),
                choice([True, False, None]),
            ),
        )

    rosters = {
        7: MEMBERS + _EDGE_CASE_MEMBERS,
        -3: MEMBERS[1:] + _EDGE_CASE_MEMBERS,
        2**63 - 1: MEMBERS,
    }
    members = [
        (council_id, *member)
        for council_id, council_members in rosters.items()
        for member in council_members
    ]
    inbox_keys = rng.sample(
        [(c, name) for c in sorted(set(_COUNCIL_IDS)) for name in _FILE_NAMES], 90
    )
    transcript_rows = generate_rows(
        160,
        lambda: (
            choice(_COUNCIL_IDS),
            choice(_FILE_NAMES),
            generate_timestamp(),
            _generate_transcript_text(rng),
        ),
    )
    page_rows = generate_rows(70, generate_page_fields)
    review_rows = generate_rows(
        300, lambda: (choice(transcript_rows)[0], choice(_BILL_IDS), choice(_STATUSES))
    )
    csv_files = [(7, "complete"), (7, "basic"), (-3, "basic"), (0, "complete")]
    return {
        "transcripts": transcript_rows,
        "inbox_files": generate_rows(
            90,
            lambda: (*inbox_keys.pop(), generate_timestamp(), generate_file_content()),
        ),
        "roster": generate_rows(len(members), members.pop),
        "video_pages": page_rows + page_rows[:9],
        "bill_events": generate_rows(
            700, lambda: (choice(_COUNCIL_IDS), *_generate_event_fields(rng))
        ),
        "event_csv_lines": generate_rows(
            400, lambda: (*choice(csv_files), _generate_csv_line(rng))
        ),
        "saved_views": generate_rows(60, generate_view_fields),
        "status_reviews": review_rows + review_rows[:9],
    }


def generate_speech(rng: random.Random) -> str:
    """Randomly mix cue phrases, names, citations and filler to exercise every span boundary."""

    def generate_fragment() -> str:
        citation = rng.choice(_CITATIONS).format(rng.choice(_BILL_IDS))
        attribution = f"{rng.choice(_PHRASES[:6])} {rng.choice(_NAMES)}"
        filler = rng.choice("x.é👏") * rng.choice([3, 40, 130, 170, 440, 950])
        url_or_date = rng.choice(
            [VIDEO_URL_PREFIX + rng.choice(_VIDEO_IDS), rng.choice(_SPOKEN_DATES)]
        )
        roll_call_entry = rng.choice(_NAMES) + rng.choice(["", ", ausente"])
        common_fragments = rng.choice(_PHRASES), rng.choice(_PHRASES), roll_call_entry
        return rng.choice(
            [
                citation,
                f"{citation} {attribution}",
                attribution,
                filler,
                url_or_date,
                *common_fragments,
            ]
        )

    words = " ".join(generate_fragment() for _ in range(rng.randint(1, 120))).split(" ")
    text = "".join(rng.choice(_SEPARATORS) + word for word in words).lstrip(" ")
    return rng.choice([text, text, text, text.upper(), text.lower()])


def _generate_transcript_text(rng: random.Random) -> str | None:
    return rng.choice([generate_speech(rng)] * 14 + ["", None])


def _generate_event_fields(rng: random.Random) -> list[str | None]:
    def choose_padded(values: list) -> str | None:
        value = rng.choice(values)
        return (
            value
            if value is None
            else rng.choice(_PADDING) + value + rng.choice(_PADDING)
        )

    attendees = ",".join(
        choose_padded([*_NAMES, "", labels.NO_ROLL_CALL]) for _ in range(3)
    )
    return [
        rng.choice(_DATES * 4 + _EDGE_CASE_DATES),
        choose_padded(
            [*_BILL_IDS, *(f"{n}/2024" for n in range(40, 70)), "pl 7/2025", "", None]
        ),
        choose_padded([*_NAMES, "Ana Reis", "Ana Reis", "", None]),
        choose_padded(_STATUSES),
        rng.choice([labels.NO_VOTES] * 9 + _FREE_TEXTS),
        rng.choice([attendees] * 3 + [labels.NO_ROLL_CALL, "", None]),
        rng.choice(_FILE_NAMES[:12] + _FILE_NAMES[-8:-5] + ["", None, " ata.txt "]),
    ]


def _generate_csv_line(rng: random.Random) -> str:
    def format_field(field: str | None) -> str:
        text = (field or "").replace("\n", "").replace("\r", "")
        needs_quotes = '"' in text or "," in text or rng.random() < 0.1
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    line = ",".join(map(format_field, _generate_event_fields(rng)))
    split_pos = rng.randrange(len(line))
    malformed_lines = [
        line[:split_pos],
        f'{line[:split_pos]}"{line[split_pos:]}',
        line + ",extra",
        HEADER_LINE,
        "",
    ]
    return rng.choice([line] * 15 + malformed_lines)


def _make_arrow_table(name: str, rows: Iterable[tuple]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
