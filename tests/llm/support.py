"""Helpers for building small test corpora. All languages, texts and noise are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import get_data_dir

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

SYLLABLES = {
    "ka": "ka ki ku ta ti tu na ni mo ro".split(),
    "ør": "ør sk bj ø æg hv ld rd sv gr".split(),
    "жи": "жи ша ло ве ду ры по за ни мы".split(),
}

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = (
    "row id check hash key count size rank position copy n_bytes bytes spans slot home draw "
    "score labels digest hub weight target n_copies first last ids found word"
).split()


def generate_text(seed: int, n_words: int, lang: str = "ka") -> str:
    rng = random.Random(f"{seed} {lang}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Build rows with nulls in each column, blank and very long texts, duplicates and extreme IDs."""
    texts = [
        None,
        "",
        " \t\r\n\v\f",
        "x",
        "123 ... !",
        "a\xa0b\x00c 👏 İ É",
        generate_text(1, 30_000),
    ]
    return [
        *((-100 - index, text, "ka", "web") for index, text in enumerate(texts)),
        *[(-200, generate_text(2, 120), "ka", "web")] * 3,
        (-201, generate_text(3, 120), None, None),
        (-201, generate_text(4, 120), "ka", ""),
        (None, generate_text(5, 120), "ka", "web"),
        (None, generate_text(6, 120), "ka", None),
        (None, None, None, None),
        (2**63 - 1, generate_text(7, 120), "ka", "web"),
        (-(2**63), generate_text(8, 120), "ka", "web"),
    ]


def make_document_rows(texts: Iterable[str | None]) -> list[tuple]:
    return [(doc_id, text, "ka", "web") for doc_id, text in enumerate(texts)]


def make_documents_arrow(rows: Iterable[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], n_partitions: int = 2
) -> DataFrame:
    """Build a documents DataFrame with an extra column for each of ``COLLIDING_COLUMN_NAMES``."""
    docs_df = spark.createDataFrame(make_documents_arrow(rows)).coalesce(n_partitions)
    return docs_df.withColumns(dict.fromkeys(COLLIDING_COLUMN_NAMES, lit("extra")))


def load_sample_rows(name: str = "documents", size: str = "sf0.001") -> list[tuple]:
    table = pq.read_table(f"{get_data_dir(size)}/{name}.parquet")
    return [tuple(row.values()) for row in table.to_pylist()]


def split_words(text: str | None, lower: bool = False) -> list[bytes]:
    """Split text into words as bytes, so that splitting and lowercasing only affect ASCII."""
    encoded = (text or "").encode()
    return (encoded.lower() if lower else encoded).split()
