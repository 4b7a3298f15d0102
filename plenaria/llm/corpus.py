"""Shared Spark helpers for tokenization, document join keys, fold assignment and sampling."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    shiftrightunsigned,
    translate,
    xxhash64,
)

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def document_key() -> list[Column]:
    """Return the non-null join key columns ``id`` and ``check``, shared only by duplicate rows.

    Results are joined back to documents on this key, so rows with a null or non-unique ``doc_id``
    still get the result for their own text.
    """
    doc_id = coalesce(col("doc_id").cast("bigint"), lit(-(2**63)))
    return [doc_id.alias("id"), xxhash64("doc_id", "text").alias("check")]


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of the decimal ``doc_id``, modulo ``n_folds``, equals ``fold``.

    A null id belongs to no fold.
    """
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % n_folds).eqNullSafe(fold)


def hash_to_uniform(*cols: Column | str) -> Column:
    """Hash columns to a pseudorandom number in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*cols), 11) / float(2**53)


def take_bounded_sample(
    df: DataFrame, n_rows: int, sample_key: Column, max_rows: int
) -> DataFrame:
    """Return up to ``max_rows`` of ``n_rows`` rows, by ascending uniform ``sample_key``."""
    is_candidate = sample_key < (2 * max_rows + 100) / max(n_rows, 1)
    return df.filter(is_candidate).orderBy(sample_key).limit(max_rows)
