"""Inspect raw files in council folders, from ``sources.folders`` or a table with the same schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    length,
    lit,
    substring,
    when,
)

from plenaria.columns import COUNCIL_KEY
from plenaria.functions.text import decode_text_file
from plenaria.scale.joins import lookup
from plenaria.sources.folders import TRANSCRIPT_SUFFIX


def scan_transcripts(files: DataFrame) -> DataFrame:
    """Decode the text of each transcript file, setting ``error`` if it cannot be read."""
    return (
        files.filter(_is_transcript())
        .withColumn("text", decode_text_file(col("content")))
        .select(
            col("file_id").alias("transcript_id"),
            *COUNCIL_KEY,
            col("file_name").alias("source_file"),
            col("modified_at").alias("received_at"),
            isnotnull("text").alias("readable"),
            "text",
            _read_error_column(),
        )
    )


def count_corpus_files(files: DataFrame) -> DataFrame:
    """Count all files and transcript files in each council's folder."""
    return files.groupBy(*COUNCIL_KEY).agg(
        count("*").alias("folder_files"), count_if(_is_transcript()).alias("folder_txt")
    )


def preview_transcripts(files: DataFrame, preview_length: int = 500) -> DataFrame:
    """Return each file's size and, for transcripts, a ``readable`` flag and a text preview."""
    text = when(_is_transcript(), decode_text_file(col("content")))
    return files.withColumn("text", text).select(
        *COUNCIL_KEY,
        "file_name",
        _is_transcript().alias("is_txt"),
        "n_bytes",
        when(_is_transcript(), isnotnull("text")).alias("readable"),
        length("text").alias("n_chars"),
        substring("text", 1, preview_length).alias("preview"),
        _read_error_column(),
    )


def with_folder_counts(previews: DataFrame) -> DataFrame:
    """Add each folder's ``count_corpus_files`` totals to the output of ``preview_transcripts``."""
    preview_columns = ("readable", "n_chars", "preview")
    return lookup(previews, count_corpus_files(previews), COUNCIL_KEY).select(
        *COUNCIL_KEY,
        "file_name",
        "is_txt",
        "n_bytes",
        "folder_files",
        "folder_txt",
        *preview_columns,
    )


def find_inbox_problems(
    previews: DataFrame, folders: DataFrame, expected_councils: DataFrame
) -> DataFrame:
    """Report expected councils without a folder, folders without transcripts, and unreadable files."""

    def with_problem(df: DataFrame, problem: str) -> DataFrame:
        return df.withColumn("problem", lit(problem))

    existing_folders = folders.select(*COUNCIL_KEY)
    missing_folders = expected_councils.select(*COUNCIL_KEY).subtract(existing_folders)
    without_transcripts = existing_folders.subtract(
        previews.filter("is_txt").select(*COUNCIL_KEY).distinct()
    )
    unreadable_files = previews.filter("NOT readable").select(
        *COUNCIL_KEY, "file_name", "error"
    )
    return (
        with_problem(unreadable_files, "unreadable_file")
        .unionByName(
            with_problem(missing_folders, "missing_folder"), allowMissingColumns=True
        )
        .unionByName(
            with_problem(without_transcripts, "no_transcripts"),
            allowMissingColumns=True,
        )
    )


def _read_error_column() -> Column:
    reason = coalesce("problem", lit("the file is not valid UTF-8"))
    return when(_is_transcript() & isnull("text"), reason).alias("error")


def _is_transcript() -> Column:
    return col("file_name").endswith(TRANSCRIPT_SUFFIX)
