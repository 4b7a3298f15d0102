"""Transcript ingestion: validate inbox folders, read their files and upsert them into the archive."""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    desc,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    sha2,
    struct,
    try_add,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)

from plenaria.columns import FILE_KEY
from plenaria.operators import inbox
from plenaria.scale.groups import first_per_key
from plenaria.scale.scratch import materialize
from plenaria.sources.folders import list_council_dirs, read_files
from plenaria.sources.store import StoredTable

logger = logging.getLogger(__name__)

# Offset new ids from the highest stored id to avoid collisions with loads that were not archived.
_ID_GAP = 2**32


class InboxDiagnostics(NamedTuple):
    """Inbox validation results: ``files`` has one row per file and ``problems`` one per problem."""

    files: DataFrame
    problems: DataFrame


def diagnose_folders(
    spark: SparkSession, inbox_dir: str, councils: DataFrame
) -> InboxDiagnostics:
    """Read and validate the inbox. Each ``council_id`` in ``councils`` should have a folder."""
    folders = list_council_dirs(spark, inbox_dir)
    previews = materialize(
        inbox.preview_transcripts(read_files(spark, inbox_dir, folders))
    )
    problems = inbox.find_inbox_problems(previews, folders, councils)
    for problem, count in problems.groupBy("problem").count().collect():
        logger.warning("%s: %d cases of %s", inbox_dir, count, problem)
    return InboxDiagnostics(inbox.with_folder_counts(previews), problems)


def store_transcripts(
    spark: SparkSession, inbox_dir: str, output_dir: str
) -> DataFrame:
    """Compact the inbox's small files into a single table and return it."""
    table = StoredTable(spark, output_dir)
    table.replace(inbox.scan_transcripts(read_files(spark, inbox_dir)))
    transcripts = table.read()
    _report_unreadable(transcripts)
    return transcripts


class TranscriptArchive:
    """Stores the latest readable version of each transcript file, ready for extraction.

    ``change_kind`` records how a row was written: "kept" (initial load), "inserted" or "updated".
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = StoredTable(spark, path, key=FILE_KEY)

    def load(self, transcripts: DataFrame) -> None:
        """Overwrite the archive from a table that may contain several versions of each file."""
        audit_columns = {
            "change_kind": lit("kept"),
            "inbox_version": lit(None).cast("string"),
        }
        self.table.replace(_get_latest_readable(transcripts).withColumns(audit_columns))

    def merge(self, files: DataFrame) -> DataFrame:
        """Upsert the inbox files that are no older than their stored version, assigning new ids.

        Stored text is not read, and the merge is idempotent: already merged files are not rewritten.
        Returns the unreadable files, which never overwrite stored rows.
        """
        incoming = materialize(inbox.scan_transcripts(files))
        archive = self.table.read()
        stored_versions = archive.join(incoming, list(FILE_KEY), "left_semi").select(
            *FILE_KEY, struct("received_at", "inbox_version").alias("stored")
        )
        audit_columns = {
            "change_kind": when(isnull("stored"), "inserted").otherwise("updated"),
            "inbox_version": sha2(
                concat_ws(" ", unix_micros("received_at"), "text"), 256
            ),
        }
        is_new_version = "received_at >= stored.received_at AND NOT inbox_version <=> stored.inbox_version"
        self.table.add(
            _get_latest_readable(incoming)
            .join(stored_versions, list(FILE_KEY), "left")
            .withColumns(audit_columns)
            .filter(f"stored IS NULL OR {is_new_version}")
            .withColumn("transcript_id", _generate_transcript_id(archive))
            .drop("stored")
        )
        return _report_unreadable(incoming)


def _get_latest_readable(transcripts: DataFrame) -> DataFrame:
    readable = transcripts.filter(isnotnull("text"))
    latest = first_per_key(
        readable, FILE_KEY, [desc("received_at"), desc("transcript_id")]
    )
    return latest.select("transcript_id", *FILE_KEY, "received_at", "text")


def _generate_transcript_id(archive: DataFrame) -> Column:
    """Generate an id greater than all stored ids, falling back to a hash on 64-bit overflow."""
    (max_id,) = archive.agg(zeroifnull(F.max("transcript_id"))).first()
    next_id = try_add(lit(max_id), monotonically_increasing_id() + _ID_GAP)
    return coalesce(next_id, xxhash64(*FILE_KEY, "inbox_version"))


def _report_unreadable(transcripts: DataFrame) -> DataFrame:
    unreadable = transcripts.filter("NOT readable").select(*FILE_KEY, "error")
    if count := unreadable.count():
        logger.warning("%d transcript files could not be read", count)
    return unreadable
