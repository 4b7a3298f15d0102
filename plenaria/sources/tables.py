"""Schemas and readers for the input tables, stored as ``<name>.parquet`` in one data directory."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    # One row per ingestion of a transcript file. The text is null if the file could not be read.
    "transcripts": (
        "transcript_id BIGINT, council_id BIGINT, source_file STRING, received_at TIMESTAMP, "
        "text STRING"
    ),
    # One row per raw file pending in a council's inbox directory.
    "inbox_files": (
        "file_id BIGINT, council_id BIGINT, file_name STRING, modified_at TIMESTAMP, content BINARY"
    ),
    # One row per council member. The lowest ID takes precedence if a name matches several members.
    "roster": "member_id BIGINT, council_id BIGINT, member_name STRING, aliases ARRAY<STRING>",
    # One row per fetch of a video page, including failed fetches.
    "video_pages": (
        "page_id BIGINT, url STRING, fetched_at TIMESTAMP, http_status INT, html STRING"
    ),
    # Raw stored events: one row per bill and recording, with event fields as unparsed strings.
    "bill_events": (
        "row_id BIGINT, council_id BIGINT, session_date STRING, bill_id STRING, author STRING, "
        "status STRING, votes STRING, attendees STRING, source_file STRING"
    ),
    # One row per line of a council's "complete" or "basic" event CSV.
    "event_csv_lines": "line_id BIGINT, council_id BIGINT, file_kind STRING, csv_line STRING",
    # One row per set of filter and sort settings saved by a dashboard user.
    "saved_views": (
        "view_id BIGINT, council_id BIGINT, period_days INT, start_date DATE, end_date DATE, "
        "author_search STRING, authors ARRAY<STRING>, statuses ARRAY<STRING>, "
        "bill_pattern STRING, search_term STRING, sort_column STRING, sort_ascending BOOLEAN"
    ),
    # One row per bill status manually labeled from a transcript.
    "status_reviews": (
        "review_id BIGINT, transcript_id BIGINT, bill_id STRING, reviewed_status STRING"
    ),
    # One row per passage with manually annotated named entities.
    "entity_reviews": (
        "passage_id BIGINT, transcript_id BIGINT, "
        "marks ARRAY<STRUCT<pos: INT, entity: STRING, entity_type: STRING>>"
    ),
    # One row per subject label assigned to a bill.
    "subject_reviews": "filing_id BIGINT, council_id BIGINT, bill_id STRING, subject STRING",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``name`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving in ``folder``, oldest first, with the schema of ``name``.

    Each micro-batch reads all pending files unless ``files_per_batch`` sets a limit.
    """
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.schema(SCHEMAS[name]).options(**options).parquet(folder)
