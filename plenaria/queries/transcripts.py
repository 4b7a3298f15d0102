"""Queries that extract dates, roll calls, bills, authors and outcomes from transcripts."""

from pyspark.sql import DataFrame, SparkSession

from plenaria.columns import FILE_KEY
from plenaria.operators import aliases, dating, extraction, inbox, mentions, speakers
from plenaria.plans.archive import TranscriptArchive
from plenaria.plans.extraction import rebuild_events
from plenaria.queries import inputs
from plenaria.scale.scratch import new_scratch_path
from plenaria.sources.tables import read_table


def corpus_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total files and transcript files in each council's inbox."""
    return inbox.count_corpus_files(inputs.inbox_files(spark, data_dir))


def upsert_transcripts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the inbox into the archive and return the latest readable text of each file."""
    archive = TranscriptArchive(spark, output_dir or new_scratch_path(spark))
    if not archive.table.exists():
        archive.load(read_table(spark, data_dir, "transcripts"))
    archive.merge(inputs.inbox_files(spark, data_dir))
    return archive.table.read().select(*FILE_KEY, "change_kind", "text")


def video_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the source video ID of each transcript."""
    return dating.extract_video_ids(inputs.transcripts(spark, data_dir))


def page_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one decoded page title per video."""
    return dating.extract_page_titles(inputs.pages(spark, data_dir))


def title_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the session date from each video title."""
    return dating.title_dates(inputs.pages(spark, data_dir))


def attach_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join transcripts that have no spoken date to the video titles used as a fallback."""
    undated = dating.filter_awaiting_title(inputs.transcripts(spark, data_dir))
    with_titles = dating.attach_titles(undated, inputs.titles(spark, data_dir))
    return with_titles.select("transcript_id", "video_id", "title", "title_date")


def body_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the spelled-out date from the opening of each transcript."""
    return dating.body_dates(inputs.transcripts(spark, data_dir))


def numeric_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first DD/MM/YYYY date of each transcript in ISO format."""
    return dating.numeric_dates(inputs.transcripts(spark, data_dir))


def session_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each transcript's session date from its text, falling back to the video title."""
    transcripts = inputs.transcripts(spark, data_dir)
    titles = inputs.titles(spark, data_dir)
    return dating.resolve_session_dates(transcripts, titles)


def pending_title_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the videos whose page must be fetched to resolve a session date."""
    transcripts = inputs.transcripts(spark, data_dir)
    pages = inputs.pages(spark, data_dir)
    return dating.pending_title_lookups(transcripts, pages)


def date_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transcripts whose text and video title have different dates."""
    transcripts = inputs.transcripts(spark, data_dir)
    titles = inputs.titles(spark, data_dir)
    return dating.find_date_conflicts(transcripts, titles)


def files_per_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate dated transcripts by council and session date."""
    date_features = dating.with_date_features(inputs.transcripts(spark, data_dir))
    return dating.files_per_date(
        dating.with_session_date(date_features, inputs.titles(spark, data_dir))
    )


def roll_call_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the roll-call passage of each transcript."""
    return speakers.extract_roll_call_blocks(inputs.transcripts(spark, data_dir))


def attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the members named in each transcript's roll call."""
    return speakers.extract_attendance(
        inputs.transcripts(spark, data_dir), inputs.roster(spark, data_dir)
    )


def declared_absences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the members who are named in a roll call only as absent."""
    transcripts = inputs.transcripts(spark, data_dir)
    roster = inputs.roster(spark, data_dir)
    return speakers.extract_declared_absences(transcripts, roster)


def ambiguous_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find aliases shared by several members of a council, and the member each resolves to."""
    return aliases.ambiguous_aliases(inputs.roster(spark, data_dir))


def match_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the members named anywhere in each transcript."""
    transcripts = inputs.transcripts(spark, data_dir)
    roster = inputs.roster(spark, data_dir)
    return speakers.match_members(transcripts, roster)


def bill_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every bill mention and its position in the text."""
    return mentions.bill_mentions(inputs.transcripts(spark, data_dir))


def first_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first mention of each bill per transcript."""
    return mentions.first_mentions(inputs.transcripts(spark, data_dir))


def mention_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the context window around the first mention of each bill per transcript."""
    return mentions.mention_contexts(inputs.transcripts(spark, data_dir))


def attribute_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each bill in each transcript to a member."""
    transcripts = inputs.transcripts(spark, data_dir)
    roster = inputs.roster(spark, data_dir)
    return speakers.attribute_authors(transcripts, roster)


def classify_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the outcome of each bill in each transcript."""
    return mentions.classify_status(inputs.transcripts(spark, data_dir))


def first_bill_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the ID of the first formally cited bill in each transcript."""
    return mentions.extract_first_bill_ids(inputs.transcripts(spark, data_dir))


def vote_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each passage from the opening of a vote to its outcome."""
    return mentions.vote_blocks(inputs.transcripts(spark, data_dir))


def missed_bill_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bills that are cited only in formats the extractor does not support."""
    return mentions.find_missed_bill_references(inputs.transcripts(spark, data_dir))


def extract_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the event table from the full archive."""
    tables = inputs.read_extraction_inputs(spark, data_dir)
    return rebuild_events(*tables, output_dir or new_scratch_path(spark)).events.drop(
        "bill_no"
    )


def file_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extraction outcome of each transcript."""
    return extraction.audit_transcripts(*inputs.read_extraction_inputs(spark, data_dir))


def extraction_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute extraction totals per council and overall."""
    return extraction.extraction_stats(file_outcomes(spark, data_dir))
