"""Extract bill events from transcripts and audit the processing outcome of each file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_zip,
    col,
    concat_ws,
    count_if,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    transform,
    when,
)

from plenaria import labels
from plenaria.columns import COUNCIL_KEY, EVENT_FIELDS, FILE_KEY
from plenaria.functions.outcomes import status_of_rule
from plenaria.functions.text import bind_once
from plenaria.operators import dating, mentions, speakers
from plenaria.operators.aliases import Roster, with_aliases
from plenaria.operators.cleaning import dedupe_events
from plenaria.operators.quality import with_overall_row
from plenaria.rules import DEFAULT_RULES, Rules

# Processing outcomes for a transcript.
PROCESSED = "processed"
NO_DATE = "no_date"
ERROR = "error"

# Columns extracted from every transcript, whether or not its date can be resolved.
_EXTRACTED_COLUMNS = (
    "transcript_id",
    *FILE_KEY,
    "video_id",
    "attendees",
    "bill_ids",
    "authors",
    "statuses",
)


def parse_sessions(
    transcripts: DataFrame,
    roster: Roster,
    titles: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Parse each transcript into one row containing all extracted fields.

    ``titles`` is either the stored video pages or the output of ``dating.title_dates``.
    ``bill_ids``, ``authors`` and ``statuses`` are parallel arrays with one entry per distinct bill.
    Only a bill's first mention is parsed, so later mentions never fill in a missing author.

    The text is scanned once and dropped before the first join; only the few excerpts that may
    contain a name are joined with the roster.
    """
    return _with_date_and_outcome(
        _extract_fields(transcripts, roster, rules), titles, rules
    )


def retry_undated_sessions(
    undated: DataFrame, titles: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Retry undated ``parse_sessions`` rows against newer titles, without rereading the text."""
    constant_columns = {"readable": lit(True), "body_date": lit(None).cast("date")}
    return _with_date_and_outcome(
        undated.select(*_EXTRACTED_COLUMNS).withColumns(constant_columns), titles, rules
    )


def explode_session_events(sessions: DataFrame) -> DataFrame:
    """Explode dated ``parse_sessions`` rows into one event per bill that has an author.

    ``bill_no`` is the bill's 1-based position in the transcript, in order of first mention.
    """
    bills = when(
        col("outcome") == PROCESSED, arrays_zip("bill_ids", "authors", "statuses")
    )
    return (
        sessions.select("*", posexplode(bills).alias("bill_no", "bill"))
        .withColumns(
            {
                "bill_id": col("bill.bill_ids"),
                "author": col("bill.authors"),
                "status": col("bill.statuses"),
                "votes": lit(labels.NO_VOTES),
                "bill_no": col("bill_no") + 1,
            }
        )
        .filter(isnotnull("author"))
        .select("transcript_id", *COUNCIL_KEY, *EVENT_FIELDS, "bill_no")
    )


def deduplicate_loads(events: DataFrame) -> DataFrame:
    """Deduplicate events per file and bill, keeping the one from the earliest load."""
    return dedupe_events(events, order="transcript_id")


def extract_events(
    transcripts: DataFrame,
    roster: Roster,
    titles: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Extract bill events from transcripts, one per bill and file."""
    return deduplicate_loads(
        explode_session_events(parse_sessions(transcripts, roster, titles, rules))
    )


def file_outcomes(sessions: DataFrame) -> DataFrame:
    """Return each ``parse_sessions`` row's outcome, date, and counts of bills with and without an author."""
    authors = when(col("outcome") == PROCESSED, col("authors")).otherwise(array())
    n_bills = size(array_compact(authors)).cast("bigint")
    return sessions.select(
        "transcript_id",
        *FILE_KEY,
        "outcome",
        "session_date",
        "date_origin",
        n_bills.alias("n_bills"),
        (size(authors) - n_bills).alias("n_no_author"),
    )


def audit_transcripts(
    transcripts: DataFrame,
    roster: Roster,
    titles: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute file outcomes from transcripts, skipping the fields that only events need."""
    # Date resolution may materialize these rows, and Spark cannot prune columns across that boundary.
    extracted = _extract_fields(transcripts, roster, rules).drop(
        "attendees", "bill_ids", "statuses"
    )
    return file_outcomes(_with_date_and_outcome(extracted, titles, rules))


def extraction_stats(outcomes: DataFrame) -> DataFrame:
    """Aggregate the output of ``file_outcomes`` per council and overall."""
    outcome = col("outcome")
    origin = col("date_origin")
    return with_overall_row(
        outcomes.groupBy(*COUNCIL_KEY).agg(
            count_if(outcome == PROCESSED).alias("n_processed"),
            count_if(outcome == NO_DATE).alias("n_no_date"),
            count_if(outcome == ERROR).alias("n_error"),
            count_if(origin == labels.FROM_BODY).alias("n_body_date"),
            count_if(origin == labels.FROM_TITLE).alias("n_title_date"),
            F.sum("n_bills").alias("n_bills"),
            F.sum("n_no_author").alias("n_no_author"),
        )
    )


def _extract_fields(transcripts: DataFrame, roster: Roster, rules: Rules) -> DataFrame:
    parsed = dating.with_date_features(
        mentions.with_first_mentions(transcripts, rules), rules
    ).select(
        "transcript_id",
        *FILE_KEY,
        isnotnull("text").alias("readable"),
        "body_date",
        "video_id",
        col("mentions.bill_id").alias("bill_ids"),
        mentions.match_outcome_rules(rules).alias("outcome_rules"),
        speakers.author_contexts(rules).alias("clues"),
        speakers.normalized_roll_call().alias("roll_call"),
    )
    author_contexts = col("clues")
    roll_call = col("roll_call")
    search_text = concat_ws(
        "", roll_call, speakers.concat_author_contexts(author_contexts)
    )
    resolved = with_aliases(parsed, roster, search_text).withColumns(
        {
            "authors": speakers.authors(author_contexts)["author"],
            "attendees": bind_once(
                speakers.present_members(roll_call), speakers.attendee_list
            ),
            "statuses": transform("outcome_rules", status_of_rule),
        }
    )
    return resolved.select(*_EXTRACTED_COLUMNS, "readable", "body_date")


def _with_date_and_outcome(
    extracted: DataFrame, titles: DataFrame, rules: Rules
) -> DataFrame:
    outcome = (
        when(~col("readable"), ERROR)
        .when(isnull("session_date"), NO_DATE)
        .otherwise(PROCESSED)
    )
    dated = dating.with_session_date(extracted, titles, rules)
    passthrough_columns = extracted.drop("readable", "body_date").columns
    return dated.select(
        *passthrough_columns, outcome.alias("outcome"), "session_date", "date_origin"
    )
