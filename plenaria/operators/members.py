"""Attendance and bill metrics for each roster member, computed from the stored events."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    greatest,
    isnotnull,
    lag,
    lower,
    min_by,
    row_number,
    split,
    struct,
    when,
)

from plenaria.columns import (
    AUTHOR_KEY,
    BILL_KEY,
    CHRONOLOGICAL_ORDER,
    COUNCIL_KEY,
    SESSION_KEY,
)
from plenaria.functions.outcomes import is_approved, percentage
from plenaria.functions.text import strip
from plenaria.labels import NO_ROLL_CALL
from plenaria.operators.bills import has_bill
from plenaria.operators.spellings import resolve_author_names
from plenaria.scale.joins import lookup
from plenaria.scale.scratch import materialize

_MEMBER_COLUMNS = ("member_id", "council_id", "member_name")


def get_session_attendees(events: DataFrame) -> DataFrame:
    """Return the names in each session's roll calls; a name can repeat if the roll calls differ."""
    # All events from a recording share the same attendee list, so deduplicate before exploding.
    roll_calls = events.filter(col("attendees") != NO_ROLL_CALL).select(
        *SESSION_KEY, "attendees"
    )
    return (
        roll_calls.distinct()
        .select(*SESSION_KEY, explode(split("attendees", ",")).alias("attendee"))
        .withColumn("attendee", strip("attendee"))
        .filter(~col("attendee").isin("", NO_ROLL_CALL))
    )


def member_attendance_rates(events: DataFrame, roster: DataFrame) -> DataFrame:
    """Compute each member's attendance rate and longest absence streak over sessions with a roll call."""
    attendance = materialize(get_session_attendees(events).distinct())
    # Both windows have at most one row per date in each partition, which bounds partition size.
    council_window = Window.partitionBy(*COUNCIL_KEY)
    sessions = (
        attendance.select(*SESSION_KEY)
        .distinct()
        .withColumn(
            "session_no", row_number().over(council_window.orderBy("session_date"))
        )
    )
    attendee_window = Window.partitionBy(*COUNCIL_KEY, "attendee").orderBy("session_no")
    missed_before = (
        col("session_no") - lag("session_no", default=0).over(attendee_window) - 1
    )
    attendance_stats = (
        lookup(attendance, sessions, SESSION_KEY, "inner")
        .withColumn("missed_before", missed_before)
        .groupBy(*COUNCIL_KEY, col("attendee").alias("member_name"))
        .agg(
            count("*").alias("n_present"),
            F.max("missed_before").alias("longest_gap"),
            F.max("session_no").alias("last_attended"),
        )
    )
    session_counts = sessions.groupBy(*COUNCIL_KEY).agg(count("*").alias("n_sessions"))
    trailing_absences = col("n_sessions") - col("last_attended")
    return (
        lookup(roster, session_counts, COUNCIL_KEY)
        .join(attendance_stats, [*COUNCIL_KEY, "member_name"], "left")
        .fillna(0, ["n_sessions", "n_present", "longest_gap", "last_attended"])
        .select(
            *_MEMBER_COLUMNS,
            "n_sessions",
            "n_present",
            percentage("n_present", "n_sessions").alias("attendance_pct"),
            greatest("longest_gap", trailing_absences).alias("longest_absence"),
        )
    )


def unlisted_attendees(events: DataFrame, roster: DataFrame) -> DataFrame:
    """Return roll call names that match no member name or alias, ignoring case."""
    roster_names = roster.select(
        *COUNCIL_KEY, explode(concat(array("member_name"), "aliases")).alias("name")
    ).withColumn("name", lower("name"))
    attendees = get_session_attendees(events).withColumn("name", lower("attendee"))
    return (
        lookup(attendees, roster_names, [*COUNCIL_KEY, "name"], "left_anti")
        .groupBy(*COUNCIL_KEY, "attendee")
        .agg(
            count_distinct("session_date").alias("n_sessions"),
            F.min("session_date").alias("first_date"),
            F.max("session_date").alias("last_date"),
        )
    )


def member_scorecard(events: DataFrame, roster: DataFrame) -> DataFrame:
    """Count each member's distinct bills and approvals across name variants, and rank by approvals.

    A bill is attributed to the first member named as its author. Members with the same number of
    approvals share a rank.
    """
    resolved_authors = resolve_author_names(events, roster).select(
        *AUTHOR_KEY, "member_id"
    )
    attribution_order = when(isnotnull("member_id"), struct(*CHRONOLOGICAL_ORDER))
    bills = (
        lookup(events.filter(has_bill()), resolved_authors, AUTHOR_KEY)
        .groupBy(*BILL_KEY)
        .agg(
            min_by("member_id", attribution_order).alias("member_id"),
            bool_or(is_approved()).alias("approved"),
        )
    )
    bill_counts = bills.groupBy("member_id").agg(
        count("*").alias("n_bills"), count_if("approved").alias("n_approved")
    )
    scores = materialize(
        roster.select(*_MEMBER_COLUMNS)
        .join(bill_counts, "member_id", "left")
        .fillna(0, bill_counts.columns[1:])
    )
    # Rank the distinct scores, whose cardinality stays low even for a very large roster.
    rank_window = Window.partitionBy(*COUNCIL_KEY).orderBy(desc("n_approved"))
    rank = (
        (F.sum("count").over(rank_window) - col("count") + 1)
        .cast("int")
        .alias("council_rank")
    )
    ranks = (
        scores.groupBy(*COUNCIL_KEY, "n_approved")
        .count()
        .select(*COUNCIL_KEY, "n_approved", rank)
    )
    scores_with_rate = scores.withColumn(
        "approval_pct", percentage("n_approved", "n_bills")
    )
    return lookup(scores_with_rate, ranks, [*COUNCIL_KEY, "n_approved"])
