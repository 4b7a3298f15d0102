"""Author and member queries: activity, approvals, co-occurrence, name matching and attendance."""

from pyspark.sql import DataFrame, SparkSession

from plenaria.operators import authors, members, partnerships, spellings
from plenaria.queries import inputs


def top_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each council's ten most active authors."""
    return authors.top_authors(inputs.events(spark, data_dir))


def author_approval_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approval rate of each author with at least three events."""
    return authors.author_approval_rates(inputs.events(spark, data_dir))


def top_approval_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten approval rates per council among authors with at least three events."""
    return authors.top_approval_rates(inputs.events(spark, data_dir))


def author_profile(
    spark: SparkSession, data_dir: str, author: str | None = None
) -> DataFrame:
    """Return each author's volume, approval rate and active date range."""
    return authors.author_profile(inputs.events(spark, data_dir), author)


def author_status_distribution(
    spark: SparkSession, data_dir: str, author: str | None = None
) -> DataFrame:
    """Compute the distribution of event statuses per author."""
    return authors.author_status_distribution(inputs.events(spark, data_dir), author)


def author_monthly_counts(
    spark: SparkSession, data_dir: str, author: str | None = None
) -> DataFrame:
    """Count events per author and month."""
    return authors.author_monthly_counts(inputs.events(spark, data_dir), author)


def author_bills(
    spark: SparkSession, data_dir: str, author: str | None = None
) -> DataFrame:
    """Return each author's events, newest first."""
    return authors.author_bills(inputs.events(spark, data_dir), author)


def session_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs of authors with bills on the same session date."""
    return partnerships.build_session_pairs(inputs.events(spark, data_dir))


def pair_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, for each author pair, the session dates on which both had bills."""
    return partnerships.compute_pair_frequencies(inputs.events(spark, data_dir))


def top_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent author pairs per council."""
    return partnerships.top_pairs(inputs.events(spark, data_dir))


def author_blocs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find blocs of authors who repeatedly have bills in the same sessions."""
    return partnerships.find_author_blocs(inputs.events(spark, data_dir))


def author_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each author's centrality in their council's co-occurrence graph."""
    return partnerships.compute_author_influence(inputs.events(spark, data_dir))


def author_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster spellings that likely refer to the same author, as candidate aliases."""
    return spellings.cluster_author_spellings(inputs.stored(spark, data_dir))


def resolve_author_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each author spelling to a roster member."""
    stored_events = inputs.stored(spark, data_dir)
    roster = inputs.roster(spark, data_dir)
    return spellings.resolve_author_names(stored_events, roster)


def member_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank members by approved bills, aggregating across all spellings of their name."""
    return members.member_scorecard(
        inputs.events(spark, data_dir), inputs.roster(spark, data_dir)
    )


def member_attendance_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each member's attendance rate and longest absence streak."""
    events = inputs.events(spark, data_dir)
    roster = inputs.roster(spark, data_dir)
    return members.member_attendance_rates(events, roster)


def unlisted_attendees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find roll-call names that are missing from the roster."""
    events = inputs.events(spark, data_dir)
    roster = inputs.roster(spark, data_dir)
    return members.unlisted_attendees(events, roster)
