"""Resolve session dates from the transcript body, falling back to the video title."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    datediff,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)

from plenaria import labels
from plenaria.columns import SESSION_KEY
from plenaria.functions import dates, videos
from plenaria.rules import DEFAULT_RULES, Rules
from plenaria.scale import limits
from plenaria.scale.joins import lookup
from plenaria.scale.scratch import materialize

_HTTP_OK = 200
_BYTES_PER_BROADCAST_ID = 64


def extract_video_ids(
    transcripts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Extract each transcript's video ID and its origin (header URL or file name)."""
    candidate_ids = transcripts.select(
        "transcript_id",
        videos.extract_header_video_id("text", rules).alias("url"),
        videos.extract_file_name_video_id("source_file").alias("file_name"),
    )
    origin = when(isnotnull("url"), "url").when(isnotnull("file_name"), "file_name")
    return candidate_ids.select(
        "transcript_id",
        coalesce("url", "file_name").alias("video_id"),
        origin.alias("id_origin"),
    )


def parse_video_pages(pages: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Parse ``video_id`` and ``title`` from successful fetches, dropping rows that lack either.

    Supports streaming DataFrames.
    """
    parsed_fields = struct(
        videos.extract_linked_video_id("url", rules).alias("video_id"),
        videos.extract_embedded_title("html").alias("title"),
    )
    # The generator blocks predicate pushdown, so each page is parsed once instead of twice.
    return (
        pages.filter(col("http_status") == _HTTP_OK)
        .select("page_id", "fetched_at", inline(array(parsed_fields)))
        .dropna(subset=["video_id", "title"])
        .withColumn("title", videos.unescape_json(col("title")))
    )


def extract_page_titles(pages: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one title per video, taken from its earliest valid fetch."""
    return (
        parse_video_pages(pages, rules)
        .groupBy("video_id")
        .agg(
            F.min("page_id").alias("page_id"), min_by("title", "page_id").alias("title")
        )
    )


def with_title_date(titles: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the ``title_date`` parsed from ``title`` and the ``format_no`` of the matching format."""
    return titles.select("*", inline(array(dates.title_date(col("title"), rules))))


def title_dates(pages: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each video's title and the session date parsed from it."""
    return with_title_date(extract_page_titles(pages, rules).drop("page_id"), rules)


def body_dates(transcripts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Extract the date announced in the opening of each transcript."""
    return transcripts.select(
        "transcript_id", dates.extract_spoken_date("text", rules).alias("body_date")
    )


def numeric_dates(transcripts: DataFrame) -> DataFrame:
    """Extract the first ``DD/MM/YYYY`` date in each transcript, converted to ISO format."""
    return transcripts.select(
        "transcript_id", dates.extract_first_slash_date("text").alias("iso_date")
    )


def with_date_features(
    transcripts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add ``body_date`` and ``video_id``, the only text-derived inputs to date resolution.

    Both are null for unreadable transcripts.
    """
    video_id = videos.resolve_transcript_video_id("text", "source_file", rules)
    return transcripts.withColumns(
        {
            "body_date": dates.extract_spoken_date("text", rules),
            "video_id": when(isnotnull("text"), video_id),
        }
    )


def attach_titles(features: DataFrame, titles: DataFrame) -> DataFrame:
    """Join ``title`` and ``title_date`` from the output of ``title_dates`` on video ID."""
    # Replace null video IDs with distinct, non-matching join keys to avoid skew.
    join_key = coalesce("video_id", concat(lit("#"), "transcript_id"))
    title_lookup = titles.select(col("video_id").alias("_video"), "title", "title_date")
    return lookup(
        features.withColumn("_video", join_key), title_lookup, ["_video"]
    ).drop("_video")


def with_session_date(
    features: DataFrame, titles: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add ``session_date`` and ``date_origin``. The body date takes precedence over the title date.

    ``titles`` is either the output of ``title_dates`` or the raw pages. Prefer the pages for large
    archives: ``features`` is then materialized without its text, and only the pages needed for
    undated transcripts are parsed.
    """
    if "title_date" in titles.columns:
        with_titles = attach_titles(features, titles)
    else:
        features = materialize(features.drop("text"))
        needs_title = isnull("body_date") & isnotnull("video_id")
        pending = features.filter(needs_title)
        with_titles = attach_titles(
            pending, title_dates(_prefilter_pages(titles, pending, rules), rules)
        )
        with_titles = with_titles.unionByName(
            features.filter(~needs_title), allowMissingColumns=True
        )
    origin = when(isnotnull("body_date"), labels.FROM_BODY).when(
        isnotnull("title_date"), labels.FROM_TITLE
    )
    return with_titles.withColumns(
        {"session_date": coalesce("body_date", "title_date"), "date_origin": origin}
    )


def resolve_session_dates(
    transcripts: DataFrame, titles: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each transcript's session date and its origin; both are null if no date is found."""
    dated = with_session_date(with_date_features(transcripts, rules), titles, rules)
    return dated.select("transcript_id", "session_date", "date_origin")


def files_per_date(dated: DataFrame) -> DataFrame:
    """Count distinct files and loads per session date, excluding undated transcripts."""
    counts = dated.groupBy(*SESSION_KEY).agg(
        count_distinct("source_file").alias("n_files"),
        count("session_date").alias("n_loads"),
    )
    # Drop undated transcripts after aggregating; an earlier filter could evaluate the date twice.
    return counts.filter("n_loads > 0")


def find_date_conflicts(
    transcripts: DataFrame, titles: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return transcripts whose body date differs from the date in their video's title."""
    days_apart = datediff("title_date", "body_date").alias("days_apart")
    return (
        attach_titles(_extract_date_features(transcripts, rules), titles)
        .filter("body_date != title_date")
        .select("transcript_id", "video_id", "body_date", "title_date", days_apart)
    )


def filter_awaiting_title(
    transcripts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return transcripts with a video ID but no body date. Supports streaming DataFrames."""
    return _extract_date_features(transcripts, rules).filter(
        "body_date IS NULL AND video_id IS NOT NULL"
    )


def pending_title_lookups(
    transcripts: DataFrame, pages: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the videos to fetch: those needed to date a transcript that have no title yet."""
    pending_videos = (
        filter_awaiting_title(transcripts, rules).groupBy("video_id").count()
    )
    fetch_stats = pages.groupBy(
        videos.extract_linked_video_id("url", rules).alias("video_id")
    ).agg(
        count_distinct("page_id").alias("n_fetches"),
        max_by("http_status", "page_id").alias("last_http_status"),
        bool_or(_has_title()).alias("has_title"),
    )
    return (
        pending_videos.join(fetch_stats, "video_id", "left")
        .filter(~col("has_title").eqNullSafe(True))
        .select(
            "video_id",
            col("count").alias("n_transcripts"),
            zeroifnull("n_fetches").alias("n_fetches"),
            "last_http_status",
        )
    )


def _prefilter_pages(pages: DataFrame, pending: DataFrame, rules: Rules) -> DataFrame:
    """Filter pages to the video IDs in ``pending`` with a broadcast semi join.

    If there are too many IDs to broadcast, return all pages: parsing them is cheaper than a shuffle.
    """
    if pending.count() * _BYTES_PER_BROADCAST_ID > limits.MAX_BROADCAST_BYTES.of(
        pages.sparkSession
    ):
        return pages
    join_condition = videos.extract_linked_video_id("url", rules) == col("video_id")
    return pages.join(
        broadcast(pending.select("video_id")), join_condition, "left_semi"
    )


def _has_title() -> Column:
    return (col("http_status") == _HTTP_OK) & videos.extract_embedded_title(
        "html"
    ).isNotNull()


def _extract_date_features(transcripts: DataFrame, rules: Rules) -> DataFrame:
    """Apply ``with_date_features`` behind a generator so later filters do not reparse the text."""
    feature_columns = inline(array(struct("body_date", "video_id")))
    return with_date_features(transcripts, rules).select(
        *transcripts.drop("text").columns, feature_columns
    )
