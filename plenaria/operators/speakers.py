"""Extract council member attendance, name mentions and bill authorship from transcripts."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    array_max,
    array_size,
    arrays_zip,
    bool_and,
    bool_or,
    coalesce,
    col,
    concat,
    contains,
    exists,
    flatten,
    get,
    inline,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from plenaria.columns import COUNCIL_KEY
from plenaria.functions import names
from plenaria.functions.text import bind_once, extract_excerpt, lower_preserving_offsets
from plenaria.labels import NO_ROLL_CALL
from plenaria.operators.aliases import Roster, with_aliases
from plenaria.operators.mentions import with_first_mentions
from plenaria.rules import DEFAULT_RULES, Rules


def extract_roll_call_blocks(transcripts: DataFrame) -> DataFrame:
    """Extract the roll-call passage from each transcript."""
    return transcripts.select(
        "transcript_id", names.extract_roll_call("text").alias("roll_call")
    )


def extract_attendance(transcripts: DataFrame, roster: Roster) -> DataFrame:
    """List the members named in each roll call in roster order, including those declared absent."""
    roll_calls = transcripts.select(
        "transcript_id", *COUNCIL_KEY, normalized_roll_call().alias("roll_call")
    )
    return (
        with_aliases(roll_calls, roster, col("roll_call"))
        .withColumn("present", present_members(col("roll_call")))
        .select(
            "transcript_id",
            attendee_list(col("present")).alias("attendees"),
            zeroifnull(array_size("present")).alias("n_present"),
        )
    )


def extract_declared_absences(transcripts: DataFrame, roster: Roster) -> DataFrame:
    """Return members a roll call names only as absent, whom ``extract_attendance`` still counts.

    The attendance status may follow a name or precede a list of names. Members also declared present
    are excluded. An ambiguous alias matches every member who shares it, with ``is_certain`` false.
    """
    clauses = names.split_roll_call_clauses(
        lower_preserving_offsets(names.extract_roll_call("text"))
    )
    roll_calls = transcripts.select(
        "transcript_id", *COUNCIL_KEY, clauses.alias("clauses")
    )
    search_text = array_join(concat("clauses.listing", "clauses.calling"), "")
    is_absent = col("verdict") == names.ABSENT
    is_unambiguous = col("is_sure")
    return (
        with_aliases(roll_calls, roster, search_text)
        .select(
            "transcript_id",
            inline(flatten(transform("clauses", _parse_attendance_clause))),
        )
        .groupBy("transcript_id", "member.member_id", "member.member_name")
        .agg(
            (bool_or(is_unambiguous) & bool_and(is_absent)).alias("is_certain"),
            (bool_or(is_absent) & ~bool_or(is_unambiguous & ~is_absent)).alias(
                "is_reported"
            ),
        )
        .filter("is_reported")
        .drop("is_reported")
    )


def match_members(transcripts: DataFrame, roster: Roster) -> DataFrame:
    """Return every member named in each transcript, with the offset of their first mention."""
    marked_text = col("marked")
    matches = transform(
        _find_matching_aliases(marked_text),
        lambda alias: struct(
            alias["member"].alias("member"),
            names.find_alias_offset(marked_text, alias["key"]).alias("pos"),
        ),
    )
    # Word boundary markers grow the text by about 50%, so add them after the join, which may shuffle.
    marked_text_expr = names.mark_word_boundaries(lower_preserving_offsets("text"))
    return (
        with_aliases(
            transcripts.select("transcript_id", *COUNCIL_KEY, "text"),
            roster,
            marked_text_expr,
        )
        .withColumn("marked", marked_text_expr)
        .select(
            "transcript_id",
            inline(bind_once(sort_array(matches), _first_match_per_member)),
        )
        .select("transcript_id", "member.*", col("pos").alias("first_pos"))
    )


def attribute_authors(
    transcripts: DataFrame, roster: Roster, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the author of each bill in each transcript, with the ``tier`` of the evidence."""
    bill_mentions = with_first_mentions(transcripts, rules).select(
        "transcript_id",
        *COUNCIL_KEY,
        "mentions.bill_id",
        author_contexts(rules).alias("clues")
    )
    bill_authors = arrays_zip("bill_id", authors(col("clues")))
    return (
        with_aliases(bill_mentions, roster, concat_author_contexts(col("clues")))
        .select("transcript_id", inline(bill_authors).alias("bill_id", "found"))
        .select("transcript_id", "bill_id", "found.*")
    )


def normalized_roll_call() -> Column:
    """Return the roll call, lowercased and with word boundaries marked, for ``present_members``."""
    return names.mark_word_boundaries(
        lower_preserving_offsets(names.extract_roll_call("text"))
    )


def present_members(roll_call: Column) -> Column:
    """Return the official member names in a ``normalized_roll_call``. Requires ``with_aliases``."""
    return array_distinct(_find_matching_aliases(roll_call)["member"])["member_name"]


def attendee_list(present: Column) -> Column:
    """Format names as the comma-separated string stored on events, or ``NO_ROLL_CALL`` if none."""
    return when(size(present) > 0, array_join(present, ", ")).otherwise(NO_ROLL_CALL)


def author_contexts(rules: Rules) -> Column:
    """Return the text spans that may name each bill's author. Requires ``with_first_mentions``."""

    def extract_context(excerpt: Column) -> Column:
        return struct(
            names.extract_after_authorship(excerpt).alias("credited"),
            names.extract_after_councillor_title(excerpt, rules).alias("addressed"),
        )

    def extract_mention_contexts(pages: Column) -> Column:
        excerpts = transform(
            "mentions", lambda m: extract_excerpt(pages, m["pos"], 0, rules.author_span)
        )
        return transform(excerpts, extract_context)

    return bind_once(col("pages"), extract_mention_contexts)


def concat_author_contexts(contexts: Column) -> Column:
    """Concatenate a row's ``author_contexts`` into one string with word boundary markers."""
    return array_join(flatten(concat(contexts["credited"], contexts["addressed"])), "")


def authors(contexts: Column) -> Column:
    """Map each of ``author_contexts`` to ``struct(author, tier)`` or null. Requires ``with_aliases``.

    Tier 1 is a name following an authorship phrase on the same line, and tier 2 a name directly after
    "vereador". Within a tier, matches are prioritized by roster order rather than proximity.
    """

    def match_tier(
        tier: int, texts: Column, predicate: Callable[[Column, Column], Column]
    ) -> Column:
        matching_aliases = F.filter(
            "aliases", lambda a: exists(texts, lambda text: predicate(text, a["key"]))
        )
        candidates = transform(
            matching_aliases["member"]["member_name"],
            lambda name: struct(name.alias("author"), lit(tier).alias("tier")),
        )
        return when(size(texts) > 0, get(candidates, 0))

    return transform(
        contexts,
        lambda context: coalesce(
            match_tier(1, context["credited"], contains),
            match_tier(2, context["addressed"], names.opens_with),
        ),
    )


def _parse_attendance_clause(clause: Column) -> Column:
    """Parse each ``member``'s attendance status from a clause, using the longest trailing alias."""

    def build_entries(aliases: Column, status: Column) -> Column:
        def build_entry(alias: Column) -> Column:
            members_with_alias = F.filter(
                aliases, lambda other: other["key"] == alias["key"]
            )["member"]
            is_unambiguous = (size(array_distinct(members_with_alias)) == 1).alias(
                "is_sure"
            )
            return struct(
                alias["member"].alias("member"), status.alias("verdict"), is_unambiguous
            )

        return transform(aliases, build_entry)

    def keep_longest(aliases: Column) -> Column:
        max_length = array_max(transform(aliases["key"], length))
        return F.filter(aliases, lambda alias: length(alias["key"]) == max_length)

    def build_clause_entries(called_aliases: Column) -> Column:
        matching_aliases = _find_matching_aliases(clause["listing"])
        listed_aliases = F.filter(
            matching_aliases,
            lambda alias: ~array_contains(called_aliases["member"], alias["member"]),
        )
        listed_entries = bind_once(
            listed_aliases, lambda aliases: build_entries(aliases, clause["heading"])
        )
        return concat(build_entries(called_aliases, clause["answer"]), listed_entries)

    trailing_aliases = F.filter(
        "aliases", lambda alias: clause["calling"].endswith(alias["key"])
    )
    return bind_once(bind_once(trailing_aliases, keep_longest), build_clause_entries)


def _find_matching_aliases(marked_text: Column) -> Column:
    return F.filter("aliases", lambda alias: marked_text.contains(alias["key"]))


def _first_match_per_member(sightings: Column) -> Column:
    """Keep the first match for each member. The input array must be sorted by member."""
    return F.filter(
        sightings,
        lambda match, i: ~match["member"].eqNullSafe(get(sightings, i - 1)["member"]),
    )
