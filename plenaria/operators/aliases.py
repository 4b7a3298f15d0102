"""Join each transcript to its council's member aliases.

A transcript is joined once to an array of aliases and matched within the row, which avoids
duplicating the text per member and re-aggregating afterwards.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnull,
    min_by,
    octet_length,
    sort_array,
    struct,
    zeroifnull,
)

from plenaria.columns import COUNCIL_KEY
from plenaria.functions import names
from plenaria.functions.text import lower_preserving_offsets
from plenaria.scale import limits
from plenaria.scale.groups import split_by_group_size
from plenaria.scale.joins import lookup, salted_lookup
from plenaria.scale.scratch import materialize

# Overhead per alias entry, excluding strings. Word boundary markers at most triple an alias's size.
_BYTES_PER_ENTRY = 80


class AliasIndex(NamedTuple):
    """A roster's aliases grouped by council for ``with_aliases``, with a size estimate.

    Attributes:
        lists: One row per council with its ``aliases``.
        n_bytes: An upper bound on the size of those lists.
        overflow: One row per alias for councils over the list size limit, or None if none are.
    """

    lists: DataFrame
    n_bytes: int
    overflow: DataFrame | None

    def stored(self) -> "AliasIndex":
        """Return the index with its lists materialized, for jobs that reuse it."""
        return self._replace(lists=materialize(self.lists))


Roster = DataFrame | AliasIndex


def build_alias_index(roster: DataFrame) -> AliasIndex:
    """Collect each council's aliases in roster order and estimate their total size."""
    aliases = _explode_aliases(roster)
    entry_bytes = (
        octet_length("alias") * 3 + octet_length("member_name") + _BYTES_PER_ENTRY
    )
    council_stats = aliases.groupBy(*COUNCIL_KEY).agg(
        count("*").alias("n"), F.sum(entry_bytes).alias("size")
    )
    max_aliases, n_bytes = council_stats.agg(
        zeroifnull(F.max("n")), zeroifnull(F.sum("size"))
    ).first()
    overflow = None
    if max_aliases > limits.MAX_ALIASES_PER_ROW.of(roster.sparkSession):
        split = split_by_group_size(aliases, COUNCIL_KEY, limits.MAX_ALIASES_PER_ROW)
        aliases = split.ordinary
        overflow = split.oversized
    lists = aliases.groupBy(*COUNCIL_KEY).agg(_collect_aliases().alias("aliases"))
    return AliasIndex(lists, n_bytes, overflow)


def with_aliases(df: DataFrame, roster: Roster, search_text: Column) -> DataFrame:
    """Add ``aliases``, an ``array<struct<member, key>>`` of all that may occur in ``search_text``.

    Normally this is the council's full list, broadcast if the roster is small and otherwise joined
    with salting for large councils. If a list exceeds the per-row limit, each transcript gets only
    the aliases whose longest token occurs in ``search_text``, its text with word boundaries marked.
    """
    spark = df.sparkSession
    lists, n_bytes, overflow = (
        roster if isinstance(roster, AliasIndex) else build_alias_index(roster)
    )
    if n_bytes <= limits.MAX_BROADCAST_BYTES.of(spark):
        df = df.join(broadcast(lists), list(COUNCIL_KEY), "left")
    else:
        df = salted_lookup(
            df, lists, COUNCIL_KEY, "transcript_id", limits.MAX_TEXTS_PER_KEY.of(spark)
        )
    return (
        df
        if overflow is None
        else _with_candidate_aliases(materialize(df), overflow, search_text)
    )


def ambiguous_aliases(roster: DataFrame) -> DataFrame:
    """Return aliases shared by several members of a council, with the member each resolves to."""
    member_aliases = _explode_aliases(roster).select(
        *COUNCIL_KEY,
        lower_preserving_offsets("alias").alias("alias"),
        "member_id",
        "member_name"
    )
    by_alias = member_aliases.distinct().groupBy(*COUNCIL_KEY, "alias")
    credited_member = min_by("member_name", "member_id").alias("credited_member")
    return by_alias.agg(count("*").alias("n_members"), credited_member).filter(
        "n_members > 1"
    )


def _explode_aliases(roster: DataFrame) -> DataFrame:
    return roster.withColumn("alias", explode("aliases")).filter(col("alias") != "")


def _alias_match_key() -> Column:
    return names.mark_word_boundaries(lower_preserving_offsets("alias"))


def _collect_aliases() -> Column:
    member = struct("member_id", "member_name").alias("member")
    return sort_array(collect_list(struct(member, _alias_match_key().alias("key"))))


def _with_candidate_aliases(
    df: DataFrame, aliases: DataFrame, search_text: Column
) -> DataFrame:
    tokens = df.filter(isnull("aliases")).select(
        "transcript_id",
        *COUNCIL_KEY,
        explode(names.extract_distinct_tokens(search_text)).alias("word")
    )
    aliases_by_token = aliases.withColumn(
        "word", names.get_longest_token(_alias_match_key())
    )
    candidates = lookup(tokens, aliases_by_token, [*COUNCIL_KEY, "word"], "inner")
    candidate_lists = candidates.groupBy("transcript_id").agg(
        _collect_aliases().alias("shortlist")
    )
    return (
        df.join(candidate_lists, "transcript_id", "left")
        .withColumn("aliases", coalesce("aliases", "shortlist"))
        .drop("shortlist")
    )
