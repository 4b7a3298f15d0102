"""Extract bill mentions and votes from transcripts. Extraction is row-wise and needs no shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    arrays_zip,
    col,
    count,
    inline,
    min_by,
    posexplode,
    transform,
)

from plenaria.functions import bills
from plenaria.functions.outcomes import match_outcome_rule, status_of_rule
from plenaria.functions.text import (
    bind_once,
    extract_excerpt,
    lower_preserving_offsets,
    split_into_pages,
)
from plenaria.rules import DEFAULT_RULES, Rules


def bill_mentions(transcripts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Extract every bill mention with its 1-based number in the transcript and its 0-based offset."""
    mentions = _explode_with_position(
        transcripts,
        bills.extract_mentions(lower_preserving_offsets("text"), rules),
        "mention_no",
    )
    return mentions.drop("passage")


def with_first_mentions(
    transcripts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add the ``lowered`` text, its ``pages``, and ``mentions``, the first mention of each bill."""
    lowered = col("lowered")
    return transcripts.withColumn(
        "lowered", lower_preserving_offsets("text")
    ).withColumns(
        {
            "pages": split_into_pages(lowered),
            "mentions": bills.extract_first_mentions(lowered, rules),
        }
    )


def match_outcome_rules(rules: Rules) -> Column:
    """Return the number of the outcome rule that matches each mention.

    Requires the columns added by ``with_first_mentions``.
    """

    def match_rule(pages: Column, mention: Column) -> Column:
        context = extract_excerpt(
            pages, mention["pos"], rules.context_before, rules.context_after
        )
        return bind_once(
            context, lambda text: match_outcome_rule(text, mention["bill_id"])
        )

    return bind_once(
        col("pages"),
        lambda pages: transform("mentions", lambda m: match_rule(pages, m)),
    )


def first_mentions(transcripts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the position of each bill's first mention in each transcript."""
    mentions = bills.extract_first_mentions(lower_preserving_offsets("text"), rules)
    return transcripts.select("transcript_id", inline(mentions)).drop("passage")


def mention_contexts(transcripts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return ``first_mentions`` with the surrounding text, which is the evidence for an event."""

    def with_context(pages: Column, mention: Column) -> Column:
        context = extract_excerpt(
            pages, mention["pos"], rules.context_before, rules.context_after
        )
        return mention.dropFields("passage").withField("context", context)

    mentions = bills.extract_first_mentions(lower_preserving_offsets("text"), rules)
    contexts = bind_once(
        split_into_pages(col("text")),
        lambda pages: transform(mentions, lambda m: with_context(pages, m)),
    )
    return transcripts.select("transcript_id", inline(contexts))


def classify_status(transcripts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each bill's status in each transcript and the number of the rule that matched."""
    rule_matches = arrays_zip("mentions.bill_id", match_outcome_rules(rules))
    return (
        with_first_mentions(transcripts, rules)
        .select("transcript_id", inline(rule_matches).alias("bill_id", "rule_no"))
        .withColumn("status", status_of_rule(col("rule_no")))
    )


def extract_bill_speech(
    transcripts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Extract the lowercased ``speech`` and the ``rule_status`` for each transcript and bill."""
    bill_speeches = arrays_zip(
        "mentions.bill_id",
        bills.extract_speech_per_bill(col("lowered"), rules),
        transform(match_outcome_rules(rules), status_of_rule),
    )
    return with_first_mentions(transcripts, rules).select(
        *transcripts.drop("text").columns,
        inline(bill_speeches).alias("bill_id", "speech", "rule_status"),
    )


def extract_first_bill_ids(transcripts: DataFrame) -> DataFrame:
    """Extract the first formally cited bill in each transcript, regardless of its number or year."""
    return transcripts.select(
        "transcript_id", bills.extract_first_formal_citation("text").alias("bill_id")
    )


def vote_blocks(transcripts: DataFrame) -> DataFrame:
    """Extract each passage from the opening of a vote up to its closing phrase."""
    return _explode_with_position(
        transcripts, bills.extract_vote_blocks("text"), "block_no"
    )


def find_missed_bill_references(
    transcripts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return bills that a transcript cites only in formats the extractor does not accept."""
    missed_citations = bind_once(
        array_distinct(bills.extract_mentioned_ids("text", rules)),
        lambda accepted_ids: F.filter(
            bills.extract_loose_citations("text"),
            lambda c: ~array_contains(accepted_ids, c["bill_id"]),
        ),
    )
    return (
        _explode_with_position(transcripts, missed_citations, "number")
        .groupBy("transcript_id", "bill_id")
        .agg(
            count("*").alias("n_references"),
            min_by("wording", "number").alias("wording"),
        )
    )


def _explode_with_position(
    transcripts: DataFrame, structs: Column, position_column: str
) -> DataFrame:
    exploded = transcripts.select(
        "transcript_id", posexplode(structs).alias("index", "element")
    )
    return exploded.select(
        "transcript_id", (col("index") + 1).alias(position_column), "element.*"
    )
