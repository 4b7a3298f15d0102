"""Column expressions that extract bill mentions and votes from transcripts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_position,
    element_at,
    get,
    length,
    lit,
    log2,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    transform,
    zeroifnull,
    zip_with,
)

from plenaria.functions.text import (
    IGNORE_CASE_FLAGS,
    bind_once,
    regexp_extract_or_null,
    lower_preserving_offsets,
)
from plenaria.rules import Rules

# Citation patterns, each capturing the bill id: the strict one used for extraction, a looser one
# that finds citations the strict one misses, and the wording used in formal minutes.
_MENTION_TEMPLATE = r"(?:Projeto\s+de\s+Lei|PL)\s++(?:n[úº]mero|n[úº])?\s*({bill_id})"
_LOOSE_CITATION_PATTERN = r"(?:projeto\s+de\s+lei|pl)\s*+(?:complementar\s++)?(?:n[úuº]mero|n[úº°])?\s*([0-9]+/[0-9]{4})"
_FORMAL_CITATION_PATTERN = r"Projeto de Lei n[º°] ([0-9]+/[0-9]{4})"

# Phrases that mark the start and end of a vote.
_VOTE_START_PATTERN = "votação do projeto"
_VOTE_END_PATTERN = "aprovado|rejeitado|encaminhado para comissão"

# Split delimiter. It is uppercase, so it cannot occur in lowercased text.
_SPLIT_MARKER = "X"


def build_bill_id_pattern(rules: Rules) -> str:
    """Build a regex for bill ids within the legislative term, such as ``123/2025``."""
    return "[0-9]{1,3}/" + rules.year_pattern


def build_mention_pattern(rules: Rules) -> str:
    """Build a regex that matches a bill mention and captures the bill id."""
    return IGNORE_CASE_FLAGS + _MENTION_TEMPLATE.format(
        bill_id=build_bill_id_pattern(rules)
    )


def extract_mentioned_ids(text: Column | str, rules: Rules) -> Column:
    """Return the bill id of every mention, in order of appearance."""
    return regexp_extract_all(text, lit(build_mention_pattern(rules)), 1)


def extract_mentions(lowered: Column, rules: Rules) -> Column:
    """Return all mentions in lowercased text, in order, as ``array<struct<bill_id, pos, passage>>``.

    ``pos`` is the mention's 0-based offset and ``passage`` is the text from it to the next mention.
    Spark does not return the offsets of all regex matches, so the text is split before each mention
    and the offsets are computed as prefix sums of the segment lengths.
    """
    pattern = build_mention_pattern(rules)

    def build_mentions(segments: Column) -> Column:
        n_mentions = size(segments) - 1
        return zip_with(
            F.slice(segments, 2, n_mentions),
            bind_once(
                transform(F.slice(segments, 1, n_mentions), length), _prefix_sums
            ),
            lambda passage, start: struct(
                regexp_extract(passage, pattern, 1).alias("bill_id"),
                start.alias("pos"),
                passage.alias("passage"),
            ),
        )

    # Both alternatives start with "p"; the lookahead nearly halves the search time.
    delimited = regexp_replace(lowered, "(?=p)" + pattern, _SPLIT_MARKER + "$0")
    return bind_once(split(delimited, _SPLIT_MARKER), build_mentions)


def extract_first_mentions(lowered: Column, rules: Rules) -> Column:
    """Like ``extract_mentions``, but keep only the first mention of each bill."""

    def deduplicate_by_bill(mentions: Column) -> Column:
        def select_first_mentions(bill_ids: Column) -> Column:
            positions = transform(
                array_distinct(bill_ids),
                lambda bill_id: array_position(bill_ids, bill_id),
            )
            return transform(
                positions, lambda position: element_at(mentions, position.cast("int"))
            )

        return bind_once(mentions["bill_id"], select_first_mentions)

    return bind_once(extract_mentions(lowered, rules), deduplicate_by_bill)


def extract_speech_per_bill(lowered: Column, rules: Rules) -> Column:
    """Concatenate the passages of each bill's mentions, in ``extract_first_mentions`` order."""

    def group_by_bill(mentions: Column) -> Column:
        def concat_passages(bill_id: Column) -> Column:
            return array_join(
                F.filter(mentions, lambda m: m["bill_id"] == bill_id)["passage"], " "
            )

        return transform(array_distinct(mentions["bill_id"]), concat_passages)

    return bind_once(extract_mentions(lowered, rules), group_by_bill)


def extract_loose_citations(text: Column | str) -> Column:
    """Return all loosely matched citations, in order, as ``array<struct<bill_id, wording>>``."""
    pattern = IGNORE_CASE_FLAGS + _LOOSE_CITATION_PATTERN
    return transform(
        regexp_extract_all(text, lit(pattern), 0),
        lambda citation: struct(
            regexp_extract(citation, pattern, 1).alias("bill_id"),
            citation.alias("wording"),
        ),
    )


def extract_first_formal_citation(text: Column | str) -> Column:
    """Return the id in the first citation like "Projeto de Lei nº 123/2024" (any number or year)."""
    return regexp_extract_or_null(text, _FORMAL_CITATION_PATTERN)


def extract_vote_blocks(text: Column | str) -> Column:
    """Return each vote, from opening to closing phrase, as ``array<struct<block, closed_by>>``."""
    # A vote with no closing phrase matches to the end of the text and is filtered out afterwards.
    # If the match failed instead, the remaining text would be rescanned from every later opening.
    pattern = (
        rf"{IGNORE_CASE_FLAGS}(?s)({_VOTE_START_PATTERN}.*?)({_VOTE_END_PATTERN}|\z)"
    )
    vote_blocks = transform(
        regexp_extract_all(text, lit(pattern), 0),
        lambda passage: struct(
            regexp_extract(passage, pattern, 1).alias("block"),
            lower_preserving_offsets(regexp_extract(passage, pattern, 2)).alias(
                "closed_by"
            ),
        ),
    )
    return F.filter(vote_blocks, lambda vote: vote["closed_by"] != "")


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums in log n passes; appending each sum would copy the array n times."""

    def add_shifted(totals: Column, step: Column) -> Column:
        stride = F.pow(lit(2), step).cast("int")
        return transform(
            totals, lambda total, i: total + zeroifnull(get(totals, i - stride))
        )

    steps = sequence(lit(0), log2(size(numbers) + 1).cast("int"))
    return aggregate(steps, numbers, add_shifted)
