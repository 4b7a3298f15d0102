"""Column expressions that match council members' names in transcripts.

Every council has its own aliases, so a regex per alias would be recompiled for each row. Instead,
word boundary markers are inserted into both the text and the alias, which reduces whole-word
matching to a substring test:

    "mariana e ana"  ->  "BmarianaB BeB BanaB"
    "ana"            ->  "BanaB"

All functions here expect lowercased text, in which the uppercase marker cannot occur.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_remove,
    btrim,
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from plenaria.functions.text import (
    IGNORE_CASE_FLAGS,
    WHITE_SPACE,
    WORD_CHARACTERS,
    bind_once,
    regexp_extract_or_null,
    text_before,
)
from plenaria.rules import Rules

_BOUNDARY_MARKER = "B"

# Patterns for the start and end of a roll call, and for a member's attendance status.
_ROLL_CALL_START_PATTERN = r"chamada\s+dos\s+vereadores"
_ROLL_CALL_END_PATTERN = "questão|peço|execução|hino"
ABSENT = "ausente"
_ATTENDANCE_PATTERN = f"(presente|{ABSENT})"
# A status applies to the names after it if it is plural or followed by a colon or an article.
_HEADING_PATTERN = rf"(?U)\A{_ATTENDANCE_PATTERN}(?:s|\s*:|\s+[oa]s?\s)"
# The period in an abbreviated title, such as "dr.", does not end a sentence.
_FIRST_SENTENCE_PATTERN = r"(?U)\A(?:\s[ds]ra?\.|[^.;])*+"

# Patterns that precede the name of a bill's author: an authorship phrase or just the title.
_AUTHORSHIP_PATTERN = r"autor[^\n]*?vereador"
_COUNCILLOR_TITLE_PATTERN = "vereadora?"


def extract_roll_call(text: Column | str) -> Column:
    """Return a transcript's first roll call verbatim, or null if there is no complete roll call."""
    # If the first roll call is unterminated, so are the rest; the empty alternative stops the search.
    roll_call_pattern = f"({_ROLL_CALL_START_PATTERN}.*?(?:{_ROLL_CALL_END_PATTERN})|)"
    return regexp_extract_or_null(
        text,
        f"{IGNORE_CASE_FLAGS}(?s)(?={_ROLL_CALL_START_PATTERN}){roll_call_pattern}",
    )


def mark_word_boundaries(lowered: Column) -> Column:
    """Insert a boundary marker at both ends of the text and around every non-word character."""
    return concat(lit(_BOUNDARY_MARKER), _mark_continuation(lowered))


def extract_distinct_tokens(marked: Column) -> Column:
    """Return the distinct words and non-word characters of a marked text, in order."""
    return array_remove(array_distinct(split(marked, _BOUNDARY_MARKER)), "")


def get_longest_token(marked: Column) -> Column:
    """Return the longest token of a marked text, which in a name is usually the most selective."""
    tokens_with_length = transform(
        extract_distinct_tokens(marked), lambda t: struct(length(t), t.alias("token"))
    )
    return array_max(tokens_with_length)["token"]


def find_alias_offset(marked: Column, marked_alias: Column) -> Column:
    """Return the offset of the alias's first occurrence in the unmarked text. Assumes a match."""
    return length(replace(text_before(marked, marked_alias), lit(_BOUNDARY_MARKER)))


def split_roll_call_clauses(roll_call: Column) -> Column:
    """Split a roll call before every "presente" and "ausente" into an array of clause structs.

    ``heading`` is the attendance status of the names in the marked ``listing``. ``answer``, taken
    from the start of the next clause, is the status of the name at the end of the marked
    ``calling``.
    """

    def parse_clause(segment: Column, next_segment: Column) -> Column:
        heading = regexp_extract_or_null(segment, _HEADING_PATTERN)
        answer = when(
            ~next_segment.rlike(_HEADING_PATTERN),
            regexp_extract_or_null(next_segment, _ATTENDANCE_PATTERN),
        )
        listing = mark_word_boundaries(
            regexp_extract(segment, _FIRST_SENTENCE_PATTERN, 0)
        )
        calling = mark_word_boundaries(rtrim(segment, lit(",:?" + WHITE_SPACE)))
        return struct(
            heading.alias("heading"),
            when(heading.isNotNull(), listing).alias("listing"),
            answer.alias("answer"),
            when(answer.isNotNull(), calling).alias("calling"),
        )

    split_pattern = f"(?=[pa])(?<![{WORD_CHARACTERS}])(?={_ATTENDANCE_PATTERN}s?(?![{WORD_CHARACTERS}]))"
    return bind_once(
        split(roll_call, split_pattern),
        lambda parts: zip_with(parts, F.slice(parts, 2, size(parts)), parse_clause),
    )


def extract_after_authorship(context: Column) -> Column:
    """Return the marked remainder of each line after a phrase like "de autoria da vereadora"."""
    suffixes = regexp_extract_all(context, lit(_AUTHORSHIP_PATTERN + r"([^\n]*)"), 1)
    return transform(suffixes, _mark_continuation)


def extract_after_councillor_title(context: Column, rules: Rules) -> Column:
    """Return the marked text after each "vereador" or "vereadora" near the start of the context."""

    def extract_suffixes(prefix: Column) -> Column:
        matches = regexp_extract_all(
            prefix, lit(rf"(?sU)(?=({_COUNCILLOR_TITLE_PATTERN}\s.*))"), 1
        )
        early_matches = F.filter(
            matches, lambda m: length(prefix) - length(m) < rules.address_start
        )
        return transform(
            early_matches,
            lambda m: _mark_continuation(
                regexp_replace(m, rf"\A{_COUNCILLOR_TITLE_PATTERN}", "")
            ),
        )

    return bind_once(substring(context, 1, rules.address_span), extract_suffixes)


def opens_with(marked: Column, marked_alias: Column) -> Column:
    """Check whether the text starts with the alias, ignoring leading whitespace."""
    prefix = text_before(marked, marked_alias)
    return marked.contains(marked_alias) & (
        btrim(prefix, lit(WHITE_SPACE + _BOUNDARY_MARKER)) == ""
    )


def _mark_continuation(lowered: Column) -> Column:
    """Like ``mark_word_boundaries`` without the leading marker, for text that follows a letter."""
    marked = regexp_replace(
        lowered, f"[^{WORD_CHARACTERS}]", f"{_BOUNDARY_MARKER}$0{_BOUNDARY_MARKER}"
    )
    return concat(marked, lit(_BOUNDARY_MARKER))
