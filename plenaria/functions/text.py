"""String expressions with consistent Unicode handling across the library."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    call_function,
    col,
    concat,
    expr,
    greatest,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    substr,
    transform,
    try_reflect,
    try_validate_utf8,
    when,
)

# Every character with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008"
    "\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Word characters, for use inside a regex character class.
WORD_CHARACTERS = r"\p{L}\p{N}_"

# Matches a letter or a combining mark.
LETTER_PATTERN = r"[\p{L}\p{M}]"

# Regex flags: ignore case, including for accented letters, and make \s match all of WHITE_SPACE.
IGNORE_CASE_FLAGS = "(?iU)"

_PAGE_LENGTH = 1000


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Spark otherwise re-evaluates an expression used inside an array lambda for each element.
    """
    return transform(array(value), lambda x: func(x))[0]


def strip(column: str) -> Column:
    """Trim leading and trailing Unicode whitespace from a column."""
    # Trimming by a character set is slow, and most values start and end with visible ASCII.
    edge_bytes = (f"substring(binary(`{column}`), {pos}, 1)" for pos in (1, -1))
    has_visible_ascii_edges = expr(
        " AND ".join(f"{byte} > X'20' AND {byte} < X'7F'" for byte in edge_bytes)
    )
    return when(has_visible_ascii_edges, col(column)).otherwise(
        btrim(column, lit(WHITE_SPACE))
    )


def null_if_empty(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def lower_preserving_offsets(text: Column | str) -> Column:
    """Lowercase the text without changing character offsets."""
    # "İ" is the only letter whose lowercase form is two code points long.
    return lower(replace(text, lit("İ"), lit("i")))


def regexp_extract_or_null(text: Column | str, pattern: str, group: int = 1) -> Column:
    """Return a capture group from the leftmost match, or null if nothing matches."""
    return null_if_empty(regexp_extract(text, pattern, group))


def extract_words(text: Column | str, min_length: int = 1) -> Column:
    """Return all runs of at least ``min_length`` letters, in order."""
    return regexp_extract_all(text, lit(f"{LETTER_PATTERN}{{{min_length},}}+"), 0)


def text_before(
    text: Column, separator: Column, occurrence: Column | int = 1
) -> Column:
    """Return the text before the given occurrence of a separator, which may vary per row."""
    return call_function("substring_index", text, separator, lit(occurrence))


def contains_pattern(text: Column | str, pattern: Column | str) -> Column:
    """Check whether a user-supplied regex matches anywhere in the text, ignoring case."""
    return regexp_like(text, concat(lit(IGNORE_CASE_FLAGS), lit(pattern)))


def is_valid_pattern(pattern: Column) -> Column:
    """Check whether a regex is valid for ``contains_pattern``; an invalid one fails the job."""
    compiled = try_reflect(
        lit("java.util.regex.Pattern"),
        lit("compile"),
        concat(lit(IGNORE_CASE_FLAGS), pattern),
    )
    return compiled.isNotNull()


def decode_text_file(content: Column) -> Column:
    """Decode file bytes as UTF-8 with LF line endings, returning null for invalid UTF-8."""
    return regexp_replace(try_validate_utf8(content.cast("string")), r"\r\n?", "\n")


def split_into_pages(text: Column) -> Column:
    """Split the text into an array of fixed-size pages for use with ``extract_excerpt``.

    Spark locates an offset by scanning from the start of the string. Paging lets many excerpts of
    a long text share one scan instead of needing one each.
    """
    return regexp_extract_all(text, lit(f"(?s).{{1,{_PAGE_LENGTH}}}"), 0)


def extract_excerpt(
    pages: Column, offset: Column, chars_before: int, chars_after: int
) -> Column:
    """Return the text from ``offset - chars_before`` to ``offset + chars_after``, clipped to bounds."""
    start = greatest(offset - chars_before, lit(0))
    n_pages = (chars_before + chars_after - 1) // _PAGE_LENGTH + 2
    joined_pages = array_join(
        F.slice(pages, (start / _PAGE_LENGTH).cast("int") + 1, n_pages), ""
    )
    return substr(joined_pages, start % _PAGE_LENGTH + 1, offset + chars_after - start)
