"""Column expressions for normalizing and fuzzy matching names."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    concat,
    equal_null,
    lit,
    lower,
    split,
    startswith,
    substr,
    zip_with,
)

from plenaria.functions.text import bind_once


def fold_case_and_accents(text: Column | str) -> Column:
    """Lowercase the text and strip its accents."""
    return arrow_udf(_drop_combining_marks, "string")(lower(text))


def is_within_one_edit(left_col: str, right_col: str) -> Column:
    """Check whether two string columns differ by at most one insertion, deletion or substitution.

    ``levenshtein`` is quadratic even with a threshold. A single edit can only be at the first
    mismatch, so it is enough to compare the suffixes from that position.
    """

    def suffixes_match(mismatch_pos: Column) -> Column:
        (left, left_tail), (right, right_tail) = (
            (substr(column, mismatch_pos), substr(column, mismatch_pos + 1))
            for column in (left_col, right_col)
        )
        return (left_tail == right_tail) | (left_tail == right) | (left == right_tail)

    char_matches = zip_with(split(left_col, ""), split(right_col, ""), equal_null)
    return bind_once(array_position(char_matches, False).cast("int"), suffixes_match)


def is_word_prefix(prefix_col: str, text_col: str) -> Column:
    """Check whether one column is a whole-word prefix of another, like "ana da" of "ana da luz"."""
    return startswith(text_col, concat(prefix_col, lit(" ")))


def _drop_combining_marks(texts: pa.Array) -> pa.Array:
    """Remove combining marks using Arrow, since Spark has no Unicode normalization."""
    return pc.replace_substring_regex(pc.utf8_normalize(texts, "NFD"), r"\pM", "")
