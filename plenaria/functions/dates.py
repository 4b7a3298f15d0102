"""Dates as they are stored, spoken in a session or typed into a video's title."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    find_in_set,
    floor,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    substring,
    unix_seconds,
    when,
)

from plenaria.functions.text import (
    IGNORE_CASE_FLAGS,
    WORD_CHARACTERS,
    bind_once,
    regexp_extract_or_null,
    lower_preserving_offsets,
)
from plenaria.labels import MONTH_NAMES
from plenaria.rules import Rules

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Day-first formats. Their groups are the day, the month and the year.
_SLASH_DATE_PATTERN = r"([0-9]{2})/([0-9]{2})/([0-9]{4})"
_FOUR_DIGIT_YEAR_PATTERN = r"([0-9]{2})[-/.]([0-9]{2})[-/.]([0-9]{4})"
_TWO_DIGIT_YEAR_PATTERN = (
    r"([0-9]{2})[-/.]([0-9]{2})[-/.]([0-9]{2})" + f"(?![{WORD_CHARACTERS}])"
)
_LONG_DATE_TEMPLATE = r"([0-9]{{1,2}})\s+de\s+({months})\s+de\s+({years})"


def is_iso_date(text: Column) -> Column:
    """Whether the text is exactly ``yyyy-MM-dd`` and names a day of the calendar. Never null."""
    return text.rlike(_ISO_DATE_PATTERN) & text.try_cast("date").isNotNull()


def parse_iso_date(text: Column) -> Column:
    """The date that the text gives as ``yyyy-MM-dd``; null for any other text."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def to_utc_date(instant: Column | str) -> Column:
    """The date of a timestamp in UTC, whatever the session's time zone."""
    return date_from_unix_date(floor(unix_seconds(instant) / 86_400).cast("int"))


def extract_first_slash_date(text: Column | str) -> Column:
    """The first ``DD/MM/YYYY`` as the text ``YYYY-MM-DD``, not checked against the calendar."""
    return regexp_replace(
        regexp_extract_or_null(text, _SLASH_DATE_PATTERN, 0),
        _SLASH_DATE_PATTERN,
        "$3-$2-$1",
    )


def extract_spoken_date(text: Column | str, rules: Rules) -> Column:
    """The date announced in a session's opening, such as "7 de março de 2025".

    A day outside 1 to 31 is a captioning slip and is passed over. A day that its month lacks gives
    null, so that the video's title gets to decide.
    """
    pattern = _build_long_date_pattern(rules)
    phrases = regexp_extract_all(substring(text, 1, rules.date_span), lit(pattern), 0)
    plausible = F.filter(
        phrases, lambda phrase: _extract_int(phrase, pattern, 1).between(1, 31)
    )
    return bind_once(
        get(plausible, 0),
        lambda phrase: _try_make_date(*_extract_long_date_parts(phrase, pattern)),
    )


def title_date(title: Column, rules: Rules) -> Column:
    """``struct(format_no, title_date)`` by the first format whose leftmost match is in the term.

    The formats are 1, ``07/03/2025``; 2, ``07/03/25``; and 3, ``7 de março de 2025``.
    """
    readings = (
        _extract_numeric_date_parts(title, _FOUR_DIGIT_YEAR_PATTERN),
        _extract_numeric_date_parts(title, _TWO_DIGIT_YEAR_PATTERN, century=2000),
        _extract_long_date_parts(title, _build_long_date_pattern(rules)),
    )
    candidates = (
        when(
            year.between(rules.first_year, rules.last_year),
            struct(
                lit(number).alias("format_no"),
                _try_make_date(day, month, year).alias("title_date"),
            ),
        )
        for number, (day, month, year) in enumerate(readings, start=1)
    )
    return coalesce(*candidates)


def _build_long_date_pattern(rules: Rules) -> str:
    return IGNORE_CASE_FLAGS + _LONG_DATE_TEMPLATE.format(
        months="|".join(MONTH_NAMES), years=rules.year_pattern
    )


def _extract_int(text: Column, pattern: str, group: int) -> Column:
    return regexp_extract_or_null(text, pattern, group).cast("int")


def _extract_numeric_date_parts(
    text: Column, pattern: str, century: int = 0
) -> tuple[Column, Column, Column]:
    return (
        _extract_int(text, pattern, 1),
        _extract_int(text, pattern, 2),
        _extract_int(text, pattern, 3) + century,
    )


def _extract_long_date_parts(
    text: Column, pattern: str
) -> tuple[Column, Column, Column]:
    month_name = lower_preserving_offsets(regexp_extract(text, pattern, 2))
    month = find_in_set(month_name, lit(",".join(MONTH_NAMES)))
    return _extract_int(text, pattern, 1), month, _extract_int(text, pattern, 3)


def _try_make_date(day: Column, month: Column, year: Column) -> Column:
    return concat(year, lit("-"), month, lit("-"), day).try_cast("date")
