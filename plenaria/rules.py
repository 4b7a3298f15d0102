"""Configuration for the extractor's matching rules."""

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class Rules:
    """Extraction settings. Spans are measured in Unicode code points.

    Attributes:
        first_year, last_year: The term of office. Dates and bills from other years are ignored.
        video_link: The URL prefix that precedes a video ID.
        header_lines: Number of leading lines searched for the link to the transcript's own video.
        date_span: Length of the text prefix in which a spoken date counts as the session date.
        context_before, context_after: Context window around a mention, used to classify the
            bill's outcome.
        author_span: Length of the window, starting at a mention, searched for an authorship phrase.
        address_span, address_start: Length of the window, starting at a mention, searched for a
            bare "vereador <name>", and the offset before which the match must start.
    """

    first_year: int = 2024
    last_year: int = 2026
    video_link: str = "videos.example/watch?v="
    header_lines: int = 5
    date_span: int = 5000
    context_before: int = 1000
    context_after: int = 2000
    author_span: int = 500
    address_span: int = 200
    address_start: int = 150

    def __post_init__(self) -> None:
        if not 1000 <= self.first_year <= self.last_year <= 9999:
            raise ValueError(
                f"not a range of years: {self.first_year} to {self.last_year}"
            )

    @property
    def first_day(self) -> dt.date:
        """The start date of the term."""
        return dt.date(self.first_year, 1, 1)

    @property
    def year_pattern(self) -> str:
        """A regular expression that matches any year of the term."""
        return f"(?:{'|'.join(map(str, range(self.first_year, self.last_year + 1)))})"


DEFAULT_RULES = Rules()
