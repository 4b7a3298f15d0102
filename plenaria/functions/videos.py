"""Column expressions that extract video ids from links and file names, and titles from pages."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, from_json, get, lit, substring_index

from plenaria.functions.text import regexp_extract_or_null
from plenaria.rules import Rules

# Patterns for a video id, its prefix in caption file names, and the title in a page's embedded JSON.
_VIDEO_ID_PATTERN = "([a-zA-Z0-9_-]{11})"
_FILE_NAME_PREFIX = "video-"
_EMBEDDED_TITLE_PATTERN = r'"title":"([^"]+)"'


def extract_linked_video_id(text: Column | str, rules: Rules) -> Column:
    """Extract the video id from the first link to the video site."""
    return regexp_extract_or_null(text, re.escape(rules.video_link) + _VIDEO_ID_PATTERN)


def extract_header_video_id(text: Column | str, rules: Rules) -> Column:
    """Extract the video id linked in a transcript's header; later links refer to other videos."""
    return extract_linked_video_id(
        substring_index(text, "\n", rules.header_lines), rules
    )


def extract_file_name_video_id(file_name: Column | str) -> Column:
    """Extract the video id from a caption file name."""
    return regexp_extract_or_null(file_name, _FILE_NAME_PREFIX + _VIDEO_ID_PATTERN)


def resolve_transcript_video_id(
    text: Column | str, file_name: Column | str, rules: Rules
) -> Column:
    """Return the video id from a transcript's header, falling back to its file name."""
    return coalesce(
        extract_header_video_id(text, rules), extract_file_name_video_id(file_name)
    )


def extract_embedded_title(html: Column | str) -> Column:
    """Extract the first title from a page's embedded JSON, without unescaping it."""
    return regexp_extract_or_null(html, _EMBEDDED_TITLE_PATTERN)


def unescape_json(escaped: Column) -> Column:
    """Unescape the contents of a JSON string, returning them unchanged if they are not valid JSON."""
    json_array = concat(lit('["'), escaped, lit('"]'))
    parsed = from_json(json_array, "array<string>", {"allowSingleQuotes": "false"})
    return coalesce(get(parsed, 0), escaped)
