"""Keys and column groups of the event table.

Bill numbers, names and file names are not unique across councils, so every composite key starts
with ``council_id``.
"""

from plenaria.labels import EVENT_HEADINGS

COUNCIL_KEY = ("council_id",)
AUTHOR_KEY = ("council_id", "author")
BILL_KEY = ("council_id", "bill_id")
SESSION_KEY = ("council_id", "session_date")
FILE_KEY = ("council_id", "source_file")

# A saved view belongs to one council, but its id is globally unique.
VIEW_KEY = ("view_id",)

# The event table has one row per bill per recording.
EVENT_KEY = ("council_id", "source_file", "bill_id")
EVENT_FIELDS = tuple(EVENT_HEADINGS)

# Sort order for event histories: by date, with ties broken by row position.
CHRONOLOGICAL_ORDER = ("session_date", "row_id")
