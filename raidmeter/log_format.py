"""Combat log text format.

Lines are comma-separated, and names may be quoted. Field 0, the line prefix, contains a
``month/day HH:mm:ss.SSS`` timestamp, two or more spaces, and the event type. It has no year.
"""

from typing import NamedTuple

# Timestamps are initially parsed in a leap year so that February 29 is valid.
LEAP_YEAR = 2000

# Column limit for the CSV parser. Unused fields are dropped from longer lines before parsing.
MAX_PARSER_FIELDS = 10_000

# Whitespace is preserved, backslashes are literal, and field counts may vary by row. If a line is
# truncated right after an opening quote, the parser keeps the quote, so a lone quote maps to null.
CSV_OPTIONS = {
    "mode": "PERMISSIVE",
    "escape": '"',
    "maxColumns": str(MAX_PARSER_FIELDS),
    "inputBufferSize": "65536",
    "nullValue": '"',
    "emptyValue": '"',
}


class LogFormat(NamedTuple):
    """Zero-based field positions in a log line, and the year in which the logs start."""

    actor: int = 2
    target_unit: int = 6
    spell: int = 10
    amount: int = 25
    year: int = LEAP_YEAR

    @property
    def fields(self) -> list[str]:
        """Column names ``c0``, ``c1`` and so on, up to the last field in use."""
        max_index = max(self.actor, self.target_unit, self.spell, self.amount)
        return [f"c{index}" for index in range(max_index + 1)]

    @property
    def schema(self) -> str:
        """DDL schema of string columns. Field counts vary by row, so the schema is never inferred."""
        return ", ".join(f"{field} STRING" for field in self.fields)


DEFAULT_LOG_FORMAT = LogFormat()
