"""Arithmetic on ``TIMESTAMP_NTZ`` columns.

``date_trunc`` and ``timestampdiff`` convert these values through the session time zone, which
shifts them around daylight saving transitions. These expressions use only intervals, so they are
independent of the time zone. Columns are passed by name.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Earlier than any log, so offsets from it are positive and truncation always rounds down.
_EPOCH = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def to_clock_second(ts_col: str) -> Column:
    """Convert a timestamp to whole seconds since ``_EPOCH``. Multiples of 86,400 are midnights."""
    return F.expr(f"CAST({ts_col} - {_EPOCH} AS BIGINT)")


def from_clock_second(seconds_expr: str) -> Column:
    """Convert seconds since ``_EPOCH`` to a timestamp."""
    return F.expr(f"{_EPOCH} + CAST({seconds_expr} AS INTERVAL SECOND)")


def floor_time(ts_col: str, seconds: int = 1) -> Column:
    """Floor a timestamp to a multiple of ``seconds``."""
    return from_clock_second(
        f"CAST({ts_col} - {_EPOCH} AS BIGINT) DIV {seconds} * {seconds}"
    )


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return elapsed seconds, flooring both timestamps first: 20:00:01.900 to 20:01:06.100 is 65."""
    return to_clock_second(end_col) - to_clock_second(start_col)


def interval_to_millis(interval_expr: str) -> Column:
    """Convert an interval to milliseconds, rounding down."""
    return F.expr(
        f"CAST(floor(CAST({interval_expr} AS DECIMAL(18, 6)) * 1000) AS BIGINT)"
    )


def interval_to_micros(interval_expr: str) -> Column:
    """Convert an interval to microseconds."""
    return F.expr(f"CAST(CAST({interval_expr} AS DECIMAL(18, 6)) * 1000000 AS BIGINT)")


def replace_year(ts_col: str, year: Column) -> Column:
    """Replace a timestamp's year; return null for 29 February in a non-leap year."""
    shifted = F.col(ts_col) + F.make_ym_interval(year - F.year(ts_col))
    return F.when(F.day(shifted) == F.day(ts_col), shifted)


def is_before(ts_col: str, day: date) -> Column:
    """Check whether a timestamp is before midnight at the start of ``day``."""
    return F.expr(f"{ts_col} < TIMESTAMP_NTZ '{day.isoformat()}'")
