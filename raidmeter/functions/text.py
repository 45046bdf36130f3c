"""Expressions for parsing and formatting text lines. Arguments are column names."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_lines(text_col: str) -> Column:
    """Split text into lines on LF, CRLF or a lone CR.

    Splitting on a single literal character is several times faster than splitting on a regex.
    """
    with_lf = rf"replace(replace({text_col}, '\r\n', '\n'), '\r', '\n')"
    return F.expr(
        rf"split(IF(contains({text_col}, '\r'), {with_lf}, {text_col}), '\n')"
    )


def line_contains(term_col: str) -> Column:
    """Check whether ``line`` contains the value of ``term_col``. An empty string never matches."""
    return F.expr(f"{term_col} <> '' AND contains(line, {term_col})")


def format_ranking_line() -> Column:
    """Format a ranking entry as ``(actor,rate)``, with the rate at full precision."""
    return F.expr(
        "concat('(', actor, ',', coalesce(CAST(rate AS STRING), 'null'), ')')"
    )


def parse_ranking_line(line_col: str) -> list[Column]:
    """Parse ``actor`` and ``rate``, splitting on the last comma because names can contain commas."""
    last_field = f"substring_index({line_col}, ',', -1)"
    return [
        F.expr(
            f"substr({line_col}, 2, length({line_col}) - length({last_field}) - 2) AS actor"
        ),
        F.expr(f"try_cast(substring_index({last_field}, ')', 1) AS DOUBLE) AS rate"),
    ]
