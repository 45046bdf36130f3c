"""Damage and healing totals in wide or long format.

Both series are aggregated in a single pass over rows with ``amount`` and the ``series_flags``
columns. A total is null when there are no non-null amounts to sum.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raidmeter.functions.kinds import ALL_SERIES, Series


def pivot_series_totals(
    df: DataFrame, keys: Sequence[Column | str], series: Sequence[Series] = ALL_SERIES
) -> DataFrame:
    """Aggregate to one row per key with ``n_damage``, ``damage``, ``n_heal`` and ``heal``."""
    aggregates = []
    for s in series:
        aggregates.append(F.expr(f"count_if(is_{s.name}) AS n_{s.name}"))
        aggregates.append(F.expr(f"sum(amount) FILTER (WHERE is_{s.name}) AS {s.name}"))
    return df.groupBy(*keys).agg(*aggregates)


def unpivot_series_totals(
    totals: DataFrame, series: Sequence[Series] = ALL_SERIES
) -> DataFrame:
    """Unpivot totals into ``series``, ``n_events`` and ``total``, dropping rows with no events."""
    wide_cols = ", ".join(f"n_{s.name}, {s.name}" for s in series)
    values = ", ".join(f"'{s.label}', n_{s.name}, {s.name}" for s in series)
    return totals.selectExpr(
        f"* EXCEPT ({wide_cols})",
        f"stack({len(series)}, {values}) AS (series, n_events, total)",
    ).where("n_events > 0")


def compute_series_totals(
    df: DataFrame, keys: Sequence[Column | str], series: Sequence[Series] = ALL_SERIES
) -> DataFrame:
    """Compute ``n_events`` and ``total`` for each key and series with at least one event."""
    return unpivot_series_totals(pivot_series_totals(df, keys, series), series)
