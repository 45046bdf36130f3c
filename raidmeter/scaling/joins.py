"""Lookup joins that broadcast tables known to be small and handle skew otherwise."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raidmeter.scaling.limits import BROADCAST_BYTES, TASK_ROWS
from raidmeter.scaling.scratch import (
    Measured,
    checkpoint_with_stats,
    create_scratch_folder,
)

# A transformation that filters a DataFrame's rows or prunes its columns.
Reducer = Callable[[DataFrame], DataFrame]

_MIN_CHUNK_BYTES = 4_096


def with_join_hint(table: Measured) -> DataFrame:
    """Add a broadcast hint if the table is small enough, or a sort-merge join hint otherwise."""
    return table.rows.hint("broadcast" if table.fits_broadcast else "merge")


def skew_join(
    df: DataFrame, lookup: Measured, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to a lookup table.

    A small lookup is broadcast. Otherwise a counting pass finds the hot keys. Their rows are
    salted to fit the per-task row limit, and their lookup rows are replicated for each salt.
    """
    keys = list(keys)
    if lookup.fits_broadcast:
        return df.join(with_join_hint(lookup), keys, how)
    n_salts = F.expr(f"ceil(count(*) / {TASK_ROWS.of(df.sparkSession)}) AS n_salts")
    hot_keys = with_join_hint(
        checkpoint_with_stats(df.groupBy(*keys).agg(n_salts).where("n_salts > 1"))
    )
    salt = F.pmod(F.xxhash64(*df.columns), F.expr("coalesce(n_salts, 1)"))
    all_salts = F.expr("explode(sequence(0L, coalesce(n_salts, 1) - 1))")
    salted = df.join(hot_keys, keys, "left").withColumn("salt", salt)
    replicated_lookup = lookup.rows.join(hot_keys, keys, "left").withColumn(
        "salt", all_salts
    )
    joined = salted.join(
        replicated_lookup.drop("n_salts").hint("merge"), [*keys, "salt"], how
    )
    return joined.drop("n_salts", "salt")


def chunked_broadcast_join(
    df: DataFrame, lookup: Measured, keys: Sequence[str], reducer: Reducer
) -> DataFrame:
    """Left-join a large ``df`` to a lookup and apply ``reducer``, without shuffling ``df``.

    The lookup is hash-partitioned on ``keys`` into broadcastable chunks. Each chunk is joined,
    reduced and written before the next. This scans ``df`` only once if a filter on the keys can
    prune the scan, as a filter on ``file_id`` does.
    """
    spark = df.sparkSession
    n_chunks = (
        int(lookup.n_bytes // max(BROADCAST_BYTES.of(spark), _MIN_CHUNK_BYTES)) + 1
    )
    folder = create_scratch_folder(spark, "parts")
    for chunk in range(n_chunks):
        in_chunk = (
            F.pmod(F.xxhash64(*keys), n_chunks) == chunk if n_chunks > 1 else "true"
        )
        joined = df.where(in_chunk).join(
            F.broadcast(lookup.rows.where(in_chunk)), [*keys], "left"
        )
        reduced = reducer(joined)
        reduced.write.mode("append").parquet(folder)
    return spark.read.schema(reduced.schema).parquet(folder)


def isin_integers(column: str, values: Iterable[int]) -> Column:
    """Build an ``isin`` predicate for any number of integers with a single JVM call."""
    literals = ", ".join(f"{value:d}L" for value in values)
    return F.expr(f"{column} IN ({literals})" if literals else "false")
