"""Staging of corpus-sized intermediate tables in shared storage with minimal disk usage."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from raidmeter.scaling.scratch import create_scratch_folder, create_temporary_folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to a new Parquet folder and read them back.

    Upstream shuffle files are cleaned up immediately instead of waiting for garbage collection.
    """
    spark = rows.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        writer = rows.write.option("parquet.compression.codec.zstd.level", 1)
        writer.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to a staging table that lasts until the application ends."""
    return write_table(
        rows, f"{create_scratch_folder(rows.sparkSession, 'stage')}/rows"
    )


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``stage``, but delete the table on exit. Stage derived DataFrames inside the block."""
    with create_temporary_folder(rows.sparkSession, "stage") as folder:
        yield write_table(rows, f"{folder}/rows")


def join_aggregate(
    rows: DataFrame, aggregate_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to an aggregate over a potentially skewed join key.

    Spark's skew join optimization only applies when both sides of the join come directly from a
    shuffle, so the aggregate is materialized first.
    """
    return rows.join(stage(aggregate_df).hint("shuffle_hash"), join_key, how)
