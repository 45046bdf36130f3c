"""Versioned job outputs: CSV, sorted text and Parquet.

Each run writes a new numbered version under the output folder. Readers use the latest committed
version, so a rerun replaces the output atomically, a failed run has no effect, and no
caller-supplied path is ever deleted. Writers return the new version's folder and record its name
in the output's ``_CURRENT`` file for external tools.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession

from raidmeter.sources import filesystem


class CsvStyle(NamedTuple):
    """CSV format settings. ``single_file`` uses one task, so it only suits small outputs."""

    sep: str = ","
    header: bool = True
    single_file: bool = False

    @property
    def options(self) -> dict[str, str | bool]:
        """Reader and writer options. Spark's defaults would truncate timestamps and trim strings."""
        return {
            "sep": self.sep,
            "header": self.header,
            "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
            "escape": '"',
        }


DEFAULT_CSV_STYLE = CsvStyle()


def has_committed_version(spark: SparkSession, path: str) -> bool:
    """Return whether the output has a committed version."""
    return bool(filesystem.list_committed_folders(spark, path, "edition"))


def get_latest_version_path(spark: SparkSession, path: str) -> str:
    """Return the folder of the output's latest committed version."""
    versions = filesystem.list_committed_folders(spark, path, "edition")
    if not versions:
        raise FileNotFoundError(f"no complete output in {path}")
    return versions[max(versions)]


def _write_new_version(spark: SparkSession, writer: DataFrameWriter, path: str) -> str:
    version = (
        max(filesystem.list_committed_folders(spark, path, "edition"), default=0) + 1
    )
    folder = filesystem.new_attempt_path(path, "edition", version)
    writer.save(folder)
    filesystem.mark_complete(spark, folder)
    filesystem.write_text_file(spark, f"{path}/_CURRENT", folder.rpartition("/")[2])
    return folder


def write_parquet(rows: DataFrame, path: str) -> str:
    """Write the rows as a new version of a Parquet output."""
    return _write_new_version(rows.sparkSession, rows.write.format("parquet"), path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version written by ``write_parquet``."""
    return spark.read.parquet(get_latest_version_path(spark, path))


def write_csv(
    rows: DataFrame,
    path: str,
    style: CsvStyle = DEFAULT_CSV_STYLE,
    order: Sequence[str] = (),
) -> str:
    """Write delimited files, each sorted by ``order``."""
    if style.single_file:
        rows = rows.repartition(1)
    if order:
        rows = rows.sortWithinPartitions(*order)
    return _write_new_version(
        rows.sparkSession, rows.write.format("csv").options(**style.options), path
    )


def read_csv(
    spark: SparkSession, path: str, schema: str, style: CsvStyle = DEFAULT_CSV_STYLE
) -> DataFrame:
    """Read the latest version written by ``write_csv``."""
    reader = spark.read.schema(schema).options(**style.options)
    return reader.csv(get_latest_version_path(spark, path), mode="FAILFAST")


def write_text(
    rows: DataFrame, path: str, line: Column, order: Sequence[Column | str]
) -> str:
    """Write one ``line`` per row, globally sorted by ``order`` when files are read in name order."""
    lines = rows.orderBy(*order).select(line)
    return _write_new_version(rows.sparkSession, lines.write.format("text"), path)


def write_text_per_key(
    rows: DataFrame, path: str, keys: Sequence[str], order: str
) -> str:
    """Write ``line`` partitioned by ``keys``, with one file per partition sorted by ``order``."""
    lines = (
        rows.repartition(*keys).sortWithinPartitions(*keys, order).select(*keys, "line")
    )
    return _write_new_version(
        rows.sparkSession, lines.write.format("text").partitionBy(*keys), path
    )
