"""Streaming sources for archive tables and log files."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from raidmeter.scaling.joins import Reducer
from raidmeter.scaling.scratch import create_temporary_folder
from raidmeter.sources.log_folder import file_id
from raidmeter.sources.tables import read_table, table_path

_MIN_ROWS_PER_FILE = 10_000


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    # By default, Spark would ignore a file that lands with a modification time over a week old.
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def watch_table(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int = 1_000,
) -> DataFrame:
    """Stream rows from the Parquet files that land in ``folder``."""
    return _create_stream_reader(spark, files_per_batch).schema(schema).parquet(folder)


@contextmanager
def replay_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    narrow: Reducer | None = None,
    n_batches: int = 3,
) -> Iterator[DataFrame]:
    """Replay an archive table in about ``n_batches`` micro-batches to test a streaming job.

    Batches consist of whole files, so a table with too few is first copied into smaller files.
    Pass the job's ``narrow`` to avoid copying rows and columns that the job does not use.
    """
    table = read_table(spark, data_dir, name)
    folder = table_path(data_dir, name)
    n_files = len(table.inputFiles())
    with create_temporary_folder(spark, "replay") as temp_folder:
        if n_files < max(n_batches, 2):
            table = narrow(table) if narrow else table
            folder = f"{temp_folder}/{name}"
            n_files = _write_batch_files(table, folder, n_batches)
        yield watch_table(spark, folder, table.schema, math.ceil(n_files / n_batches))


def _write_batch_files(df: DataFrame, folder: str, n_batches: int) -> int:
    """Write rows in order to enough files to use all cores per batch, and return the file count."""
    spark = df.sparkSession
    rows_per_batch = max(math.ceil(df.count() / n_batches), 1)
    rows_per_core = math.ceil(rows_per_batch / spark.sparkContext.defaultParallelism)
    rows_per_file = min(rows_per_batch, max(rows_per_core, _MIN_ROWS_PER_FILE))
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(folder)
    return len(spark.read.schema(df.schema).parquet(folder).inputFiles())


def watch_log_files(
    spark: SparkSession, folder: str, files_per_batch: int = 100_000
) -> DataFrame:
    """Stream ``file_id``, ``split_start`` and ``line`` from the log files that land in ``folder``.

    A file is never split across micro-batches.
    """
    lines = _create_stream_reader(spark, files_per_batch).text(folder)
    return lines.select(
        file_id(),
        F.expr("_metadata.file_block_start AS split_start"),
        F.expr("value AS line"),
    )


def with_line_order(batch: DataFrame) -> DataFrame:
    """Add an increasing, non-consecutive ``line_no`` per file to a ``watch_log_files`` batch.

    The value is the row's index in its partition plus one million times its split's byte offset.
    This prevents overlap between a file's splits without having to count their lines.
    """
    index_in_partition = f"monotonically_increasing_id() % {2**33}"
    line_no = f"split_start * 1000000 + {index_in_partition} AS line_no"
    return batch.selectExpr("file_id", line_no, "line")
