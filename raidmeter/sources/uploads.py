"""Export uploaded logs from table rows to individual files."""

import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raidmeter.functions.clock import to_clock_second
from raidmeter.sources import filesystem
from raidmeter.sources.log_folder import SUFFIX


def write_log_files(uploads: DataFrame, folder: str) -> None:
    """Write each ``file_text`` to ``<file_id>.log`` in a shared folder; null gives an empty file.

    Tasks write the files directly because Spark's text writer cannot set file names and always
    appends a newline. Each file is renamed into place only when complete, so the folder can be
    streamed from while this runs and task retries are idempotent. Tasks use PyArrow, which must
    have access to the folder; HDFS requires ``libhdfs``.
    """
    spark = uploads.sparkSession
    filesystem.ensure_folder(spark, folder)
    target_uri = re.sub("^s3[an]:", "s3:", filesystem.to_uri(spark, folder))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(target_uri)
        for batch in batches:
            for file_id, text in zip(batch["file_id"].to_pylist(), batch["file_text"]):
                temp_path = f"{root}/.{uuid.uuid4().hex}"
                with fs.open_output_stream(temp_path) as stream:
                    stream.write(text.as_buffer() or b"")
                fs.move(temp_path, f"{root}/{file_id}{SUFFIX}")
            yield batch.select(["file_id"])

    written_ids = uploads.select("file_id", "file_text").mapInArrow(
        write_partition, "file_id BIGINT"
    )
    written_ids.write.format("noop").mode("append").save()


def batch_by_upload_time(uploads: DataFrame, n_batches: int = 3) -> Iterator[DataFrame]:
    """Yield uploads in up to ``n_batches`` equal time intervals, oldest first."""
    upload_second = to_clock_second("uploaded_at")
    min_second, max_second = uploads.agg(
        F.min(upload_second), F.max(upload_second)
    ).first()
    if min_second is not None:
        interval_s = (max_second - min_second) // n_batches + 1
        for start in range(min_second, max_second + 1, interval_s):
            yield uploads.where(upload_second.between(start, start + interval_s - 1))
