"""Direct file I/O from tasks, for formats that Spark does not support.

Each task attempt writes uniquely named files and returns their names as rows. Spark commits only
one attempt's rows to the folder's manifest, and readers open only the files listed there, so orphan
files from a lost executor are never read. The folder must be accessible to PyArrow.
"""

import re
import uuid

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from raidmeter.llm.staging import write_table
from raidmeter.sources.filesystem import exists, ensure_folder, to_uri

_MANIFEST = "manifest"


class TaskFolder:
    """Serializable handle to a shared folder, for use in tasks."""

    def __init__(self, spark: SparkSession, path: str):
        self._uri = re.sub("^s3[an]:", "s3:", to_uri(spark, path))

    def create(self, name: str) -> pa.NativeFile:
        """Open a file for writing."""
        fs, root = FileSystem.from_uri(self._uri)
        return fs.open_output_stream(
            f"{root}/{name}", compression=None, buffer_size=1 << 20
        )

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random-access reading."""
        fs, root = FileSystem.from_uri(self._uri)
        return fs.open_input_file(f"{root}/{name}")


def create_output_folder(spark: SparkSession, path: str) -> TaskFolder:
    """Create an output folder. Raise ``FileExistsError`` if it already contains a manifest."""
    if exists(spark, f"{path}/{_MANIFEST}"):
        raise FileExistsError(f"{path} already holds output; choose a new folder")
    ensure_folder(spark, path)
    return TaskFolder(spark, path)


def new_file_name(suffix: str) -> str:
    """Generate a file name that is unique across task attempts."""
    return f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}{suffix}"


def write_manifest(manifest_df: DataFrame, path: str) -> DataFrame:
    """Commit a folder's files by writing a manifest with one row per ``filename``."""
    return write_table(manifest_df, f"{path}/{_MANIFEST}")


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the manifest of a folder's committed files."""
    return spark.read.parquet(f"{path}/{_MANIFEST}")


def repartition_by_file(manifest_df: DataFrame) -> DataFrame:
    """Repartition a manifest to about one file per partition, as each is expensive to process."""
    return manifest_df.repartitionByRange(max(manifest_df.count(), 1), "filename")
