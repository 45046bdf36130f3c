"""Directory utilities for the Hadoop file system that Spark is configured to use."""

import re
import uuid
from contextlib import closing

from pyspark.sql import SparkSession

_DONE = "_SUCCESS"
_NUMBERED = re.compile(r".*/[a-z]+-(\d+)-[0-9a-f]+")


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def to_uri(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI for non-Spark readers and writers."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def without_wildcards(path: str) -> str:
    """Escape glob characters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, overwriting any existing content."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


class TemporaryFolder:
    """A randomly named temporary folder, located at ``path``.

    It is deleted when the application ends or, if used as a context manager, when the block exits.
    """

    def __init__(self, spark: SparkSession, parent: str, purpose: str):
        self.path = f"{parent}/{purpose}-{uuid.uuid4().hex}"
        self._system, self._location = _resolve_path(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *exc_info: object) -> None:
        self._system.delete(self._location, True)


def new_attempt_path(parent: str, kind: str, sequence_number: int) -> str:
    """Return a unique path for one write attempt, e.g. for load 3 of a table.

    Each attempt gets its own folder, so nothing is overwritten or deleted, and partial output
    from an interrupted attempt is never read.
    """
    return f"{parent}/{kind}-{sequence_number:06d}-{uuid.uuid4().hex[:12]}"


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Commit a numbered folder with a ``_SUCCESS`` marker, even if Spark's markers are disabled."""
    fs, marker_path = _resolve_path(spark, f"{folder}/{_DONE}")
    fs.createNewFile(marker_path)


def list_committed_folders(
    spark: SparkSession, parent: str, kind: str
) -> dict[int, str]:
    """Return the committed folders of the given kind, keyed by ascending sequence number."""
    fs, pattern = _resolve_path(spark, f"{without_wildcards(parent)}/{kind}-*/{_DONE}")
    folders = [
        status.getPath().getParent().toString()
        for status in fs.globStatus(pattern) or []
    ]
    matches = filter(None, map(_NUMBERED.fullmatch, folders))
    return dict(sorted((int(match[1]), match[0]) for match in matches))
