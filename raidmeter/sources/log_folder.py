"""Read a folder of log files as numbered lines or as CSV.

A file named ``<number>.log`` uses that number as its ``file_id``. Other files use a hash of their
path; ``list_files`` maps IDs to paths.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from raidmeter.functions.text import split_lines
from raidmeter.log_format import DEFAULT_LOG_FORMAT, LogFormat
from raidmeter.operators.parsing import split_fields
from raidmeter.scaling.limits import WHOLE_FILE_BYTES
from raidmeter.scaling.ordered import assign_row_numbers
from raidmeter.sources.filesystem import without_wildcards

SUFFIX = ".log"

_IS_COMPRESSED = r"_metadata.file_name RLIKE r'\.(gz|bz2|deflate|lz4|snappy|zst|zstd)$'"


def file_id() -> Column:
    """Return the ID of each row's source file. Filters on this column prune whole files."""
    file_number = "try_cast(substring_index(_metadata.file_name, '.', 1) AS BIGINT)"
    is_numbered = f"_metadata.file_name = concat({file_number}, '{SUFFIX}')"
    return F.expr(
        f"IF({is_numbered}, {file_number}, xxhash64(_metadata.file_path)) AS file_id"
    )


def file_order() -> list[Column]:
    """Return ``split_start`` and ``row_id``, which order a file's rows across input splits."""
    return [
        F.expr("_metadata.file_block_start AS split_start"),
        F.expr("monotonically_increasing_id() AS row_id"),
    ]


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``file_id`` and ``path`` of the folder's non-empty files without reading them."""
    return spark.read.format("binaryFile").load(folder).select(file_id(), "path")


def explode_lines(files: DataFrame, text_col: str) -> DataFrame:
    """Explode the file contents in ``text_col`` into ``line_no`` (zero-based) and ``line``.

    As in Spark's line-by-line reader, a leading byte order mark is dropped and a trailing newline
    does not produce an extra line.
    """
    other_cols = [name for name in files.columns if name != text_col]
    split_df = files.select(*other_cols, split_lines(text_col).alias("pieces"))
    # With plain posexplode, Spark would split each text again just to check for an empty array.
    exploded = split_df.selectExpr(
        *other_cols, "size(pieces) AS size", "posexplode_outer(pieces)"
    )
    lines = exploded.selectExpr(
        "*",
        "bigint(pos) AS line_no",
        r"IF(pos = 0 AND startswith(col, '\uFEFF'), substr(col, 2), col) AS line",
    )
    return lines.where("pos < size - 1 OR line <> ''").select(
        *other_cols, "line_no", "line"
    )


def read_lines(spark: SparkSession, source: str | Sequence[str]) -> DataFrame:
    """Read a folder or a list of files into ``file_id``, ``line_no`` and ``line``.

    Small files are read whole, giving line numbers at no extra cost. Large ones are read in parallel.
    """
    is_large = f"_metadata.file_size > {WHOLE_FILE_BYTES.of(spark)} OR {_IS_COMPRESSED}"
    paths = (
        [source] if isinstance(source, str) else list(map(without_wildcards, source))
    )

    def read_files(*, wholetext: bool) -> DataFrame:
        return spark.read.text(paths, wholetext=wholetext).select(
            "value", "_metadata", file_id()
        )

    small_files = read_files(wholetext=True).where(f"NOT ({is_large})")
    large_files = read_files(wholetext=False).where(is_large)
    lines = explode_lines(small_files.select("file_id", "value"), "value")
    if large_files.isEmpty():
        return lines
    large_file_lines = large_files.select(
        "file_id", F.expr("value AS line"), *file_order()
    )
    numbered_lines = assign_row_numbers(large_file_lines, ["file_id"], ["split_start"])
    return lines.unionByName(numbered_lines.withColumnRenamed("row_no", "line_no"))


def read_unnumbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read only ``file_id`` and ``line``, for processing that does not depend on line order."""
    return spark.read.text(folder).select(file_id(), F.expr("value AS line"))


def read_fields(
    spark: SparkSession,
    folder: str,
    log_format: LogFormat = DEFAULT_LOG_FORMAT,
    *,
    ordered: bool = False,
) -> DataFrame:
    """Read ``file_id`` and string columns ``c0``, ``c1``, etc., skipping blank lines and headers.

    ``ordered`` adds the ``file_order`` columns. Lines are parsed individually because the CSV
    file reader would fail on a line with too many fields.
    """
    order_cols = file_order() if ordered else []
    non_blank = spark.read.text(folder).where(r"value RLIKE r'[^\x00-\x20]'")
    lines = non_blank.select(file_id(), *order_cols, F.expr("value AS line"))
    return (
        split_fields(lines, log_format).where("c0 IS DISTINCT FROM 'c0'").drop("line")
    )
