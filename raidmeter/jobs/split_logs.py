"""Split logs into one file per encounter, for tools that read only a file's first fight."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from raidmeter.functions.kinds import is_marker
from raidmeter.log_format import DEFAULT_LOG_FORMAT, LogFormat
from raidmeter.operators.encounters import ENCOUNTER, find_encounters
from raidmeter.operators.parsing import select_lines_with_date_context, parse_events
from raidmeter.scaling.limits import WHOLE_FILE_BYTES
from raidmeter.scaling.ordered import assign_row_numbers
from raidmeter.scaling.spans import LINES, Spans
from raidmeter.sources import outputs
from raidmeter.sources.filesystem import without_wildcards
from raidmeter.sources.log_folder import explode_lines, file_order


def run(
    lines: DataFrame, output_dir: str, log_format: LogFormat = DEFAULT_LOG_FORMAT
) -> None:
    """Write each encounter's lines, including markers, under ``log_id=<n>/start_line=<n>``.

    Non-event lines are kept and null lines are dropped. Embedded line breaks become spaces.
    """
    marker_lines = select_lines_with_date_context(lines, is_marker("line"))
    padded_spans = find_encounters(parse_events(marker_lines, log_format)).selectExpr(
        "log_id",
        "start_line - 1 AS start_line",
        "end_line + 1 AS end_line",
        "start_ts",
        "end_ts",
    )
    non_null_lines = lines.where("line IS NOT NULL").select("log_id", "line_no", "line")
    encounter_lines = Spans(padded_spans).inside(
        non_null_lines, LINES, once=True, repeats=True
    )
    clean_line_sql = r"replace(replace(line, '\r', ' '), '\n', ' ') AS line"
    output_df = encounter_lines.selectExpr(
        "log_id", "start_line + 1 AS start_line", "line_no", clean_line_sql
    )
    outputs.write_text_per_key(output_df, output_dir, ENCOUNTER, "line_no")


def read(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the split logs as ``log_id``, ``start_line``, a 0-based ``position`` and ``line``.

    Small files are read whole, which avoids a separate row-numbering step. Large files are read in
    parallel.
    """
    base_path = outputs.get_latest_version_path(spark, output_dir)
    files = spark.read.format("binaryFile").load(base_path)
    is_large = F.expr(f"_metadata.file_size > {WHOLE_FILE_BYTES.of(spark)}")
    paths = [
        without_wildcards(path)
        for (path,) in files.where(is_large).select("path").collect()
    ]
    large_file_lines = spark.read.option("basePath", base_path).text(paths)
    return _read_whole_files(files.where(~is_large)).unionByName(
        _read_by_line(large_file_lines)
    )


def _read_whole_files(files: DataFrame) -> DataFrame:
    # Latin-1 maps each byte to one character, so splitting preserves even malformed UTF-8.
    decoded = files.select(
        *_encounter_partition_columns(files),
        F.expr("decode(content, 'ISO-8859-1') AS text"),
    )
    line_sql = "string(encode(line, 'ISO-8859-1')) AS line"
    return explode_lines(decoded, "text").selectExpr(
        *ENCOUNTER, "line_no AS position", line_sql
    )


def _read_by_line(lines: DataFrame) -> DataFrame:
    keyed_lines = lines.select(
        *_encounter_partition_columns(lines), "value", *file_order()
    )
    numbered = assign_row_numbers(keyed_lines, ENCOUNTER, ["split_start"])
    return numbered.selectExpr(*ENCOUNTER, "row_no AS position", "value AS line")


def _encounter_partition_columns(df: DataFrame) -> list[Column]:
    """Return the partition columns, or null columns if there are no files to infer them from."""
    columns = {
        name: F.col(name) if name in df.columns else F.lit(None) for name in ENCOUNTER
    }
    return [column.cast("bigint").alias(name) for name, column in columns.items()]
