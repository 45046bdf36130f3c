"""Schemas and readers for a log archive, a folder with one Parquet file or dataset per table."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    # One row per delivery of an event that the collector has already parsed into fields.
    "combat_events": (
        "log_id BIGINT, line_no BIGINT, ts TIMESTAMP_NTZ, event_type STRING, actor STRING,"
        " target_unit STRING, spell STRING, amount BIGINT, received_at TIMESTAMP_NTZ"
    ),
    # One row per delivery of a raw line, shipped while its log is being written.
    "log_lines": "log_id BIGINT, line_no BIGINT, line STRING, received_at TIMESTAMP_NTZ",
    # One row per upload of a finished log.
    "log_files": (
        "file_id BIGINT, log_id BIGINT, file_name STRING, recorded_by STRING,"
        " uploaded_at TIMESTAMP_NTZ, file_text STRING"
    ),
    "player_labels": "actor STRING, play_style STRING, declared_at TIMESTAMP_NTZ",
    "search_terms": "term_id BIGINT, term STRING",
    "watched_names": "watch_id BIGINT, fragment STRING",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an archive table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
