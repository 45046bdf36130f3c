"""Incrementally ingest log files into an event store, so downstream jobs don't reparse raw text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raidmeter.log_format import DEFAULT_LOG_FORMAT, LogFormat
from raidmeter.operators.parsing import parse_lines
from raidmeter.scaling.ordered import with_global_position
from raidmeter.scaling.scratch import store
from raidmeter.session import few_listing_tasks
from raidmeter.sources.event_store import EventStore, select_stored_columns
from raidmeter.sources.log_folder import list_files, read_lines


def run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    *,
    files_per_load: int = 100_000,
    log_format: LogFormat = DEFAULT_LOG_FORMAT,
) -> EventStore:
    """Ingest new files, skipping previously ingested ones without opening them.

    The directory is listed once into a manifest that supplies the paths for each load. Loads are
    committed atomically, so an interrupted run loses at most the load in progress.
    """
    event_store = EventStore(spark, output_dir, key="file_id")
    new_files = list_files(spark, input_dir).join(
        event_store.finished(), "file_id", "left_anti"
    )
    manifest = store(with_global_position(new_files, ["file_id"]))
    for offset in range(0, manifest.count(), files_per_load):
        files = manifest.where(
            F.col("position").between(offset + 1, offset + files_per_load)
        )
        with few_listing_tasks(spark):
            lines = read_lines(
                spark, [row.path for row in files.select("path").collect()]
            )
        event_store.write(
            event_store.last_load() + 1,
            select_stored_columns(
                parse_lines(lines.withColumnRenamed("file_id", "log_id"), log_format)
            ),
            finished=files.selectExpr("file_id AS log_id"),
        )
    return event_store


def summarise_ingestion(event_store: EventStore, files: DataFrame) -> DataFrame:
    """Return each file's event count, rejected line count, time range and total amount.

    Every ``file_id`` in ``files`` gets a row, even if the file was empty.
    """
    combined = event_store.events().select("file_id", "ts", "amount")
    for df in (
        event_store.quarantine().select("file_id", "reason"),
        files.select("file_id"),
    ):
        combined = combined.unionByName(df, allowMissingColumns=True)
    return combined.groupBy("file_id").agg(
        F.expr("count(ts) AS n_events"),
        F.expr("count(reason) AS n_rejected"),
        F.expr("min(ts) AS first_ts"),
        F.expr("max(ts) AS last_ts"),
        F.expr("sum(amount) AS total_amount"),
    )
