"""Queries that replay the archive in batches through a streaming job and return its final state."""

from pyspark.sql import DataFrame, SparkSession

from raidmeter.scaling.scratch import create_scratch_folder, create_temporary_folder
from raidmeter.sources.tables import read_table
from raidmeter.sources.uploads import batch_by_upload_time, write_log_files
from raidmeter.streaming.feeds import watch_log_files
from raidmeter.streaming.fights import LiveEncounters, LiveMeters, LiveRotations
from raidmeter.streaming.lines import FileReports, LineIngest, TermCounts
from raidmeter.streaming.rates import CombatSessions, LiveTimeline, SlidingRates


def stream_ingest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse incoming raw lines into an event table with exactly-once semantics."""
    job = LineIngest(spark, create_scratch_folder(spark, "live-ingest"))
    return job.replay(data_dir, "log_lines").drop("target_unit")


def stream_file_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report on the first fight of each upload as it arrives in the landing directory."""
    job = FileReports(spark, create_scratch_folder(spark, "live-reports"))
    with create_temporary_folder(spark, "uploads") as landing_dir:
        for batch in batch_by_upload_time(read_table(spark, data_dir, "log_files")):
            write_log_files(batch, landing_dir)
            job.run(watch_log_files(spark, landing_dir))
    return job.result()


def stream_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly counts of incoming lines that contain each search term."""
    terms = read_table(spark, data_dir, "search_terms")
    job = TermCounts(spark, create_scratch_folder(spark, "live-counts"), terms)
    return job.replay(data_dir, "log_lines")


def stream_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each log's damage and healing per second, updating the totals as late rows arrive."""
    job = LiveTimeline(spark, create_scratch_folder(spark, "live-timeline"))
    return job.replay(data_dir, "combat_events")


def stream_sliding_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's damage per second over a 30-second window sliding every 10 seconds."""
    job = SlidingRates(spark, create_scratch_folder(spark, "live-rates"))
    return job.replay(data_dir, "combat_events")


def stream_combat_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize damage events by inactivity gap, which also works for logs without markers."""
    job = CombatSessions(spark, create_scratch_folder(spark, "live-sessions"))
    return job.replay(data_dir, "combat_events")


def stream_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track encounters as open, finished or abandoned, handling out-of-order markers."""
    job = LiveEncounters(spark, create_scratch_folder(spark, "live-encounters"))
    return job.replay(data_dir, "combat_events")


def stream_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute damage and healing meters for all encounters, including those still in progress."""
    job = LiveMeters(spark, create_scratch_folder(spark, "live-meters"))
    return job.replay(data_dir, "combat_events")


def stream_rotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each actor's frequent spell n-grams, updating them as late casts change the sequence."""
    job = LiveRotations(spark, create_scratch_folder(spark, "live-rotations"))
    return job.replay(data_dir, "combat_events")
