"""Queries over uploaded log files. Each upload is a separate log unless stated otherwise."""

from pyspark.sql import DataFrame, SparkSession

from raidmeter.functions.text import line_contains
from raidmeter.jobs import csv_report, ingest, text_report
from raidmeter.jobs.merge_uploads import MergedLogs
from raidmeter.plans.archive import stage_uploads
from raidmeter.scaling.scratch import create_scratch_folder
from raidmeter.session import run_concurrently
from raidmeter.sources import log_folder
from raidmeter.sources.tables import read_table
from raidmeter.sources.uploads import batch_by_upload_time


def numbered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's lines with the line numbers that order-dependent queries rely on."""
    return log_folder.read_lines(spark, stage_uploads(spark, data_dir).path)


def csv_log_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the files as string columns ``c0`` to ``c25``, exposing fields that no job parses."""
    return log_folder.read_fields(spark, stage_uploads(spark, data_dir).path)


def matching_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numbered lines of each file that contain the recording player's name."""
    files = read_table(spark, data_dir, "log_files").select(
        "file_id", "recorded_by", "file_text"
    )
    lines = log_folder.explode_lines(files, "file_text")
    return lines.where(line_contains("recorded_by")).drop("recorded_by")


def csv_log_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the CSV report, ranking players by damage and healing in each file's earliest fight."""
    recorders = read_table(spark, data_dir, "log_files")
    output_dir = create_scratch_folder(spark, "csv-report")
    return csv_report.run(
        spark, stage_uploads(spark, data_dir).path, output_dir, recorders
    )


def csv_log_fight_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a preview and both rankings of each file's earliest fight, and read them back."""
    output_dir = create_scratch_folder(spark, "fight-sheets")
    with stage_uploads(spark, data_dir) as uploads:
        fights = csv_report.read_first_fights(spark, uploads)
    run_concurrently(
        spark,
        lambda: csv_report.write_rankings(fights, output_dir),
        lambda: csv_report.write_preview(fights, output_dir),
    )
    return csv_report.read_fight_report(spark, output_dir)


def csv_log_timeline_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the timelines of each file's earliest fight as CSV, and read them back."""
    output_dir = create_scratch_folder(spark, "timelines")
    with stage_uploads(spark, data_dir) as uploads:
        fights = csv_report.read_first_fights(spark, uploads)
    csv_report.write_timelines(fights, output_dir)
    return csv_report.read_timelines(spark, output_dir)


def text_log_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum damage and healing per unit in each file's first fight, using whole-line matching."""
    with stage_uploads(spark, data_dir) as uploads:
        return text_report.totals(spark, uploads)


def text_log_rotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the recording player's frequent spell n-grams in each file's first fight."""
    recorders = read_table(spark, data_dir, "log_files")
    with stage_uploads(spark, data_dir) as uploads:
        return text_report.rotations(spark, uploads, recorders)


def text_log_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the text report on each file's first fight: top units and recording player's rotation."""
    files = read_table(spark, data_dir, "log_files")
    output_dir = create_scratch_folder(spark, "text-report")
    with stage_uploads(spark, data_dir) as uploads:
        text_report.run(spark, uploads, output_dir, files)
    return text_report.build_overview(files, output_dir)


def ingest_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the files into event and quarantine tables, and return a summary per file."""
    with stage_uploads(spark, data_dir) as uploads:
        event_store = ingest.run(spark, uploads, create_scratch_folder(spark, "ingest"))
    return ingest.summarise_ingestion(
        event_store, read_table(spark, data_dir, "log_files")
    )


def merge_reuploaded_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each log's uploads in batches, keeping the longest version of each line."""
    merged_logs = MergedLogs(spark, create_scratch_folder(spark, "merged-logs"))
    for batch in batch_by_upload_time(read_table(spark, data_dir, "log_files")):
        merged_logs.load(batch)
    return merged_logs.lines()
