"""Queries over logs shipped as raw lines. Duplicate deliveries of a line are counted once."""

from pyspark.sql import DataFrame, SparkSession

from raidmeter.jobs import archive_report, split_logs
from raidmeter.operators import meters, quality, search, views
from raidmeter.operators.parsing import EVENT_COLUMNS, parse_lines
from raidmeter.plans.archive import read_parsed_log, read_checkpointed_log
from raidmeter.scaling.scratch import create_scratch_folder
from raidmeter.sources.tables import read_table


def parsed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse lines with a valid prefix as typed events. Logs have no year, so each starts in 2000."""
    return read_parsed_log(spark, data_dir).select(*EVENT_COLUMNS)


def amounts_or_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum amounts per log and event type, defaulting invalid amounts to zero and counting them."""
    return quality.compute_totals_with_default(read_parsed_log(spark, data_dir))


def line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines and distinct logs that contain each search term."""
    terms = read_table(spark, data_dir, "search_terms")
    return search.count_term_matches(read_table(spark, data_dir, "log_lines"), terms)


def log_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data quality metrics per log.

    Counts duplicate, blank, header and malformed lines, invalid amounts and out-of-order
    timestamps.
    """
    return quality.compute_quality_metrics(
        parse_lines(read_table(spark, data_dir, "log_lines"))
    )


def missing_line_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each log's line numbers so the missing lines can be requested again."""
    return quality.find_missing_ranges(read_table(spark, data_dir, "log_lines"))


def kind_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each log's totals under all three match rules to explain report discrepancies."""
    return quality.compute_totals_by_rule(read_parsed_log(spark, data_dir))


def actor_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum damage and healing per encounter and non-boss unit, using whole-line matching."""
    totals = meters.compute_unit_totals(read_checkpointed_log(spark, data_dir))
    return totals.drop("boss", "end_line", "duration_s")


def sql_views_event_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the logs as ``shipped_*`` views and query the event type distribution per boss."""
    lines = read_table(spark, data_dir, "log_lines")
    views.register_views(lines, read_checkpointed_log(spark, data_dir), "shipped")
    return views.query_event_mix(spark, "shipped")


def all_encounter_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all result tables for all encounters, and return one overview row per encounter."""
    lines = read_table(spark, data_dir, "log_lines")
    return archive_report.run(lines, create_scratch_folder(spark, "archive-report"))


def split_logs_by_encounter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each encounter's raw lines to a separate log file, and read them back."""
    output_dir = create_scratch_folder(spark, "encounter-logs")
    split_logs.run(read_table(spark, data_dir, "log_lines"), output_dir)
    return split_logs.read(spark, output_dir)
