"""Per-second time series queries for encounters."""

from pyspark.sql import DataFrame, SparkSession

from raidmeter.functions.kinds import DAMAGE, HEAL
from raidmeter.operators import timelines
from raidmeter.operators.phases import detect_phases
from raidmeter.plans.archive import read_event_log


def damage_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total damage per clock second for each encounter."""
    return timelines.timeline(read_event_log(spark, data_dir), DAMAGE)


def heal_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total healing per clock second for each encounter."""
    return timelines.timeline(read_event_log(spark, data_dir), HEAL)


def active_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clock seconds of each encounter that contain at least one event."""
    return timelines.get_active_seconds(read_event_log(spark, data_dir))


def stacked_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both timelines in long format for line charts, offset from the first damage."""
    return timelines.stacked_timelines(read_event_log(spark, data_dir))


def aligned_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return damage and healing per second in wide format, to show whether healing kept up."""
    return timelines.build_aligned_timelines(read_event_log(spark, data_dir))


def smoothed_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled encounter timelines with ten-second moving averages and running totals."""
    return timelines.build_smoothed_timelines(read_event_log(spark, data_dir))


def boss_damage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return damage statistics across encounters for each boss, in ten-second buckets."""
    return timelines.build_boss_damage_profiles(read_event_log(spark, data_dir))


def encounter_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each encounter into phases at change points in the damage or healing rate."""
    return detect_phases(read_event_log(spark, data_dir))
