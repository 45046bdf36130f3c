"""Queries that find encounters and list their events."""

from pyspark.sql import DataFrame, SparkSession

from raidmeter.jobs import merge_recordings
from raidmeter.operators import encounters, groups, slices
from raidmeter.plans.archive import read_event_log
from raidmeter.scaling.scratch import create_scratch_folder
from raidmeter.sources.tables import read_table


def encounter_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each start and end marker with its matching marker, including unmatched ones."""
    return encounters.pair_markers(read_table(spark, data_dir, "combat_events"))


def encounter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start, end, boss and duration of each encounter."""
    return encounters.summarise_encounters(read_event_log(spark, data_dir).spans.table)


def first_encounter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the encounter between each log's first start and end markers, as in per-file reports."""
    events = read_table(spark, data_dir, "combat_events")
    return encounters.first_encounters_by_line(events).drop("start_ts", "end_ts")


def boss_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the attempts per log and boss, with the time between them and cumulative duration."""
    return encounters.number_attempts(read_event_log(spark, data_dir).spans.table)


def slice_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign events to encounters by timestamp and flag those caused by a player."""
    return slices.slice_events_by_time(read_event_log(spark, data_dir))


def slice_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign events to encounters by line number, excluding the boss and units named after it."""
    return slices.slice_events_by_line(read_event_log(spark, data_dir))


def encounter_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 events of each encounter as a preview."""
    return slices.preview(read_event_log(spark, data_dir))


def chronological_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the events of all logs in global chronological order."""
    return slices.order_events_chronologically(read_event_log(spark, data_dir))


def same_fight_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find encounters recorded by two members of a group, which rankings would double-count."""
    return groups.find_matching_encounters(read_event_log(spark, data_dir))


def fight_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each encounter to the first recording of the same fight, for deduplication."""
    return groups.group_recordings(read_event_log(spark, data_dir))


def merge_fight_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each fight's recordings, write the deduplicated events and return their totals."""
    output_dir = create_scratch_folder(spark, "merged-fights")
    merge_recordings.run(read_event_log(spark, data_dir), output_dir)
    return merge_recordings.build_overview(spark, output_dir)


def raid_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of players linked by shared encounters."""
    return groups.find_communities(read_event_log(spark, data_dir))
