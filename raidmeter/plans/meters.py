"""Queries for per-encounter player and unit metrics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from raidmeter.functions.kinds import DAMAGE, HEAL
from raidmeter.jobs.meter_refresh import DamageMeters
from raidmeter.operators import activity, auras, meters
from raidmeter.operators.headlines import headlines
from raidmeter.plans.archive import read_event_log
from raidmeter.scaling.scratch import create_scratch_folder
from raidmeter.sources.tables import read_table


def dps_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the players in each encounter by damage per second."""
    return meters.leaderboards(read_event_log(spark, data_dir), [DAMAGE]).drop("series")


def hps_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the players in each encounter by healing per second."""
    return meters.leaderboards(read_event_log(spark, data_dir), [HEAL]).drop("series")


def rate_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 damage rates and top 100 healing rates per encounter, for bar charts."""
    leaderboards = meters.leaderboards(read_event_log(spark, data_dir), top=100)
    return leaderboards.drop("boss", "duration_s", "total")


def outside_encounter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum player damage and healing outside encounters, which the other reports exclude."""
    return meters.compute_out_of_encounter_totals(read_event_log(spark, data_dir))


def watched_name_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one pooled rate per encounter and series for all units matching each watched name."""
    watched_names = read_table(spark, data_dir, "watched_names")
    return meters.compute_pooled_rates(read_event_log(spark, data_dir), watched_names)


def encounter_top_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each encounter's top damage dealer, top healer and first frequent spell bigram."""
    return headlines(read_event_log(spark, data_dir))


def spell_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate damage and healing by encounter, player and spell."""
    return meters.compute_spell_shares(read_event_log(spark, data_dir))


def damage_taken(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the damage and healing each player received per encounter."""
    return meters.compute_received_totals(read_event_log(spark, data_dir))


def player_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's active time and longest idle gap per encounter."""
    return activity.compute_active_time(read_event_log(spark, data_dir))


def burst_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each player's highest-damage 10-second window per encounter."""
    return activity.find_best_bursts(read_event_log(spark, data_dir))


def heal_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each boss hit on a player to the next heal received, with its healer and latency."""
    return activity.find_heal_responses(read_event_log(spark, data_dir))


def death_recaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last hit and cumulative damage and healing received before each player death."""
    return activity.build_death_recaps(read_event_log(spark, data_dir))


def aura_uptime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute uptime per unit and aura, as a duration and as a fraction of each encounter."""
    return auras.compute_uptimes(read_event_log(spark, data_dir))


def incremental_meter_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored damage meters in monthly batches, applying late rows, and return them."""
    damage_meters = DamageMeters(spark, create_scratch_folder(spark, "damage-meters"))
    damage_meters.refresh(read_table(spark, data_dir, "combat_events"), until=date.max)
    return damage_meters.result()
