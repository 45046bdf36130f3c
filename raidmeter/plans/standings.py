"""Queries that compare players across all encounters in the archive."""

from pyspark.sql import DataFrame, SparkSession

from raidmeter.functions.kinds import DAMAGE
from raidmeter.jobs import ranking_export
from raidmeter.jobs.ranking_audit import run as audit_rankings
from raidmeter.models import strength
from raidmeter.operators import standings
from raidmeter.operators.meters import compute_player_rates
from raidmeter.plans.archive import read_event_log
from raidmeter.scaling.scratch import create_scratch_folder


def overall_ranking_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all players' damage and healing rankings as text, and read them back."""
    output_dir = create_scratch_folder(spark, "rankings")
    ranking_export.run(read_event_log(spark, data_dir), output_dir)
    return ranking_export.read(spark, output_dir)


def ranking_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find leaderboard entries inflated by outlier amounts, and their ranks excluding outliers."""
    return audit_rankings(
        read_event_log(spark, data_dir), create_scratch_folder(spark, "audit")
    )


def boss_top_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 100 players per boss, separately for damage and healing."""
    return standings.rank_top_players(
        compute_player_rates(read_event_log(spark, data_dir))
    )


def rate_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rate's percentile rank among all rates recorded against the same boss."""
    return standings.compute_percentile_ranks(
        compute_player_rates(read_event_log(spark, data_dir))
    )


def player_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's damage rate per boss over time, flagging personal bests."""
    return standings.compute_player_progress(
        compute_player_rates(read_event_log(spark, data_dir), [DAMAGE])
    )


def boss_realm_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate player damage by boss and realm, with subtotals for each and a grand total."""
    return standings.roll_up_by_boss_and_realm(
        compute_player_rates(read_event_log(spark, data_dir), [DAMAGE])
    )


def player_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute player damage ratings on a common scale, adjusted for boss difficulty."""
    return strength.compute_ratings(
        compute_player_rates(read_event_log(spark, data_dir), [DAMAGE])
    )
