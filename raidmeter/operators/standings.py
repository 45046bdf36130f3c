"""Rate comparisons across encounters and logs, based on the output of ``compute_player_rates``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raidmeter.functions.units import realm
from raidmeter.operators.encounters import ENCOUNTER
from raidmeter.scaling.ordered import (
    with_running_aggregates,
    top_n_per_group,
    with_rank_counts,
)
from raidmeter.scaling.scratch import checkpoint_with_stats


def filter_comparable_rates(rates: DataFrame) -> DataFrame:
    """Keep rows with a non-null rate and boss."""
    return rates.where("rate IS NOT NULL AND boss IS NOT NULL")


def compute_overall_rates(rates: DataFrame) -> DataFrame:
    """Compute each player's rate per series over their total encounter duration."""
    return (
        rates.where("rate IS NOT NULL")
        .groupBy("series", "actor")
        .agg(F.expr("sum(total) / sum(duration_s) AS rate"))
    )


def rank_top_players(rates: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the top players per boss and series, ranked by their best single-encounter rate."""
    players = (
        filter_comparable_rates(rates)
        .groupBy("boss", "series", "actor")
        .agg(
            F.expr("min(struct(-rate, log_id, start_line, rate)) AS best"),
            F.expr("count(*) AS n_encounters"),
        )
    )
    ranked = top_n_per_group(
        players, ["boss", "series"], [F.desc("best.rate"), "actor"], top_n
    )
    best_cols = ["best.rate", "best.log_id", "best.start_line"]
    return ranked.select("boss", "series", "actor", "rank", *best_cols, "n_encounters")


def compute_percentile_ranks(rates: DataFrame) -> DataFrame:
    """Compute each rate's percentile: the percentage of its boss and series peers that are lower."""
    comparable = filter_comparable_rates(rates).select(
        *ENCOUNTER, "series", "actor", "boss", "rate"
    )
    return with_rank_counts(comparable, ["boss", "series"], "rate").selectExpr(
        *comparable.columns,
        "n_all AS n_peers",
        "100D * n_below / greatest(n_all - 1, 1) AS percentile",
    )


def compute_player_progress(rates: DataFrame) -> DataFrame:
    """Number each player's attempts per boss in chronological order.

    Each row includes the previous rate, the best earlier rate and a personal-best flag.
    """
    columns = [*ENCOUNTER, "actor", "boss", "start_ts"]
    order_by = ["start_ts", *ENCOUNTER]
    attempts = with_running_aggregates(
        checkpoint_with_stats(filter_comparable_rates(rates).select(*columns, "rate")),
        ["actor", "boss"],
        order_by,
        sums={"n_before": F.lit(1)},
        maxima={"previous": F.struct(*order_by, "rate"), "best_before": F.col("rate")},
    )
    return attempts.selectExpr(
        *columns,
        "CAST(n_before + 1 AS INT) AS attempt_no",
        "rate",
        "previous.rate AS previous_rate",
        "best_before",
        "coalesce(rate > best_before, true) AS is_record",
    )


def roll_up_by_boss_and_realm(rates: DataFrame) -> DataFrame:
    """Aggregate per boss and realm, per boss, per realm and overall; null marks a rolled-up key."""
    with_realm = filter_comparable_rates(rates).withColumn("realm", realm())
    return with_realm.cube("boss", "realm").agg(
        F.expr("count(DISTINCT actor) AS n_players"),
        F.expr("count(DISTINCT log_id, start_line) AS n_encounters"),
        F.expr("sum(total) AS total"),
        F.expr("sum(total) / sum(duration_s) AS rate"),
    )
