"""Estimate player strength while controlling for how easy each boss is to damage.

The log damage rate is modelled as boss level plus player strength. The two effects are fitted
alternately, using aggregates per player and boss rather than individual encounters.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from raidmeter.functions.clock import is_before
from raidmeter.operators.encounters import ENCOUNTER
from raidmeter.scaling.joins import skew_join
from raidmeter.scaling.scratch import checkpoint, checkpoint_with_stats


class Prior(NamedTuple):
    """Prior that shrinks each boss's level towards ``level`` with ``weight`` pseudo-encounters."""

    level: float = 0.0
    weight: float = 0.0


NO_PRIOR = Prior()

# Number of encounters at which a boss's own level has the same weight as the global mean.
_LEVEL_PRIOR_WEIGHT = 10.0


def _filter_valid_rates(rates: DataFrame) -> DataFrame:
    return rates.where("rate > 0 AND boss IS NOT NULL")


def fit(rates: DataFrame, passes: int = 10, prior: Prior = NO_PRIOR) -> DataFrame:
    """Return the encounter count ``n`` and fitted ``level`` and ``strength`` per player and boss.

    Strength is regularised by adding one average pseudo-encounter per player.
    """
    player_boss_stats = checkpoint(
        _filter_valid_rates(rates)
        .groupBy("actor", "boss")
        .agg(F.expr("count(*) AS n"), F.expr("sum(ln(rate)) AS log_rates"))
    )
    level = F.expr(
        f"(sum(log_rates - n * strength) + {prior.level * prior.weight}D)"
        f" / (sum(n) + {prior.weight}D) AS level"
    )
    player_window = Window.partitionBy("actor")
    strength = F.expr("sum(log_rates - n * level)").over(player_window) / (
        F.sum("n").over(player_window) + 1
    )

    fitted = player_boss_stats.selectExpr("*", "0D AS strength")
    for _ in range(passes):
        levels = checkpoint_with_stats(fitted.groupBy("boss").agg(level))
        fitted = skew_join(player_boss_stats, levels, ["boss"]).withColumn(
            "strength", strength
        )
    return fitted


def compute_ratings(rates: DataFrame) -> DataFrame:
    """Compute each player's ``rating`` as a multiple of an average player's damage."""
    return (
        fit(rates)
        .groupBy("actor")
        .agg(F.expr("sum(n) AS n_encounters"), F.expr("exp(max(strength)) AS rating"))
    )


def predict_rates(rates: DataFrame, cutoff: date) -> DataFrame:
    """Train on encounters starting before ``cutoff`` and predict ``expected_rate`` for the rest.

    Unseen players default to average strength, and unseen bosses to the mean level.
    """
    columns = [*ENCOUNTER, "actor", "boss", "rate"]
    is_past = is_before("start_ts", cutoff).alias("is_past")
    valid_rates = checkpoint(_filter_valid_rates(rates).select(*columns, is_past))
    train = valid_rates.where("is_past")
    holdout = valid_rates.where("NOT is_past")
    mean_log_rate = train.agg(F.expr("avg(ln(rate))")).first()[0]
    if mean_log_rate is None:
        return holdout.selectExpr(*columns, "CAST(NULL AS DOUBLE) AS expected_rate")

    fitted = checkpoint(
        fit(train, passes=3, prior=Prior(mean_log_rate, _LEVEL_PRIOR_WEIGHT))
    )
    for key, effect in (("boss", "level"), ("actor", "strength")):
        effects = checkpoint_with_stats(
            fitted.groupBy(key).agg(F.max(effect).alias(effect))
        )
        holdout = skew_join(holdout, effects, [key], "left")
    return holdout.selectExpr(
        *columns,
        f"exp(coalesce(level, {mean_log_rate}D) + coalesce(strength, 0)) AS expected_rate",
    )
