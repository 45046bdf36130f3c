"""Approximate aggregations using mergeable sketches, whose size does not grow with the data."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raidmeter.functions.kinds import (
    ALL_SERIES,
    MatchRule,
    in_series,
    series_from_suffix,
)
from raidmeter.functions.units import is_player
from raidmeter.operators.combat_log import CombatLog
from raidmeter.operators.sequences import SpellSequences

_MERGE_PARTITIONS = 256


def estimate_active_players(log: CombatLog, precision_bits: int = 14) -> DataFrame:
    """Estimate distinct players per boss, weekly and overall (null week), using HyperLogLog.

    The default precision has a standard error of 0.8%. The overall estimate merges the weekly
    sketches, so the events are scanned only once.
    """
    events = log.by_line("actor", once=False).where(
        is_player() & F.expr("boss IS NOT NULL")
    )
    week_start = F.expr("trunc(CAST(start_ts AS DATE), 'WEEK') AS week_start")
    weekly_sketches = events.groupBy("boss", week_start).agg(
        F.hll_sketch_agg("actor", precision_bits).alias("sketch")
    )
    return (
        weekly_sketches.selectExpr(
            "boss", "explode(array(week_start, NULL)) AS week_start", "sketch"
        )
        .groupBy("boss", "week_start")
        .agg(F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS n_players"))
    )


def estimate_amount_quantiles(log: CombatLog, accuracy: int = 1_000) -> DataFrame:
    """Estimate each spell's p50, p90 and p99 amount, with a rank error within ``1 / accuracy``."""
    condition = in_series(MatchRule.SUFFIX, *ALL_SERIES) & F.expr(
        "spell IS NOT NULL AND amount IS NOT NULL"
    )
    events = log.select(series_from_suffix(), "spell", "amount", where=condition)
    quantiles = events.groupBy("series", "spell").agg(
        F.expr("count(*) AS n_events"),
        F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy).alias("at"),
    )
    return quantiles.selectExpr(
        "* EXCEPT (at)", "at[0] AS p50", "at[1] AS p90", "at[2] AS p99"
    )


def estimate_frequent_ngrams(
    sequences: SpellSequences, share: float = 0.001
) -> DataFrame:
    """Estimate which n-grams of ``max_length`` spells make up at least ``share`` of the total.

    The frequent-items sketch is sized to keep the error below a quarter of ``share``, and the
    threshold is three quarters of ``share``. As a result, no qualifying n-gram is missed and none
    below half of ``share`` is reported.
    """
    threshold = 0.75 * share
    top_k = math.ceil(2 / share)
    max_items_tracked = math.ceil(16 / share)
    ngrams = sequences.runs([sequences.max_length])
    # Merge in two stages so the final task does not receive a sketch from every upstream task.
    salted = ngrams.withColumn("merger", F.spark_partition_id() % _MERGE_PARTITIONS)
    partial_sketches = salted.groupBy("length", "merger").agg(
        F.expr("count(*) AS n_runs"),
        F.expr(f"approx_top_k_accumulate(pattern, {max_items_tracked}) AS sketch"),
    )
    # Without a grouping key, the merge would fail on an empty partition.
    merged = partial_sketches.groupBy("length").agg(
        F.expr("sum(n_runs) AS n_runs"),
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
    )
    top_ngrams = merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {top_k}))", "n_runs"
    )
    return top_ngrams.where(f"count >= {threshold} * n_runs").selectExpr(
        "item AS pattern", "count AS support", "n_runs"
    )
