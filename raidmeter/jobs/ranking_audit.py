"""Quarantine outlier damage and healing events, and recompute the leaderboards without them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raidmeter.functions.kinds import ALL_SERIES, MatchRule, in_series
from raidmeter.operators.combat_log import CombatLog
from raidmeter.operators.encounters import ENCOUNTER
from raidmeter.operators.meters import leaderboards, compute_player_rates
from raidmeter.operators.parsing import EVENT_COLUMNS
from raidmeter.scaling.joins import skew_join
from raidmeter.scaling.ordered import with_running_aggregates, top_n_per_group
from raidmeter.scaling.repeats import deduplicate_lines
from raidmeter.scaling.scratch import Measured, checkpoint, checkpoint_with_stats
from raidmeter.sources import outputs

# A struct makes the join key null-safe, so rows with a null spell still match.
_PEER_GROUP_EXPR = "struct(event_type, spell) AS peers"


def run(log: CombatLog, output_dir: str, factor: int = 100) -> DataFrame:
    """Write outlier events to ``quarantine`` and return the leaderboard entries that they inflate.

    Each entry has its original ``total`` and ``rank``, plus ``clean_total`` and ``clean_rank``
    computed with all players' outliers excluded. Only affected encounters are ranked.
    """
    outputs.write_parquet(find_outlier_events(log, factor), f"{output_dir}/quarantine")
    quarantine = outputs.read_parquet(log.spark, f"{output_dir}/quarantine")
    leaderboard_key = [*ENCOUNTER, "series"]
    entry_key = [*ENCOUNTER, "series", "actor"]
    outlier_totals = checkpoint(
        compute_player_rates(
            CombatLog(quarantine, log.spans, repeats=False)
        ).selectExpr(*entry_key, "n_events AS n_implausible", "total AS excess")
    )
    affected_log = CombatLog(
        log.events, log.encounters.join(outlier_totals, ENCOUNTER, "left_semi")
    )
    cleaned = (
        leaderboards(affected_log)
        .join(outlier_totals.hint("merge"), entry_key, "left")
        .selectExpr(
            "*", "rank AS stated_rank", "total - coalesce(excess, 0) AS clean_total"
        )
    )
    by_clean_rate = [
        F.try_divide("clean_total", "duration_s").desc_nulls_last(),
        "actor",
    ]
    inflated_entries = top_n_per_group(
        cleaned, leaderboard_key, by_clean_rate, None
    ).where("n_implausible > 0")
    return inflated_entries.selectExpr(
        *entry_key,
        "total",
        "stated_rank AS rank",
        "n_implausible",
        "clean_total",
        "rank AS clean_rank",
    )


def find_outlier_events(log: CombatLog, factor: int) -> DataFrame:
    """Return hits and heals exceeding ``factor`` times the ``median`` for their event type and spell."""
    is_eligible = in_series(MatchRule.SUFFIX, *ALL_SERIES) & F.expr("amount > 0")
    medians = _compute_medians(
        log.select(F.expr(_PEER_GROUP_EXPR), "amount", where=is_eligible)
    )
    candidates = log.events.where(
        is_eligible & (F.col("amount") > (medians.facts["least"] or 0))
    )
    with_median = skew_join(
        candidates.selectExpr("*", _PEER_GROUP_EXPR), medians, ["peers"]
    )
    # Divide rather than multiply to avoid integer overflow.
    outliers = with_median.where(f"(amount - 1) DIV {factor:d} >= median")
    outlier_events = outliers.select("log_id", "line_no", *EVENT_COLUMNS, "median")
    return deduplicate_lines(outlier_events).drop("page")


def _compute_medians(amounts: DataFrame) -> Measured:
    """Compute the exact lower ``median`` of each ``peers`` group from cumulative value counts."""
    counts = checkpoint_with_stats(amounts.groupBy("peers", "amount").count())
    group_sizes = checkpoint_with_stats(
        counts.rows.groupBy("peers").agg(F.expr("sum(count) AS n_all"))
    )
    cumulative = with_running_aggregates(
        counts, ["peers"], ["amount"], sums={"n_below": F.col("count")}
    )
    is_median = "(n_all + 1) DIV 2 BETWEEN n_below + 1 AND n_below + count"
    medians = skew_join(cumulative, group_sizes, ["peers"]).where(is_median)
    return checkpoint_with_stats(
        medians.selectExpr("peers", "amount AS median"), least="min(median)"
    )
