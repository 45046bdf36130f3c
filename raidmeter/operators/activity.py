"""Player activity metrics per encounter: idle time, damage bursts, heal responses and deaths."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from raidmeter.functions.clock import (
    interval_to_micros,
    seconds_between,
    interval_to_millis,
)
from raidmeter.functions.kinds import (
    ALL_SERIES,
    DAMAGE,
    HEAL,
    MatchRule,
    in_series,
    is_death,
    series_flags,
)
from raidmeter.functions.units import has_realm, is_boss, is_player
from raidmeter.operators.combat_log import CombatLog
from raidmeter.operators.encounters import ENCOUNTER
from raidmeter.scaling.limits import BLOCK_LINES, BLOCK_SECONDS
from raidmeter.scaling.ordered import (
    with_running_aggregates_by_block,
    split_into_overlapping_blocks,
)
from raidmeter.scaling.spans import LINES

PLAYER_KEY = [*ENCOUNTER, "actor"]
_MICROS_PER_SECOND = 1_000_000

# Hits per second are unbounded, so keep blocks as short as their overlap allows.
_WINDOWS_PER_BLOCK = 30


def compute_active_time(log: CombatLog) -> DataFrame:
    """Compute each player's active seconds, active share of the encounter and longest idle gap.

    Distinct timestamps are sorted within one-minute buckets, so the window only sorts the buckets.
    """
    events = log.by_time("actor", where=has_realm(), once=False).where(is_player())
    timed_events = events.withColumn("second", seconds_between("start_ts", "ts"))
    group_keys = [*PLAYER_KEY, "start_ts", "end_ts", "duration_s"]
    minute_buckets = timed_events.groupBy(*group_keys, F.expr("second DIV 60")).agg(
        F.expr("sort_array(collect_set(ts)) AS times"),
        F.expr("bit_count(bit_or(shiftleft(1L, int(second % 60)))) AS active_s"),
    )
    bucket_bounds = minute_buckets.selectExpr(
        *group_keys,
        "active_s",
        "times[0] AS first_ts",
        "element_at(times, -1) AS last_ts",
        "array_max(transform(times, (ts, i) -> ts - get(times, i - 1))) AS inner_pause",
    )
    player_window = Window.partitionBy(*PLAYER_KEY).orderBy("first_ts")
    with_previous = bucket_bounds.withColumn(
        "previous_ts", F.lag("last_ts").over(player_window)
    )
    idle_gap_expr = "greatest(first_ts - coalesce(previous_ts, start_ts), inner_pause)"
    player_activity = with_previous.groupBy(*group_keys).agg(
        F.expr("sum(active_s) AS active_s"),
        F.expr(f"greatest(max({idle_gap_expr}), end_ts - max(last_ts)) AS pause"),
    )
    return player_activity.select(
        *PLAYER_KEY,
        "active_s",
        F.expr("active_s / (duration_s + 1) AS active_share"),
        interval_to_millis("pause").alias("longest_idle_ms"),
    )


def find_best_bursts(log: CombatLog, seconds: int = 10) -> DataFrame:
    """Find each player's highest-damage window of ``seconds`` that starts at one of their hits."""
    is_hit = (
        in_series(MatchRule.SUFFIX, DAMAGE) & has_realm() & F.expr("amount IS NOT NULL")
    )
    hits = log.by_time("actor", "amount", where=is_hit).where(is_player())
    # Pre-aggregating per page needs no shuffle, and prevents block skew when the clock stalls.
    timestamp_totals = hits.groupBy(
        *PLAYER_KEY, "page", "ts", interval_to_micros("ts - start_ts").alias("elapsed")
    ).agg(F.expr("sum(amount) AS damage"), F.expr("count(*) AS hits"))
    lookahead_micros = seconds * _MICROS_PER_SECOND - 1
    block_micros = (
        min(BLOCK_SECONDS.of(log.spark), _WINDOWS_PER_BLOCK * seconds)
        * _MICROS_PER_SECOND
    )
    blocks = split_into_overlapping_blocks(
        timestamp_totals, "elapsed", block_micros, after=lookahead_micros
    )

    # Subtract two cumulative sums so the cost is independent of the number of hits per window.
    block_window = Window.partitionBy(*PLAYER_KEY, "block").orderBy("elapsed")
    through_end = block_window.rangeBetween(Window.unboundedPreceding, lookahead_micros)
    before_start = block_window.rangeBetween(Window.unboundedPreceding, -1)
    rolling_sums = {
        name: F.sum(name).over(through_end)
        - F.coalesce(F.sum(name).over(before_start), F.lit(0))
        for name in ("damage", "hits")
    }
    bursts = blocks.withColumns(rolling_sums).where("is_own")
    return (
        bursts.groupBy(*PLAYER_KEY)
        .agg(F.expr("max(struct(damage, -elapsed, ts, hits)) AS best"))
        .selectExpr(
            *PLAYER_KEY,
            "best.ts AS burst_start",
            "best.damage AS burst_damage",
            "best.hits AS n_hits",
        )
    )


def find_heal_responses(log: CombatLog) -> DataFrame:
    """Match each boss hit on a player to the next heal on that player and compute the delay.

    This as-of join avoids generating hit-heal pairs by scanning both in reverse line order from
    the end of the encounter and carrying along the last heal seen.
    """
    event_columns = ["ts", "actor", "target_unit"]
    events = log.by_line(
        *event_columns,
        *series_flags(MatchRule.SUFFIX, [HEAL]),
        where=in_series(MatchRule.SUFFIX, *ALL_SERIES) & has_realm("target_unit"),
    ).where(is_player("target_unit") & (F.col("is_heal") | is_boss()))
    block_size = BLOCK_LINES.of(log.spark)
    with_next_heal = with_running_aggregates_by_block(
        events.selectExpr(
            *ENCOUNTER,
            "line_no",
            *event_columns,
            "is_heal",
            "end_line - line_no AS to_end",
            f"to_end DIV {block_size} AS block",
        ),
        [*ENCOUNTER, "target_unit"],
        ["to_end"],
        maxima={
            "heal": F.expr("IF(is_heal, struct(to_end, line_no, actor, ts), NULL)")
        },
        single_block=log.spans.longest(LINES) <= block_size,
    )
    return with_next_heal.where("NOT is_heal").select(
        "log_id",
        "line_no",
        "start_line",
        "target_unit",
        F.expr("heal.line_no AS heal_line"),
        F.expr("heal.actor AS healer"),
        interval_to_millis("heal.ts - ts").alias("wait_ms"),
    )


def build_death_recaps(log: CombatLog) -> DataFrame:
    """Return each player death with the last hit and the cumulative damage and healing received.

    ``death_no`` starts at 1 per encounter and player. ``elapsed_s`` is relative to the start marker.
    """
    event_columns = ["ts", "actor", "target_unit", "spell", "amount"]
    events = log.by_line(
        *event_columns,
        *series_flags(MatchRule.SUFFIX),
        where=(in_series(MatchRule.SUFFIX, *ALL_SERIES) | is_death())
        & has_realm("target_unit"),
    ).where(is_player("target_unit"))
    block_size = BLOCK_LINES.of(log.spark)
    with_running_totals = with_running_aggregates_by_block(
        events.selectExpr(
            *ENCOUNTER,
            "line_no",
            "start_ts",
            *event_columns,
            "is_damage",
            "is_heal",
            "NOT (is_damage OR is_heal) AS is_death",
            f"(line_no - start_line) DIV {block_size} AS block",
        ),
        [*ENCOUNTER, "target_unit"],
        ["line_no"],
        sums={
            "earlier_deaths": F.expr("int(is_death)"),
            "taken": F.expr("IF(is_damage, amount, 0)"),
            "healed": F.expr("IF(is_heal, amount, 0)"),
        },
        maxima={
            "hit": F.expr("IF(is_damage, struct(line_no, actor, spell, amount), NULL)")
        },
        single_block=log.spans.longest(LINES) <= block_size,
    )
    return with_running_totals.where("is_death").select(
        "log_id",
        "line_no",
        "start_line",
        "target_unit",
        F.expr("int(earlier_deaths + 1) AS death_no"),
        seconds_between("start_ts", "ts").alias("elapsed_s"),
        F.expr("hit.actor AS last_attacker"),
        F.expr("hit.spell AS last_spell"),
        F.expr("hit.amount AS last_amount"),
        "taken",
        "healed",
    )
