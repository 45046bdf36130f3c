"""Damage and healing meters: totals and rates per encounter and unit."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from raidmeter.functions.kinds import (
    ALL_SERIES,
    MatchRule,
    Series,
    in_series,
    series_flags,
    series_from_suffix,
)
from raidmeter.functions.units import has_realm, is_non_boss_unit, is_boss, is_player
from raidmeter.operators.combat_log import CombatLog
from raidmeter.operators.encounters import ENCOUNTER
from raidmeter.operators.search import match_watched_actors
from raidmeter.operators.series import compute_series_totals, pivot_series_totals
from raidmeter.scaling.ordered import top_n_per_group

# Uses the full encounter duration, not the player's active time; null if the duration is zero.
RATE_EXPR = "try_divide(total, duration_s) AS rate"


def compute_player_rates(
    log: CombatLog, series: Sequence[Series] = ALL_SERIES
) -> DataFrame:
    """Compute each player's ``n_events``, ``total`` and ``rate`` per encounter and series.

    Events are assigned to encounters by timestamp and classified by the suffix rule. The result
    also includes the encounter's ``boss``, ``start_ts`` and ``duration_s``.
    """
    event_filter = in_series(MatchRule.SUFFIX, *series) & has_realm()
    events = log.by_time(
        "actor", "amount", *series_flags(MatchRule.SUFFIX, series), where=event_filter
    )
    group_keys = [*ENCOUNTER, "actor", "boss", "start_ts", "duration_s"]
    return compute_series_totals(
        events.where(is_player()), group_keys, series
    ).selectExpr("*", RATE_EXPR)


def leaderboards(
    log: CombatLog, series: Sequence[Series] = ALL_SERIES, top: int | None = None
) -> DataFrame:
    """Rank players within each encounter and series by descending rate, then by name.

    Only one row per player is sorted, regardless of the number of events in the encounter.
    """
    rates = compute_player_rates(log, series).select(
        *ENCOUNTER, "series", "actor", "boss", "duration_s", "total", "rate"
    )
    return top_n_per_group(
        rates, [*ENCOUNTER, "series"], [F.desc_nulls_last("rate"), "actor"], top
    )


def compute_unit_totals(log: CombatLog, rule: MatchRule = MatchRule.LINE) -> DataFrame:
    """Compute totals pivoted by series for all units, player or not, except any with the boss's name.

    Events are assigned to encounters by line number. The result also includes ``boss``,
    ``end_line`` and ``duration_s``.
    """
    events = log.by_line(
        "actor", "amount", *series_flags(rule), where=in_series(rule, *ALL_SERIES)
    )
    group_keys = [*ENCOUNTER, "actor", "boss", "end_line", "duration_s"]
    return pivot_series_totals(events.where(is_non_boss_unit()), group_keys)


def find_top_units(log: CombatLog) -> DataFrame:
    """Find the top unit by damage and the top unit by healing in each encounter.

    Event types are matched by case-sensitive substring, so echo events are included.
    """
    is_damage, is_heal = (
        F.expr(f"contains(event_type, '{series.token}')") for series in ALL_SERIES
    )
    events = log.by_line(
        "actor",
        "amount",
        is_damage.alias("is_damage"),
        is_heal.alias("is_heal"),
        where=is_damage | is_heal,
    )
    totals = pivot_series_totals(
        events.where(is_non_boss_unit()), [*ENCOUNTER, "actor"]
    )
    top_units = totals.groupBy(*ENCOUNTER).agg(
        F.expr(
            "min(struct(-damage, actor, damage)) FILTER (WHERE damage IS NOT NULL) AS damager"
        ),
        F.expr(
            "min(struct(-heal, actor, heal)) FILTER (WHERE heal IS NOT NULL) AS healer"
        ),
    )
    return top_units.selectExpr(
        *ENCOUNTER,
        "damager.actor AS top_damager",
        "damager.damage AS top_damage",
        "healer.actor AS top_healer",
        "healer.heal AS top_heal",
    )


def compute_out_of_encounter_totals(log: CombatLog) -> DataFrame:
    """Compute player totals per log for events outside any encounter."""
    event_filter = in_series(MatchRule.SUFFIX, *ALL_SERIES) & has_realm()
    events = log.outside(
        "actor", "amount", *series_flags(MatchRule.SUFFIX), where=event_filter
    )
    totals = compute_series_totals(events, ["log_id", "actor"])
    return totals.select("log_id", "series", "actor", "n_events", "total")


def compute_pooled_rates(
    log: CombatLog, watchlist: DataFrame, min_events: int = 2
) -> DataFrame:
    """Compute a pooled rate per encounter and series for units whose name contains a fragment.

    ``watchlist`` has ``watch_id`` and ``fragment``. Matching is case-insensitive and includes bosses.
    Names are matched after aggregation, so once per encounter and unit rather than per event.
    """
    events = log.by_time(
        "actor",
        "amount",
        *series_flags(MatchRule.CONTAINS),
        where=in_series(MatchRule.CONTAINS, *ALL_SERIES),
    )
    unit_totals = compute_series_totals(events, [*ENCOUNTER, "duration_s", "actor"])
    matches = match_watched_actors(unit_totals, watchlist)
    pooled_totals = matches.groupBy(*ENCOUNTER, "duration_s", "watch_id", "series").agg(
        F.expr("sum(n_events) AS n_events"), F.expr("sum(total) AS total")
    )
    return pooled_totals.where(f"n_events >= {min_events:d}").selectExpr(
        "* EXCEPT (duration_s)", RATE_EXPR
    )


def compute_spell_shares(log: CombatLog) -> DataFrame:
    """Break down each player's leaderboard total by spell and compute each spell's share."""
    event_filter = in_series(MatchRule.SUFFIX, *ALL_SERIES) & has_realm()
    events = log.by_time(
        series_from_suffix(), "actor", "spell", "amount", where=event_filter
    )
    player_events = events.where(is_player())
    player_series_key = [*ENCOUNTER, "series", "actor"]
    spell_totals = player_events.groupBy(*player_series_key, "spell").agg(
        F.expr("count(*) AS n_events"),
        F.expr("sum(amount) AS total"),
        F.expr("max(amount) AS max_amount"),
    )
    player_total = F.sum("total").over(Window.partitionBy(*player_series_key))
    return spell_totals.withColumn("share", F.try_divide("total", player_total))


def compute_received_totals(log: CombatLog) -> DataFrame:
    """Compute each player's total damage taken, damage taken from the boss and healing received."""
    events = log.by_time(
        "actor",
        "target_unit",
        "amount",
        *series_flags(MatchRule.SUFFIX),
        where=in_series(MatchRule.SUFFIX, *ALL_SERIES) & has_realm("target_unit"),
    ).where(is_player("target_unit"))
    metric_conditions = {
        "taken": F.col("is_damage"),
        "from_boss": F.col("is_damage") & is_boss(),
        "healed": F.col("is_heal"),
    }
    amount = F.expr("coalesce(amount, 0)")
    return events.groupBy(*ENCOUNTER, "target_unit").agg(
        *(
            F.sum(F.when(condition, amount).otherwise(0)).alias(name)
            for name, condition in metric_conditions.items()
        )
    )
