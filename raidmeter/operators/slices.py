"""Event-level listings: encounter slices, previews and global chronological order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from raidmeter.functions.units import is_non_boss_unit, is_player
from raidmeter.operators.combat_log import CombatLog
from raidmeter.operators.encounters import ENCOUNTER
from raidmeter.scaling.ordered import top_n_per_group, with_global_position

_DETAIL_COLUMNS = ["event_type", "actor", "spell", "amount"]


def slice_events_by_time(log: CombatLog) -> DataFrame:
    """Return the events between each encounter's marker timestamps, with an ``is_player`` flag."""
    player_flag = F.coalesce(is_player(), F.lit(False)).alias("is_player")
    return log.by_time(*_DETAIL_COLUMNS).select(
        *ENCOUNTER, "line_no", "boss", "ts", *_DETAIL_COLUMNS, player_flag
    )


def slice_events_by_line(log: CombatLog) -> DataFrame:
    """Return the events between each encounter's marker lines.

    Events from the boss and from units whose name contains the boss's are excluded.
    """
    events = log.by_line("ts", *_DETAIL_COLUMNS).where(is_non_boss_unit())
    return events.select(
        "log_id", "line_no", "start_line", "boss", "ts", *_DETAIL_COLUMNS
    )


def preview(log: CombatLog, n: int = 20) -> DataFrame:
    """Return the first ``n`` events of each encounter, ordered by timestamp and line number.

    Each partition selects its own earliest events, so only those are shuffled and deduplicated.
    """
    order_by = ["ts", "line_no"]
    events = log.by_time(*_DETAIL_COLUMNS, once=False).select(
        *ENCOUNTER, *order_by, *_DETAIL_COLUMNS
    )
    local_rank = F.dense_rank().over(
        Window.partitionBy(*ENCOUNTER, "task").orderBy(*order_by)
    )
    ranked = events.withColumn("task", F.spark_partition_id()).withColumn(
        "place", local_rank
    )
    candidates = ranked.where(f"place <= {n:d}").select(events.columns).distinct()
    first_events = top_n_per_group(candidates, ENCOUNTER, order_by, n)
    return first_events.selectExpr(
        *ENCOUNTER, "rank AS position", "line_no", "ts", *_DETAIL_COLUMNS
    )


def order_events_chronologically(log: CombatLog) -> DataFrame:
    """Assign each event a global ``position``, ordered by timestamp, log and line number."""
    ordered = with_global_position(
        log.select("ts", "event_type", "actor"), ["ts", "log_id", "line_no"]
    )
    return ordered.select("log_id", "line_no", "position", "ts", "event_type", "actor")
