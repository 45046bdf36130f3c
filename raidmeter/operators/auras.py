"""Aura uptime per encounter, unit and aura."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raidmeter.functions.clock import interval_to_micros
from raidmeter.functions.kinds import AURA_GAINED, AURA_LOST
from raidmeter.operators.combat_log import CombatLog
from raidmeter.operators.encounters import ENCOUNTER
from raidmeter.scaling.joins import skew_join
from raidmeter.scaling.ordered import with_running_aggregates
from raidmeter.scaling.scratch import checkpoint, checkpoint_with_stats

_AURA_KEY = ["log_id", "unit", "aura"]


def compute_uptimes(log: CombatLog) -> DataFrame:
    """Compute aura ``uptime_ms`` and its ``share`` of the encounter for every actor and target.

    Auras persist across encounters, so uptime is accumulated over the whole log. Subtracting the
    cumulative uptime at an encounter's start from that at its end avoids an interval join.
    """
    state_changes = checkpoint(_find_state_changes(log))
    boundary_columns = [*ENCOUNTER, "start_ts", "end_ts"]
    units = (
        log.by_time("actor", "target_unit", once=False)
        .selectExpr(*boundary_columns, "explode(array(actor, target_unit)) AS unit")
        .distinct()
    )
    unit_auras = skew_join(
        units,
        checkpoint_with_stats(state_changes.select(_AURA_KEY).distinct()),
        ["log_id", "unit"],
    )
    unpivot_expr = "stack(2, start_ts, -1, end_ts, 1) AS (ts, sign)"
    boundaries = unit_auras.selectExpr(*_AURA_KEY, "start_line", unpivot_expr)
    # Cast to decimal because summing timestamps overflows a 64-bit integer.
    ts_micros = interval_to_micros("ts - TIMESTAMP_NTZ '2000-01-01'").cast(
        "decimal(20)"
    )
    timeline = state_changes.unionByName(
        boundaries, allowMissingColumns=True
    ).withColumn("moment", ts_micros)
    running_sums = {"is_on": F.col("step"), "switched": F.expr("step * moment")}
    uptimes = (
        with_running_aggregates(
            checkpoint_with_stats(timeline), _AURA_KEY, ["ts"], sums=running_sums
        )
        .where("sign IS NOT NULL")
        .groupBy(*ENCOUNTER, "unit", "aura")
        .agg(
            F.expr("bigint(sum(sign * (is_on * moment - switched))) AS on_micros"),
            F.expr("bigint(sum(sign * moment)) AS all_micros"),
        )
    )
    metric_exprs = "on_micros DIV 1000 AS uptime_ms", "on_micros / all_micros AS share"
    return uptimes.where("on_micros > 0").selectExpr(
        *ENCOUNTER, "unit", "aura", *metric_exprs
    )


def _find_state_changes(log: CombatLog) -> DataFrame:
    """Return aura state changes, with a ``step`` of 1 for activation and -1 for deactivation."""
    is_aura = F.col("event_type").isin(AURA_GAINED, AURA_LOST)
    aura_events = log.select(
        "ts",
        F.expr("target_unit AS unit"),
        F.expr("spell AS aura"),
        F.expr(f"int(event_type = '{AURA_GAINED}') AS state"),
        where=is_aura & F.expr("target_unit IS NOT NULL AND spell IS NOT NULL"),
    )
    running_maxima = {"previous": F.struct("ts", "line_no", "state")}
    with_previous = with_running_aggregates(
        checkpoint_with_stats(aura_events),
        _AURA_KEY,
        ["ts", "line_no"],
        maxima=running_maxima,
    )
    state_deltas = with_previous.selectExpr(
        *_AURA_KEY, "ts", "state - coalesce(previous.state, 0) AS step"
    )
    return state_deltas.where("step != 0")
