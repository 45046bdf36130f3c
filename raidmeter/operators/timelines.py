"""Per-second damage and healing timelines.

Events are assigned to encounters by timestamp and classified with ``MatchRule.CONTAINS``, and all
units are included, so timeline totals may differ from the leaderboard. Window functions run over
per-second totals, never over raw events.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from raidmeter.functions.clock import to_clock_second, from_clock_second
from raidmeter.functions.kinds import (
    ALL_SERIES,
    DAMAGE,
    MatchRule,
    Series,
    in_series,
    series_flags,
)
from raidmeter.operators.combat_log import CombatLog
from raidmeter.operators.encounters import ENCOUNTER
from raidmeter.operators.series import pivot_series_totals, unpivot_series_totals
from raidmeter.scaling.limits import BLOCK_SECONDS
from raidmeter.scaling.ordered import (
    with_running_aggregates_by_block,
    split_into_overlapping_blocks,
    with_rank_counts,
)
from raidmeter.scaling.spans import TIME


def _aggregate_by_second(
    log: CombatLog,
    series: Sequence[Series] = ALL_SERIES,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Compute wide-format totals for each encounter and clock ``second`` that has an event."""
    events = log.by_time(
        "amount",
        *series_flags(MatchRule.CONTAINS, series),
        where=in_series(MatchRule.CONTAINS, *series),
    )
    return pivot_series_totals(
        events, [*ENCOUNTER, *extra_keys, to_clock_second("ts").alias("second")], series
    )


def _with_time_axis(totals: DataFrame) -> DataFrame:
    """Add ``second_ts`` and ``offset_s``, the offset from the encounter's first damage second."""
    origin = F.expr("min(IF(n_damage > 0, second, NULL))").over(
        Window.partitionBy(*ENCOUNTER)
    )
    return totals.withColumns(
        {"second_ts": from_clock_second("second"), "offset_s": F.col("second") - origin}
    )


def timeline(log: CombatLog, series: Series) -> DataFrame:
    """Return one series' ``total`` per encounter and ``second_ts``, omitting empty seconds."""
    return _aggregate_by_second(log, [series]).select(
        *ENCOUNTER,
        from_clock_second("second").alias("second_ts"),
        F.col(series.name).alias("total"),
    )


def stacked_timelines(log: CombatLog) -> DataFrame:
    """Return both timelines in long format by ``series``, with offsets from the first damage."""
    points = unpivot_series_totals(_with_time_axis(_aggregate_by_second(log)))
    return points.select(*ENCOUNTER, "series", "second_ts", "offset_s", "total")


def build_aligned_timelines(log: CombatLog) -> DataFrame:
    """Return both timelines in wide format, with null where a series has no data point."""
    points = _with_time_axis(_aggregate_by_second(log))
    return points.select(*ENCOUNTER, "second_ts", "offset_s", "damage", "heal")


def get_active_seconds(log: CombatLog) -> DataFrame:
    """Return the distinct clock seconds of each encounter that have an event of any type."""
    seconds = log.by_time(once=False).select(
        *ENCOUNTER, to_clock_second("ts").alias("second")
    )
    return seconds.distinct().select(
        *ENCOUNTER,
        from_clock_second("second").alias("second_ts"),
        F.expr("CAST(second % 86400 AS INT) AS second_of_day"),
    )


def fits_one_block(log: CombatLog) -> bool:
    """Return whether every encounter fits within a single time block."""
    return log.spans.longest(TIME) + 1 < BLOCK_SECONDS.of(log.spark)


def build_gap_filled_timelines(log: CombatLog) -> DataFrame:
    """Return ``damage`` and ``heal`` per encounter and ``elapsed_s``, filling gaps with 0."""
    block_size = BLOCK_SECONDS.of(log.spark)
    blocks = log.encounters.where("duration_s >= 0").selectExpr(
        *ENCOUNTER,
        "duration_s",
        f"explode(sequence(0L, duration_s, {block_size}L)) AS first_s",
    )
    if not fits_one_block(log):
        blocks = blocks.repartition(
            log.spark.sparkContext.defaultParallelism, *blocks.columns
        )
    time_spine = blocks.selectExpr(
        *ENCOUNTER,
        f"explode(sequence(first_s, least(first_s + {block_size - 1}, duration_s))) AS elapsed_s",
    )
    events = log.by_time(
        "amount",
        *series_flags(MatchRule.CONTAINS),
        where=in_series(MatchRule.CONTAINS, *ALL_SERIES),
    ).withColumn("elapsed_s", to_clock_second("ts") - to_clock_second("start_ts"))
    keys = [*ENCOUNTER, "elapsed_s"]
    totals = pivot_series_totals(
        events.unionByName(time_spine, allowMissingColumns=True), keys
    )
    return totals.selectExpr(
        *keys, "coalesce(damage, 0) AS damage", "coalesce(heal, 0) AS heal"
    )


def build_smoothed_timelines(log: CombatLog, window_s: int = 10) -> DataFrame:
    """Return gap-filled timelines with running totals and ``window_s``-second trailing averages."""
    names = [s.name for s in ALL_SERIES]
    blocks = split_into_overlapping_blocks(
        build_gap_filled_timelines(log),
        "elapsed_s",
        BLOCK_SECONDS.of(log.spark),
        before=window_s - 1,
    )
    block_window = Window.partitionBy(*ENCOUNTER, "block").orderBy("elapsed_s")
    rolling_window = block_window.rowsBetween(1 - window_s, 0)
    averaged = blocks.withColumns(
        {f"{name}_avg": F.avg(name).over(rolling_window) for name in names}
    )
    running_totals = with_running_aggregates_by_block(
        averaged.where("is_own"),
        ENCOUNTER,
        ["elapsed_s"],
        sums={f"{name}_before": F.col(name) for name in names},
        single_block=fits_one_block(log),
    )
    return running_totals.selectExpr(
        *ENCOUNTER,
        "elapsed_s",
        *names,
        *(f"{name}_avg" for name in names),
        *(f"{name}_before + {name} AS {name}_so_far" for name in names),
    )


def build_boss_damage_profiles(log: CombatLog, bucket_size_s: int = 10) -> DataFrame:
    """Compute mean, exact median and max damage per boss and time bucket since the first hit."""
    points = _with_time_axis(
        _aggregate_by_second(log, [DAMAGE], ["boss"]).where("boss IS NOT NULL")
    )
    bucket = F.expr(f"offset_s DIV {bucket_size_s:d} * {bucket_size_s:d} AS bucket_s")
    bucket_totals = (
        points.where("damage IS NOT NULL")
        .groupBy(*ENCOUNTER, "boss", bucket)
        .agg(F.expr("sum(damage) AS damage"))
    )
    median_low, median_high = (
        f"double(max(damage) FILTER (WHERE n_below <= {median_index}))"
        for median_index in ("(n_all - 1) DIV 2", "n_all DIV 2")
    )
    ranked = with_rank_counts(bucket_totals, ["boss", "bucket_s"], "damage")
    return ranked.groupBy("boss", "bucket_s").agg(
        F.expr("count(*) AS n_encounters"),
        F.expr("avg(damage) AS mean_damage"),
        F.expr(f"({median_low} + {median_high}) / 2 AS median_damage"),
        F.expr("max(damage) AS max_damage"),
    )
