"""Split encounters into phases at change points in the damage or healing rate.

This is a moving-sum change-point test (Eichinger and Kirch, 2018). The window starting at each
second is compared with the preceding window, and a phase begins where the difference, in standard
errors, reaches a threshold and is a local maximum. Amounts are square-root transformed so that one
outlier is not mistaken for a rate change. The test is local, so any encounter can be run in blocks.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from raidmeter.operators.combat_log import CombatLog
from raidmeter.operators.encounters import ENCOUNTER
from raidmeter.operators.timelines import fits_one_block, build_gap_filled_timelines
from raidmeter.scaling.limits import BLOCK_SECONDS
from raidmeter.scaling.ordered import (
    with_running_aggregates_by_block,
    split_into_overlapping_blocks,
)

# Minimum noise as a fraction of the mean level, so a tiny step in a flat series doesn't start a phase.
_NOISE_FLOOR = 0.05


def _squared_shift(
    amount_col: str, time_window: WindowSpec, window_seconds: int
) -> Column:
    level = F.expr(f"sqrt(greatest({amount_col}, 0))")
    before = time_window.rowsBetween(-window_seconds, -1)
    after = time_window.rowsBetween(0, window_seconds - 1)
    mean_before = F.avg(level).over(before)
    mean_after = F.avg(level).over(after)
    variance = (
        F.var_samp(level).over(before) + F.var_samp(level).over(after)
    ) / window_seconds
    variance_floor = F.pow((mean_before + mean_after) * (_NOISE_FLOOR / 2), 2)
    return F.coalesce(
        F.try_divide(F.pow(mean_after - mean_before, 2), variance + variance_floor),
        F.lit(0.0),
    )


def detect_phases(
    log: CombatLog, window_seconds: int = 10, threshold: float = 4.0
) -> DataFrame:
    """Return one row per phase; each second of an encounter belongs to exactly one phase.

    ``first_s`` and ``last_s`` are offsets from the start marker. ``shift`` is the size of the change
    that began the phase (null for the first). Phases last at least ``window_seconds`` unless the
    encounter is shorter.
    """
    blocks = split_into_overlapping_blocks(
        build_gap_filled_timelines(log),
        "elapsed_s",
        BLOCK_SECONDS.of(log.spark),
        before=2 * window_seconds,
        after=2 * window_seconds,
    )
    time_window = Window.partitionBy(*ENCOUNTER, "block").orderBy("elapsed_s")
    has_both_windows = (
        F.count("*").over(time_window.rowsBetween(-window_seconds, window_seconds - 1))
        == 2 * window_seconds
    )
    damage_score, heal_score = (
        _squared_shift(amount_col, time_window, window_seconds)
        for amount_col in ("damage", "heal")
    )
    scored = blocks.withColumn(
        "shift", F.when(has_both_windows, F.sqrt(damage_score + heal_score))
    )

    peak_key = F.expr("struct(shift, -elapsed_s AS earliness)")
    is_peak = peak_key == F.max(peak_key).over(
        time_window.rowsBetween(1 - window_seconds, window_seconds - 1)
    )
    is_change = F.coalesce(is_peak & (F.col("shift") >= threshold), F.lit(False))
    flagged = scored.withColumn("change", is_change.cast("int")).where("is_own")
    with_change_counts = with_running_aggregates_by_block(
        flagged,
        ENCOUNTER,
        ["elapsed_s"],
        sums={"earlier_changes": F.col("change")},
        single_block=fits_one_block(log),
    )
    return with_change_counts.groupBy(
        *ENCOUNTER, F.expr("int(earlier_changes + change + 1) AS phase_no")
    ).agg(
        F.expr("min(elapsed_s) AS first_s"),
        F.expr("max(elapsed_s) AS last_s"),
        F.expr("sum(damage) AS damage"),
        F.expr("sum(heal) AS heal"),
        F.expr("sum(damage) / count(*) AS damage_rate"),
        F.expr("sum(heal) / count(*) AS heal_rate"),
        F.expr("max(IF(change = 1, shift, NULL)) AS shift"),
    )
