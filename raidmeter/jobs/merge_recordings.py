"""Merge all recordings of each fight into one deduplicated, time-aligned event table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raidmeter.functions.kinds import ALL_SERIES, MatchRule, in_series
from raidmeter.operators.combat_log import CombatLog
from raidmeter.operators.encounters import ENCOUNTER
from raidmeter.operators.groups import group_recordings
from raidmeter.scaling.repeats import deduplicate_lines
from raidmeter.session import run_concurrently
from raidmeter.sources import outputs

_DETAIL_COLUMNS = ["event_type", "actor", "target_unit", "spell", "amount"]
_FIGHT_COLUMNS = ["first_log_id", "first_start_line", "n_recordings"]
_EVENT_EXPRS = [
    "first_log_id AS log_id",
    "first_start_line AS start_line",
    "offset",
    *_DETAIL_COLUMNS,
]
_COPY_BATCH_SIZE = 1_024


def run(log: CombatLog, output_dir: str) -> None:
    """Write the ``fights`` and ``events`` tables, both keyed by each fight's first recording.

    An event's ``offset`` is the time since the start of its own recording. Events with the same
    offset and details keep their maximum count in any single recording, which fills gaps without
    double counting. Events present in every recording are flagged ``is_confirmed``.
    """
    grouped_encounters = log.encounters.join(
        group_recordings(log).hint("merge"), ENCOUNTER
    )
    grouped_log = CombatLog(log.events, grouped_encounters)
    aligned = grouped_log.by_line(
        "ts", *_DETAIL_COLUMNS, once=False, dealt=True
    ).selectExpr(
        "page",
        "line_no",
        *ENCOUNTER,
        *_FIGHT_COLUMNS,
        "ts - start_ts AS offset",
        *_DETAIL_COLUMNS,
    )
    # Deduplicate after the split, so that each branch sorts only its own events.
    single_source = deduplicate_lines(
        aligned.where("n_recordings = 1").drop("n_recordings"), dealt=True
    )
    multi_source = deduplicate_lines(aligned.where("n_recordings > 1"), dealt=True)
    # Fights with a single recording have nothing to merge, so their events skip that shuffle.
    events = single_source.selectExpr(
        *_EVENT_EXPRS, "true AS is_confirmed"
    ).unionByName(_merged(multi_source))
    fights = grouped_log.encounters.where("is_first").select(
        *ENCOUNTER, "boss", "n_recordings"
    )
    run_concurrently(
        log.spark,
        lambda: outputs.write_parquet(events, f"{output_dir}/events"),
        lambda: outputs.write_parquet(fights, f"{output_dir}/fights"),
    )


def build_overview(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return one row per stored fight, with event counts and damage and healing totals."""
    totals = (
        F.sum(F.when(in_series(MatchRule.SUFFIX, series), F.col("amount")))
        for series in ALL_SERIES
    )
    metrics = (
        outputs.read_parquet(spark, f"{output_dir}/events")
        .groupBy(ENCOUNTER)
        .agg(
            F.expr("count(*) AS n_events"),
            F.expr("count_if(is_confirmed) AS n_confirmed"),
            *(total.alias(series.name) for series, total in zip(ALL_SERIES, totals)),
        )
    )
    fights = outputs.read_parquet(spark, f"{output_dir}/fights").drop("boss")
    return fights.join(metrics, ENCOUNTER, "left").fillna(
        0, ["n_events", "n_confirmed"]
    )


def _merged(aligned: DataFrame) -> DataFrame:
    """Deduplicate each fight's events across its recordings. Both aggregations share one shuffle."""
    event_key = [*_FIGHT_COLUMNS, "offset", *_DETAIL_COLUMNS]
    counts = (
        aligned.repartition(*event_key)
        .groupBy(*ENCOUNTER, *event_key)
        .agg(F.expr("count(*) AS n"))
        .groupBy(event_key)
        .agg(
            F.expr("max(n) AS most"),
            F.expr("IF(count(*) = n_recordings, min(n), 0) AS fewest"),
        )
    )
    # Explode in two steps to avoid building a huge array for a heavily repeated event.
    batches = counts.selectExpr(
        "*", f"explode(sequence(1L, most, {_COPY_BATCH_SIZE}L)) AS first_no"
    )
    batch_end = f"least(first_no + {_COPY_BATCH_SIZE - 1}, most)"
    exploded = batches.selectExpr(
        "*", f"explode(sequence(first_no, {batch_end})) AS copy_no"
    )
    return exploded.selectExpr(*_EVENT_EXPRS, "copy_no <= fewest AS is_confirmed")
