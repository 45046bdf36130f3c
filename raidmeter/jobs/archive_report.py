"""End-to-end pipeline from raw lines to result tables, covering every encounter in every log."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raidmeter.functions.kinds import DAMAGE, HEAL
from raidmeter.log_format import DEFAULT_LOG_FORMAT, LogFormat
from raidmeter.operators.combat_log import CombatLog
from raidmeter.operators.encounters import ENCOUNTER, summarise_encounters
from raidmeter.operators.meters import leaderboards
from raidmeter.operators.parsing import parse_lines
from raidmeter.operators.rotations import NGRAM_KEY, find_frequent_ngrams
from raidmeter.operators.sequences import SpellSequences
from raidmeter.operators.timelines import stacked_timelines
from raidmeter.scaling.repeats import deduplicate_lines
from raidmeter.session import run_concurrently
from raidmeter.sources import outputs
from raidmeter.sources.event_store import EventStore, select_stored_columns

TABLES = {
    "encounters": lambda log: summarise_encounters(log.spans.table),
    "leaderboards": leaderboards,
    "timelines": stacked_timelines,
    "frequent_sequences": lambda log: find_frequent_ngrams(SpellSequences(log)).select(
        *NGRAM_KEY, "support"
    ),
}


def run(
    lines: DataFrame, output_dir: str, log_format: LogFormat = DEFAULT_LOG_FORMAT
) -> DataFrame:
    """Write the events, quarantined lines and result ``TABLES``, and return an overview.

    Each output directory holds the report for one input. Committed tables are kept, so rerunning
    after an interruption writes only the missing ones. Raises ``ValueError`` if the input lines
    differ from the previous run's, or if ``log_format`` parses them differently.
    """
    spark = lines.sparkSession
    event_store = EventStore(spark, f"{output_dir}/parsed")
    parsed_lines = select_stored_columns(parse_lines(lines, log_format))
    if event_store.last_load() < 0:
        event_store.write(0, deduplicate_lines(parsed_lines).drop("page"))
    elif not event_store.holds_exactly(parsed_lines):
        raise ValueError(
            f"{output_dir} holds the report of another input; choose a new folder"
        )
    log = CombatLog(event_store.events(), repeats=False)
    pending_writes = [
        partial(outputs.write_parquet, build_table(log), f"{output_dir}/{name}")
        for name, build_table in TABLES.items()
        if not outputs.has_committed_version(spark, f"{output_dir}/{name}")
    ]
    run_concurrently(spark, *pending_writes)
    return build_overview(spark, output_dir)


def build_overview(spark: SparkSession, output_dir: str) -> DataFrame:
    """Aggregate the result tables into one row of summary metrics per encounter."""
    encounters, rankings, timelines, sequences = run_concurrently(
        spark,
        *(
            partial(outputs.read_parquet, spark, f"{output_dir}/{name}")
            for name in TABLES
        ),
    )
    is_damage, is_heal = (f"series = '{series.label}'" for series in (DAMAGE, HEAL))
    aggregates = (
        rankings.groupBy(*ENCOUNTER).agg(
            F.expr("count(DISTINCT actor) AS n_players"),
            F.expr(f"sum(IF({is_damage}, total, NULL)) AS damage"),
            F.expr(f"sum(IF({is_heal}, total, NULL)) AS heal"),
            F.expr(f"min(IF({is_damage} AND rank = 1, actor, NULL)) AS top_damager"),
            F.expr(f"min(IF({is_heal} AND rank = 1, actor, NULL)) AS top_healer"),
        ),
        timelines.where(is_damage)
        .groupBy(*ENCOUNTER)
        .agg(F.expr("max(total) AS peak_damage")),
        sequences.groupBy(*ENCOUNTER).agg(F.expr("max(length) AS longest")),
    )
    overview = encounters.select(*ENCOUNTER, "boss", "duration_s")
    for aggregate in aggregates:
        overview = overview.join(aggregate, ENCOUNTER, "left")
    return overview.fillna(0, ["n_players", "longest"])
