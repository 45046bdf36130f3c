"""Export archive-wide damage and healing rankings as text, one ``(actor,rate)`` line per player."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raidmeter.functions.kinds import ALL_SERIES, Series
from raidmeter.functions.text import parse_ranking_line, format_ranking_line
from raidmeter.operators.combat_log import CombatLog
from raidmeter.operators.meters import compute_player_rates
from raidmeter.operators.standings import compute_overall_rates
from raidmeter.scaling.ordered import assign_row_numbers
from raidmeter.scaling.scratch import checkpoint
from raidmeter.session import run_concurrently
from raidmeter.sources import outputs
from raidmeter.sources.log_folder import file_order


def run(log: CombatLog, output_dir: str) -> None:
    """Write each player's overall rate to ``damage_ranking`` and ``heal_ranking``, highest first."""
    rates = checkpoint(compute_overall_rates(compute_player_rates(log)))

    def write_ranking(series: Series) -> None:
        series_rates = rates.where(F.col("series") == series.label)
        path = f"{output_dir}/{series.name}_ranking"
        outputs.write_text(
            series_rates, path, format_ranking_line(), [F.desc("rate"), "actor"]
        )

    run_concurrently(
        log.spark, *(partial(write_ranking, series) for series in ALL_SERIES)
    )


def read(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read both rankings as ``series``, ``actor``, ``rate`` and a 1-based ``position``."""

    def read_ranking(series: Series) -> DataFrame:
        lines = spark.read.text(
            outputs.get_latest_version_path(
                spark, f"{output_dir}/{series.name}_ranking"
            )
        )
        label = F.lit(series.label).alias("series")
        return lines.select(
            label, *parse_ranking_line("value"), "_metadata.file_name", *file_order()
        )

    damage, heal = map(read_ranking, ALL_SERIES)
    numbered = assign_row_numbers(
        damage.unionByName(heal), ["series"], ["file_name", "split_start"]
    )
    return numbered.selectExpr("series", "actor", "rate", "row_no + 1 AS position")
