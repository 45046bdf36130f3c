"""Text report of unit totals and the recorder's rotation for the first fight of each log file.

Unlike the CSV report, it orders by line number rather than timestamp, includes non-player units,
and matches tokens anywhere in the raw line.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raidmeter.functions.kinds import ALL_SERIES
from raidmeter.functions.text import line_contains
from raidmeter.log_format import DEFAULT_LOG_FORMAT, LogFormat
from raidmeter.operators import parsing
from raidmeter.operators.combat_log import CombatLog
from raidmeter.operators.encounters import first_encounters_by_line
from raidmeter.operators.meters import compute_unit_totals
from raidmeter.operators.rotations import NGRAM_LENGTHS, find_frequent_ngrams
from raidmeter.operators.sequences import SpellSequences
from raidmeter.operators.series import unpivot_series_totals
from raidmeter.scaling.joins import skew_join, chunked_broadcast_join
from raidmeter.scaling.scratch import checkpoint, checkpoint_with_stats
from raidmeter.session import run_concurrently
from raidmeter.sources import outputs
from raidmeter.sources.log_folder import read_lines

SCHEMAS = {
    "first_fights": (
        "file_id BIGINT, start_line BIGINT, end_line BIGINT, boss STRING, duration_s BIGINT"
    ),
    "totals": (
        "file_id BIGINT, series STRING, actor STRING, boss STRING, start_line BIGINT,"
        " end_line BIGINT, duration_s BIGINT, total BIGINT"
    ),
    "rotations": (
        "file_id BIGINT, length INT, pattern STRING, support BIGINT, first_pos BIGINT, longest INT"
    ),
    "sequences": "file_id BIGINT, n_spells BIGINT, longest INT",
}


def first_fights(
    lines: DataFrame,
    log_format: LogFormat = DEFAULT_LOG_FORMAT,
    recorders: DataFrame | None = None,
) -> CombatLog:
    """Parse numbered lines once, treating each file as a separate log, and find its first fight.

    If ``recorders`` (``file_id``, ``recorded_by``) is given, ``recorded_by`` is set on events whose
    line contains the name of that file's recorder.
    """

    def with_log_id(df: DataFrame) -> DataFrame:
        return df.withColumnRenamed("file_id", "log_id")

    def parse_with_recorder(df: DataFrame) -> DataFrame:
        recorder = F.when(line_contains("recorded_by"), F.col("recorded_by"))
        return parsing.parse_undated_events(
            with_log_id(df).withColumn("recorded_by", recorder), log_format
        )

    if recorders is None:
        events = parsing.parse_and_checkpoint_events(with_log_id(lines), log_format)
    else:
        recorder_lookup = checkpoint_with_stats(
            recorders.select("file_id", "recorded_by")
        )
        undated = chunked_broadcast_join(
            lines, recorder_lookup, ["file_id"], parse_with_recorder
        )
        events = parsing.resolve_event_dates(undated, log_format)
    return CombatLog(events, first_encounters_by_line(events), repeats=False)


def totals(
    spark: SparkSession, input_dir: str, log_format: LogFormat = DEFAULT_LOG_FORMAT
) -> DataFrame:
    """Return damage and healing per unit for each file's first fight. Files are read eagerly."""
    return _compute_totals(first_fights(read_lines(spark, input_dir), log_format))


def rotations(
    spark: SparkSession,
    input_dir: str,
    recorders: DataFrame,
    log_format: LogFormat = DEFAULT_LOG_FORMAT,
) -> DataFrame:
    """Find frequent n-grams in the spell lines that mention each file's recorder in any field.

    ``recorders`` has ``file_id`` and ``recorded_by`` columns. ``longest`` is the maximum n-gram
    length per file. Files are read eagerly.
    """
    log = first_fights(read_lines(spark, input_dir), log_format, recorders)
    return _with_longest_run(_find_spell_runs(log, NGRAM_LENGTHS))


def run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    recorders: DataFrame,
    *,
    log_format: LogFormat = DEFAULT_LOG_FORMAT,
    csv: outputs.CsvStyle = outputs.DEFAULT_CSV_STYLE,
) -> None:
    """Write the tables defined in ``SCHEMAS`` to ``output_dir`` as CSV.

    ``first_fights`` and ``sequences`` include a row even for fights with no activity.
    """
    log = first_fights(read_lines(spark, input_dir), log_format, recorders)
    fights = log.encounters.selectExpr(
        "log_id AS file_id", "start_line", "end_line", "boss", "duration_s"
    )
    ngrams = _find_spell_runs(log, [0, *NGRAM_LENGTHS])
    sequence_stats = ngrams.groupBy("file_id").agg(
        F.expr("min_by(support, length) AS n_spells"), F.expr("max(length) AS longest")
    )

    def write_table(name: str, df: DataFrame, *sort_columns: str) -> None:
        outputs.write_csv(df, f"{output_dir}/{name}", csv, ["file_id", *sort_columns])

    sequences = (
        fights.select("file_id").join(sequence_stats, "file_id", "left").fillna(0)
    )
    run_concurrently(
        spark,
        partial(write_table, "first_fights", fights),
        partial(write_table, "totals", _compute_totals(log), "series", "actor"),
        partial(
            write_table,
            "rotations",
            _with_longest_run(ngrams.where("length > 0")),
            "length",
        ),
        partial(write_table, "sequences", sequences),
    )


def build_overview(
    files: DataFrame, output_dir: str, csv: outputs.CsvStyle = outputs.DEFAULT_CSV_STYLE
) -> DataFrame:
    """Read the saved report and return its key metrics for each ``file_id`` in ``files``."""
    fights, unit_totals, ngrams, sequences = (
        outputs.read_csv(files.sparkSession, f"{output_dir}/{name}", schema, csv)
        for name, schema in SCHEMAS.items()
    )
    top_actor_sql = "min(struct(~total, actor, total)) FILTER (WHERE series = '{0.label}') AS {0.name}"
    non_null_totals = unit_totals.where("total IS NOT NULL")
    top_by_series = non_null_totals.groupBy("file_id").agg(
        *(F.expr(top_actor_sql.format(series)) for series in ALL_SERIES)
    )
    first_bigrams = (
        ngrams.where("length = 2")
        .groupBy("file_id")
        .agg(
            F.expr("min_by(pattern, first_pos) AS pair_pattern"),
            F.expr("min(first_pos) AS pair_pos"),
        )
    )
    top_actors = top_by_series.selectExpr(
        "file_id",
        "damage.actor AS top_damager",
        "damage.total AS top_damage",
        "heal.actor AS top_healer",
        "heal.total AS top_heal",
    )
    overview = files.select("file_id")
    for df in (fights, top_actors, sequences, first_bigrams):
        overview = overview.join(df, "file_id", "left")
    return overview


def build_summaries(log: CombatLog) -> DataFrame:
    """Return one summary row for each fight from ``first_fights`` with any damage or healing."""
    by_fight = compute_unit_totals(log).groupBy(
        F.expr("log_id AS file_id"), "boss", "duration_s"
    )
    return by_fight.agg(
        F.expr("count(*) AS n_actors"),
        F.expr("sum(damage) AS damage"),
        F.expr("sum(heal) AS heal"),
    )


def _compute_totals(log: CombatLog) -> DataFrame:
    fight_columns = ["boss", "start_line", "end_line", "duration_s"]
    unit_totals = unpivot_series_totals(compute_unit_totals(log))
    return unit_totals.selectExpr(
        "log_id AS file_id", "series", "actor", *fight_columns, "total"
    )


def _find_spell_runs(log: CombatLog, lengths: Sequence[int]) -> DataFrame:
    ngrams = find_frequent_ngrams(SpellSequences(log, caster="recorded_by"), lengths)
    file_ngrams = ngrams.selectExpr(
        "log_id AS file_id", "length", "pattern", "support", "first_pos"
    )
    return checkpoint(file_ngrams)


def _with_longest_run(ngrams: DataFrame) -> DataFrame:
    max_lengths = checkpoint_with_stats(
        ngrams.groupBy("file_id").agg(F.expr("max(length) AS longest"))
    )
    return skew_join(ngrams, max_lengths, ["file_id"])
