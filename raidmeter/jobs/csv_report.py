"""CSV report with rankings and timelines for the earliest fight of each log file in a directory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raidmeter.functions.kinds import ALL_SERIES, Series
from raidmeter.functions.text import line_contains, format_ranking_line
from raidmeter.jobs import ranking_export
from raidmeter.log_format import DEFAULT_LOG_FORMAT, LogFormat
from raidmeter.operators import parsing
from raidmeter.operators.combat_log import CombatLog
from raidmeter.operators.encounters import first_encounters_by_time, with_minutes
from raidmeter.operators.meters import leaderboards
from raidmeter.operators.timelines import stacked_timelines
from raidmeter.operators.views import register_views
from raidmeter.scaling.joins import chunked_broadcast_join
from raidmeter.scaling.ordered import with_running_aggregates, top_n_per_group
from raidmeter.scaling.scratch import checkpoint, checkpoint_with_stats, store
from raidmeter.session import run_concurrently
from raidmeter.sources import log_folder, outputs

TIMELINE_SCHEMA = (
    "file_id BIGINT, second_ts TIMESTAMP_NTZ, offset_s BIGINT, total BIGINT"
)
INDEX_SCHEMA = "series STRING, file_id BIGINT, first_line BIGINT, n_lines BIGINT"
PREVIEW_SCHEMA = (
    "file_id BIGINT, position INT, ts TIMESTAMP_NTZ, event_type STRING, actor STRING,"
    " spell STRING, amount BIGINT"
)


def read_first_fights(
    spark: SparkSession, input_dir: str, log_format: LogFormat = DEFAULT_LOG_FORMAT
) -> CombatLog:
    """Parse each file once, as a separate log, and find the boundaries of its earliest fight.

    The CSV reader drops blank lines, so ``line_no`` is a row ID rather than a position in the file.
    """
    fields = log_folder.read_fields(
        spark, input_dir, log_format, ordered=True
    ).withColumnsRenamed(
        {"file_id": "log_id", "split_start": "block", "row_id": "line_no"}
    )
    typed_fields = store(parsing.cast_fields(fields, log_format).drop("head"))
    events = parsing.resolve_event_dates(typed_fields, log_format)
    return CombatLog(events, first_encounters_by_time(events), repeats=False)


def run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    recorders: DataFrame,
    *,
    text: str = "b",
    log_format: LogFormat = DEFAULT_LOG_FORMAT,
    csv: outputs.CsvStyle = outputs.DEFAULT_CSV_STYLE,
) -> DataFrame:
    """Write the full report to ``output_dir`` and return the damage and healing rankings.

    The outputs are ``line_counts``, ``fights``, ``preview``, ``ranking_index``, and a ``_ranking``
    and a ``_timeline`` for each of ``damage`` and ``heal``. ``recorders`` (``file_id``,
    ``recorded_by``) and ``text`` provide the search terms for the line counts. The log is also
    registered as SQL views named ``csv_log_*``.
    """
    lines = log_folder.read_unnumbered_lines(spark, input_dir)

    def write_line_counts() -> None:
        outputs.write_csv(
            count_lines(lines, recorders, text), f"{output_dir}/line_counts", csv
        )

    def write_analyses() -> DataFrame:
        log = read_first_fights(spark, input_dir, log_format)
        register_views(lines, log, "csv_log")
        fights = with_minutes(log.encounters).selectExpr(
            "log_id AS file_id", "boss", "duration_s", "minutes", "seconds"
        )
        rankings, *_ = run_concurrently(
            spark,
            lambda: write_rankings(log, output_dir, csv),
            lambda: write_preview(log, output_dir, csv),
            lambda: write_timelines(log, output_dir, csv),
            lambda: outputs.write_csv(fights, f"{output_dir}/fights", csv),
        )
        return rankings

    rankings, _ = run_concurrently(spark, write_analyses, write_line_counts)
    return rankings


def count_lines(lines: DataFrame, recorders: DataFrame, text: str) -> DataFrame:
    """Count, per file, the lines containing the recorder's name and the lines containing ``text``."""

    def count_matches(joined: DataFrame) -> DataFrame:
        return joined.groupBy("file_id").agg(
            F.count_if(line_contains("recorded_by")).alias("n_with_recorder"),
            F.count_if(F.contains("line", F.lit(text))).alias("n_with_text"),
        )

    recorder_lookup = checkpoint_with_stats(recorders.select("file_id", "recorded_by"))
    counts = chunked_broadcast_join(lines, recorder_lookup, ["file_id"], count_matches)
    return counts.join(
        recorder_lookup.rows.select("file_id"), "file_id", "full"
    ).fillna(0)


def _checkpoint_with_file_id(df: DataFrame) -> DataFrame:
    return checkpoint(df.withColumnRenamed("log_id", "file_id").drop("start_line"))


def write_rankings(
    log: CombatLog, output_dir: str, csv: outputs.CsvStyle = outputs.DEFAULT_CSV_STYLE
) -> DataFrame:
    """Write each series' ``(actor,rate)`` lines, sorted by file and rank; return both in one DataFrame.

    One text file per log would not scale. Instead, ``ranking_index`` records each log's first line
    (1-based, across the ranking's part files in name order) and its line count.
    """
    rankings = _checkpoint_with_file_id(leaderboards(log))

    def write_series(series: Series) -> None:
        ranking = rankings.where(F.col("series") == series.label)
        path = f"{output_dir}/{series.name}_ranking"
        outputs.write_text(ranking, path, format_ranking_line(), ["file_id", "rank"])

    def write_index() -> None:
        counts = checkpoint_with_stats(
            rankings.groupBy("series", "file_id").agg(F.expr("count(*) AS n_lines"))
        )
        offsets = with_running_aggregates(
            counts, ["series"], ["file_id"], sums={"n_before": F.col("n_lines")}
        )
        index = offsets.selectExpr(
            "series", "file_id", "n_before + 1 AS first_line", "n_lines"
        )
        outputs.write_csv(
            index, f"{output_dir}/ranking_index", csv, ["series", "file_id"]
        )

    run_concurrently(
        log.spark,
        write_index,
        *(partial(write_series, series) for series in ALL_SERIES),
    )
    return rankings


def read_rankings(
    spark: SparkSession,
    output_dir: str,
    csv: outputs.CsvStyle = outputs.DEFAULT_CSV_STYLE,
) -> DataFrame:
    """Read both rankings back as ``file_id``, ``series``, ``rank``, ``actor``, ``rate``."""
    index = outputs.read_csv(spark, f"{output_dir}/ranking_index", INDEX_SCHEMA, csv)
    ranks = index.selectExpr("*", "explode(sequence(1, int(n_lines))) AS rank")
    positions = ranks.withColumn("position", F.expr("first_line + rank - 1"))
    lines = positions.join(
        ranking_export.read(spark, output_dir), ["series", "position"]
    )
    return lines.select("file_id", "series", "rank", "actor", "rate")


def write_preview(
    log: CombatLog,
    output_dir: str,
    csv: outputs.CsvStyle = outputs.DEFAULT_CSV_STYLE,
    n: int = 20,
) -> None:
    """Write the first ``n`` events of each fight by timestamp, breaking ties on the other columns."""
    preview_cols = ["ts", "event_type", "actor", "spell", "amount"]
    order_by = [F.asc_nulls_last(name) for name in preview_cols]
    first_events = top_n_per_group(
        log.by_time(*preview_cols[1:]), ["log_id"], order_by, n
    )
    preview = first_events.selectExpr(
        "log_id AS file_id", "rank AS position", *preview_cols
    )
    outputs.write_csv(preview, f"{output_dir}/preview", csv, ["file_id", "position"])


def read_fight_report(
    spark: SparkSession,
    output_dir: str,
    csv: outputs.CsvStyle = outputs.DEFAULT_CSV_STYLE,
) -> DataFrame:
    """Read both rankings and the preview into one DataFrame, labelled by ``section``."""
    rankings = read_rankings(spark, output_dir, csv)
    preview = outputs.read_csv(spark, f"{output_dir}/preview", PREVIEW_SCHEMA, csv)
    return rankings.withColumnsRenamed(
        {"series": "section", "rank": "position"}
    ).unionByName(
        preview.withColumn("section", F.lit("Preview")), allowMissingColumns=True
    )


def write_timelines(
    log: CombatLog, output_dir: str, csv: outputs.CsvStyle = outputs.DEFAULT_CSV_STYLE
) -> None:
    """Write each series' timelines as CSV, sorted by ``file_id`` and time."""
    timelines = _checkpoint_with_file_id(stacked_timelines(log))

    def write_series(series: Series) -> None:
        timeline = timelines.where(F.col("series") == series.label).drop("series")
        path = f"{output_dir}/{series.name}_timeline"
        outputs.write_csv(timeline, path, csv, order=["file_id", "second_ts"])

    run_concurrently(
        log.spark, *(partial(write_series, series) for series in ALL_SERIES)
    )


def read_timelines(
    spark: SparkSession,
    output_dir: str,
    csv: outputs.CsvStyle = outputs.DEFAULT_CSV_STYLE,
) -> DataFrame:
    """Read the damage and healing timelines back into one DataFrame."""

    def read_series(series: Series) -> DataFrame:
        timeline = outputs.read_csv(
            spark, f"{output_dir}/{series.name}_timeline", TIMELINE_SCHEMA, csv
        )
        return timeline.selectExpr(
            "file_id", f"'{series.label}' AS series", "* EXCEPT (file_id)"
        )

    damage, heal = map(read_series, ALL_SERIES)
    return damage.unionByName(heal)
