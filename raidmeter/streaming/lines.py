"""Streaming jobs over raw log text: parsing, term search, and per-file reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raidmeter.functions.clock import floor_time
from raidmeter.jobs import text_report
from raidmeter.log_format import DEFAULT_LOG_FORMAT, LogFormat
from raidmeter.operators.parsing import parse_received_lines
from raidmeter.operators.search import TermMatcher
from raidmeter.scaling.repeats import deduplicate_lines
from raidmeter.sources.event_store import EventStore, select_stored_columns
from raidmeter.sources.load_tables import sum_by_key
from raidmeter.streaming.feeds import with_line_order
from raidmeter.streaming.job import LiveJob
from raidmeter.streaming.seen import SeenLines


class LineIngest(LiveJob):
    """Parses incoming lines and writes each to an event store exactly once."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        log_format: LogFormat = DEFAULT_LOG_FORMAT,
    ):
        super().__init__(spark, folder)
        self.store = EventStore(spark, f"{folder}/parsed")
        self._seen = SeenLines(self.tables)
        self._format = log_format

    def apply(self, batch_df: DataFrame, load_id: int) -> None:
        parsed_df = parse_received_lines(
            self._seen.fresh(batch_df, load_id), self._format
        )
        self.store.write(
            load_id, deduplicate_lines(select_stored_columns(parsed_df)).drop("page")
        )

    def result(self) -> DataFrame:
        return self.store.events()


class TermCounts(LiveJob):
    """Counts the lines that contain each of the search ``terms``, by hour received."""

    def __init__(self, spark: SparkSession, folder: str, terms: DataFrame):
        super().__init__(spark, folder)
        schema = "term_id BIGINT, hour_start TIMESTAMP_NTZ, n_lines BIGINT"
        self.table = self.tables.open(
            "counts", schema, sum_by_key("term_id", "hour_start")
        )
        self._seen = SeenLines(self.tables)
        self._matcher = TermMatcher(terms)

    def apply(self, batch_df: DataFrame, load_id: int) -> None:
        unseen_df = self._seen.fresh(batch_df, load_id)
        lines_df = unseen_df.withColumn("hour_start", floor_time("received_at", 3600))
        log_counts_df = self._matcher.count_lines(lines_df, "hour_start")
        counts_df = log_counts_df.groupBy("term_id", "hour_start").agg(
            F.expr("sum(n_lines) AS n_lines")
        )
        self.table.write(load_id, counts_df)


class FileReports(LiveJob):
    """Appends a summary of the first fight in each file received from ``watch_log_files``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        log_format: LogFormat = DEFAULT_LOG_FORMAT,
    ):
        super().__init__(spark, folder)
        self.table = self.tables.open(
            "reports",
            "file_id BIGINT, boss STRING, duration_s BIGINT, n_actors BIGINT, damage BIGINT,"
            " heal BIGINT",
        )
        self._format = log_format

    def apply(self, batch_df: DataFrame, load_id: int) -> None:
        lines_df = with_line_order(batch_df)
        self.table.write(
            load_id,
            text_report.build_summaries(
                text_report.first_fights(lines_df, self._format)
            ),
        )
