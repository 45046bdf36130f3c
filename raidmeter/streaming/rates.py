"""Streaming jobs that do not depend on marker events: timelines, sliding rates and combat sessions."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raidmeter.functions.clock import to_clock_second, from_clock_second
from raidmeter.functions.kinds import (
    ALL_SERIES,
    DAMAGE,
    MatchRule,
    in_series,
    series_flags,
)
from raidmeter.functions.units import has_realm
from raidmeter.operators.series import compute_series_totals
from raidmeter.scaling.ordered import with_running_aggregates
from raidmeter.scaling.repeats import deduplicate_lines
from raidmeter.scaling.scratch import checkpoint_with_stats
from raidmeter.scaling.tails import Tails
from raidmeter.session import run_concurrently
from raidmeter.sources.load_tables import upsert_by_key, sum_by_key
from raidmeter.streaming.job import LiveJob
from raidmeter.streaming.seen import SeenLines

_AMOUNT_COLUMNS = ["log_id", "line_no", "ts", "amount"]
_INPUT_COLUMNS = [*_AMOUNT_COLUMNS, "event_type", "received_at"]


class LiveTimeline(LiveJob):
    """Aggregates damage and healing per log and second. Late rows are added by event time."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = self.tables.open(
            "timeline",
            "log_id BIGINT, series STRING, second_ts TIMESTAMP_NTZ, n_events BIGINT, total BIGINT",
            sum_by_key("log_id", "series", "second_ts"),
        )
        self._seen = SeenLines(self.tables)

    def narrow(self, df: DataFrame) -> DataFrame:
        return df.where(in_series(MatchRule.CONTAINS, *ALL_SERIES)).select(
            _INPUT_COLUMNS
        )

    def apply(self, batch_df: DataFrame, load_id: int) -> None:
        unseen_df = self._seen.fresh(batch_df, load_id)
        flagged_df = unseen_df.select(
            *_AMOUNT_COLUMNS, *series_flags(MatchRule.CONTAINS)
        )
        group_keys = ["log_id", to_clock_second("ts").alias("second")]
        totals_df = compute_series_totals(deduplicate_lines(flagged_df), group_keys)
        timeline_df = totals_df.withColumn(
            "second_ts", from_clock_second("second")
        ).drop("second")
        self.table.write(load_id, timeline_df)


class SlidingRates(LiveJob):
    """Computes each player's damage per second over windows of ``seconds``, sliding by ``step``."""

    def __init__(
        self, spark: SparkSession, folder: str, seconds: int = 30, step: int = 10
    ):
        super().__init__(spark, folder)
        self.table = self.tables.open(
            "windows",
            "log_id BIGINT, actor STRING, window_start TIMESTAMP_NTZ, total BIGINT",
            sum_by_key("log_id", "actor", "window_start"),
        )
        self._seen = SeenLines(self.tables)
        self._seconds = seconds
        self._step = step

    def narrow(self, df: DataFrame) -> DataFrame:
        return df.where(in_series(MatchRule.SUFFIX, DAMAGE) & has_realm()).select(
            *_INPUT_COLUMNS, "actor"
        )

    def apply(self, batch_df: DataFrame, load_id: int) -> None:
        window = F.window("ts", f"{self._seconds} seconds", f"{self._step} seconds")
        damage_df = deduplicate_lines(
            self._seen.fresh(batch_df, load_id).select(*_AMOUNT_COLUMNS, "actor")
        )
        totals_df = damage_df.groupBy(
            "log_id", "actor", window.start.alias("window_start")
        ).agg(F.expr("sum(amount) AS total"))
        self.table.write(load_id, totals_df)

    def result(self) -> DataFrame:
        return self.table.read().selectExpr("*", f"total / {self._seconds} AS rate")


class CombatSessions(LiveJob):
    """Sessionizes damage events, splitting on more than ``gap`` seconds of inactivity.

    Only session aggregates are stored, not their events. New damage extends or merges stored
    sessions that end at most ``gap`` seconds before it, and the superseded sessions are deleted.
    """

    def __init__(self, spark: SparkSession, folder: str, gap: int = 10):
        super().__init__(spark, folder)
        self.table = self.tables.open(
            "sessions",
            "log_id BIGINT, first_ts TIMESTAMP_NTZ, last_ts TIMESTAMP_NTZ, n_events BIGINT,"
            " total BIGINT, last_second BIGINT",
            upsert_by_key("log_id", "first_ts"),
            lookup=["log_id", "last_second"],
        )
        self._seen = SeenLines(self.tables)
        self._gap = gap

    def narrow(self, df: DataFrame) -> DataFrame:
        return df.where(in_series(MatchRule.SUFFIX, DAMAGE)).select(_INPUT_COLUMNS)

    def apply(self, batch_df: DataFrame, load_id: int) -> None:
        lookback_start = (F.min(to_clock_second("ts")) - self._gap).alias("since")
        unseen_df, tail_filter = run_concurrently(
            batch_df.sparkSession,
            lambda: self._seen.fresh(batch_df, load_id),
            lambda: Tails(batch_df.groupBy("log_id").agg(lookback_start)),
        )
        damage_df = deduplicate_lines(unseen_df.select(_AMOUNT_COLUMNS))
        # A time bucket one gap wide cannot span two sessions, so even the busiest log can be
        # pre-aggregated to one row per bucket.
        time_bucket = F.floor(to_clock_second("ts") / self._gap).alias("slot")
        new_intervals_df = damage_df.groupBy("log_id", time_bucket).agg(
            F.expr("min(ts) AS first_ts"),
            F.expr("max(ts) AS last_ts"),
            F.expr("count(*) AS n_events"),
            F.expr("sum(amount) AS total"),
        )
        # A session's end time never decreases, so this filter cannot match a stale version
        # without also matching the newer one.
        stored_df = self.table.read(lambda df: tail_filter.of(df, "last_second")).drop(
            "last_second"
        )
        intervals_df = self._with_session_start(
            new_intervals_df.unionByName(stored_df, allowMissingColumns=True)
        )
        sessions_df = intervals_df.groupBy(
            "log_id", F.expr("session_start AS first_ts")
        ).agg(
            F.expr("max(last_ts) AS last_ts"),
            F.expr("sum(n_events) AS n_events"),
            F.expr("sum(total) AS total"),
            F.expr("count(slot) > 0 AS is_changed"),
        )
        superseded_df = intervals_df.where("slot IS NULL AND first_ts > session_start")
        # Parquet predicate pushdown works on integers, but not on TIMESTAMP_NTZ.
        last_second = to_clock_second("last_ts").alias("last_second")
        self.table.write(
            load_id,
            sessions_df.where("is_changed").select("*", last_second).drop("is_changed"),
            deleted=superseded_df.select("log_id", "first_ts", last_second),
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("last_second")

    def _with_session_start(self, intervals_df: DataFrame) -> DataFrame:
        """Add a ``session_start`` column to each interval.

        An interval starts a new session unless an earlier one overlaps it or ends within the gap.
        """
        checkpoint = checkpoint_with_stats(intervals_df)
        prev_end_df = with_running_aggregates(
            checkpoint, ["log_id"], ["first_ts"], maxima={"reached": F.col("last_ts")}
        )
        new_start = F.expr(
            f"IF(first_ts - reached <= INTERVAL {self._gap} SECONDS, NULL, first_ts)"
        )
        flagged = replace(checkpoint, rows=prev_end_df.withColumn("opening", new_start))
        starts_df = with_running_aggregates(
            flagged, ["log_id"], ["first_ts", "reached"], maxima={"opened": new_start}
        )
        return starts_df.withColumn("session_start", F.coalesce("opening", "opened"))
