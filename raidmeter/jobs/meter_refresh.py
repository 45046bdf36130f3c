"""Incrementally refresh a table of player damage per encounter, one month of arrivals at a time."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raidmeter.functions.kinds import DAMAGE, MatchRule, in_series
from raidmeter.functions.units import has_realm, is_player
from raidmeter.operators.encounters import ENCOUNTER
from raidmeter.scaling.scratch import store
from raidmeter.scaling.spans import TIME
from raidmeter.sources.load_tables import TableFolder
from raidmeter.streaming.journal import Journal, latest_pages, get_revised_fight_keys

_SCHEMA = (
    "log_id BIGINT, start_line BIGINT, page BIGINT, actor STRING, n_events BIGINT, total BIGINT,"
    " last_load DATE"
)


def _month_start_sql(ts_expr: str) -> str:
    return f"trunc(CAST({ts_expr} AS DATE), 'MONTH')"


def _month_to_load_id(month: date) -> int:
    return month.year * 100 + month.month


class DamageMeters:
    """The damage meter table and its journal under ``base_dir``. Load IDs have the form ``yyyymm``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.tables = TableFolder(spark, base_dir)
        self.table = self.tables.open("meters", _SCHEMA, latest_pages)
        self._journal = Journal(
            self.tables,
            keep=in_series(MatchRule.SUFFIX, DAMAGE) & has_realm(),
            columns=["ts", "actor", "amount", "received_at"],
            axis=TIME,
        )

    def last_month(self) -> date | None:
        """Return the first day of the last loaded month (the high-water mark), if any."""
        load_id = self.table.last_load()
        return date(*divmod(load_id, 100), 1) if load_id >= 0 else None

    def refresh(self, events: DataFrame, until: date | None = None) -> None:
        """Load every ``received_at`` month after the last loaded one, oldest first.

        Each month is loaded only once, so it must be complete. The month of ``until`` and later
        months are skipped. By default, the latest month with data is skipped, as it may be incomplete.
        """
        received_months = events.selectExpr(_month_start_sql("received_at")).distinct()
        months = sorted(month for (month,) in received_months.collect())
        complete_months = [
            month for month in months if month < (until or months[-1]).replace(day=1)
        ]
        self.load(events, *complete_months)

    def load(self, events: DataFrame, *months: date) -> None:
        """Load the given months that are past the high-water mark, one at a time, oldest first.

        Parquet predicate pushdown does not support ``TIMESTAMP_NTZ``, so each month would scan all
        ``events``. Instead, the relevant rows are staged once with a date column that supports it.
        """
        last_load_id = self.table.last_load()
        pending = sorted(
            {
                month.replace(day=1)
                for month in months
                if _month_to_load_id(month) > last_load_id
            }
        )
        if not pending:
            return
        with_month = self._journal.narrow(events).withColumn(
            "month", F.expr(_month_start_sql("received_at"))
        )
        staged_events = store(with_month.where(F.col("month").isin(pending)))
        for month in pending:
            self._apply(
                staged_events.where(F.col("month") == month), _month_to_load_id(month)
            )

    def _apply(self, batch: DataFrame, load_id: int) -> None:
        """Recompute the encounters that one month's batch completes, updates or invalidates."""
        affected_log = self._journal.add(batch, load_id)
        totals = (
            affected_log.by_time("actor", "amount", "received_at")
            .where(is_player())
            .groupBy(*ENCOUNTER, "page", "actor")
            .agg(
                F.expr("count(*) AS n_events"),
                F.expr("sum(amount) AS total"),
                F.expr(
                    f"{_month_start_sql('max(greatest(received_at, marked_at))')} AS last_load"
                ),
            )
        )
        self.table.write(load_id, totals, deleted=get_revised_fight_keys(affected_log))

    def result(self) -> DataFrame:
        """Return each player's damage per encounter, with the month it was last updated."""
        page_totals = self.table.read()
        return page_totals.groupBy(*ENCOUNTER, "actor").agg(
            F.expr("sum(n_events) AS n_events"),
            F.expr("sum(total) AS total"),
            F.expr("max(last_load) AS last_load"),
        )
