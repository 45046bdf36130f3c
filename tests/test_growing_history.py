"""Tests that an incremental load of many logs does not scan more rows as stored history grows."""

from collections.abc import Callable
from datetime import date, datetime
from unittest import mock

import pytest
from pyspark.sql import DataFrame, SparkSession

from raidmeter.jobs.merge_uploads import MergedLogs
from raidmeter.jobs.meter_refresh import DamageMeters
from raidmeter.scaling.tails import Tails
from raidmeter.sources.tables import SCHEMAS
from raidmeter.streaming.fights import LiveEncounters, LiveMeters, LiveRotations
from raidmeter.streaming.rates import CombatSessions
from tests.support import at, end, create_df, hit, collect_sorted_rows, start

ACTIVE_LOG_IDS = range(10**6, 10**6 + 300)


@pytest.fixture(scope="module")
def session(spark) -> SparkSession:
    """Return a session with adaptive execution disabled, as it would hide a plan's scan nodes."""
    no_aqe_session = spark.newSession()
    no_aqe_session.conf.set("spark.sql.adaptive.enabled", False)
    no_aqe_session.conf.set("spark.raidmeter.blockLines", 64)
    return no_aqe_session


def scanned_rows(rows: DataFrame) -> int:
    """Execute the physical plan and return the number of rows read by its Parquet scans."""
    plan = rows._jdf.queryExecution().executedPlan()
    plan.execute().count()
    leaves = plan.collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    parquet_scans = (scan for scan in scans if "parquet" in scan.nodeName())
    return sum(scan.metrics().apply("numOutputRows").value() for scan in parquet_scans)


def count_history_rows_scanned(run_load: Callable[[], None]) -> int:
    """Run a load and return the number of rows it scans in stored tables."""
    original_of, captured_dfs = Tails.of, []

    def spy(*args) -> DataFrame:
        captured_dfs.append(original_of(*args))
        return captured_dfs[-1]

    with mock.patch.object(Tails, "of", spy):
        run_load()
    return sum(map(scanned_rows, captured_dfs))


def monthly_batches(session: SparkSession, history_size: int) -> list[DataFrame]:
    """Build three monthly batches of encounters.

    Log 0 appears in every batch, while ``history_size`` other logs appear only in the first.
    """
    batches = [
        [key for i in range(history_size) for key in [(0, i), (5_000 + i, 0)]],
        [(0, history_size), *((log_id, 0) for log_id in ACTIVE_LOG_IDS)],
        [(0, history_size + 1), *((log_id, 1) for log_id in ACTIVE_LOG_IDS)],
    ]

    def build_rows(month: int) -> list[tuple]:
        return [
            (
                log_id,
                3 * encounter + offset,
                *make_event(60 * encounter + offset),
                datetime(2024, month, 9),
            )
            for log_id, encounter in batches[month - 1]
            for offset, make_event in enumerate([start, hit, end])
        ]

    return [
        create_df(session, build_rows(month), SCHEMAS["combat_events"])
        for month in (1, 2, 3)
    ]


@pytest.mark.parametrize(
    "job_type", [CombatSessions, LiveEncounters, LiveMeters, LiveRotations]
)
def test_streaming_job_scans_do_not_grow_with_history(session, tmp_path, job_type):
    def count_rows_read(history_size: int) -> int:
        job = job_type(session, str(tmp_path / str(history_size)))
        *earlier_batches, last_batch = map(
            job.narrow, monthly_batches(session, history_size)
        )
        for batch_id, batch in enumerate(earlier_batches):
            job.apply(batch, batch_id)
        return count_history_rows_scanned(lambda: job.apply(last_batch, 2))

    assert 0 < count_rows_read(30_000) <= 1.05 * count_rows_read(3_000)


def test_monthly_refresh_scans_do_not_grow_with_history(session, tmp_path):
    def count_rows_read(history_size: int) -> int:
        meters = DamageMeters(session, str(tmp_path / str(history_size)))
        *earlier_batches, last_batch = monthly_batches(session, history_size)
        for month, batch in enumerate(earlier_batches, 1):
            meters.load(batch, date(2024, month, 1))
        return count_history_rows_scanned(
            lambda: meters.load(last_batch, date(2024, 3, 1))
        )

    assert 0 < count_rows_read(30_000) <= 1.05 * count_rows_read(3_000)


def test_late_event_with_old_timestamp_updates_its_encounter(session, tmp_path):
    meters = DamageMeters(session, str(tmp_path))
    meters.load(monthly_batches(session, 500)[0], date(2024, 1, 1))
    late_rows = [(0, 9_000, *hit(60 * 70 + 1, amount=5), datetime(2024, 2, 9))]
    meters.load(
        create_df(session, late_rows, SCHEMAS["combat_events"]), date(2024, 2, 1)
    )
    updated_df = meters.result().where("last_load = '2024-02-01'")
    assert collect_sorted_rows(updated_df, "log_id", "start_line", "total") == [
        (0, 3 * 70, 105)
    ]


def test_upload_merge_scans_do_not_grow_with_history(session, tmp_path):
    def create_uploads(log_ids: range, text: str) -> DataFrame:
        rows = [
            (10 * log_id + len(text), log_id, "", None, at(0), text)
            for log_id in log_ids
        ]
        return create_df(session, rows, SCHEMAS["log_files"])

    def count_rows_read(history_size: int) -> int:
        merged = MergedLogs(session, str(tmp_path / str(history_size)))
        merged.load(create_uploads(range(history_size), "a"))
        merged.load(create_uploads(ACTIVE_LOG_IDS, "a"))
        return count_history_rows_scanned(
            lambda: merged.load(create_uploads(ACTIVE_LOG_IDS, "a\nb"))
        )

    assert 0 < count_rows_read(30_000) <= 1.05 * count_rows_read(3_000)
