"""Tests for streaming jobs with out-of-order data, mid-batch failures and compaction."""

import os
import random
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from raidmeter.operators.rotations import find_frequent_ngrams
from raidmeter.operators.sequences import SpellSequences
from raidmeter.plans import live_sql
from raidmeter.sources.tables import SCHEMAS
from raidmeter.streaming.feeds import watch_log_files, watch_table
from raidmeter.streaming.fights import LiveEncounters, LiveMeters, LiveRotations
from raidmeter.streaming.job import LiveJob
from raidmeter.streaming.lines import FileReports, LineIngest, TermCounts
from raidmeter.streaming.rates import CombatSessions, LiveTimeline, SlidingRates
from tests import odd_archive
from tests.support import (
    Event,
    arrow_table,
    assert_same_rows,
    at,
    casting,
    create_combat_log,
    end,
    event_rows,
    create_df,
    hit,
    collect_sorted_rows,
    run_sql,
    start,
    stopping_at,
    write_logs,
)


class Landing:
    """A landing directory that receives rows of an archive table, one Parquet file at a time."""

    def __init__(
        self, spark: SparkSession, parent_dir: Path, table_name: str = "combat_events"
    ):
        self._spark = spark
        self._folder = parent_dir / "landing"
        self._schema = SCHEMAS[table_name]
        self._folder.mkdir()

    def deliver(self, rows: Sequence[tuple], files_per_batch: int = 100) -> DataFrame:
        """Write the rows to a new file and return a streaming DataFrame over the directory."""
        file_index = len(list(self._folder.iterdir()))
        pq.write_table(
            arrow_table(rows, self._schema), self._folder / f"{file_index}.parquet"
        )
        return watch_table(
            self._spark, str(self._folder), self._schema, files_per_batch
        )


def term_counts(spark: SparkSession, folder: str) -> TermCounts:
    terms_df = create_df(
        spark, odd_archive.tables()["search_terms"], SCHEMAS["search_terms"]
    )
    return TermCounts(spark, folder, terms_df)


class StreamingCase(NamedTuple):
    job: Callable[[SparkSession, str], LiveJob]
    source: str
    statement: str
    table_to_stop_in: str


CASES = [
    StreamingCase(LineIngest, "log_lines", live_sql.STREAM_INGEST_LINES, "parsed"),
    StreamingCase(term_counts, "log_lines", live_sql.STREAM_LINE_COUNTS, "seen"),
    StreamingCase(LiveTimeline, "combat_events", live_sql.STREAM_TIMELINE, "timeline"),
    StreamingCase(
        SlidingRates, "combat_events", live_sql.STREAM_SLIDING_RATES, "windows"
    ),
    StreamingCase(
        CombatSessions, "combat_events", live_sql.STREAM_COMBAT_SESSIONS, "sessions"
    ),
    StreamingCase(
        LiveEncounters, "combat_events", live_sql.STREAM_ENCOUNTERS, "encounters"
    ),
    StreamingCase(LiveMeters, "combat_events", live_sql.STREAM_METERS, "meters"),
    StreamingCase(
        LiveRotations, "combat_events", live_sql.STREAM_ROTATIONS, "journal/events"
    ),
]


@pytest.mark.parametrize("case", CASES, ids=lambda case: case.job.__name__)
def test_interrupted_job_resumes_without_data_loss_or_duplicates(
    spark, odd_dir, tmp_path, case
):
    rows = odd_archive.tables()[case.source]
    random.Random(2).shuffle(rows)
    landing = Landing(spark, tmp_path, case.source)
    job_dir = str(tmp_path / "job")

    case.job(spark, job_dir).run(landing.deliver(rows[0::3]))
    stream_df = landing.deliver(rows[1::3] + rows[:200])
    with stopping_at(f"{case.table_to_stop_in}/load-"):
        case.job(spark, job_dir).run(stream_df)
    job = case.job(spark, job_dir)
    job.run(stream_df)
    # Spark reprocesses a micro-batch if the job stops just before the checkpoint commit.
    job.apply(
        job.narrow(create_df(spark, rows[1::3] + rows[:200], SCHEMAS[case.source])), 1
    )
    assert job.tables.compact()
    result_df = job.run(landing.deliver(rows[2::3] + rows[-200:]))

    columns, expected = run_sql(odd_dir, case.statement)
    assert_same_rows(collect_sorted_rows(result_df, *columns), expected)


def collect_results_per_batch(
    job: LiveJob, landing: Landing, events: Sequence[Event], *batches: Sequence[int]
) -> list[list[tuple]]:
    """Run the job on each batch of line numbers and return each result without ``log_id``."""
    rows = event_rows(events)
    return [
        collect_sorted_rows(
            job.run(landing.deliver([rows[line_no] for line_no in batch])).drop(
                "log_id"
            )
        )
        for batch in batches
    ]


@pytest.fixture
def landing(spark, tmp_path) -> Landing:
    return Landing(spark, tmp_path)


def test_fight_transitions_from_open_to_finished_to_abandoned(spark, landing, tmp_path):
    job = LiveEncounters(spark, str(tmp_path / "job"))
    assert collect_results_per_batch(
        job, landing, [start(0), start(4, "Abbot"), end(9)], [0], [2], [1]
    ) == [
        [(0, "Warden", "open", None, None)],
        [(0, "Warden", "finished", 2, 9)],
        [(0, "Warden", "abandoned", None, None), (1, "Abbot", "finished", 2, 5)],
    ]


def test_late_marker_reassigns_rows_to_another_fight(spark, landing, tmp_path):
    job = LiveMeters(spark, str(tmp_path / "job"))
    assert collect_results_per_batch(
        job, landing, [start(0), start(6), hit(7), end(10)], [0, 2], [3], [1]
    ) == [
        [(0, "Damage", "Ana-Realm", 100, None)],
        [(0, "Damage", "Ana-Realm", 100, 10.0)],
        [(1, "Damage", "Ana-Realm", 100, 25.0)],
    ]


def test_late_cast_retracts_invalidated_pattern(spark, landing, tmp_path):
    job = LiveRotations(spark, str(tmp_path / "job"))
    on_time_lines = [line_no for line_no in range(10) if line_no != 4]
    assert collect_results_per_batch(
        job, landing, casting("AAABAAAA"), on_time_lines, [4]
    ) == [
        [(0, "Ana-Realm", 2, "A > A", 6)],
        [],
    ]


def test_late_hit_merges_two_sessions(spark, landing, tmp_path):
    job = CombatSessions(spark, str(tmp_path / "job"))
    assert collect_results_per_batch(
        job, landing, [hit(0), hit(10), hit(20), hit(30.001)], [0, 2], [1, 3]
    ) == [
        [(at(0), at(0), 1, 100), (at(20), at(20), 1, 100)],
        [(at(0), at(20), 3, 300), (at(30.001), at(30.001), 1, 100)],
    ]


def test_batch_recomputes_only_affected_fights(spark, landing, tmp_path):
    job = LiveMeters(spark, str(tmp_path / "job"))
    collect_results_per_batch(
        job, landing, [start(0), hit(1), end(2)] * 3, [0, 1, 2, 3, 5, 6, 7, 8], [4]
    )
    (second_load,) = (tmp_path / "job" / "meters").glob("load-000001-*")
    assert set(pq.read_table(second_load)["start_line"].to_pylist()) == {3}


def test_long_fight_is_recomputed_per_page_until_its_boundaries_change(
    either_spark, tmp_path
):
    job = LiveMeters(either_spark, str(tmp_path / "job"))
    events = [
        start(0),
        *[hit(1, amount=1)] * 1_499,
        end(10),
        *[hit(11, amount=1)] * 1_600,
    ]
    late_lines, end_lines = [1_100, 3_100], [1_500]
    on_time_lines = sorted(set(range(len(events))) - {*late_lines, *end_lines, 5})
    assert collect_results_per_batch(
        job,
        Landing(either_spark, tmp_path),
        events,
        on_time_lines,
        late_lines,
        end_lines,
        [5, 6],
    ) == [
        [(0, "Damage", "Ana-Realm", 3_096, None)],
        [(0, "Damage", "Ana-Realm", 3_098, None)],
        [(0, "Damage", "Ana-Realm", 1_498, 149.8)],
        [(0, "Damage", "Ana-Realm", 1_499, 149.9)],
    ]
    (second_load,) = (tmp_path / "job" / "meters").glob("load-000001-*")
    assert sorted(pq.read_table(second_load)["page"].to_pylist()) == [1, 3]


def test_late_cast_in_long_fight_recomputes_only_affected_block(
    spark, landing, tmp_path
):
    job = LiveRotations(spark, str(tmp_path / "job"), block_pages=1)
    events = casting(random.Random(1).choices("AB", [5, 1], k=80))
    rows = [(1, line_no**2 * 7, *values) for _, line_no, *values in event_rows(events)]
    job.run(landing.deliver(rows[:20] + rows[21:]))
    result_df = job.run(landing.deliver(rows[20:21]))
    expected_df = find_frequent_ngrams(SpellSequences(create_combat_log(spark, events)))
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        expected_df, *result_df.columns
    )
    (second_load,) = (tmp_path / "job" / "rotations").glob("load-000001-*")
    assert set(pq.read_table(second_load)["page"].to_pylist()) == {2}


def test_running_job_compacts_between_batches(spark, landing, tmp_path):
    job = LiveRotations(spark, str(tmp_path / "job"))
    rows = event_rows(casting("A" * 7))
    for batch_rows in (rows[:3], rows[3:6], rows[5:]):
        stream_df = landing.deliver(batch_rows, files_per_batch=1)
    query = job.start(stream_df, every="1 second", compact_every=2)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(job.result(), "pattern", "support") == [("A > A", 6)]
    assert list((tmp_path / "job" / "journal" / "events").glob("base-000001-*"))


def test_each_file_is_reported_exactly_once_regardless_of_age(spark, tmp_path):
    job = FileReports(spark, str(tmp_path / "job"))
    logs_dir = write_logs(tmp_path / "logs", {1: casting("AB"), 2: ["no markers"]})
    job.run(watch_log_files(spark, logs_dir))
    write_logs(tmp_path / "logs", {3: casting("ABC")})
    os.utime(tmp_path / "logs" / "3.log", (10**9, 10**9))
    with stopping_at("reports/load-"):
        job.run(watch_log_files(spark, logs_dir))
    reports_df = job.run(watch_log_files(spark, logs_dir))
    assert collect_sorted_rows(reports_df) == [
        (1, "Warden", 3, 1, 200, None),
        (3, "Warden", 4, 1, 300, None),
    ]


def test_replay_runs_multiple_batches_and_stores_each_line_exactly_once(
    spark, odd_dir, tmp_path
):
    job = LineIngest(spark, str(tmp_path))
    events_df = job.replay(odd_dir, "log_lines")
    stored_keys = [
        row[:2]
        for df in (events_df, job.store.quarantine())
        for row in collect_sorted_rows(df)
    ]
    assert job.store.last_load() == 2
    assert sorted(stored_keys) == sorted(
        {row[:2] for row in odd_archive.tables()["log_lines"]}
    )


def test_multi_file_table_is_replayed_in_place_without_modification(spark, tmp_path):
    table_dir = tmp_path / "combat_events.parquet"
    table_dir.mkdir()
    for row in event_rows([hit(0)] * 6):
        pq.write_table(
            arrow_table([row], SCHEMAS["combat_events"]),
            table_dir / f"{row[1]}.parquet",
        )
    job = LiveTimeline(spark, str(tmp_path / "job"))
    assert collect_sorted_rows(job.replay(str(tmp_path), "combat_events")) == [
        (1, "Damage", at(0), 6, 600)
    ]
    assert job.table.last_load() == 2
    assert len(list(table_dir.iterdir())) == 6
