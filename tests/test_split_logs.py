"""Test splitting logs into files. The edge-case and malformed lines are synthetic."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from raidmeter.functions.kinds import is_marker
from raidmeter.jobs import split_logs
from raidmeter.log_format import LogFormat
from raidmeter.operators.encounters import markers
from raidmeter.operators.parsing import select_lines_with_date_context, parse_events
from raidmeter.plans.catalog import QUERIES
from raidmeter.sources.tables import SCHEMAS
from tests.support import at, end, create_df, hit, render, collect_sorted_rows, start
from tests.test_physical_plans import executed_plans


def test_lines_are_scanned_twice_and_small_files_are_not_copied(spark, odd_dir):
    split = QUERIES["split_logs_by_encounter"]
    plans = executed_plans(spark, lambda: split(spark, odd_dir).collect())
    assert sum("log_lines.parquet" in plan for plan in plans) == 2
    assert "Scan binaryFile" in plans[-1]


@pytest.mark.parametrize("year, n_leap_day_markers", [(2000, 0), (2003, 1)])
def test_marker_timestamps_from_filtered_lines_match_full_log(
    either_spark, year, n_leap_day_markers
):
    december_line = render(hit(0)._replace(ts=datetime(2003, 12, 31)))
    leap_day_marker = render(end(0)._replace(ts=datetime(2004, 2, 29)))
    start_marker = render(start(0)._replace(ts=datetime(2004, 1, 2)))
    undated_lines = [None, "", "13/1 10:00:00.000  X", "ENCOUNTER_END"]
    raw_lines = [
        *undated_lines,
        december_line,
        start_marker,
        start_marker,
        leap_day_marker,
    ]
    rows = [
        (log_id, 30 * i, line, at(0))
        for log_id in (1, None)
        for i, line in enumerate(raw_lines)
    ]
    lines_df = create_df(
        either_spark,
        [*rows, *rows, (1, None, start_marker, at(0))],
        SCHEMAS["log_lines"],
    )
    expected_df, actual_df = (
        markers(parse_events(source, LogFormat(year=year))).distinct()
        for source in (
            lines_df,
            select_lines_with_date_context(lines_df, is_marker("line")),
        )
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)
    assert actual_df.where("log_id = 1 AND kind = 'end'").count() == n_leap_day_markers


def test_small_and_large_files_round_trip_byte_for_byte(either_spark, tmp_path):
    edge_cases = [
        b"",
        "\ufeffÜnï\u2028\u0085".encode(),
        b"cut \xe2\x82",
        b"\xff\x00",
        b"",
        b"x" * 200,
    ]
    start_marker = render(start(0)).encode()
    end_marker = render(end(1)).encode()
    logs = {
        1: [start_marker, *edge_cases, end_marker],
        2: [start_marker, *edge_cases * 200, end_marker],
    }
    rows = [
        (log_id, line_no, line.hex())
        for log_id, lines in logs.items()
        for line_no, line in enumerate(lines)
    ]
    hex_df = create_df(
        either_spark, rows * 2, "log_id BIGINT, line_no BIGINT, line STRING"
    )
    output_dir = f"{tmp_path}/split logs"
    split_logs.run(hex_df.withColumn("line", F.expr("string(unhex(line))")), output_dir)
    actual_df = split_logs.read(either_spark, output_dir)
    assert (
        collect_sorted_rows(
            actual_df.selectExpr("log_id", "position", "lower(hex(line))")
        )
        == rows
    )
