"""Tests for batch job outputs, idempotency and recovery from interrupted runs."""

from datetime import date, datetime
from itertools import permutations
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from raidmeter.jobs import (
    archive_report,
    csv_report,
    ingest,
    ranking_export,
    text_report,
)
from raidmeter.jobs.merge_uploads import MergedLogs
from raidmeter.jobs.meter_refresh import DamageMeters
from raidmeter.log_format import LogFormat
from raidmeter.plans.lines_sql import ALL_ENCOUNTER_REPORT
from raidmeter.sources import outputs
from raidmeter.sources.event_store import EventStore
from raidmeter.sources.load_tables import LoadTable, upsert_by_key, sum_by_key
from raidmeter.sources.log_folder import read_fields
from raidmeter.sources.tables import SCHEMAS, read_table
from tests.support import (
    at,
    casting,
    create_combat_log,
    end,
    create_df,
    heal,
    hit,
    read_output_lines,
    render,
    collect_sorted_rows,
    sql_rows,
    start,
    stopping_at,
    write_logs,
)

FIGHT_EVENTS = [
    start(0.9),
    heal(1),
    hit(3, "Bo-Realm", 650),
    hit(3.5, amount=1300),
    end(65.1),
]
NULL_AMOUNT_EVENTS = [start(0), hit(1, "Di, the Tall-Realm", None), end(10)]


def test_csv_report_writes_all_outputs(spark, tmp_path):
    log_dir = write_logs(
        tmp_path / "logs",
        {1: ["c0,c1", *FIGHT_EVENTS], 2: NULL_AMOUNT_EVENTS, 3: ["babble"], 4: []},
    )
    recorder_rows = enumerate(["Ana-Realm", None, "", "Bo-Realm"], 1)
    recorders_df = create_df(spark, recorder_rows, "file_id BIGINT, recorded_by STRING")
    csv_report.run(
        spark, log_dir, str(tmp_path), recorders_df, csv=outputs.CsvStyle(header=False)
    )

    def read_output(name: str) -> list[str]:
        return read_output_lines(spark, tmp_path / name)

    assert read_output("damage_ranking") == [
        "(Ana-Realm,20.0)",
        "(Bo-Realm,10.0)",
        "(Di, the Tall-Realm,null)",
    ]
    assert read_output("heal_ranking") == [f"(Cy-Realm,{100 / 65})"]
    assert sorted(read_output("ranking_index")) == [
        "Damage,1,1,2",
        "Damage,2,3,1",
        "Heal,1,1,1",
    ]
    assert (
        min(read_output("preview"))
        == "1,1,2000-12-16T20:00:01.000000,SPELL_HEAL,Cy-Realm,Mend,100"
    )
    assert sorted(read_output("fights")) == ["1,Warden,65,1,5", "2,Warden,10,0,10"]
    assert sorted(read_output("line_counts")) == ["1,1,0", "2,0,0", "3,0,1", "4,0,0"]
    assert read_output("heal_timeline") == ["1,2000-12-16T20:00:01.000000,-2,100"]
    assert collect_sorted_rows(
        spark.sql("SELECT sum(amount) FROM csv_log_encounter_events")
    ) == [(2050,)]


def test_text_report_includes_empty_encounters(spark, tmp_path):
    log_dir = write_logs(
        tmp_path / "logs", {1: casting("BAAAAAAA"), 2: casting(""), 3: [hit(1)]}
    )
    files_df = create_df(
        spark, enumerate(["Ana"] * 3, 1), "file_id BIGINT, recorded_by STRING"
    )
    text_report.run(spark, log_dir, str(tmp_path), files_df)
    assert collect_sorted_rows(text_report.build_overview(files_df, str(tmp_path))) == [
        (1, 0, 9, "Warden", 9, "Ana-Realm", 800, None, None, 8, 2, "A > A", 1),
        (2, 0, 1, "Warden", 1, None, None, None, None, 0, 0, None, None),
        (3, *[None] * 12),
    ]


def test_jobs_tolerate_lines_with_too_many_fields(spark, tmp_path):
    # Synthetic malformed input: a line of only commas, and an event with as many extra fields.
    commas = "," * 100_001
    wide_event = render(hit(1, "Di, the Tall-Realm")) + commas
    log_dir = write_logs(
        tmp_path / "logs", {1: [start(0), commas, wide_event, end(10)]}
    )
    assert read_fields(spark, log_dir).count() == 4
    totals_df = text_report.totals(spark, log_dir)
    assert collect_sorted_rows(totals_df, "actor", "total") == [
        ("Di, the Tall-Realm", 100)
    ]
    rankings_df = csv_report.write_rankings(
        csv_report.read_first_fights(spark, log_dir), str(tmp_path)
    )
    assert collect_sorted_rows(rankings_df, "rate") == [(10.0,)]
    store = ingest.run(spark, log_dir, str(tmp_path / "store"))
    assert collect_sorted_rows(store.quarantine()) == [(1, 1, "malformed head", commas)]


def test_timelines_round_trip_and_are_overwritten_on_rerun(spark, tmp_path):
    for logs, style in (
        ({1: FIGHT_EVENTS, 9: FIGHT_EVENTS}, outputs.DEFAULT_CSV_STYLE),
        (
            {2: NULL_AMOUNT_EVENTS, 1: FIGHT_EVENTS},
            outputs.CsvStyle(sep="\t", single_file=True),
        ),
    ):
        log_dir = write_logs(tmp_path / f"logs-{max(logs)}", logs)
        fights = csv_report.read_first_fights(spark, log_dir)
        csv_report.write_timelines(fights, str(tmp_path), style)

    assert read_output_lines(spark, tmp_path / "damage_timeline") == [
        "file_id\tsecond_ts\toffset_s\ttotal",
        "1\t2000-12-16T20:00:03.000000\t0\t1950",
        "2\t2000-12-16T20:00:01.000000\t0\t",
    ]
    assert collect_sorted_rows(
        csv_report.read_timelines(spark, str(tmp_path), style)
    ) == [
        (1, "Damage", at(3).replace(year=2000), 0, 1950),
        (1, "Heal", at(1).replace(year=2000), -2, 100),
        (2, "Damage", at(1).replace(year=2000), 0, None),
    ]


def test_rankings_preserve_order_across_files(either_spark, tmp_path):
    players = {f" P({i}),é-Realm ": i * 10**8 + 1 for i in range(40, 0, -1)}
    hits = [hit(1, actor, amount) for actor, amount in players.items()]
    ranking_export.run(
        create_combat_log(either_spark, [start(0), *hits, end(3)]), str(tmp_path)
    )
    ranking_df = ranking_export.read(either_spark, str(tmp_path))
    assert collect_sorted_rows(ranking_df, "position", "actor", "rate") == [
        (position, actor, amount / 3)
        for position, (actor, amount) in enumerate(players.items(), 1)
    ]


def test_interrupted_write_preserves_existing_output_and_unrelated_files(
    spark, tmp_path
):
    (tmp_path / "notes.txt").write_text("keep me")
    outputs.write_parquet(spark.range(2), str(tmp_path))
    with stopping_at("edition-"):
        outputs.write_parquet(spark.range(5), str(tmp_path))
    assert collect_sorted_rows(outputs.read_parquet(spark, str(tmp_path))) == [
        (0,),
        (1,),
    ]
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_external_readers_find_current_version_via_pointer_file(spark, tmp_path):
    for n_rows in (3, 4):
        outputs.write_parquet(spark.range(n_rows), str(tmp_path))
    assert len(pq.read_table(tmp_path / (tmp_path / "_CURRENT").read_text())) == 4


def test_ingest_resumes_and_loads_each_file_once(spark, tmp_path):
    log_dir = tmp_path / "raid logs"
    store_dir = str(tmp_path / "store")
    write_logs(log_dir, {1: ["c0,c1", hit(1)], 2: ["", "junk"], 3: [hit(1), hit(1)]})
    with stopping_at("load-000001"):
        ingest.run(spark, str(log_dir), store_dir, files_per_load=2)
    ingest.run(spark, write_logs(log_dir, {0: [hit(2)]}), store_dir, files_per_load=2)
    store = ingest.run(spark, str(log_dir), store_dir)

    assert store.last_load() == 1
    assert collect_sorted_rows(store.events(), "file_id", "line_no") == [
        (0, 0),
        (1, 1),
        (3, 0),
        (3, 1),
    ]
    assert collect_sorted_rows(store.quarantine()) == [
        (1, 0, "header", "c0,c1"),
        (2, 0, "blank", ""),
        (2, 1, "malformed head", "junk"),
    ]


def test_ingest_lists_folder_once_and_reads_files_by_path(spark, tmp_path):
    log_dir = write_logs(tmp_path / "logs", {1: [hit(1)], 2: [hit(2)]})
    with (
        mock.patch.object(
            ingest, "list_files", wraps=ingest.list_files
        ) as list_files_spy,
        mock.patch.object(
            ingest, "read_lines", wraps=ingest.read_lines
        ) as read_lines_spy,
    ):
        ingest.run(spark, log_dir, str(tmp_path / "store"), files_per_load=1)
    opened_files = [
        [Path(path).name for path in call.args[1]]
        for call in read_lines_spy.call_args_list
    ]
    assert (list_files_spy.call_count, opened_files) == (1, [["1.log"], ["2.log"]])


@pytest.mark.parametrize("order", list(permutations(range(3)))[::2])
def test_upload_merge_is_order_independent(spark, tmp_path, order):
    texts = ["a\nbr", "a\nbroken\n\nc", "a\nbroken"]
    merged = MergedLogs(spark, str(tmp_path))

    def load_upload(file_id: int) -> None:
        upload = (file_id, 7, "log.txt", None, at(file_id), texts[file_id])
        merged.load(create_df(spark, [upload], SCHEMAS["log_files"]))

    load_upload(order[0])
    with stopping_at("load-"):
        load_upload(order[1])
    assert collect_sorted_rows(merged.lines().select("file_id").distinct()) == [
        (order[0],)
    ]
    for file_id in order:
        load_upload(file_id)
    expected = [(7, 0, "a", 0), (7, 1, "broken", 1), (7, 2, "", 1), (7, 3, "c", 1)]
    assert collect_sorted_rows(merged.lines()) == expected


def test_archive_report_writes_only_missing_outputs_on_resume(spark, odd_dir, tmp_path):
    lines_df = read_table(spark, odd_dir, "log_lines")
    with stopping_at("timelines/"):
        archive_report.run(lines_df, str(tmp_path))
    overview_df = archive_report.run(lines_df, str(tmp_path))

    assert collect_sorted_rows(overview_df) == sql_rows(odd_dir, ALL_ENCOUNTER_REPORT)
    write_attempts = {
        path.name: len(list(path.glob("*-*"))) for path in tmp_path.iterdir()
    }
    assert write_attempts == {
        **dict.fromkeys(["parsed", *archive_report.TABLES], 1),
        "timelines": 2,
    }
    store = EventStore(spark, str(tmp_path / "parsed"))
    assert (
        store.events().count() + store.quarantine().count()
        == lines_df.distinct().count()
    )


def test_archive_report_rejects_rerun_with_different_input_or_format(spark, tmp_path):
    rows = [
        (1, line_no, render(event), at(0)) for line_no, event in enumerate(FIGHT_EVENTS)
    ]
    lines_df = create_df(spark, rows, SCHEMAS["log_lines"])
    archive_report.run(lines_df, str(tmp_path))
    with pytest.raises(ValueError, match="another input"):
        archive_report.run(lines_df.where("line_no != 2"), str(tmp_path))
    with pytest.raises(ValueError, match="another input"):
        archive_report.run(lines_df, str(tmp_path), LogFormat(year=2023))


def test_refresh_does_not_commit_incomplete_month_by_default(spark, tmp_path):
    arrivals = [(0, start(0), 1), (1, hit(1, amount=10), 1), (9, end(9), 1)]
    arrivals += [(2, hit(2, amount=5), 1), (10, hit(20), 2)]
    rows = [
        (1, line_no, *event, datetime(2024, month, 9))
        for line_no, event, month in arrivals
    ]
    meters = DamageMeters(spark, str(tmp_path))
    for n_rows in (3, 5):
        meters.refresh(create_df(spark, rows[:n_rows], SCHEMAS["combat_events"]))
    assert collect_sorted_rows(meters.result(), "total") == [(15,)]


def test_late_arriving_rows_insert_update_and_delete_stored_meters(spark, tmp_path):
    arrivals = [
        (0, start(0), 1),
        (1, hit(1), 1),
        (9, end(9), 2),
        (5, hit(5, amount=7), 3),
        (3, start(3), 4),
    ]
    rows = [
        (1, line_no, *event, datetime(2024, month, 9))
        for line_no, event, month in arrivals
    ]
    events_df = create_df(spark, rows * 2, SCHEMAS["combat_events"])

    def refresh_and_collect(until_month: int) -> list[tuple]:
        meters = DamageMeters(spark, str(tmp_path))
        meters.refresh(events_df, until=date(2024, until_month, 1))
        assert meters.last_month() == date(2024, until_month - 1, 1)
        return collect_sorted_rows(meters.result(), "start_line", "total", "last_load")

    assert refresh_and_collect(2) == []
    assert refresh_and_collect(3) == [(0, 100, date(2024, 2, 1))]
    with stopping_at("meters/load-"):
        refresh_and_collect(4)
    assert (
        refresh_and_collect(4) == refresh_and_collect(4) == [(0, 107, date(2024, 3, 1))]
    )
    assert refresh_and_collect(5) == [(3, 7, date(2024, 4, 1))]


def test_refresh_writes_one_load_per_month_regardless_of_row_content(spark, tmp_path):
    arrivals = [
        (9, end(9, None), 4),
        (0, start(0, None), 1),
        (1, hit(1, amount=None), 1),
    ]
    arrivals += [(2, heal(2), 2), (3, hit(3, None), 4), (4, hit(4, "Bo-Realm"), 5)]
    rows = [
        (1, line_no, *event, datetime(2024, month, 1))
        for line_no, event, month in arrivals
    ]
    rows += [(1, 5, *hit(5, amount=None), datetime(2024, 1, 31, 23, 59, 59, 999_999))]
    events_df = create_df(spark, rows * 2, SCHEMAS["combat_events"])
    meters = DamageMeters(spark, str(tmp_path))
    meters.refresh(events_df.limit(0))
    assert meters.last_month() is None
    with stopping_at("journal/markers/load-202404"):
        meters.refresh(events_df, until=date.max)
    meters.refresh(events_df, until=date.max)

    load_ids = sorted(
        path.name.split("-")[1] for path in tmp_path.glob("meters/load-*")
    )
    assert load_ids == ["202401", "202402", "202404", "202405"]
    assert collect_sorted_rows(meters.result()) == [
        (1, 0, "Ana-Realm", 2, None, date(2024, 4, 1)),
        (1, 0, "Bo-Realm", 1, 100, date(2024, 5, 1)),
    ]


@pytest.mark.parametrize(
    ("fold", "expected"),
    [
        (None, [(1, 10), (1, 11), (1, 12), (2, 20)]),
        (sum_by_key("key"), [(1, 33), (2, 20)]),
        (upsert_by_key("key"), [(1, 12), (2, 20)]),
    ],
)
def test_compaction_preserves_table_contents(spark, tmp_path, fold, expected):
    schema = "key BIGINT, value BIGINT"
    table = LoadTable(spark, str(tmp_path), schema, fold)
    table.write(0, create_df(spark, [(1, 10), (2, 20)], schema))
    table.write(1, create_df(spark, [(1, 11)], schema))
    obsolete_dirs = table.compact()
    table.write(1, create_df(spark, [(1, 99)], schema))
    table.write(2, create_df(spark, [(1, 12)], schema))

    assert collect_sorted_rows(table.read(), "key", "value") == expected
    assert [Path(folder).name[:11] for folder in obsolete_dirs] == [
        "load-000000",
        "load-000001",
    ]
    assert not any(
        Path(folder).name in path
        for folder in obsolete_dirs
        for path in table.read().inputFiles()
    )


def test_load_table_rejects_out_of_order_load_ids(spark, tmp_path):
    table = LoadTable(spark, str(tmp_path), "id BIGINT")
    table.write(5, spark.range(1))
    with pytest.raises(ValueError, match="load 0 comes after load 5"):
        table.write(0, spark.range(1))
