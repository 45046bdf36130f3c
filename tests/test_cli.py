"""End-to-end CLI tests, from argument parsing to written output."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from raidmeter.cli import main
from raidmeter.jobs.merge_uploads import MergedLogs
from raidmeter.jobs.meter_refresh import DamageMeters
from raidmeter.plans.catalog import QUERIES
from raidmeter.sources import outputs
from raidmeter.sources.event_store import EventStore
from raidmeter.sources.tables import read_table, table_path
from raidmeter.streaming.fights import LiveMeters
from raidmeter.streaming.lines import FileReports, LineIngest, TermCounts
from tests.support import (
    at,
    casting,
    event_rows,
    read_output_lines,
    render,
    collect_sorted_rows,
    write_archive,
    write_logs,
)

FIGHT_EVENTS = casting("A" * 7)


@pytest.fixture(scope="module")
def archive(tmp_path_factory) -> str:
    return write_archive(
        tmp_path_factory.mktemp("archive"),
        combat_events=event_rows(FIGHT_EVENTS),
        log_lines=[
            (1, line_no, render(event), at(9))
            for line_no, event in enumerate(FIGHT_EVENTS)
        ],
        log_files=[(1, 1, "log.txt", None, at(9), "a\nb")],
        search_terms=[(1, "Ana")],
    )


@pytest.fixture(scope="module")
def logs(tmp_path_factory) -> str:
    return write_logs(tmp_path_factory.mktemp("logs"), {5: FIGHT_EVENTS})


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


def create_landing_dir(archive_dir: str, table_name: str, parent_dir: Path) -> str:
    landing_dir = parent_dir / table_name
    landing_dir.mkdir()
    pq.write_table(
        pq.read_table(table_path(archive_dir, table_name)), landing_dir / "0.parquet"
    )
    return str(landing_dir)


def test_list_describes_every_query(capsys):
    main(["list"])
    entries = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, description in entries if description.endswith(".")] == list(
        QUERIES
    )


def test_rejects_unknown_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "anywhere"])
    assert "invalid choice" in capsys.readouterr().err


def test_query_outputs_to_stdout_parquet_or_csv(spark, archive, out, capsys):
    main(["query", "line_counts", archive])
    assert "|Ana |7 " in capsys.readouterr().out
    main(["query", "line_counts", archive, "--output", out])
    assert collect_sorted_rows(outputs.read_parquet(spark, out)) == [(1, "Ana", 7, 1)]
    main(
        [
            "query",
            "line_counts",
            archive,
            "--output",
            out,
            "--csv",
            "--sep",
            ";",
            "--no-header",
        ]
    )
    assert read_output_lines(spark, Path(out)) == ["1;Ana;7;1"]


def test_csv_and_text_reports(spark, logs, out):
    options = [
        "--player",
        "Ana-Realm",
        "--year",
        "2023",
        "--no-header",
        "--single-file",
    ]
    main(["csv-report", logs, out, *options])
    main(["text-report", logs, out, *options])
    first_lines = {
        path.name: read_output_lines(spark, path)[:1] for path in Path(out).iterdir()
    }
    assert first_lines == {
        "files": [f"5,file:{logs}/5.log"],
        "line_counts": ["5,7,0"],
        "fights": ["5,Warden,8,0,8"],
        "preview": ["5,1,2023-12-16T20:00:01.000000,SPELL_DAMAGE,Ana-Realm,A,100"],
        "damage_ranking": ["(Ana-Realm,87.5)"],
        "heal_ranking": [],
        "ranking_index": ["Damage,5,1,1"],
        "damage_timeline": ["5,2023-12-16T20:00:01.000000,0,100"],
        "heal_timeline": [],
        "first_fights": ["5,0,8,Warden,8"],
        "totals": ["5,Damage,Ana-Realm,Warden,0,8,8,700"],
        "rotations": ["5,2,A > A,6,0,2"],
        "sequences": ["5,7,2"],
    }


def test_ingestion_jobs(spark, archive, logs, out):
    main(["ingest", logs, f"{out}/store", "--fields", "10", "6", "2", "25"])
    main(["merge-uploads", archive, f"{out}/merged", "--compact"])
    main(
        [
            "refresh-meters",
            archive,
            f"{out}/meters",
            "--until",
            "2024-01-15",
            "--compact",
        ]
    )
    events_df = EventStore(spark, f"{out}/store", "file_id").events()
    assert collect_sorted_rows(events_df.where("line_no = 1"), "actor", "spell") == [
        ("A", "Ana-Realm")
    ]
    assert collect_sorted_rows(MergedLogs(spark, f"{out}/merged").lines(), "line") == [
        ("a",),
        ("b",),
    ]
    assert collect_sorted_rows(
        DamageMeters(spark, f"{out}/meters").result(), "total"
    ) == [(700,)]


def test_archive_reports(spark, archive, out):
    main(["rankings", archive, out])
    main(["archive-report", archive, out])
    assert read_output_lines(spark, Path(out, "damage_ranking")) == ["(Ana-Realm,87.5)"]
    assert collect_sorted_rows(
        outputs.read_parquet(spark, f"{out}/leaderboards"), "rate"
    ) == [(87.5,)]


def test_streaming_jobs(spark, archive, logs, out, tmp_path):
    events_dir, lines_dir = (
        create_landing_dir(archive, table, tmp_path)
        for table in ("combat_events", "log_lines")
    )
    main(["watch-events", "meters", events_dir, f"{out}/meters", "--compact"])
    main(["watch-lines", lines_dir, f"{out}/lines"])
    main(
        ["watch-terms", lines_dir, table_path(archive, "search_terms"), f"{out}/terms"]
    )
    main(["watch-files", logs, f"{out}/files"])
    terms_df = read_table(spark, archive, "search_terms")
    assert collect_sorted_rows(LiveMeters(spark, f"{out}/meters").result(), "rate") == [
        (87.5,)
    ]
    assert LineIngest(spark, f"{out}/lines").result().count() == len(FIGHT_EVENTS)
    assert collect_sorted_rows(
        TermCounts(spark, f"{out}/terms", terms_df).result(), "n_lines"
    ) == [(7,)]
    assert collect_sorted_rows(
        FileReports(spark, f"{out}/files").result(), "damage"
    ) == [(700,)]


def test_audit_split_and_merge_jobs(spark, archive, out):
    main(["audit-rankings", archive, out])
    main(["split-logs", archive, f"{out}/logs"])
    main(["merge-recordings", archive, out])
    assert outputs.read_parquet(spark, f"{out}/entries").isEmpty()
    assert len(list(Path(out, "logs").glob("*/log_id=1/start_line=0/part-*"))) == 1
    assert outputs.read_parquet(spark, f"{out}/events").count() == 7
