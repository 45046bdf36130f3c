"""Test helpers for building small combat logs and comparing results."""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from typing import NamedTuple
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from raidmeter.operators.combat_log import CombatLog
from raidmeter.sources import filesystem, outputs
from raidmeter.sources.tables import SCHEMAS, table_path

BASE_TS = datetime(2023, 12, 16, 20)

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}


class Event(NamedTuple):
    """A combat event that has not yet been assigned a log ID or line number."""

    ts: datetime
    event_type: str
    actor: str | None = None
    target_unit: str | None = None
    spell: str | None = None
    amount: int | None = None


def at(seconds: float) -> datetime:
    return BASE_TS + timedelta(seconds=seconds)


def start(seconds: float, boss: str | None = "Warden") -> Event:
    return Event(at(seconds), "ENCOUNTER_START", boss)


def end(seconds: float, boss: str | None = "Warden") -> Event:
    return Event(at(seconds), "ENCOUNTER_END", boss)


def hit(
    seconds: float, actor="Ana-Realm", amount=100, spell="Strike", target=None
) -> Event:
    return Event(at(seconds), "SPELL_DAMAGE", actor, target, spell, amount)


def heal(
    seconds: float, actor="Cy-Realm", amount=100, spell="Mend", target=None
) -> Event:
    return Event(at(seconds), "SPELL_HEAL", actor, target, spell, amount)


def casting(spells: Sequence[str], actor: str = "Ana-Realm") -> list[Event]:
    """Build an encounter in which one actor casts the given spells, one per second."""
    casts = [hit(second, actor, spell=spell) for second, spell in enumerate(spells, 1)]
    return [start(0), *casts, end(len(casts) + 1)]


def event_rows(*logs: Sequence[Event]) -> list[tuple]:
    """Build ``combat_events`` rows with no arrival delay. Log IDs start at 1, line numbers at 0."""
    return [
        (log_id, line_no, *event, event.ts)
        for log_id, events in enumerate(logs, 1)
        for line_no, event in enumerate(events)
    ]


def render(event: Event) -> str:
    """Format an event as a raw log line."""
    fields = [""] * 26
    timestamp = (
        f"{event.ts.month}/{event.ts.day} {event.ts.time().isoformat('milliseconds')}"
    )
    fields[0] = f"{timestamp}  {event.event_type}"
    for index, name in ((2, event.actor), (6, event.target_unit), (10, event.spell)):
        fields[index] = "" if name is None else f'"{name}"'
    fields[25] = "" if event.amount is None else str(event.amount)
    return ",".join(fields)


def write_logs(log_dir: Path, logs: dict[int, Sequence[Event | str]]) -> str:
    """Write each log, given as events or raw lines, to ``<id>.log``."""
    log_dir.mkdir(exist_ok=True)
    for file_id, entries in logs.items():
        lines = (
            entry if isinstance(entry, str) else render(entry) for entry in entries
        )
        (log_dir / f"{file_id}.log").write_text(
            "".join(f"{line}\n" for line in lines), "utf-8"
        )
    return str(log_dir)


def arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    columns = [column.split() for column in schema.split(",")]
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[sql_type]) for name, sql_type in columns
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def create_combat_log(spark: SparkSession, *logs: Sequence[Event]) -> CombatLog:
    return CombatLog(create_df(spark, event_rows(*logs), SCHEMAS["combat_events"]))


def write_archive(data_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write every archive table as Parquet; omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        table = arrow_table(tables.get(name, []), schema)
        pq.write_table(table, table_path(str(data_dir), name), row_group_size=700)
    return str(data_dir)


def read_output_lines(spark: SparkSession, path: Path) -> list[str]:
    """Return the lines of a text or CSV output, reading part files in filename order."""
    parts = sorted(
        Path(
            outputs.get_latest_version_path(spark, str(path)).removeprefix("file:")
        ).glob("part-*")
    )
    return [line for part in parts for line in part.read_text("utf-8").splitlines()]


@contextmanager
def stopping_at(part_of_path: str) -> Iterator[None]:
    """Fail the enclosed job after it writes a matching directory but before it marks it complete."""
    original_mark_complete = filesystem.mark_complete

    def fail_or_mark_complete(spark: SparkSession, path: str) -> None:
        if part_of_path in path:
            Path(path, "_SUCCESS").unlink()
            raise InterruptedError("stopped by the test")
        original_mark_complete(spark, path)

    expect_failure = pytest.raises(
        (InterruptedError, StreamingQueryException), match="by the test"
    )
    with mock.patch.object(
        filesystem, "mark_complete", fail_or_mark_complete
    ), expect_failure:
        yield


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows with nulls first. Floats only break ties, since they may differ by rounding."""

    def sort_key(row: tuple) -> tuple[list, list]:
        exact_key = [
            (value is not None, 0 if isinstance(value, float) else value)
            for value in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only the given columns."""
    selected_df = df.select(*columns) if columns else df
    return sort_rows(
        zip(*(column.to_pylist() for column in selected_df.toArrow().columns))
    )


def run_sql(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a SQL statement over an archive in DuckDB and return the column names and sorted rows."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'")
    result = connection.sql(statement)
    return list(result.columns), sort_rows(result.fetchall())


def sql_rows(data_dir: str, statement: str) -> list[tuple]:
    return run_sql(data_dir, statement)[1]


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    """Assert that two sorted lists of rows are equal, within floating-point tolerance."""

    def values_match(actual_value: object, expected_value: object) -> bool:
        if isinstance(actual_value, float) and expected_value is not None:
            return math.isclose(
                actual_value, expected_value, rel_tol=1e-9, abs_tol=1e-9
            )
        return actual_value == expected_value

    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
