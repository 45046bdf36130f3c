"""Storage for parsed lines: a table of typed events and a quarantine table for rejected lines."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from raidmeter.operators.parsing import EVENT_COLUMNS, rejection_reason
from raidmeter.scaling.repeats import deduplicate_lines
from raidmeter.sources import filesystem
from raidmeter.sources.load_tables import is_replayed_load, read_parquet_folders

_EVENT_FIELDS = (
    "ts TIMESTAMP_NTZ, event_type STRING, actor STRING, target_unit STRING, spell STRING,"
    " amount BIGINT"
)


def select_stored_columns(parsed: DataFrame) -> DataFrame:
    """Project parsed lines to the storage schema, keeping raw text only for rejected lines."""
    raw_line = F.expr("IF(ts IS NULL, line, NULL) AS line")
    return parsed.select(
        "log_id", "line_no", *EVENT_COLUMNS, rejection_reason(), raw_line
    )


def _compute_fingerprint(lines: DataFrame) -> Row:
    """Return the distinct line count and an order-independent checksum of the stored columns."""
    content_hash = f"IF(reason IS NULL, xxhash64({', '.join(EVENT_COLUMNS)}), xxhash64(reason, line))"
    hashed = deduplicate_lines(
        lines.selectExpr("log_id", "line_no", f"{content_hash} AS content")
    )
    return hashed.selectExpr(
        "count(*)", "bit_xor(xxhash64(log_id, line_no, content))"
    ).first()


class EventStore:
    """The event, quarantine and finished-log tables, with ``key`` as their log id column.

    Each load populates all three in a single write, so its lines are parsed once and committed
    atomically.
    """

    def __init__(self, spark: SparkSession, path: str, key: str = "log_id"):
        self._spark = spark
        self._path = path
        self._key = key

    def last_load(self) -> int:
        """Return the id of the last committed load, or -1 if there is none."""
        return max(
            filesystem.list_committed_folders(self._spark, self._path, "load"),
            default=-1,
        )

    def write(
        self, load_id: int, lines: DataFrame, finished: DataFrame | None = None
    ) -> None:
        """Write a load of deduplicated ``lines`` in the storage schema, unless already committed.

        ``finished`` contains the ``log_id`` of each log that this load completes.
        """
        if is_replayed_load(load_id, self.last_load()):
            return
        routed = lines.selectExpr(
            "*", "IF(reason IS NULL, 'events', 'quarantine') AS table"
        )
        if finished is not None:
            finished_logs = finished.selectExpr("log_id", "'finished' AS table")
            routed = routed.unionByName(finished_logs, allowMissingColumns=True)
        folder = filesystem.new_attempt_path(self._path, "load", load_id)
        routed.withColumnRenamed("log_id", self._key).write.partitionBy(
            "table"
        ).parquet(folder)
        filesystem.mark_complete(self._spark, folder)

    def events(self) -> DataFrame:
        """Read the typed events."""
        return self._read(
            "events", f"{self._key} BIGINT, line_no BIGINT, {_EVENT_FIELDS}"
        )

    def quarantine(self) -> DataFrame:
        """Read the quarantined lines with their rejection ``reason``."""
        schema = f"{self._key} BIGINT, line_no BIGINT, reason STRING, line STRING"
        return self._read("quarantine", schema)

    def finished(self) -> DataFrame:
        """Read the ids of the fully ingested logs."""
        return self._read("finished", f"{self._key} BIGINT")

    def holds_exactly(self, lines: DataFrame) -> bool:
        """Check that the store matches ``lines`` (in the storage schema), ignoring duplicates."""
        stored = self.events().unionByName(self.quarantine(), allowMissingColumns=True)
        return _compute_fingerprint(
            stored.withColumnRenamed(self._key, "log_id")
        ) == _compute_fingerprint(lines)

    def _read(self, table: str, schema: str) -> DataFrame:
        load_folders = filesystem.list_committed_folders(
            self._spark, self._path, "load"
        ).values()
        table_folders = (f"{load_folder}/table={table}" for load_folder in load_folders)
        existing_folders = [
            folder for folder in table_folders if filesystem.exists(self._spark, folder)
        ]
        return read_parquet_folders(self._spark, existing_folders, schema)
