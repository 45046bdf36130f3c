"""Merge extended, duplicate and truncated uploads of a log into one row per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raidmeter.scaling.ordered import top_n_per_group
from raidmeter.scaling.tails import Tails
from raidmeter.sources.load_tables import LoadTable
from raidmeter.sources.log_folder import explode_lines

_SCHEMA = "log_id BIGINT, line_no BIGINT, line STRING, file_id BIGINT, uploaded_at TIMESTAMP_NTZ"


def _deduplicate_lines(versions: DataFrame, *tie_breakers: str) -> DataFrame:
    """Keep each line's longest version, breaking ties by earliest upload, regardless of load order."""
    order_by = [F.length("line").desc(), "uploaded_at", "file_id", *tie_breakers]
    return top_n_per_group(versions, ["log_id", "line_no"], order_by, 1).drop("rank")


class MergedLogs:
    """A persisted table with the most complete version of each log line seen so far."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = LoadTable(
            spark, path, _SCHEMA, _deduplicate_lines, lookup=["log_id"]
        )

    def load(self, uploads: DataFrame) -> None:
        """Upsert lines that are new or supersede the stored version, without rewriting other rows."""
        existing = self.table.read(Tails.whole(uploads).of)
        incoming = explode_lines(
            uploads.select("log_id", "file_id", "uploaded_at", "file_text"), "file_text"
        )
        versions = existing.withColumn("is_new", F.lit(False)).unionByName(
            incoming.withColumn("is_new", F.lit(True))
        )
        upserts = _deduplicate_lines(versions, "is_new").where("is_new").drop("is_new")
        self.table.write(self.table.last_load() + 1, upserts)

    def lines(self) -> DataFrame:
        """Return every merged line with the ``file_id`` of its source upload."""
        return self.table.read().drop("uploaded_at")
