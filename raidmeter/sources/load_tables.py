"""Incrementally loaded, merge-on-read Parquet tables.

Each load writes only its changes to its own folder and becomes visible once that is committed.
Replaying the latest load is a no-op, so a job can be rerun after failing at any point,
and readers never see a partial load. Reads merge the changes into the table's current state.
"""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from raidmeter.scaling.joins import Reducer, isin_integers
from raidmeter.sources import filesystem

MergeStrategy = Callable[[DataFrame], DataFrame]

# Parquet can only skip whole pages, so the page size is the minimum a lookup reads from a file.
_LOOKUP_PAGE_ROWS = 512


def read_parquet_folders(
    spark: SparkSession, folders: Sequence[str], schema: str
) -> DataFrame:
    """Read the given Parquet folders, returning an empty DataFrame if there are none."""
    if not folders:
        return (
            spark.range(1)
            .selectExpr(f"inline(CAST(NULL AS ARRAY<STRUCT<{schema}>>))")
            .limit(0)
        )
    return spark.read.schema(schema).parquet(*folders)


def is_replayed_load(load_id: int, last_load_id: int) -> bool:
    """Return whether this is a replay of the last committed load, as happens after a restart.

    An earlier ID raises an error: the numbering was reset, and skipping the load would lose data.
    """
    if load_id < last_load_id:
        raise ValueError(
            f"load {load_id} comes after load {last_load_id}; was a checkpoint lost?"
        )
    return load_id == last_load_id


def sum_by_key(*keys: str) -> MergeStrategy:
    """Return a merge strategy for additive loads that sums all value columns per key."""

    def merge(changes: DataFrame) -> DataFrame:
        value_cols = [
            name
            for name in changes.columns
            if name not in (*keys, "load", "is_deletion")
        ]
        return changes.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in value_cols)
        )

    return merge


def upsert_by_key(*keys: str) -> MergeStrategy:
    """Return a merge strategy that replaces all rows of a key with those from its latest load."""

    def merge(changes: DataFrame) -> DataFrame:
        latest_loads = changes.groupBy(*keys).agg(F.max("load").alias("load"))
        return changes.where("is_deletion IS NULL").join(
            latest_loads, [*keys, "load"], "left_semi"
        )

    return merge


class LoadTable:
    """A single-writer table at ``path``. It is append-only unless ``merge_strategy`` is given.

    Files are sorted by the ``lookup`` columns to enable data skipping for filters on them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge_strategy: MergeStrategy | None = None,
        lookup: Sequence[str] = (),
    ):
        self._spark = spark
        self._path = path
        self._stored_schema = f"{schema}, load BIGINT, is_deletion BOOLEAN"
        self._fold = merge_strategy
        self._lookup = lookup

    def last_load(self) -> int:
        """Return the ID of the last committed load, or -1 if there is none."""
        return max([*self._folders("load"), *self._folders("base")], default=-1)

    def write(
        self, load_id: int, df: DataFrame, deleted: DataFrame | None = None
    ) -> None:
        """Write a load unless it is already committed. Load IDs must be increasing.

        ``deleted`` holds keys whose earlier rows are deleted even if ``df`` has no rows for them.
        """
        if is_replayed_load(load_id, self.last_load()):
            return
        if deleted is not None:
            tombstones = deleted.selectExpr("*", "true AS is_deletion")
            df = df.unionByName(tombstones, allowMissingColumns=True)
        self._store("load", load_id, df.selectExpr("*", f"{load_id:d}L AS load"))

    def read(self, key_filter: Reducer | None = None) -> DataFrame:
        """Return the table's current rows, optionally applying ``key_filter`` before the merge."""
        changes = self._stored()
        if key_filter:
            changes = key_filter(changes)
        return (self._fold(changes) if self._fold else changes).drop(
            "load", "is_deletion"
        )

    def appended(self, load_ids: Collection[int] | None = None) -> DataFrame:
        """Read some or all loads of an append-only table, including the ``load`` column."""
        df = self._stored(load_ids).drop("is_deletion")
        return df if load_ids is None else df.where(isin_integers("load", load_ids))

    def compact(self) -> list[str]:
        """Merge all loads into one folder and return the obsolete folders."""
        last_load_id = self.last_load()
        if len(self._needed()) > 1:
            self._store("base", last_load_id, self._merged(last_load_id))
        folders = [*self._folders("base").values(), *self._folders("load").values()]
        return sorted(set(folders) - set(self._needed()))

    def _merged(self, last_load_id: int) -> DataFrame:
        if self._fold:
            df = self.read().selectExpr("*", f"{last_load_id:d}L AS load")
            return df.repartitionByRange(*self._lookup) if self._lookup else df
        # Range-partition by load so that reads of specific loads can still skip the other files.
        return self.appended().repartitionByRange("load", *self._lookup)

    def _folders(self, kind: str) -> dict[int, str]:
        return filesystem.list_committed_folders(self._spark, self._path, kind)

    def _needed(self, load_ids: Collection[int] | None = None) -> list[str]:
        base_folders = self._folders("base")
        base_id = max(base_folders, default=-1)
        delta_folders = [
            folder
            for load_id, folder in self._folders("load").items()
            if load_id > base_id and (load_ids is None or load_id in load_ids)
        ]
        return (
            [base_folders[base_id], *delta_folders] if base_folders else delta_folders
        )

    def _stored(self, load_ids: Collection[int] | None = None) -> DataFrame:
        return read_parquet_folders(
            self._spark, self._needed(load_ids), self._stored_schema
        )

    def _store(self, kind: str, load_id: int, df: DataFrame) -> None:
        folder = filesystem.new_attempt_path(self._path, kind, load_id)
        writer = df.write
        if self._lookup:
            sorted_df = df.sortWithinPartitions(*self._lookup)
            writer = sorted_df.write.option(
                "parquet.page.row.count.limit", _LOOKUP_PAGE_ROWS
            )
        writer.parquet(folder)
        filesystem.mark_complete(self._spark, folder)


class TableFolder:
    """The collection of tables stored under one job's folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._tables: list[LoadTable] = []

    def open(
        self,
        name: str,
        schema: str,
        merge_strategy: MergeStrategy | None = None,
        lookup: Sequence[str] = (),
    ) -> LoadTable:
        """Open the named table, which is empty until its first load."""
        table = LoadTable(
            self._spark, f"{self._folder}/{name}", schema, merge_strategy, lookup
        )
        self._tables.append(table)
        return table

    def compact(self) -> list[str]:
        """Compact every table and return the folders that can be deleted. Call between loads."""
        return [folder for table in self._tables for folder in table.compact()]
