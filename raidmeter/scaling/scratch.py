"""Materialization of intermediate results on shared storage, so they survive executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Sequence
from dataclasses import dataclass, replace
from threading import Thread
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from raidmeter.scaling.limits import BROADCAST_BYTES, TASK_ROWS
from raidmeter.sources.filesystem import TemporaryFolder

_OBSERVATION_TIMEOUT_S = 1.0


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may leave it unset."""
    sc = spark.sparkContext
    current_folder = sc.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or current_folder
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="raidmeter-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if not current_folder:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def create_temporary_folder(spark: SparkSession, purpose: str) -> TemporaryFolder:
    """Create a folder under the checkpoint folder, for use as a context manager."""
    return TemporaryFolder(spark, get_checkpoint_folder(spark), purpose)


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder under the checkpoint folder that lasts until the application ends."""
    return create_temporary_folder(spark, purpose).path


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and truncate their lineage."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def store(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet, for large tables that later steps only partially read.

    Iterative algorithms must also use this instead of ``checkpoint``. A checkpoint inherits the
    optimizer's size estimate, which every join multiplies, until planning is slower than execution.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, 'table')}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def row_size_expr(rows: DataFrame) -> str:
    """Return a SQL expression that estimates a row's in-memory size in bytes."""
    field_sizes = [
        f"coalesce(octet_length(CAST(`{field.name}` AS STRING)), 0)"
        for field in rows.schema
        if isinstance(field.dataType, (StringType, ArrayType, StructType))
    ]
    return " + ".join([f"{8 * (len(rows.columns) + 2)}D", *field_sizes])


@dataclass(frozen=True)
class Measured:
    """A checkpointed DataFrame with its measured size statistics."""

    rows: DataFrame
    n_rows: int
    n_bytes: float
    facts: dict[str, Any]

    @property
    def fits_broadcast(self) -> bool:
        """Whether the table is within the broadcast threshold."""
        return self.n_bytes <= BROADCAST_BYTES.of(self.rows.sparkSession)

    def groups_fit_task(self, keys: Sequence[str]) -> bool:
        """Return whether every group of ``keys`` is within the per-task row limit."""
        max_rows = TASK_ROWS.of(self.rows.sparkSession)
        if self.n_rows <= max_rows:
            return True
        return (
            self.rows.groupBy(*keys).count().agg(F.max("count")).first()[0] <= max_rows
        )

    def where(self, condition: Column | str) -> "Measured":
        """Filter the table, keeping the original size statistics as upper bounds."""
        return replace(self, rows=self.rows.where(condition))


def checkpoint_with_stats(rows: DataFrame, **extra_aggs: str) -> Measured:
    """Checkpoint ``rows``, computing their size and SQL aggregates ``extra_aggs`` in one pass."""
    aggregates = {
        "n_rows": "count(*)",
        "n_bytes": f"sum({row_size_expr(rows)})",
        **extra_aggs,
    }
    metric_cols = [
        F.expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()
    ]
    observation = Observation()
    checkpointed = checkpoint(rows.observe(observation, *metric_cols))
    metrics = (
        _try_get_metrics(observation) or checkpointed.agg(*metric_cols).first().asDict()
    )
    return Measured(
        checkpointed, metrics.pop("n_rows"), metrics.pop("n_bytes") or 0, metrics
    )


def _try_get_metrics(observation: Observation) -> dict[str, Any] | None:
    """Return observed metrics, or ``None`` on timeout; a busy listener bus may drop them."""
    results = []
    thread = Thread(target=lambda: results.append(observation.get), daemon=True)
    thread.start()
    thread.join(_OBSERVATION_TIMEOUT_S)
    return results[0] if results else None
