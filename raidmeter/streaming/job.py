"""Base class for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from raidmeter.session import few_listing_tasks
from raidmeter.sources.load_tables import LoadTable, TableFolder
from raidmeter.streaming.feeds import replay_table


class LiveJob(ABC):
    """A streaming job that incrementally updates ``table`` and stores all data under ``folder``."""

    table: LoadTable

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.tables = TableFolder(spark, folder)

    def narrow(self, df: DataFrame) -> DataFrame:
        """Select the source rows and columns that the job needs. Must be idempotent."""
        return df

    @abstractmethod
    def apply(self, batch: DataFrame, load_id: int) -> None:
        """Merge a batch filtered by ``narrow`` into the tables. May be replayed after a restart."""

    def result(self) -> DataFrame:
        """Return the current stored result."""
        return self.table.read()

    def start(
        self,
        stream: DataFrame,
        every: str | None = None,
        compact_every: int | None = None,
    ) -> StreamingQuery:
        """Start the query with a trigger interval (e.g. ``"1 minute"``), or run until caught up.

        Tables are compacted every ``compact_every`` batches to limit the number of folders read.
        """

        def process_batch(batch: DataFrame, load_id: int) -> None:
            try:
                self.apply(batch.persist(), load_id)
            finally:
                batch.unpersist()
            if compact_every and (load_id + 1) % compact_every == 0:
                self.tables.compact()

        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.narrow(stream)
            .writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def run(
        self,
        stream: DataFrame,
        every: str | None = None,
        compact_every: int | None = None,
    ) -> DataFrame:
        """Call ``start``, wait for the query to terminate and return the result."""
        with few_listing_tasks(stream.sparkSession):
            self.start(stream, every, compact_every).awaitTermination()
        return self.result()

    def replay(self, data_dir: str, table_name: str) -> DataFrame:
        """Run a new job over an entire archive table in micro-batches and return the result."""
        with replay_table(self.spark, data_dir, table_name, self.narrow) as stream:
            return self.run(stream)
