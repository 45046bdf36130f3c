"""Size thresholds that control partitioning and broadcasting.

Each is a Spark setting that can be tuned with ``--conf``. They affect query plans, never results.
"""

from typing import NamedTuple

from pyspark.sql import SparkSession


class IntSetting(NamedTuple):
    """A Spark setting with an integer value."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured in the session, or the default."""
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum number of lines of one log that are sorted in a single block.
BLOCK_LINES = IntSetting("spark.raidmeter.blockLines", 65_536)

# Maximum number of seconds of one encounter that are sorted in a single block.
BLOCK_SECONDS = IntSetting("spark.raidmeter.blockSeconds", 21_600)

# Maximum number of rows per key that a single task processes.
TASK_ROWS = IntSetting("spark.raidmeter.taskRows", 500_000)

# Maximum average number of rows per task when full event rows are repartitioned by page.
REPARTITION_ROWS = IntSetting("spark.raidmeter.dealtRows", 300_000)

# Maximum measured size of a broadcast table.
BROADCAST_BYTES = IntSetting("spark.raidmeter.broadcastBytes", 64 * 1024 * 1024)

# Maximum size of a log file that is read without splitting.
WHOLE_FILE_BYTES = IntSetting("spark.raidmeter.wholeFileBytes", 16 * 1024 * 1024)

# Maximum number of search terms that are inlined into the scan instead of joined.
INLINE_TERMS = IntSetting("spark.raidmeter.inlineTerms", 256)

# Maximum number of log ids that are pushed down as a scan filter instead of joined.
INLINE_IDS = IntSetting("spark.raidmeter.inlineIds", 256)
