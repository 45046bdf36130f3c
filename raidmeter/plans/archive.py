"""Access to an archive's three sources: structured events, raw log lines and uploaded files."""

from pyspark.sql import SparkSession

from raidmeter.operators.combat_log import CombatLog
from raidmeter.operators.parsing import parse_events, parse_and_checkpoint_events
from raidmeter.scaling.scratch import create_temporary_folder
from raidmeter.sources.filesystem import TemporaryFolder
from raidmeter.sources.tables import read_table
from raidmeter.sources.uploads import write_log_files


def read_event_log(spark: SparkSession, data_dir: str) -> CombatLog:
    """Read the ``combat_events`` table as a ``CombatLog``."""
    return CombatLog(read_table(spark, data_dir, "combat_events"))


def read_parsed_log(spark: SparkSession, data_dir: str) -> CombatLog:
    """Read and parse the ``log_lines`` table, retaining each event's raw line."""
    return CombatLog(parse_events(read_table(spark, data_dir, "log_lines")))


def read_checkpointed_log(spark: SparkSession, data_dir: str) -> CombatLog:
    """Like ``read_parsed_log``, but checkpointed so multi-pass encounter queries parse only once."""
    return CombatLog(
        parse_and_checkpoint_events(
            read_table(spark, data_dir, "log_lines").drop("received_at")
        )
    )


def stage_uploads(spark: SparkSession, data_dir: str) -> TemporaryFolder:
    """Write each upload in ``log_files`` to a file in a temporary folder and return the folder."""
    folder = create_temporary_folder(spark, "uploads")
    write_log_files(read_table(spark, data_dir, "log_files"), folder.path)
    return folder
