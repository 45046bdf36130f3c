"""Temporary SQL views over combat logs."""

from pyspark.sql import DataFrame, SparkSession

from raidmeter.operators.combat_log import CombatLog
from raidmeter.operators.parsing import EVENT_COLUMNS

_EVENT_MIX_SQL = """
SELECT boss, event_type,
       sum(n_events) AS n_events,
       count(DISTINCT log_id, start_line) AS n_encounters,
       count(DISTINCT actor) AS n_actors,
       sum(total) AS total
FROM (
    SELECT boss, event_type, log_id, start_line, actor, count(*) AS n_events, sum(amount) AS total
    FROM IDENTIFIER(:encounter_events)
    WHERE boss IS NOT NULL
    GROUP BY ALL
)
GROUP BY boss, event_type
"""


def register_views(lines: DataFrame, log: CombatLog, prefix: str) -> None:
    """Register ``<prefix>_lines``, ``_events``, ``_encounters`` and ``_encounter_events`` views."""
    views = {
        "lines": lines,
        "events": log.select(*EVENT_COLUMNS),
        "encounters": log.encounters,
        "encounter_events": log.by_time(
            *(name for name in EVENT_COLUMNS if name != "ts")
        ),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(f"{prefix}_{name}")


def query_event_mix(spark: SparkSession, prefix: str) -> DataFrame:
    """Query the registered views for counts and totals per boss and event type."""
    return spark.sql(
        _EVENT_MIX_SQL, args={"encounter_events": f"{prefix}_encounter_events"}
    )
