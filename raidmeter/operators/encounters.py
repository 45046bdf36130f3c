"""Detect boss encounters from the start and end markers in a log.

An encounter table has ``log_id``, ``start_line``, ``end_line``, ``boss``, ``start_ts``, ``end_ts``
and ``duration_s``. All functions in this module tolerate duplicate markers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raidmeter.functions.clock import seconds_between
from raidmeter.functions.kinds import is_marker, marker_kind
from raidmeter.scaling.limits import BLOCK_LINES
from raidmeter.scaling.ordered import with_running_aggregates, with_neighbours
from raidmeter.scaling.scratch import Measured

ENCOUNTER = ["log_id", "start_line"]


def markers(events: DataFrame, *extra_columns: str) -> DataFrame:
    """Select markers with ``log_id``, ``line_no``, ``kind``, ``ts``, ``boss`` and ``extra_columns``."""
    if "line" in events.columns:
        # A predicate on the raw text is pushed down below the parser, so only markers are parsed.
        events = events.where(is_marker("line"))
    return events.where(is_marker()).select(
        "log_id",
        "line_no",
        marker_kind().alias("kind"),
        "ts",
        F.expr("actor AS boss"),
        *extra_columns,
    )


def link_markers(marker_rows: DataFrame) -> DataFrame:
    """Deduplicate markers and add the ``previous`` and ``next`` marker within each log."""
    block_size = BLOCK_LINES.of(marker_rows.sparkSession)
    return with_neighbours(marker_rows, ["log_id"], "line_no", block_size)


def pair_markers(events: DataFrame) -> DataFrame:
    """Return markers with ``partner_line``, the matching start or end line (null if unpaired)."""
    return link_markers(markers(events)).selectExpr(
        "* EXCEPT (previous, next)",
        "CASE WHEN kind = 'start' AND next.kind = 'end' THEN next.line_no"
        " WHEN kind = 'end' AND previous.kind = 'start' THEN previous.line_no END AS partner_line",
    )


def encounter_columns(
    start_prefix: str = "", end_prefix: str = "next."
) -> list[Column]:
    """Build the encounter table columns from start and end marker fields with the given prefixes."""
    return [
        F.expr("log_id"),
        F.expr(f"{start_prefix}line_no AS start_line"),
        F.expr(f"{end_prefix}line_no AS end_line"),
        F.expr(f"{start_prefix}boss AS boss"),
        F.expr(f"{start_prefix}ts AS start_ts"),
        F.expr(f"{end_prefix}ts AS end_ts"),
        seconds_between(f"{start_prefix}ts", f"{end_prefix}ts").alias("duration_s"),
    ]


def find_encounters(events: DataFrame) -> DataFrame:
    """Return an encounter for each start marker whose next marker, in line order, is an end."""
    linked_markers = link_markers(markers(events))
    return linked_markers.where("kind = 'start' AND next.kind = 'end'").select(
        encounter_columns()
    )


def _pair_first_markers(events: DataFrame, sort_fields: str) -> DataFrame:
    first_markers = (
        markers(events)
        .groupBy("log_id")
        .agg(
            F.expr(
                f"min(struct({sort_fields})) FILTER (WHERE kind = 'start') AS opening"
            ),
            F.expr(
                f"min(struct({sort_fields})) FILTER (WHERE kind = 'end') AS closing"
            ),
        )
    )
    complete_pairs = first_markers.where("opening IS NOT NULL AND closing IS NOT NULL")
    return complete_pairs.select(encounter_columns("opening.", "closing."))


def first_encounters_by_line(events: DataFrame) -> DataFrame:
    """Pair each log's first start and end markers by line, if the start precedes the end."""
    return _pair_first_markers(events, "line_no, ts, boss").where(
        "start_line < end_line"
    )


def first_encounters_by_time(events: DataFrame) -> DataFrame:
    """Pair each log's earliest start and end markers, breaking ties by ascending boss name."""
    return _pair_first_markers(events, "ts, boss IS NULL AS nameless, boss, line_no")


def with_minutes(encounters: DataFrame) -> DataFrame:
    """Add the duration as ``minutes`` and ``seconds``."""
    return encounters.selectExpr(
        "*", "duration_s DIV 60 AS minutes", "duration_s % 60 AS seconds"
    )


def summarise_encounters(encounters: Measured) -> DataFrame:
    """Add ``encounter_no`` (1-based within each log) and the duration in minutes and seconds."""
    with_counts = with_running_aggregates(
        encounters, ["log_id"], ["start_line"], sums={"n_before": F.lit(1)}
    )
    numbered = with_counts.selectExpr(
        *ENCOUNTER,
        "CAST(n_before + 1 AS INT) AS encounter_no",
        "* EXCEPT (log_id, start_line, n_before)",
    )
    return with_minutes(numbered)


def number_attempts(encounters: Measured) -> DataFrame:
    """Number attempts per log and non-null boss, with preceding downtime and cumulative duration."""
    clamped_duration = F.expr("greatest(duration_s, 0)")
    attempts = with_running_aggregates(
        encounters.where("boss IS NOT NULL"),
        ["log_id", "boss"],
        ["start_line"],
        sums={"n_before": F.lit(1), "spent_before": clamped_duration},
        maxima={"previous": F.struct("start_line", "end_ts")},
    )
    return attempts.select(
        *ENCOUNTER,
        "boss",
        F.expr("CAST(n_before + 1 AS INT) AS attempt_no"),
        seconds_between("previous.end_ts", "start_ts").alias("rest_s"),
        (F.col("spent_before") + clamped_duration).alias("spent_s"),
    )
