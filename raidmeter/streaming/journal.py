"""Event journal for recomputing the fights affected by a load."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raidmeter.functions.clock import to_clock_second, seconds_between
from raidmeter.functions.kinds import is_marker
from raidmeter.operators.combat_log import CombatLog
from raidmeter.operators.encounters import ENCOUNTER, link_markers, markers
from raidmeter.scaling.joins import with_join_hint
from raidmeter.scaling.limits import BLOCK_LINES
from raidmeter.scaling.repeats import PAGE_EXPR
from raidmeter.scaling.scratch import Measured, checkpoint_with_stats
from raidmeter.scaling.spans import LINES, TIME, Axis, Spans, compute_extents, touching
from raidmeter.scaling.tails import MIN_LOWER_BOUND, Tails
from raidmeter.session import run_concurrently
from raidmeter.sources.load_tables import LoadTable, TableFolder, upsert_by_key
from raidmeter.sources.tables import SCHEMAS

MARKER_COLUMNS = ["log_id", "line_no", "ts", "event_type", "actor", "received_at"]
MARKER_SCHEMA = (
    "log_id BIGINT, line_no BIGINT, kind STRING, ts TIMESTAMP_NTZ, boss STRING,"
    " received_at TIMESTAMP_NTZ"
)
_EXTENT_SCHEMA = (
    "log_id BIGINT, page BIGINT, first_line_no BIGINT, last_line_no BIGINT,"
    " first_ts TIMESTAMP_NTZ, last_ts TIMESTAMP_NTZ, last_second BIGINT, has_marker BOOLEAN"
)
LINE_KEY_COLUMNS = ["log_id", "line_no"]
_UNBOUNDED_END = 2**63 - 1


def fights(linked_markers: DataFrame) -> DataFrame:
    """Build an encounter table with one row per start marker from ``link_markers``, paired or not.

    ``status`` is ``finished``, ``abandoned`` (followed by another start) or ``open`` (no later
    marker yet). ``end_line`` is the next marker's line; only finished fights have an end time and a
    duration. ``marked_at`` is the latest ``received_at`` of the two markers.
    """
    starts = linked_markers.where("kind = 'start'")
    return starts.selectExpr(
        "*", "IF(next.kind = 'end', next.ts, NULL) AS end_ts"
    ).select(
        "log_id",
        F.expr("line_no AS start_line"),
        F.expr(f"coalesce(next.line_no, {_UNBOUNDED_END}) AS end_line"),
        "boss",
        F.expr("ts AS start_ts"),
        "end_ts",
        seconds_between("ts", "end_ts").alias("duration_s"),
        F.expr(
            "CASE next.kind WHEN 'end' THEN 'finished' WHEN 'start' THEN 'abandoned'"
            " ELSE 'open' END AS status"
        ),
        F.expr("greatest(received_at, next.received_at) AS marked_at"),
    )


def get_tails_from_last_marker(batch: DataFrame, stored_markers: LoadTable) -> Tails:
    """Return log tails that fully cover every fight that could contain a line from the batch.

    Tails start one block of lines before the batch. Logs with no marker there are read in full.
    """
    lookback = BLOCK_LINES.of(batch.sparkSession)
    lower_bound = f"IF(min(line_no) > {lookback}, min(line_no) - {lookback}, {MIN_LOWER_BOUND}) AS since"
    tails = Tails(batch.groupBy("log_id").agg(F.expr(lower_bound)))
    if not tails.wanted.facts["n_cut"]:
        return tails
    candidates = stored_markers.read(tails.of).join(
        with_join_hint(tails.wanted), "log_id"
    )
    valid_bounds = candidates.where(
        f"line_no BETWEEN since AND since + {lookback - 1}"
    ).select("log_id", "since")
    log_bounds = tails.wanted.rows.select("log_id").join(
        valid_bounds.distinct(), "log_id", "left"
    )
    return Tails(
        log_bounds.withColumn("since", F.expr(f"coalesce(since, {MIN_LOWER_BOUND})"))
    )


def _get_tails_from_earliest_ts(df: DataFrame, ts_col: str) -> Tails:
    """Return tails bounded by ``second``, as Parquet filter pushdown does not cover TIMESTAMP_NTZ."""
    return Tails(
        df.groupBy("log_id").agg(F.min(to_clock_second(ts_col)).alias("since"))
    )


def latest_pages(changes: DataFrame) -> DataFrame:
    """Merge changes by upserting per fight and ``page`` and applying deletions per fight."""
    tombstones = changes.where("is_deletion").groupBy(*ENCOUNTER)
    latest_deletions = tombstones.agg(F.expr("max(load) AS cleared_in"))
    pages = upsert_by_key(*ENCOUNTER, "page")(changes).join(
        latest_deletions, ENCOUNTER, "left"
    )
    return pages.where("cleared_in IS NULL OR load >= cleared_in").drop("cleared_in")


def get_revised_fight_keys(affected_log: CombatLog) -> DataFrame:
    """Return the keys of fully recomputed fights, whose existing rows must be deleted."""
    return affected_log.encounters.where("is_revised").select(ENCOUNTER)


class Journal:
    """Store markers, events matching ``keep``, and the extents (log ranges) covered by each load.

    Extents identify the fights that a load affects and the earlier loads that hold their events;
    all other loads are skipped. ``axis`` determines how events are assigned to fights. Unless
    ``unfinished`` is set, events are assigned only to finished fights.

    If a fight's markers are unchanged, only its blocks of ``block_pages`` pages with new rows are
    returned, which avoids rereading a long fight on every load. Other fights, and those of at most
    ``whole_lines`` lines, are returned in full and flagged ``is_revised``.
    """

    def __init__(
        self,
        tables: TableFolder,
        keep: Column,
        columns: Sequence[str],
        *,
        axis: Axis = LINES,
        unfinished: bool = False,
        block_pages: int = 1,
        whole_lines: int = 0,
    ):
        self._events, self._markers = (
            tables.open(
                f"journal/{name}", f"{schema}, second BIGINT", lookup=LINE_KEY_COLUMNS
            )
            for name, schema in (
                ("events", SCHEMAS["combat_events"]),
                ("markers", MARKER_SCHEMA),
            )
        )
        self._extents = tables.open(
            "journal/extents", _EXTENT_SCHEMA, lookup=["log_id", "page"]
        )
        self._keep = keep
        self._columns = ["log_id", "line_no", *columns]
        self._axis = axis
        self._point = "second" if axis == TIME else "line_no"
        # New markers are matched to fights by line number, regardless of the axis used for events.
        self._axes = list(dict.fromkeys([LINES, axis]))
        self._unfinished = unfinished
        self._block_pages = block_pages
        self._whole_lines = whole_lines

    def narrow(self, events: DataFrame) -> DataFrame:
        """Select the rows and columns required by ``add``."""
        required_cols = dict.fromkeys([*self._columns, *MARKER_COLUMNS])
        return events.where(self._keep | is_marker()).select(*required_cols)

    def add(self, batch: DataFrame, load_id: int) -> CombatLog:
        """Append a batch filtered by ``narrow`` and return affected fights with their events so far.

        Markers are append-only, so the result includes any fight split or canceled by a late marker.
        """
        batch = batch.withColumn("second", to_clock_second("ts"))
        new_events = batch.where(self._keep).select(
            *dict.fromkeys([*self._columns, self._point])
        )
        (affected_fights, pages, tails), _ = run_concurrently(
            batch.sparkSession,
            lambda: self._locate(batch, load_id),
            lambda: self._events.write(load_id, new_events),
        )
        stored_events = tails.of(
            self._events.appended(pages.facts["loads"]), self._point
        )
        events = stored_events.selectExpr("*", PAGE_EXPR)
        return CombatLog(
            events.join(with_join_hint(pages), ["log_id", "page"], "left_semi"),
            affected_fights,
        )

    def _locate(self, batch: DataFrame, load_id: int) -> tuple[Spans, Measured, Tails]:
        """Index a load and return the affected fights, with the pages and log tails to read."""
        aggregates = [
            F.bool_or(is_marker()).alias("has_marker"),
            F.expr("max(second) AS last_second"),
        ]
        new_markers = markers(batch, "received_at", "second").hint("rebalance")
        run_concurrently(
            batch.sparkSession,
            lambda: self._extents.write(
                load_id, compute_extents(batch, *self._axes, aggregates=aggregates)
            ),
            lambda: self._markers.write(load_id, new_markers),
        )
        new_extents = self._extents.appended([load_id])
        tails = get_tails_from_last_marker(
            self._lines_in_play(new_extents), self._markers
        )
        affected_fights = Spans(
            self._touched_fights(self._markers.read(tails.of), new_extents)
        )
        if self._axis == TIME:
            tails = _get_tails_from_earliest_ts(
                affected_fights.table.rows.where("status = 'finished'"), "start_ts"
            )
        candidate_extents = tails.of(self._extents.appended(), f"last_{self._point}")
        overlapping_extents = affected_fights.touching(candidate_extents, self._axis)
        block_key = f"log_id, page - pmod(page, {self._block_pages:d})"
        needs_recompute = (
            f"bool_or(is_revised OR load = {load_id:d}) OVER (PARTITION BY {block_key})"
        )
        extents_to_read = overlapping_extents.selectExpr(
            "*", f"{needs_recompute} AS is_due"
        ).where("is_due")
        pages = checkpoint_with_stats(
            extents_to_read.select("log_id", "page", "load"), loads="collect_set(load)"
        )
        return affected_fights, pages, tails

    def _lines_in_play(self, new_extents: DataFrame) -> DataFrame:
        """Return extent start lines and, on the time axis, markers that may end an enclosing fight."""
        first_lines = new_extents.selectExpr("log_id", "first_line_no AS line_no")
        if self._axis == LINES:
            return first_lines
        tails = _get_tails_from_earliest_ts(new_extents, "first_ts")
        candidates = tails.of(self._markers.read(), "second").join(
            with_join_hint(tails.wanted), "log_id"
        )
        return first_lines.union(
            candidates.where("second >= since").select(LINE_KEY_COLUMNS)
        )

    def _touched_fights(
        self, known_markers: DataFrame, new_extents: DataFrame
    ) -> DataFrame:
        known_fights = fights(link_markers(known_markers))
        overlaps = reduce(
            DataFrame.union,
            (touching(known_fights, new_extents, axis) for axis in self._axes),
        )
        is_revised = (
            f"bool_or(has_marker) OR end_line <= start_line + {self._whole_lines:d}"
        )
        affected_fights = overlaps.groupBy(known_fights.columns).agg(
            F.expr(f"{is_revised} AS is_revised")
        )
        if self._unfinished:
            return affected_fights
        return affected_fights.withColumn(
            "end_line", F.expr("IF(status = 'finished', end_line, NULL)")
        )
