"""Range joins between events and spans (intervals of a log, such as its encounters).

Joining on ``log_id`` alone would compare every event with every span of its log and put a large
log in a single task. Instead, both axes of a log (line number and time) are binned. Each span is
replicated to the bins it covers, and each event is compared only with the spans in its own bin.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raidmeter.scaling.limits import BROADCAST_BYTES
from raidmeter.scaling.repeats import (
    PAGE_EXPR,
    PAGE_BITS,
    repartition_by_page,
    deduplicate_lines,
)
from raidmeter.scaling.scratch import checkpoint_with_stats, row_size_expr

# Each bin covers 2 ** _LEVEL_BITS bins of the level below; the top level fits any span.
_LEVEL_BITS = 8
_TOP_LEVEL = 6


class Axis(NamedTuple):
    """A range join dimension: an event's position column and the matching span bound columns."""

    point: str
    low: str
    high: str
    to_number: str
    bin_bits: int

    def bin(self, column: str, level: str = "0") -> str:
        """Return SQL for the bin that contains a column's value."""
        return f"shiftright({self.to_number}({column}), {self.bin_bits} + {_LEVEL_BITS} * {level})"

    def bins(self, level: str = "0") -> str:
        """Return SQL that explodes a span into one row per ``bin`` it covers."""
        first_bin = self.bin(self.low, level)
        last_bin = self.bin(self.high, level)
        return f"explode(sequence({first_bin}, {last_bin})) AS bin"

    @property
    def n_bins(self) -> str:
        """SQL for the number of level-0 bins that a span covers."""
        return f"greatest({self.bin(self.high)} - {self.bin(self.low)} + 1, 1)"

    @property
    def length(self) -> str:
        """SQL for the distance between a span's bounds, in lines or seconds."""
        low, high = (f"{self.to_number}({bound})" for bound in (self.low, self.high))
        return f"CAST({high} AS DECIMAL(20)) - {low}"


LINES = Axis("line_no", "start_line", "end_line", "bigint", bin_bits=PAGE_BITS)
TIME = Axis("ts", "start_ts", "end_ts", "unix_timestamp", bin_bits=7)


def compute_extents(
    events: DataFrame, *axes: Axis, aggregates: Sequence[Column] = ()
) -> DataFrame:
    """Compute event bounds ``first_<point>`` and ``last_<point>`` per log, page and level-0 bin."""
    bins = [F.expr(f"{axis.bin(axis.point)} AS {axis.point}_bin") for axis in axes]
    min_exprs = [F.expr(f"min({axis.point}) AS first_{axis.point}") for axis in axes]
    max_exprs = [F.expr(f"max({axis.point}) AS last_{axis.point}") for axis in axes]
    extents = events.groupBy("log_id", F.expr(PAGE_EXPR), *bins).agg(
        *min_exprs, *max_exprs, *aggregates
    )
    return extents.drop(*(f"{axis.point}_bin" for axis in axes))


def touching(
    spans: DataFrame, extents: DataFrame, axis: Axis, top_level: int = _TOP_LEVEL
) -> DataFrame:
    """Join each extent from ``compute_extents`` to the spans it overlaps, with inclusive bounds.

    Longer spans use coarser bin levels, so no span is replicated more than a few hundred times.
    """
    level_expr = (
        f"least(int(log2({axis.n_bins}) / {_LEVEL_BITS}), {top_level}) AS level"
    )
    spans_with_level = spans.where(f"{axis.low} < {axis.high}").selectExpr(
        "*", level_expr
    )
    probes = extents.selectExpr(
        "*", f"explode(sequence(0, {top_level})) AS level"
    ).selectExpr("*", f"{axis.bin(f'first_{axis.point}', 'level')} AS bin")
    candidates = probes.join(
        spans_with_level.selectExpr("*", axis.bins("level")), ["log_id", "level", "bin"]
    )
    overlaps = f"last_{axis.point} >= {axis.low} AND first_{axis.point} <= {axis.high}"
    return candidates.where(overlaps).drop("level", "bin")


class Spans:
    """A table of spans, with ``log_id`` and bounds on both axes, prepared for range joins.

    The table is checkpointed with size statistics. If the binned spans are small, they are
    broadcast. Otherwise each span is replicated to the pages containing its events and joined after
    ``deduplicate_lines`` has shuffled them. Neither strategy shuffles the events a second time.
    """

    def __init__(self, df: DataFrame):
        stat_exprs = {}
        for axis in (LINES, TIME):
            stat_exprs[f"{axis.point}_bytes"] = (
                f"sum(({row_size_expr(df)}) * {axis.n_bins})"
            )
            stat_exprs[f"{axis.point}_longest"] = f"max({axis.length})"
        self.table = checkpoint_with_stats(df, **stat_exprs)

    def longest(self, axis: Axis) -> int:
        """Return the maximum span length, in lines or seconds."""
        return max(int(self.table.facts[f"{axis.point}_longest"] or 0), 0)

    def inside(
        self,
        events: DataFrame,
        axis: Axis,
        *,
        once: bool,
        repeats: bool,
        dealt: bool = False,
    ) -> DataFrame:
        """Join each event to every span that contains it, with exclusive bounds.

        Set ``repeats`` if the events may have duplicates, which can remain unless ``once`` is set.
        Callers that deduplicate later set ``dealt`` to apply ``repartition_by_page`` first.
        """
        if dealt and not once:
            paged = repartition_by_page(events)
        elif repeats and (once or not self._fits_broadcast(axis)):
            paged = deduplicate_lines(events)
        else:
            paged = events.selectExpr("*", PAGE_EXPR)
        spans, keys_match = self._near(events, axis)
        in_range = F.expr(f"{axis.point} > {axis.low} AND {axis.point} < {axis.high}")
        return paged.join(spans, keys_match & in_range).drop("span_log_id", "span_key")

    def outside(self, events: DataFrame, axis: Axis) -> DataFrame:
        """Return the deduplicated events that are neither inside a span nor on its bounds."""
        spans, keys_match = self._near(events, axis)
        in_range = F.expr(f"{axis.point} BETWEEN {axis.low} AND {axis.high}")
        unmatched = events.selectExpr("*", PAGE_EXPR).join(
            spans, keys_match & in_range, "left_anti"
        )
        return deduplicate_lines(unmatched.drop("page"))

    def touching(self, extents: DataFrame, axis: Axis) -> DataFrame:
        """Join extents to overlapping spans, using only the bin levels the longest span needs."""
        top_level = int(
            math.log2((self.longest(axis) >> axis.bin_bits) + 1) / _LEVEL_BITS
        )
        return touching(self.table.rows, extents, axis, top_level)

    def _fits_broadcast(self, axis: Axis) -> bool:
        binned_bytes = self.table.facts[f"{axis.point}_bytes"] or 0
        return binned_bytes <= BROADCAST_BYTES.of(self.table.rows.sparkSession)

    def _near(self, events: DataFrame, axis: Axis) -> tuple[DataFrame, Column]:
        """Return the spans keyed by bin or page, and the equi-join condition to match events."""
        spans = self.table.rows
        if self._fits_broadcast(axis):
            binned = spans.where(f"{axis.low} < {axis.high}").selectExpr(
                "*", axis.bins()
            )
            keyed_spans = binned.hint("broadcast")
            event_key = axis.bin(axis.point)
        else:
            overlaps = self.touching(compute_extents(events, axis), axis)
            spans_by_page = overlaps.selectExpr(
                *spans.columns, "page AS bin"
            ).distinct()
            keyed_spans = spans_by_page.hint("merge")
            event_key = "page"
        renamed = keyed_spans.withColumnsRenamed(
            {"log_id": "span_log_id", "bin": "span_key"}
        )
        return renamed, F.expr(f"log_id = span_log_id AND {event_key} = span_key")
