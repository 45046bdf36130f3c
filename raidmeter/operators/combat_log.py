"""Entry point for all analyses: combat log events and their encounters."""

from functools import cached_property

from pyspark.sql import Column, DataFrame

from raidmeter.operators.encounters import find_encounters
from raidmeter.scaling.repeats import deduplicate_lines
from raidmeter.scaling.spans import LINES, TIME, Spans


class CombatLog:
    """Events from any number of logs, together with the encounters they belong to.

    ``events`` has ``log_id``, ``line_no``, ``ts``, ``event_type``, ``actor``, ``target_unit``,
    ``spell`` and ``amount``. Whole-line match rules also require the raw ``line``.
    ``encounters`` defaults to all encounters found from the markers, computed once on first use.
    Pass ``repeats=False`` to save a shuffle if the input cannot contain duplicate lines.

    The selection methods take the columns needed in addition to ``log_id`` and ``line_no``, and a
    ``where`` filter. Both are applied before deduplication to minimise the data shuffled. Pass
    ``once=False`` to skip deduplication when duplicates cannot affect the result.
    """

    def __init__(
        self,
        events: DataFrame,
        encounters: DataFrame | Spans | None = None,
        *,
        repeats: bool = True,
    ):
        self.spark = events.sparkSession
        self.events = events
        self._encounters = encounters
        self._repeats = repeats

    @cached_property
    def spans(self) -> Spans:
        """The checkpointed encounters and their statistics."""
        if isinstance(self._encounters, Spans):
            return self._encounters
        return Spans(
            find_encounters(self.events)
            if self._encounters is None
            else self._encounters
        )

    @property
    def encounters(self) -> DataFrame:
        """The encounter table."""
        return self.spans.table.rows

    def select(self, *columns: Column | str, where: Column | None = None) -> DataFrame:
        """Select events regardless of whether they belong to an encounter."""
        events = self._narrow(columns, where)
        return deduplicate_lines(events).drop("page") if self._repeats else events

    def by_time(
        self, *columns: Column | str, where: Column | None = None, once: bool = True
    ) -> DataFrame:
        """Range join events to encounters on ``start_ts < ts < end_ts``, keeping ``ts``.

        Clocks can move backwards, so an event can match multiple encounters.
        """
        events = self._narrow(("ts", *columns), where)
        return self.spans.inside(events, TIME, once=once, repeats=self._repeats)

    def by_line(
        self,
        *columns: Column | str,
        where: Column | None = None,
        once: bool = True,
        dealt: bool = False,
    ) -> DataFrame:
        """Range join events to encounters by line number.

        For ``dealt``, see ``Spans.inside``.
        """
        events = self._narrow(columns, where)
        return self.spans.inside(
            events, LINES, once=once, repeats=self._repeats, dealt=dealt
        )

    def outside(self, *columns: Column | str, where: Column | None = None) -> DataFrame:
        """Select events that fall outside every encounter's line range."""
        return self.spans.outside(self._narrow(columns, where), LINES)

    def _narrow(
        self, columns: tuple[Column | str, ...], where: Column | None
    ) -> DataFrame:
        filtered_events = self.events if where is None else self.events.where(where)
        return filtered_events.select("log_id", "line_no", *columns)
