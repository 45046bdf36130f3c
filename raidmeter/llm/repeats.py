"""Spark pipeline for removing every text window that occurs more than once in a corpus.

A window is a fixed number of units (words or bytes). Shuffling every window would multiply the
corpus size by the window length, so overlapping windows are shuffled together:

1. Winnowing (Schleimer et al., 2003) assigns each window an *anchor*, the minimum hash of its
   n-grams. Identical windows have the same anchor, and adjacent windows usually do too. A run of
   adjacent windows with the same anchor is a *stretch*.
2. A stretch whose anchor occurs only once cannot contain a duplicate. The other stretches are
   candidates (the ``suspects`` column).
3. The text covered by each candidate, its *context*, is partitioned by anchor, and a ``Matcher``
   finds the duplicate windows. Identical contexts are deduplicated first and flagged as ``copied``.
4. Unique windows are kept (the ``cleared`` column). All other candidate windows are removed.

To handle skew, the contexts of an anchor that is too frequent for one task are winnowed again with
longer, more selective n-grams. In the limit, an n-gram is a whole window and has a single context.
"""

from abc import ABC, abstractmethod
from contextlib import ExitStack
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raidmeter.llm.batches import (
    Batches,
    SliceHasher,
    build_binary_column,
    flatten_bytes,
    split_batches,
    align_batches_by_key,
    is_new,
    sizes_to_offsets,
    concat_ranges,
    find_row_indices,
    build_span_column,
    use_small_batches,
)
from raidmeter.llm.corpus import documents, join_annotations
from raidmeter.llm.staging import join_aggregate, stage, staged
from raidmeter.scaling.joins import with_join_hint
from raidmeter.scaling.scratch import checkpoint_with_stats

# Each window in a context is encoded as one byte: its offset, plus this bit for a known duplicate.
DUPLICATE_FLAG = 128

_STRETCH_SHRINK_FACTOR = 8
_BLOCK_UNITS = 1 << 17
_POSITION_SCHEMA = "doc_id BIGINT, first INT"
_STRETCH_SCHEMA = f"{_POSITION_SCHEMA}, count INT, anchor BIGINT, weight INT"
_CONTEXT_SCHEMA = f"{_POSITION_SCHEMA}, anchor BIGINT, context BINARY, entries BINARY"
_RESULT_SCHEMA = (
    "doc_id BIGINT, kept BINARY, n_units BIGINT, n_removed BIGINT,"
    " spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"
)


class TextUnits(NamedTuple):
    """Concatenated texts: their bytes, each unit's byte offset and each text's unit offset."""

    data: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray

    def gram_hashes(self, size: int, start: int, stop: int) -> np.ndarray:
        """Hash every n-gram of ``size`` units in the unit range ``[start, stop)``."""
        bounds = self.bounds[start : stop + 1]
        hasher = SliceHasher(self.data[bounds[0] : bounds[-1]])
        bounds = bounds - bounds[0]
        return hasher(bounds[:-size], bounds[size:])

    def texts(self, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        """Return the bytes of each unit range ``[start, stop)``."""
        data = self.data.tobytes()
        byte_ranges = zip(self.bounds[starts], self.bounds[stops])
        return pa.array([data[start:end] for start, end in byte_ranges], pa.binary())


class Matcher(ABC):
    """Strategy for splitting texts into units and comparing windows that share an anchor."""

    def __init__(self, length: int):
        if length < 1:
            raise ValueError("a window needs a length of at least 1")
        self.length = length
        self.n_grams = min(2 * length // 3 + 1, DUPLICATE_FLAG)
        self.gram = length - self.n_grams + 1

    @abstractmethod
    def units(self, texts: pa.Array) -> TextUnits:
        """Split texts into units. Must be idempotent on any unit-aligned slice of the result."""

    def entries(
        self, units: TextUnits, starts: np.ndarray, counts: np.ndarray
    ) -> pa.Array:
        """Encode the windows of each stretch that must be compared after the shuffle."""
        return build_binary_column(
            concat_ranges(0, counts).astype(np.uint8), sizes_to_offsets(counts)
        )

    @abstractmethod
    def twins(
        self, units: TextUnits, windows: np.ndarray, anchors: np.ndarray
    ) -> np.ndarray:
        """Return a mask of duplicate windows. Input is sorted by anchor, then in ``entries`` order."""


def remove_repeats(docs: DataFrame, matcher: Matcher, skew_threshold: int) -> DataFrame:
    """Remove duplicate windows from each document.

    Returns ``doc_id``, the ``kept`` bytes, ``n_units``, ``n_removed`` and the removed ``spans``.
    ``skew_threshold`` is the maximum number of contexts per anchor sent to a single task. It
    affects only the query plan, not the result.
    """
    use_small_batches(docs.sparkSession)
    docs = documents(docs)
    with staged(
        docs.mapInArrow(partial(_extract_stretches, matcher), _STRETCH_SCHEMA)
    ) as stretches:
        repeated_anchors = (
            stretches.groupBy("anchor").agg(F.expr("sum(weight) AS n")).where("n > 1")
        )
        candidates_expr = F.expr(
            "sort_array(collect_list(struct(first, count, anchor))) AS suspects"
        )
        candidates = stage(
            join_aggregate(stretches, repeated_anchors, "anchor")
            .groupBy("doc_id")
            .agg(candidates_expr)
        )

    contexts = join_annotations(docs, candidates).mapInArrow(
        partial(_extract_contexts, matcher), _CONTEXT_SCHEMA
    )
    with ExitStack() as exit_stack:
        unique_windows = stage(
            _split_skewed_anchors(contexts, matcher, skew_threshold, exit_stack)
            .repartition("anchor")
            .sortWithinPartitions("anchor")
            .mapInArrow(
                partial(_find_windows_to_keep, matcher),
                f"{_POSITION_SCHEMA}, count INT",
            )
            .groupBy("doc_id")
            .agg(F.expr("collect_list(struct(first, count)) AS cleared"))
        )

    annotated_df = join_annotations(
        join_annotations(docs, candidates, "left"), unique_windows, "left"
    )
    return annotated_df.mapInArrow(
        partial(_strip_repeated_spans, matcher), _RESULT_SCHEMA
    )


def _split_skewed_anchors(
    contexts: DataFrame, matcher: Matcher, skew_threshold: int, exit_stack: ExitStack
) -> DataFrame:
    """Deduplicate contexts and split them until no anchor has more than ``skew_threshold``.

    Contexts that occur more than once are flagged as ``copied``.
    """
    # The position is only needed for contexts that occur once, where min() returns it exactly.
    agg_exprs = "count(*) > 1 AS copied", "min(doc_id) AS doc_id", "min(first) AS first"
    non_skewed_dfs, n_grams = [], matcher.n_grams
    while True:
        deduped_df = contexts.groupBy("anchor", "context", "entries").agg(
            *map(F.expr, agg_exprs)
        )
        staged_df = exit_stack.enter_context(staged(deduped_df))
        skewed_anchors = checkpoint_with_stats(
            staged_df.groupBy("anchor").count().where(f"count > {skew_threshold:d}")
        )
        if n_grams == 1 or not skewed_anchors.n_rows:
            return reduce(DataFrame.union, non_skewed_dfs, staged_df)
        non_skewed_dfs.append(
            staged_df.join(with_join_hint(skewed_anchors), "anchor", "left_anti")
        )
        n_grams = max(n_grams // _STRETCH_SHRINK_FACTOR, 1)
        skewed_df = staged_df.join(
            with_join_hint(skewed_anchors), "anchor", "left_semi"
        )
        contexts = skewed_df.mapInArrow(
            partial(_split_contexts, matcher, n_grams), _CONTEXT_SCHEMA
        )


def _winnow(
    units: TextUnits, length: int, n_grams: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor and the indices of the windows where an anchor recurs.

    An anchor recurs when its n-gram slides out but the next window still has the same anchor.
    A stretch can only contain two identical windows if it has such a recurrence.
    """
    n_windows = max(units.offsets[-1] - length + 1, 0)
    anchors = np.empty(n_windows, np.int64)
    anchor_at_start = np.empty(n_windows, bool)
    for start in range(0, n_windows, _BLOCK_UNITS):
        stop = min(start + _BLOCK_UNITS, n_windows)
        min_hashes = hashes = units.gram_hashes(
            length - n_grams + 1, start, stop + length - 1
        )
        width = 1
        while step := min(width, n_grams - width):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width = width + step
        anchors[start:stop], anchor_at_start[start:stop] = (
            min_hashes,
            min_hashes == hashes[: len(min_hashes)],
        )
    return anchors, np.flatnonzero(anchor_at_start[:-1] & (anchors[:-1] == anchors[1:]))


def _extract_stretches(matcher: Matcher, batches: Batches) -> Batches:
    for batch in split_batches(batches, "text"):
        units = matcher.units(batch["text"])
        anchors, recurrences = _winnow(units, matcher.length, matcher.n_grams)
        boundaries = np.union1d(np.flatnonzero(is_new(anchors)), units.offsets)
        rows = find_row_indices(units.offsets, boundaries[:-1])
        stops = np.minimum(boundaries[1:], units.offsets[rows + 1] - matcher.length + 1)
        n_parts = np.maximum(-((boundaries[:-1] - stops) // matcher.n_grams), 0)
        starts = (
            np.repeat(boundaries[:-1], n_parts)
            + concat_ranges(0, n_parts) * matcher.n_grams
        )
        rows = np.repeat(rows, n_parts)
        stops = np.repeat(stops, n_parts)
        counts = np.minimum(stops - starts, matcher.n_grams)
        has_recurrence = np.searchsorted(
            recurrences, starts + counts - 1
        ) > np.searchsorted(recurrences, starts)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "first": (starts - units.offsets[rows]).astype(np.int32),
                "count": counts.astype(np.int32),
                "anchor": anchors[starts],
                "weight": 1 + has_recurrence.astype(np.int32),
            }
        )


def _flatten_stretches(
    column: pa.ListArray, units: TextUnits
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each stretch's row index, start offset in the concatenated units and window count."""
    sizes = pc.list_value_length(column).fill_null(0).to_numpy()
    rows = np.repeat(np.arange(len(column)), sizes)
    stretches = column.flatten()
    starts = units.offsets[rows] + stretches.field("first").to_numpy()
    return rows, starts, stretches.field("count").to_numpy()


def _extract_contexts(matcher: Matcher, batches: Batches) -> Batches:
    for batch in split_batches(batches, "text"):
        units = matcher.units(batch["text"])
        rows, starts, counts = _flatten_stretches(batch["suspects"], units)
        entries, candidates = (
            matcher.entries(units, starts, counts),
            batch["suspects"].flatten(),
        )
        columns = {
            "doc_id": batch["doc_id"].take(rows),
            **{name: candidates.field(name) for name in ("first", "anchor")},
            "context": units.texts(starts, starts + counts + matcher.length - 1),
            "entries": entries,
        }
        yield pa.record_batch(columns).filter(pc.greater(pc.binary_length(entries), 0))


def _decode_window_entries(
    contexts: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each entry's context row index, offset in that context and known-duplicate flag."""
    entries, offsets = flatten_bytes(contexts["entries"])
    rows = np.repeat(np.arange(len(contexts)), np.diff(offsets))
    is_duplicate_context = contexts["copied"].to_numpy(zero_copy_only=False)
    return (
        rows,
        (entries % DUPLICATE_FLAG).astype(np.int32),
        (entries >= DUPLICATE_FLAG) | is_duplicate_context[rows],
    )


def _find_windows_to_keep(matcher: Matcher, batches: Batches) -> Batches:
    for batch in align_batches_by_key(
        split_batches(batches, "context", 1 << 19), "anchor"
    ):
        unresolved_anchors = batch["anchor"].filter(pc.invert(batch["copied"]))
        if not len(unresolved_anchors):
            continue
        batch = batch.filter(pc.is_in(batch["anchor"], unresolved_anchors))
        units = matcher.units(batch["context"])
        rows, offsets, is_duplicate = _decode_window_entries(batch)
        windows = units.offsets[rows] + offsets
        is_duplicate |= matcher.twins(units, windows, batch["anchor"].to_numpy()[rows])
        unique_windows = np.sort(windows[~is_duplicate])
        rows = rows[~is_duplicate]
        run_starts = np.flatnonzero(
            is_new(unique_windows - np.arange(len(unique_windows))) | is_new(rows)
        )
        rows = rows[run_starts]
        starts = (
            batch["first"].to_numpy()[rows]
            + unique_windows[run_starts]
            - units.offsets[rows]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "first": starts.astype(np.int32),
                "count": np.diff(run_starts, append=len(unique_windows)).astype(
                    np.int32
                ),
            }
        )


def _split_contexts(matcher: Matcher, n_grams: int, batches: Batches) -> Batches:
    """Regroup each context's windows by the minimum of their ``n_grams`` hashes, preserving order."""
    for batch in split_batches(batches, "context", 1 << 19):
        units = matcher.units(batch["context"])
        rows, offsets, is_duplicate = _decode_window_entries(batch)
        anchors = _winnow(units, matcher.length, n_grams)[0][
            units.offsets[rows] + offsets
        ]
        order = np.lexsort((anchors, rows))
        anchors = anchors[order]
        offsets = offsets[order]
        is_duplicate = is_duplicate[order]
        group_starts = np.flatnonzero(is_new(rows) | is_new(anchors))
        group_bounds = np.append(group_starts, len(order))
        rows = rows[group_starts]
        first = np.minimum.reduceat(offsets, group_starts)
        last = np.maximum.reduceat(offsets, group_starts)
        entries = (
            offsets
            - np.repeat(first, np.diff(group_bounds))
            + DUPLICATE_FLAG * is_duplicate
        )
        context_starts = units.offsets[rows]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "first": batch["first"].to_numpy()[rows] + first,
                "anchor": anchors[group_starts],
                "context": units.texts(
                    context_starts + first, context_starts + last + matcher.length
                ),
                "entries": build_binary_column(entries.astype(np.uint8), group_bounds),
            }
        )


def _strip_repeated_spans(matcher: Matcher, batches: Batches) -> Batches:
    for batch in split_batches(batches, "text"):
        units = matcher.units(batch["text"])
        rows, starts, ends = _find_spans_to_remove(matcher, batch, units)
        boundaries = np.column_stack([units.bounds[starts], units.bounds[ends]]).ravel()
        segment_sizes = np.diff(boundaries, prepend=0, append=len(units.data))
        kept_bytes = units.data[
            np.repeat(np.arange(len(segment_sizes)) % 2 == 0, segment_sizes)
        ]
        span_offsets = np.searchsorted(rows, np.arange(len(batch) + 1))
        kept_offsets = (
            units.bounds[units.offsets]
            - sizes_to_offsets(segment_sizes[1::2])[span_offsets]
        )
        doc_starts = units.offsets[rows]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "kept": build_binary_column(kept_bytes, kept_offsets),
                "n_units": np.diff(units.offsets),
                "n_removed": np.diff(sizes_to_offsets(ends - starts)[span_offsets]),
                "spans": build_span_column(
                    len(batch), rows, starts - doc_starts, ends - doc_starts
                ),
            }
        )


def _find_spans_to_remove(
    matcher: Matcher, batch: pa.RecordBatch, units: TextUnits
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and end of each maximal span covered by duplicate windows."""
    deltas = np.zeros(units.offsets[-1] + 1, np.int8)
    for column, sign in (("suspects", 1), ("cleared", -1)):
        _, starts, counts = _flatten_stretches(batch[column], units)
        deltas[starts] += sign
        deltas[starts + counts] -= sign
    duplicates = np.flatnonzero(np.cumsum(deltas, dtype=np.int8))
    rows = find_row_indices(units.offsets, duplicates)
    is_span_start = is_new(rows)
    is_span_start[1:] |= np.diff(duplicates) > matcher.length
    return (
        rows[is_span_start],
        duplicates[is_span_start],
        duplicates[np.roll(is_span_start, -1)] + matcher.length,
    )
