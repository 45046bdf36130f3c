"""Byte-level substring deduplication using suffix arrays.

Each task splits its documents into shards and builds a suffix array and a longest common prefix
(LCP) array for each. This finds the duplicates within a shard and sorts the remaining suffixes. The
sorted suffixes are then partitioned by anchor (see ``repeats``), and the sorted runs from different
shards are merged using binary search.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from raidmeter.llm.batches import (
    build_binary_column,
    flatten_bytes,
    is_new,
    concat_ranges,
    find_row_indices,
)
from raidmeter.llm.repeats import DUPLICATE_FLAG, Matcher, TextUnits, remove_repeats

# Sort keys pack three integers below this limit into 63 bits.
_MAX_SHARD_BYTES = 1 << 21


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 200,
    shard_bytes: int = 1 << 18,
    crowd: int = 1_000,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that occurs more than once.

    Texts are encoded as UTF-8. All occurrences are removed, within or across documents; they may
    overlap but never cross a document boundary. Returns each document's ``doc_id``, ``kept``
    (binary, since a removal may split a multi-byte character), ``n_bytes``, ``n_removed`` and
    ``spans``, the maximal removed ranges as end-exclusive byte offsets.

    Null texts are treated as empty, and long texts span multiple shards. Rows with a null id are
    dropped. Rows are first deduplicated by id, keeping the maximum text, so rows that share an id
    do not count as repeats. Other columns are ignored, and empty input produces empty output.
    ``shard_bytes`` and ``crowd`` (the per-anchor skew threshold) affect only performance.
    """
    deduped_df = remove_repeats(docs, SuffixArrayMatcher(min_bytes, shard_bytes), crowd)
    return deduped_df.withColumnRenamed("n_units", "n_bytes")


class SuffixArrayMatcher(Matcher):
    """Matches byte windows by comparing the prefixes of sorted suffixes."""

    def __init__(self, length: int, shard_bytes: int):
        super().__init__(length)
        if not 0 < shard_bytes < _MAX_SHARD_BYTES - length - self.n_grams:
            raise ValueError(
                f"a shard and a window must fit into {_MAX_SHARD_BYTES} bytes"
            )
        self.shard_bytes = shard_bytes

    def units(self, texts: pa.Array) -> TextUnits:
        """Split texts into single bytes."""
        data, offsets = flatten_bytes(texts)
        return TextUnits(data, np.arange(len(data) + 1), offsets)

    def entries(
        self, units: TextUnits, starts: np.ndarray, counts: np.ndarray
    ) -> pa.Array:
        """Encode each stretch's windows in sorted order, deduplicated within each shard."""
        boundaries = [*np.flatnonzero(is_new(starts // self.shard_bytes)), len(starts)]
        shard_entries = (
            self._shard_runs(units.data, starts[a:b], counts[a:b])
            for a, b in pairwise(boundaries)
        )
        return pa.concat_arrays(list(shard_entries))

    def _shard_runs(
        self, data: np.ndarray, starts: np.ndarray, counts: np.ndarray
    ) -> pa.Array:
        shard = data[starts[0] : starts[-1] + counts[-1] + self.length - 1]
        starts = starts - starts[0]
        suffixes = build_suffix_array(shard)
        group_ids = np.cumsum(build_lcp_array(shard, suffixes) < self.length)
        stretch_by_offset = np.full(len(shard), -1)
        stretch_by_offset[concat_ranges(starts, counts)] = np.repeat(
            np.arange(len(starts)), counts
        )
        candidates = np.flatnonzero(stretch_by_offset[suffixes] >= 0)
        is_group_start = is_new(group_ids[candidates])
        windows = suffixes[candidates[is_group_start]]
        is_duplicate = ~np.roll(is_group_start, -1)[is_group_start]
        stretch_ids = stretch_by_offset[windows]
        entries = (
            windows - starts[stretch_ids] + DUPLICATE_FLAG * is_duplicate
        ).astype(np.uint8)
        order = np.argsort(
            stretch_ids.astype(np.min_scalar_type(len(starts))), kind="stable"
        )
        offsets = np.searchsorted(stretch_ids[order], np.arange(len(starts) + 1))
        return build_binary_column(entries[order], offsets)

    def twins(
        self, units: TextUnits, windows: np.ndarray, anchors: np.ndarray
    ) -> np.ndarray:
        """Flag duplicate windows by merging each anchor's sorted runs pairwise until one remains."""
        prefixes = sliding_window_view(units.data, self.length)
        runs = find_row_indices(units.offsets, windows)
        first_run = runs[np.searchsorted(anchors, anchors)]
        last_run_idx = (
            runs[np.searchsorted(anchors, anchors, side="right") - 1] - first_run
        )
        run_idx = runs - first_run
        is_duplicate = np.zeros(len(windows), bool)
        pending = np.flatnonzero(last_run_idx)
        while len(pending):
            # Prefix each key with its run pair id so a single search handles all pairs.
            pair_ids = (
                (first_run + run_idx // 2)[pending]
                .astype(">u4")[:, None]
                .view(np.uint8)
            )
            keys = np.hstack([pair_ids, prefixes[windows[pending]]]).view(
                f"S{4 + self.length}"
            )[:, 0]
            is_right = run_idx[pending] % 2 == 1
            left = pending[~is_right]
            left_keys = keys[~is_right]
            right = pending[is_right]
            right_keys = keys[is_right]
            positions = np.searchsorted(left_keys, right_keys)
            is_match = left_keys.take(positions, mode="clip") == right_keys
            is_duplicate[left[positions[is_match]]] = is_duplicate[right[is_match]] = (
                True
            )
            merged = np.insert(left, positions[~is_match], right[~is_match])
            run_idx = run_idx // 2
            last_run_idx = last_run_idx // 2
            pending = merged[last_run_idx[merged] > 0]
        return is_duplicate


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Build a shard's suffix array by prefix doubling (Larsson and Sadakane, 2007).

    Suffixes with the same prefix form a group, ranked by its first position in the array. Each pass
    sorts only the groups that still have ties, using the rank of the suffix ``depth`` bytes ahead,
    which doubles the sorted prefix length.
    """
    bits = len(data).bit_length()
    keys, depth = _pack_leading_bytes(data, 63 - bits)
    slots = starts = np.arange(len(data))
    suffixes = np.empty(len(data), np.int64)
    ranks = np.zeros(len(data) + 1, np.int32)
    while len(slots):
        packed = np.sort(keys << bits | starts)
        starts = packed & ((1 << bits) - 1)
        is_group_start = is_new(packed >> bits)
        group_ranks = np.maximum.accumulate(slots * is_group_start) + 1
        suffixes[slots], ranks[starts] = starts, group_ranks
        unsorted = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        slots, starts = slots[unsorted], starts[unsorted]
        keys = group_ranks[unsorted] << bits | ranks[starts + depth]
        depth *= 2
    return suffixes


def _pack_leading_bytes(data: np.ndarray, bits: int) -> tuple[np.ndarray, int]:
    """Pack as many leading bytes of each suffix as fit in ``bits``; return the keys and byte count."""
    symbols = np.cumsum(np.bincount(data) > 0)
    base = int(symbols[-1]) + 1
    padded = np.concatenate([symbols[data], np.zeros(bits, np.int64)])
    keys, depth = padded[: len(data)], 1
    while base ** (depth + 1) <= 1 << bits:
        keys = keys * base + padded[depth : depth + len(data)]
        depth = depth + 1
    return keys, depth


def build_lcp_array(data: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return each sorted suffix's common prefix length with its predecessor (Kasai et al., 2001).

    Lengths are computed in text order. When a suffix and its predecessor are the previous pair with
    a shared first byte dropped, the previous length minus one is reused. All other suffixes are
    compared in vectorized blocks.
    """
    positions = np.arange(len(data))
    predecessors = np.empty(len(data), np.int64)
    predecessors[suffixes] = np.concatenate([[len(data)], suffixes[:-1]])
    is_reducible = np.zeros(len(data), bool)
    is_reducible[1:] = (predecessors[1:] == predecessors[:-1] + 1) & (
        data[:-1] == data[predecessors[1:] - 1]
    )

    padded = np.concatenate([data, np.zeros(len(data) + 16, np.uint8)])
    max_lengths = len(data) - np.maximum(positions, predecessors)
    lengths = np.zeros(len(data), np.int64)
    pending = np.flatnonzero(~is_reducible)
    n_matched = 0
    width = 16
    while len(pending):
        blocks = sliding_window_view(padded[n_matched:], width)
        mismatches = blocks[pending] != blocks[predecessors[pending]]
        n_equal = mismatches.argmax(axis=1)
        is_block_equal = (n_equal == 0) & ~mismatches[:, 0]
        lengths[pending] = n_matched + n_equal + width * is_block_equal
        n_matched = n_matched + width
        width = 2 * width
        pending = pending[is_block_equal]
        pending = pending[max_lengths[pending] > n_matched]
    ends = np.maximum.accumulate(positions + np.minimum(lengths, max_lengths))
    return (ends - positions)[suffixes]
