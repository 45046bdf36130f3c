"""Word-level substring deduplication using seed-and-extend matching.

Candidates are grouped by their winnowing anchors (see ``repeats``). Each occurrence of an anchor is
a seed, which is extended left and right one word at a time. All seeds of an anchor are extended
together as equivalence classes that split where words differ, which avoids pairwise comparisons.
"""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from raidmeter.llm.batches import build_binary_column, flatten_bytes, is_new
from raidmeter.llm.repeats import Matcher, TextUnits, remove_repeats

_SPACE = 0x20


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 35, crowd: int = 1_000
) -> DataFrame:
    """Remove every word covered by a sequence of ``min_words`` words that occurs more than once.

    All occurrences are removed, within or across documents, including overlapping ones. Words are
    split on ASCII whitespace and compared exactly. Returns each document's ``doc_id``, ``text``
    (the remaining words, joined by single spaces), ``n_words``, ``n_removed`` and ``spans``, the
    maximal removed ranges as end-exclusive word offsets.

    Null or empty texts have no words, and long texts are not truncated. Rows with a null id are
    dropped. Rows are first deduplicated by id, keeping the maximum text, so rows that share an id
    do not count as repeats. Other columns are ignored, and empty input produces empty output.
    ``crowd`` is the per-anchor skew threshold and affects only the query plan.
    """
    return remove_repeats(docs, SeedAndExtend(min_words), crowd).selectExpr(
        "doc_id",
        "rtrim(CAST(kept AS STRING)) AS text",
        "n_units AS n_words",
        "n_removed",
        "spans",
    )


class SeedAndExtend(Matcher):
    """Matches word windows by extending outward from their anchors."""

    def units(self, texts: pa.Array) -> TextUnits:
        """Split texts into words, each followed by exactly one space."""
        data, offsets = flatten_bytes(texts)
        data = np.insert(data, offsets[1:], _SPACE)
        in_word = (data != _SPACE) & ((data < 0x09) | (data > 0x0D))
        word_ends = np.flatnonzero(in_word[:-1] & ~in_word[1:]) + 1
        data[word_ends], in_word[word_ends] = _SPACE, True
        data = data[in_word]
        bounds = np.concatenate([[0], np.flatnonzero(data == _SPACE) + 1])
        return TextUnits(
            data, bounds, np.searchsorted(word_ends, offsets + np.arange(len(offsets)))
        )

    def twins(
        self, units: TextUnits, windows: np.ndarray, anchors: np.ndarray
    ) -> np.ndarray:
        """Flag windows whose seed still matches another seed when extended to both window ends."""
        word_ids = (
            build_binary_column(units.data, units.bounds)
            .dictionary_encode()
            .indices.to_numpy()
        )
        hashes = units.gram_hashes(self.gram, 0, len(word_ids))
        seed_offsets = sliding_window_view(hashes, self.n_grams)[windows].argmin(axis=1)
        is_new_seed = is_new(windows + seed_offsets)
        seeds = (windows + seed_offsets)[is_new_seed]
        seed_idx = np.cumsum(is_new_seed) - 1
        class_ids = np.cumsum(is_new(anchors[is_new_seed])) - 1
        left = _extend_seeds(word_ids, seeds, class_ids, range(-1, -self.n_grams, -1))
        right = _extend_seeds(word_ids, seeds, class_ids, range(self.length))
        combined_ids = (
            left[seed_offsets, seed_idx] * len(seeds)
            + right[self.length - seed_offsets, seed_idx]
        )
        _, group_ids, group_sizes = np.unique(
            combined_ids * self.n_grams + seed_offsets,
            return_inverse=True,
            return_counts=True,
        )
        return group_sizes[group_ids] > 1


def _extend_seeds(
    word_ids: np.ndarray, seeds: np.ndarray, class_ids: np.ndarray, steps: range
) -> np.ndarray:
    """Return a matrix whose row ``n`` gives seeds the same class id if their first ``n`` steps match."""
    classes_by_step = [class_ids]
    for step in steps:
        refined_keys = classes_by_step[-1] * len(word_ids) + word_ids.take(
            seeds + step, mode="clip"
        )
        classes_by_step.append(np.unique(refined_keys, return_inverse=True)[1])
    return np.stack(classes_by_step)
