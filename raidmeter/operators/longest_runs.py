"""Find the longest frequent run of spells in each sequence, with no length limit.

Extending runs one spell at a time takes n steps for a result of length n. Prefix doubling (Karp,
Miller and Rosenberg, 1972) takes about 2 * log2(n). Equal runs share an integer label, derived from
the labels of their two halves. Lengths double until no run is frequent. Each sequence's runs are
then extended by decreasing powers of two, keeping every extension that yields a frequent run.

Sequences that fit in a single task are searched in memory, in batches. Oversized sequences use the
same algorithm implemented with distributed joins.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raidmeter.operators.rotations import MIN_SUPPORT
from raidmeter.operators.sequences import SEPARATOR, SEQUENCE_KEY, SpellSequences
from raidmeter.scaling.joins import skew_join, with_join_hint
from raidmeter.scaling.limits import TASK_ROWS
from raidmeter.scaling.scratch import checkpoint, checkpoint_with_stats, store

_RESULT_COLUMNS = [*SEQUENCE_KEY, "length", "pattern", "support", "first_pos"]
_INFREQUENT_CODE = -1


def find_longest_runs(
    sequences: SpellSequences, min_support: int = MIN_SUPPORT
) -> DataFrame:
    """Find each sequence's longest frequent run (length >= 2); break ties by support, then position."""
    chunks = sequences.pieces.selectExpr(
        *SEQUENCE_KEY, "chunk", "is_whole", "casts.spell AS spells"
    )
    arrays = chunks.where("is_whole").select(*SEQUENCE_KEY, "spells")
    if sequences.most_chunks == 1:
        return _search_arrays(arrays, min_support)

    partial_chunks = chunks.where("NOT is_whole")
    sizes = partial_chunks.groupBy(*SEQUENCE_KEY).agg(
        F.expr("sum(size(spells)) AS n_spells")
    )
    oversized = checkpoint_with_stats(
        sizes.where(f"n_spells > {TASK_ROWS.of(chunks.sparkSession)}")
    )
    reassembled = (
        partial_chunks.join(with_join_hint(oversized), SEQUENCE_KEY, "left_anti")
        .groupBy(*SEQUENCE_KEY)
        .agg(
            F.expr(
                "flatten(sort_array(collect_list(struct(chunk, spells))).spells) AS spells"
            )
        )
    )
    longest_runs = _search_arrays(arrays.unionByName(reassembled), min_support)
    if oversized.n_rows:
        casts = sequences.casts().join(
            with_join_hint(oversized), SEQUENCE_KEY, "left_semi"
        )
        longest_runs = longest_runs.unionByName(_search_by_joins(casts, min_support))
    return longest_runs


def _search_arrays(arrays: DataFrame, min_support: int) -> DataFrame:
    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spells = batch["spells"]
            codes = spells.flatten().dictionary_encode().indices.to_numpy()
            run_stats = _find_longest_in_arrays(
                codes, spells.value_lengths().to_numpy(), min_support
            )
            for name, values in zip(("length", "support", "first_pos"), run_stats):
                batch = batch.append_column(name, pa.array(values, pa.int64()))
            yield batch

    schema = arrays.selectExpr(
        "*", "0L AS length", "0L AS support", "0L AS first_pos"
    ).schema
    longest_runs = arrays.where(f"size(spells) > {min_support}").mapInArrow(
        search_batches, schema
    )
    pattern = F.expr(
        f"array_join(slice(spells, int(first_pos) + 1, int(length)), '{SEPARATOR}')"
    )
    with_pattern = longest_runs.where("length >= 2").withColumn("pattern", pattern)
    return with_pattern.withColumn("length", F.expr("int(length)")).select(
        _RESULT_COLUMNS
    )


def _find_longest_in_arrays(
    codes: np.ndarray, sizes: np.ndarray, min_support: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the longest frequent run's length, support and first position for each sequence.

    ``codes`` holds the concatenated sequences and ``sizes`` holds their lengths.
    """
    sequence_ids = np.repeat(np.arange(len(sizes)), sizes)
    end_offsets = np.cumsum(sizes)
    positions = np.arange(len(codes))

    def extend_labels(
        heads: np.ndarray, head_length: np.ndarray | int, tails: np.ndarray
    ) -> np.ndarray:
        tail_starts = positions + head_length
        starts = np.flatnonzero(
            (heads != _INFREQUENT_CODE) & (tail_starts < end_offsets[sequence_ids])
        )
        starts = starts[tails[tail_starts[starts]] != _INFREQUENT_CODE]
        pair_keys = heads[starts] * len(codes) + tails[tail_starts[starts]]
        _, pair_labels, counts = np.unique(
            pair_keys, return_inverse=True, return_counts=True
        )
        labels = np.full(len(codes), _INFREQUENT_CODE)
        labels[starts] = np.where(
            counts[pair_labels] >= min_support, pair_labels, _INFREQUENT_CODE
        )
        return labels

    levels = [extend_labels(sequence_ids, 0, codes)]
    while (levels[-1] != _INFREQUENT_CODE).any():
        levels.append(extend_labels(levels[-1], 2 ** (len(levels) - 1), levels[-1]))

    run_labels = sequence_ids
    run_lengths = np.zeros(len(sizes), dtype=np.int64)
    for exponent in reversed(range(len(levels) - 1)):
        extended_labels = extend_labels(
            run_labels, run_lengths[sequence_ids], levels[exponent]
        )
        is_extended = (
            np.bincount(
                sequence_ids[extended_labels != _INFREQUENT_CODE], minlength=len(sizes)
            )
            > 0
        )
        run_labels = np.where(is_extended[sequence_ids], extended_labels, run_labels)
        run_lengths[is_extended] += 2**exponent

    starts = np.flatnonzero(run_labels != _INFREQUENT_CODE)
    _, first_indices, counts = np.unique(
        sequence_ids[starts] * len(codes) + run_labels[starts],
        return_index=True,
        return_counts=True,
    )
    first_indices = starts[first_indices]
    sort_order = np.lexsort((first_indices, -counts, sequence_ids[first_indices]))
    best_indices = sort_order[
        np.unique(sequence_ids[first_indices][sort_order], return_index=True)[1]
    ]
    return (
        run_lengths,
        counts[best_indices],
        first_indices[best_indices] - (end_offsets - sizes),
    )


def _label_frequent_runs(runs: DataFrame, min_support: int) -> DataFrame:
    """Keep runs whose ``content`` is frequent, labelled with the position of its first occurrence."""
    run_key = [*SEQUENCE_KEY, "content"]
    labels = runs.groupBy(*run_key).agg(
        F.expr("min(pos) AS name"), F.expr("count(*) AS support")
    )
    frequent_labels = checkpoint_with_stats(labels.where(f"support >= {min_support}"))
    return store(skew_join(runs, frequent_labels, run_key).drop("content"))


def _extend_runs(heads: DataFrame, tails: DataFrame, min_support: int) -> DataFrame:
    """Concatenate each head with the tail that immediately follows it and keep the frequent runs."""
    left = heads.selectExpr(
        *SEQUENCE_KEY, "pos", "length", "name", "pos + length AS seam"
    )
    right = tails.selectExpr(
        *SEQUENCE_KEY, "pos AS seam", "length AS tail_length", "name AS tail_name"
    )
    joined = left.join(right.hint("merge"), [*SEQUENCE_KEY, "seam"]).selectExpr(
        *SEQUENCE_KEY,
        "pos",
        "length + tail_length AS length",
        "struct(name, tail_name) AS content",
    )
    return _label_frequent_runs(checkpoint(joined), min_support)


def _search_by_joins(casts: DataFrame, min_support: int) -> DataFrame:
    casts = store(casts.select(*SEQUENCE_KEY, "pos", "spell"))
    unigrams = casts.selectExpr(*SEQUENCE_KEY, "pos", "1 AS length", "spell AS content")
    levels = [_label_frequent_runs(unigrams, min_support)]
    while not (doubled := _extend_runs(levels[-1], levels[-1], min_support)).isEmpty():
        levels.append(doubled)

    runs = levels.pop()
    for level in reversed(levels):
        candidates = runs.unionByName(
            _extend_runs(runs, level, min_support)
        ).unionByName(level)
        max_lengths = checkpoint_with_stats(
            candidates.groupBy(*SEQUENCE_KEY).agg(F.expr("max(length) AS length"))
        )
        runs = store(skew_join(candidates, max_lengths, [*SEQUENCE_KEY, "length"]))

    longest_runs = (
        runs.where("length >= 2")
        .groupBy(*SEQUENCE_KEY, "length")
        .agg(F.expr("min(struct(-support, pos, support)) AS best"))
        .selectExpr(
            *SEQUENCE_KEY, "length", "best.support AS support", "best.pos AS first_pos"
        )
    )
    spells = casts.join(
        with_join_hint(checkpoint_with_stats(longest_runs)), SEQUENCE_KEY
    ).where("pos >= first_pos AND pos < first_pos + length")
    sorted_spells_expr = "sort_array(collect_list(struct(pos, spell))).spell"
    patterns = spells.groupBy(*longest_runs.columns).agg(
        F.expr(f"array_join({sorted_spells_expr}, '{SEPARATOR}') AS pattern")
    )
    return patterns.select(_RESULT_COLUMNS)
