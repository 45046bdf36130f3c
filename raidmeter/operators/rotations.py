"""Rotations: n-grams of consecutive spells that an actor repeats within one encounter.

An n-gram never occurs more often than its prefix, so counting all lengths in one pass gives the
same result as a level-wise search. Overlapping occurrences are all counted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from raidmeter.operators.encounters import ENCOUNTER
from raidmeter.operators.sequences import (
    SEPARATOR,
    SEQUENCE_KEY,
    SpellSequences,
    ngram_columns,
)
from raidmeter.scaling.joins import skew_join
from raidmeter.scaling.ordered import top_n_per_group
from raidmeter.scaling.scratch import checkpoint_with_stats

# An n-gram of two to five spells is frequent if it occurs more than five times.
NGRAM_LENGTHS = (2, 3, 4, 5)
MIN_SUPPORT = 6

NGRAM_KEY = [*SEQUENCE_KEY, "length", "pattern"]


def _count_frequent_ngrams(
    ngrams: DataFrame, keys: Sequence[str], min_support: int, **min_exprs: str
) -> DataFrame:
    """Return the frequent ``ngrams`` with their ``support`` and the minimum of each of ``min_exprs``.

    N-grams are pre-aggregated per chunk, and infrequent ones from single-chunk sequences are
    dropped before the shuffle. The empty n-gram always counts as frequent.
    """
    is_frequent = f"support >= {min_support:d} OR length = 0"
    per_chunk = ngrams.groupBy(*keys, "chunk", "is_whole").agg(
        F.expr("count(*) AS support"),
        *(F.expr(f"min({expr}) AS {name}") for name, expr in min_exprs.items()),
    )
    candidates = per_chunk.where(f"{is_frequent} OR NOT is_whole")
    totals = candidates.groupBy(*keys).agg(
        F.expr("sum(support) AS support"),
        *(F.expr(f"min({name}) AS {name}") for name in min_exprs),
    )
    return totals.where(is_frequent)


def find_frequent_ngrams(
    sequences: SpellSequences,
    lengths: Sequence[int] = NGRAM_LENGTHS,
    min_support: int = MIN_SUPPORT,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return each sequence's frequent n-grams with ``support``, ``first_pos`` and ``first_line``.

    ``carry`` lists the encounter columns to pass through.
    """
    ngrams = sequences.runs(lengths, min_support)
    return _count_frequent_ngrams(
        ngrams, [*NGRAM_KEY, *carry], min_support, first_pos="pos", first_line="line_no"
    )


def find_ngram_occurrences(
    sequences: SpellSequences,
    lengths: Sequence[int] = NGRAM_LENGTHS,
    min_support: int = MIN_SUPPORT,
) -> DataFrame:
    """Return the rows of ``SpellSequences.runs`` whose n-gram is frequent in its sequence."""
    ngrams = sequences.runs(lengths, min_support)
    support = F.count("*").over(Window.partitionBy(*NGRAM_KEY, "chunk"))
    with_support = ngrams.where("is_whole OR length = 0").withColumn("support", support)
    occurrences = with_support.where(f"support >= {min_support:d} OR length = 0").drop(
        "support"
    )
    if sequences.most_chunks == 1:
        return occurrences
    multi_chunk_ngrams = ngrams.where("NOT is_whole AND length > 0")
    frequent_ngrams = checkpoint_with_stats(
        _count_frequent_ngrams(multi_chunk_ngrams, NGRAM_KEY, min_support)
    )
    return occurrences.unionByName(
        skew_join(multi_chunk_ngrams, frequent_ngrams, NGRAM_KEY, "left_semi")
    )


def find_longest_ngram_lengths(sequences: SpellSequences) -> DataFrame:
    """Return each sequence's ``longest`` frequent n-gram length and its ``n_patterns``; 0 if none."""
    ngrams = find_frequent_ngrams(sequences, [0, *NGRAM_LENGTHS])
    per_length = ngrams.groupBy(*SEQUENCE_KEY, "length").agg(
        F.expr("count_if(length > 0) AS n_patterns"), F.expr("sum(support) AS support")
    )
    return per_length.groupBy(*SEQUENCE_KEY).agg(
        F.expr("min_by(support, length) AS n_spells"),
        F.expr("max(length) AS longest"),
        F.expr("max_by(n_patterns, length) AS n_patterns"),
    )


def find_maximal_ngrams(sequences: SpellSequences) -> DataFrame:
    """Return the frequent n-grams not contained in a longer frequent n-gram of the same sequence.

    Every contiguous part of a frequent n-gram is also frequent, so each n-gram only needs to
    eliminate its prefix and suffix of length n - 1.
    """
    last_spell = f"elt(length, {', '.join(ngram_columns(max(NGRAM_LENGTHS)))})"
    frequent_ngrams = _count_frequent_ngrams(
        sequences.runs(NGRAM_LENGTHS, MIN_SUPPORT),
        NGRAM_KEY,
        MIN_SUPPORT,
        first_chars=f"length(spell) + {len(SEPARATOR)}",
        last_chars=f"length({last_spell}) + {len(SEPARATOR)}",
    )
    with_subpatterns = frequent_ngrams.selectExpr(
        *SEQUENCE_KEY,
        """stack(3,
            length, pattern, support,
            length - 1, left(pattern, length(pattern) - last_chars), 0L,
            length - 1, substr(pattern, first_chars + 1), 0L) AS (length, pattern, support)""",
    )
    return (
        with_subpatterns.groupBy(*NGRAM_KEY)
        .agg(F.expr("min(support) AS support"))
        .where("support > 0")
    )


def compute_coverage(sequences: SpellSequences, length: int = 3) -> DataFrame:
    """Count the casts covered by a frequent n-gram, and the uncovered gaps, in each sequence.

    Every occurrence marks its own positions and the one after it. A marked but uncovered position
    therefore ends a covered range, so ranges can be counted without sorting.
    """
    marked_positions = find_ngram_occurrences(sequences, [0, length]).selectExpr(
        *SEQUENCE_KEY,
        "length",
        "posexplode(sequence(pos, pos + length)) AS (step, pos)",
    )
    positions = marked_positions.groupBy(*SEQUENCE_KEY, "pos").agg(
        F.expr("bool_or(length = 0) AS is_cast"),
        F.expr("bool_or(step < length) FILTER (WHERE length > 0) AS is_covered"),
    )
    coverage_stats = positions.groupBy(*SEQUENCE_KEY).agg(
        F.expr("count_if(is_cast) AS n_spells"),
        F.expr("count_if(is_covered) AS n_covered"),
        F.expr("count_if(NOT is_covered) AS n_stretches"),
        F.expr("min(pos) FILTER (WHERE is_covered) AS first_pos"),
        F.expr("max(pos) FILTER (WHERE NOT is_covered) AS end_pos"),
    )
    return coverage_stats.selectExpr(
        *SEQUENCE_KEY,
        "n_spells",
        "n_covered",
        "n_covered / n_spells AS coverage",
        "coalesce(n_stretches - 1 + int(first_pos > 0) + int(end_pos < n_spells), 1) AS n_breaks",
    )


def find_first_frequent_pairs(sequences: SpellSequences) -> DataFrame:
    """Return each encounter's first frequent spell pair in log order, with its actor."""
    return (
        find_frequent_ngrams(sequences, [2])
        .groupBy(*ENCOUNTER)
        .agg(
            F.expr("min_by(actor, first_line) AS pair_actor"),
            F.expr("min_by(pattern, first_line) AS pair_pattern"),
        )
    )


def count_transitions(sequences: SpellSequences) -> DataFrame:
    """Count each actor's transitions from ``spell`` to ``next_spell`` across all their sequences."""
    pairs = sequences.casts().where("next_1 IS NOT NULL")
    return pairs.groupBy("actor", "spell", F.expr("next_1 AS next_spell")).agg(
        F.expr("count(*) AS n_pairs")
    )


def compute_transition_probabilities(sequences: SpellSequences) -> DataFrame:
    """Return the transition counts with their ``probability`` given the actor and first spell."""
    total_pairs = F.sum("n_pairs").over(Window.partitionBy("actor", "spell"))
    return count_transitions(sequences).withColumn(
        "probability", F.col("n_pairs") / total_pairs
    )


def find_common_openings(sequences: SpellSequences, top_n: int = 10) -> DataFrame:
    """Return the most common openings (a sequence's first ``max_length`` spells) per boss."""
    length = sequences.max_length
    prefixes = sequences.chunks.where("first_pos = 0 AND boss IS NOT NULL").selectExpr(
        "boss",
        "actor",
        f"slice(concat(casts.spell, ahead.spell), 1, {length}) AS spells",
    )
    openings = (
        prefixes.where(f"size(spells) = {length}")
        .groupBy("boss", F.array_join("spells", SEPARATOR).alias("opening"))
        .agg(F.expr("count(*) AS n_uses"), F.expr("count(DISTINCT actor) AS n_players"))
    )
    return top_n_per_group(openings, ["boss"], [F.desc("n_uses"), "opening"], top_n)


def find_common_rotations(
    sequences: SpellSequences, rates: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the rotations used by the most actors per boss and length, with their mean ``rates``."""
    ngrams = find_frequent_ngrams(sequences, carry=["boss"]).where("boss IS NOT NULL")
    with_rates = ngrams.join(
        rates.select(*SEQUENCE_KEY, "rate").hint("merge"), SEQUENCE_KEY, "left"
    )
    rotations = with_rates.groupBy("boss", "length", "pattern").agg(
        F.expr("count(DISTINCT actor) AS n_players"),
        F.expr("sum(support) AS support"),
        F.expr("avg(rate) AS mean_rate"),
    )
    order = [F.desc("n_players"), F.desc("support"), "pattern"]
    return top_n_per_group(rotations, ["boss", "length"], order, top_n)
