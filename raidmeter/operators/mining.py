"""Frequent pattern mining on spells: sequential patterns, itemsets and association rules."""

import math
from collections.abc import Iterable
from fractions import Fraction
from typing import NamedTuple

import pandas as pd
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raidmeter.functions.kinds import DAMAGE, MatchRule, in_series
from raidmeter.operators.combat_log import CombatLog
from raidmeter.operators.rotations import MIN_SUPPORT
from raidmeter.operators.sequences import SEPARATOR, SEQUENCE_KEY, SpellSequences
from raidmeter.scaling.joins import skew_join
from raidmeter.scaling.scratch import checkpoint, checkpoint_with_stats, store

SET_SEPARATOR = " + "

# Number of chunks of a long sequence to merge in each step.
_MERGE_FAN_IN = 32


class SupportThreshold(NamedTuple):
    """Minimum support as a count and as a fraction of all sequences or baskets; both must be met."""

    count: int = MIN_SUPPORT
    share: Fraction = Fraction(1, 20)

    def among(self, total: int) -> int:
        return max(self.count, math.ceil(self.share * total))


DEFAULT_SUPPORT_THRESHOLD = SupportThreshold()


def _run_prefix_span(
    df: DataFrame, total: int, min_support: int, max_length: int
) -> DataFrame:
    """Return ``spells`` and ``support`` for patterns in at least ``min_support`` of ``total`` rows."""
    if min_support > total:
        return df.selectExpr("flatten(sequence) AS spells", "0L AS support").limit(0)
    # Subtract 0.5 so that PrefixSpan's floating-point ceiling yields exactly min_support.
    miner = PrefixSpan(
        minSupport=(min_support - 0.5) / total, maxPatternLength=max_length
    )
    patterns = miner.findFrequentSequentialPatterns(df)
    return patterns.selectExpr("flatten(sequence) AS spells", "freq AS support")


def prune_sequence(
    spells: Iterable[str], frequent_spells: frozenset[str], max_length: int
) -> list[str]:
    """Return a subsequence that preserves all gapped patterns of up to ``max_length`` frequent spells.

    A cast is kept only if the leftmost match of such a pattern ends on it. ``min_lengths`` maps
    each spell to the length of the shortest pattern whose leftmost match would end on its next cast.
    """
    min_lengths = dict.fromkeys(frequent_spells, 1)
    pruned = []
    for spell in spells:
        length = min_lengths.get(spell, max_length + 1)
        if length <= max_length:
            pruned.append(spell)
            min_lengths = {
                other: min(min_length, length + 1)
                for other, min_length in min_lengths.items()
            }
            min_lengths[spell] = length + 1
    return pruned


def _merge_chunks(
    spell_chunks: DataFrame, max_chunks: int, min_support: int, max_length: int
) -> DataFrame:
    """Merge each multi-chunk sequence into one array, pruning at every step to limit its size."""
    sequence_spells = spell_chunks.selectExpr(
        *SEQUENCE_KEY, "explode(array_distinct(spells)) AS spell"
    ).distinct()
    # Safe to collect: the row count is at most the mean spells per sequence / the support fraction.
    spell_counts = (
        sequence_spells.groupBy("spell")
        .count()
        .where(f"count >= {min_support}")
        .collect()
    )
    frequent_spells = frozenset(row.spell for row in spell_counts)

    @F.pandas_udf("array<string>")
    def prune_udf(arrays: pd.Series) -> pd.Series:
        return arrays.map(
            lambda spells: prune_sequence(spells, frequent_spells, max_length)
        )

    chunks = spell_chunks.where("NOT is_whole").withColumn(
        "spells", prune_udf("spells")
    )
    while max_chunks > 1:
        merged = chunks.groupBy(
            *SEQUENCE_KEY, F.expr(f"chunk DIV {_MERGE_FAN_IN} AS parent")
        ).agg(
            F.expr(
                "flatten(sort_array(collect_list(struct(chunk, spells))).spells) AS spells"
            )
        )
        chunks = merged.select(
            *SEQUENCE_KEY,
            F.expr("parent AS chunk"),
            prune_udf("spells").alias("spells"),
        )
        max_chunks = math.ceil(max_chunks / _MERGE_FAN_IN)
    return chunks


def mine_gapped_patterns(
    sequences: SpellSequences, threshold: SupportThreshold = DEFAULT_SUPPORT_THRESHOLD
) -> DataFrame:
    """Mine frequent sequential patterns of two or more spells, allowing gaps of any size."""
    spell_chunks = checkpoint(
        sequences.pieces.selectExpr(
            *SEQUENCE_KEY, "chunk", "is_whole", "casts.spell AS spells"
        )
    )
    spell_arrays = spell_chunks.where("is_whole").select("spells")
    n_sequences = spell_arrays.count()
    if sequences.most_chunks > 1:
        n_sequences += (
            spell_chunks.where("NOT is_whole").select(SEQUENCE_KEY).distinct().count()
        )
        merged = _merge_chunks(
            spell_chunks,
            sequences.most_chunks,
            threshold.among(n_sequences),
            sequences.max_length,
        )
        spell_arrays = spell_arrays.unionByName(checkpoint(merged.select("spells")))
    itemset_sequences = spell_arrays.selectExpr(
        "transform(spells, spell -> array(spell)) AS sequence"
    )
    patterns = _run_prefix_span(
        itemset_sequences,
        n_sequences,
        threshold.among(n_sequences),
        sequences.max_length,
    )
    return patterns.where("size(spells) >= 2").selectExpr(
        "size(spells) AS length",
        f"array_join(spells, '{SEPARATOR}') AS pattern",
        "support",
    )


def get_spells_used(log: CombatLog) -> DataFrame:
    """Return the distinct damage spells per unit (including the boss) and time-based encounter."""
    is_damage_cast = in_series(MatchRule.CONTAINS, DAMAGE) & F.expr(
        "actor IS NOT NULL AND spell IS NOT NULL"
    )
    casts = log.by_time("actor", "spell", where=is_damage_cast, once=False)
    return casts.select(*SEQUENCE_KEY, "spell").distinct()


def _mine_frequent_itemsets(
    spells_used: DataFrame, threshold: SupportThreshold, max_size: int
) -> tuple[DataFrame, int]:
    """Return the frequent itemsets (sorted arrays, including singletons) and the basket count.

    Each basket is mined as a sequence of one itemset. FP-growth would find the same itemsets, but
    it has no size limit, so it would enumerate every subset of a large frequent itemset.
    """
    spells_used = store(spells_used)
    n_baskets = spells_used.select(SEQUENCE_KEY).distinct().count()
    min_support = threshold.among(n_baskets)
    frequent_spells = checkpoint_with_stats(
        spells_used.groupBy("spell").count().where(f"count >= {min_support}")
    )
    baskets = (
        skew_join(spells_used, frequent_spells, ["spell"], "left")
        .groupBy(*SEQUENCE_KEY)
        .agg(F.expr("array(collect_list(IF(count IS NULL, NULL, spell))) AS sequence"))
    )
    itemsets = _run_prefix_span(checkpoint(baskets), n_baskets, min_support, max_size)
    return itemsets.withColumn("spells", F.sort_array("spells")), n_baskets


def mine_spell_sets(
    spells_used: DataFrame,
    threshold: SupportThreshold = DEFAULT_SUPPORT_THRESHOLD,
    max_size: int = 5,
) -> DataFrame:
    """Mine frequent itemsets of two or more spells from the output of ``get_spells_used``."""
    itemsets, _ = _mine_frequent_itemsets(spells_used, threshold, max_size)
    return itemsets.where("size(spells) >= 2").selectExpr(
        "size(spells) AS n_spells",
        f"array_join(spells, '{SET_SEPARATOR}') AS spells",
        "support",
    )


def mine_association_rules(
    spells_used: DataFrame,
    threshold: SupportThreshold = DEFAULT_SUPPORT_THRESHOLD,
    max_size: int = 5,
    min_confidence: Fraction = Fraction(4, 5),
) -> DataFrame:
    """Mine association rules that predict one spell of a frequent itemset from the others."""
    frequent_itemsets, n_baskets = _mine_frequent_itemsets(
        spells_used, threshold, max_size
    )
    itemsets = checkpoint(frequent_itemsets)
    rules = (
        itemsets.where("size(spells) >= 2")
        .selectExpr("spells", "support", "explode(spells) AS consequent")
        .selectExpr(
            "array_remove(spells, consequent) AS antecedent", "consequent", "support"
        )
    )
    antecedents = itemsets.selectExpr(
        "spells AS antecedent", "support AS antecedent_support"
    )
    consequents = itemsets.where("size(spells) = 1").selectExpr(
        "spells[0] AS consequent", "support AS consequent_support"
    )
    numerator, denominator = min_confidence.as_integer_ratio()
    return (
        rules.join(antecedents, "antecedent")
        .where(f"support * {denominator} >= antecedent_support * {numerator}")
        .join(consequents, "consequent")
        .selectExpr(
            f"array_join(antecedent, '{SET_SEPARATOR}') AS antecedent",
            "consequent",
            "support",
            "support / antecedent_support AS confidence",
            f"support / antecedent_support / (consequent_support / {n_baskets}) AS lift",
        )
    )
