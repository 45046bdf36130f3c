"""Queries for spell usage and rotations (frequent spell sequences)."""

from pyspark.sql import DataFrame, SparkSession

from raidmeter.functions.kinds import DAMAGE
from raidmeter.functions.units import has_realm
from raidmeter.operators import mining, rotations
from raidmeter.operators.encounters import ENCOUNTER
from raidmeter.operators.headlines import coverage_with_rates
from raidmeter.operators.longest_runs import find_longest_runs
from raidmeter.operators.meters import compute_player_rates
from raidmeter.operators.search import match_watched_actors
from raidmeter.operators.sequences import SEQUENCE_KEY, SpellSequences, ngram_columns
from raidmeter.plans.archive import read_event_log
from raidmeter.sources.tables import read_table


def spell_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each actor's damage spell sequence per encounter, each spell with the next four."""
    casts = SpellSequences(read_event_log(spark, data_dir)).casts()
    return casts.select(*SEQUENCE_KEY, "pos", "line_no", *ngram_columns(5))


def spell_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all n-grams of two to five spells, regardless of support, for custom mining."""
    ngrams = SpellSequences(read_event_log(spark, data_dir)).runs(
        rotations.NGRAM_LENGTHS
    )
    return ngrams.select(*SEQUENCE_KEY, "pos", "length", "line_no", "pattern")


def frequent_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each actor's rotation: n-grams of two to five spells that occur more than five times."""
    ngrams = rotations.find_frequent_ngrams(
        SpellSequences(read_event_log(spark, data_dir))
    )
    return ngrams.select(*rotations.NGRAM_KEY, "support")


def pattern_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every occurrence of each actor's frequent n-grams in the log."""
    occurrences = rotations.find_ngram_occurrences(
        SpellSequences(read_event_log(spark, data_dir))
    )
    return occurrences.select(*SEQUENCE_KEY, "pos", "length", "line_no", "pattern")


def longest_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length of each actor's longest frequent n-gram, capped at five spells."""
    return rotations.find_longest_ngram_lengths(
        SpellSequences(read_event_log(spark, data_dir))
    )


def unbounded_rotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each actor's longest frequent n-gram, with no length limit."""
    return find_longest_runs(SpellSequences(read_event_log(spark, data_dir)))


def maximal_rotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the frequent n-grams that are not contained in a longer frequent n-gram."""
    return rotations.find_maximal_ngrams(
        SpellSequences(read_event_log(spark, data_dir))
    )


def rotation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's damage rate and the fraction of casts covered by their rotation."""
    return coverage_with_rates(read_event_log(spark, data_dir))


def spell_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's spell transition counts and probabilities across all encounters."""
    sequences = SpellSequences(
        read_event_log(spark, data_dir), has_realm(), max_length=2
    )
    return rotations.compute_transition_probabilities(sequences)


def opening_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten most common five-spell openings that players use against each boss."""
    return rotations.find_common_openings(
        SpellSequences(read_event_log(spark, data_dir), has_realm())
    )


def boss_common_rotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the rotations used by the most players against each boss, with mean damage rates."""
    log = read_event_log(spark, data_dir)
    return rotations.find_common_rotations(
        SpellSequences(log, has_realm()), compute_player_rates(log, [DAMAGE])
    )


def distinct_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct damage spells that each actor used in each encounter."""
    return mining.get_spells_used(read_event_log(spark, data_dir))


def watched_name_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct damage spells in each watched name's pooled rate, per encounter."""
    watched_names = read_table(spark, data_dir, "watched_names")
    matches = match_watched_actors(distinct_spells(spark, data_dir), watched_names)
    return matches.select(*ENCOUNTER, "watch_id", "spell").distinct()


def gapped_spell_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine sequential spell patterns with at least 5% support, allowing gaps between spells."""
    return mining.mine_gapped_patterns(SpellSequences(read_event_log(spark, data_dir)))


def spell_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets from the damage spells each actor used per encounter."""
    return mining.mine_spell_sets(distinct_spells(spark, data_dir))


def spell_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine spell association rules with at least 80% confidence."""
    return mining.mine_association_rules(distinct_spells(spark, data_dir))
