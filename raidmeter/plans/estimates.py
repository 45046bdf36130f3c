"""Queries that return approximations or model predictions rather than exact results."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from raidmeter.functions.kinds import DAMAGE
from raidmeter.functions.units import has_realm
from raidmeter.models import next_spell, play_styles, scripted_play, strength
from raidmeter.operators import neighbours, sketches
from raidmeter.operators.meters import compute_player_rates
from raidmeter.operators.rotations import count_transitions
from raidmeter.operators.sequences import SpellSequences
from raidmeter.plans.archive import read_event_log
from raidmeter.sources.tables import read_table

# Models are trained on data before this date and applied to the rest.
TRAINING_CUTOFF = date(2024, 2, 1)


def approx_active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct players per boss, weekly and overall."""
    return sketches.estimate_active_players(read_event_log(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 amount of each spell."""
    return sketches.estimate_amount_quantiles(read_event_log(spark, data_dir))


def approx_heavy_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which spell 5-grams each make up at least 0.1% of all 5-grams in the archive."""
    return sketches.estimate_frequent_ngrams(
        SpellSequences(read_event_log(spark, data_dir))
    )


def approx_rotation_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to five approximate nearest neighbours per player by rotation similarity."""
    sequences = SpellSequences(
        read_event_log(spark, data_dir), has_realm(), max_length=2
    )
    return neighbours.find_nearest_players(
        neighbours.habits(count_transitions(sequences))
    )


def next_spell_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on fights before the cutoff and return actual and predicted spells for the rest."""
    sequences = SpellSequences(
        read_event_log(spark, data_dir), has_realm(), max_length=3
    )
    return next_spell.predict_next_spells(sequences, TRAINING_CUTOFF)


def play_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group players into up to eight clusters by their damage spell distribution."""
    sequences = SpellSequences(
        read_event_log(spark, data_dir), has_realm(), max_length=1
    )
    return play_styles.cluster_actors(sequences)


def play_style_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every player's style with a model trained on the available self-reported labels."""
    labels = read_table(spark, data_dir, "player_labels")
    return play_styles.classify_styles(
        read_event_log(spark, data_dir), labels, TRAINING_CUTOFF
    )


def expected_rate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted damage rates from the cutoff onwards, to identify outliers."""
    rates = compute_player_rates(read_event_log(spark, data_dir), [DAMAGE])
    return strength.predict_rates(rates, TRAINING_CUTOFF)


def scripted_play_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the regularity of each player's cast order and timing, and flag likely scripts."""
    log = read_event_log(spark, data_dir)
    return scripted_play.score_regularity(
        SpellSequences(log, has_realm(), max_length=4, timed=True)
    )
