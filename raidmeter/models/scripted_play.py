"""Detect players who are likely using a script.

A skilled player can follow a rotation almost perfectly, but the intervals between their casts still
vary. A player is flagged only when both cast order and cast timing are highly regular.
A flag marks a player for review; it is not proof of scripting.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raidmeter.functions.clock import interval_to_millis
from raidmeter.operators.sequences import SpellSequences, ngram_columns


def _aggregate_transitions(sequences: SpellSequences, tolerance: float) -> DataFrame:
    """Count total, timed and on-time transitions per actor, ``context`` and ``successor``."""
    *context, successor = ngram_columns(sequences.max_length)
    ngrams = sequences.casts().where(f"{successor} IS NOT NULL")
    transitions = ngrams.withColumn(
        "gap_ms", interval_to_millis("next_ts - ts")
    ).selectExpr(
        "actor",
        f"xxhash64({', '.join(context)}) AS context",
        f"xxhash64({successor}) AS successor",
        f"IF(gap_ms > 0, floor(log({1 + tolerance}D, gap_ms)), NULL) AS half_band",
    )
    transition_key = ["actor", "context", "successor"]
    # Bands overlap by half, so gaps clustered at one band's boundary fall in the middle of another.
    band_counts = (
        transitions.selectExpr(
            *transition_key,
            "posexplode(array(half_band, half_band + 1)) AS (copy, band)",
        )
        .groupBy(*transition_key, "band")
        .agg(F.expr("count(band) AS n_in_band"), F.expr("count_if(copy = 0) AS n"))
    )
    return band_counts.groupBy(*transition_key).agg(
        F.expr("sum(n) AS n"),
        F.expr("greatest(sum(n_in_band) DIV 2 - 1, 0) AS n_timed"),
        F.expr("greatest(max(n_in_band) - 1, 0) AS n_on_time"),
    )


def score_regularity(
    sequences: SpellSequences,
    *,
    tolerance: float = 0.04,
    min_timed: int = 50,
    min_order: float = 0.9,
    min_timing: float = 0.8,
) -> DataFrame:
    """Score each actor's regularity in the timed ``sequences`` and add an ``is_scripted`` flag.

    ``n_runs`` counts an actor's n-grams of ``max_length`` spells. ``order_regularity`` is the
    fraction that end in the most common successor for their prefix. ``timing_regularity`` is the
    fraction whose first gap is roughly within the relative ``tolerance`` of that n-gram's typical
    gap. Both exclude the one observation that defines the mode, so rare n-grams do not inflate the
    score. ``n_timed`` excludes zero and negative gaps, where the clock stalled or moved backwards.
    ``suspicion`` is the product of the two scores and ranks players for review.
    """
    transitions = _aggregate_transitions(sequences, tolerance)
    context_counts = transitions.groupBy("actor", "context").agg(
        F.expr("sum(n) AS n"),
        F.expr("max(n) AS n_usual"),
        F.expr("sum(n_timed) AS n_timed"),
        F.expr("sum(n_on_time) AS n_on_time"),
    )
    player_scores = context_counts.groupBy("actor").agg(
        F.expr("sum(n) AS n_runs"),
        F.expr("sum(n_timed) AS n_timed"),
        F.expr("try_divide(sum(n_usual - 1), sum(n - 1)) AS order_regularity"),
        F.expr("try_divide(sum(n_on_time), sum(n_timed)) AS timing_regularity"),
    )
    return player_scores.selectExpr(
        "*",
        "coalesce(order_regularity * timing_regularity, 0) AS suspicion",
        f"n_timed >= {min_timed:d} AND order_regularity >= {min_order}"
        f" AND timing_regularity >= {min_timing} AS is_scripted",
    )
