"""Predict a player's next spell from the preceding spells.

The n-gram model counts the spells that follow each context in the training data, from the player's
own last two spells down to the empty context. Each context's most frequent successor is a
candidate, and the candidate with the highest confidence is the prediction.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raidmeter.functions.clock import is_before
from raidmeter.operators.sequences import SEQUENCE_KEY, SpellSequences
from raidmeter.scaling.joins import skew_join
from raidmeter.scaling.scratch import checkpoint_with_stats, store

_FEATURE_COLUMNS = ["actor", "last_but_one", "last"]
_BACKOFF_CONTEXTS = (
    ("actor", "last_but_one", "last"),
    ("actor", "last"),
    ("last_but_one", "last"),
    ("last",),
    (),
)

# Pseudocount added to each context's total to lower the confidence of rarely seen contexts.
_SMOOTHING = 2


def _build_transitions(sequences: SpellSequences, cutoff: date) -> DataFrame:
    """Return each cast with its two preceding spells, which are null at the start of a sequence."""
    casts = sequences.casts().withColumn("is_past", is_before("start_ts", cutoff))
    transitions = casts.selectExpr(
        *SEQUENCE_KEY,
        "is_past",
        """stack(3,
            0L, NULL, NULL, IF(pos = 0, spell, NULL),
            1L, NULL, spell, IF(pos = 0, next_1, NULL),
            pos + 2, spell, next_1, next_2) AS (pos, last_but_one, last, spell)""",
    )
    return transitions.where("spell IS NOT NULL")


def _explode_contexts(df: DataFrame) -> DataFrame:
    hash_exprs = (
        f"xxhash64({', '.join([str(i), *columns])})"
        for i, columns in enumerate(_BACKOFF_CONTEXTS)
    )
    return df.selectExpr("*", f"explode(array({', '.join(hash_exprs)})) AS context")


def train(transitions: DataFrame) -> DataFrame:
    """Return each ``context`` with its most frequent next spell (``predicted``) and ``confidence``."""
    counts = _explode_contexts(transitions.groupBy(*_FEATURE_COLUMNS, "spell").count())
    successors = counts.groupBy("context", "spell").agg(F.expr("sum(count) AS n"))
    return successors.groupBy("context").agg(
        F.expr("min(struct(-n, spell)).spell AS predicted"),
        F.expr(f"max(n) / (sum(n) + {_SMOOTHING}) AS confidence"),
    )


def predict(model: DataFrame, transitions: DataFrame) -> DataFrame:
    """Add ``predicted`` to each transition, computed once per distinct feature combination."""
    keyed = transitions.withColumn("situation", F.xxhash64(*_FEATURE_COLUMNS))
    contexts = _explode_contexts(
        keyed.select("situation", *_FEATURE_COLUMNS).distinct()
    )
    predictions = (
        skew_join(contexts, checkpoint_with_stats(model), ["context"])
        .groupBy("situation")
        .agg(F.expr("min(struct(-confidence, predicted)).predicted AS predicted"))
    )
    return skew_join(keyed, checkpoint_with_stats(predictions), ["situation"], "left")


def predict_next_spells(sequences: SpellSequences, cutoff: date) -> DataFrame:
    """Train on encounters that start before ``cutoff`` and predict casts in the remaining ones."""
    transitions = store(_build_transitions(sequences, cutoff))
    predictions = predict(
        train(transitions.where("is_past")),
        transitions.where("NOT is_past AND pos > 0"),
    )
    return predictions.select(*SEQUENCE_KEY, "pos", "spell", "predicted")
