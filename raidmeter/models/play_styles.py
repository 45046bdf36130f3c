"""Play style models: unsupervised clustering, and classification from player-declared labels."""

from datetime import date

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from raidmeter.functions.clock import is_before
from raidmeter.functions.kinds import is_marker
from raidmeter.functions.units import has_realm
from raidmeter.operators.combat_log import CombatLog
from raidmeter.operators.sequences import SpellSequences
from raidmeter.scaling.joins import skew_join, with_join_hint
from raidmeter.scaling.ordered import top_n_per_group, with_global_position
from raidmeter.scaling.scratch import (
    Measured,
    checkpoint,
    checkpoint_with_stats,
    create_scratch_folder,
)


def _compute_spell_shares(casts: DataFrame) -> DataFrame:
    """Compute each spell's ``share`` of an actor's total casts (``n_spells``)."""
    counts = casts.groupBy("actor", "spell").count()
    totals = counts.withColumn(
        "n_spells", F.sum("count").over(Window.partitionBy("actor"))
    )
    return totals.selectExpr("actor", "n_spells", "spell", "count / n_spells AS share")


def _index_distinct_values(df: DataFrame, column: str) -> Measured:
    """Assign a zero-based index (``number``) to each distinct value of ``column``."""
    ranked = with_global_position(df.select(column).distinct(), [column])
    return checkpoint_with_stats(
        ranked.selectExpr(column, "int(position - 1) AS number")
    )


def _build_feature_vectors(shares: DataFrame) -> DataFrame:
    """Build a sparse ``features`` vector of spell shares per actor, with one dimension per spell.

    Spark SQL has no sparse vector constructor, so the underlying struct is written to Parquet and
    read back as a ``VectorUDT``.
    """
    spark = shares.sparkSession
    spell_index = _index_distinct_values(shares, "spell")
    sorted_entries = F.expr("sort_array(collect_list(struct(number, share))) AS used")
    fields = f"0Y AS type, {spell_index.n_rows} AS size, used.number AS indices, used.share AS values"
    profiles = (
        skew_join(shares, spell_index, ["spell"]).groupBy("actor").agg(sorted_entries)
    )
    path = f"{create_scratch_folder(spark, 'vectors')}/rows"
    profiles.selectExpr("actor", f"struct({fields}) AS features").write.parquet(path)
    schema = StructType().add("actor", "string").add("features", VectorUDT())
    return spark.read.schema(schema).parquet(path)


def cluster_actors(
    sequences: SpellSequences, k: int = 8, min_spells: int = 20, seed: int = 1
) -> DataFrame:
    """Cluster actors by spell shares with k-means and compute each one's centroid ``distance``."""
    shares = checkpoint(
        _compute_spell_shares(sequences.casts()).where(f"n_spells >= {min_spells:d}")
    )
    vectors = _build_feature_vectors(shares)
    if vectors.isEmpty():
        assignments = vectors.selectExpr("actor", "0 AS cluster_no")
    else:
        # The default block solver fails when there are fewer distinct profiles than clusters.
        k_means = KMeans(
            k=k, seed=seed, maxIter=50, solver="row", predictionCol="cluster_no"
        )
        assignments = (
            k_means.fit(vectors).transform(vectors).select("actor", "cluster_no")
        )
    return _compute_centroid_distances(checkpoint(shares.join(assignments, "actor")))


def _compute_centroid_distances(shares: DataFrame) -> DataFrame:
    """Compute the exact Euclidean distance from each profile to its centroid, over all spells."""
    cluster_window = Window.partitionBy("cluster_no")
    sums = shares.groupBy("cluster_no", "spell").agg(F.expr("sum(share) AS share"))
    # Each profile sums to 1, so a cluster's shares sum to its number of members.
    means = sums.withColumn(
        "mean", F.col("share") / F.round(F.sum("share").over(cluster_window))
    )
    centroids = means.drop("share").withColumn(
        "norm", F.expr("sum(mean * mean)").over(cluster_window)
    )
    squared_distance = (
        "sum(pow(share - mean, 2)) + greatest(max(norm) - sum(mean * mean), 0)"
    )
    return (
        skew_join(shares, checkpoint_with_stats(centroids), ["cluster_no", "spell"])
        .groupBy("actor", "n_spells", "cluster_no")
        .agg(F.expr(f"sqrt({squared_distance}) AS distance"))
    )


def get_latest_style_labels(labels: DataFrame, cutoff: date) -> DataFrame:
    """Return each player's latest declared style as ``label``.

    ``fold`` is "train" if the style was declared before ``cutoff``, and "test" otherwise.
    """
    order = [F.desc("declared_at"), "play_style"]
    latest = top_n_per_group(
        labels.where("play_style IS NOT NULL"), ["actor"], order, 1
    )
    fold = F.when(is_before("declared_at", cutoff), "train").otherwise("test")
    return latest.select("actor", F.expr("play_style AS label"), fold.alias("fold"))


def classify_styles(log: CombatLog, labels: DataFrame, cutoff: date) -> DataFrame:
    """Predict each player's style from spell shares, using naive Bayes fitted on the train fold.

    Events without a spell use their event type instead. Players are weighted equally in training
    regardless of activity, so a single highly active, mislabelled player cannot skew a class.
    """
    action = F.expr("coalesce(spell, event_type) AS spell")
    actions = log.select("actor", action, where=has_realm() & ~is_marker())
    vectors = _build_feature_vectors(checkpoint(_compute_spell_shares(actions)))
    latest_labels = with_join_hint(
        checkpoint_with_stats(get_latest_style_labels(labels, cutoff))
    )
    players = vectors.join(latest_labels, "actor", "left").fillna(
        "unlabelled", ["fold"]
    )

    training = players.where("fold = 'train'")
    label_index = _index_distinct_values(training, "label")
    if not label_index.n_rows:
        return players.selectExpr(
            "actor", "label", "fold", "CAST(NULL AS STRING) AS predicted"
        )
    model = NaiveBayes(labelCol="number", smoothing=0.01).fit(
        skew_join(training, label_index, ["label"])
    )
    predictions = model.transform(players).selectExpr(
        "actor", "label AS declared", "fold", "int(prediction) AS number"
    )
    decoded_predictions = skew_join(predictions, label_index, ["number"])
    return decoded_predictions.selectExpr(
        "actor", "declared AS label", "fold", "label AS predicted"
    )
