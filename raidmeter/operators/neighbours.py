"""Nearest-neighbour search for players with similar rotations.

A player's habits are the spell transitions that each make up at least 5% of their total, so there
are at most 20. Similarity is the Jaccard index of two players' habits and must be at least 0.5.

Many players share a rotation, so listing all similar pairs would be quadratic. Instead, an inverted
index lists each player under every subset of at least half their habits, and each subset keeps only
the ``k + 1`` players with the fewest habits. No other player who shares exactly that subset can be
more similar, so the search is exact and its cost is linear in the number of players.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from raidmeter.scaling.joins import skew_join
from raidmeter.scaling.ordered import top_n_per_group
from raidmeter.scaling.scratch import checkpoint, checkpoint_with_stats
from raidmeter.session import run_concurrently

MIN_PAIRS = 20
MAX_HABITS = 20

# Players with more habits than this follow no consistent rotation and have too many subsets
# to index.
MAX_HABITS_BY_SUBSET = 10
_EXCEEDS_SUBSET_LIMIT = f"size > {MAX_HABITS_BY_SUBSET}"

# MinHash LSH parameters for approximately matching pairs with a player over the subset limit.
_N_PERMUTATIONS = 32
_PREFIX_LENGTHS = (1, 2, 3, 5, 8)
_CANDIDATES_PER_BUCKET = 3


def _explode_subsets_sql(ids_col: str) -> str:
    """Build SQL that emits one row per ``subset`` of ``n_shared`` ids, keyed by their XOR."""
    return f"""inline(aggregate(
        {ids_col},
        array(named_struct('subset', 0L, 'n_shared', 0)),
        (known, id) -> concat(known, transform(known, smaller ->
            named_struct('subset', smaller.subset ^ id, 'n_shared', smaller.n_shared + 1)))))"""


def habits(transition_counts: DataFrame) -> DataFrame:
    """Return ``habits``, a sorted array of 64-bit ids, for each player with enough transitions."""
    total_pairs = F.sum("n_pairs").over(Window.partitionBy("actor"))
    frequent_transitions = transition_counts.withColumn("all_pairs", total_pairs).where(
        f"all_pairs >= {MIN_PAIRS} AND n_pairs * {MAX_HABITS} >= all_pairs"
    )
    return frequent_transitions.groupBy("actor").agg(
        F.expr("sort_array(collect_list(xxhash64(spell, next_spell))) AS habits")
    )


def find_nearest_players(players: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` nearest neighbours and their ``similarity`` for each row of ``habits``.

    Each group of players with identical habits is represented by ``k + 1`` examples. The rest of
    the group only need to be matched against those examples.
    """
    players = checkpoint(players.selectExpr("actor", "habits", "size(habits) AS size"))
    examples = checkpoint_with_stats(
        top_n_per_group(players, ["habits"], ["actor"], k + 1).drop("rank"),
        most="max(size)",
    )
    searches = [
        partial(_pairs_by_exact_match, players, examples.rows),
        partial(
            _pairs_by_subset, examples.rows.where(f"NOT ({_EXCEEDS_SUBSET_LIMIT})"), k
        ),
    ]
    if (examples.facts["most"] or 0) > MAX_HABITS_BY_SUBSET:
        searches.append(partial(_pairs_by_bands, examples.rows))
    pairs = reduce(
        DataFrame.unionByName, run_concurrently(players.sparkSession, *searches)
    )
    similar_pairs = (
        pairs.where("actor <> neighbour AND similarity >= 0.5")
        .groupBy("actor", "neighbour")
        .agg(F.expr("max(similarity) AS similarity"))
    )
    return top_n_per_group(
        similar_pairs, ["actor"], [F.desc("similarity"), "neighbour"], k
    ).drop("rank")


def _pairs_by_exact_match(players: DataFrame, examples: DataFrame) -> DataFrame:
    candidates = checkpoint_with_stats(
        examples.selectExpr("habits", "actor AS neighbour")
    )
    return skew_join(players, candidates, ["habits"]).selectExpr(
        "actor", "neighbour", "1D AS similarity"
    )


def _pairs_by_subset(players: DataFrame, k: int) -> DataFrame:
    subsets = players.selectExpr("actor", "size", _explode_subsets_sql("habits"))
    subset_index = subsets.where("n_shared * 2 >= size")
    candidates = top_n_per_group(
        subset_index, ["subset"], ["size", "actor"], k + 1
    ).selectExpr("subset", "actor AS neighbour", "size AS neighbour_size")
    return skew_join(
        subset_index, checkpoint_with_stats(candidates), ["subset"]
    ).selectExpr(
        "actor",
        "neighbour",
        "n_shared / (size + neighbour_size - n_shared) AS similarity",
    )


def find_lsh_candidates(players: DataFrame) -> DataFrame:
    """Pair each player with a bounded number of candidates from each of their MinHash buckets.

    A bucket holds the players whose habits share a prefix under one random permutation. Short
    prefixes find neighbours for outliers; long ones find the closest matches in dense clusters.
    """
    sorted_hashes_sql = (
        "sort_array(transform(habits, habit -> xxhash64(order_no, habit)))"
    )
    buckets_sql = ", ".join(
        f"xxhash64(slice(firsts, 1, {prefix_length}))"
        for prefix_length in _PREFIX_LENGTHS
    )
    bucket_index = (
        players.where(f"2 * size > {MAX_HABITS_BY_SUBSET}")
        .selectExpr(
            "actor", "habits", f"explode(sequence(1, {_N_PERMUTATIONS})) AS order_no"
        )
        .selectExpr("actor", "habits", f"{sorted_hashes_sql} AS firsts")
        .selectExpr("actor", "habits", f"explode(array({buckets_sql})) AS bucket")
    )
    hash_order = [F.xxhash64("bucket", "actor"), "actor"]
    candidates = top_n_per_group(
        bucket_index, ["bucket"], hash_order, _CANDIDATES_PER_BUCKET
    ).selectExpr("bucket", "actor AS neighbour", "habits AS theirs")
    return skew_join(bucket_index, checkpoint_with_stats(candidates), ["bucket"])


def _pairs_by_bands(players: DataFrame) -> DataFrame:
    return find_lsh_candidates(players).selectExpr(
        "actor",
        "neighbour",
        "size(array_intersect(habits, theirs)) / size(array_union(habits, theirs)) AS similarity",
    )
