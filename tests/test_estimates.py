"""Tests comparing sketches and approximate nearest-neighbour search with exact results."""

import random
from collections import defaultdict

from raidmeter.operators import neighbours, sketches
from raidmeter.operators.sequences import SpellSequences
from raidmeter.plans import estimates
from raidmeter.plans.archive_sql import over_events
from raidmeter.plans.rotations_sql import SPELL_TRANSITIONS
from tests.support import (
    casting,
    create_combat_log,
    end,
    create_df,
    hit,
    collect_sorted_rows,
    sql_rows,
    start,
)


def test_active_player_estimates_are_close_to_exact_counts(spark, any_dir):
    exact_sql = over_events(
        """
        SELECT boss, date_trunc('week', start_ts)::DATE AS week, count(DISTINCT actor)
        FROM by_line WHERE is_player AND boss IS NOT NULL GROUP BY boss, ROLLUP (week)"""
    )
    rows = collect_sorted_rows(estimates.approx_active_players(spark, any_dir))
    for (*key, estimate), (*expected_key, count) in zip(
        rows, sql_rows(any_dir, exact_sql), strict=True
    ):
        assert key == expected_key
        assert abs(estimate - count) <= max(0.05 * count, 2)


def test_active_player_estimates_stay_accurate_at_high_cardinality(spark):
    hits = [hit(1, f"P{i}-Realm") for i in range(40_000)]
    estimates_df = sketches.estimate_active_players(
        create_combat_log(spark, [start(0), *hits, end(2)])
    )
    assert all(
        abs(count - 40_000) < 1_000
        for (count,) in collect_sorted_rows(estimates_df, "n_players")
    )


def test_approx_quantiles_are_within_rank_error_tolerance(spark, any_dir):
    exact_sql = over_events("""
        SELECT series, spell, list(amount ORDER BY amount)
        FROM ev JOIN kinds ON ends_with(event_type, token)
        WHERE spell IS NOT NULL AND amount IS NOT NULL GROUP BY ALL""")
    rows = collect_sorted_rows(estimates.approx_amount_quantiles(spark, any_dir))
    for row, (series, spell, amounts) in zip(
        rows, sql_rows(any_dir, exact_sql), strict=True
    ):
        size = len(amounts)
        assert row[:3] == (series, spell, size)
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:], strict=True):
            ranks = [
                rank for rank, amount in enumerate(amounts, 1) if amount == estimate
            ]
            assert (
                min(abs(rank - quantile * size) for rank in ranks) <= 0.005 * size + 1
            )


def test_heavy_hitters_include_frequent_and_exclude_rare_ngrams(spark, any_dir):
    exact_sql = over_events(
        "SELECT pattern, count(*) FROM runs WHERE length = 5 GROUP BY ALL"
    )
    counts = dict(sql_rows(any_dir, exact_sql))
    total = sum(counts.values())
    rows = collect_sorted_rows(estimates.approx_heavy_sequences(spark, any_dir))
    assert {ngram for ngram in counts if counts[ngram] >= 0.001 * total} <= {
        row[0] for row in rows
    }
    for pattern, support, n_ngrams in rows:
        assert n_ngrams == total
        assert abs(support - counts[pattern]) <= 0.0005 * total <= counts[pattern]


def test_heavy_hitters_are_found_when_noise_exceeds_sketch_capacity(spark):
    rng = random.Random(4)
    logs = [casting([*rng.choices("abcdefgh", k=300), *"A" * 24]) for _ in range(20)]
    frequent_df = sketches.estimate_frequent_ngrams(
        SpellSequences(create_combat_log(spark, *logs)), share=0.05
    )
    ((pattern, support, n_ngrams),) = collect_sorted_rows(frequent_df)
    assert (pattern, n_ngrams) == ("A > A > A > A > A", 20 * 320)
    assert abs(support - 20 * 20) <= 0.05 / 4 * n_ngrams


def assert_best_neighbours(rows: list[tuple], transitions: list[tuple]) -> None:
    """Assert that the neighbours match a brute-force Jaccard search over all player pairs."""
    counts = defaultdict(dict)
    for actor, spell, next_spell, n_pairs, *_ in transitions:
        counts[actor][spell, next_spell] = n_pairs
    features_by_actor = {
        actor: {pair for pair in pairs if pairs[pair] * 20 >= sum(pairs.values()) >= 20}
        for actor, pairs in counts.items()
    }
    actual = defaultdict(dict)
    for actor, neighbour, similarity in rows:
        actual[actor][neighbour] = similarity
    assert rows
    for actor, features in features_by_actor.items():
        expected = {
            other: len(features & other_features) / len(features | other_features)
            for other, other_features in features_by_actor.items()
            if other != actor
            and 2 * len(features & other_features) >= len(features | other_features) > 0
        }
        assert actual[actor].items() <= expected.items()
        assert sorted(actual[actor].values()) == sorted(expected.values())[-5:]


def test_neighbours_are_the_most_similar_players(spark, any_dir):
    rows = collect_sorted_rows(estimates.approx_rotation_neighbours(spark, any_dir))
    assert_best_neighbours(rows, sql_rows(any_dir, SPELL_TRANSITIONS))


def test_neighbour_search_handles_random_and_identical_feature_sets(either_spark):
    rng = random.Random(9)
    feature_sets = [rng.sample(range(24), rng.randint(1, 21)) for _ in range(80)]
    feature_sets += [range(4)] * 30 + [range(12)] * 30
    transitions = [
        (f"P{player}", "Strike", f"S{feature}", 20)
        for player, features in enumerate(feature_sets)
        for feature in features
    ]
    schema = "actor STRING, spell STRING, next_spell STRING, n_pairs BIGINT"
    players_df = neighbours.habits(create_df(either_spark, transitions, schema))
    assert_best_neighbours(
        collect_sorted_rows(neighbours.find_nearest_players(players_df)), transitions
    )


def test_lsh_candidates_scale_linearly_and_yield_near_optimal_neighbours(spark):
    rng = random.Random(4)
    feature_sets = [set(rng.sample(range(24), 12)) for _ in range(1_000)]
    rows = [
        (f"P{player}", sorted(features)) for player, features in enumerate(feature_sets)
    ]
    half_df, full_df = (
        spark.createDataFrame(rows[:n], ["actor", "habits"]) for n in (500, 1_000)
    )
    half_candidate_count, full_candidate_count = (
        neighbours.find_lsh_candidates(df.selectExpr("*", "12 AS size")).count()
        for df in (half_df, full_df)
    )
    assert full_candidate_count < 2.3 * half_candidate_count

    optimal_total = 0
    for features in feature_sets:
        similarities = sorted(
            len(features & other) / len(features | other) for other in feature_sets
        )
        optimal_total += sum(
            similarity for similarity in similarities[-6:-1] if similarity >= 0.5
        )
    actual = collect_sorted_rows(neighbours.find_nearest_players(full_df))
    assert sum(similarity for *_, similarity in actual) >= 0.97 * optimal_total
