"""Tests for the Jaccard similarity join and the bucket linking it shares with line deduplication."""

import random
from itertools import combinations
from unittest import mock

import pytest

from raidmeter.llm import linking, queries
from raidmeter.llm.jaccard_join import find_near_duplicate_groups, find_similar_pairs
from raidmeter.llm.linking import linked_groups
from raidmeter.llm.staging import stage
from tests.llm.brute_force import (
    connected_components,
    cluster_by_jaccard,
    find_jaccard_pairs,
)
from tests.llm.support import collect_by_id, replace_words, make_df, generate_text


def collect_results(result_df) -> dict:
    return collect_by_id(result_df, "n_shingles", "component_id")


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    def make_range_text(start: int, stop: int) -> str:
        return " ".join(map(str, range(start, stop)))

    # Jaccard similarities: a chain of 17/20 and 20/23, and a separate pair at 16/19.
    rows = [
        (9, make_range_text(0, 17)),
        (5, make_range_text(0, 20)),
        (7, make_range_text(0, 23)),
    ]
    rows += [(1, make_range_text(100, 116)), (2, make_range_text(100, 119))]
    groups_df = find_near_duplicate_groups(
        make_df(spark, rows), shingle_words=1, threshold=0.85
    )
    assert collect_results(groups_df) == {
        9: (17, 5),
        5: (20, 5),
        7: (23, 5),
        1: (16, 1),
        2: (19, 2),
    }


def test_chained_near_duplicates_around_threshold_match_brute_force(spark):
    rng = random.Random(0)
    texts = [generate_text(seed, 80) for seed in range(4)]
    while len(texts) < 400:
        positions = rng.sample(range(80), rng.randint(0, 3))
        texts.append(
            replace_words(rng.choice(texts), *positions, word=rng.choice("xyz"))
        )
    rng.shuffle(texts)
    expected = cluster_by_jaccard(dict(enumerate(texts)), 5, 80)
    assert 20 < len({component for _, component in expected.values()}) < 300
    assert (
        collect_results(
            find_near_duplicate_groups(make_df(spark, list(enumerate(texts))))
        )
        == expected
    )


def test_returns_all_similar_distinct_pairs_and_each_exact_duplicate_once(spark):
    rng = random.Random(2)
    texts = {
        i: replace_words(generate_text(i % 3, 90), rng.randrange(90), word=f"w{i}")
        for i in range(60)
    }
    texts |= {
        i: replace_words(generate_text(0, 90), 10, 30, i, word=f"w{i}")
        for i in range(60, 70)
    }
    rows = [
        *texts.items(),
        (70, texts[5]),
        (71, texts[5].replace("a", "A")),
        (72, ""),
        (73, None),
    ]
    expected = find_jaccard_pairs(texts, 5, 80) + [(5, 70, 1.0), (5, 71, 1.0)]
    assert len(expected) > 100
    assert sorted(find_similar_pairs(make_df(spark, rows)).collect()) == sorted(
        expected
    )


def test_shared_boilerplate_avoids_all_pairs_comparison(spark):
    texts = {
        i: f"{generate_text(0, 100)} {generate_text(i + 1, 5 + i % 19)}"
        for i in range(300)
    }
    expected = cluster_by_jaccard(texts, 5, 80)
    assert 50 < len({component for _, component in expected.values()}) < 100
    with mock.patch.object(linking, "_stray_pairs", side_effect=AssertionError):
        assert (
            collect_results(
                find_near_duplicate_groups(make_df(spark, list(texts.items())))
            )
            == expected
        )


def test_handles_edge_case_documents(odd_docs, odd_texts):
    assert collect_results(find_near_duplicate_groups(odd_docs)) == cluster_by_jaccard(
        odd_texts, 5, 80
    )


def test_handles_empty_input(no_docs):
    assert find_near_duplicate_groups(no_docs).collect() == []


def test_rejects_zero_threshold(no_docs):
    with pytest.raises(ValueError):
        find_near_duplicate_groups(no_docs, threshold=0)


def test_query_matches_brute_force(spark, sample_dir, sample_texts):
    assert collect_results(
        queries.jaccard_join(spark, sample_dir)
    ) == cluster_by_jaccard(sample_texts, 4, 85)


def make_bucket_members(spark, rows):
    members_df = spark.createDataFrame(rows, "bucket BIGINT, id BIGINT")
    return stage(
        members_df.selectExpr("bucket", "struct(id) AS item", "id AS priority")
    )


def test_comparisons_stay_bounded_for_two_large_groups_with_unmatched_pivot(spark):
    pair_counts = []

    def verify(pairs):
        pair_counts.append(pairs.count())
        return pairs.where("a > 0 AND b > 0 AND a % 2 = b % 2")

    members_df = make_bucket_members(spark, [(0, i) for i in range(2_000)])
    groups_df = linked_groups(members_df, "true", verify, 16)
    assert collect_by_id(groups_df, "group_id") == {
        i: (2 - i % 2,) for i in range(3, 2_000)
    }
    assert sum(pair_counts) < 10 * 2_000 + 1_000 * 1_000


def test_late_edge_merges_groups_without_traversing_members(either_spark):
    # Two groups of 100, connected only by edge (99, 199) in a bucket whose pivot matches nothing.
    rows = [(i // 100, (i,), i) for i in range(200)] + [
        (2, (i,), -i) for i in (99, 199, 500)
    ]
    schema = "bucket BIGINT, item STRUCT<id: BIGINT>, priority BIGINT"
    members_df = either_spark.createDataFrame(rows, schema)
    match_condition = "a DIV 100 = b DIV 100 OR (a = 99 AND b = 199)"
    original_fn = linking.connected_components
    with mock.patch.object(linking, "connected_components", wraps=original_fn) as spy:
        groups_df = linked_groups(
            members_df, "true", lambda pairs: pairs.where(match_condition)
        )
    assert sorted(groups_df.collect()) == [(i, 0) for i in range(1, 200)]
    assert [call.args[0].count() for call in spy.call_args_list] == [198, 1]


def test_finds_edges_missed_by_all_pivots(spark):
    rng = random.Random(1)
    rows = sorted({(rng.randrange(3), rng.randrange(300)) for _ in range(240)})
    edges = [
        (a, b)
        for (bucket_a, a), (bucket_b, b) in combinations(rows, 2)
        if bucket_a == bucket_b and abs(a - b) <= 2
    ]
    expected = connected_components({item for _, item in rows}, edges)
    members_df = make_bucket_members(spark, rows)
    groups_df = linked_groups(
        members_df, "true", lambda pairs: pairs.where("abs(a - b) <= 2"), 16
    )
    assert collect_by_id(groups_df, "group_id") == {
        i: (group_id,) for i, group_id in expected.items() if i != group_id
    }


def test_resolved_buckets_are_not_rescanned_in_later_pivot_rounds(spark):
    # 100 buckets of five mutually matching items, plus one bucket with two groups of 20.
    members_df = spark.range(540).selectExpr(
        "least(id DIV 5, 100) AS bucket", "struct(id) AS item", "id AS priority"
    )
    with mock.patch.object(linking, "_unsettled", wraps=linking._unsettled) as spy:
        groups_df = linked_groups(
            members_df, "true", lambda pairs: pairs.where("b < 520 OR a >= 520"), 16
        )
    group_ids = {i: i - i % (5 if i < 500 else 20) for i in range(540)}
    assert dict(groups_df.collect()) == {
        i: group_id for i, group_id in group_ids.items() if i != group_id
    }
    assert [call.args[0].count() for call in spy.call_args_list] == [540, 40, 40]
