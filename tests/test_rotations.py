"""Test frequent n-gram mining on handcrafted sequences and against a pure-Python reference."""

import random
from collections import Counter
from itertools import combinations, groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from raidmeter.operators import mining, rotations
from raidmeter.operators.longest_runs import find_longest_runs
from raidmeter.operators.sequences import SpellSequences
from tests.support import (
    casting,
    create_combat_log,
    heal,
    hit,
    sort_rows,
    collect_sorted_rows,
)


def create_spell_sequences(spark, *spell_lists):
    return SpellSequences(create_combat_log(spark, *map(casting, spell_lists)))


def expected_frequent_sequences(spells: str, length: int) -> dict[str, int]:
    counts = Counter(
        spells[pos : pos + length] for pos in range(len(spells) - length + 1)
    )
    return {ngram: count for ngram, count in counts.items() if count > 5}


@pytest.fixture(scope="module")
def random_spells() -> list[str]:
    rng = random.Random(3)
    sizes = [0, 1, 6, 7, 30, 63, 64, 65, 200, 400]
    return ["".join(rng.choices("ABC", [6, 3, 1], k=size)) for size in sizes] + [
        "ABCD" * 20
    ]


def test_frequent_ngrams_require_more_than_five_occurrences(spark):
    sequences = create_spell_sequences(
        spark, "ABCDE" * 6, "ABCDE" * 5, "A" * 7, "A" * 8
    )
    ngrams = rotations.find_frequent_ngrams(sequences)
    cycle_ngrams = [
        "AB",
        "BC",
        "CD",
        "DE",
        "ABC",
        "BCD",
        "CDE",
        "ABCD",
        "BCDE",
        "ABCDE",
    ]
    overlapping = [(3, "A > A", 6), (4, "A > A", 7), (4, "A > A > A", 6)]
    expected = [(1, " > ".join(ngram), 6) for ngram in cycle_ngrams] + overlapping
    assert collect_sorted_rows(ngrams, "log_id", "pattern", "support") == sorted(
        expected
    )
    longest = collect_sorted_rows(
        rotations.find_longest_ngram_lengths(sequences), "log_id", "longest"
    )
    assert longest == [(1, 5), (2, 0), (3, 2), (4, 3)]


def test_ngrams_span_unrelated_events_but_not_encounter_boundaries(spark):
    interleaved_events = [
        event
        for cast in casting("A" * 7)
        for event in (cast, heal(0, "Ana-Realm"), hit(0, None))
    ]
    log = create_combat_log(
        spark, interleaved_events, casting("A" * 4) + casting("A" * 4)
    )
    ngrams = rotations.find_frequent_ngrams(SpellSequences(log))
    assert collect_sorted_rows(ngrams, "log_id", "pattern", "support") == [
        (1, "A > A", 6)
    ]


def test_maximal_ngrams_compare_whole_spell_names(spark):
    spells = [
        spell
        for i in range(6)
        for spell in (
            "Big A",
            "B > C",
            "D",
            f"x{i}",
            "A",
            "B",
            f"y{i}",
            "C",
            "D",
            f"z{i}",
        )
    ]
    ngrams = rotations.find_maximal_ngrams(create_spell_sequences(spark, spells))
    expected = [(2, "A > B"), (2, "C > D"), (3, "Big A > B > C > D")]
    assert collect_sorted_rows(ngrams, "length", "pattern") == expected


def test_ngram_length_exceeding_lookahead_raises(spark):
    with pytest.raises(ValueError, match="between 0 and 5"):
        create_spell_sequences(spark, "AB").runs([6])


def test_frequent_ngrams_match_python_reference(either_spark, random_spells):
    ngrams = rotations.find_frequent_ngrams(
        create_spell_sequences(either_spark, *random_spells)
    )
    assert collect_sorted_rows(
        ngrams, "log_id", "pattern", "support", "first_pos"
    ) == sort_rows(
        (log_id, " > ".join(ngram), count, spells.index(ngram))
        for log_id, spells in enumerate(random_spells, 1)
        for length in rotations.NGRAM_LENGTHS
        for ngram, count in expected_frequent_sequences(spells, length).items()
    )


def test_coverage_matches_python_reference(either_spark, random_spells):
    def compute_expected_coverage(spells: str) -> tuple[int, int]:
        frequent = expected_frequent_sequences(spells, 3)
        covered = [
            any(
                spells[start : start + 3] in frequent
                for start in range(max(pos - 2, 0), pos + 1)
            )
            for pos in range(len(spells))
        ]
        return sum(covered), sum(not is_covered for is_covered, _ in groupby(covered))

    coverage = rotations.compute_coverage(
        create_spell_sequences(either_spark, *random_spells)
    )
    assert collect_sorted_rows(coverage, "log_id", "n_covered", "n_breaks") == [
        (log_id, *compute_expected_coverage(spells))
        for log_id, spells in enumerate(random_spells, 1)
        if spells
    ]


def test_longest_run_matches_brute_force_search(either_spark, random_spells):
    expected = []
    for log_id, spells in enumerate(random_spells, 1):
        candidates = [
            (length, count, -spells.index(ngram), ngram)
            for length in range(2, len(spells))
            for ngram, count in expected_frequent_sequences(spells, length).items()
        ]
        if candidates:
            length, count, _, ngram = max(candidates)
            expected.append(
                (log_id, length, " > ".join(ngram), count, spells.index(ngram))
            )
    longest = find_longest_runs(create_spell_sequences(either_spark, *random_spells))
    assert collect_sorted_rows(longest.drop("start_line", "actor")) == expected


@settings(deadline=None, database=None, derandomize=True)
@given(st.text("ABCx", max_size=18), st.integers(1, 4))
def test_pruning_preserves_all_subsequences_of_frequent_spells(spells, max_length):
    def get_subsequences(sequence) -> set[tuple]:
        lengths = range(1, max_length + 1)
        return {
            pattern for length in lengths for pattern in combinations(sequence, length)
        }

    pruned = mining.prune_sequence(spells, frozenset("ABC"), max_length)
    assert get_subsequences(pruned) == get_subsequences(spells.replace("x", ""))


def test_pruned_sequence_length_is_bounded():
    assert len(mining.prune_sequence("ABC" * 10_000, frozenset("ABC"), 5)) == 15


def test_ngrams_with_same_pattern_string_are_merged_at_any_block_size(spark):
    spells = ["A > B", "C"] * 3 + ["A", "B > C"] * 3
    for block_lines in (8, 65_536):
        session = spark.newSession()
        session.conf.set("spark.raidmeter.blockLines", block_lines)
        ngrams = rotations.find_frequent_ngrams(create_spell_sequences(session, spells))
        assert collect_sorted_rows(ngrams, "length", "pattern", "support") == [
            (2, "A > B > C", 6)
        ]
