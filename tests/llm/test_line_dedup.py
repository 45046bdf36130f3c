"""Tests for exact and fuzzy line deduplication."""

import random
import re
from itertools import combinations, product
from os.path import commonprefix

import pytest
from hypothesis import given
from hypothesis import strategies as st

from raidmeter.llm import line_dedup, queries
from raidmeter.llm.corpus import documents
from raidmeter.llm.line_dedup import (
    block_masks,
    fingerprint_lines,
    remove_repeated_lines,
)
from tests.llm.brute_force import connected_components, edit_distance
from tests.llm.support import collect_by_id, replace_words, make_df, generate_text


def test_keeps_first_occurrence_unchanged(spark):
    rows = [
        (2, "accept  all cookies\n\n***\nOwn text"),
        (1, "Accept all, cookies!\n***\n\nhi\nHI."),
    ]
    assert collect_by_id(
        remove_repeated_lines(make_df(spark, rows)), "text", "n_lines", "removed"
    ) == {
        1: ("Accept all, cookies!\n***\n\nhi", 5, [4]),
        2: ("\n***\nOwn text", 4, [0]),
    }


def test_numbers_distinguish_lines_unless_ignored(spark):
    docs_df = make_df(spark, [(1, "Posted on 1/2/2023\n42\nPosted on 17/11/2024\n42")])
    assert collect_by_id(remove_repeated_lines(docs_df), "removed") == {1: ([3],)}
    assert collect_by_id(
        remove_repeated_lines(docs_df, ignore_numbers=True), "removed"
    ) == {1: ([2],)}


def test_candidate_pairs_must_meet_edit_similarity_threshold(spark):
    rng = random.Random(0)
    lines = [generate_text(seed, 24) for seed in range(6)]
    lines += [" ".join(reversed(line.split())) for line in lines]
    while len(lines) < 90:
        positions = rng.sample(range(24), rng.randint(1, 2))
        lines.append(
            replace_words(
                rng.choice(lines), *positions, word=rng.choice(["é", "replacement"])
            )
        )
    rng.shuffle(lines)
    docs_df = make_df(
        spark, [(i, "\n".join(lines[3 * i : 3 * i + 3])) for i in range(30)]
    )

    vocabulary_df = spark.createDataFrame(
        [(word,) for word in set(" ".join(lines).split())], ["word"]
    )
    hash_by_word = dict(vocabulary_df.selectExpr("word", "xxhash64(word)").collect())

    def compute_simhash(line: str) -> int:
        hashes = [hash_by_word[word] for word in set(line.split())]
        return sum(
            (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
            for bit in range(64)
        )

    fingerprints = list(map(compute_simhash, lines))
    actual_rows = (
        fingerprint_lines(documents(docs_df)).orderBy("doc_id", "line_no").collect()
    )
    assert [row.simhash % 2**64 for row in actual_rows] == fingerprints

    candidate_pairs = [
        (a, b)
        for a, b in combinations(range(90), 2)
        if sum(
            (fingerprints[a] ^ fingerprints[b]) >> shift & 0xFFFF == 0
            for shift in (0, 16, 32, 48)
        )
        >= 2
    ]
    verified_pairs = [
        (a, b)
        for a, b in candidate_pairs
        if 10 * edit_distance(lines[a], lines[b]) <= max(len(lines[a]), len(lines[b]))
    ]
    assert 10 < len(verified_pairs) < len(candidate_pairs)
    pairs = [(a, b, lines[a], lines[b]) for a, b in combinations(range(90), 2)]
    similar_df = spark.createDataFrame(pairs, ["a", "b", "x", "y"]).where(
        "10 * levenshtein(x, y) <= greatest(length(x), length(y))"
    )
    all_similar_pairs = {(row.a, row.b) for row in similar_df.collect()}
    assert set(verified_pairs) < all_similar_pairs
    component_ids = connected_components(range(90), all_similar_pairs)
    assert collect_by_id(remove_repeated_lines(docs_df), "removed") == {
        i: ([n for n in range(3) if component_ids[3 * i + n] != 3 * i + n],)
        for i in range(30)
    }


def test_detects_near_duplicates_with_changed_word_typo_or_counter(spark):
    pairs = []
    for seed in range(0, 240, 4):
        word_base, typo_base, counter_base = (
            generate_text(seed + i, 10 + seed % 11) for i in range(3)
        )
        short_line = generate_text(seed + 3, 2 + seed % 5)
        pairs += [
            (word_base, replace_words(word_base, seed % 10, word="new")),
            (typo_base, f"{typo_base[: seed % 30]}x{typo_base[seed % 30 + 1 :]}"),
            (f"{counter_base} {seed}", f"{counter_base} {seed + 517}"),
            (short_line, f"{short_line}s"),
        ]
    docs_df = make_df(spark, [(i, "\n".join(pair)) for i, pair in enumerate(pairs)])
    assert collect_by_id(remove_repeated_lines(docs_df), "removed") == {
        i: ([1] if 10 * edit_distance(a, b) <= max(len(a), len(b)) else [],)
        for i, (a, b) in enumerate(pairs)
    }


@pytest.fixture
def n_compared(monkeypatch) -> list[int]:
    """The number of line pairs compared in each verification step."""
    pair_counts = []
    original_fn = line_dedup._verified

    def spy(line_texts, min_similarity, pairs):
        pair_counts.append(pairs.count())
        return original_fn(line_texts, min_similarity, pairs)

    monkeypatch.setattr(line_dedup, "_verified", spy)
    return pair_counts


def test_near_misses_are_not_compared_with_every_duplicate_of_frequent_line(
    spark, n_compared
):
    # Synthetic data: a frequent line, 600 near-duplicates, and 20 with a substring overwritten.
    base_line = generate_text(0, 50)
    lines = [base_line] * 3 + [
        replace_words(base_line, i % 50, word=f"x{i}") for i in range(600)
    ]
    lines += [
        f"{base_line[: 10 * i]}{chr(0x4E00 + i) * 45}{base_line[10 * i + 45 :]}"
        for i in range(20)
    ]
    actual = collect_by_id(
        remove_repeated_lines(make_df(spark, list(enumerate(lines)))), "removed"
    )
    assert actual == {i: ([0] if 0 < i < 603 else [],) for i in range(len(lines))}
    assert n_compared[-1] < 600 and sum(n_compared) < 10 * 600


def test_near_misses_are_not_compared_with_their_pivot_twice(spark, n_compared):
    # Synthetic data: four permutations of the same words, so all share a fingerprint but none match.
    words = generate_text(0, 30).split()
    lines = [" ".join(random.Random(seed).sample(words, 30)) for seed in range(4)]
    actual = collect_by_id(
        remove_repeated_lines(make_df(spark, list(enumerate(lines)))), "removed"
    )
    assert actual == dict.fromkeys(range(4), ([],))
    assert n_compared[0] == 3 and sum(n_compared) == 6


def test_skips_edit_bounds_for_near_misses_without_frequent_line(spark, monkeypatch):
    # Synthetic data: 20 permutations of the same words, plus the last with two words swapped.
    permutations = [
        random.Random(seed).sample(generate_text(0, 40).split(), 40)
        for seed in range(20)
    ]
    lines = [
        " ".join(words)
        for words in [*permutations, permutations[-1][1::-1] + permutations[-1][2:]]
    ]
    pair_counts = []
    original_fn = line_dedup._edit_bounds

    def spy(line_texts, min_similarity, pairs):
        pair_counts.append(pairs.count())
        return original_fn(line_texts, min_similarity, pairs)

    monkeypatch.setattr(line_dedup, "_edit_bounds", spy)
    actual = collect_by_id(
        remove_repeated_lines(make_df(spark, list(enumerate(lines)))), "removed"
    )
    assert actual == {i: ([0] if i == 20 else [],) for i in range(21)}
    assert pair_counts == [0]


def test_finds_shared_buckets_in_single_scan(either_spark):
    rows = [
        (1, 10, 20),
        (2, 10, 20),
        (3, 11, 21),
        (4, 12, 21),
        (5, 13, 21),
        (6, 14, None),
    ]
    forms_df = either_spark.createDataFrame(
        [*rows, (7, 15, None)], ["id", "one", "other"]
    )
    shared_df = line_dedup._find_shared_buckets(forms_df, ["one", "other"])
    buckets = {}
    for bucket, anchor, member in shared_df.collect():
        buckets.setdefault(bucket, set()).add((anchor, member))
    assert sorted(buckets.values(), key=min) == [
        {(1, 1), (1, 2)},
        {(3, 3), (3, 4), (3, 5)},
    ]
    assert shared_df._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 1


def test_partition_count_scales_with_distinct_forms_without_extra_shuffle(
    tight_spark, monkeypatch
):
    monkeypatch.setattr(line_dedup, "_FORMS_PER_TASK", 10)
    lines_df = tight_spark.range(140).selectExpr(
        "id", "3 AS n_chars", "string(100 + id) AS form"
    )
    forms_df = line_dedup._repartition_distinct_forms(
        lines_df, tight_spark.range(0, 140, 2)
    )
    assert sorted(forms_df.collect()) == [
        (i, 3, str(100 + i)) for i in range(0, 140, 2)
    ]
    plan = forms_df._jdf.queryExecution().executedPlan().executedPlan().toString()
    assert re.findall(r"Exchange hashpartitioning\(id#\d+L, (\d+)\)", plan) == [
        "7",
        "7",
    ]


def test_signatures_have_one_row_per_width_and_one_simhash_per_form(spark):
    # Synthetic data: the second line is close enough to 64 characters to need two widths.
    docs_df = documents(make_df(spark, [(1, "ab" * 20), (2, "cd" * 31), (3, "e")]))
    fingerprints = collect_by_id(fingerprint_lines(docs_df), "simhash")
    forms_df = docs_df.selectExpr(
        "doc_id AS id", "length(text) AS n_chars", "text AS form"
    )
    signatures_df = line_dedup._build_signatures(forms_df, 0.9, n_bands=3).select(
        "id", "width", "simhash"
    )
    expected = [
        (1, 4, *fingerprints[1]),
        (2, 4, *fingerprints[2]),
        (2, 5, None),
        (3, 2, *fingerprints[3]),
    ]
    assert sorted(signatures_df.collect()) == expected


def test_large_near_duplicate_group_is_not_relinked_for_every_key(spark, monkeypatch):
    # Synthetic data: a frequent line and 400 near-duplicates.
    base_line = generate_text(0, 50)
    lines = [base_line] * 3 + [
        replace_words(base_line, i % 50, word=f"x{i}") for i in range(400)
    ]
    member_counts = []
    original_fn = line_dedup.linked_groups

    def spy(members, *args, **kwargs):
        member_counts.append(members.count())
        return original_fn(members, *args, **kwargs)

    monkeypatch.setattr(line_dedup, "linked_groups", spy)
    actual = collect_by_id(
        remove_repeated_lines(make_df(spark, list(enumerate(lines)))), "removed"
    )
    assert actual == {i: ([0] if i else [],) for i in range(len(lines))}
    assert sum(member_counts) < 8 * len(lines)


def test_clustering_near_misses_of_frequent_line_matches_brute_force(either_spark):
    # Synthetic data: chained variants, each with typos in about 10% of its characters.
    rng = random.Random(2)
    lines = [generate_text(0, 30).replace(" ", "w")[:150]] * 9
    while len(lines) < 120:
        line = rng.choice(lines)
        start = rng.randrange(130)
        typos = "".join(rng.choices("bcdfg", k=rng.randint(8, 18)))
        lines.append(line[:start] + typos + line[start + rng.randint(8, 18) :])
    pairs = [(a, b, lines[a], lines[b]) for a, b in combinations(range(120), 2)]
    similar_df = either_spark.createDataFrame(pairs, ["a", "b", "x", "y"]).where(
        "10 * levenshtein(x, y) <= greatest(length(x), length(y))"
    )
    component_ids = connected_components(
        range(120), [(row.a, row.b) for row in similar_df.collect()]
    )
    actual = collect_by_id(
        remove_repeated_lines(make_df(either_spark, list(enumerate(lines)))), "removed"
    )
    assert actual == {i: ([] if component_ids[i] == i else [0],) for i in range(120)}


def test_trims_common_affixes_at_character_boundaries(spark):
    # Synthetic data: characters whose UTF-8 encodings share leading or trailing bytes.
    lines = [
        "".join(chars) for n in (1, 2) for chars in product("aéèĩ語誠𠀀𠀁𡀀", repeat=n)
    ]
    lines += ["é" * 70, "é" * 71, f"{'é' * 33}è{'é' * 37}"]
    pairs_df = spark.createDataFrame(list(product(lines, lines)), ["of_a", "of_b"])
    for a, b, trimmed in pairs_df.selectExpr(
        "*", line_dedup._trim_common_affixes_sql("core")
    ).collect():
        reversed_tails = [line[len(commonprefix([a, b])) :][::-1] for line in (a, b)]
        assert list(trimmed) == [
            tail[len(commonprefix(reversed_tails)) :][::-1] for tail in reversed_tails
        ]


def test_edit_distance_upper_bound_is_null_without_shared_substring(spark):
    line = generate_text(0, 60)
    rows = [(0, line, f"x{line}x"), (1, line, generate_text(1, 60))]
    bound_sql = line_dedup._edit_distance_upper_bound_sql(
        "a", "b", "1000", min_pieces=2
    )
    bounds_df = spark.createDataFrame(rows, ["id", "a", "b"]).selectExpr(
        "id", f"{bound_sql} AS bound"
    )
    assert collect_by_id(bounds_df, "bound") == {0: (2,), 1: (None,)}


def test_templated_lines_avoid_pairwise_shuffle(either_spark, monkeypatch):
    # Synthetic data: a shared passage after distinct prefixes, most just too long to allow a match.
    lines = [
        f"{generate_text(seed, 20)[: 60 + seed % 8]}x {generate_text(0, 60)}"
        for seed in range(1, 201)
    ]
    pair_counts = []
    original_fn = line_dedup._spelled_out

    def spy(line_texts, pairs):
        pair_counts.append(pairs.count())
        return original_fn(line_texts, pairs)

    monkeypatch.setattr(line_dedup, "_spelled_out", spy)
    docs_df = make_df(either_spark, list(enumerate(lines)))
    left_df, right_df = (
        docs_df.selectExpr(f"doc_id AS {side}", f"text AS of_{side}") for side in "ab"
    )
    similar_df = left_df.join(right_df, left_df.a < right_df.b).where(
        "10 * levenshtein(left(of_a, length(of_a) - 300), left(of_b, length(of_b) - 300))"
        " <= greatest(length(of_a), length(of_b))"
    )
    component_ids = connected_components(
        range(200), [(row.a, row.b) for row in similar_df.collect()]
    )
    assert 100 < len(set(component_ids.values())) < 200
    actual = collect_by_id(remove_repeated_lines(docs_df), "removed")
    assert actual == {i: ([] if component_ids[i] == i else [0],) for i in range(200)}
    assert sum(pair_counts) < 25 * len(lines)


@given(st.sets(st.integers(0, 63), max_size=3), st.integers(4, 7))
def test_fingerprints_within_hamming_distance_share_blocking_key(
    flipped_bits, n_blocks
):
    diff_mask = sum(1 << bit for bit in flipped_bits)
    assert any(mask & diff_mask == 0 for mask in block_masks(3, n_blocks))


def test_handles_edge_case_documents(odd_docs, odd_texts):
    actual = collect_by_id(
        remove_repeated_lines(odd_docs), "text", "n_lines", "removed"
    )
    # Duplicates after normalization, near-duplicates of the base and long texts, and a shared passage.
    expected_removed = {4: [0], 7: [0], 8: [0], 11: [0], 12: [1], 19: [0], 2**62: [0]}
    expected = {}
    for doc_id, text in odd_texts.items():
        lines, removed = text.split("\n"), expected_removed.get(doc_id, [])
        remaining_lines = (
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        expected[doc_id] = "\n".join(remaining_lines), len(lines), removed
    assert {
        doc_id: removed for doc_id, (*_, removed) in actual.items() if removed
    } == expected_removed
    assert actual == expected


def test_handles_empty_input(no_docs):
    assert remove_repeated_lines(no_docs).collect() == []


def test_query_removes_all_exact_duplicates_and_few_other_lines(
    spark, sample_dir, sample_texts
):
    actual = collect_by_id(queries.fuzzy_line_dedup(spark, sample_dir), "n_removed")
    seen, n_near_duplicates = set(), 0
    for doc_id, text in sample_texts.items():
        normalized_lines = [
            tuple(re.findall(r"[^\W_]+", line.lower())) for line in text.split("\n")
        ]
        normalized_lines = list(filter(None, normalized_lines))
        n_exact_duplicates = len(normalized_lines) - len(set(normalized_lines) - seen)
        seen.update(normalized_lines)
        assert actual[doc_id][0] >= n_exact_duplicates
        n_near_duplicates += actual[doc_id][0] - n_exact_duplicates
    assert 0 < n_near_duplicates < len(seen) / 20
