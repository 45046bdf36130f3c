"""Tests for word-level and byte-level substring deduplication."""

import random
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from raidmeter.llm import queries
from raidmeter.llm.substring_dedup import remove_repeated_passages
from raidmeter.llm.suffix_dedup import (
    build_lcp_array,
    remove_repeated_bytes,
    build_suffix_array,
)
from tests.llm.brute_force import remove_repeated_spans, words
from tests.llm.support import collect_by_id, make_df


def expected_word_results(texts: dict[int, str], min_length: int) -> dict:
    docs = {doc_id: words(text) for doc_id, text in texts.items()}
    return {
        doc_id: (
            " ".join(retained),
            len(docs[doc_id]),
            len(docs[doc_id]) - len(retained),
            spans,
        )
        for doc_id, (retained, spans) in remove_repeated_spans(docs, min_length).items()
    }


def expected_byte_results(texts: dict[int, str], min_length: int) -> dict:
    docs = {doc_id: text.encode() for doc_id, text in texts.items()}
    return {
        doc_id: (
            bytes(retained),
            len(docs[doc_id]),
            len(docs[doc_id]) - len(retained),
            spans,
        )
        for doc_id, (retained, spans) in remove_repeated_spans(docs, min_length).items()
    }


def collect_word_results(result_df) -> dict:
    return collect_by_id(result_df, "text", "n_words", "n_removed", "spans")


def spans_by_id(result_df) -> dict:
    return collect_by_id(result_df, "kept", "n_bytes", "n_removed", "spans")


def random_binary_texts(separator: str) -> dict[int, str]:
    """Generate two-symbol texts in which nearly all anchors repeat but only some windows do."""
    rng = random.Random(0)
    return {
        i: separator.join(rng.choices("a\0", k=rng.randrange(120))) for i in range(150)
    }


def test_removes_all_occurrences_of_passages_meeting_min_length(spark):
    texts = {1: "x a b c d y", 2: "a  b\tc d", 3: "b c z c d", 4: "A B C D"}
    assert collect_word_results(
        remove_repeated_passages(make_df(spark, list(texts.items())), 3)
    ) == {
        1: ("x y", 6, 4, [(1, 5)]),
        2: ("", 4, 4, [(0, 4)]),
        3: ("b c z c d", 5, 0, []),
        4: ("A B C D", 4, 0, []),
    }


def test_matches_do_not_cross_document_boundaries(spark):
    docs_df = make_df(
        spark, [(1, "xab"), (2, "cdy"), (3, "abcd"), (4, "123é"), (5, "123è")]
    ).coalesce(1)
    assert collect_by_id(remove_repeated_bytes(docs_df, 4), "kept") == {
        1: (b"xab",),
        2: (b"cdy",),
        3: (b"abcd",),
        4: (b"\xa9",),
        5: (b"\xa8",),
    }


@pytest.mark.parametrize("crowd", [3, 1_000])
def test_word_dedup_with_frequent_anchors(spark, crowd):
    texts = random_binary_texts(" ")
    result_df = remove_repeated_passages(make_df(spark, list(texts.items())), 18, crowd)
    assert collect_word_results(result_df) == expected_word_results(texts, 18)


@pytest.mark.parametrize(
    ("shard_bytes", "crowd"), [(50, 1_000), (1_000, 3), (100_000, 1_000)]
)
def test_byte_dedup_with_frequent_anchors(spark, shard_bytes, crowd):
    texts = random_binary_texts("")
    result_df = remove_repeated_bytes(
        make_df(spark, list(texts.items())), 18, shard_bytes, crowd
    )
    assert spans_by_id(result_df) == expected_byte_results(texts, 18)


def test_word_dedup_on_edge_case_rows(odd_docs, odd_texts):
    assert collect_word_results(
        remove_repeated_passages(odd_docs)
    ) == expected_word_results(odd_texts, 35)


def test_byte_dedup_on_edge_case_rows(odd_docs, odd_texts):
    assert spans_by_id(remove_repeated_bytes(odd_docs)) == expected_byte_results(
        odd_texts, 200
    )


@pytest.mark.parametrize("remove", [remove_repeated_passages, remove_repeated_bytes])
def test_empty_input_and_null_text(spark, no_docs, remove):
    assert remove(no_docs).collect() == []
    assert collect_by_id(remove(make_df(spark, [(1, None)])), "n_removed", "spans") == {
        1: (0, [])
    }


def test_substring_query(spark, sample_dir, sample_texts):
    actual = collect_by_id(
        queries.substring_dedup(spark, sample_dir),
        "n_words",
        "n_removed",
        "kept_sha256",
    )
    assert actual == {
        doc_id: (n_words, n_removed, sha256(text.encode()).hexdigest())
        for doc_id, (text, n_words, n_removed, _) in expected_word_results(
            sample_texts, 35
        ).items()
    }


def test_suffix_array_query(spark, sample_dir, sample_texts):
    result_df = queries.suffix_array_dedup(spark, sample_dir)
    assert collect_by_id(
        result_df, "n_bytes", "n_removed", "n_spans", "kept_sha256"
    ) == {
        doc_id: (n_bytes, n_removed, len(spans), sha256(retained).hexdigest())
        for doc_id, (retained, n_bytes, n_removed, spans) in expected_byte_results(
            sample_texts, 200
        ).items()
    }


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from([b"\0", b"\xff", b"ab" * 20, b"\0" * 33, b"c"]), min_size=1
    )
)
def test_suffix_and_lcp_arrays_match_brute_force(parts):
    text = b"".join(parts)
    data = np.frombuffer(text, np.uint8)
    suffix_array = sorted(range(len(text)), key=lambda i: text[i:])
    assert build_suffix_array(data).tolist() == suffix_array
    lcp_lengths = [
        len(commonprefix([text[a:], text[b:]]))
        for a, b in zip(suffix_array, suffix_array[1:])
    ]
    assert build_lcp_array(data, np.array(suffix_array)).tolist() == [0, *lcp_lengths]
