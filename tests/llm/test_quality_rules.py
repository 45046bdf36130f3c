"""Tests for document statistics and the quality rules learned from them."""

import numpy as np

from raidmeter.llm import queries
from raidmeter.llm.decision_list import DecisionList, learn_decision_list
from raidmeter.llm.quality_rules import apply_quality_rules, learn_quality_rules
from tests.llm.brute_force import compute_base_statistics
from tests.llm.support import collect_by_id, make_df, generate_text, read_rows

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
LABELS_SCHEMA = "doc_id BIGINT, quality INT"


def test_learns_conjunctions_from_noisy_labels(spark):
    rng = np.random.default_rng(0)
    x, y, z = rng.random((3, 6_000))
    true_labels = ((x > 0.7) & (y <= 0.4)) | (z > 0.9)
    noisy_labels = true_labels ^ (rng.random(6_000) < 0.03)
    train_features = {"x": x[:4_000], "y": y[:4_000], "z": z[:4_000]}
    rules = learn_decision_list(
        train_features, noisy_labels[:4_000], min_precision=0.9, min_support=10
    )
    assert len(rules.rules) <= 4
    holdout_df = spark.createDataFrame(
        np.column_stack([x, y, z])[4_000:].tolist(), ["x", "y", "z"]
    )
    predictions = [
        row[0] is not None for row in holdout_df.select(rules.first_rule()).collect()
    ]
    assert np.mean(predictions == true_labels[4_000:]) > 0.98


def test_rules_generalize_to_unlabeled_documents(spark):
    # Synthetic low-quality documents: symbol-heavy or all-uppercase text.
    transforms = [str, lambda text: text.replace(" ", " ## "), str, str.upper]
    rows = [(i, transforms[i % 4](generate_text(i, 20 + i))) for i in range(120)]
    labels = [(i, 1 - i % 2) for i in range(60)] + [
        (0, 0),
        (1, 0),
        (2, None),
        (None, 0),
        (999, 0),
    ]
    docs_df = make_df(spark, rows)
    rules = learn_quality_rules(docs_df, make_df(spark, labels, LABELS_SCHEMA))
    assert str(rules).count("WHEN") == 2
    assert collect_by_id(apply_quality_rules(docs_df, rules), "kept") == {
        i: (i % 2 == 0,) for i in range(120)
    }


def test_base_filter_thresholds(spark):
    rows = [(1, generate_text(1, 9)), (2, generate_text(1, 10))]
    rows += [
        (3, f"a b c d e {generate_text(1, 40)} a b c d e"),
        (4, f"a b c d e {generate_text(1, 39)} a b c d e"),
    ]
    result_df = apply_quality_rules(make_df(spark, rows), DecisionList())
    expected = {1: (0, False), 2: (0, True), 3: (10, True), 4: (10, False)}
    assert collect_by_id(result_df, "n_repeat_words", "kept") == expected


def test_edge_case_rows_without_labels(odd_docs, odd_texts):
    rules = learn_quality_rules(
        odd_docs, make_df(odd_docs.sparkSession, [], LABELS_SCHEMA)
    )
    expected = {
        doc_id: compute_base_statistics(text) for doc_id, text in odd_texts.items()
    }
    assert collect_by_id(
        apply_quality_rules(odd_docs, rules), *BASE_COLUMNS, "kept"
    ) == {doc_id: (*stats, not stats[-1]) for doc_id, stats in expected.items()}


def test_empty_input(spark, no_docs):
    rules = learn_quality_rules(no_docs, make_df(spark, [(1, 0)], LABELS_SCHEMA))
    assert apply_quality_rules(no_docs, rules).collect() == []


def test_quality_rules_query(spark, sample_dir, sample_texts):
    actual = collect_by_id(
        queries.quality_rules(spark, sample_dir), *BASE_COLUMNS, "kept"
    )
    assert {doc_id: row[:-1] for doc_id, row in actual.items()} == {
        doc_id: compute_base_statistics(text) for doc_id, text in sample_texts.items()
    }
    labels = read_rows(sample_dir, "labels", "doc_id", "quality")
    assert np.mean([actual[doc_id][-1] == quality for doc_id, quality in labels]) > 0.95
