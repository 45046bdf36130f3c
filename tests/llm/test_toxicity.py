"""Tests for the linear-chain conditional random field (CRF) and CRF-based toxicity scoring."""

import random
import zlib
from itertools import product

import numpy as np
import pytest

from raidmeter.llm import queries
from raidmeter.llm.chain_crf import ChainCrf, fit_chain_crf
from raidmeter.llm.toxicity import learn_toxicity, score_toxicity
from tests.llm.support import (
    collect_by_id,
    replace_words,
    make_df,
    generate_text,
    read_rows,
)

LABEL_SCHEMA = "doc_id BIGINT, toxic INT"

# Nonsense words that stand in for toxic terms.
TOXIC_WORDS = ["blargh", "gribbly", "zwyck"]


@pytest.mark.parametrize("transition", [-2.0, 0.0, 4.0])
def test_marginals_match_brute_force_enumeration(transition):
    model = ChainCrf(np.random.default_rng(0).normal(size=9), -1.0, transition)
    is_start = np.isin(np.arange(9), [0, 4, 5])
    tag_sequences = np.array(list(product([0, 1], repeat=9)))
    pairs = tag_sequences * np.roll(tag_sequences, 1, axis=1) * ~is_start
    potentials = np.exp(
        tag_sequences @ (model.weights + model.bias) + transition * pairs.sum(axis=1)
    )
    token_marginals, pair_marginals = model.marginals(np.arange(9)[None], is_start)
    assert token_marginals == pytest.approx(
        potentials @ tag_sequences / potentials.sum()
    )
    assert pair_marginals == pytest.approx(potentials @ pairs / potentials.sum())


def test_learns_span_interior_tags_from_transitions():
    tokens = np.random.default_rng(0).integers(0, 3, 3_000)
    is_start = np.arange(3_000) % 30 == 0
    tags = tokens == 0
    tags |= (tokens == 1) & np.roll(tags, 1) & ~is_start & np.roll(tags & ~is_start, -1)
    model = fit_chain_crf(
        tokens[None, :2_100], is_start[:2_100], tags[:2_100], 3, n_steps=100
    )
    token_marginals, _ = model.marginals(tokens[None, 2_100:], is_start[2_100:])
    assert (tags & (tokens == 1))[2_100:].any()
    assert np.array_equal(token_marginals > 0.5, tags[2_100:])


@pytest.fixture(scope="module")
def model(tight_spark):
    rng = random.Random(0)
    rows = [(i, generate_text(i, 40)) for i in range(300)]
    for i in range(0, 300, 5):
        rows[i] = i, replace_words(
            rows[i][1], *rng.sample(range(40), 2), word=rng.choice(TOXIC_WORDS)
        )
    labels = [(i, int(i % 5 == 0)) for i in range(300)] + [
        (1, 1),
        (2, None),
        (None, 1),
        (5, 1),
    ]
    rows += [(3, None), (None, "no id"), rows[0]]
    return learn_toxicity(
        make_df(tight_spark, rows), make_df(tight_spark, labels, LABEL_SCHEMA)
    )


def test_spans_are_character_offsets_of_toxic_text(spark, model):
    text = "\U0001f600 So, Blargh gribbly! Then zwyck"
    scored_df = score_toxicity(
        make_df(spark, [(1, text), (2, generate_text(999, 2_000))]), model
    )
    actual = collect_by_id(scored_df, "score", "spans")
    assert [text[start:end] for start, end in actual[1][1]] == [
        "Blargh gribbly",
        "zwyck",
    ]
    assert actual[1][0] > 0.5 > actual[2][0]


def test_edge_case_rows_are_not_flagged_as_toxic(odd_docs, odd_texts, model):
    actual = collect_by_id(score_toxicity(odd_docs, model), "score", "spans")
    assert actual.keys() == odd_texts.keys()
    assert {
        doc_id: row for doc_id, row in actual.items() if row[1] or not 0 <= row[0] < 0.5
    } == {}


def test_empty_input_and_empty_labels(spark, no_docs):
    untrained_model = learn_toxicity(no_docs, make_df(spark, [], LABEL_SCHEMA))
    assert score_toxicity(no_docs, untrained_model).collect() == []
    scores = collect_by_id(
        score_toxicity(make_df(spark, [(1, "blargh"), (2, None)]), untrained_model),
        "score",
    )
    assert scores[1] == scores[2] < (0.5,)


def test_query_on_held_out_labels(spark, large_dir):
    actual = collect_by_id(queries.toxicity(spark, large_dir), "held_out", "predicted")
    assert all(
        row[0] == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, row in actual.items()
    )
    labels = read_rows(large_dir, "labels", "doc_id", "toxic")
    y_true, y_pred = np.array(
        [(label, actual[i][1]) for i, label in labels if actual[i][0]]
    ).T
    assert y_pred[y_true == 1].mean() > 0.9
    assert y_pred[y_true == 0].mean() < 0.01
