"""Document toxicity scoring and toxic span detection.

Labels are document-level, so word-level labels are derived first by selecting a small set of terms
(words and stems) that covers the toxic documents and rarely occurs in clean ones. A conditional
random field (CRF) learns to tag these words from lexical and context features. A document's score
is a logistic function of its maximum marginal probability and of how many words have a high one.
"""

import unicodedata
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raidmeter.llm.batches import (
    Batches,
    SliceHasher,
    split_batches,
    is_new,
    sizes_to_offsets,
    find_row_indices,
    build_span_column,
    find_true_runs,
    use_small_batches,
)
from raidmeter.llm.chain_crf import ChainCrf, fit_chain_crf
from raidmeter.llm.corpus import get_consistent_labels, sample_by_hash, documents
from raidmeter.llm.staging import staged
from raidmeter.scaling.joins import isin_integers, with_join_hint
from raidmeter.scaling.scratch import checkpoint_with_stats

_STEM_LENGTHS = (4, 5, 7)
_FEATURE_BITS = 22
_N_FEATURES = 1 << _FEATURE_BITS
_SCORE_SCHEMA = (
    "doc_id BIGINT, score DOUBLE, spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"
)


class ToxicityModel(NamedTuple):
    """A CRF tagger and the logistic regression weights that map its marginals to a document score."""

    tagger: ChainCrf
    calibration: np.ndarray


class _TokenizedTexts:
    """Concatenated texts tokenized into lowercase words (runs of letters, marks and digits)."""

    def __init__(self, texts: list[str]):
        codepoints = np.frombuffer("\n".join(texts).encode("utf-32-le"), np.uint32)
        lowercase_map = np.bincount(codepoints).astype(np.uint32)
        for codepoint in np.flatnonzero(lowercase_map):
            is_word_char = unicodedata.category(chr(codepoint))[0] in "LMN"
            lowercase_map[codepoint] = (
                ord(chr(codepoint).lower()[0]) if is_word_char else 0
            )
        codepoints = lowercase_map[codepoints]
        self.offsets = sizes_to_offsets([len(text) + 1 for text in texts])
        self.starts, self.ends = find_true_runs(codepoints > 0)
        self.rows = find_row_indices(self.offsets, self.starts)
        self.begins = is_new(self.rows)
        self._hasher = SliceHasher(codepoints)

    def spellings(self) -> np.ndarray:
        """Return a matrix of term hashes: one row for full words and one per stem length."""
        stem_ends = (
            np.minimum(self.starts + n_chars, self.ends) for n_chars in _STEM_LENGTHS
        )
        return np.array(
            [self._hasher(self.starts, ends) for ends in (self.ends, *stem_ends)]
        )

    def uses(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct term matches as parallel arrays of ``hashes`` indices and text indices."""
        term_indices = (
            pc.index_in(self.spellings().ravel(), pa.array(hashes))
            .fill_null(-1)
            .to_numpy()
        )
        matches = np.flatnonzero(term_indices >= 0)
        pairs = np.unique(
            self.rows.take(matches, mode="wrap") << 32 | term_indices[matches]
        )
        return pairs & 0xFFFF_FFFF, pairs >> 32

    def features(self) -> np.ndarray:
        """Return hashed feature indices for each word, its stems and the previous word.

        The word gets two features to reduce the impact of hash collisions.
        """
        word, *stems = self.spellings()
        feature_hashes = [
            word,
            word << _FEATURE_BITS,
            *stems,
            np.roll(word, 1) * ~self.begins,
        ]
        buckets = [
            (hashes >> (64 - _FEATURE_BITS)) + i
            for i, hashes in enumerate(feature_hashes)
        ]
        return np.array(buckets, np.int32) & (_N_FEATURES - 1)

    def evidence(self, marginals: np.ndarray) -> np.ndarray:
        """Return calibration features per text: intercept, max marginal and log1p(sum of squares).

        Squaring keeps the many small marginals of a long, clean text from adding up to as much as
        a toxic word.
        """
        max_marginals = np.zeros(len(self.offsets) - 1)
        np.maximum.at(max_marginals, self.rows, marginals)
        sum_squares = np.bincount(self.rows, marginals**2, len(max_marginals))
        return np.column_stack(
            [np.ones(len(max_marginals)), max_marginals, np.log1p(sum_squares)]
        )

    def spans(self, is_tagged: np.ndarray) -> pa.Array:
        """Return the character spans of consecutive tagged words in each text."""
        is_continuation = is_tagged & np.roll(is_tagged, 1) & ~self.begins
        is_start = is_tagged & ~is_continuation
        is_end = is_tagged & ~np.roll(is_continuation, -1)
        doc_indices = self.rows[is_start]
        doc_offsets = self.offsets[self.rows[is_start]]
        starts = self.starts[is_start] - doc_offsets
        ends = self.ends[is_end] - doc_offsets
        return build_span_column(len(self.offsets) - 1, doc_indices, starts, ends)


def learn_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 4_000,
    max_chars: int = 4_000_000,
    min_precision: float = 0.75,
    min_support: int = 3,
) -> ToxicityModel:
    """Train a toxicity model on the documents whose ``toxic`` value in ``labels`` is 0 or 1.

    The model is fitted on a class-balanced sample of at most ``max_examples`` whole documents and
    ``max_chars`` total characters. Terms found in at least ``min_support`` sampled toxic documents
    are counted across all labelled documents. A term becomes a toxicity cue if the toxic fraction
    of the documents containing it is at least ``min_precision``.

    Null and conflicting labels are ignored. If no cues are found, every document scores roughly
    the toxic base rate of the labels, or below 0.5 if there are no labels.
    """
    use_small_batches(docs.sparkSession)
    docs = documents(docs)
    matched_labels = get_consistent_labels(labels, "toxic").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    valid_labels = checkpoint_with_stats(matched_labels, n_toxic="count_if(label)")
    texts, is_toxic = _sample_balanced(docs, valid_labels.rows, max_examples, max_chars)
    words = _TokenizedTexts(texts)
    candidates = _find_frequent_terms(words, is_toxic, min_support)
    precision = _compute_toxic_rates(
        docs.join(with_join_hint(valid_labels), "doc_id"), candidates
    )
    is_cue = precision >= min_precision
    tags = _tag_toxic_words(
        words, is_toxic, candidates[is_cue], precision[is_cue], min_support
    )
    features = words.features()
    tagger = ChainCrf(np.zeros(_N_FEATURES, np.float32), -np.inf, 0.0)
    if tags.any():
        tagger = fit_chain_crf(features, words.begins, tags, _N_FEATURES)
    doc_features = words.evidence(tagger.marginals(features, words.begins)[0])
    base_rate = ((valid_labels.facts["n_toxic"] or 0) + 0.5) / (valid_labels.n_rows + 2)
    return ToxicityModel(tagger, _calibrate(doc_features, is_toxic, base_rate))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, a ``score`` in [0, 1] and ``spans`` for each document, using only its text.

    Spans are runs of words with a toxic probability of at least 0.5, given as zero-based,
    end-exclusive character offsets. Null or empty text gets the baseline score, and long text is
    not truncated. Rows with a null id are dropped, and duplicate ids are resolved by keeping the
    maximum text value. Other columns are ignored. Empty input produces empty output.
    """
    use_small_batches(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (tuple(model.tagger), model.calibration)
    )

    def score_partition(batches: Batches) -> Batches:
        crf_params, calibration = broadcast_model.value
        for batch in split_batches(batches, "text"):
            words = _TokenizedTexts(batch["text"].to_pylist())
            marginals, _ = ChainCrf(*crf_params).marginals(
                words.features(), words.begins
            )
            scores = _sigmoid((words.evidence(marginals) * calibration).sum(axis=1))
            spans = words.spans(marginals >= 0.5)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": scores, "spans": spans}
            )

    return documents(docs).mapInArrow(score_partition, _SCORE_SCHEMA)


def _find_frequent_terms(
    words: _TokenizedTexts, is_toxic: np.ndarray, min_support: int
) -> np.ndarray:
    """Return the hashes of words and stems that occur in at least ``min_support`` toxic texts."""
    hashes = np.unique(words.spellings()[:, is_toxic[words.rows]])
    term_indices, doc_indices = words.uses(hashes)
    return hashes[
        np.bincount(term_indices, is_toxic[doc_indices], len(hashes)) >= min_support
    ]


def _compute_toxic_rates(labelled_docs: DataFrame, hashes: np.ndarray) -> np.ndarray:
    """Return the toxic fraction of the labelled documents that contain each term."""
    count_terms = partial(
        _count_term_documents, labelled_docs.sparkSession.sparkContext.broadcast(hashes)
    )
    counts = labelled_docs.mapInArrow(
        count_terms, "place BIGINT, n_toxic BIGINT, n_docs BIGINT"
    )
    rates = (
        counts.groupBy("place")
        .agg(F.expr("sum(n_toxic) / sum(n_docs) AS share"))
        .toArrow()
    )
    return np.bincount(
        rates["place"].to_numpy(), rates["share"].to_numpy(), len(hashes)
    )


def _count_term_documents(hashes: Broadcast, batches: Batches) -> Batches:
    for batch in split_batches(batches, "text", 2 << 20):
        term_indices, doc_indices = _TokenizedTexts(batch["text"].to_pylist()).uses(
            hashes.value
        )
        is_toxic = batch["label"].to_numpy(zero_copy_only=False)[doc_indices]
        matched_terms, n_docs = np.unique(term_indices, return_counts=True)
        n_toxic = np.bincount(term_indices[is_toxic], minlength=len(hashes.value))[
            matched_terms
        ]
        yield pa.record_batch(
            {"place": matched_terms, "n_toxic": n_toxic, "n_docs": n_docs}
        )


def _sample_balanced(
    docs: DataFrame, labels: DataFrame, max_examples: int, max_chars: int
) -> tuple[list[str], np.ndarray]:
    """Sample texts and labels, alternating between classes, within the ``max_chars`` budget."""
    toxic = sample_by_hash(labels.where("label"), max_examples // 2)
    clean = sample_by_hash(labels.where("NOT label"), max_examples // 2)
    with staged(docs.join(F.broadcast(toxic.union(clean)), "doc_id")) as sample:
        rank_expr = "row_number() OVER (PARTITION BY label ORDER BY xxhash64(doc_id))"
        selected_ids, remaining_chars = [], max_chars
        for _, doc_id, n_chars in sorted(
            sample.selectExpr(rank_expr, "doc_id", "length(text)").collect()
        ):
            if n_chars <= remaining_chars:
                selected_ids.append(doc_id)
                remaining_chars -= n_chars
        rows = sorted(sample.where(isin_integers("doc_id", selected_ids)).collect())
    return [row.text for row in rows], np.array([row.label for row in rows], bool)


def _tag_toxic_words(
    words: _TokenizedTexts,
    is_toxic: np.ndarray,
    cues: np.ndarray,
    precision: np.ndarray,
    min_support: int,
) -> np.ndarray:
    """Select cues by greedy set cover of the toxic texts, and tag their occurrences in those texts.

    Rare words in a heavily duplicated toxic text become spurious cues. To limit this, a text is
    down-weighted for each selected cue it contains, and a cue is selected only if its marginal
    gain is still high enough.
    """
    cue_indices, doc_indices = words.uses(cues)
    cue_indices = cue_indices[is_toxic[doc_indices]]
    doc_indices = doc_indices[is_toxic[doc_indices]]
    cover_counts = np.zeros(len(is_toxic))
    selected = []
    while len(doc_indices):
        gains = (
            np.bincount(cue_indices, 1 / (1 + cover_counts[doc_indices]), len(cues))
            * precision**2
        )
        if gains.max() <= min_support - 1:
            break
        selected.append(gains.argmax())
        is_best = cue_indices == selected[-1]
        cover_counts[doc_indices[is_best]] += 1
        cue_indices = cue_indices[~is_best]
        doc_indices = doc_indices[~is_best]
    is_selected = [np.isin(hashes, cues[selected]) for hashes in words.spellings()]
    return np.any(is_selected, axis=0) & is_toxic[words.rows]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _calibrate(
    features: np.ndarray, is_toxic: np.ndarray, base_rate: float
) -> np.ndarray:
    """Fit ridge logistic regression by Newton's method, reweighting classes to match ``base_rate``."""
    class_rates = np.where(is_toxic, base_rate, 1 - base_rate)
    sample_weights = (
        class_rates * len(is_toxic) / np.bincount(is_toxic)[is_toxic.astype(int)]
    )
    prior = np.array([np.log(base_rate / (1 - base_rate)), 0, 0])
    weights = prior.copy()
    for _ in range(50):
        scores = _sigmoid(features @ weights)
        gradient = features.T @ (sample_weights * (is_toxic - scores)) - (
            weights - prior
        )
        hessian = (
            features.T * (sample_weights * scores * (1 - scores))
        ) @ features + np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        weights += step / max(1, np.abs(step).max())
    return weights
