"""Document quality filtering with interpretable rules learned from labelled examples.

Statistics and rules are SQL expressions, so the corpus is evaluated in one pass without a shuffle.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raidmeter.llm.corpus import (
    NON_WHITESPACE_PATTERN,
    get_consistent_labels,
    sample_by_hash,
    documents,
    let,
    split_words,
)
from raidmeter.llm.decision_list import DecisionList, learn_decision_list

# Documents that meet this condition are rejected regardless of the learned rules.
BASE_REJECT_CONDITION = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"

# Ratio features available to rules, in addition to ``n_words``. A zero denominator yields 0.
RATIOS = {
    "chars_per_word": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stops_per_word": ("n_stops", "n_words"),
    "upper_share": ("n_upper", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
}

_REPEAT_WINDOW_WORDS = 5


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    min_precision: float = 0.9,
    min_support: int = 3,
) -> DecisionList:
    """Learn rules that identify documents whose ``quality`` in ``labels`` is 0.

    Samples at most ``max_examples`` labelled documents and collects only their statistics.
    Documents that fail the base filter are excluded from training. Null and conflicting labels are
    ignored, and no rules are learned unless both classes are present.
    """
    docs = documents(docs)
    valid_labels = get_consistent_labels(labels, "quality").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sample_df = docs.join(
        F.broadcast(sample_by_hash(valid_labels, max_examples)), "doc_id"
    )
    features = ["n_words", *RATIOS]
    training_df = _with_statistics(sample_df).where("NOT base_failed")
    rows = sorted(training_df.select("doc_id", "label", *features).collect())
    is_good, *feature_values = (
        np.array([row[1:] for row in rows], float).reshape(-1, 1 + len(features)).T
    )
    examples = dict(zip(features, feature_values))
    return learn_decision_list(examples, is_good == 0, min_precision, min_support)


def apply_quality_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return each document's ``doc_id``, statistics, ``base_failed``, ``rule_no`` and ``kept``.

    ``rule_no`` is the first rule that rejects the document. A document is kept if no rule rejects
    it and it passes the base filter. Words are split on ASCII whitespace, and blank lines are
    ignored. ``n_dup_lines`` counts lines that duplicate an earlier line, and ``n_repeat_words``
    counts words covered by a 5-gram that occurs more than once in the text.

    Null or empty texts have no words and are rejected; long texts are not truncated. Rows with a
    null id are dropped, and rows are deduplicated by id, keeping the maximum text. Other columns
    are ignored, and empty input produces empty output.
    """
    evaluated_df = _with_statistics(documents(docs)).withColumn(
        "rule_no", rules.first_rule()
    )
    return evaluated_df.withColumn(
        "kept", F.expr("NOT base_failed AND rule_no IS NULL")
    )


def _with_statistics(docs: DataFrame) -> DataFrame:
    """Replace the ``text`` column with its statistics.

    The ``inline`` generator stops predicate pushdown from duplicating the expressions in filters.
    """
    count_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": "regexp_count(text, '[#*$%&|<>]')",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": _count_repeated_words_sql(),
        "n_lines": "size(lines)",
        "n_distinct_words": "size(array_distinct(words))",
        "n_upper": r"regexp_count(text, r'\p{Lu}')",
        "n_digits": "regexp_count(text, '[0-9]')",
        "n_stops": "regexp_count(text, '[.!?]')",
    }
    fields = ", ".join(
        f"'{name}', bigint({expr})" for name, expr in count_exprs.items()
    )
    lines = rf"filter(split(text, '\n'), line -> line RLIKE {NON_WHITESPACE_PATTERN})"
    counts_struct = let(
        "words", split_words("text"), let("lines", lines, f"named_struct({fields})")
    )
    ratio_exprs = (
        f"coalesce(try_divide({a}, {b}), 0) AS {name}"
        for name, (a, b) in RATIOS.items()
    )
    stats_df = docs.selectExpr("* EXCEPT (text)", f"inline(array({counts_struct}))")
    return stats_df.selectExpr(
        "*", *ratio_exprs, f"{BASE_REJECT_CONDITION} AS base_failed"
    )


def _count_repeated_words_sql() -> str:
    """Build a SQL expression that counts the ``words`` covered by repeated windows.

    Most texts have no repeats, so the expression short-circuits when all window hashes are
    distinct. Otherwise it sorts the windows to make duplicates adjacent, then sums the words each
    repeated window covers, excluding overlap with the previous one.
    """
    starts = f"sequence(0, size(words) - {_REPEAT_WINDOW_WORDS})"
    window = ", ".join(f"words[i + {offset}]" for offset in range(_REPEAT_WINDOW_WORDS))
    n_distinct_hashes = (
        f"size(array_distinct(transform({starts}, i -> xxhash64({window}))))"
    )
    window_struct = f"named_struct('window', concat_ws(' ', {window}), 'start', i)"
    is_duplicate = "w.window IN (get(sorted, i - 1).window, get(sorted, i + 1).window)"
    repeat_starts = let(
        "sorted",
        f"sort_array(transform({starts}, i -> {window_struct}))",
        f"sort_array(filter(sorted, (w, i) -> {is_duplicate}).start)",
    )
    increments = f"transform(repeats, (start, i) -> least(start - get(repeats, i - 1), {_REPEAT_WINDOW_WORDS}))"
    n_covered = let(
        "repeats",
        repeat_starts,
        f"aggregate({increments}, 0, (total, reach) -> total + reach)",
    )
    return (
        f"CASE WHEN size(words) <= {_REPEAT_WINDOW_WORDS} THEN 0"
        f" WHEN {n_distinct_hashes} > size(words) - {_REPEAT_WINDOW_WORDS} THEN 0 ELSE {n_covered} END"
    )
