"""Decision lists of threshold rules, learned by sequential covering.

Each rule is grown on two thirds of the examples and pruned on the remaining third. The examples it
covers are removed before the next rule is learned (Fürnkranz and Widmer, 1994; Cohen, 1995).
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each feature name to an array with one value per example.
Examples = Mapping[str, np.ndarray]

# Stop after this many consecutive grow/prune splits fail to produce an acceptable rule.
_EARLY_STOPPING_PATIENCE = 3


class Condition(NamedTuple):
    """A predicate: ``feature > threshold`` if ``above`` is true, else ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold!r}D"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """An ordered list of rules. ``str()`` returns SQL that finds a row's first matching rule."""

    rules: tuple[Rule, ...] = ()

    def __str__(self) -> str:
        branches = [
            f"  WHEN {' AND '.join(map(str, rule))} THEN {number}"
            for number, rule in enumerate(self.rules, 1)
        ]
        return (
            "\n".join(["CASE", *branches, "END"]) if branches else "CAST(NULL AS INT)"
        )

    def first_rule(self) -> Column:
        """Return the 1-based index of each row's first matching rule, or null if none matches."""
        return F.expr(str(self))


def learn_decision_list(
    examples: Examples, is_positive: np.ndarray, min_precision: float, min_support: int
) -> DecisionList:
    """Learn rules for the positive class.

    Each rule must reach ``min_precision`` and cover at least ``min_support`` true positives.
    """
    rng = np.random.default_rng(0)
    rules = []
    remaining = np.arange(len(is_positive))
    n_failures = 0
    while n_failures < _EARLY_STOPPING_PATIENCE and is_positive[remaining].sum() >= max(
        min_support, 1
    ):
        shuffled = rng.permutation(remaining)
        by_class = shuffled[np.argsort(is_positive[shuffled], kind="stable")]
        grow_set = np.delete(by_class, np.s_[2::3])
        prune_set = by_class[2::3]
        rule = _prune_rule(
            _grow_rule(examples, is_positive, grow_set),
            examples,
            is_positive,
            prune_set,
        )
        covered = _filter_covered_rows(rule, examples, remaining)
        n_true_positives = is_positive[covered].sum()
        if rule and n_true_positives >= max(min_support, min_precision * len(covered)):
            rules.append(rule)
            remaining = np.setdiff1d(remaining, covered)
            n_failures = 0
        else:
            n_failures += 1
    return DecisionList(tuple(rules))


def _filter_covered_rows(
    rule: Rule, examples: Examples, indices: np.ndarray
) -> np.ndarray:
    for feature, above, threshold in rule:
        indices = indices[(examples[feature][indices] > threshold) == above]
    return indices


def _grow_rule(
    examples: Examples, is_positive: np.ndarray, indices: np.ndarray
) -> Rule:
    """Greedily add conditions until the rule covers only positives or there is no further gain."""
    rule = ()
    while 0 < is_positive[indices].sum() < len(indices):
        splits = (
            _find_best_split(feature, above, values[indices], is_positive[indices])
            for feature, values in examples.items()
            for above in (False, True)
        )
        gain, condition = max(splits)
        if gain <= 0:
            break
        rule += (condition,)
        indices = _filter_covered_rows(rule, examples, indices)
    return rule


def _find_best_split(
    feature: str, above: bool, values: np.ndarray, is_positive: np.ndarray
) -> tuple[float, Condition]:
    """Return the highest FOIL gain for a feature and the condition that achieves it.

    Splits with a wide margin are weighted by up to 2x, as they are more likely to generalise.
    """
    unique_values, inverse = np.unique(values, return_inverse=True)
    if len(unique_values) == 1:
        return 0.0, Condition(feature, above, float(unique_values[0]))
    n_covered = np.cumsum(np.bincount(inverse))[:-1]
    n_positives = np.cumsum(np.bincount(inverse, is_positive))[:-1]
    if above:
        n_covered = len(values) - n_covered
        n_positives = is_positive.sum() - n_positives
    gains = n_positives * np.log2(
        np.maximum(n_positives, 1) / n_covered / is_positive.mean()
    )
    gains *= 1 + np.diff(unique_values) / (
        np.abs(unique_values[1:]) + np.abs(unique_values[:-1])
    )
    low, high = unique_values[gains.argmax() :][:2]
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(2, 18))
    threshold = next(
        value for value in rounded if abs(value - midpoint) <= (high - low) / 4
    )
    return gains.max(), Condition(feature, above, threshold)


def _prune_rule(
    rule: Rule, examples: Examples, is_positive: np.ndarray, indices: np.ndarray
) -> Rule:
    """Return the shortest rule prefix with the highest precision on held-out examples."""

    def compute_precision(prefix: Rule) -> float:
        covered = _filter_covered_rows(prefix, examples, indices)
        return (is_positive[covered].sum() + 1) / (len(covered) + 2)

    return max(
        (rule[:size] for size in range(1, len(rule) + 1)),
        key=compute_precision,
        default=(),
    )
