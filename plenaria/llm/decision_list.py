"""Ordered threshold rules, learned by sequential covering with reduced-error pruning.

See Fürnkranz and Widmer, "Incremental Reduced Error Pruning", ICML 1994.
"""

import functools
import operator
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

Examples = Mapping[str, np.ndarray]

_COMPARISONS = {">": operator.gt, "<=": operator.le}
# One fold is held out for pruning. If a rule is rejected, learning retries with the next fold.
_N_FOLDS = 3


class Condition(NamedTuple):
    """A comparison of one feature with a threshold."""

    feature: str
    comparison: str
    threshold: float

    def holds(self, values: np.ndarray | Column) -> np.ndarray | Column:
        """Return whether each feature value satisfies the condition."""
        return _COMPARISONS[self.comparison](values, self.threshold)


class Rule(NamedTuple):
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...]

    def covers(
        self, features: Mapping[str, np.ndarray | Column]
    ) -> np.ndarray | Column:
        """Return whether all conditions hold, evaluated on NumPy arrays or Spark columns."""
        masks = (
            condition.holds(features[condition.feature])
            for condition in self.conditions
        )
        return functools.reduce(operator.and_, masks)

    def __str__(self) -> str:
        return " AND ".join(
            f"{name} {op} {threshold:.6g}" for name, op, threshold in self.conditions
        )


def build_first_match_expr(
    rules: Sequence[Rule], features: Mapping[str, Column]
) -> Column:
    """Build a CASE expression that returns the first matching rule as a string, or null."""
    case_expr = when(lit(False), lit(""))
    for rule in rules:
        case_expr = case_expr.when(rule.covers(features), str(rule))
    return case_expr


def learn_rules(
    examples: Examples, is_positive: np.ndarray, min_precision: float, min_covered: int
) -> list[Rule]:
    """Learn rules that cover the positive ``examples``. The examples must be in random order.

    Each rule is grown on two thirds of the uncovered examples and pruned on the held-out third. It
    is kept if it covers at least ``min_covered`` positives and reaches ``min_precision`` on the
    held-out set.
    """
    rules = []
    remaining = np.arange(len(is_positive))
    n_failures = 0
    while n_failures < _N_FOLDS and is_positive[remaining].sum() >= min_covered:
        is_holdout = np.arange(len(remaining)) % _N_FOLDS == n_failures
        unpruned_rule = _grow_rule(examples, is_positive, remaining[~is_holdout])
        rule, precision = _prune_rule(
            unpruned_rule, examples, is_positive, remaining[is_holdout]
        )
        covered = (
            rule.covers(examples)[remaining] if precision else np.zeros_like(is_holdout)
        )
        if precision < min_precision or is_positive[remaining[covered]].sum() < max(
            min_covered, 1
        ):
            n_failures += 1
            continue
        rules.append(rule)
        remaining, n_failures = remaining[~covered], 0
    return rules


def _grow_rule(examples: Examples, is_positive: np.ndarray, rows: np.ndarray) -> Rule:
    """Greedily add the best condition until no negatives are covered or there is no gain."""
    conditions = []
    while 0 < is_positive[rows].sum() < len(rows):
        gain, _, best_condition = max(
            _find_best_threshold(feature, comparison, values[rows], is_positive[rows])
            for feature, values in examples.items()
            for comparison in _COMPARISONS
        )
        if gain <= 0:
            break
        conditions.append(best_condition)
        rows = rows[best_condition.holds(examples[best_condition.feature][rows])]
    return Rule(tuple(conditions))


def _find_best_threshold(
    feature: str, comparison: str, values: np.ndarray, is_positive: np.ndarray
) -> tuple[float, float, Condition]:
    """Return the gain, normalized margin and condition of the split with the highest FOIL gain."""
    order = np.argsort(-values if comparison == ">" else values, kind="stable")
    values = values[order]
    true_positives = np.cumsum(is_positive[order])
    precision = true_positives / np.arange(1, len(values) + 1)
    gains = true_positives * np.log2(np.maximum(precision, 1e-12) / precision[-1])
    margins = np.abs(np.diff(values))
    gains = np.where(margins > 1e-9, gains[:-1], 0)
    split = gains.argmax()
    condition = Condition(feature, comparison, float(values[split : split + 2].mean()))
    return gains[split], margins[split] / (values.std() or 1), condition


def _prune_rule(
    rule: Rule, examples: Examples, is_positive: np.ndarray, rows: np.ndarray
) -> tuple[Rule, float]:
    """Return the shortest rule prefix with the fewest errors on ``rows``, and its precision."""
    best_rule = rule
    best_score = 0
    best_precision = 0.0
    for length in range(1, len(rule.conditions) + 1):
        prefix = Rule(rule.conditions[:length])
        covered_labels = is_positive[rows[prefix.covers(examples)[rows]]]
        score = 2 * covered_labels.sum() - len(covered_labels)
        if score > best_score:
            best_rule = prefix
            best_score = score
            best_precision = covered_labels.mean()
    return best_rule, best_precision
