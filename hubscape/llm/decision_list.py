"""Decision lists learned by sequential covering, with incremental reduced-error pruning (Fürnkranz and Widmer)."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Examples = Mapping[str, np.ndarray]


class Condition(NamedTuple):
    """A threshold predicate on a single statistic."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, statistics):
        """Evaluate the condition on a mapping of statistic names to NumPy arrays or Spark columns."""
        value = statistics[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...]

    def holds(self, statistics):
        """Evaluate the rule on a mapping of statistic names to NumPy arrays or Spark columns."""
        return reduce(
            and_, (condition.holds(statistics) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


def first_matching_rule(
    rules: Sequence[Rule], statistics: Mapping[str, Column]
) -> Column:
    """Build a ``CASE WHEN`` expression that returns the first matching rule as a string, or null if none match."""
    case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in rules:
        case_expr = case_expr.when(rule.holds(statistics), str(rule))
    return case_expr


def learn_rules(
    examples: Examples,
    labels: np.ndarray,
    min_support: int = 3,
    min_precision: float = 0.7,
    max_conditions: int = 4,
) -> list[Rule]:
    """Learn an ordered list of rules covering the positive examples, where ``labels`` is true.

    Each rule is grown on two thirds of the uncovered examples and pruned on the held-out third. Learning stops at
    the first rule that covers fewer than ``min_support`` positives or falls below ``min_precision`` on either all
    uncovered examples or the holdout set. Examples should be shuffled. Single-class input produces no rules.
    """
    rules = []
    while labels.any() and not labels.all():
        held_out = np.where(labels, np.cumsum(labels), np.cumsum(~labels)) % 3 == 0
        conditions = _grow_rule(
            _subset(examples, ~held_out), labels[~held_out], max_conditions
        )
        if not conditions:
            break
        rule = _prune_rule(conditions, _subset(examples, held_out), labels[held_out])
        covered = rule.holds(examples)
        low_precision = any(
            labels[mask].sum() < min_precision * mask.sum()
            for mask in (covered, covered & held_out)
        )
        if low_precision or labels[covered].sum() < min_support:
            break
        rules.append(rule)
        examples, labels = _subset(examples, ~covered), labels[~covered]
    return rules


def _grow_rule(
    examples: Examples, labels: np.ndarray, max_conditions: int
) -> list[Condition]:
    conditions = []
    while (
        len(conditions) < max_conditions
        and not labels.all()
        and (best := _find_best_condition(examples, labels))
    ):
        conditions.append(best)
        covered = best.holds(examples)
        examples = _subset(examples, covered)
        labels = labels[covered]
    return conditions


def _find_best_condition(examples: Examples, labels: np.ndarray) -> Condition | None:
    """Find the threshold with the highest FOIL gain, breaking ties by the widest margin in standard deviations."""
    candidates = []
    for statistic, values in examples.items():
        unique_values, inverse = np.unique(values, return_inverse=True)
        if len(unique_values) < 2:
            continue
        n_below = np.bincount(inverse).cumsum()[:-1]
        positives_below = np.bincount(inverse, labels).cumsum()[:-1]
        splits = {
            False: (n_below, positives_below),
            True: (len(labels) - n_below, labels.sum() - positives_below),
        }
        for above, (n_covered, true_positives) in splits.items():
            gains = true_positives * np.log2(
                np.maximum(true_positives, 1) / n_covered / labels.mean()
            )
            low, high = unique_values[gains.argmax() :][:2]
            condition = Condition(statistic, above, float(low + (high - low) / 2))
            candidates.append((gains.max(), (high - low) / values.std(), condition))
    gain, _, best = max(candidates, default=(0, 0, None))
    return best if gain > 0 else None


def _prune_rule(
    conditions: list[Condition], examples: Examples, labels: np.ndarray
) -> Rule:
    """Return the shortest prefix of ``conditions`` with the fewest errors on the held-out examples."""
    prefixes = [
        Rule(tuple(conditions[: index + 1])) for index in range(len(conditions))
    ]
    return min(prefixes, key=lambda rule: (rule.holds(examples) != labels).sum())


def _subset(examples: Examples, mask: np.ndarray) -> Examples:
    return {statistic: values[mask] for statistic, values in examples.items()}
