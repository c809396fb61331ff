"""Ordered threshold rules, learnt by sequential covering (Cohen, "Fast Effective Rule Induction", 1995)."""

from collections.abc import Mapping
from functools import reduce
from operator import and_
from typing import NamedTuple, TypeVar

import numpy as np
from pyspark.sql import Column

Values = TypeVar("Values", np.ndarray, Column)

_PRUNE_SET_STRIDE = 3


class Condition(NamedTuple):
    """A threshold predicate on one statistic: ``>`` if ``above`` is true, otherwise ``<=``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, statistics: Mapping[str, Values]) -> Values:
        """Evaluate the condition on NumPy arrays or Spark columns."""
        values = statistics[self.statistic]
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold}"


class Rule(NamedTuple):
    """A conjunction of conditions. Its string representation is a valid SQL predicate."""

    conditions: tuple[Condition, ...]

    def holds(self, statistics: Mapping[str, Values]) -> Values:
        """Evaluate the rule on NumPy arrays or Spark columns."""
        return reduce(
            and_, (condition.holds(statistics) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def _round_threshold(low: float, high: float) -> float:
    """Return a threshold with few significant digits near the midpoint of ``low`` and ``high``."""
    midpoint = (low + high) / 2
    tolerance = (high - low) / 4
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 17))
    return next(
        (
            value
            for value in candidates
            if abs(value - midpoint) <= tolerance and value < high
        ),
        low,
    )


def _find_best_condition(
    statistics: Mapping[str, np.ndarray], target: np.ndarray
) -> Condition | None:
    """Find the condition with the highest FOIL gain, breaking ties by the widest relative gap at the split."""
    best = (1e-9, 0.0, None)
    log_prior = np.log2(target.mean())
    for name, values in statistics.items():
        order = np.argsort(values, kind="stable")
        sorted_values = values[order]
        cum_pos = np.cumsum(target[order])
        splits = np.flatnonzero(sorted_values[1:] > sorted_values[:-1])
        sides = (False, cum_pos[splits], splits + 1), (
            True,
            cum_pos[-1] - cum_pos[splits],
            len(values) - splits - 1,
        )
        for above, n_pos, n_covered in sides if len(splits) else ():
            gains = n_pos * (np.log2(np.maximum(n_pos, 1) / n_covered) - log_prior)
            low, high = sorted_values[splits[gains.argmax()] :][:2].tolist()
            score = gains.max(), (high - low) / (abs(high) + abs(low))
            if score > best[:2]:
                best = *score, Condition(name, above, _round_threshold(low, high))
    return best[2]


def _select_rows(
    statistics: Mapping[str, np.ndarray], mask: np.ndarray
) -> dict[str, np.ndarray]:
    return {name: values[mask] for name, values in statistics.items()}


def _grow_rule(statistics: Mapping[str, np.ndarray], target: np.ndarray) -> Rule:
    """Add conditions until the rule covers only positive examples or no condition improves it."""
    conditions = []
    while not target.all() and (condition := _find_best_condition(statistics, target)):
        conditions.append(condition)
        covered = condition.holds(statistics)
        statistics = _select_rows(statistics, covered)
        target = target[covered]
    return Rule(tuple(conditions))


def _prune_rule(
    rule: Rule, statistics: Mapping[str, np.ndarray], target: np.ndarray
) -> Rule:
    """Return the shortest prefix of the rule that maximizes accuracy on the pruning set."""
    prefixes = (Rule(rule.conditions[:n]) for n in range(1, len(rule.conditions) + 1))
    return max(
        prefixes, key=lambda prefix: (2 * target[prefix.holds(statistics)] - 1).sum()
    )


def learn_rules(
    statistics: Mapping[str, np.ndarray],
    target: np.ndarray,
    min_precision: float = 0.75,
    min_covered: int = 3,
) -> list[Rule]:
    """Learn rules that predict ``target`` and return them in evaluation order.

    Each rule is grown on two thirds of the remaining rows and pruned on the other third. The rows it
    covers are then removed. Learning stops when a candidate covers fewer than ``min_covered`` positive
    examples, or falls below ``min_precision`` overall or on the pruning set.
    """
    rules = []
    while target.sum() >= max(min_covered, 1):
        rank_in_class = np.where(target, np.cumsum(target), np.cumsum(~target))
        prune_mask = rank_in_class % _PRUNE_SET_STRIDE == 0
        rule = _grow_rule(_select_rows(statistics, ~prune_mask), target[~prune_mask])
        if not rule.conditions:
            break
        rule = _prune_rule(
            rule, _select_rows(statistics, prune_mask), target[prune_mask]
        )
        covered = rule.holds(statistics)
        meets_precision = all(
            target[mask].sum() >= min_precision * mask.sum()
            for mask in (covered, covered & prune_mask)
        )
        if target[covered].sum() < min_covered or not meets_precision:
            break
        rules.append(rule)
        statistics, target = _select_rows(statistics, ~covered), target[~covered]
    return rules
