"""Decision lists learned by sequential covering.

Each rule is grown greedily by FOIL gain on two thirds of the uncovered rows, and pruned on the
held-out third (Fürnkranz and Widmer 1994; Cohen 1995). The rows it covers are then removed and
the next rule is learned from the remainder.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

Features = Mapping[str, np.ndarray]
_N_FOLDS = 3


@dataclass(frozen=True)
class Condition:
    """A comparison of one feature against a threshold."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: Features) -> np.ndarray:
        return (features[self.feature] > self.threshold) == self.above

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold!r}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions, with true and false positive counts on training rows no earlier rule covers."""

    conditions: tuple[Condition, ...]
    n_right: int
    n_wrong: int

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def rules_to_sql(rules: Sequence[Rule]) -> str:
    """Build a CASE expression over the feature columns that returns the text of the first matching rule, or null."""
    branches = "".join(f" WHEN {rule} THEN '{rule}'" for rule in rules)
    return f"CASE{branches} END" if rules else "CAST(NULL AS string)"


def learn_rules(
    features: Features, labels: np.ndarray, min_precision: float = 0.7
) -> list[Rule]:
    """Learn an ordered list of rules that predict the rows where `labels` is true. Rows should be in random order.

    A rule is accepted if its Laplace-smoothed precision is at least `min_precision`. Learning stops
    when none of the three grow/prune splits of the remaining rows yields such a rule.
    """
    rules: list[Rule] = []
    uncovered = np.ones(len(labels), bool)
    # Stratify the folds by class, so that both the grow and prune sets get positives even when there are few.
    folds = np.where(labels, np.cumsum(labels), np.cumsum(~labels)) % _N_FOLDS
    while (uncovered & labels).any():
        for holdout_fold in range(_N_FOLDS):
            unpruned = _grow_rule(features, labels, uncovered & (folds != holdout_fold))
            conditions = _prune_rule(
                unpruned, features, labels, uncovered & (folds == holdout_fold)
            )
            covered = np.logical_and.reduce(
                [uncovered, *(condition.holds(features) for condition in conditions)]
            )
            true_positives = int((covered & labels).sum())
            false_positives = int((covered & ~labels).sum())
            if (
                conditions
                and true_positives
                and (true_positives + 1) / (true_positives + false_positives + 2)
                >= min_precision
            ):
                rules.append(Rule(tuple(conditions), true_positives, false_positives))
                uncovered &= ~covered
                break
        else:
            break
    return rules


def _grow_rule(
    features: Features, labels: np.ndarray, covered: np.ndarray
) -> list[Condition]:
    """Add the highest-gain condition until only positives are covered or no condition has positive gain."""
    conditions: list[Condition] = []
    while (covered & labels).any() and (covered & ~labels).any():
        candidates = [
            candidate
            for name, values in features.items()
            for candidate in _find_best_splits(name, values[covered], labels[covered])
        ]
        gain, _, best_condition = max(
            candidates, key=lambda candidate: candidate[:2], default=(0, 0, None)
        )
        if gain <= 0:
            break
        conditions.append(best_condition)
        covered = covered & best_condition.holds(features)
    return conditions


def _find_best_splits(
    name: str, values: np.ndarray, labels: np.ndarray
) -> list[tuple[float, float, Condition]]:
    """Return (gain, margin, condition) for a feature's best split in each direction. The margin breaks ties."""
    unique_values, inverse = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return []
    positives_below = np.bincount(inverse, labels).cumsum()[:-1]
    rows_below = np.bincount(inverse).cumsum()[:-1]
    counts_by_side = {
        False: (positives_below, rows_below),
        True: (labels.sum() - positives_below, len(values) - rows_below),
    }
    candidates = []
    for above, (n_positives, n_rows) in counts_by_side.items():
        gains = n_positives * np.log2(
            np.maximum(n_positives, 1) / n_rows / labels.mean()
        )
        low, high = unique_values[
            (split_idx := gains.argmax()) : split_idx + 2
        ].tolist()
        margin = (high - low) / (abs(high) + abs(low))
        candidates.append(
            (
                round(float(gains[split_idx]), 9),
                margin,
                Condition(name, above, _pick_round_threshold(low, high)),
            )
        )
    return candidates


def _pick_round_threshold(low: float, high: float) -> float:
    """Return the number with the fewest significant digits in the middle half of the interval, for readable rules."""
    midpoint = (low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        (
            threshold
            for threshold in candidates
            if abs(threshold - midpoint) < (high - low) / 4
        ),
        low,
    )


def _prune_rule(
    conditions: list[Condition],
    features: Features,
    labels: np.ndarray,
    covered: np.ndarray,
) -> list[Condition]:
    """Return the shortest prefix of `conditions` that maximizes smoothed precision on the held-out rows."""
    precisions = []
    for condition in conditions:
        covered = covered & condition.holds(features)
        precisions.append(((covered & labels).sum() + 1) / (covered.sum() + 2))
    return conditions[: int(np.argmax(precisions)) + 1] if conditions else []
