"""Logistic regression of fraud involvement on the eight flags, used to validate the manually assigned points.

Eight flags have at most 256 combinations, and two counts per combination are sufficient statistics for the
likelihood. Spark aggregates any number of accounts to those counts in one pass, leaving a tiny fit on the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, count, inline, lit

from muletrace.rules import FLAGS, SIGNAL_POINTS

# Keeps a coefficient finite under perfect separation, and at 0 if its signal never fires.
_RIDGE_PENALTY = 1e-8
_MAX_ITERATIONS = 200


def fit_signal_weights(scores: DataFrame) -> DataFrame:
    """Return ``account_count``, ``involved_count`` and the fitted ``coefficient`` for each signal and ``intercept``.

    ``scores`` must contain each account's flags and its ``involved`` label.
    """
    pattern_counts = scores.groupBy(*FLAGS).agg(count("*"), F.sum("involved"))
    table = np.array(sorted(pattern_counts.collect()), dtype=np.int64).reshape(
        -1, len(FLAGS) + 2
    )
    design_matrix = np.column_stack(
        [table[:, :-2], np.ones(len(table), dtype=np.int64)]
    )
    account_counts = table[:, -2]
    involved_counts = table[:, -1]
    columns = {
        "signal": lit([*SIGNAL_POINTS, "intercept"]),
        "account_count": lit(account_counts @ design_matrix),
        "involved_count": lit(involved_counts @ design_matrix),
        "coefficient": lit(
            _fit_logistic_regression(design_matrix, account_counts, involved_counts)
        ),
    }
    single_row_df = scores.sparkSession.range(1, numPartitions=1).withColumns(columns)
    return single_row_df.select(inline(arrays_zip(*columns)))


def _fit_logistic_regression(
    design_matrix: np.ndarray, trials: np.ndarray, successes: np.ndarray
) -> np.ndarray:
    """Minimise the mean log loss of grouped outcomes using Newton's method with step halving."""
    total_trials = max(trials.sum(), 1)

    def loss(weights: np.ndarray) -> float:
        log_odds = design_matrix @ weights
        neg_log_likelihood = trials @ np.logaddexp(0, log_odds) - successes @ log_odds
        return (
            neg_log_likelihood / total_trials + _RIDGE_PENALTY * weights @ weights / 2
        )

    weights = np.zeros(design_matrix.shape[1])
    for _ in range(_MAX_ITERATIONS):
        probabilities = np.exp(-np.logaddexp(0, -design_matrix @ weights))
        gradient = (
            trials * probabilities - successes
        ) @ design_matrix / total_trials + _RIDGE_PENALTY * weights
        hessian = (
            (design_matrix.T * (trials * probabilities * (1 - probabilities)))
            @ design_matrix
            / total_trials
        )
        step = np.linalg.solve(
            hessian + _RIDGE_PENALTY * np.eye(len(weights)), gradient
        )
        if gradient @ step < 1e-14:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    return weights
