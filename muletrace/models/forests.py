"""Random forest models trained on labels to predict fraud, and on flags to find suspicious behaviour."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    pmod,
    try_divide,
    xxhash64,
)

from muletrace.models.features import account_features, transaction_features
from muletrace.operators.relational import union_all, with_membership_flag
from muletrace.session import run_concurrently
from muletrace.sources.scratch import materialize, materialize_with_metrics

# Training cutoff: the last hour of the first 23 days.
LAST_TRAINING_STEP = 552
_EXAMPLES_PER_TASK = 500_000
_MIN_TASKS = 8


def predict_fraud_probabilities(
    tx: DataFrame, labels: DataFrame, last_training_step: int = LAST_TRAINING_STEP
) -> DataFrame:
    """Train on labelled transactions up to ``last_training_step`` and predict ``fraud_probability`` for later ones."""
    features = materialize(transaction_features(tx), "transaction-features")
    feature_cols = [name for name in features.columns if name not in ("tx_id", "step")]
    valid_labels = labels.filter("is_fraud IN (0, 1)").selectExpr(
        "tx_id", "is_fraud AS label"
    )
    train_df = features.filter(col("step") <= last_training_step).join(
        valid_labels, "tx_id"
    )
    predictions = _fit_predict(
        train_df,
        features.filter(col("step") > last_training_step),
        "tx_id",
        feature_cols,
    )
    return predictions.withColumnRenamed("probability", "fraud_probability")


def find_lookalike_accounts(
    tx: DataFrame, flagged: DataFrame, min_lift: float = 2.0
) -> DataFrame:
    """Find unflagged accounts whose predicted odds of being flagged are at least ``min_lift`` times the base odds.

    Returns ``account_id``, the predicted ``flag_probability`` and its ``odds_lift`` over the odds across all
    accounts. Predictions are out-of-fold: accounts are split into two folds, each scored by a model trained on
    the other, so an account's own label never leaks into its score.
    """
    features = account_features(tx)
    feature_cols = [name for name in features.columns if name != "account_id"]
    labelled, metrics = materialize_with_metrics(
        with_membership_flag(features, flagged, "account_id", "label"),
        "account-features",
        base_odds=expr("try_divide(count_if(label = 1), count_if(label = 0))"),
    )
    fold = pmod(xxhash64("account_id"), lit(2))

    def score_fold(holdout_fold: int) -> DataFrame:
        unflagged = labelled.filter((fold == holdout_fold) & (col("label") == 0))
        return _fit_predict(
            labelled.filter(fold != holdout_fold), unflagged, "account_id", feature_cols
        )

    odds = col("probability") / greatest(1 - col("probability"), lit(1e-6))
    return (
        union_all(
            run_concurrently(
                tx.sparkSession, partial(score_fold, 0), partial(score_fold, 1)
            )
        )
        .withColumn("odds_lift", try_divide(odds, lit(metrics["base_odds"])))
        .withColumnRenamed("probability", "flag_probability")
        .filter(col("odds_lift") >= min_lift)
    )


def _fit_predict(
    train_df: DataFrame, predict_df: DataFrame, key: str, feature_cols: Sequence[str]
) -> DataFrame:
    """Fit on ``train_df`` and return ``key`` and the ``probability`` of ``label`` 1 for each row of ``predict_df``."""
    num_rows, num_positives = train_df.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    if num_positives in (0, num_rows):
        return predict_df.select(
            key, lit(float(num_positives > 0)).alias("probability")
        )
    # Bootstrap sampling depends on partitioning and row order, so fix both to make training deterministic.
    ordered = train_df.repartition(
        max(_MIN_TASKS, num_rows // _EXAMPLES_PER_TASK), key
    ).sortWithinPartitions(key)
    vector = array_to_vector(array(*feature_cols)).alias("features")
    # With a 0/1 label, a regression tree makes the same splits as a classifier and predicts the positive rate.
    forest = RandomForestRegressor(
        predictionCol="probability",
        numTrees=40,
        maxDepth=7,
        minInstancesPerNode=5,
        featureSubsetStrategy="sqrt",
        seed=1,
    )
    return (
        forest.fit(ordered.select("label", vector))
        .transform(predict_df.select(key, vector))
        .drop("features")
    )
