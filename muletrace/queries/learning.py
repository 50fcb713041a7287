"""Queries that evaluate detectors against the fraud labels and train models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from muletrace.models import evaluation, forests
from muletrace.models.signal_weights import fit_signal_weights
from muletrace.operators.cashout import matched_legs
from muletrace.queries.runs import specified_run
from muletrace.rules import AS_RUN_RULES
from muletrace.sources.inputs import read_labels, read_transactions


def tx_flag_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall for both cash-out rules and the payment service's own fraud flag."""
    tx = read_transactions(spark, data_dir)
    labels = read_labels(spark, data_dir)
    detectors = {
        "transfer_cashout": matched_legs(tx),
        "transfer_cashout_asrun": matched_legs(tx, AS_RUN_RULES.cashout),
        "source_alarm": labels.filter("is_flagged_fraud = 1"),
    }
    return evaluation.confusion_by_detector(tx, labels, detectors)


def risk_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall at risk score thresholds in increments of five."""
    return evaluation.threshold_sweep(_get_labeled_scores(spark, data_dir))


def learned_signal_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a weight for each signal from the labels, in log-odds of fraud involvement."""
    return fit_signal_weights(_get_labeled_scores(spark, data_dir))


def fraud_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the first 23 days and predict a fraud probability for every later transaction."""
    return forests.predict_fraud_probabilities(
        read_transactions(spark, data_dir), read_labels(spark, data_dir)
    )


def behaviour_lookalikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unflagged accounts whose amounts, types and timing resemble those of flagged accounts."""
    detection = specified_run(spark, data_dir)
    return forests.find_lookalike_accounts(detection.tx, detection.flagged)


def _get_labeled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    detection = specified_run(spark, data_dir)
    return evaluation.with_involvement(
        detection.scores, detection.tx, read_labels(spark, data_dir)
    )
