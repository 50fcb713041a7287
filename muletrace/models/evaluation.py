"""Evaluate flags and scores against ground-truth fraud labels, which are withheld from detection."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct

from muletrace.operators.accounts import distinct_accounts
from muletrace.operators.relational import bloom_filter
from muletrace.rules import MAX_SCORE
from muletrace.sources.scratch import materialize


def confusion_by_detector(
    tx: DataFrame, labels: DataFrame, detectors: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute each detector's confusion matrix, precision and recall over the transactions labelled 0 or 1.

    ``detectors`` maps each detector's name to the distinct ``tx_id`` values it flags.
    """
    labelled = labels.filter("is_fraud IN (0, 1)").join(
        tx.select("tx_id"), "tx_id", "left_semi"
    )
    for name, detections in detectors.items():
        labelled = labelled.join(
            detections.select("tx_id", lit(True).alias(name)), "tx_id", "left"
        )
    is_fraud = col("is_fraud") == 1
    confusion_structs = (
        struct(
            lit(name).alias("detector"),
            count_if(col(name).isNotNull() & is_fraud).alias("true_positives"),
            count_if(col(name).isNotNull() & ~is_fraud).alias("false_positives"),
            count_if(col(name).isNull() & is_fraud).alias("false_negatives"),
            count_if(col(name).isNull() & ~is_fraud).alias("true_negatives"),
        )
        for name in detectors
    )
    counts = labelled.agg(array(*confusion_structs).alias("detectors")).select(
        inline("detectors")
    )
    return counts.selectExpr(
        "*",
        "try_divide(true_positives, true_positives + false_positives) AS precision_rate",
        "try_divide(true_positives, true_positives + false_negatives) AS recall_rate",
    )


def with_involvement(
    accounts: DataFrame, tx: DataFrame, labels: DataFrame
) -> DataFrame:
    """Add ``involved``: 1 if the account sent or received a transaction labelled as fraud, else 0."""
    fraud_ids = labels.filter("is_fraud = 1").select("tx_id")
    fraud_tx = bloom_filter(tx, fraud_ids, "tx_id").join(
        fraud_ids, "tx_id", "left_semi"
    )
    involved = materialize(
        distinct_accounts(fraud_tx).selectExpr("account_id", "1 AS involved"),
        "involved",
    )
    # An accounts table has no key skew, and a plain join avoids shuffling it if it is already bucketed by id.
    return (
        accounts.join(involved, "account_id", "left")
        .select(*accounts.columns, "involved")
        .fillna(0, ["involved"])
    )


def threshold_sweep(scores: DataFrame, stride: int = 5) -> DataFrame:
    """Compute precision and recall at each risk score threshold. ``scores`` is the output of ``with_involvement``."""
    thresholds = scores.sparkSession.range(0, MAX_SCORE + 1, stride, numPartitions=1)
    histogram = (
        scores.selectExpr(
            f"risk_score - risk_score % {stride} AS threshold",
            "1 AS accounts",
            "involved",
        )
        .unionByName(
            thresholds.selectExpr(
                "int(id) AS threshold", "0 AS accounts", "0 AS involved"
            )
        )
        .groupBy("threshold")
        .agg(F.sum("accounts").alias("accounts"), F.sum("involved").alias("involved"))
    )
    cumulative = histogram.selectExpr(
        "threshold",
        "sum(accounts) OVER (ORDER BY threshold DESC) AS selected_count",
        "sum(involved) OVER (ORDER BY threshold DESC) AS true_positives",
    )
    return cumulative.selectExpr(
        "*",
        "try_divide(true_positives, selected_count) AS precision_rate",
        "try_divide(true_positives, max(true_positives) OVER ()) AS recall_rate",
    )
