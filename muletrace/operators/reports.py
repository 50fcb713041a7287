"""Compute the dashboard metrics.

``scores`` has one row per account with its flags and ``risk_score``. ``facts`` has one row per exported
transaction with its ``date`` and ``transfer_cashout_flag``.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, inline, lit

from muletrace.functions.money import money_sum
from muletrace.operators.relational import cross_join_single_rows, top_n_rows, union_all
from muletrace.operators.scoring import format_fired_signals
from muletrace.rules import FLAGS, MAX_SCORE, SIGNAL_POINTS, flag_name

BIN_WIDTH = 10
# Maps each signal shared by both rule sets to its name in the as-run findings.
AS_RUN_SIGNALS = {
    "fan_in": "fan_in",
    "drain": "drain",
    "transfer_cashout": "transfer_cashout",
    "in_suspicious_ring": "dense_community",
    "guilt_by_association": "guilt_by_association",
    "similar_to_flagged": "similar_to_flagged",
}


def build_score_histogram(scores: DataFrame) -> DataFrame:
    """Compute ``account_count`` and ``share_pct`` for every ``bin_start`` from 0 to 100, including empty bins."""
    bins = scores.sparkSession.range(0, MAX_SCORE + 1, BIN_WIDTH, numPartitions=1)
    bin_counts = (
        scores.selectExpr(
            f"risk_score - risk_score % {BIN_WIDTH} AS bin_start", "1 AS accounts"
        )
        .unionByName(bins.selectExpr("int(id) AS bin_start", "0 AS accounts"))
        .groupBy("bin_start")
        .agg(F.sum("accounts").alias("account_count"))
    )
    share_pct = expr("try_divide(100D * account_count, sum(account_count) OVER ())")
    return bin_counts.withColumn("share_pct", share_pct)


def find_valley_threshold(histogram: DataFrame) -> DataFrame:
    """Find the minimum high-risk score: the first valley (local minimum) after the histogram's main peak.

    A valley has fewer accounts than the previous bin and no more than the next. If there is none, the
    threshold is ``MAX_SCORE``. Returns one row with ``threshold``, ``peak_bin``, ``high_risk_accounts`` and
    ``total_accounts``.
    """
    annotated_bins = histogram.selectExpr(
        "bin_start",
        "account_count",
        "first(bin_start) OVER (ORDER BY account_count DESC, bin_start) AS peak_bin",
        "account_count < lag(account_count) OVER (ORDER BY bin_start)"
        " AND account_count <= lead(account_count) OVER (ORDER BY bin_start) AS is_valley",
    )
    threshold = expr(
        f"min(IF(is_valley AND bin_start > peak_bin, bin_start, {MAX_SCORE})) OVER ()"
    )
    return (
        annotated_bins.withColumn("threshold", threshold)
        .groupBy("threshold", "peak_bin")
        .agg(
            expr(
                "sum(IF(bin_start >= threshold, account_count, 0)) AS high_risk_accounts"
            ),
            F.sum("account_count").alias("total_accounts"),
        )
    )


def filter_high_risk_accounts(scores: DataFrame) -> DataFrame:
    """Return accounts at or above the ``find_valley_threshold`` score, with their ``signals`` and that ``threshold``."""
    threshold = find_valley_threshold(build_score_histogram(scores)).first()[
        "threshold"
    ]
    return scores.filter(col("risk_score") >= threshold).select(
        "account_id",
        "risk_score",
        format_fired_signals().alias("signals"),
        lit(threshold).alias("threshold"),
    )


def compute_kpis(
    facts: DataFrame, threshold_df: DataFrame, rings: DataFrame
) -> DataFrame:
    """Return the five dashboard KPIs as one row. ``threshold_df`` is the output of ``find_valley_threshold``."""
    totals = facts.agg(
        F.count("*").alias("total_transactions"),
        money_sum("amount", col("transfer_cashout_flag") == 1).alias("flagged_volume"),
    )
    kpi_columns = (
        "total_transactions",
        "total_accounts",
        "high_risk_accounts",
        "rings_detected",
        "flagged_volume",
    )
    return cross_join_single_rows(
        totals, threshold_df, rings.agg(F.count("*").alias("rings_detected"))
    ).select(*kpi_columns)


def flagged_volume(facts: DataFrame, period: str) -> DataFrame:
    """Aggregate flagged transactions into ``flagged_count`` and ``flagged_volume`` per ``period`` (date or step)."""
    return (
        facts.filter("transfer_cashout_flag = 1")
        .groupBy(period)
        .agg(
            F.count("*").alias("flagged_count"),
            money_sum("amount").alias("flagged_volume"),
        )
    )


def compute_fraud_rate_by_type(facts: DataFrame) -> DataFrame:
    """Compute ``tx_count``, ``flagged_count`` and the percentage flagged (``fraud_rate_pct``) per transaction type."""
    return (
        facts.groupBy("tx_type")
        .agg(
            F.count("*").alias("tx_count"),
            F.sum("transfer_cashout_flag").alias("flagged_count"),
        )
        .withColumn("fraud_rate_pct", expr("100D * flagged_count / tx_count"))
    )


def get_top_risk_accounts(scores: DataFrame, count: int = 10) -> DataFrame:
    """Return the ``count`` highest-scoring accounts with their ``risk_rank``, breaking ties by lowest id."""
    return top_n_rows(scores, [desc("risk_score"), "account_id"], count, "risk_rank")


def compute_signal_overlap(scores: DataFrame) -> DataFrame:
    """For every signal pair, count the accounts flagged by each and by both, and compute the Jaccard ``overlap``."""
    flag_combinations = scores.groupBy(*FLAGS).agg(F.count("*").alias("accounts"))
    zero_row = scores.sparkSession.range(1, numPartitions=1).selectExpr(
        *(f"0 AS {c}" for c in flag_combinations.columns)
    )
    pair_structs = ", ".join(
        f"struct('{a}' AS signal_a, '{b}' AS signal_b, {flag_name(a)} AS a, {flag_name(b)} AS b)"
        for a, b in combinations_with_replacement(sorted(SIGNAL_POINTS), 2)
    )
    return (
        flag_combinations.unionByName(zero_row)
        .selectExpr("accounts", f"inline(array({pair_structs}))")
        .groupBy("signal_a", "signal_b")
        .agg(
            expr("sum(accounts * a) AS count_a"),
            expr("sum(accounts * b) AS count_b"),
            expr("sum(accounts * a * b) AS both_count"),
        )
        .withColumn(
            "overlap", expr("try_divide(both_count, count_a + count_b - both_count)")
        )
    )


def compute_signal_parity(scores: DataFrame, as_run: DataFrame) -> DataFrame:
    """For each shared signal, count the accounts flagged by both rule sets, by only one, or by neither."""
    flags_by_outcome = {
        "both_count": (1, 1),
        "spec_only": (1, 0),
        "asrun_only": (0, 1),
        "neither_count": (0, 0),
    }

    def build_counts_struct(signal: str, as_run_signal: str) -> str:
        count_exprs = ", ".join(
            f"count_if(specified.{flag_name(signal)} = {specified_flag} AND as_run.{flag_name(as_run_signal)} = {as_run_flag}) AS {name}"
            for name, (specified_flag, as_run_flag) in flags_by_outcome.items()
        )
        return f"struct('{signal}' AS signal, {count_exprs})"

    signal_structs = ", ".join(
        build_counts_struct(signal, as_run_signal)
        for signal, as_run_signal in AS_RUN_SIGNALS.items()
    )
    joined = scores.alias("specified").join(as_run.alias("as_run"), "account_id")
    return joined.agg(expr(f"array({signal_structs}) AS signals")).select(
        inline("signals")
    )


def unpivot_reports(reports: dict[str, DataFrame]) -> DataFrame:
    """Combine the six dashboard reports into one long-format table of ``report``, ``item`` and ``value``."""
    kpi_summary = reports["kpi_summary"]
    report_columns = {
        "risk_histogram": ("bin_start", "account_count"),
        "flagged_volume_by_day": ("date", "flagged_volume"),
        "fraud_rate_by_type": ("tx_type", "fraud_rate_pct"),
        "top_risky_accounts": ("account_id", "risk_score"),
        "rings_by_volume": ("community_id", "internal_amount"),
    }
    metrics_by_report = {
        name: reports[name].select(*columns).toDF("item", "value")
        for name, columns in report_columns.items()
    }
    metrics_by_report["kpi_summary"] = kpi_summary.unpivot(
        [], kpi_summary.columns, "item", "value"
    )
    return union_all(
        df.selectExpr(
            f"'{name}' AS report", "string(item) AS item", "double(value) AS value"
        )
        for name, df in metrics_by_report.items()
    )
