"""Numeric account and transaction features, derived from transaction data only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from muletrace.functions.steps import step_hour
from muletrace.operators import cashout, drain
from muletrace.operators.accounts import explode_by_account, is_merchant
from muletrace.operators.relational import skew_join, with_membership_flag
from muletrace.session import run_concurrently
from muletrace.sources.schemas import CASH_OUT, TRANSFER
from muletrace.sources.scratch import materialize

# Sentinel for features that can't be computed. Tree models can split it off from typical values.
MISSING_VALUE = -1.0

_BEHAVIOUR_FEATURES = {
    "sent_count": "count_if(sent)",
    "received_count": "count_if(NOT sent)",
    "transfer_share_sent": f"avg(IF(sent, int(tx_type = '{TRANSFER}'), NULL))",
    "transfer_share_received": f"avg(IF(sent, NULL, int(tx_type = '{TRANSFER}')))",
    "cashout_share_sent": f"avg(IF(sent, int(tx_type = '{CASH_OUT}'), NULL))",
    "emptying_share": "avg(IF(sent, int(new_balance_orig < 0.1 * old_balance_orig), NULL))",
    "night_share": "avg(int(hour < 6))",
    "largest_sent": "max(IF(sent, amount, NULL))",
    "smallest_sent": "min(IF(sent, amount, NULL))",
    "largest_received": "max(IF(sent, NULL, amount))",
    "pass_through": "try_divide(max(IF(sent, amount, NULL)), max(IF(sent, NULL, amount)))",
    "active_hours": "bigint(max(step)) - min(step)",
}
_PAYMENT_FEATURES = {
    "is_transfer": f"tx_type = '{TRANSFER}'",
    "is_cashout": f"tx_type = '{CASH_OUT}'",
    "is_self_transfer": "name_orig = name_dest",
    "hour": "hour",
    "amount": "amount",
    "in_whole_hundreds": "amount % 100 = 0",
    "share_of_balance": "try_divide(amount, old_balance_orig)",
    "balance_left": "new_balance_orig",
    "balance_at_receiver": "old_balance_dest",
    "in_cashout_pair": "in_cashout_pair",
    "drains_account": "drains_account",
}


def account_features(tx: DataFrame) -> DataFrame:
    """Aggregate behavioural features per ``account_id``: transaction counts, amounts, types and timing."""
    agg_exprs = (
        F.expr(f"double({expr}) AS {name}")
        for name, expr in _BEHAVIOUR_FEATURES.items()
    )
    features = (
        explode_by_account(tx.withColumn("hour", step_hour("step")))
        .groupBy("account_id")
        .agg(*agg_exprs)
    )
    return features.withColumn(
        "is_merchant", is_merchant("account_id").cast("double")
    ).fillna(MISSING_VALUE)


def transaction_features(tx: DataFrame) -> DataFrame:
    """Return ``tx_id`` and ``step`` with payment features, rule flags, and sender and receiver account features."""
    accounts, cashout_legs, draining_payments = run_concurrently(
        tx.sparkSession,
        lambda: materialize(account_features(tx), "account-features"),
        lambda: materialize(cashout.matched_legs(tx).select("tx_id"), "cashout-legs"),
        lambda: materialize(
            drain.draining_payments(tx).select("tx_id"), "draining-payments"
        ),
    )
    df = with_membership_flag(tx, cashout_legs, "tx_id", "in_cashout_pair")
    df = with_membership_flag(df, draining_payments, "tx_id", "drains_account")
    payment_exprs = (
        f"double({expr}) AS {name}" for name, expr in _PAYMENT_FEATURES.items()
    )
    df = df.withColumn("hour", step_hour("step")).selectExpr(
        "tx_id", "step", "name_orig", "name_dest", *payment_exprs
    )
    for join_key, role in (("name_orig", "sender"), ("name_dest", "receiver")):
        prefixed = accounts.toDF(
            *(
                join_key if name == "account_id" else f"{role}_{name}"
                for name in accounts.columns
            )
        )
        df = skew_join(df, prefixed, join_key).drop(join_key)
    return df.fillna(MISSING_VALUE, list(_PAYMENT_FEATURES))
