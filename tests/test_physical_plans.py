"""Physical plan checks for column pruning, predicate pushdown, partition pruning and equi-joins."""

import re

import pytest

from muletrace.plans.incremental import IncrementalStore
from muletrace.queries import loading, signals
from tests.support import make_tx, transactions

ACCOUNT_COLUMNS = {"name_orig", "name_dest"}


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize(
    ("query", "needed"),
    [
        (loading.accounts, ACCOUNT_COLUMNS),
        (signals.fan_out, ACCOUNT_COLUMNS),
        (signals.fan_in_distinct, ACCOUNT_COLUMNS),
        (
            signals.drain_spec,
            ACCOUNT_COLUMNS | {"tx_id", "step", "amount", "new_balance_orig"},
        ),
        (signals.drain_asrun, ACCOUNT_COLUMNS | {"tx_id", "step", "new_balance_orig"}),
        (
            signals.transfer_cashout_pairs,
            ACCOUNT_COLUMNS | {"tx_id", "step", "amount", "tx_type"},
        ),
        (
            signals.transfer_cashout_pairs_asrun,
            ACCOUNT_COLUMNS | {"tx_id", "step", "amount", "tx_type"},
        ),
    ],
)
def test_signal_prunes_columns_and_avoids_non_equi_joins_and_python_udfs(
    spark, awkward_data, plan_of, query, needed
):
    plan = plan_of(query(spark, awkward_data))
    assert (
        set(
            re.findall(
                r"(\w+):", ",".join(re.findall(r"ReadSchema: struct<(.*)>", plan))
            )
        )
        == needed
    )
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)


def test_cashout_filters_are_pushed_down(spark, awkward_data, plan_of):
    pushed_filters = re.findall(
        r"PushedFilters: (.*)",
        plan_of(signals.transfer_cashout_pairs(spark, awkward_data)),
    )
    assert len(pushed_filters) == 2
    assert all(
        "tx_type" in filters and "GreaterThan(amount,0.0)" in filters
        for filters in pushed_filters
    )


def test_date_filter_prunes_fact_partitions(spark, tmp_path, plan_of):
    facts = IncrementalStore(str(tmp_path)).seed_facts(
        transactions(spark, [make_tx("A", "B", 1), make_tx("A", "B", 25)])
    )
    assert re.search(
        r"PartitionFilters: .*2026-03-02", plan_of(facts.filter("date = '2026-03-02'"))
    )
