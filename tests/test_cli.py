"""End-to-end CLI tests, covering source files to dashboard tables and feed processing."""

import pytest

from muletrace import cli
from muletrace.sources.csv_files import SOURCE_HEADER
from tests.support import collect_as_dict, collect_column, collect_rows


def run(spark, *argv):
    args = cli.build_parser().parse_args([str(arg) for arg in argv])
    args.command(spark, args)


def test_pipeline_detects_communities_and_builds_dashboard_from_csv(spark, tmp_path):
    # A synthetic ring transfers funds in a cycle, then its first member cashes out.
    lines = [
        f"{step},TRANSFER,100,C{step % 3},900,800,C{(step + 1) % 3},0,0,0,0"
        for step in range(1, 9)
    ]
    lines += [
        "9,CASH_OUT,95,C0,100,5,agent,0,0,1,0",
        *["9,PAYMENT,1,agent,900,899,M1,0,0,0,0"] * 5,
    ]
    (tmp_path / "ledger.csv").write_text("\n".join([SOURCE_HEADER, *lines]))
    output_dir = tmp_path / "out"
    run(spark, "run", tmp_path, output_dir)
    run(spark, "dashboard", output_dir / "star", output_dir / "reports")

    top_accounts_df = spark.read.parquet(
        str(output_dir / "reports" / "top_risky_accounts")
    )
    assert collect_as_dict(top_accounts_df, "account_id", "risk_score") == {
        "C0": 60,
        "C1": 30,
        "C2": 30,
        "agent": 0,
        "M1": 0,
    }
    assert collect_rows(
        spark.read.parquet(str(output_dir / "reports" / "kpi_summary"))
    ) == [
        {
            "total_transactions": 14,
            "total_accounts": 5,
            "high_risk_accounts": 3,
            "rings_detected": 1,
            "flagged_volume": 195.0,
        }
    ]


def test_decimal_overflow_does_not_fail_pipeline(spark, tmp_path):
    # A synthetic ring in which one amount is outside the decimal range.
    lines = [
        f"{n + 1},TRANSFER,{amount},C{n},9,8,C{(n + 1) % 3},0,0,0,0"
        for n, amount in enumerate(["5", "1e35", "5"])
    ]
    (tmp_path / "ledger.csv").write_text("\n".join([SOURCE_HEADER, *lines]))
    run(spark, "run", tmp_path, tmp_path / "out")
    assert collect_column(
        spark.read.parquet(str(tmp_path / "out/star/dim_ring")), "internal_amount"
    ) == [pytest.approx(1e35)]


def test_rules_file_overrides_detection_defaults(spark, awkward_data, tmp_path):
    rules_path = tmp_path / "rules.json"
    output_dir = tmp_path / "findings"
    rules_path.write_text('{"fan_in_limit": 3, "similarity": {"top_k": 1}}')
    options = [
        "--as-run",
        "--nodes",
        f"{awkward_data}/account_nodes.parquet",
        "--rules",
        rules_path,
    ]
    run(spark, "detect", f"{awkward_data}/tx_edges.parquet", output_dir, *options)
    assert (
        collect_column(
            spark.read.parquet(str(output_dir / "accounts")).filter("fan_in_flag = 1"),
            "in_degree",
        )[0]
        == 4
    )
    assert set(
        collect_column(
            spark.read.parquet(str(output_dir / "similar_pairs")), "similar_rank"
        )
    ) == {1}


@pytest.mark.parametrize(
    ("command", "written"),
    [
        ("load {source} {output}", "transactions"),
        ("star {data}/tx_edges.parquet {output}", "fact_transactions"),
        ("dim-account {data}/tx_edges.parquet {output}", "dim_account"),
        ("centrality {data}/tx_edges.parquet {output}", "account_centrality"),
        ("case {data}/tx_edges.parquet {output} --account C1 C2", "cases"),
        ("start-dashboard {data}/tx_edges.parquet {output}", "figures"),
        ("update-dashboard {data}/tx_feed.parquet {output}", "moved_figures"),
        ("export {data}/tx_edges.parquet {output} --resume", "transactions"),
        ("stream drains {data}/tx_feed.parquet {output}", "checkpoint"),
        (
            "stream-bursts {data}/tx_feed.parquet {data}/tx_edges.parquet {output}",
            "checkpoint",
        ),
        (
            "stream-associates {data}/tx_feed.parquet {data}/tx_edges.parquet {output}",
            "checkpoint",
        ),
    ],
)
def test_command_writes_to_output_directory(
    spark, empty_data, tmp_path, command, written
):
    (tmp_path / "ledger.csv").write_text(SOURCE_HEADER)
    run(
        spark,
        *(
            arg.format(source=tmp_path, data=empty_data, output=tmp_path / "out")
            for arg in command.split()
        ),
    )
    assert (tmp_path / "out" / written).is_dir()


def test_query_command_prints_rows(spark, awkward_data, capsys):
    run(spark, "query", "export_reconciliation", awkward_data)
    assert "null_field" in capsys.readouterr().out


def test_unknown_query_exits_and_lists_valid_queries(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "no_such_query", "data"])
    assert "risk_score" in capsys.readouterr().err
