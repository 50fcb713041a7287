"""Compare each query with its reference SQL on sample data, edge-case data and empty tables."""

from pathlib import Path

import pytest
from muletrace.queries import catalog, exporting, loading, sql
from muletrace.queries.runs import OUTPUT_DIR_KEY
from muletrace.sources.scratch import new_scratch_path
from tests.support import (
    assert_same_rows,
    configured,
    collect_rows,
    run_sql,
    write_tables,
)

QUERIES_WITH_SQL = {
    name: query
    for name, query in catalog.get_all_queries().items()
    if name in sql.names()
}


def write_dataset_with_transactions(data_dir, output_dir, tx_rows):
    return write_tables(
        output_dir,
        tx_edges=tx_rows,
        account_nodes=run_sql(data_dir, "FROM account_nodes"),
    )


def test_load_stores_every_valid_record_with_unique_id(spark, data_dir):
    loaded_df = loading.load_transactions(spark, data_dir)
    expected = run_sql(
        data_dir,
        f"SELECT * EXCLUDE (file_name) FROM ({sql.build_statement('loaded_records')})",
    )
    assert_same_rows(loaded_df.drop("tx_id"), expected)
    assert sorted(row["tx_id"] for row in collect_rows(loaded_df)) == list(
        range(1, len(expected) + 1)
    )


@pytest.mark.parametrize(
    "query", [exporting.csv_to_star_schema, QUERIES_WITH_SQL["risk_score"]]
)
def test_query_cleans_up_scratch_data_after_writing_output(
    spark, awkward_data, tmp_path, query
):
    scratch_dir = Path(new_scratch_path(spark, "unused").removeprefix("file:")).parent
    paths_before = set(scratch_dir.iterdir())
    with configured(spark, {OUTPUT_DIR_KEY: str(tmp_path)}):
        assert query(spark, awkward_data).count()
    assert set(scratch_dir.iterdir()) == paths_before
