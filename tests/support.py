"""Helpers for building small test inputs and comparing results with the reference SQL."""

import math
from collections import defaultdict
from contextlib import contextmanager, suppress
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from muletrace.queries import sql
from muletrace.sources import schemas
from muletrace.sources.scratch import materialize

TABLE_SCHEMAS = {
    "tx_edges": schemas.TRANSACTION_SCHEMA,
    "account_nodes": schemas.ACCOUNT_NODE_SCHEMA,
    "tx_feed": schemas.FEED_SCHEMA,
    "tx_labels": schemas.LABEL_SCHEMA,
    "csv_lines": schemas.CSV_LINE_SCHEMA,
}
EDGE_SCHEMA = schemas.schema(src=schemas.STRING, dst=schemas.STRING)
NODE_SCHEMA = schemas.schema(node=schemas.STRING)
FILLER_TX_COUNT = 40_000


def make_tx(
    sender, receiver, step=1, amount=100.0, kind="TRANSFER", left=1000.0, **overrides
):
    """Build a transaction dict; ``left`` is the sender's balance after the transaction."""
    return {
        "step": step,
        "tx_type": kind,
        "amount": amount,
        "name_orig": sender,
        "old_balance_orig": 2000.0,
        "new_balance_orig": left,
        "name_dest": receiver,
        "old_balance_dest": 0.0,
        "new_balance_dest": 0.0,
        **overrides,
    }


def assign_tx_ids(rows, start=1):
    """Fill in each missing ``tx_id`` with the row's position, counting from ``start``."""
    return [{"tx_id": tx_id, **row} for tx_id, row in enumerate(rows, start)]


def to_arrow_table(rows, schema):
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(spark, rows, schema):
    """Create a DataFrame from dicts or tuples."""
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def transactions(spark, rows):
    return create_df(spark, assign_tx_ids(rows), schemas.TRANSACTION_SCHEMA)


def with_filler_transactions(spark, rows):
    """Materialize ``rows`` plus ``FILLER_TX_COUNT`` filler transactions between isolated account pairs."""
    filler_rows = (
        make_tx(f"S{n}", f"R{n}", n % 700, kind=("TRANSFER", "CASH_OUT")[n % 2])
        for n in range(FILLER_TX_COUNT)
    )
    return materialize(transactions(spark, [*rows, *filler_rows]), "bystanders")


def create_graph_dfs(spark, edges, isolated_nodes=()):
    """Create the ``nodes`` and ``edges`` DataFrames from ``(src, dst)`` pairs and any isolated nodes."""
    names = sorted({name for edge in edges for name in edge} | set(isolated_nodes))
    return create_df(spark, [(name,) for name in names], NODE_SCHEMA), create_df(
        spark, edges, EDGE_SCHEMA
    )


def write_tables(data_dir, **tables):
    """Write the tables to ``data_dir`` as Parquet and return its path; omitted tables are written empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), schema),
            Path(data_dir) / f"{name}.parquet",
        )
    return str(data_dir)


def run_sql(data_dir, statement):
    """Run a DuckDB statement against the tables in ``data_dir`` and return the rows as dicts."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.sql(statement)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def run_reference_query(data_dir, query_name):
    """Run the named reference SQL query against ``data_dir`` and return its rows."""
    return run_sql(data_dir, sql.build_statement(query_name))


def collect_rows(df):
    return [row.asDict() for row in df.collect()]


def collect_column(df, column):
    return sorted(row[column] for row in df.select(column).collect())


def collect_as_dict(df, key_col, value_col):
    rows = df.select(key_col, value_col).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return dict(rows)


def assert_same_rows(df, expected):
    """Assert that a DataFrame matches the expected dicts as a multiset, tolerating float rounding error."""
    actual = collect_rows(df)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key),
        sorted(expected, key=_row_sort_key),
        strict=True,
    ):
        close_floats = {
            name: expected_row[name]
            for name in expected_row
            if _floats_close(actual_row.get(name), expected_row[name])
        }
        assert actual_row | close_floats == expected_row


def assert_high_recall(similar_pairs_df, exact_top_k, all_pairs):
    """Assert that all returned pairs are correct and tie-aware recall against ``exact_top_k`` is at least 90%."""
    expected_scores = {
        (row["account_id"], row["similar_id"]): row["score"] for row in all_pairs
    }
    actual_scores = defaultdict(list)
    for row in similar_pairs_df.collect():
        assert expected_scores.pop((row.account_id, row.similar_id)) == row.score
        actual_scores[row.account_id].append(row.score)
    assert all(len(scores) <= 10 for scores in actual_scores.values())
    hits = [
        sum(score >= row["score"] for score in actual_scores[row["account_id"]])
        >= row["similar_rank"]
        for row in exact_top_k
    ]
    assert sum(hits) >= 0.9 * len(exact_top_k)


def list_data_files(table_dir):
    """List the Parquet files under ``table_dir``, skipping the underscore-prefixed paths that readers ignore."""
    visible_files = (
        path
        for path in Path(table_dir).rglob("*.parquet")
        if "/_" not in f"/{path.relative_to(table_dir)}"
    )
    return sorted(visible_files)


@contextmanager
def configured(spark, settings):
    """Apply session settings for the duration of a block."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def shuffling_under(spark, limit):
    """Assert that a block writes fewer than ``limit`` shuffle bytes with automatic broadcast joins disabled."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def get_shuffle_file_sizes():
        sizes = {}
        for path in (
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
        return sizes

    existing_files = get_shuffle_file_sizes()
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
    shuffle_bytes = sum(
        size
        for path, size in get_shuffle_file_sizes().items()
        if path not in existing_files
    )
    assert shuffle_bytes < limit, f"{shuffle_bytes} bytes were shuffled"


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopped_at(monkeypatch, owner, method, call=1):
    """Temporarily patch a method to raise ``SimulatedCrash`` on invocation number ``call`` (1-based)."""
    original, calls = getattr(owner, method), []

    def crash_on_nth_call(*args, **kwargs):
        calls.append(None)
        if len(calls) == call:
            raise SimulatedCrash("made-up failure")
        return original(*args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(owner, method, crash_on_nth_call)
        yield


def _floats_close(a, b):
    return (
        isinstance(a, float)
        and isinstance(b, float)
        and math.isclose(a, b, rel_tol=1e-12)
    )


def _row_sort_key(row):
    names = sorted(row, key=lambda name: (isinstance(row[name], float), name))
    return [
        f"{row[name] + 0.0:.9e}" if isinstance(row[name], float) else repr(row[name])
        for name in names
    ]
