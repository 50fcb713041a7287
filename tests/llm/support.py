"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from muletrace.llm.frames import arrow_schema, create_local_df

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, source string",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int",
    "pages": "page_id long, url string, html string",
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "one",
    "two words",
    "\n\nx\n\n",
    "naïve Ünï 😀 no break a\x00b",
    "z" * 70_000,
]


def random_words(rng: random.Random, count, vocab_size=5000):
    """Return a list of ``count`` random words."""
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def table(spark, name, rows):
    return create_local_df(spark, rows, TABLE_SCHEMAS[name])


def create_documents_df(spark, texts):
    """Create a documents DataFrame with a single source and sequential ids starting at 0."""
    return table(
        spark, "documents", [(doc_id, text, "web") for doc_id, text in enumerate(texts)]
    )


def collect_sorted(df, key="doc_id"):
    return sorted(df.collect(), key=lambda row: (row[key] is None, row[key]))


def as_multiset(rows):
    return sorted(map(tuple, rows), key=repr)


def write_corpus(data_dir, **tables):
    """Write the corpus tables to ``data_dir`` and return its path; omitted tables are written empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, schema_ddl in TABLE_SCHEMAS.items():
        schema = arrow_schema(schema_ddl)
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), Path(data_dir) / f"{name}.parquet"
        )
    return str(data_dir)


def run_sql(data_dir, query):
    """Run a DuckDB query against the tables in ``data_dir`` and return the rows as a multiset."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return as_multiset(connection.sql(query).fetchall())


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
