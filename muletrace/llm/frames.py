"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from muletrace.operators.relational import BROADCAST_ROWS
from muletrace.sources.scratch import materialize


def unique_column_name(rows: DataFrame, candidate: str) -> str:
    """Append underscores to ``candidate`` until it does not collide with a column of ``rows``."""
    existing_names = {name.lower() for name in rows.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def arrow_schema(columns: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(columns))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], columns: str
) -> DataFrame:
    """Create a small DataFrame from local tuples, using the DDL schema in ``columns``."""
    schema = arrow_schema(columns)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def hint_lookup_join(lookup: DataFrame, row_count: int) -> DataFrame:
    """Add a join hint to a narrow lookup table that will be joined with full document text.

    Tables of up to ``BROADCAST_ROWS`` rows are broadcast to avoid shuffling the text. Larger tables use a
    shuffle hash join, which shuffles both sides but avoids sorting the text.
    """
    return lookup.hint("broadcast" if row_count <= BROADCAST_ROWS else "shuffle_hash")


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a size-bounded object with its class definitions, which plain pickle only stores by reference."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def with_running_total(
    rows: DataFrame, order_by: Sequence[str], amount: Column, name: str
) -> DataFrame:
    """Add column ``name`` with the running total of ``amount`` in ``order_by`` order, excluding the current row.

    Scales to large inputs by summing within range partitions. Only one total per partition is gathered and broadcast.
    """
    partitioned = rows.repartitionByRange(*order_by).withColumns(
        {"_range": spark_partition_id(), "_amount": amount}
    )
    partitioned = materialize(partitioned, "ranged")
    totals = partitioned.groupBy("_range").agg(F.sum("_amount").alias("total"))
    offsets = totals.select(
        "_range",
        (F.sum("total").over(Window.orderBy("_range")) - col("total")).alias("_start"),
    )
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    exclusive_sum = col("_start") + F.sum("_amount").over(window) - col("_amount")
    return partitioned.join(broadcast(offsets), "_range").select(
        *rows.columns, exclusive_sum.alias(name)
    )
