"""Explicit schemas for the input tables. Avoiding inference keeps them consistent across batches and runs."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
STRING = StringType()
DATE = DateType()


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns``."""
    base_fields = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The two transaction types that the signals reference by name.
TRANSFER = "TRANSFER"
CASH_OUT = "CASH_OUT"

RECORD_SCHEMA = schema(
    step=INT,
    tx_type=STRING,
    amount=DOUBLE,
    name_orig=STRING,
    old_balance_orig=DOUBLE,
    new_balance_orig=DOUBLE,
    name_dest=STRING,
    old_balance_dest=DOUBLE,
    new_balance_dest=DOUBLE,
)
TEXT_RECORD_SCHEMA = schema(**dict.fromkeys(RECORD_SCHEMA.names, STRING))
TRANSACTION_SCHEMA = schema(schema(tx_id=LONG), RECORD_SCHEMA)
REJECTED_TRANSACTION_SCHEMA = schema(TRANSACTION_SCHEMA, reason=STRING)
FEED_SCHEMA = schema(TRANSACTION_SCHEMA, batch_no=INT)
ACCOUNT_NODE_SCHEMA = schema(account_id=STRING, community_id=LONG)
LABEL_SCHEMA = schema(tx_id=LONG, is_fraud=INT, is_flagged_fraud=INT)
CSV_LINE_SCHEMA = schema(file_name=STRING, line_no=LONG, line_text=STRING)
