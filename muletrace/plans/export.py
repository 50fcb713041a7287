"""Resumable export of transactions to Parquet in numbered batches, using ``tx_id`` as the cursor."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from muletrace.operators.paging import PAGE_SIZE, filter_after_cursor, describe_batches
from muletrace.operators.star import export_outcome, is_complete
from muletrace.session import run_concurrently
from muletrace.sources import filesystem
from muletrace.sources.schemas import (
    DOUBLE,
    INT,
    LONG,
    RECORD_SCHEMA,
    REJECTED_TRANSACTION_SCHEMA,
    schema,
)
from muletrace.sources.scratch import materialize_with_count, scratch_scope
from muletrace.sources.tables import Table, create_empty_df

log = logging.getLogger(__name__)

PROGRESS_SCHEMA = schema(
    batch_no=LONG,
    row_count=LONG,
    total_rows=LONG,
    last_cursor=LONG,
    max_step=INT,
    total_amount=DOUBLE,
)


class BatchedExport:
    """Manages an export directory containing ``transactions``, a ``progress`` log and a ``quarantine`` table.

    Each distributed write covers ``batches_per_write`` batches and goes to a staging directory named after its
    first batch. The batches are then logged, and their files are moved into the table. After an interruption,
    an unlogged write is retried in the same staging directory, and a logged write only has its files moved.
    """

    def __init__(
        self,
        output_dir: str,
        batch_size: int = PAGE_SIZE,
        batches_per_write: int = 100_000,
    ) -> None:
        self.transactions = Table(f"{output_dir}/transactions", RECORD_SCHEMA)
        self.progress = Table(f"{output_dir}/progress", PROGRESS_SCHEMA)
        self.quarantine = Table(f"{output_dir}/quarantine", REJECTED_TRANSACTION_SCHEMA)
        self._hidden = f"{self.transactions.path}/_writes"
        self.batch_size = batch_size
        self.batches_per_write = batches_per_write

    def start(self, tx: DataFrame) -> DataFrame:
        """Export ``tx`` from the beginning, overwriting any previous export, and return the progress log."""
        self.progress.replace(create_empty_df(tx.sparkSession, PROGRESS_SCHEMA))
        return self.resume(tx)

    def resume(self, tx: DataFrame) -> DataFrame:
        """Export the rows after the last logged cursor and return the full progress log."""
        spark = tx.sparkSession
        incomplete_tx = tx.filter(~is_complete()).withColumn("reason", export_outcome())
        run_concurrently(
            spark,
            lambda: self.quarantine.replace(incomplete_tx),
            lambda: self._export_remaining(spark, tx.filter(is_complete())),
        )
        return self.progress.read(spark)

    @scratch_scope()
    def _export_remaining(self, spark: SparkSession, complete_tx: DataFrame) -> None:
        latest_progress = self.progress.read(spark).agg(
            F.max("batch_no"), F.max("total_rows"), F.max("last_cursor")
        )
        batches_done, rows_done, cursor = latest_progress.first()
        if cursor is None:
            self.transactions.replace(create_empty_df(spark, RECORD_SCHEMA))
            batches_done = rows_done = 0
        self._reveal(spark, batches_done)
        pending_batches, batch_count = materialize_with_count(
            describe_batches(
                filter_after_cursor(complete_tx, cursor),
                self.batch_size,
                batches_done,
                rows_done,
            ),
            "batches",
        )
        last_batch = batches_done + batch_count
        for first_batch in range(
            batches_done + 1, last_batch + 1, self.batches_per_write
        ):
            batches = pending_batches.filter(
                col("batch_no").between(
                    first_batch, first_batch + self.batches_per_write - 1
                )
            )
            next_cursor = batches.agg(F.max("last_cursor")).first()[0]
            rows = filter_after_cursor(complete_tx, cursor).filter(
                col("tx_id") <= next_cursor
            )
            Table(f"{self._hidden}/{first_batch}", RECORD_SCHEMA).replace(
                rows.orderBy("tx_id")
            )
            # Coalesce to one file so that the log entries for this write are appended atomically.
            self.progress.append(batches.coalesce(1))
            self._reveal(spark, first_batch)
            log.info("exported the batches from %d on, of %d", first_batch, last_batch)
            cursor = next_cursor

    def _reveal(self, spark: SparkSession, last_logged_batch: int) -> None:
        for path in filesystem.glob(spark, f"{self._hidden}/*/part-*"):
            *_, first_batch, file_name = path.split("/")
            if int(first_batch) <= last_logged_batch:
                filesystem.move(
                    spark,
                    path,
                    f"{self.transactions.path}/batch-{int(first_batch):012d}-{file_name}",
                )
