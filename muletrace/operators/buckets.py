"""Joins and aggregations over large tables using bucketed scratch tables.

Spark can join and aggregate tables bucketed by the key without a shuffle. Sorted Parquet columns are about a
third of the size of shuffled rows, and a table that is joined many times is bucketed only once. When ``buckets``
is 0, every operation falls back to a regular shuffle and returns the same rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import ceil, isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    try_element_at,
)

from muletrace.operators.relational import is_hot_bucket, key_bucket, skew_join
from muletrace.sources.scratch import materialize, materialize_bucketed

# Below this row count, shuffling is faster than writing a bucketed table.
WORTH_BUCKETING = 500_000
# Number of narrow rows that a task can sort in memory.
_ROWS_PER_BUCKET = 2_000_000
# Every task writes one file per bucket. These two limits avoid producing too many small files.
_ROWS_PER_FILE = 10_000
_MAX_BUCKETS = 256
_SALTS_PER_BUCKET = 8
_SALT_COLUMN = "_part"


def choose_bucket_count(rows: DataFrame, row_count: int | None = None) -> int:
    """Return a bucket count, or 0 if a shuffle is preferable. Counts ``rows`` unless ``row_count`` is given."""
    row_count = rows.count() if row_count is None else row_count
    if not WORTH_BUCKETING <= row_count <= _MAX_BUCKETS * _ROWS_PER_BUCKET:
        return 0
    parallelism = max(
        min(
            rows.sparkSession.sparkContext.defaultParallelism,
            isqrt(row_count // _ROWS_PER_FILE),
        ),
        2,
    )
    return parallelism * ceil(row_count / (parallelism * _ROWS_PER_BUCKET))


@dataclass(frozen=True)
class BucketLayout:
    """Bucketing and salting for both sides of a join. ``parts`` maps a key column to each key's salt count."""

    buckets: int = 0
    parts: Callable[[str], Column] | None = None

    @property
    def columns(self) -> list[str]:
        """The helper columns added to both sides, which must be retained until the ``join``."""
        return [_SALT_COLUMN] if self.buckets else []

    def spread(self, rows: DataFrame, key: str) -> DataFrame:
        """Bucket the potentially skewed side, assigning each row one of its key's salt values."""
        if not self.buckets:
            return rows
        return self._stored(
            rows, key, pmod(monotonically_increasing_id(), self.parts(key)).cast("int")
        )

    def copied(self, table: DataFrame, key: str) -> DataFrame:
        """Bucket the non-skewed side, replicating each row for every salt value of its key."""
        if not self.buckets:
            return table
        return self._stored(
            table, key, explode(sequence(lit(0), self.parts(key).cast("int") - 1))
        )

    def join(
        self,
        salted_df: DataFrame,
        replicated_df: DataFrame,
        key: str,
        how: str = "inner",
    ) -> DataFrame:
        """Run an inner join or any type of left join, returning the same columns as ``skew_join``."""
        if not self.buckets:
            return skew_join(salted_df, replicated_df, key, how)
        joined = salted_df.join(replicated_df.hint("merge"), [key, _SALT_COLUMN], how)
        return joined.select(
            *dict.fromkeys([*salted_df.columns, *joined.columns])
        ).drop(_SALT_COLUMN)

    def _stored(self, rows: DataFrame, key: str, salt: Column) -> DataFrame:
        return materialize_bucketed(
            rows.withColumn(_SALT_COLUMN, salt),
            f"by-{key}",
            [key, _SALT_COLUMN],
            self.buckets,
        )


def bucketed_join(
    left: DataFrame, right: DataFrame, on: str, how: str = "inner", buckets: int = 0
) -> DataFrame:
    """Run a bucketed ``skew_join`` on one key column with matching types. Only ``left`` may contain hot keys."""
    layout = _plan_salted_layout(left, [on], buckets)
    return layout.join(layout.spread(left, on), layout.copied(right, on), on, how)


def replace_keys(
    rows: DataFrame,
    table: DataFrame,
    *alias_lists: Sequence[str],
    how: str = "inner",
    buckets: int = 0,
) -> DataFrame:
    """Replace key columns of ``rows`` with values from the lookup ``table``, which is keyed by its first column.

    Each of the ``alias_lists`` renames all columns of ``table``. Its first alias names the key column of ``rows``
    to replace, which must have the same type as the lookup key.
    """
    layout = _plan_salted_layout(rows, [key for key, *_ in alias_lists], buckets)
    replicated_df = layout.copied(table, table.columns[0])
    for key, *value_columns in alias_lists:
        rows = layout.join(
            layout.spread(rows, key),
            replicated_df.toDF(key, *value_columns, *layout.columns),
            key,
            how,
        ).drop(key)
    return rows


def partition_by_key(
    rows: DataFrame, key: str, buckets: int, first: str | None = None
) -> DataFrame:
    """Partition ``rows`` by a non-skewed ``key``. Buckets are sorted by ``first`` if given, otherwise by the key."""
    return (
        materialize_bucketed(rows, f"by-{key}", [key], buckets, first)
        if buckets
        else rows.repartition(key)
    )


def stored_by(rows: DataFrame, label: str, key: str, buckets: int) -> DataFrame:
    """Materialize a table bucketed by its unique ``key``, so that later joins on it shuffle only the other side."""
    return (
        materialize_bucketed(rows, label, [key], buckets)
        if buckets
        else materialize(rows, label)
    )


def apply_per_key(
    rows: DataFrame,
    key: str,
    transform: Callable[[DataFrame], DataFrame],
    buckets: int,
    local_transform: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Apply a skew-tolerant ``transform`` that processes each ``key`` independently, shuffling only the hot keys.

    If ``transform`` would reshuffle the remaining keys, pass a partition-local equivalent as ``local_transform``.
    """
    if not buckets:
        return transform(rows)
    is_hot = is_hot_bucket(rows, key)
    non_skewed_df = partition_by_key(rows.filter(~is_hot), key, buckets)
    return (local_transform or transform)(non_skewed_df).unionByName(
        transform(rows.filter(is_hot))
    )


def _plan_salted_layout(
    rows: DataFrame, keys: Sequence[str], buckets: int
) -> BucketLayout:
    """Choose salt counts so that no salted key from the ``keys`` columns takes up a large share of a bucket."""
    if not buckets:
        return BucketLayout()
    counts = dict(
        rows.select(explode(array(*keys))).groupBy(key_bucket("col")).count().collect()
    )
    max_rows_per_salt = sum(counts.values()) / (len(keys) * buckets * _SALTS_PER_BUCKET)
    map_entries = [
        f"{bucket}L, {ceil(count / max_rows_per_salt)}"
        for bucket, count in counts.items()
        if count > max_rows_per_salt
    ]
    if not map_entries:
        return BucketLayout(buckets, lambda key: lit(1))
    salt_counts = expr(f"map({', '.join(map_entries)})")
    return BucketLayout(
        buckets,
        lambda key: coalesce(try_element_at(salt_counts, key_bucket(key)), lit(1)),
    )
