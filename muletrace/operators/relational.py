"""General-purpose relational operators that stay distributed under key skew."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    shiftright,
    xxhash64,
)

from muletrace.sources.scratch import materialize

# monotonically_increasing_id() stores the row number within a partition in this many low bits.
_ROW_BITS = 33
BROADCAST_ROWS = 500_000
# A 16 MB Bloom filter, with a false positive rate of about 1% at ten million keys.
SIEVE_BLOCKS = 500_000
_BLOOM_FILTER_WORDS = 4
KEY_BUCKETS = 4096


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all ``dfs`` by column name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def cross_join_single_rows(*single_row_dfs: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        single_row_dfs,
    )
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))


def hint_join_by_size(narrow_df: DataFrame, row_count: int) -> DataFrame:
    """Hint a broadcast join for a narrow DataFrame if ``row_count`` is at most ``BROADCAST_ROWS``, else sort-merge.

    Spark's own estimate uses only file sizes: it overestimates join results and underestimates well-compressed
    numeric data.
    """
    return narrow_df.hint("broadcast" if row_count <= BROADCAST_ROWS else "merge")


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Equi-join on the ``on`` columns so that adaptive query execution (AQE) can split hot keys across tasks.

    Spark splits a skewed partition only if both inputs were shuffled specifically for the join and nothing
    downstream relies on its partitioning. A join adjacent to an aggregation on the same key meets neither
    condition, so a single task processes the hot key. Joining on ``greatest(key, key)``, which equals the key
    but is opaque to the optimizer, forces dedicated shuffles. A small side is still broadcast
    if it is within Spark's broadcast threshold.

    ``where`` is an additional join condition. Except in an inner join, only ``left`` may contain hot keys.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    right_aliases = {key: f"_right_{key}" for key in join_keys}
    keys_match = expr(
        " AND ".join(
            f"greatest({key}, {key}) = greatest({alias}, {alias})"
            for key, alias in right_aliases.items()
        )
    )
    join_condition = keys_match if where is None else keys_match & where
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )


def bloom_filter(
    rows: DataFrame, members: DataFrame | None, *columns: str
) -> DataFrame:
    """Drop nearly all ``rows`` where any of ``columns`` is not in ``members``, without shuffling ``rows``.

    ``members`` must have one column; ``None`` keeps all rows. This is a blocked Bloom filter, intended as a
    prefilter for an exact join: it has no false negatives but allows some false positives. Its size is bounded,
    so adding members only raises the false positive rate.
    """
    return (
        rows
        if members is None
        else _apply_bloom_filter(rows, members, columns, "left_semi")
    )


def bloom_filter_rejects(rows: DataFrame, members: DataFrame, column: str) -> DataFrame:
    """Return exactly the ``rows`` that ``bloom_filter`` drops."""
    return _apply_bloom_filter(rows, members, [column], "left_anti")


def _apply_bloom_filter(
    rows: DataFrame, members: DataFrame, columns: Sequence[str], how: str
) -> DataFrame:
    def build_hash_exprs(key: str) -> tuple[str, list[str]]:
        masks = [
            f"shiftleft(1L, int(shiftright(xxhash64({key}), {6 * word}) & 63))"
            for word in range(_BLOOM_FILTER_WORDS)
        ]
        return (
            f"pmod(shiftright(xxhash64({key}), {6 * _BLOOM_FILTER_WORDS}), {SIEVE_BLOCKS})",
            masks,
        )

    block_index, masks = build_hash_exprs("key")
    keys = members.toDF("key").select(
        col("key").try_cast(rows.schema[columns[0]].dataType).alias("key")
    )
    word_aggs = (
        expr(f"bit_or({mask}) AS _word{word}") for word, mask in enumerate(masks)
    )
    blocks = broadcast(keys.groupBy(expr(f"{block_index} AS _block")).agg(*word_aggs))
    for column in columns:
        block_index, masks = build_hash_exprs(column)
        all_bits_set = " AND ".join(
            f"(_word{word} & {mask}) != 0" for word, mask in enumerate(masks)
        )
        rows = rows.join(
            blocks, expr(f"{block_index} = _block AND {all_bits_set}"), how
        )
    return rows


def key_bucket(key: str) -> Column:
    """Hash column ``key`` into one of ``KEY_BUCKETS`` buckets."""
    return pmod(xxhash64(key), lit(KEY_BUCKETS))


def is_hot_bucket(rows: DataFrame, key: str) -> Column:
    """Check whether a row's ``key_bucket`` is hot, meaning it has over 0.1% of ``rows`` and over 1,000 rows.

    Any other bucket is safe to process in a single task.
    """
    bucket_counts = dict(rows.groupBy(key_bucket(key)).count().collect())
    threshold = max(sum(bucket_counts.values()) // 1000, 1000)
    return key_bucket(key).isin(
        [bucket for bucket, count in bucket_counts.items() if count > threshold]
    )


def grid_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    where: Column,
    cell_rows: int = 1024,
) -> DataFrame:
    """Inner equi-join small inputs with high fan-out, which Spark's byte-based skew handling can't detect.

    Keys with more than ``cell_rows`` rows are salted on both sides, and each pair of salts becomes a separate
    join key. The join uses the session's full parallelism regardless of input size.
    """
    tagged_keys = left.select(*on, lit(True).alias("_left")).union(
        right.select(*on, lit(False))
    )
    salt_counts = tagged_keys.groupBy(*on).agg(
        ceil(expr("count_if(_left)") / cell_rows).alias("_rows"),
        ceil(expr("count_if(NOT _left)") / cell_rows).alias("_columns"),
    )
    hot_keys = materialize(salt_counts.filter("_rows * _columns > 1"), "crowded-keys")

    def salt_and_replicate(
        df: DataFrame, salt_column: str, replica_column: str
    ) -> DataFrame:
        salt_count, replica_count = (
            coalesce(f"{name}s", lit(1)) for name in (salt_column, replica_column)
        )
        salted = skew_join(df, hot_keys, on, "left").select(
            *df.columns,
            pmod(xxhash64(*df.columns), salt_count).alias(salt_column),
            explode(sequence(lit(0), replica_count - 1)).alias(replica_column),
        )
        return salted.repartition(get_task_count(df), *on, "_row", "_column")

    salted_left = salt_and_replicate(left, "_row", "_column")
    salted_right = salt_and_replicate(right, "_column", "_row")
    return (
        salted_left.join(salted_right.hint("merge"), [*on, "_row", "_column"])
        .filter(where)
        .drop("_row", "_column")
    )


def salted_filter(rows: DataFrame, members: DataFrame, on: str, how: str) -> DataFrame:
    """Apply a salted ``left_semi`` or ``left_anti`` join on ``on`` that distributes hot keys without AQE.

    The salt is a hash of the row. Only the salts that occur are looked up, so ``members`` is not replicated.
    """
    salted = rows.withColumn(
        "_salt", pmod(xxhash64(*rows.columns), lit(get_task_count(rows)))
    )
    filtered_keys = (
        salted.select(on, "_salt")
        .distinct()
        .join(members, on, how)
        .repartition(on, "_salt")
    )
    return salted.join(filtered_keys, [on, "_salt"], "left_semi").select(*rows.columns)


def get_task_count(rows: DataFrame) -> int:
    """Return the larger of the session's default parallelism and its shuffle partition count."""
    spark = rows.sparkSession
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def with_membership_flag(
    rows: DataFrame, members: DataFrame, on: str | Sequence[str], flag_column: str
) -> DataFrame:
    """Add ``flag_column``: 1 if the row's key is in ``members``, else 0. Keys in ``members`` must be unique."""
    join_keys = [on] if isinstance(on, str) else list(on)
    flagged_keys = members.select(*join_keys, lit(1).alias(flag_column))
    return skew_join(rows, flagged_keys, join_keys, "left").fillna(0, [flag_column])


def with_global_row_number(
    rows: DataFrame, order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a global 1-based row number as column ``name``, using a distributed sort.

    An unpartitioned window would sort everything in one task. Instead, each range partition numbers its
    own rows, and only one count per partition is gathered and broadcast.
    """
    sorted_df = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    numbered = materialize(
        sorted_df.withColumn("_serial", monotonically_increasing_id()), "sorted"
    )
    numbered = numbered.withColumn("_range", shiftright("_serial", _ROW_BITS))
    partition_stats = numbered.groupBy("_range").agg(
        F.count("*").alias("size"), F.max("_serial").alias("last")
    )
    offset = F.sum("size").over(Window.orderBy("_range")) - col("last")
    partition_offsets = partition_stats.select("_range", offset.alias("_shift"))
    return numbered.join(broadcast(partition_offsets), "_range").select(
        *rows.columns, (col("_serial") + col("_shift")).alias(name)
    )


def top_n_rows(
    rows: DataFrame, order_by: Sequence[Column | str], count: int, name: str
) -> DataFrame:
    """Return the first ``count`` rows sorted by ``order_by``, with a 1-based row number in column ``name``."""
    return (
        rows.orderBy(*order_by)
        .limit(count)
        .withColumn(name, row_number().over(Window.orderBy(*order_by)))
    )


def top_n_per_group(
    rows: DataFrame,
    group: Sequence[str],
    order_by: Sequence[Column | str],
    count: int,
    name: str | None = None,
) -> DataFrame:
    """Return the first ``count`` rows per group, with a 1-based row number in column ``name`` if given.

    Spark also applies the limit before the shuffle, so no task receives an entire skewed group.
    """
    rank_column = name or "_position"
    ranked = rows.withColumn(
        rank_column, row_number().over(Window.partitionBy(*group).orderBy(*order_by))
    )
    return ranked.filter(col(rank_column) <= count).drop("_position")
