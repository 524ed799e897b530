"""Skew-tolerant joins and running totals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventspans.scratch import materialize
from eventspans.session import get_shuffle_partitions


def drop_null_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of `keys`. Unlike `dropna`, this filter is pushed down to the Parquet scan."""
    return rows.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `table` to `rows`, tolerating skew in `rows`. The join `keys` must have matching names and types.

    Spark broadcasts `table` if it is small enough. Otherwise adaptive query execution splits skewed partitions, but
    only when both sides come directly from a shuffle, which is not true of a table just grouped by `keys`. Adding
    the key hash to the join condition forces dedicated shuffles and provides a cheap leading sort column.
    """
    right_keys = {key: f"_their_{key}" for key in keys}
    hash_condition = f"xxhash64({', '.join(right_keys)}) = xxhash64({', '.join(right_keys.values())})"
    condition = " AND ".join(
        [hash_condition, *(f"{left} = {right}" for left, right in right_keys.items())]
    )
    return rows.join(table.withColumnsRenamed(right_keys), F.expr(condition), how).drop(
        *right_keys.values()
    )


def anti_join(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in `table`, tolerating skew on either side."""
    return lookup(rows, table.select(*keys).distinct(), keys, "left_anti")


def running_total(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    amount: Column,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the cumulative sum of `amount` per key, including the current row. Null keys compare equal.

    A plain window would process each key in a single task. Instead, rows are range-partitioned into evenly sized
    blocks that are summed independently, then offset by the key's total from preceding blocks.
    """
    partitioned = rows.withColumn("_amount", amount).repartitionByRange(
        *keys, *order_by
    )
    # Range boundaries are sampled, so materialize to ensure both branches see the same partitioning.
    blocks = materialize(partitioned.withColumn("_block", F.spark_partition_id()))

    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        blocks.groupBy("_block", *keys)
        .agg(F.sum("_amount").alias("_sum"))
        .select(
            F.struct("_block", *keys).alias("_into"),
            F.sum("_sum").over(preceding_blocks).alias("_carried"),
        )
        .filter("_carried IS NOT NULL")
    )
    block_window = (
        Window.partitionBy("_block", *keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        blocks.repartitionById(get_shuffle_partitions(rows.sparkSession), "_block")
        .withColumn(output_col, F.sum("_amount").over(block_window))
        # Only a block's first key can start in an earlier block, so there is at most one offset per shuffle partition.
        .join(F.broadcast(offsets), F.struct("_block", *keys) == F.col("_into"), "left")
        .select(
            *rows.columns,
            F.expr(f"{output_col} + coalesce(_carried, 0) AS {output_col}"),
        )
    )
