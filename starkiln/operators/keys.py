"""Repeatable surrogate keys without a single-partition window.

`row_number()` over an unpartitioned window sends every row to one task, and
`monotonically_increasing_id()` alone depends on how the input was split.
Keys here are dense (start, start+1, ...) in the order of the given columns:

1. range-partition and sort by the order columns, NULLs last;
2. record each row's partition and its position inside the partition;
3. checkpoint to the shared checkpoint folder, because range boundaries are
   sampled and a recomputation could move rows between partitions;
4. count rows per partition and turn the counts into offsets (one row per
   partition, so the offsets table is small by construction);
5. key = start + offset + position.

When the order columns are all the columns, tied rows are identical and
interchangeable, so a rerun gives the same (row, key) pairs. A tie-break
column spreads large runs of identical rows over several range partitions.

`with_unique_key` is the variant for very large tables whose keys only need to
be distinct, positive and repeatable (fact rows). Rows are hash partitioned on
all their values and sorted by them inside each partition; the key is the
partition index shifted left by 33 bits plus the row's position. Equal rows lie
side by side, and it doesn't matter which of them gets which key. So all of this
is a pure function of the rows' values: how the input was split, in which order
rows arrive and whether a task is retried make no difference. With a fixed
partition count a rerun on the same input gives the same keys, and no
checkpoint (a second full write of the table) is needed. Keys are not dense. Rows equal in
every column share a partition, so this is not for tables made up mostly of
copies of one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starkiln.session import checkpoint_dir

_POSITION_BITS = 33


def with_dense_key(
    df: DataFrame,
    order_cols: list[str] | tuple[str, ...],
    key_col: str,
    start: int | Column = 1,
    split_ties: bool = False,
) -> DataFrame:
    """Add `key_col`, numbering rows start, start+1, ... in `order_cols` order."""
    checkpoint_dir(df.sparkSession)
    columns = df.columns
    order = [F.col(c).asc_nulls_last() for c in order_cols]
    start_col = start if isinstance(start, Column) else F.lit(start)
    if split_ties:
        df = df.withColumn("_tie", F.monotonically_increasing_id())
        order.append(F.col("_tie").asc())
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    position_mask = (1 << _POSITION_BITS) - 1
    ranged = ranged.select(
        *columns,
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().bitwiseAND(F.lit(position_mask)).alias("_pos"),
    ).checkpoint(eager=True)

    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    keyed = ranged.join(F.broadcast(offsets), "_part").select(
        (start_col + F.col("_offset") + F.col("_pos")).cast("bigint").alias(key_col), *columns
    )
    return keyed


def max_key(df: DataFrame, key_col: str) -> Column:
    """Scalar subquery: the largest `key_col` value, 0 for an empty table."""
    return df.agg(F.coalesce(F.max(key_col), F.lit(0)).cast("bigint")).scalar()


def with_unique_key(
    df: DataFrame,
    order_cols: list[str] | tuple[str, ...],
    key_col: str,
    start: int | Column = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Add distinct, repeatable keys >= start without materialising the table."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    columns = df.columns
    order = [F.col(c).asc_nulls_last() for c in order_cols]
    order += [F.col(c).asc_nulls_last() for c in columns if c not in order_cols]
    spread = df.repartition(n, *[F.col(c) for c in columns]).sortWithinPartitions(*order)
    position_mask = (1 << _POSITION_BITS) - 1
    start_col = start if isinstance(start, Column) else F.lit(start)
    key = (
        start_col
        + F.spark_partition_id().cast("bigint") * F.lit(1 << _POSITION_BITS)
        + F.monotonically_increasing_id().bitwiseAND(F.lit(position_mask))
    )
    return spread.select(key.cast("bigint").alias(key_col), *columns)


def with_default_key(
    df: DataFrame, key_col: str, order_cols: list[str] | tuple[str, ...], start: int | Column | None = None
) -> DataFrame:
    """Keep supplied keys; give rows without one dense keys after the largest supplied.

    Rows whose `key_col` is set keep it unchanged; the others are numbered in
    `order_cols` order from max(supplied key) + 1, so generated keys never
    collide with supplied ones. A `start` above every supplied key replaces
    that number, for keys that are taken elsewhere too.
    """
    supplied = df.filter(F.col(key_col).isNotNull())
    missing = df.filter(F.col(key_col).isNull()).drop(key_col)
    start = max_key(supplied, key_col) + 1 if start is None else start
    generated = with_dense_key(missing, order_cols, key_col, start=start)
    return supplied.unionByName(generated.select(*df.columns))
