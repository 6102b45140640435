"""Approximate statistics for very large staging tables.

These use Spark's mergeable sketches (HyperLogLog for distinct counts,
Greenwald-Khanna for quantiles), which aggregate map-side and keep state per
group bounded no matter how many rows a group has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_daily_distinct_customers(staging: DataFrame, log_registers: int = 14) -> DataFrame:
    """Distinct non-NULL customer ids per sales day, estimated in one pass.

    One HyperLogLog sketch per day. These sketches hold small sets exactly
    and only then turn to registers, so one method serves days of any size.
    """
    hashed = F.when(F.col("customer_id").isNotNull(), F.xxhash64("customer_id"))
    sketch = F.hll_sketch_agg(hashed, F.lit(log_registers))
    return staging.groupBy("transaction_date").agg(F.hll_sketch_estimate(sketch).cast("double").alias("customers"))


def approx_amount_quantiles(staging: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Exact row count and approximate p50, p90, p99 of total_amount per category.

    With accuracy a, each returned quantile is a value of the group whose rank
    is within n / a of the target rank.
    """
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    per = staging.groupBy("product_category").agg(F.count(F.lit(1)).cast("bigint").alias("row_count"), q.alias("_q"))
    return per.select(
        "product_category",
        "row_count",
        *[F.col("_q")[i].cast("decimal(10,2)").alias(name) for i, name in enumerate(("p50", "p90", "p99"))],
    )


def heavy_customers(staging: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Customer ids holding at least `threshold` of all rows, with their share.

    One pass over the rows: counts per id are combined map-side (a hot id
    costs one partial count per task) and materialised once, one row per
    id. The total (NULL ids included) is then summed from those counts, not
    from a second scan of the rows.
    """
    per_id = staging.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_rows")).checkpoint(eager=True)
    total = per_id.agg(F.sum("_rows")).scalar()
    return per_id.filter(F.col("customer_id").isNotNull() & (F.col("_rows") >= F.lit(threshold) * total)).select(
        "customer_id", (F.col("_rows") / total).cast("double").alias("share")
    )
