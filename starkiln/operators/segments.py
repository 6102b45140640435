"""Customer segmentation by recency, frequency and monetary value (RFM).

Per customer id: days since the last purchase (relative to the last sales
day in the data), number of distinct purchase days, and total spend. Each
measure is scored 1..5 against quintile boundaries taken from approximate
percentiles, so scoring needs no global sort or single-partition window;
the boundaries are one small row read by a scalar subquery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUINTILES = [0.2, 0.4, 0.6, 0.8]

# Segment names by (recency score, frequency-and-spend score) bands, checked
# in order; the first matching rule names the segment.
SEGMENT_RULES = [
    ("champions", 4, 4),
    ("loyal", 3, 4),
    ("new_or_promising", 4, 1),
    ("needs_attention", 3, 3),
    ("at_risk", 1, 4),
    ("hibernating", 2, 2),
]
FALLBACK_SEGMENT = "lost"


def _score(value: Column, bounds: Column, higher_is_better: bool) -> Column:
    """1..5 by how many quintile boundaries the value exceeds."""
    above = sum(F.when(value > bounds[i], 1).otherwise(0) for i in range(len(QUINTILES)))
    return (above + 1) if higher_is_better else (5 - above)


def customer_rfm(staging: DataFrame) -> DataFrame:
    """Recency, frequency and monetary value per non-NULL customer id."""
    last_day = staging.agg(F.max("transaction_date")).scalar()
    per = staging.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.max("transaction_date").alias("last_purchase"),
        F.count_distinct("transaction_date").cast("bigint").alias("frequency"),
        F.count(F.lit(1)).cast("bigint").alias("purchases"),
        F.sum("total_amount").cast("decimal(38,2)").alias("monetary"),
    )
    return per.withColumn("recency_days", F.datediff(last_day, F.col("last_purchase")).cast("int"))


def customer_segments(staging: DataFrame, accuracy: int = 10000) -> DataFrame:
    """RFM scores and a named segment per customer id."""
    rfm = customer_rfm(staging)
    bounds = rfm.agg(
        F.percentile_approx("recency_days", QUINTILES, accuracy).alias("r"),
        F.percentile_approx("frequency", QUINTILES, accuracy).alias("f"),
        F.percentile_approx(F.col("monetary").cast("double"), QUINTILES, accuracy).alias("m"),
    )
    r_bounds = bounds.select("r").scalar()
    f_bounds = bounds.select("f").scalar()
    m_bounds = bounds.select("m").scalar()
    scored = rfm.select(
        "customer_id",
        "recency_days",
        "frequency",
        "purchases",
        "monetary",
        _score(F.col("recency_days"), r_bounds, higher_is_better=False).cast("int").alias("r_score"),
        _score(F.col("frequency"), f_bounds, higher_is_better=True).cast("int").alias("f_score"),
        _score(F.col("monetary").cast("double"), m_bounds, higher_is_better=True).cast("int").alias("m_score"),
    )
    fm = F.round((F.col("f_score") + F.col("m_score")) / 2)
    segment = None
    for name, min_r, min_fm in SEGMENT_RULES:
        cond = (F.col("r_score") >= min_r) & (fm >= min_fm)
        segment = F.when(cond, F.lit(name)) if segment is None else segment.when(cond, F.lit(name))
    return scored.withColumn("segment", segment.otherwise(F.lit(FALLBACK_SEGMENT)))
