"""Product categories bought together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def category_baskets(staging: DataFrame, min_share: float = 0.005) -> DataFrame:
    """(categories, baskets, share): sets of two or more categories in at least `min_share` of all baskets.

    A basket is what one customer id bought in a calendar month, each category
    once. Frequent sets are mined from prefix trees, one per group of items.
    """
    rows = staging.filter("customer_id IS NOT NULL AND product_category IS NOT NULL")
    month = F.date_trunc("month", "transaction_date").alias("month")
    baskets = rows.groupBy("customer_id", month).agg(F.collect_set("product_category").alias("items")).select("items").checkpoint(eager=True)
    total = baskets.count()
    if not total:
        return baskets.select(F.col("items").alias("categories"), F.lit(0).cast("bigint").alias("baskets"), F.lit(0.0).alias("share"))
    # The least share is checked below on whole numbers; a rounded one must not lose a set here.
    found = FPGrowth(itemsCol="items", minSupport=min_share * (1 - 1e-9), minConfidence=1.0).fit(baskets).freqItemsets
    found = found.filter((F.size("items") > 1) & (F.col("freq") >= min_share * total))
    return found.select(F.sort_array("items").alias("categories"), F.col("freq").alias("baskets"), (F.col("freq") / total).alias("share"))
