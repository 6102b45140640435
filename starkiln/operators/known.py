"""What was on record about a key before a row arrived (an as-of join of a table with itself).

The rows of one key that arrive together are first reduced to the one that
counts, so the steps after it grow with the number of arrivals, not of rows. Time
is cut into buckets: inside a bucket each arrival looks at the one before it, and
the first of a bucket takes over the last one of the bucket before. A key with a
long history is thereby spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def attributes_known_at_load(staging: DataFrame, bucket: str = "month") -> DataFrame:
    """Each staged sale with the customer's gender and age from the latest earlier load.

    Rows loaded at the same moment don't count. Of several rows of the latest
    earlier load the one with the latest sale date counts, then the highest age,
    then the greatest gender, NULL lowest. Sales without a customer know nothing.
    """
    kept = ["transaction_id", "transaction_date", "customer_id", "total_amount", "loaded_at"]
    latest = F.max(F.struct("transaction_date", "age", "gender")).alias("best")
    loads = staging.filter("customer_id IS NOT NULL").groupBy("customer_id", "loaded_at").agg(latest)
    loads = loads.select("customer_id", "loaded_at", F.date_trunc(bucket, "loaded_at").alias("bucket"), F.struct("loaded_at", "best.gender", "best.age").alias("own"))
    inside = Window.partitionBy("customer_id", "bucket").orderBy("loaded_at")
    ends = loads.groupBy("customer_id", "bucket").agg(F.max_by("own", "loaded_at").alias("last"))
    carried = ends.select("customer_id", "bucket", F.lag("last").over(Window.partitionBy("customer_id").orderBy("bucket")).alias("carried"))
    known = loads.withColumn("before", F.lag("own").over(inside)).join(carried, ["customer_id", "bucket"])
    known = known.select("customer_id", "loaded_at", F.coalesce("before", "carried").alias("known")).filter("known IS NOT NULL")
    sales = staging.select(*kept)
    with_customer = sales.filter("customer_id IS NOT NULL").join(known, ["customer_id", "loaded_at"], "left")
    nobody = sales.filter("customer_id IS NULL").withColumn("known", F.lit(None).cast(known.schema["known"].dataType))
    found = with_customer.select(*kept, "known").unionByName(nobody)
    return found.select(*kept, F.col("known.gender").alias("known_gender"), F.col("known.age").alias("known_age"), F.col("known.loaded_at").alias("known_since"))
