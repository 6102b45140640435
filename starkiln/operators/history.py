"""Customer attributes over time: one row per customer and period of validity.

A dimension that is distinct on (customer_id, gender, age) matches a sale once
per attribute pair the customer ever had. Here every sale date of a customer
has exactly one pair, and a sale belongs to the one version valid on its date,
so nothing is multiplied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starkiln.operators.keys import with_dense_key


def customer_days(staging: DataFrame) -> DataFrame:
    """(customer_id, transaction_date, valid_from, gender, age) per customer and sale date.

    A day's pair is its highest age with that age's greatest gender, NULL
    lowest. `valid_from` is the first day of the version that the day lies in.
    Rows are combined to days before they are shuffled by customer, so an id
    shared by many shoppers costs one row per calendar day.
    """
    days = (
        staging.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "transaction_date")
        .agg(F.max(F.struct("age", "gender")).alias("_pair"))
    )
    in_order = Window.partitionBy("customer_id").orderBy("transaction_date")
    changed = ~F.col("_pair").eqNullSafe(F.lag("_pair").over(in_order))
    starts = days.withColumn("_start", F.when(changed, F.col("transaction_date")))
    return starts.select(
        "customer_id",
        "transaction_date",
        F.last("_start", ignorenulls=True).over(in_order).alias("valid_from"),
        F.col("_pair.gender").alias("gender"),
        F.col("_pair.age").alias("age"),
    )


def customer_versions(days: DataFrame) -> DataFrame:
    """The customer dimension: a key, the period and the attributes of every version.

    `valid_to` is the day before the next version starts, NULL for the last.
    """
    starts = days.filter(F.col("transaction_date") == F.col("valid_from"))
    following = F.lead("valid_from").over(Window.partitionBy("customer_id").orderBy("valid_from"))
    versions = starts.select("customer_id", "valid_from", F.date_sub(following, 1).alias("valid_to"), "gender", "age")
    return with_dense_key(versions, ["customer_id", "valid_from"], "customer_key")


def day_keys(days: DataFrame, versions: DataFrame) -> DataFrame:
    """(customer_id, transaction_date, customer_key): the version valid on each sale date."""
    keys = versions.select("customer_id", "valid_from", "customer_key")
    return days.join(keys, ["customer_id", "valid_from"]).select("customer_id", "transaction_date", "customer_key")
