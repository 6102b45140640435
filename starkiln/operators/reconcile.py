"""Where and why stored facts depart from staging.

`revenue_gap_causes` searches combinations of attributes for those that explain
a revenue gap; `warehouse_difference` lists the transactions that a rebuild from
staging would add, drop or change. Both reduce the tables to counts and sums
before anything is compared, so a shared customer id costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkiln.functions.dates import date_smart_key
from starkiln.operators.lookup import lookup_join, split_hot_keys_join

MONEY = "decimal(38,2)"
ATTRIBUTES = ["product_category", "month", "age_band"]


def _age_band(age: Column) -> Column:
    return (F.floor(age / 10) * 10).cast("bigint")


def revenue_cells(staging: DataFrame, fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Staging and fact revenue per category, month and age band, the finest groups compared.

    Their number depends on the attributes' values, not on the number of sales.
    """
    month = F.floor(date_smart_key(F.col("transaction_date")) / 100).cast("bigint")
    staged = staging.groupBy("product_category", month.alias("month"), _age_band(F.col("age")).alias("age_band"))
    staged = staged.agg(F.sum("total_amount").cast(MONEY).alias("staging_revenue")).withColumn("fact_revenue", F.lit(0).cast(MONEY))
    # Summed per key first: a customer key held by many facts is joined once a month and product.
    keyed = fact.groupBy("customer_key", "product_key", F.floor(F.col("date_key") / 100).cast("bigint").alias("month"))
    keyed = keyed.agg(F.sum("total_amount").cast(MONEY).alias("fact_revenue"))
    ages = customers.groupBy("customer_key").agg(F.min("age").alias("age"))
    stored = lookup_join(lookup_join(keyed, ages, "customer_key", "left"), products.select("product_key", "product_category"), "product_key", "left")
    stored = stored.select("product_category", "month", _age_band(F.col("age")).alias("age_band"), F.lit(0).cast(MONEY).alias("staging_revenue"), "fact_revenue")
    sums = [F.sum(c).cast(MONEY).alias(c) for c in ("staging_revenue", "fact_revenue")]
    return staged.unionByName(stored).groupBy(*ATTRIBUTES).agg(*sums)


def revenue_gap_causes(
    staging: DataFrame, fact: DataFrame, customers: DataFrame, products: DataFrame, min_own: float = 0.5, min_total: float = 0.0005
) -> DataFrame:
    """The most general attribute combinations whose fact revenue departs from staging revenue.

    A group is a cause when its gap is at least `min_own` of its own and
    `min_total` of all staging revenue. It is reported unless fixing only some of
    its values already gives a cause. A missing value is NULL and counts as a
    value.
    """
    cells = revenue_cells(staging, fact, customers, products).checkpoint(eager=True)
    total = cells.agg(F.sum("staging_revenue")).first()[0] or 0
    sums = [F.sum(c).cast(MONEY).alias(c) for c in ("staging_revenue", "fact_revenue")]
    # Bit i of `fixed` says that the group fixes a value of attribute i.
    bits = sum(((1 - F.grouping(c)) * (1 << i) for i, c in enumerate(ATTRIBUTES)), F.lit(0))
    groups = cells.cube(*ATTRIBUTES).agg(*sums, bits.cast("int").alias("fixed"))
    groups = groups.withColumn("gap", (F.col("fact_revenue") - F.col("staging_revenue")).cast(MONEY)).filter("fixed > 0 AND gap != 0")
    causes = groups.filter((F.abs("gap") >= min_own * F.col("staging_revenue")) & (F.abs("gap") >= F.lit(min_total * float(total)))).checkpoint(eager=True)
    parts = F.filter(F.sequence(F.lit(1), F.col("fixed")), lambda k: (k != F.col("fixed")) & (k.bitwiseAND(F.col("fixed")) == k))
    general = causes.select("fixed", *ATTRIBUTES, F.explode(parts).alias("part"))
    known = causes.select(F.col("fixed").alias("_fixed"), *[F.col(c).alias(f"_{c}") for c in ATTRIBUTES])
    kept = [F.when(F.getbit("part", F.lit(i)) == 1, F.col(c)).eqNullSafe(F.col(f"_{c}")) for i, c in enumerate(ATTRIBUTES)]
    explained = lookup_join(general, known, [F.col("part") == F.col("_fixed"), *kept], "left_semi")
    explained = explained.select(F.col("fixed").alias("_fixed"), *[F.col(c).alias(f"_{c}") for c in ATTRIBUTES]).distinct()
    same = [F.col("fixed") == F.col("_fixed"), *[F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ATTRIBUTES]]
    names = F.array_compact(F.array(*[F.when(F.getbit("fixed", F.lit(i)) == 1, F.lit(c)) for i, c in enumerate(ATTRIBUTES)]))
    return lookup_join(causes, explained, same, "left_anti").select(F.array_join(names, "+").alias("attributes"), *ATTRIBUTES, "staging_revenue", "fact_revenue", "gap")


COMPARED = ["customer_id", "product_category", "date_key", "quantity", "price_per_unit", "total_amount"]


def warehouse_difference(staging: DataFrame, fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Transactions whose stored facts differ from those a lenient rebuild would give.

    Rows are compared by their values, not by surrogate keys. The rebuilt fact
    itself is not needed: each staged sale with a customer and a category gives
    one row per attribute variant of its customer, so rows are counted instead.
    """
    variants = staging.filter("customer_id IS NOT NULL").select("customer_id", "gender", "age").distinct()
    variants = variants.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_variants"))
    money = F.col("total_amount").cast("decimal(12,2)").alias("total_amount")
    columns = ["transaction_id", "customer_id", "product_category", "date_key", "quantity", "price_per_unit"]
    sales = staging.filter("customer_id IS NOT NULL AND product_category IS NOT NULL").withColumn("date_key", date_smart_key(F.col("transaction_date")))
    rebuilt = split_hot_keys_join(sales.select(*columns, money), variants, "customer_id")
    rebuilt = rebuilt.select(*columns, "total_amount", F.lit(0).cast("bigint").alias("stored"), F.col("_variants").alias("rebuilt"))
    ids = customers.groupBy("customer_key").agg(F.min("customer_id").alias("customer_id"))
    stored = split_hot_keys_join(fact, ids, "customer_key", how="left")
    stored = lookup_join(stored, products.select("product_key", "product_category"), "product_key", "left")
    stored = stored.select(*columns, money, F.lit(1).cast("bigint").alias("stored"), F.lit(0).cast("bigint").alias("rebuilt"))
    # Equal rows are counted on both sides, then transactions summed: rows without an id form one
    # group, which the tasks combine before the shuffle.
    equal = rebuilt.unionByName(stored).groupBy("transaction_id", *COMPARED).agg(F.sum("stored").alias("stored"), F.sum("rebuilt").alias("rebuilt"))
    groups = equal.groupBy("transaction_id").agg(
        F.max(F.col("stored") != F.col("rebuilt")).alias("_differs"),
        F.sum("stored").alias("stored_rows"),
        F.sum("rebuilt").alias("rebuilt_rows"),
        F.coalesce(F.sum(F.col("total_amount") * F.col("stored")), F.lit(0)).cast(MONEY).alias("stored_revenue"),
        F.coalesce(F.sum(F.col("total_amount") * F.col("rebuilt")), F.lit(0)).cast(MONEY).alias("rebuilt_revenue"),
    )
    change = F.when(F.col("stored_rows") == 0, "add").when(F.col("rebuilt_rows") == 0, "drop").otherwise("change")
    return groups.filter("_differs").select("transaction_id", change.alias("change"), "stored_rows", "rebuilt_rows", "stored_revenue", "rebuilt_revenue")
