"""Revenue reports over the star schema and data-quality reports over staging.

Star reports aggregate the fact by its dimension key first (map-side
combined), so the join to a dimension sees one row per key instead of one
per sale; the result is re-aggregated on the dimension attribute, which keeps
repeated dimension keys counting their facts once per dimension row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starkiln.functions.dates import utc_day
from starkiln.operators.lookup import lookup_join

MONEY = "decimal(38,2)"


def _by_key(fact: DataFrame, keys: list[str], with_units: bool = False) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("_sales"), F.sum("total_amount").alias("_revenue")]
    if with_units:
        aggs.append(F.sum("quantity").alias("_units"))
    non_null = None
    for k in keys:
        cond = F.col(k).isNotNull()
        non_null = cond if non_null is None else non_null & cond
    return fact.filter(non_null).groupBy(*keys).agg(*aggs)


def _totals(with_units: bool = False) -> list[Column]:
    out = [F.sum("_sales").cast("bigint").alias("sales")]
    if with_units:
        out.append(F.sum("_units").cast("bigint").alias("units"))
    out.append(F.sum("_revenue").cast(MONEY).alias("revenue"))
    return out


def daily_revenue(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Sales, units and revenue per calendar day of the resolved facts."""
    per_key = _by_key(fact, ["date_key"], with_units=True)
    joined = lookup_join(per_key, dates.select("date_key", "full_date"), "date_key")
    return joined.groupBy("full_date").agg(*_totals(with_units=True))


def monthly_category_revenue(fact: DataFrame, dates: DataFrame, products: DataFrame) -> DataFrame:
    """Sales, units and revenue per (year, month, product_category)."""
    per_key = _by_key(fact, ["date_key", "product_key"], with_units=True)
    joined = lookup_join(per_key, dates.select("date_key", "year", "month"), "date_key")
    joined = lookup_join(joined, products.select("product_key", "product_category"), "product_key")
    out = joined.groupBy("year", "month", "product_category").agg(*_totals(with_units=True))
    return out.select("year", "month", "product_category", "sales", "units", "revenue")


def weekday_revenue(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Sales and revenue per stored weekday name."""
    per_key = _by_key(fact, ["date_key"])
    joined = lookup_join(per_key, dates.select("date_key", "weekday"), "date_key")
    return joined.groupBy("weekday").agg(*_totals())


def revenue_rollup(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Revenue per month, yearly subtotals (month NULL) and a grand total row.

    The grand total comes from a global aggregate, which returns its row even
    when no fact joins (sales 0, revenue NULL).
    """
    per_key = _by_key(fact, ["date_key"])
    joined = lookup_join(per_key, dates.select("date_key", "year", "month"), "date_key")
    levels = (
        joined.rollup("year", "month")
        .agg(F.grouping_id().alias("_level"), *_totals())
        .filter(F.col("_level") < 3)
        .select("year", "month", "sales", "revenue")
    )
    grand = joined.agg(
        F.coalesce(F.sum("_sales"), F.lit(0)).cast("bigint").alias("sales"),
        F.sum("_revenue").cast(MONEY).alias("revenue"),
    ).select(F.lit(None).cast("int").alias("year"), F.lit(None).cast("int").alias("month"), "sales", "revenue")
    return levels.unionByName(grand)


def _customer_revenue(fact: DataFrame, customers: DataFrame, attrs: list[str]) -> DataFrame:
    per_key = _by_key(fact, ["customer_key"])
    return lookup_join(per_key, customers.select("customer_key", *attrs), "customer_key")


def top_customers_by_revenue(fact: DataFrame, customers: DataFrame, n: int = 10) -> DataFrame:
    """The n customer ids with the highest revenue, ties by id, ranked 1..n.

    The ordered limit runs as a distributed top-k; only n rows are ranked.
    """
    joined = _customer_revenue(fact, customers, ["customer_id"]).filter(F.col("customer_id").isNotNull())
    per_id = joined.groupBy("customer_id").agg(*_totals())
    top = per_id.orderBy(F.col("revenue").desc(), F.col("customer_id").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("revenue").desc(), F.col("customer_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "customer_id", "revenue", "sales")


def cohort_retention(fact: DataFrame, customers: DataFrame, dates: DataFrame) -> DataFrame:
    """Customers of each first-purchase month that buy in that and later months.

    Sales are first reduced to distinct months per customer, so a shared id
    with many sales costs no more than any other.
    """
    ids = customers.filter(F.col("customer_id").isNotNull()).select("customer_key", "customer_id").distinct()
    months = dates.select("date_key", F.trunc("full_date", "month").alias("month")).distinct()
    keys = fact.select("customer_key", "date_key").distinct()
    active = lookup_join(lookup_join(keys, months, "date_key"), ids, "customer_key").select("customer_id", "month").distinct()
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"), F.collect_list("month").alias("_months"))
    bought = cohorts.select("cohort_month", F.explode("_months").alias("month"))
    after = F.months_between("month", "cohort_month").cast("int")
    counts = bought.groupBy("cohort_month", after.alias("months_after")).agg(F.count(F.lit(1)).cast("bigint").alias("active_customers"))
    size = F.max(F.when(F.col("months_after") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_size", size).select(
        "cohort_month", "months_after", "cohort_size", "active_customers", (F.col("active_customers") / F.col("cohort_size")).alias("retention")
    )


def gender_age_band_revenue(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales and revenue per (gender, ten-year age band) of the joined customers."""
    joined = _customer_revenue(fact, customers, ["gender", "age"])
    band = (F.floor(F.col("age") / 10) * 10).cast("bigint")
    return joined.groupBy("gender", band.alias("age_band")).agg(*_totals())


# Staging quality reports.


def customer_fanout_report(staging: DataFrame) -> DataFrame:
    """Customers with several (gender, age) pairs and the fact rows they add.

    First collapses rows to one per (customer_id, gender, age), so a hot id
    with millions of rows reaches the second aggregation as a few rows.
    """
    pairs = (
        staging.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "gender", "age")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.count_if(F.col("product_category").isNotNull()).alias("_resolvable"),
            F.sum(F.when(F.col("product_category").isNotNull(), F.col("total_amount"))).alias("_revenue"),
        )
    )
    per_id = pairs.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("variants"),
        F.sum("_rows").alias("staged_rows"),
        F.sum("_resolvable").alias("_resolvable"),
        F.sum("_revenue").alias("_revenue"),
    )
    extra = F.col("variants") - 1
    return per_id.filter(F.col("variants") >= 2).select(
        "customer_id",
        F.col("variants").cast("bigint"),
        F.col("staged_rows").cast("bigint"),
        (extra * F.col("_resolvable")).cast("bigint").alias("extra_fact_rows"),
        (extra * F.coalesce(F.col("_revenue"), F.lit(0))).cast(MONEY).alias("extra_revenue"),
    )


def dropped_sales_report(staging: DataFrame) -> DataFrame:
    """Three rows: sales lost because customer_id, category or both are NULL."""
    cid_null = F.col("customer_id").isNull()
    cat_null = F.col("product_category").isNull()
    reasons = [("customer_id", cid_null & ~cat_null), ("product_category", ~cid_null & cat_null), ("both", cid_null & cat_null)]
    aggs = []
    for name, cond in reasons:
        aggs.append(F.count_if(cond).cast("bigint").alias(f"{name}_rows"))
        aggs.append(F.coalesce(F.sum(F.when(cond, F.col("total_amount"))), F.lit(0)).cast(MONEY).alias(f"{name}_revenue"))
    totals = staging.agg(*aggs)
    return totals.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("reason"),
                        F.col(f"{name}_rows").alias("row_count"),
                        F.col(f"{name}_revenue").alias("revenue"),
                    )
                    for name, _ in reasons
                ]
            )
        ).alias("r")
    ).select("r.*")


STAGED_TUPLE = [
    "transaction_id",
    "transaction_date",
    "customer_id",
    "gender",
    "age",
    "product_category",
    "quantity",
    "price_per_unit",
    "total_amount",
]


def duplicate_transactions(staging: DataFrame) -> DataFrame:
    """Transaction ids staged more than once: rows, distinct tuples and files.

    Most ids occur once, so repeated ids are found first with a narrow
    (id, count) aggregation; only the rows of those ids then go through the
    wide distinct counts, instead of shuffling every row's full tuple.
    """
    with_id = staging.filter(F.col("transaction_id").isNotNull())
    repeated = (
        with_id.groupBy("transaction_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
        .filter(F.col("row_count") >= 2)
    )
    rows = lookup_join(with_id.select(*STAGED_TUPLE, "source_file"), repeated.select("transaction_id"), "transaction_id", "left_semi")
    per_id = rows.groupBy("transaction_id").agg(
        F.count_distinct(F.struct(*STAGED_TUPLE[1:])).cast("bigint").alias("distinct_rows"),
        F.count_distinct("source_file").cast("bigint").alias("files"),
    )
    return repeated.join(per_id, "transaction_id").select("transaction_id", "row_count", "distinct_rows", "files")


def total_mismatch_report(staging: DataFrame) -> DataFrame:
    """Per category: rows whose total differs from quantity times unit price."""
    expected = F.col("quantity").cast("decimal(20,0)") * F.col("price_per_unit")
    differs = F.col("total_amount") != expected
    return staging.groupBy("product_category").agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.count_if(differs).cast("bigint").alias("mismatched_rows"),
        F.coalesce(F.sum(F.when(differs, F.col("total_amount") - expected)), F.lit(0)).cast(MONEY).alias("mismatch_amount"),
    )


@F.pandas_udf(StringType())
def _nfc(text):
    import unicodedata

    return text.map(lambda s: None if s is None else unicodedata.normalize("NFC", s))


def normalized_category(text: Column) -> Column:
    """NFC form, outer white space removed, inner runs collapsed, lower case.

    Spark has no Unicode normalization function, so NFC is a vectorised
    pandas UDF; callers apply it to distinct values only.
    """
    collapsed = F.regexp_replace(F.regexp_replace(_nfc(text), r"^\s+|\s+$", ""), r"\s+", " ")
    return F.lower(collapsed)


def category_spelling_variants(staging: DataFrame) -> DataFrame:
    """Stored category spellings that share a normal form with another spelling."""
    spellings = (
        staging.filter(F.col("product_category").isNotNull())
        .groupBy("product_category")
        .agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
    )
    normal = spellings.withColumn("normalized", normalized_category(F.col("product_category")))
    per_form = Window.partitionBy("normalized")
    return (
        normal.withColumn("_spellings", F.count(F.lit(1)).over(per_form))
        .filter(F.col("_spellings") >= 2)
        .select("normalized", "product_category", "row_count")
    )


def late_arrivals_by_load_day(staging: DataFrame, threshold_days: int = 7) -> DataFrame:
    """Per UTC load day: rows, rows loaded more than threshold days after the sale."""
    load_day = utc_day(F.col("loaded_at"))
    lag = F.datediff(load_day, F.col("transaction_date"))
    late = lag > threshold_days
    return staging.groupBy(load_day.alias("load_day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.count_if(late).cast("bigint").alias("late_rows"),
        F.coalesce(F.sum(F.when(late, F.col("total_amount"))), F.lit(0)).cast(MONEY).alias("late_revenue"),
        F.max(lag).cast("int").alias("max_lag_days"),
    )
