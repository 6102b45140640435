"""Warehouse checks: counts, distinct checks, revenue, key integrity, star join.

Each check reads each table once with one aggregate. One-row results are
combined with scalar subqueries, which Spark merges when they scan the same
table, so no cross join is needed to put them side by side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkiln.operators.lookup import hot_keys, join_in_two_parts, lookup_join, split_hot_keys_join
from starkiln.schema import FACT_KEYS

MONEY = "decimal(38,2)"


class KeyViolationError(ValueError):
    """A built table breaks its primary key, or a fact key has no dimension row."""


def _rows(*structs: Column) -> Column:
    return F.explode(F.array(*structs)).alias("r")


def any_key_null(keys=FACT_KEYS) -> Column:
    return reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) for each named table."""
    counts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
              for name, df in tables.items()]
    return reduce(DataFrame.unionByName, counts)


def distinct_check(staging: DataFrame, column: str, dim: DataFrame, distinct_name: str, rows_name: str) -> DataFrame:
    """Distinct non-NULL staged values beside the dimension's row count."""
    dim_rows = dim.agg(F.count(F.lit(1))).scalar()
    return staging.agg(F.count_distinct(column).alias(distinct_name)).select(
        F.col(distinct_name).cast("bigint"),
        dim_rows.cast("bigint").alias(rows_name),
        (F.col(distinct_name) == dim_rows).alias("passed"),
    )


def revenue_reconciliation(staging: DataFrame, fact: DataFrame) -> DataFrame:
    """Staging and fact revenue side by side, with difference and pass flag."""
    fact_total = fact.agg(F.sum("total_amount").cast(MONEY)).scalar()
    return staging.agg(F.sum("total_amount").cast(MONEY).alias("staging_total")).select(
        "staging_total",
        fact_total.alias("fact_total"),
        (fact_total - F.col("staging_total")).cast(MONEY).alias("difference"),
        F.col("staging_total").eqNullSafe(fact_total).alias("passed"),
    )


def null_key_filter(fact: DataFrame) -> DataFrame:
    """Fact rows lacking any of the three dimension keys."""
    return fact.filter(any_key_null())


def null_fk_count(fact: DataFrame) -> DataFrame:
    return fact.agg(F.count_if(any_key_null()).cast("bigint").alias("null_fk_count"))


def primary_key_violations(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Key values held by two or more rows, and NULL keys, per table.

    Aggregates keys with map-side combine, so a hot duplicate key costs one
    partial count per task rather than moving its rows.
    """
    parts = []
    for name, (df, key) in tables.items():
        counted = df.groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("row_count"))
        parts.append(
            counted.filter((F.col("row_count") > 1) | F.col("key_value").isNull()).select(
                F.lit(name).alias("table_name"), F.col("key_value").cast("bigint"), "row_count"
            )
        )
    return reduce(DataFrame.unionByName, parts)


def orphan_values(fact: DataFrame, key_name: str, dim: DataFrame, dim_key: str) -> DataFrame:
    """Distinct non-NULL fact key values with no row in the dimension.

    Works on distinct values (combined map-side), so a key held by millions
    of fact rows is shuffled once, not once per row.
    """
    used = fact.select(key_name).filter(F.col(key_name).isNotNull()).distinct()
    known = dim.select(F.col(dim_key).alias(key_name)).distinct()
    # Materialised once: at most one row per distinct key value, and read
    # twice (size check, then join).
    return used.join(known, key_name, "left_anti").checkpoint(eager=True)


def foreign_key_orphans(fact: DataFrame, dims: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """(sales_key, key_name, key_value) for each non-NULL fact key missing from its dimension.

    Orphan values are found among distinct keys first; fact rows are then
    picked by a semi-join against that (size-checked) set.
    """
    parts = []
    for key_name, (dim, dim_key) in dims.items():
        missing = orphan_values(fact, key_name, dim, dim_key)
        rows = lookup_join(fact.select("sales_key", key_name), missing, key_name, "left_semi")
        parts.append(rows.select("sales_key", F.lit(key_name).alias("key_name"), F.col(key_name).alias("key_value")))
    return reduce(DataFrame.unionByName, parts)


def require_sound_keys(customers: DataFrame, products: DataFrame, dates: DataFrame, fact: DataFrame) -> None:
    """Raise KeyViolationError unless every key is set, unique and resolves.

    Made for tables just written and not yet published: each check reads only
    the key columns it compares.
    """
    dims = {"customer_key": customers, "product_key": products, "date_key": dates}
    repeated = primary_key_violations({key: (dim, key) for key, dim in dims.items()} | {"sales_key": (fact, "sales_key")})
    found = [f"{r.table_name} {r.key_value} in {r.row_count} rows" for r in repeated.take(5)]
    found += [f"{r[0]} fact rows without a key" for r in null_fk_count(fact).collect() if r[0]]
    for key, dim in dims.items():
        found += [f"{key} {r[0]} has no dimension row" for r in orphan_values(fact, key, dim, key).take(5)]
    if found:
        raise KeyViolationError("nothing published: " + "; ".join(found))


def unresolved_fact_revenue(fact: DataFrame, dims: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Two rows: fact rows with a NULL key, and rows whose keys point at nothing."""
    flagged = fact.select("total_amount", *FACT_KEYS)
    for key_name, (dim, dim_key) in dims.items():
        missing = orphan_values(fact, key_name, dim, dim_key).withColumn(f"_orphan_{key_name}", F.lit(True))
        flagged = lookup_join(flagged, missing, key_name, "left")
    orphan = ~any_key_null() & reduce(
        lambda a, b: a | b, [F.col(f"_orphan_{k}").isNotNull() for k in dims]
    )
    totals = flagged.agg(
        F.count_if(any_key_null()).cast("bigint").alias("null_rows"),
        F.coalesce(F.sum(F.when(any_key_null(), F.col("total_amount"))), F.lit(0)).cast(MONEY).alias("null_revenue"),
        F.count_if(orphan).cast("bigint").alias("orphan_rows"),
        F.coalesce(F.sum(F.when(orphan, F.col("total_amount"))), F.lit(0)).cast(MONEY).alias("orphan_revenue"),
    )
    return totals.select(
        _rows(
            F.struct(F.lit("null_key").alias("reason"), F.col("null_rows").alias("row_count"), F.col("null_revenue").alias("revenue")),
            F.struct(F.lit("orphan_key").alias("reason"), F.col("orphan_rows").alias("row_count"), F.col("orphan_revenue").alias("revenue")),
        )
    ).select("r.*")


def star_join(fact: DataFrame, dates: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Every resolved sale with its date, customer id, category and amount."""
    joined = fact.select("date_key", "customer_key", "product_key", "total_amount").filter(~any_key_null())
    joined = lookup_join(joined, dates.select("date_key", "full_date"), "date_key")
    joined = lookup_join(joined, products.select("product_key", "product_category"), "product_key")
    joined = split_hot_keys_join(joined, customers.select("customer_key", "customer_id"), "customer_key")
    return joined.select("full_date", "customer_id", "product_category", "total_amount")


def star_sample(fact: DataFrame, dates: DataFrame, customers: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """Up to n star-join rows as a quick sign that keys resolve (which rows is open).

    A few facts are looked up first; only if they don't give n rows is the
    whole fact joined.
    """
    few = F.broadcast(fact.filter(~any_key_null()).select("date_key", "customer_key", "product_key", "total_amount").limit(100 * n))
    joined = dates.join(few, "date_key").join(products, "product_key")
    joined = customers.join(F.broadcast(joined), "customer_key").select("full_date", "customer_id", "product_category", "total_amount")
    found = joined.limit(n).checkpoint(eager=True)
    return found if found.count() == n else star_join(fact, dates, customers, products).limit(n)


def validation_report(staging: DataFrame, customers: DataFrame, products: DataFrame, dates: DataFrame, fact: DataFrame) -> DataFrame:
    """Five checks as rows of (check, expected, actual, passed).

    fact_rows: staging rows vs fact rows; customer_distinct and
    product_distinct: distinct non-NULL staged values vs dimension rows;
    revenue: staging total vs fact total; null_fk: 0 vs fact rows with a
    NULL key. NULL equals NULL when deciding `passed`.
    """
    fact_stats = fact.agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("revenue"), F.count_if(any_key_null()).alias("null_fk")
    )
    fact_rows = fact_stats.select("n").scalar()
    fact_revenue = fact_stats.select("revenue").scalar()
    fact_null_fk = fact_stats.select("null_fk").scalar()
    customer_rows = customers.agg(F.count(F.lit(1))).scalar()
    product_rows = products.agg(F.count(F.lit(1))).scalar()
    base = staging.agg(
        F.count(F.lit(1)).alias("staging_rows"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("product_category").alias("products"),
        F.sum("total_amount").alias("staging_revenue"),
    )

    def check(name: str, expected: Column, actual: Column) -> Column:
        return F.struct(
            F.lit(name).alias("check"),
            expected.cast(MONEY).alias("expected"),
            actual.cast(MONEY).alias("actual"),
            expected.cast(MONEY).eqNullSafe(actual.cast(MONEY)).alias("passed"),
        )

    return base.select(
        _rows(
            check("fact_rows", F.col("staging_rows"), fact_rows),
            check("customer_distinct", F.col("customers"), customer_rows),
            check("product_distinct", F.col("products"), product_rows),
            check("revenue", F.col("staging_revenue"), fact_revenue),
            check("null_fk", F.lit(0), fact_null_fk),
        )
    ).select("r.*")


def compare_split_join(staging: DataFrame, customers: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Per customer id: the fact rows of the plain lookup and of the one split by hot ids.

    An id is hot when it holds at least `threshold` of the staged rows. Whole
    rows are compared: each distinct row is counted in both runs, combined
    before the shuffle and spread by all its columns, so a hot id takes no
    single task. `differing_rows` is what one run has and the other lacks.
    """
    keys = customers.select("customer_key", "customer_id")
    # At most 1 / threshold ids.
    hot = hot_keys(staging, "customer_id", threshold).checkpoint(eager=True)
    plain = staging.join(keys, "customer_id").withColumn("_split", F.lit(0))
    split = join_in_two_parts(staging, keys, "customer_id", hot).withColumn("_split", F.lit(1))
    both = plain.unionByName(split)
    per_row = both.groupBy(*[c for c in both.columns if c != "_split"]).agg(
        F.count_if(F.col("_split") == 0).alias("_plain"), F.count_if(F.col("_split") == 1).alias("_in_split")
    )
    per_id = per_row.groupBy("customer_id").agg(
        F.sum("_plain").alias("plain_rows"),
        F.sum("_in_split").alias("split_rows"),
        F.sum(F.col("total_amount") * F.col("_plain")).cast(MONEY).alias("plain_revenue"),
        F.sum(F.col("total_amount") * F.col("_in_split")).cast(MONEY).alias("split_revenue"),
        F.sum(F.abs(F.col("_plain") - F.col("_in_split"))).alias("differing_rows"),
    )
    flagged = per_id.join(F.broadcast(hot.withColumn("_hot", F.lit(True))), "customer_id", "left")
    return flagged.select(
        "customer_id", F.coalesce("_hot", F.lit(False)).alias("hot"), "plain_rows", "split_rows", "plain_revenue",
        "split_revenue", "differing_rows", (F.col("differing_rows") == 0).alias("passed"),
    )
