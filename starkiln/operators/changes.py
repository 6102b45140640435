"""Changes that stores send later: corrections, withdrawals and repeated exports.

A change of a transaction is valid when it withdraws it, or corrects it with a
valid date. Of several valid ones the highest revision counts, whichever was
loaded first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkiln.functions.dates import date_smart_key, parse_ymd
from starkiln.operators.lookup import lookup_join, split_hot_keys_join
from starkiln.schema import CUSTOMER_ATTRIBUTES

FACT_COLUMNS = ["sales_key", "transaction_id", "customer_key", "product_key", "date_key", "quantity", "price_per_unit", "total_amount"]


def change_problem() -> Column:
    """Why a change is invalid; NULL if it is valid."""
    dated = parse_ymd(F.col("transaction_date")).isNotNull()
    return (
        F.when(F.col("action") == "withdraw", F.lit(None).cast("string"))
        .when(F.col("action") != "correct", "unknown action")
        .when(~dated, "no valid date")
    )


def invalid_changes(changes: DataFrame) -> DataFrame:
    """The invalid changes, whole, with their `reason`."""
    return changes.withColumn("reason", change_problem()).filter("reason IS NOT NULL")


def latest_changes(changes: DataFrame) -> DataFrame:
    """The change that counts for each transaction id, its date parsed."""
    valid = changes.filter(change_problem().isNull()).withColumn("transaction_date", parse_ymd(F.col("transaction_date")))
    return highest_revisions(valid)


def highest_revisions(valid: DataFrame) -> DataFrame:
    """The valid change with the highest revision of each transaction id."""
    best = valid.groupBy("transaction_id").agg(F.max_by(F.struct(*valid.columns), "revision").alias("c"))
    return best.select("c.*")


def replaced_sales(sold: DataFrame, latest: DataFrame) -> DataFrame:
    """What changes add to plain daily totals: (transaction_date, sales, revenue), signed.

    `sold` holds totals per transaction id and date, `latest` one change per id.
    Totals of changed transactions are taken off; each correction of a
    transaction that was sold adds one sale on its own date.
    """
    changed = lookup_join(sold, latest.select("transaction_id"), "transaction_id", "left_semi")
    off = changed.select("transaction_date", (-F.col("sales")).alias("sales"), (-F.col("revenue")).alias("revenue"))
    corrected = latest.filter("action = 'correct'").join(sold.select("transaction_id").distinct(), "transaction_id", "left_semi")
    amount = F.coalesce("total_amount", F.lit(0)).cast("decimal(38,2)")
    return off.unionByName(corrected.select("transaction_date", F.lit(1).cast("bigint").alias("sales"), amount.alias("revenue")))


def applied_changes(fact: DataFrame, changes: DataFrame) -> DataFrame:
    """The changes that count and whose transaction has stored facts."""
    stored = fact.select("transaction_id").filter("transaction_id IS NOT NULL").distinct()
    return latest_changes(changes).join(stored, "transaction_id", "left_semi")


def with_stored_keys(corrections: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Corrections with the smallest customer_key of their attributes and the product_key of their category.

    NULL gender or age equals NULL; a NULL customer id or category has a NULL key.
    """
    known = customers.filter("customer_id IS NOT NULL").groupBy(*[F.col(c).alias(f"_{c}") for c in CUSTOMER_ATTRIBUTES]).agg(F.min("customer_key").alias("customer_key"))
    same = [F.col("customer_id") == F.col("_customer_id"), *[F.col(c).eqNullSafe(F.col(f"_{c}")) for c in CUSTOMER_ATTRIBUTES[1:]]]
    keyed = lookup_join(corrections, known, same, "left").drop(*[f"_{c}" for c in CUSTOMER_ATTRIBUTES])
    categories = products.groupBy("product_category").agg(F.min("product_key").alias("product_key"))
    return lookup_join(keyed, categories, "product_category", "left")


def merge_changes(fact: DataFrame, keyed: DataFrame) -> DataFrame:
    """`fact` without withdrawn transactions and with the values of corrected ones; keys and ids of rows stay.

    `keyed` holds one change per transaction id, with its dimension keys.
    """
    new = F.struct("customer_key", "product_key", date_smart_key(F.col("transaction_date")).alias("date_key"), "quantity", "price_per_unit", "total_amount")
    lookup = keyed.select("transaction_id", "action", new.alias("new"))
    # Facts without a transaction id can't be changed and stay out of the join.
    found = split_hot_keys_join(fact.filter("transaction_id IS NOT NULL"), lookup, "transaction_id", how="left")
    found = found.filter("action IS NULL OR action != 'withdraw'")
    values = [F.when(F.col("action").isNull(), F.col(c)).otherwise(F.col(f"new.{c}")).cast(fact.schema[c].dataType).alias(c) for c in FACT_COLUMNS[2:]]
    return found.select("sales_key", "transaction_id", *values).unionByName(fact.filter("transaction_id IS NULL").select(*FACT_COLUMNS))


def intake_status(classified: DataFrame, files: DataFrame, known_lines: DataFrame) -> DataFrame:
    """`classified` lines of repeated exports with `intake`: rejected, discarded, known, bad_date or new.

    `files` gives each file's `arrived_at`; files are taken in in that order.
    `known_lines` holds the raw lines (`raw_line`) taken in before all of them.
    """
    ordered = lookup_join(classified, files.select("file_name", F.struct("arrived_at", "file_name").alias("_at")), "file_name")
    loaded = ordered.filter("status = 'loaded'")
    first = loaded.groupBy("raw_line").agg(F.min("_at").alias("_first")).checkpoint(eager=True)
    before = lookup_join(known_lines.select("raw_line"), first.select("raw_line"), "raw_line", "left_semi").distinct().withColumn("_before", F.lit(True))
    seen = first.join(before, "raw_line", "left")
    rows = lookup_join(ordered, seen, "raw_line", "left")
    status = (
        F.when(F.col("status") != "loaded", F.col("status"))
        .when(F.coalesce("_before", F.lit(False)) | (F.col("_first") < F.col("_at")), "known")
        .when(parse_ymd(F.col("transaction_date")).isNull(), "bad_date")
        .otherwise("new")
    )
    return rows.withColumn("intake", status).drop("_at", "_first", "_before")


def active_customers(staging: DataFrame, fact: DataFrame, customers: DataFrame, cutoff: Column) -> DataFrame:
    """Distinct customer ids with a staged sale or a stored fact on or after `cutoff`."""
    staged = staging.filter(F.col("transaction_date") >= cutoff).select("customer_id")
    used = fact.filter(F.col("date_key") >= date_smart_key(cutoff)).select("customer_key").distinct()
    stored = customers.join(used, "customer_key", "left_semi").select("customer_id")
    return staged.unionByName(stored).filter("customer_id IS NOT NULL").distinct()


def with_pseudonyms(rows: DataFrame, active: DataFrame, secret: str) -> DataFrame:
    """`rows` with the ids of inactive customers replaced, and `purged`, whether that was done.

    A pseudonym is a digest of the id and a secret. Whoever lacks the secret can't
    find the id by trying, and equal ids get equal pseudonyms in every table
    changed with the same secret.
    """
    marked = split_hot_keys_join(rows.filter("customer_id IS NOT NULL"), active.withColumn("_active", F.lit(True)), "customer_id", how="left")
    pseudonym = F.concat(F.lit("P-"), F.substring(F.sha2(F.concat(F.lit(secret), F.col("customer_id")).cast("binary"), 256), 1, 40))
    changed = marked.select(
        *[F.when(F.col("_active"), F.col(c)).otherwise(pseudonym).alias(c) if c == "customer_id" else F.col(c) for c in rows.columns],
        F.col("_active").isNull().alias("purged"),
    )
    return changed.unionByName(rows.filter("customer_id IS NULL").withColumn("purged", F.lit(False)))
