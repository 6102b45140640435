"""Streaming jobs over landed Parquet files.

Sources are folders where each arriving delivery lands as Parquet files: CSV
lines of delivered files (`pos_lines` layout) or staged transactions
(`retail_txn` layout). The file source hands whole files to micro-batches in
modification-time order, so a delivered file is loaded whole or not at all,
and `maxFilesPerTrigger` bounds the size of a batch.

Every job writes through a `BatchLedger`, so it can be stopped at any moment
and restarted with the same checkpoint: committed batches are skipped, an
interrupted batch is replayed and overwrites its own partial output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StructField, StructType

from starkiln.functions.dates import utc_day
from starkiln.operators import changes, conform, dimensions, facts, reports
from starkiln.operators.keys import max_key
from starkiln.operators.lookup import lookup_join
from starkiln.schema import STAGING_COLUMNS, struct
from starkiln.sources.csv_lines import scan_positional
from starkiln.streaming.ledger import BatchLedger

LINES_SCHEMA = struct("file_name string, line_no bigint, arrived_at timestamp, line string")
TXN_SCHEMA = struct(
    "transaction_id string, transaction_date date, customer_id string, gender string, age bigint, "
    "product_category string, quantity bigint, price_per_unit decimal(10,2), total_amount decimal(10,2), "
    "source_file string, loaded_at timestamp"
)
STAGED_LINE_SCHEMA = struct(
    "file_name string, line_no bigint, transaction_id string, transaction_date string, customer_id string, "
    "gender string, age bigint, product_category string, quantity bigint, price_per_unit decimal(10,2), "
    "total_amount decimal(12,2)"
)
REJECT_SCHEMA = struct("file_name string, line_no bigint, raw_line string, reject_reason string")
FILE_LOG_SCHEMA = struct(
    "file_name string, arrived_at timestamp, loaded bigint, rejected bigint, discarded bigint"
)
DAILY_SCHEMA = struct("transaction_date date, sales bigint, revenue decimal(38,2)")
LATE_SCHEMA = struct("load_day date, late_rows bigint, late_revenue decimal(38,2)")
CHANGE_SCHEMA = struct(
    "transaction_id string, revision bigint, action string, transaction_date string, customer_id string, gender string, "
    "age bigint, product_category string, quantity bigint, price_per_unit decimal(10,2), total_amount decimal(10,2), "
    "source_file string, loaded_at timestamp"
)
INVALID_CHANGE_SCHEMA = StructType([*CHANGE_SCHEMA.fields, *struct("reason string").fields])
ID_TOTALS_SCHEMA = struct("transaction_id string, transaction_date date, sales bigint, revenue decimal(38,2), bucket int")
VALID_CHANGE_SCHEMA = struct("transaction_id string, revision bigint, action string, transaction_date date, total_amount decimal(10,2)")
MAX_DATE_SCHEMA = struct("max_date date")
CUSTOMER_SCHEMA = struct("customer_key bigint, customer_id string, gender string, age bigint")
PRODUCT_SCHEMA = struct("product_key bigint, product_category string")
DATE_SCHEMA = struct(
    "date_key bigint, full_date date, year int, month int, day int, weekday string"
)
STAGING_SCHEMA = StructType([f for f in TXN_SCHEMA.fields if f.name in STAGING_COLUMNS])
FACT_SCHEMA = struct(
    "sales_key bigint, transaction_id string, customer_key bigint, product_key bigint, date_key bigint, "
    "quantity bigint, price_per_unit decimal(10,2), total_amount decimal(12,2)"
)


def landed_stream(spark: SparkSession, landing_dir: str, schema: StructType, files_per_batch: int) -> DataFrame:
    """A stream of the Parquet files landing in `landing_dir`, oldest first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )


def _run(
    stream: DataFrame, process, checkpoint: str, name: str, available_now: bool, output_mode: str = "append"
) -> StreamingQuery:
    writer = stream.writeStream.queryName(name).outputMode(output_mode).foreachBatch(process)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


# Delivered CSV files -> lenient staging, rejects and per-file load log -----------


def start_file_loader(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    files_per_batch: int = 8,
    available_now: bool = True,
) -> StreamingQuery:
    """Load landed CSV lines into lenient staging file by file.

    Writes `staging` (loaded records with file_name and line_no), `rejects`
    (rejected records verbatim with a reason) and `file_log` (one row per file
    with its loaded, rejected and discarded line counts).
    """
    ledger = BatchLedger(spark, out_dir)

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        classified = conform.classify_lenient(scan_positional(batch)).persist()
        ledger.write("staging", batch_id, conform.loaded_rows(classified, keep_source=True))
        ledger.write("rejects", batch_id, conform.rejects(classified))
        counts = classified.groupBy("file_name").agg(
            *[F.count_if(F.col("status") == s).cast("bigint").alias(s) for s in (conform.LOADED, conform.REJECTED, conform.DISCARDED)]
        )
        arrivals = batch.groupBy("file_name").agg(F.min("arrived_at").alias("arrived_at"))
        log = arrivals.join(counts, "file_name").select(
            "file_name", "arrived_at", conform.LOADED, conform.REJECTED, conform.DISCARDED
        )
        ledger.write("file_log", batch_id, log)
        classified.unpersist()
        batch.unpersist()

    stream = landed_stream(spark, landing_dir, LINES_SCHEMA, files_per_batch)
    return _run(stream, process, f"{out_dir}/_checkpoint", "file_loader", available_now)


def loaded_staging(spark: SparkSession, out_dir: str) -> DataFrame:
    return BatchLedger(spark, out_dir).read("staging", STAGED_LINE_SCHEMA)


def file_load_log(spark: SparkSession, out_dir: str) -> DataFrame:
    return BatchLedger(spark, out_dir).read("file_log", FILE_LOG_SCHEMA)


def load_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    return BatchLedger(spark, out_dir).read("rejects", REJECT_SCHEMA)


# Staged transactions -> daily revenue with a lateness bound -----------------------


def start_daily_revenue(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    lateness_days: int = 7,
    files_per_batch: int = 2,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep daily sales and revenue while staged rows arrive in loaded_at order.

    Rows that share loaded_at arrive together. Each group's watermark is the
    latest transaction_date of all earlier groups minus `lateness_days`; rows
    dated before it are late: they are dropped from the daily totals and
    counted in the `late` side output. `daily` holds per-batch partial totals.
    """
    ledger = BatchLedger(spark, out_dir)

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select("transaction_date", "total_amount", "loaded_at").persist()
        seen_before = ledger.before("max_date", batch_id, MAX_DATE_SCHEMA).agg(F.max("max_date")).scalar()
        groups = batch.groupBy("loaded_at").agg(F.max("transaction_date").alias("_group_max"))
        earlier = Window.orderBy("loaded_at").rowsBetween(Window.unboundedPreceding, -1)
        groups = groups.select(
            "loaded_at",
            F.date_sub(F.greatest(seen_before, F.max("_group_max").over(earlier)), lateness_days).alias("_watermark"),
        )
        flagged = lookup_join(batch, groups, "loaded_at").withColumn(
            "_late", F.coalesce(F.col("transaction_date") < F.col("_watermark"), F.lit(False))
        )
        kept = flagged.filter(~F.col("_late")).groupBy("transaction_date").agg(
            F.count(F.lit(1)).cast("bigint").alias("sales"), F.sum("total_amount").cast("decimal(38,2)").alias("revenue")
        )
        late = flagged.filter("_late").groupBy(utc_day(F.col("loaded_at")).alias("load_day")).agg(
            F.count(F.lit(1)).cast("bigint").alias("late_rows"),
            F.sum("total_amount").cast("decimal(38,2)").alias("late_revenue"),
        )
        ledger.write("daily", batch_id, kept)
        ledger.write("late", batch_id, late)
        ledger.write("max_date", batch_id, batch.agg(F.max("transaction_date").alias("max_date")))
        batch.unpersist()

    stream = landed_stream(spark, landing_dir, TXN_SCHEMA, files_per_batch)
    return _run(stream, process, f"{out_dir}/_checkpoint", "daily_revenue", available_now)


def daily_revenue_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Final daily totals: the per-batch partial totals summed per date."""
    return _summed_by_date(BatchLedger(spark, out_dir).read("daily", DAILY_SCHEMA))


def late_rows_dropped(spark: SparkSession, out_dir: str) -> DataFrame:
    """Side output: late rows and revenue dropped per UTC load day, over all batches."""
    late = BatchLedger(spark, out_dir).read("late", LATE_SCHEMA)
    return late.groupBy("load_day").agg(
        F.sum("late_rows").cast("bigint").alias("late_rows"),
        F.sum("late_revenue").cast("decimal(38,2)").alias("late_revenue"),
    )


# Staged transactions and later changes -> daily revenue ----------------------------


def start_corrected_revenue(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    files_per_batch: int = 2,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep daily sales and revenue while stores correct or withdraw earlier sales.

    Sales land in `<landing_dir>/sales`, changes in `<landing_dir>/changes`, in
    any order and grouping. Of a transaction's valid changes the highest
    revision counts, also if it lands before the sale: a withdrawal takes back
    all rows of the transaction, a correction puts one sale in their place.

    Every batch writes signed amounts per date to `daily`: its own sales, and for
    transactions with a change what is true now minus what was true before. Only
    these transactions are looked up among earlier sales, which are kept as
    totals per transaction and date in buckets by transaction id. Invalid changes
    go to `invalid_changes` with a reason. A NULL amount counts as 0.
    """
    ledger = BatchLedger(spark, out_dir)

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        arrived = batch.filter("change IS NOT NULL").select("change.*")
        ledger.write("invalid_changes", batch_id, changes.invalid_changes(arrived))
        known = ledger.before("valid_changes", batch_id, VALID_CHANGE_SCHEMA)
        valid = changes.latest_changes(arrived.filter("transaction_id IS NOT NULL"))
        ledger.write("valid_changes", batch_id, valid.select(*VALID_CHANGE_SCHEMA.fieldNames()))
        new_changes = ledger.only("valid_changes", batch_id, VALID_CHANGE_SCHEMA)

        sales = batch.filter("sale IS NOT NULL").select("sale.*")
        totals = sales.groupBy("transaction_id", "transaction_date").agg(
            F.count(F.lit(1)).cast("bigint").alias("sales"),
            F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(38,2)").alias("revenue"),
        )
        ledger.write("sales", batch_id, totals.withColumn("bucket", _id_bucket("transaction_id")), partition_by=["bucket"])
        new_sales = ledger.only("sales", batch_id, ID_TOTALS_SCHEMA)

        # Transactions whose correction may differ now: changed in this batch, or changed before and sold again.
        touched = new_changes.select("transaction_id").unionByName(
            lookup_join(known.select("transaction_id"), new_sales.select("transaction_id").distinct(), "transaction_id", "left_semi")
        ).distinct().checkpoint(eager=True)
        buckets = [r[0] for r in touched.select(_id_bucket("transaction_id").alias("b")).distinct().collect()]
        # Only these transactions' totals and changes are kept on: every step below reads them several times.
        earlier = ledger.before("sales", batch_id, ID_TOTALS_SCHEMA).filter(F.col("bucket").isin(buckets))
        sold_before = lookup_join(earlier, touched, "transaction_id", "left_semi").checkpoint(eager=True)
        sold_now = sold_before.unionByName(lookup_join(new_sales, touched, "transaction_id", "left_semi")).checkpoint(eager=True)
        known = lookup_join(known, touched, "transaction_id", "left_semi").checkpoint(eager=True)

        before = changes.replaced_sales(sold_before, changes.highest_revisions(known))
        now = changes.replaced_sales(sold_now, changes.highest_revisions(known.unionByName(new_changes)))
        taken_back = before.select("transaction_date", (-F.col("sales")).alias("sales"), (-F.col("revenue")).alias("revenue"))
        signed = new_sales.select("transaction_date", "sales", "revenue").unionByName(now).unionByName(taken_back)
        ledger.write("daily", batch_id, _summed_by_date(signed))
        batch.unpersist()

    sales = landed_stream(spark, f"{landing_dir}/sales", TXN_SCHEMA, files_per_batch)
    arriving = landed_stream(spark, f"{landing_dir}/changes", CHANGE_SCHEMA, files_per_batch)
    sale, change = F.struct("transaction_id", "transaction_date", "total_amount"), F.struct(*CHANGE_SCHEMA.fieldNames())
    both = sales.select(sale.alias("sale")).unionByName(arriving.select(change.alias("change")), allowMissingColumns=True)
    return _run(both, process, f"{out_dir}/_checkpoint", "corrected_revenue", available_now)


def _summed_by_date(amounts: DataFrame) -> DataFrame:
    return amounts.groupBy("transaction_date").agg(
        F.sum("sales").cast("bigint").alias("sales"), F.sum("revenue").cast("decimal(38,2)").alias("revenue")
    )


def corrected_revenue_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Daily totals after all changes so far; dates left without a sale are gone."""
    return _summed_by_date(BatchLedger(spark, out_dir).read("daily", DAILY_SCHEMA)).filter("sales != 0")


def invalid_changes(spark: SparkSession, out_dir: str) -> DataFrame:
    """Changes set aside so far, each with its reason."""
    return BatchLedger(spark, out_dir).read("invalid_changes", INVALID_CHANGE_SCHEMA)


# Staged transactions -> late arrivals per load day ----------------------------------


LATE_BY_DAY_SCHEMA = struct(
    "load_day date, row_count bigint, late_rows bigint, late_revenue decimal(38,2), max_lag_days int"
)


def start_late_arrivals(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    threshold_days: int = 7,
    files_per_batch: int = 2,
    available_now: bool = True,
) -> StreamingQuery:
    """Per-batch partial late-arrival figures per UTC load day.

    Counts and sums add up across batches and the largest lag is a maximum,
    so a load day spread over several batches merges exactly at read time.
    """
    ledger = BatchLedger(spark, out_dir)

    def process(batch: DataFrame, batch_id: int) -> None:
        ledger.write("late_by_day", batch_id, reports.late_arrivals_by_load_day(batch, threshold_days))

    stream = landed_stream(spark, landing_dir, TXN_SCHEMA, files_per_batch)
    return _run(stream, process, f"{out_dir}/_checkpoint", "late_arrivals", available_now)


def late_arrivals_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    partial = BatchLedger(spark, out_dir).read("late_by_day", LATE_BY_DAY_SCHEMA)
    return partial.groupBy("load_day").agg(
        F.sum("row_count").cast("bigint").alias("row_count"),
        F.sum("late_rows").cast("bigint").alias("late_rows"),
        F.sum("late_revenue").cast("decimal(38,2)").alias("late_revenue"),
        F.max("max_lag_days").cast("int").alias("max_lag_days"),
    )


# Staged transactions -> first arrival of each transaction id ------------------------


TXN_COLUMNS = [f.name for f in TXN_SCHEMA.fields]
_TIE_ORDER = ["loaded_at", "source_file"] + [c for c in TXN_COLUMNS if c not in ("loaded_at", "source_file")]


def start_transaction_dedup(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    files_per_batch: int = 2,
    available_now: bool = True,
) -> StreamingQuery:
    """Pass staged rows on, keeping only the first arrival of each transaction id.

    The first arrival is the earliest loaded_at, then the smallest
    source_file, then the other columns in table order (NULLs first). The
    state store holds each id with its first row and the times of the first and
    last micro-batch that met it. These times differ for ids seen before, so a
    batch passes on just its new ids and looks up only its own, however long
    the stream has run. Spark logs a batch's time with its offsets, so a
    replayed batch decides alike and rewrites its own rows. Rows with a NULL id
    skip the stateful step and all pass.
    """
    ledger = BatchLedger(spark, out_dir)
    stream = landed_stream(spark, landing_dir, TXN_SCHEMA, files_per_batch)
    seen = (
        stream.filter(F.col("transaction_id").isNotNull())
        .withColumn("_batch_time", F.current_timestamp())
        .groupBy("transaction_id")
        .agg(
            F.min(F.struct(*_TIE_ORDER)).alias("_first"),
            F.min("_batch_time").alias("_met_first"),
            F.max("_batch_time").alias("_met_last"),
        )
    )
    firsts = seen.filter(F.col("_met_first") == F.col("_met_last")).select(*[F.col(f"_first.{c}").alias(c) for c in TXN_COLUMNS])
    passed = firsts.unionByName(stream.filter(F.col("transaction_id").isNull()).select(*TXN_COLUMNS))

    def process(batch: DataFrame, batch_id: int) -> None:
        ledger.write("rows", batch_id, batch)

    return _run(passed, process, f"{out_dir}/_checkpoint", "transaction_dedup", available_now, output_mode="update")


def deduplicated_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rows passed on so far."""
    return BatchLedger(spark, out_dir).read("rows", TXN_SCHEMA)


# Staged transactions -> lenient star schema ----------------------------------------


def start_star_load(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    files_per_batch: int = 2,
    available_now: bool = True,
) -> StreamingQuery:
    """Feed the lenient star schema from streamed staging rows.

    Each batch first adds its new customer tuples, categories and dates to
    the dimensions (keys continue after the largest key given so far and
    never change), then appends its facts with sales keys after the largest
    one so far. A customer tuple first seen now also matches sales of that
    customer id streamed earlier, so the batch appends those fan-out rows
    too: the fact stays equal to a full build over everything streamed, and
    no stored row or key is ever rewritten. Staged rows that can match (id
    and category present) are kept in the `staging` history for this,
    partitioned by a hash bucket of customer_id, so a batch reads only the
    buckets of customers that gained a tuple rather than the whole history.
    """
    ledger = BatchLedger(spark, out_dir)

    def process(batch: DataFrame, batch_id: int) -> None:
        staging = batch.select(*STAGING_COLUMNS).persist()
        for table, schema, new_rows in (
            ("dim_customer", CUSTOMER_SCHEMA, dimensions.new_customers),
            ("dim_product", PRODUCT_SCHEMA, dimensions.new_products),
            ("dim_date", DATE_SCHEMA, dimensions.new_dates),
        ):
            stored = ledger.before(table, batch_id, schema)
            ledger.write(table, batch_id, new_rows(stored, staging))
        customers = ledger.before("dim_customer", batch_id + 1, CUSTOMER_SCHEMA)
        products = ledger.before("dim_product", batch_id + 1, PRODUCT_SCHEMA)
        dates = ledger.before("dim_date", batch_id + 1, DATE_SCHEMA)
        rows = facts.lenient_fact_rows(staging, customers, products, dates)

        new_customers = ledger.only("dim_customer", batch_id, CUSTOMER_SCHEMA)
        # At most HISTORY_BUCKETS values: the history buckets holding earlier
        # sales of customers that gained a tuple in this batch.
        buckets = [r[0] for r in new_customers.select(_id_bucket("customer_id").alias("b")).distinct().collect()]
        history = (
            ledger.before("staging", batch_id, HISTORY_SCHEMA)
            .filter(F.col("bucket").isin(buckets))
            .drop("bucket")
        )
        backfill = facts.lenient_fact_rows(history, new_customers, products, dates)

        # One row per batch: the largest sales key given so far, not a scan of all facts.
        start = max_key(ledger.before("max_sales_key", batch_id, MAX_KEY_SCHEMA), "sales_key") + 1
        appended = facts.with_sales_key(rows.unionByName(backfill), facts.LENIENT_FACT_COLUMNS, start=start)
        ledger.write("fact_sales", batch_id, appended)
        written = ledger.only("fact_sales", batch_id, FACT_SCHEMA)
        ledger.write("max_sales_key", batch_id, written.agg(F.max("sales_key").alias("sales_key")))
        matchable = staging.filter(F.col("customer_id").isNotNull() & F.col("product_category").isNotNull())
        ledger.write("staging", batch_id, matchable.withColumn("bucket", _id_bucket("customer_id")), partition_by=["bucket"])
        staging.unpersist()

    stream = landed_stream(spark, landing_dir, TXN_SCHEMA, files_per_batch)
    return _run(stream, process, f"{out_dir}/_checkpoint", "star_load", available_now)


MAX_KEY_SCHEMA = struct("sales_key bigint")
HISTORY_BUCKETS = 64
HISTORY_SCHEMA = StructType(list(STAGING_SCHEMA.fields) + [StructField("bucket", IntegerType())])


def _id_bucket(column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(HISTORY_BUCKETS)).cast("int")


def streamed_facts(spark: SparkSession, out_dir: str) -> DataFrame:
    return BatchLedger(spark, out_dir).read("fact_sales", FACT_SCHEMA).select(
        "sales_key", *facts.LENIENT_FACT_COLUMNS
    )


def streamed_dimension(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    schema = {"dim_customer": CUSTOMER_SCHEMA, "dim_product": PRODUCT_SCHEMA, "dim_date": DATE_SCHEMA}[table]
    return BatchLedger(spark, out_dir).read(table, schema)
