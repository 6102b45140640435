"""Jobs over delivered CSV lines (table `pos_lines`).

Each job takes the session and the folder holding the input tables, and
returns a DataFrame. Jobs that write take an optional `warehouse_dir`; by
default they write to a new folder inside the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkiln.functions.dates import parse_ymd
from starkiln.operators import conform, files
from starkiln.operators.fences import spread
from starkiln.operators.lookup import lookup_join
from starkiln.plans.common import BadRecordsError, reader, warehouse
from starkiln.schema import STAGING_COLUMNS, table_schema
from starkiln.session import checkpoint_dir
from starkiln.sources.csv_lines import scan_header, scan_positional
from starkiln.sources.warehouse import Warehouse

DEFAULT_MAX_ERRORS = 50


def delivered_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivered lines, spread over enough tasks for the parsing work."""
    return spread(reader(spark, tables_dir)("pos_lines"))


def lenient_classified(lines: DataFrame) -> DataFrame:
    return conform.classify_lenient(scan_positional(lines))


def csv_scan_positional(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered line split into positional fields, as the bulk loader reads them."""
    return scan_positional(delivered_lines(spark, tables_dir))


def csv_scan_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every data record with its fields bound by its file's header names."""
    return scan_header(delivered_lines(spark, tables_dir))


def staging_conform_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header-bound records converted to strict staging types, with reasons for bad ones."""
    return conform.classify_strict(scan_header(delivered_lines(spark, tables_dir)))


def staging_conform_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positional records converted to lenient staging types; empty records discarded."""
    return conform.conform_lenient(scan_positional(delivered_lines(spark, tables_dir)))


def staging_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records the lenient load rejects, verbatim with a reason (the bad file)."""
    return conform.rejects(lenient_classified(delivered_lines(spark, tables_dir)))


def load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded, rejected and discarded line counts of a lenient load (the load log)."""
    return conform.load_summary(lenient_classified(delivered_lines(spark, tables_dir)))


def file_layouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inventory of header layouts: files, BOM files and data lines per header."""
    return files.file_layouts(delivered_lines(spark, tables_dir))


def resent_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files delivered again under another name, with the original they copy."""
    return files.resent_files(delivered_lines(spark, tables_dir))


def profile_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data records that the strict and lenient rules treat differently."""
    lines = delivered_lines(spark, tables_dir)
    lenient = lenient_classified(lines).select(
        "file_name", "line_no", (F.col("status") == conform.LOADED).alias("lenient_ok")
    )
    strict = conform.classify_strict(scan_header(lines)).select(
        "file_name", "line_no", F.col("reject_reason").isNull().alias("strict_ok")
    )
    both = strict.join(lenient, ["file_name", "line_no"])
    return both.filter(F.col("strict_ok") != F.col("lenient_ok")).select(
        "file_name", "line_no", "strict_ok", "lenient_ok"
    )


def date_text_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar dates written in two or more ways among loaded records."""
    loaded = conform.loaded_rows(lenient_classified(delivered_lines(spark, tables_dir)))
    dated = loaded.select("transaction_date", parse_ymd(F.col("transaction_date")).alias("full_date")).filter(
        F.col("full_date").isNotNull()
    )
    per_text = dated.groupBy("full_date", "transaction_date").agg(F.count(F.lit(1)).alias("_rows"))
    per_day = per_text.groupBy("full_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("spellings"), F.sum("_rows").cast("bigint").alias("row_count")
    )
    return per_day.filter(F.col("spellings") >= 2)


def rejects_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected records of a lenient load per reason: records, files, first example.

    Points at what to fix at the source: which rule fails, how often, in how
    many delivered files, with the earliest failing line as an example.
    """
    bad = conform.rejects(lenient_classified(delivered_lines(spark, tables_dir)))
    return bad.groupBy("reject_reason").agg(
        F.count(F.lit(1)).cast("bigint").alias("records"),
        F.count_distinct("file_name").cast("bigint").alias("files"),
        F.min_by(F.struct("file_name", "line_no", "raw_line"), F.struct("file_name", "line_no")).alias("_first"),
    ).select("reject_reason", "records", "files", "_first.file_name", "_first.line_no", "_first.raw_line")


# Loads that write -------------------------------------------------------------


def write_lenient_load(
    wh: Warehouse, version: str, lines: DataFrame, max_errors: int | None
) -> dict[str, DataFrame]:
    """Classify all lines, check the reject limit, then write the tables of the load.

    Lines are classified once into the shared scratch folder. Only when at most
    `max_errors` of them are rejected are `staging`, `rejects` and
    `load_summary` written; a refused load leaves no folder in the warehouse.
    """
    spark = wh.spark
    checkpoint_dir(spark)
    classified = lenient_classified(lines).checkpoint(eager=True)
    counts = {r.status: r["count"] for r in classified.groupBy("status").count().collect()}
    rejected = counts.get(conform.REJECTED, 0)
    if max_errors is not None and rejected > max_errors:
        raise BadRecordsError(f"{rejected} records rejected, more than max_errors={max_errors}; nothing written")
    summary = spark.createDataFrame(
        [(s, int(counts.get(s, 0))) for s in (conform.LOADED, conform.REJECTED, conform.DISCARDED)],
        "status string, row_count bigint",
    )
    loaded = classified.filter(F.col("status") == conform.LOADED)
    wh.write(version, "staging", loaded, schema=table_schema("lenient", "staging"))
    return {
        "staging": loaded.select("file_name", "line_no", *STAGING_COLUMNS),
        "rejects": wh.write(version, "rejects", conform.rejects(classified)),
        "load_summary": wh.write(version, "load_summary", summary.coalesce(1)),
    }


def lenient_staging_load(
    spark: SparkSession, tables_dir: str, max_errors: int | None = DEFAULT_MAX_ERRORS, warehouse_dir: str | None = None
) -> DataFrame:
    """Load all delivered lines by position into lenient staging, as the bulk loader does.

    Writes staging, the rejected records with reasons, and the load summary.
    Fails, publishing nothing, when more than `max_errors` records are
    rejected (header lines count as rejects). Returns the staged rows.
    """
    wh = warehouse(spark, warehouse_dir)
    version = wh.new_version()
    out = write_lenient_load(wh, version, delivered_lines(spark, tables_dir), max_errors)
    wh.publish(version)
    return out["staging"].select(*STAGING_COLUMNS)


def lenient_staging_load_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lenient load with no reject limit: every record that fits is staged."""
    return lenient_staging_load(spark, tables_dir, max_errors=None)


def write_strict_load(wh: Warehouse, version: str, lines: DataFrame) -> DataFrame:
    """Check all records, then write strict staging to an unpublished version.

    When any record is bad the load fails before anything is written. Records
    are parsed once, into the shared scratch folder.
    """
    checkpoint_dir(wh.spark)
    classified = conform.classify_strict(scan_header(lines)).checkpoint(eager=True)
    bad = classified.filter(F.col("reject_reason").isNotNull()).count()
    if bad:
        raise BadRecordsError(f"{bad} bad records in the CSV exports; strict load refused, nothing written")
    return wh.write(version, "staging", classified, schema=table_schema("strict", "staging"))


def strict_staging_load(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load the CSV exports by header name into strict staging, all records or none."""
    wh = warehouse(spark, warehouse_dir)
    version = wh.new_version()
    staging = write_strict_load(wh, version, delivered_lines(spark, tables_dir))
    wh.publish(version)
    return staging


def dedup_staging_load(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Lenient load of the delivered files, skipping files that copy earlier files.

    Writes the skipped files (with the original each one copies) beside the
    staging table, and returns the staged rows with file_name and line_no.
    """
    lines = delivered_lines(spark, tables_dir)
    wh = warehouse(spark, warehouse_dir)
    version = wh.new_version()
    skipped = wh.write(version, "skipped_files", files.resent_files(lines).coalesce(1))
    kept = files.without_resent_files(lines, skipped)
    out = write_lenient_load(wh, version, kept, max_errors=None)
    wh.publish(version)
    return out["staging"]


def strict_file_intake(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Take delivered files in one by one under the strict rules, each whole or not at all.

    Writes the records of loaded files to strict staging and the bad records of
    refused files, verbatim with a reason, to `rejects`. Copies of other files
    are skipped. Returns one row per file: what became of it, its records, the
    bad ones and the amount staged from it.
    """
    lines = delivered_lines(spark, tables_dir)
    wh = warehouse(spark, warehouse_dir)
    version = wh.new_version()
    checkpoint_dir(spark)
    records = conform.classify_strict(scan_header(lines, keep_line=True)).checkpoint(eager=True)
    counts = records.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.count("reject_reason").alias("bad_records"),
        F.sum("total_amount").alias("_amount"),
    )
    copies = files.resent_files(lines).select("file_name", F.lit(True).alias("_copy"))
    delivered = lines.select("file_name").distinct().join(counts, "file_name", "left").join(copies, "file_name", "left")
    status = F.when(F.col("_copy"), "copy").when(F.col("bad_records") > 0, "refused").otherwise("loaded")
    intake = delivered.select(
        "file_name",
        status.alias("status"),
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        F.coalesce("bad_records", F.lit(0)).cast("bigint").alias("bad_records"),
        F.coalesce(F.when(status == "loaded", F.col("_amount")), F.lit(0)).cast("decimal(38,2)").alias("staged_amount"),
    )
    intake = wh.write(version, "file_intake", intake)
    loaded, refused = (intake.filter(F.col("status") == s).select("file_name") for s in ("loaded", "refused"))
    staged = lookup_join(records, loaded, "file_name", "left_semi")
    wh.write(version, "staging", staged, schema=table_schema("strict", "staging"))
    bad = lookup_join(records.filter(F.col("reject_reason").isNotNull()), refused, "file_name", "left_semi")
    wh.write(version, "rejects", bad.select("file_name", "line_no", "raw_line", "reject_reason"))
    wh.publish(version)
    return intake


__all__ = [
    "csv_scan_header",
    "csv_scan_positional",
    "date_text_variants",
    "dedup_staging_load",
    "file_layouts",
    "lenient_staging_load",
    "lenient_staging_load_all",
    "load_summary",
    "profile_differences",
    "resent_files",
    "staging_conform_lenient",
    "staging_conform_strict",
    "staging_rejects",
    "strict_file_intake",
    "strict_staging_load",
]


# Reference SQL for the delivery inventories, over the stored `pos_lines`
# table (runs unchanged on DuckDB); used by the tests.

FILE_LAYOUTS_SQL = r"""
WITH first AS (
  SELECT file_name, starts_with(line, chr(65279)) AS has_bom,
         regexp_replace(regexp_replace(line, '\r$', ''), '^' || chr(65279), '') AS header
  FROM pos_lines WHERE line_no = 1),
data AS (
  SELECT file_name, count(*) AS n FROM pos_lines
  WHERE line_no > 1 AND regexp_replace(line, '\r$', '') <> '' GROUP BY file_name)
SELECT header, count(*) AS file_count, count(*) FILTER (WHERE has_bom) AS bom_files,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS data_lines
FROM first LEFT JOIN data USING (file_name) GROUP BY header
"""

RESENT_FILES_SQL = """
WITH files AS (
  SELECT file_name, min(arrived_at) AS arrived_at, count(*) AS n,
         string_agg(CAST(line_no AS VARCHAR) || ':' || line, chr(10) ORDER BY line_no) AS body
  FROM pos_lines GROUP BY file_name),
ranked AS (
  SELECT file_name, arrived_at,
         first_value(file_name) OVER (PARTITION BY n, body ORDER BY arrived_at, file_name) AS original
  FROM files)
SELECT file_name, original, arrived_at FROM ranked WHERE file_name <> original
"""

REFERENCE_SQL = {"file_layouts": FILE_LAYOUTS_SQL, "resent_files": RESENT_FILES_SQL}


# The lenient record rules as plain SQL over `pos_lines` (runs unchanged on
# DuckDB): the quote-aware field split, the discard and reject rules, and the
# typed values of loaded records. The queries below select from it.
LENIENT_LINES_SQL = r"""
WITH cleaned AS (
  SELECT file_name, line_no,
         CASE WHEN line_no = 1 THEN regexp_replace(regexp_replace(line, '\r$', ''), '^' || chr(65279), '')
              ELSE regexp_replace(line, '\r$', '') END AS raw_line
  FROM pos_lines),
split AS (
  SELECT file_name, line_no, raw_line,
         regexp_extract_all(',' || raw_line, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1) AS raw
  FROM cleaned),
field_values AS (
  SELECT file_name, line_no, raw_line,
         list_transform(raw, lambda f: nullif(ltrim(CASE WHEN starts_with(f, '"')
              THEN replace(regexp_extract(f, '^"((?:[^"]|"")*)', 1), '""', '"')
                   || regexp_extract(f, '^"(?:[^"]|"")*"(.*)$', 1)
              ELSE f END, ' '), '')) AS v,
         list_bool_and(list_transform(raw, lambda f: NOT starts_with(f, '"')
              OR regexp_matches(f, '^"(?:[^"]|"")*"'))) AS quote_ok
  FROM split),
named AS (
  SELECT file_name, line_no, raw_line, v, quote_ok,
         v[1] AS transaction_id, v[2] AS transaction_date, v[3] AS customer_id, v[4] AS gender,
         v[5] AS age, v[6] AS product_category, v[7] AS quantity, v[8] AS price_per_unit, v[9] AS total_amount
  FROM field_values),
parsed AS (
  SELECT *,
         CASE WHEN regexp_matches(age, '^[+-]?[0-9]+$') THEN TRY_CAST(age AS BIGINT) END AS v_age,
         CASE WHEN regexp_matches(quantity, '^[+-]?[0-9]+$') THEN TRY_CAST(quantity AS BIGINT) END AS v_quantity,
         CASE WHEN regexp_matches(price_per_unit, '^[+-]?[0-9]+(\.[0-9]+)?$')
              THEN TRY_CAST(price_per_unit AS DECIMAL(10,2)) END AS v_price,
         CASE WHEN regexp_matches(total_amount, '^[+-]?[0-9]+(\.[0-9]+)?$')
              THEN TRY_CAST(total_amount AS DECIMAL(12,2)) END AS v_total
  FROM named),
lenient_lines AS (
  SELECT *,
         CASE WHEN transaction_id IS NULL AND transaction_date IS NULL AND customer_id IS NULL AND gender IS NULL
                   AND age IS NULL AND product_category IS NULL AND quantity IS NULL
                   AND price_per_unit IS NULL AND total_amount IS NULL THEN 'discarded'
              WHEN NOT quote_ok
                   OR coalesce(age IS NOT NULL AND v_age IS NULL, false)
                   OR coalesce(quantity IS NOT NULL AND v_quantity IS NULL, false)
                   OR coalesce(price_per_unit IS NOT NULL AND v_price IS NULL, false)
                   OR coalesce(total_amount IS NOT NULL AND v_total IS NULL, false)
                   OR coalesce(strlen(transaction_id) > 50, false) OR coalesce(strlen(transaction_date) > 50, false)
                   OR coalesce(strlen(customer_id) > 50, false) OR coalesce(strlen(gender) > 10, false)
                   OR coalesce(strlen(product_category) > 100, false) THEN 'rejected'
              ELSE 'loaded' END AS status
  FROM parsed)
"""

CSV_SCAN_POSITIONAL_SQL = LENIENT_LINES_SQL + """
SELECT file_name, line_no, raw_line, transaction_id AS f1, transaction_date AS f2, customer_id AS f3, gender AS f4,
       age AS f5, product_category AS f6, quantity AS f7, price_per_unit AS f8, total_amount AS f9,
       CAST(len(v) AS INTEGER) AS field_count, quote_ok
FROM lenient_lines
"""

LOAD_SUMMARY_SQL = LENIENT_LINES_SQL + """
SELECT s.status, count(l.status) AS row_count
FROM (VALUES ('loaded'), ('rejected'), ('discarded')) AS s(status)
LEFT JOIN lenient_lines l ON l.status = s.status
GROUP BY s.status
"""

LENIENT_STAGING_LOAD_SQL = LENIENT_LINES_SQL + """
SELECT transaction_id, transaction_date, customer_id, gender, v_age AS age, product_category,
       v_quantity AS quantity, v_price AS price_per_unit, v_total AS total_amount
FROM lenient_lines WHERE status = 'loaded'
"""

DATE_TEXT_VARIANTS_SQL = LENIENT_LINES_SQL + r""",
dated AS (
  SELECT transaction_date AS text,
         CAST(TRY_STRPTIME(transaction_date, '%Y-%m-%d') AS DATE) AS full_date
  FROM lenient_lines
  WHERE status = 'loaded' AND regexp_matches(transaction_date, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$'))
SELECT full_date, count(DISTINCT text) AS spellings, count(*) AS row_count
FROM dated WHERE full_date IS NOT NULL
GROUP BY full_date HAVING count(DISTINCT text) >= 2
"""

DEDUP_STAGING_LOAD_SQL = LENIENT_LINES_SQL + """,
files AS (
  SELECT file_name, min(arrived_at) AS arrived_at, count(*) AS n,
         string_agg(CAST(line_no AS VARCHAR) || ':' || line, chr(10) ORDER BY line_no) AS body
  FROM pos_lines GROUP BY file_name),
ranked AS (
  SELECT file_name, first_value(file_name) OVER (PARTITION BY n, body ORDER BY arrived_at, file_name) AS original
  FROM files)
SELECT file_name, line_no, transaction_id, transaction_date, customer_id, gender, v_age AS age, product_category,
       v_quantity AS quantity, v_price AS price_per_unit, v_total AS total_amount
FROM lenient_lines
WHERE status = 'loaded' AND file_name IN (SELECT file_name FROM ranked WHERE file_name = original)
"""

REFERENCE_SQL.update(
    {
        "csv_scan_positional": CSV_SCAN_POSITIONAL_SQL,
        "load_summary": LOAD_SUMMARY_SQL,
        "lenient_staging_load": LENIENT_STAGING_LOAD_SQL,
        "date_text_variants": DATE_TEXT_VARIANTS_SQL,
        "dedup_staging_load": DEDUP_STAGING_LOAD_SQL,
    }
)


# Header binding and the strict record rules as plain SQL over `pos_lines`
# (runs unchanged on DuckDB). Fields keep their leading blanks here.
HEADER_BOUND_SQL = r"""
WITH cleaned AS (
  SELECT file_name, line_no,
         CASE WHEN line_no = 1 THEN regexp_replace(regexp_replace(line, '\r$', ''), '^' || chr(65279), '')
              ELSE regexp_replace(line, '\r$', '') END AS text
  FROM pos_lines),
split AS (
  SELECT file_name, line_no, text,
         regexp_extract_all(',' || text, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1) AS raw
  FROM cleaned),
field_values AS (
  SELECT file_name, line_no, text,
         list_transform(raw, lambda f: nullif(CASE WHEN starts_with(f, '"')
              THEN replace(regexp_extract(f, '^"((?:[^"]|"")*)', 1), '""', '"')
                   || regexp_extract(f, '^"(?:[^"]|"")*"(.*)$', 1)
              ELSE f END, '')) AS v,
         list_bool_and(list_transform(raw, lambda f: NOT starts_with(f, '"')
              OR regexp_matches(f, '^"(?:[^"]|"")*"'))) AS quote_ok
  FROM split),
headers AS (
  SELECT file_name, v AS names FROM field_values WHERE line_no = 1),
bound AS (
  SELECT r.file_name, r.line_no, r.v, h.names,
         coalesce(r.quote_ok AND len(r.v) >= len(h.names), false) AS complete,
         coalesce(list_position(h.names, 'Transaction ID'), 0) AS p1,
         coalesce(list_position(h.names, 'Date'), 0) AS p2,
         coalesce(list_position(h.names, 'Customer ID'), 0) AS p3,
         coalesce(list_position(h.names, 'Gender'), 0) AS p4,
         coalesce(list_position(h.names, 'Age'), 0) AS p5,
         coalesce(list_position(h.names, 'Product Category'), 0) AS p6,
         coalesce(list_position(h.names, 'Quantity'), 0) AS p7,
         coalesce(list_position(h.names, 'Price per Unit'), 0) AS p8,
         coalesce(list_position(h.names, 'Total Amount'), 0) AS p9
  FROM field_values r LEFT JOIN headers h USING (file_name)
  WHERE r.line_no > 1 AND r.text <> ''),
header_bound AS (
  SELECT file_name, line_no, complete,
         CASE WHEN p1 > 0 THEN v[p1] END AS transaction_id,
         CASE WHEN p2 > 0 THEN v[p2] END AS transaction_date,
         CASE WHEN p3 > 0 THEN v[p3] END AS customer_id,
         CASE WHEN p4 > 0 THEN v[p4] END AS gender,
         CASE WHEN p5 > 0 THEN v[p5] END AS age,
         CASE WHEN p6 > 0 THEN v[p6] END AS product_category,
         CASE WHEN p7 > 0 THEN v[p7] END AS quantity,
         CASE WHEN p8 > 0 THEN v[p8] END AS price_per_unit,
         CASE WHEN p9 > 0 THEN v[p9] END AS total_amount
  FROM bound),
strict_checked AS (
  SELECT *,
         complete
         AND regexp_matches(coalesce(transaction_date, ''), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$')
         AND TRY_STRPTIME(transaction_date, '%Y-%m-%d') IS NOT NULL
         AND coalesce(regexp_matches(age, '^[+-]?[0-9]+$') AND TRY_CAST(age AS BIGINT) IS NOT NULL, false)
         AND coalesce(regexp_matches(quantity, '^[+-]?[0-9]+$') AND TRY_CAST(quantity AS BIGINT) IS NOT NULL, false)
         AND coalesce(regexp_matches(price_per_unit, '^[+-]?[0-9]+(\.[0-9]+)?$')
                      AND TRY_CAST(price_per_unit AS DECIMAL(10,2)) IS NOT NULL, false)
         AND coalesce(regexp_matches(total_amount, '^[+-]?[0-9]+(\.[0-9]+)?$')
                      AND TRY_CAST(total_amount AS DECIMAL(10,2)) IS NOT NULL, false)
         AND coalesce(strlen(transaction_id) <= 50, true) AND coalesce(strlen(customer_id) <= 50, true)
         AND coalesce(strlen(product_category) <= 50, true) AND coalesce(strlen(gender) <= 10, true)
         AS strict_ok
  FROM header_bound)
"""

CSV_SCAN_HEADER_SQL = HEADER_BOUND_SQL + """
SELECT file_name, line_no, transaction_id, transaction_date, customer_id, gender, age, product_category,
       quantity, price_per_unit, total_amount, complete
FROM header_bound
"""

PROFILE_DIFFERENCES_SQL = HEADER_BOUND_SQL + """
SELECT s.file_name, s.line_no, s.strict_ok, l.status = 'loaded' AS lenient_ok
FROM strict_checked s JOIN (""" + LENIENT_LINES_SQL + """
SELECT file_name, line_no, status FROM lenient_lines) l USING (file_name, line_no)
WHERE s.strict_ok <> (l.status = 'loaded')
"""

REFERENCE_SQL.update({"csv_scan_header": CSV_SCAN_HEADER_SQL, "profile_differences": PROFILE_DIFFERENCES_SQL})
