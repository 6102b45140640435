"""Delivery-level operators: header layouts and files delivered twice.

A file is the set of lines sharing file_name. Per-file facts are computed
with order-independent aggregates (counts, XOR of line hashes), so one very
large file is combined map-side across many tasks instead of being gathered
into one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starkiln.functions.text import strip_line_end
from starkiln.operators.lookup import lookup_join
from starkiln.sources.csv_lines import file_headers


def file_layouts(lines: DataFrame) -> DataFrame:
    """One row per distinct header text: files, files with a BOM, data lines."""
    headers = file_headers(lines).select("file_name", "header", "has_bom")
    data_lines = (
        lines.filter((F.col("line_no") > 1) & (strip_line_end(F.col("line")) != ""))
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("_data"))
    )
    per_file = headers.join(data_lines, "file_name", "left")
    return per_file.groupBy("header").agg(
        F.count(F.lit(1)).cast("bigint").alias("file_count"),
        F.count_if("has_bom").cast("bigint").alias("bom_files"),
        F.coalesce(F.sum("_data"), F.lit(0)).cast("bigint").alias("data_lines"),
    )


def file_fingerprints(lines: DataFrame) -> DataFrame:
    """Per file: arrival time, line count and two independent content hashes.

    Hashes are XORs of 64-bit hashes of (line_no, line), so they do not depend
    on row order and equal files get equal fingerprints.
    """
    return lines.groupBy("file_name").agg(
        F.min("arrived_at").alias("arrived_at"),
        F.count(F.lit(1)).alias("line_count"),
        F.bit_xor(F.xxhash64("line_no", "line")).alias("_h1"),
        F.bit_xor(F.xxhash64("line", "line_no", F.lit("x"))).alias("_h2"),
    )


def resent_files(lines: DataFrame) -> DataFrame:
    """Files whose lines equal those of an earlier-arrived file, with that original.

    Candidate copies share a fingerprint; the original of each group is the
    earliest arrival (ties: smallest file_name). Each candidate is then
    verified line by line against its original only, so work stays linear in
    the number of lines, and a hash collision can never report a false copy.
    """
    prints = file_fingerprints(lines)
    group = Window.partitionBy("line_count", "_h1", "_h2").orderBy("arrived_at", "file_name")
    ranked = prints.withColumn("original", F.first("file_name").over(group)).filter(
        F.col("file_name") != F.col("original")
    )
    # One row per candidate copy: small, and read by two lookups below.
    candidates = ranked.select("file_name", "original", "arrived_at", "line_count").checkpoint(eager=True)

    copy_lines = lookup_join(
        lines.select("file_name", "line_no", "line"), candidates.select("file_name", "original"), "file_name"
    )
    originals = lookup_join(
        lines.select(F.col("file_name").alias("original"), "line_no", F.col("line").alias("_original_line")),
        candidates.select("original").distinct(),
        "original",
        "left_semi",
    )
    compared = copy_lines.join(originals, ["original", "line_no"], "left")
    mismatches = compared.groupBy("file_name").agg(
        F.count_if(~F.coalesce(F.col("line") == F.col("_original_line"), F.lit(False))).alias("_bad"),
    )
    verified = candidates.join(mismatches, "file_name").filter(F.col("_bad") == 0)
    return verified.select("file_name", "original", "arrived_at")


def without_resent_files(lines: DataFrame, resent: DataFrame) -> DataFrame:
    """Lines of every file that is not a copy of an earlier file."""
    return lookup_join(lines, resent.select("file_name"), "file_name", "left_anti")
