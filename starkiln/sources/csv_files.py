"""Delivered CSV files as lines: (file_name, line_no, arrived_at, line).

This is the layout the CSV scanners read. Spark's text source splits large
files into byte ranges read by different tasks, so line numbers are rebuilt
without gathering a file anywhere: each split's rows are numbered by their
position in the split, and each split is offset by the lines of the splits
before it in the same file (one small row per split). `arrived_at` is the
file's modification time. Spark's text reader drops a leading UTF-8 byte
order mark, so lines read this way never carry one (the scanners strip it
anyway; only a BOM inventory needs the stored lines).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starkiln.operators.lookup import lookup_join
from starkiln.session import checkpoint_dir

_POSITION_BITS = 33
_LISTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _text_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines at `path`. Each listing task takes many folders: starting one costs more than listing a folder."""
    before = spark.conf.get(_LISTING)
    spark.conf.set(_LISTING, min(int(before), 4 * spark.sparkContext.defaultParallelism))
    try:
        # Lines end at \n alone, so a CRLF file keeps its \r for the scanners to remove.
        return spark.read.text(path, lineSep="\n")
    finally:
        spark.conf.set(_LISTING, before)


def read_delivered_files(spark: SparkSession, path: str) -> DataFrame:
    """Read every line of the CSV files at `path` (a file, folder or glob)."""
    position_mask = (1 << _POSITION_BITS) - 1
    raw = _text_lines(spark, path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.monotonically_increasing_id().bitwiseAND(F.lit(position_mask)).alias("_pos"),
        F.col("value").alias("line"),
    )
    # Stored once: how files are split depends on settings and on the number
    # of cores, and both sides of the join below must come from one scan.
    checkpoint_dir(spark)
    raw = raw.checkpoint(eager=True)
    # A split lies inside one task, so its rows are contiguous there and in
    # file order; one row per split: its first position and its line count.
    splits = raw.groupBy("file_name", "_block").agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_lines")
    )
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "file_name", "_block", "_first", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_offset")
    ).checkpoint(eager=True)
    numbered = lookup_join(raw, offsets, ["file_name", "_block"])
    return numbered.select(
        "file_name",
        (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("bigint").alias("line_no"),
        "arrived_at",
        "line",
    )
