"""Files that repeat part of an earlier file.

Records are compared as text, without the line end. Files that hold the same
record are gathered per record, and records held by the same files are counted
together, so a re-export costs one row per set of files, not one per record and
pair. Records common to very many files (`common_files`) are kept out of this:
two files that share only such records can only be reported when these make up
enough of the later file, and only then are they compared through them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkiln.functions.text import strip_line_end
from starkiln.operators.files import resent_files
from starkiln.operators.lookup import lookup_join

COMMON_FILES = 500


def file_records(lines: DataFrame) -> DataFrame:
    """(file_name, record): the distinct data records of every file; headers and empty records left out."""
    record = strip_line_end(F.col("line"))
    rows = lines.filter("line_no > 1").select("file_name", record.alias("record"))
    return rows.filter(~F.col("record").rlike("^,*$")).distinct()


def partial_resends(lines: DataFrame, min_share: float = 0.1, common_files: int = COMMON_FILES) -> DataFrame:
    """(file_name, earlier_file, records, shared_records, share) of files that repeat at least `min_share` of an earlier one's records.

    Whole copies, as `resent_files` finds them, are left out.
    """
    order = lines.groupBy("file_name").agg(F.min("arrived_at").alias("arrived_at"))
    records = file_records(lines).checkpoint(eager=True)
    spread = records.groupBy("record").agg(F.count(F.lit(1)).alias("_files")).filter("_files > 1").checkpoint(eager=True)
    rare = records.join(spread.filter(F.col("_files") <= common_files), "record")
    common = records.join(spread.filter(F.col("_files") > common_files), "record").select("file_name", "record").checkpoint(eager=True)
    has_common = not common.isEmpty()

    files = records.groupBy("file_name").agg(F.count(F.lit(1)).alias("records")).join(order, "file_name")
    if has_common:
        files = files.join(common.groupBy("file_name").agg(F.count(F.lit(1)).alias("_common")), "file_name", "left")
    else:
        files = files.withColumn("_common", F.lit(0))
    files = files.withColumn("_common", F.coalesce("_common", F.lit(0))).checkpoint(eager=True)
    later = files.select("file_name", "records", "_common", F.struct("arrived_at", "file_name").alias("_at"))
    earlier = files.select(F.col("file_name").alias("earlier_file"), F.struct("arrived_at", "file_name").alias("_before"))

    together = rare.groupBy("record").agg(F.sort_array(F.collect_list("file_name")).alias("files"))
    together = together.groupBy("files").agg(F.count(F.lit(1)).alias("_shared"))
    pairs = together.select("_shared", "files", F.explode("files").alias("file_name")).select("_shared", "file_name", F.explode("files").alias("earlier_file"))
    pairs = pairs.filter("file_name != earlier_file").groupBy("file_name", "earlier_file").agg(F.sum("_shared").alias("shared_records"))

    def in_order(found: DataFrame) -> DataFrame:
        return lookup_join(lookup_join(found, later, "file_name"), earlier, "earlier_file").filter("_before < _at")

    pairs = in_order(pairs)
    if has_common:
        other = common.select(F.col("file_name").alias("earlier_file"), "record")
        enough = F.col("_common") >= min_share * F.col("records")
        through = common.join(later.filter(enough).select("file_name"), "file_name").join(other, "record").filter("file_name != earlier_file")
        through = in_order(through.select("file_name", "earlier_file").distinct().withColumn("shared_records", F.lit(0).cast("bigint")))
        pairs = pairs.filter(F.col("shared_records") + F.col("_common") >= min_share * F.col("records"))
        pairs = pairs.unionByName(through).groupBy("file_name", "earlier_file", "records").agg(F.max("shared_records").alias("shared_records")).checkpoint(eager=True)
        both = pairs.select("file_name", "earlier_file").join(common, "file_name").join(other, ["earlier_file", "record"])
        both = both.groupBy("file_name", "earlier_file").agg(F.count(F.lit(1)).alias("_also"))
        pairs = pairs.join(both, ["file_name", "earlier_file"], "left").withColumn("shared_records", F.col("shared_records") + F.coalesce("_also", F.lit(0)))
    pairs = pairs.filter(F.col("shared_records") >= min_share * F.col("records"))

    copies = resent_files(lines).select("file_name", "original").checkpoint(eager=True)
    pairs = lookup_join(pairs, copies.withColumnRenamed("original", "_a"), "file_name", "left")
    pairs = lookup_join(pairs, copies.select(F.col("file_name").alias("earlier_file"), F.col("original").alias("_b")), "earlier_file", "left")
    pairs = pairs.filter(F.coalesce("_a", "file_name") != F.coalesce("_b", "earlier_file"))
    return pairs.select("file_name", "earlier_file", "records", "shared_records", (F.col("shared_records") / F.col("records")).alias("share"))
