"""Exactly-once micro-batch outputs and state for `foreachBatch` jobs.

Structured Streaming gives every micro-batch an id that stays the same when
the batch is replayed after a restart (the offsets are logged before the
batch runs). Each output and state table of a job is a folder partitioned by
that id: batch n overwrites exactly `<table>/batch_id=n`, so a replay
rewrites its own rows and never duplicates them, and the state a batch
starts from is every partition with a smaller id, which a replay sees
unchanged.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


class BatchLedger:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def write(self, table: str, batch_id: int, df: DataFrame, partition_by: list[str] | None = None) -> None:
        """Write (or on replay, rewrite) the rows of one batch."""
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.path(table)}/batch_id={batch_id}")

    def read(self, table: str, schema: StructType) -> DataFrame:
        """All committed rows of a table (without the batch_id column)."""
        try:
            return self.spark.read.schema(_with_batch(schema)).parquet(self.path(table)).drop("batch_id")
        except AnalysisException:
            return self.spark.createDataFrame([], schema)

    def before(self, table: str, batch_id: int, schema: StructType) -> DataFrame:
        """Rows written by batches with a smaller id: the state batch `batch_id` starts from."""
        try:
            rows = self.spark.read.schema(_with_batch(schema)).parquet(self.path(table))
        except AnalysisException:
            return self.spark.createDataFrame([], schema)
        return rows.filter(F.col("batch_id") < batch_id).drop("batch_id")

    def only(self, table: str, batch_id: int, schema: StructType) -> DataFrame:
        """Rows written by one batch."""
        rows = self.spark.read.schema(_with_batch(schema)).parquet(self.path(table))
        return rows.filter(F.col("batch_id") == batch_id).drop("batch_id")


def _with_batch(schema: StructType) -> StructType:
    return StructType(list(schema.fields) + [StructField("batch_id", LongType())])
