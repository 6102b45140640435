"""A folder of warehouse tables stored as Parquet.

Full refreshes write every table of a build into a new version folder and
publish the version only after the last table is written, so a failed or
rejected build never replaces the tables readers see. Incremental jobs
append new files to the current tables: stored rows are never rewritten.

Layout::

    <root>/_published/         one row per publication; the latest one counts
    <root>/<version>/<table>/  Parquet files of one table
    <root>/<version>/<table>.batches/  rows appended later, a folder per batch
    <root>/_runs/<job>/        small run-state tables (e.g. load watermarks)
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # Versions -----------------------------------------------------------------

    def new_version(self) -> str:
        return f"v{int(time.time() * 1000):d}-{uuid.uuid4().hex[:8]}"

    def path(self, name: str, version: str | None = None) -> str:
        version = version or self.current_version()
        if version is None:
            raise FileNotFoundError(f"no published version under {self.root}")
        return f"{self.root}/{version}/{name}"

    def _last_publication(self) -> tuple[int, str | None]:
        try:
            published = self.spark.read.parquet(f"{self.root}/_published")
        except AnalysisException:
            return 0, None
        rows = published.orderBy(F.desc("number"), F.desc("version")).take(1)
        return (rows[0].number, rows[0].version) if rows else (0, None)

    def current_version(self) -> str | None:
        return self._last_publication()[1]

    def publish(self, version: str) -> None:
        """Make `version` the one readers see.

        A new row is added and nothing is removed, so a crash at any point
        leaves either the version before or the new one published.
        """
        row = [(self._last_publication()[0] + 1, version)]
        self.spark.createDataFrame(row, "number bigint, version string").coalesce(1).write.mode("append").parquet(
            f"{self.root}/_published"
        )

    # Tables -------------------------------------------------------------------

    def write(
        self,
        version: str,
        name: str,
        df: DataFrame,
        partition_by: list[str] | None = None,
        schema: StructType | None = None,
    ) -> DataFrame:
        """Write one table of a version and return it read back from storage.

        With a declared `schema`, columns are taken by name, in its order and
        cast to its types (an insert by column name into a typed table).
        """
        if schema is not None:
            df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name, version))
        return self.spark.read.parquet(self.path(name, version))

    def table(self, name: str, version: str | None = None, without_batch: int | None = None) -> DataFrame:
        """A table with all its batches, or all but one."""
        stored, batches = self.spark.read.parquet(self.path(name, version)), self.batches(name, version)
        if batches is None:
            return stored
        if without_batch is not None:
            batches = batches.filter(F.col("batch") != without_batch)
        return stored.unionByName(batches.drop("batch"))

    def batches(self, name: str, version: str | None = None) -> DataFrame | None:
        """The rows added to a table in batches, with their `batch` number; None if there are none."""
        try:
            return self.spark.read.parquet(f"{self.path(name, version)}.batches")
        except AnalysisException:
            return None

    def write_batch(self, name: str, df: DataFrame, batch: int) -> None:
        """Add rows as a numbered batch; writing the same batch again replaces it."""
        df.write.mode("overwrite").parquet(f"{self.path(name)}.batches/batch={batch}")

    def has_table(self, name: str) -> bool:
        if self.current_version() is None:
            return False
        try:
            self.table(name).schema
        except AnalysisException:
            return False
        return True

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table of the published version."""
        df.write.mode("append").parquet(self.path(name))

    def seed(self, tables: dict[str, DataFrame]) -> str:
        """Publish a first version holding copies of the given tables."""
        version = self.new_version()
        for name, df in tables.items():
            self.write(version, name, df)
        self.publish(version)
        return version

    # Run state ----------------------------------------------------------------

    def record_run(self, job: str, values: dict) -> None:
        """Append one row of run state (e.g. the load watermark reached)."""
        schema = ", ".join(f"{k} {_spark_type(v)}" for k, v in values.items())
        df = self.spark.createDataFrame([tuple(values.values())], schema).withColumn(
            "recorded_at", F.current_timestamp()
        )
        df.coalesce(1).write.mode("append").parquet(f"{self.root}/_runs/{job}")

    def runs(self, job: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.root}/_runs/{job}")
        except AnalysisException:
            return None


def _spark_type(value) -> str:
    import datetime

    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, int):
        return "bigint"
    if isinstance(value, float):
        return "double"
    if isinstance(value, datetime.datetime):
        return "timestamp"
    if isinstance(value, datetime.date):
        return "date"
    return "string"
