"""Shared helpers for the jobs: reading input tables, output folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starkiln.operators.checks import row_counts
from starkiln.session import scratch_path
from starkiln.sources.tables import read_table
from starkiln.sources.warehouse import Warehouse


class BadRecordsError(ValueError):
    """The input holds records the load rules refuse; nothing was published."""


def reader(spark: SparkSession, tables_dir: str):
    """A function that reads one named input table of `tables_dir`."""

    def read(name: str) -> DataFrame:
        return read_table(spark, tables_dir, name)

    return read


def warehouse(spark: SparkSession, warehouse_dir: str | None, label: str = "warehouse") -> Warehouse:
    """The warehouse at `warehouse_dir`, or a new one in the shared checkpoint folder."""
    return Warehouse(spark, warehouse_dir or scratch_path(spark, label))


def count_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) of written tables, as one DataFrame."""
    return row_counts(tables)
