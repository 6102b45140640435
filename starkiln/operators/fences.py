"""Plan shaping helpers.

`computed_once` keeps Catalyst from copying expensive column expressions
into filters placed after them. Predicate pushdown moves a filter below the
projection that defines its columns by substituting their expressions, which
for the CSV rules means re-running every regular expression inside the
filter. Passing the rows through a one-element `inline` (a Generate node)
stops the substitution: the filter stays above and reads computed columns.

`spread` gives CPU-heavy row work enough tasks when the input arrives in
fewer splits than the cluster has cores (for example one large file). Inputs
that already have enough splits are left alone, so large tables pay nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def computed_once(df: DataFrame) -> DataFrame:
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def spread(df: DataFrame) -> DataFrame:
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df
