"""One weighted sample that answers sums under any later filter.

Every row gets a priority: its amount, divided by a random number between 0 and
1 that depends only on a seed and the row's place. The rows of highest priority
form the sample. A row stands for its own amount or, if that is smaller, for the
highest priority left out; sums over the sample are then right on average.
Tasks keep only their own best rows, so the table is read once and not shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def priority_sample(rows: DataFrame, amount_col: str, size: int, place: list[Column], seed: int = 1) -> DataFrame:
    """`size` rows with `represents`, the amount each stands for; all rows if there are no more.

    `place` tells rows apart, repeated ones included, in the same way on every
    run. Rows whose amount is 0 or NULL are never drawn. `size` rows pass
    through the driver.
    """
    amount = F.col(amount_col).cast("double")
    drawn = (F.pmod(F.xxhash64(F.lit(seed), *place), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    ranked = rows.filter(F.col(amount_col) != 0).withColumns({"_priority": F.abs(amount) / drawn, "_drawn": drawn})
    best = ranked.orderBy(F.col("_priority").desc(), "_drawn").limit(size + 1).checkpoint(eager=True)
    count, left_out = best.agg(F.count(F.lit(1)), F.min("_priority")).first()
    if count <= size:
        return best.select(*rows.columns, amount.alias("represents"))
    stands_for = F.signum(amount) * F.greatest(F.abs(amount), F.lit(left_out))
    return best.orderBy(F.col("_priority").desc(), "_drawn").limit(size).select(*rows.columns, stands_for.alias("represents"))
