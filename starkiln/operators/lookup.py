"""Joins against lookup tables whose size is checked before broadcasting.

A lookup side is broadcast only after counting it: at or below the row limit
every task gets a copy and the large side is never shuffled; above it the
join is Spark's shuffle join. `split_hot_keys_join` additionally routes keys
that hold a large share of the big side (a shared walk-in customer id) around
the shuffle, so no single task receives all rows of one key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_BROADCAST_ROWS = 2_000_000
_CONF_KEY = "starkiln.broadcast.maxRows"


def max_broadcast_rows(df: DataFrame) -> int:
    value = df.sparkSession.conf.get(_CONF_KEY, None)
    return int(value) if value else DEFAULT_MAX_BROADCAST_ROWS


def broadcast_if_small(lookup: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Return the lookup marked for broadcast when it has at most `max_rows` rows."""
    limit = max_broadcast_rows(lookup) if max_rows is None else max_rows
    return F.broadcast(lookup) if lookup.count() <= limit else lookup


def lookup_join(big: DataFrame, lookup: DataFrame, on, how: str = "inner", max_rows: int | None = None) -> DataFrame:
    """Join `big` to `lookup`, broadcasting the lookup only when its size allows."""
    return big.join(broadcast_if_small(lookup, max_rows), on=on, how=how)


def hot_keys(big: DataFrame, key: str, share: float) -> DataFrame:
    """Non-NULL keys holding at least `share` of the rows of `big`.

    Counts are combined map-side, so a hot key costs one partial count per
    task, and materialised once so the total comes from them rather than from
    a second scan. At most 1 / share keys can qualify, which bounds the result.
    """
    counts = big.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).checkpoint(eager=True)
    total = counts.agg(F.sum("_rows")).scalar()
    return counts.filter(F.col(key).isNotNull() & (F.col("_rows") >= F.lit(share) * total)).select(key)


def split_hot_keys_join(
    big: DataFrame,
    lookup: DataFrame,
    key: str,
    hot_share: float = 0.01,
    max_rows: int | None = None,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join on `key` that stays balanced when a few keys dominate `big`.

    A small lookup is simply broadcast. Otherwise keys holding at least
    `hot_share` of the big side are found first; their rows join a broadcast
    of just their lookup rows (checked for size), and every other key takes
    the ordinary shuffle join. The two parts are disjoint by key, so their
    union is exactly the join.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"unsupported join type {how!r}")
    limit = max_broadcast_rows(lookup) if max_rows is None else max_rows
    if lookup.count() <= limit:
        return big.join(F.broadcast(lookup), key, how)
    return join_in_two_parts(big, lookup, key, hot_keys(big, key, hot_share).checkpoint(eager=True), limit, how)


def join_in_two_parts(
    big: DataFrame, lookup: DataFrame, key: str, hot: DataFrame, max_rows: int | None = None, how: str = "inner"
) -> DataFrame:
    """The join on `key`, with the rows of the few `hot` keys kept out of the shuffle."""
    limit = max_broadcast_rows(lookup) if max_rows is None else max_rows
    hot = F.broadcast(hot)
    hot_part = big.join(hot, key, "left_semi").join(
        broadcast_if_small(lookup.join(hot, key, "left_semi"), limit), key, how
    )
    cold_part = big.join(hot, key, "left_anti").join(lookup.join(hot, key, "left_anti"), key, how)
    return hot_part.unionByName(cold_part)
