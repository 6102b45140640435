"""Near-duplicate embeddings: all pairs of vectors with a high cosine similarity.

Two unit vectors with cosine c are sqrt(2 - 2c) apart. After a fixed random
rotation the vectors are cut into blocks of few dimensions. If two vectors are
within a squared distance, then in at least one block they are within the
block's proportional part of it. Each block is searched on its own: vectors are
dealt to slabs along the block's first coordinate, at least as wide as the
block's distance, so that close vectors share a slab or lie in neighbouring
ones. Tasks compare blocks by matrix products, and check what passes by the
cosine of the whole vectors in double precision. A pair that passes in several
blocks counts in the first of them, so no list of pairs is ever built: tasks
return, per vector, how many others it links to, and enough links to connect.

Equal vectors are compared once and count as often as they occur. Slabs with
many vectors are split, and each pair of parts is compared in its own task.

Vectors that are null, zero, or hold null or non-finite components link with
nothing; neither do vectors of different length. Null ids are returned as they
are, without a component.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkiln.llm.components import connected_components, forest
from starkiln.operators.lookup import lookup_join
from starkiln.session import checkpoint_dir

BLOCK_DIMENSIONS = 16
PART_VECTORS = 40_000
_TILE = 2048


@lru_cache(maxsize=4)
def rotation(dimensions: int) -> np.ndarray:
    """A fixed random rotation."""
    return np.linalg.qr(np.random.default_rng(17).normal(size=(dimensions, dimensions)))[0]


def block_edges(dimensions: int) -> np.ndarray:
    return np.linspace(0, dimensions, max(1, round(dimensions / BLOCK_DIMENSIONS)) + 1).astype(int)


def _unit(vectors: np.ndarray) -> np.ndarray:
    # Scaling by the largest component first keeps squares in range.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _slabs(vectors: DataFrame, distance: float) -> DataFrame:
    """Each vector once per block in its slab, and once as a guest of the slab below."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.array([len(v) for v in batch.column(2)], int)
            for size in np.unique(lengths).tolist():
                rows = np.flatnonzero(lengths == size)
                part = batch.take(pa.array(rows))
                raw = part.column(2).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
                turned = _unit(raw) @ rotation(size)
                packed = pa.array([v.tobytes() for v in raw], pa.binary())
                edges = block_edges(size)
                for block, (low, high) in enumerate(zip(edges[:-1], edges[1:])):
                    width = np.sqrt(distance * (high - low) / size) * (1 + 1e-9)
                    slab = np.floor(turned[:, low] / width).astype(np.int64)
                    for guest in (0, 1):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(rows), x)) for x in (size, block)] + [pa.array(slab - guest), pa.array(np.full(len(rows), guest)), part.column(0), part.column(1), packed],
                            names=["size", "block", "slab", "guest", "id", "copies", "vector"],
                        )

    return vectors.select("id", "copies", "embedding").mapInArrow(
        deal, "size bigint, block bigint, slab bigint, guest bigint, id bigint, copies bigint, vector binary"
    )


def compare_parts(left: np.ndarray, right: np.ndarray, same: bool, block: int, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (left, right) of linked pairs whose first close block is `block`.

    With `same`, both sides are one set and each pair is returned once.
    """
    if not len(left) or not len(right):
        return
    size = left.shape[1]
    edges, distance = block_edges(size), 2 - 2 * cosine
    shares = distance * np.diff(edges) / size * (1 + 1e-9) + 1e-12
    unit_left, unit_right = _unit(left), _unit(right)
    turned_left, turned_right = unit_left @ rotation(size), unit_right @ rotation(size)
    part = slice(edges[block], edges[block + 1])
    a, b = turned_left[:, part].astype(np.float32), turned_right[:, part].astype(np.float32)
    norm_a, norm_b = (a * a).sum(axis=1), (b * b).sum(axis=1)
    for i in range(0, len(a), _TILE):
        for j in range(i if same else 0, len(b), _TILE):
            gap = norm_a[i : i + _TILE, None] + norm_b[None, j : j + _TILE] - 2 * (a[i : i + _TILE] @ b[j : j + _TILE].T)
            x, y = np.nonzero(gap <= np.float32(shares[block] + 1e-5))
            x, y = x + i, y + j
            if same:
                x, y = x[x < y], y[x < y]
            for k in range(0, len(x), 1 << 16):
                p, q = x[k : k + (1 << 16)], y[k : k + (1 << 16)]
                close = np.add.reduceat((turned_left[p] - turned_right[q]) ** 2, edges[:-1], axis=1) <= shares
                linked = (close.argmax(axis=1) == block) & close[:, block] & (np.einsum("ij,ij->i", unit_left[p], unit_right[q]) >= cosine)
                yield p[linked], q[linked]


def _compare(cosine: float):
    def compare(table: pa.Table) -> pa.Table:
        ids, copies = table["id"].to_numpy(), table["copies"].to_numpy()
        guest, part = table["guest"].to_numpy() == 1, table["part"].to_numpy()
        block, low, high = (table[c][0].as_py() for c in ("block", "low", "high"))
        vectors = np.frombuffer(b"".join(table["vector"].to_pylist()), np.float64).reshape(len(ids), -1)
        sides = [(part == low) & ~guest, (part == high) & ~guest, (part == high) & guest, (part == low) & guest]
        tasks = [(sides[0], sides[1], low == high), (sides[0], sides[2], False)] + [(sides[1], sides[3], False)] * (low != high)
        links, a, b = np.zeros(len(ids), np.int64), [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for left, right, same in tasks:
            left, right = np.flatnonzero(left), np.flatnonzero(right)
            for x, y in compare_parts(vectors[left], vectors[right], same, block, cosine):
                x, y = left[x], right[y]
                links += np.bincount(x, copies[y], len(ids)).astype(np.int64) + np.bincount(y, copies[x], len(ids)).astype(np.int64)
                nodes, roots = forest(np.concatenate([a[-1], ids[x]]), np.concatenate([b[-1], ids[y]]))
                a, b = [nodes], [roots]
        found = np.flatnonzero(links)
        return pa.table(
            {
                "id": pa.array(np.concatenate([ids[found], a[-1]])),
                "links": pa.array(np.concatenate([links[found], np.zeros(len(a[-1]), np.int64)])),
                "root": pa.array(np.concatenate([ids[found], b[-1]])),
            }
        )

    return compare


def similar_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.9, part_vectors: int = PART_VECTORS
) -> DataFrame:
    """(id, n_links, component_id, kept) for every row; kept marks the smallest id of each component."""
    checkpoint_dir(vectors.sparkSession)
    value = F.col("embedding")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = value.isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(value, lambda x: x != 0)
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("embedding"))
    rows = rows.withColumn("usable", F.coalesce(usable, F.lit(False)) & F.col("id").isNotNull())
    rows = rows.withColumn("key", F.when(F.col("usable"), F.struct(F.xxhash64("embedding").alias("a"), F.hash("embedding").alias("b"))))
    distinct = rows.filter("usable").groupBy("key").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("embedding").alias("embedding")
    )
    distinct = distinct.checkpoint(eager=True)
    slabs = _slabs(distinct, 2 - 2 * cosine)
    counts = slabs.groupBy("size", "block", "slab").agg(F.ceil(F.count(F.lit(1)) / part_vectors).cast("int").alias("parts"))
    slabs = lookup_join(slabs, counts.checkpoint(eager=True), ["size", "block", "slab"])
    slabs = slabs.withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    slabs = slabs.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    slabs = slabs.withColumns({"low": F.least("part", "_other"), "high": F.greatest("part", "_other")})
    found = (
        slabs.select("size", "block", "slab", "low", "high", "part", "guest", "id", "copies", "vector")
        .groupBy("size", "block", "slab", "low", "high")
        .applyInArrow(_compare(cosine), "id bigint, links bigint, root bigint")
        .checkpoint(eager=True)
    )
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(found.filter("id != root").select("id", "root")).withColumnRenamed("node", "id")
    members = distinct.select("key", "id", "copies").join(links, "id", "left").join(components, "id", "left")
    members = members.select("key", F.col("id").alias("_first"), "copies", "links", "component").checkpoint(eager=True)
    result = lookup_join(rows.drop("embedding"), members, "key", how="left")
    component = F.coalesce("component", "_first", "id")
    return result.select(
        F.col("id").alias(id_col),
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).cast("bigint").alias("n_links"),
        component.cast("bigint").alias("component_id"),
        (F.col("id") == component).alias("kept"),
    )
