"""A dataset manifest: one digest that stands for every row, and a proof for each row.

Rows are leaves of a tree of digests per group (such as a source). Up to 16
consecutive nodes have a parent, whose digest is taken over theirs, until one
node remains: the group's root. The roots of all groups form a tree of the same
kind, whose root stands for the whole dataset. Whoever holds that root can check
a row by its proof, the digests of its siblings on every level.

1. Leaves are numbered in order. A builder takes an aligned block of 256 leaves
   and appends every node as soon as its children are complete: a log in
   postorder. The blocks' last nodes are the leaves of the next builders, so no
   task ever holds more than a block, however large a group is.
2. In a postorder log, a node's position follows from the sizes of the subtrees
   before it. Proofs are read from the log by these positions, from the top down:
   a block adds its own siblings to the proof of its root.

Digests are lowercase hex SHA-256. A group with one row has that row's digest as
its root. Null groups and null order values come first; rows that are equal in
both are ordered by their digests. An empty dataset has no root and no rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkiln.operators.keys import with_dense_key
from starkiln.operators.lookup import lookup_join
from starkiln.session import checkpoint_dir

FANOUT = 16
BLOCK = FANOUT * FANOUT


def row_digest(values: list[Column]) -> Column:
    """Digest of a row: each value as its UTF-8 length, a colon and its text, `-` if null."""
    texts = [value.cast("string") for value in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def _digest_of(nodes: Column) -> Column:
    return F.sha2(F.array_join(nodes, "").cast("binary"), 256)


def postorder_position(leaves: Column, level: int, index: Column, levels: int) -> Column:
    """Where node `index` of a level stands in the log of a tree with so many leaves, counted from 0.

    Before it come the nodes below it and those of earlier subtrees: on lower
    levels all up to its own last leaf, on higher ones all whose leaves are complete.
    """
    below = [F.least((index + 1) * FANOUT ** (level - k), F.ceil(leaves / FANOUT**k)) for k in range(level + 1)]
    above = [F.floor(index / FANOUT ** (k - level)) for k in range(level + 1, levels)]
    return (reduce(Column.__add__, below + above) - 1).cast("int" if levels <= 3 else "bigint")


def _build_blocks(nodes: DataFrame) -> DataFrame:
    """(tree, size, block, n, items, log) from (tree, size, index, digest, row).

    `size` counts the nodes of the whole tree on this level, `n` those of the
    block; `items` keeps their index and row, `log` all digests in postorder.
    """
    items = F.sort_array(F.collect_list(F.struct("index", "digest", "row")))
    blocks = nodes.groupBy("tree", "size", F.floor(F.col("index") / BLOCK).alias("block")).agg(items.alias("items"))
    blocks = blocks.withColumns({"n": F.size("items"), "leaves": F.col("items.digest")})
    runs = F.sequence(F.lit(0), F.floor((F.col("n") - 1) / FANOUT).cast("int"))
    blocks = blocks.withColumn("runs", F.transform(runs, lambda r: F.slice("leaves", r * FANOUT + 1, F.lit(FANOUT))))
    blocks = blocks.withColumn("parents", F.transform("runs", _digest_of))
    appended = F.flatten(F.zip_with("runs", "parents", lambda run, parent: F.concat(run, F.array(parent))))
    log = (
        F.when(F.col("size") == 1, F.col("leaves"))
        .when(F.col("size") <= FANOUT, appended)
        .otherwise(F.concat(appended, F.array(_digest_of(F.col("parents")))))
    )
    return blocks.select("tree", "size", "block", "n", "items", log.alias("log"))


def build_tree(leaves: DataFrame) -> list[DataFrame]:
    """Blocks of all levels, the leaves' first, from (tree, size, index, digest, row)."""
    largest = leaves.agg(F.max("size")).first()[0] or 0
    tiers = [_build_blocks(leaves).checkpoint(eager=True)]
    while largest > BLOCK:
        tops = tiers[-1].filter(F.col("size") > BLOCK)
        tops = tops.select("tree", F.ceil(F.col("size") / BLOCK).alias("size"), F.col("block").alias("index"), F.element_at("log", -1).alias("digest"), F.lit(None).alias("row"))
        tiers.append(_build_blocks(tops).checkpoint(eager=True))
        largest = -(-largest // BLOCK)
    return tiers


def tree_roots(tiers: list[DataFrame]) -> DataFrame:
    """(tree, root)"""
    ended = [t.filter(F.col("size") <= BLOCK).select("tree", F.element_at("log", -1).alias("root")) for t in tiers]
    return reduce(DataFrame.unionByName, ended)


def postorder_log(tiers: list[DataFrame], sizes: DataFrame) -> DataFrame:
    """(tree, position, digest): every tree's log as rows; `sizes` holds (tree, leaves)."""
    logs = []
    for tier, blocks in enumerate(tiers):
        blocks = lookup_join(blocks, sizes, "tree")
        # A block's leaves above the first tier are the last nodes of the blocks below.
        for level in range(1 if tier else 0, 3):
            width = FANOUT**level
            count = F.ceil(F.col("n") / width).cast("int")
            exists = F.col("size") > (0 if level == 0 else FANOUT ** (level - 1))
            own = F.transform(
                F.sequence(F.lit(0), count - 1),
                lambda i: F.struct(
                    postorder_position(F.col("leaves"), 2 * tier + level, F.col("block") * (BLOCK // width) + i, 15).alias("position"),
                    F.get("log", postorder_position(F.col("n"), level, i, 3)).alias("digest"),
                ),
            )
            logs.append(blocks.filter(exists).select("tree", F.inline(own)))
    return reduce(DataFrame.unionByName, logs)


def _siblings(run: Column, at: Column) -> Column:
    """The digests before and after place `at` of a run, each side joined."""
    before, after = F.slice(run, F.lit(1), at), F.slice(run, at + 2, F.lit(FANOUT))
    return F.struct(F.array_join(before, "").alias("before"), F.array_join(after, "").alias("after"))


def _prove_block(blocks: DataFrame) -> DataFrame:
    """(tree, index, digest, row, proof) of a block's leaves, from the log and the `above` proof of its root."""
    n = F.col("n")
    tops = F.transform(F.sequence(F.lit(0), F.floor((n - 1) / FANOUT).cast("int")), lambda r: F.get("log", postorder_position(n, 1, r, 3)))
    blocks = blocks.withColumn("tops", F.when(F.col("size") > FANOUT, tops))

    def proof(i: Column) -> Column:
        run = F.floor(i / FANOUT).cast("int")
        first = postorder_position(n, 0, run * FANOUT, 3)
        leaves = F.slice("log", first + 1, F.least(F.lit(FANOUT), n - run * FANOUT))
        own = F.when(F.col("size") == 1, F.array().cast("array<struct<before:string,after:string>>"))
        own = own.when(F.col("size") <= FANOUT, F.array(_siblings(leaves, i % FANOUT)))
        return F.concat(own.otherwise(F.array(_siblings(leaves, i % FANOUT), _siblings(F.col("tops"), run))), F.col("above"))

    proven = F.transform("items", lambda item, i: F.struct(item["index"].alias("index"), item["digest"].alias("digest"), item["row"].alias("row"), proof(i).alias("proof")))
    return blocks.select("tree", F.inline(proven))


def prove_leaves(tiers: list[DataFrame], outer: DataFrame | None = None) -> DataFrame:
    """(tree, index, digest, row, proof) of all leaves; `outer` holds proofs of the trees' own roots (tree, proof)."""
    none = F.array().cast("array<struct<before:string,after:string>>")
    above = None
    for blocks in reversed(tiers):
        ended = blocks.filter(F.col("size") <= BLOCK)
        if outer is None:
            ended = ended.withColumn("above", none)
        else:
            ended = lookup_join(ended, outer.select("tree", F.col("proof").alias("above")), "tree")
        if above is not None:
            ended = ended.unionByName(blocks.filter(F.col("size") > BLOCK).join(above, ["tree", "block"]))
        proven = _prove_block(ended)
        above = proven.select("tree", F.col("index").alias("block"), F.col("proof").alias("above"))
    return proven


def fold_proof(digest: Column, proof: Column) -> Column:
    """The root that follows from a row's digest and its proof."""
    return F.aggregate(proof, digest, lambda acc, level: F.sha2(F.concat(level["before"], acc, level["after"]).cast("binary"), 256))


def proof_digest(proof: Column) -> Column:
    """One digest over all siblings of a proof, level by level."""
    return _digest_of(F.transform(proof, lambda level: F.concat(level["before"], level["after"])))


def prove_rows(rows: DataFrame, group_col: str, order_col: str, digest_col: str = "digest") -> DataFrame:
    """`rows` with the columns `group_root`, `root` and `proof`, which lead from the row's digest to the root.

    Columns of `rows` with these names are replaced.
    """
    checkpoint_dir(rows.sparkSession)
    kept = [c for c in rows.columns if c not in ("group_root", "root", "proof")]
    leaves = rows.select(
        F.col(f"`{group_col}`").isNotNull().alias("grouped"),
        F.col(f"`{group_col}`").alias("group"),
        F.col(f"`{order_col}`").isNotNull().alias("ordered"),
        F.col(f"`{order_col}`").alias("order"),
        F.col(f"`{digest_col}`").alias("digest"),
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"),
    )
    numbered = with_dense_key(leaves, ["grouped", "group", "ordered", "order", "digest"], "number", start=0)
    groups = numbered.groupBy("grouped", "group").agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("size"))
    groups = with_dense_key(groups, ["grouped", "group"], "tree", start=0).select("tree", F.col("group").alias("_group"), "first", "size").checkpoint(eager=True)
    leaves = lookup_join(numbered, groups, F.col("group").eqNullSafe(F.col("_group")))
    tiers = build_tree(leaves.select("tree", "size", (F.col("number") - F.col("first")).alias("index"), "digest", "row"))
    roots = tree_roots(tiers).checkpoint(eager=True)
    of_groups = roots.select(F.lit(0).cast("bigint").alias("tree"), F.lit(roots.count()).cast("bigint").alias("size"), F.col("tree").alias("index"), F.col("root").alias("digest"), F.lit(None).alias("row"))
    top = build_tree(of_groups)
    outer = prove_leaves(top).select(F.col("index").alias("tree"), F.col("digest").alias("group_root"), "proof").checkpoint(eager=True)
    proven = lookup_join(prove_leaves(tiers, outer), outer.select("tree", "group_root"), "tree")
    root = tree_roots(top).select("root").first()
    return proven.select(*[F.col(f"row.`{c}`").alias(c) for c in kept], "group_root", F.lit(root[0] if root else None).cast("string").alias("root"), "proof")
