"""Exact self-join of documents by the Jaccard similarity of their word n-grams.

A document is the set of its distinct n-grams of words. Two documents link
when their sets' similarity reaches a threshold. The result names, for every
document, the group it reaches by links.

1. Equal sets count as one, known by a hash of the set. Tasks send every
   n-gram's hash to a bucket, where n-grams of a single set are recognised. No link can rest on them: a set
   whose share of such n-grams is too large links with nothing and is done.
2. The others are indexed by their rarest shared n-grams. Linked sets have one
   of these in common, so sets that are joined through common index entries
   form regions, and links never leave a region.
3. A region is joined in one task. Its index lists are ordered by set size, and
   each list is entered at the block where sizes can match; the rest is
   skipped. Sets are visited so that similar ones follow each other, and the
   overlaps of a set with all others are derived from those of the set before
   it: only the n-grams in which the two differ are looked up. Only links that
   connect something new are returned, never all pairs of a group.
4. A region with many sets is split into blocks, and each pair of blocks is
   joined in a task of its own.

Documents without words have no n-grams and link with nothing; those with
fewer words than an n-gram have one, their whole sequence. Rows with a null id
are returned with a null group; rows that share an id are judged each by its own
text. N-grams and sets are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkiln.llm.buckets import bucket_count, by_bucket, joined, joined_counts, narrow, packed_rows
from starkiln.llm.components import connected_groups
from starkiln.llm.texts import TextRun, mix, text_runs, words
from starkiln.operators.lookup import lookup_join, split_hot_keys_join
from starkiln.session import checkpoint_dir

BLOCK_SETS = 3000
_PARTS = pa.schema([("bucket", pa.int32()), ("kind", pa.int32()), ("first", pa.binary()), ("second", pa.binary()), ("third", pa.binary())])
_PARTS_DDL = "bucket int, kind int, first binary, second binary, third binary"
_DOCUMENTS, _GRAMS, _SIZES = 1, 2, 3


def shingle_sets(run: TextRun, width: int) -> list[np.ndarray]:
    """The ascending distinct n-gram hashes of every text of a run."""
    found = words(run)
    counts = np.diff(found.first)
    with np.errstate(over="ignore"):
        odd = [np.uint64(2 * k + 1) * np.uint64(0x9E3779B97F4A7C15) for k in range(width)]
        grams = np.zeros(max(len(found.hashes) - width + 1, 0), np.uint64)
        for k in range(width):
            grams += mix(found.hashes[k : k + len(grams)] * odd[k])
        sets = []
        for start, n in zip(found.first[:-1].tolist(), counts.tolist()):
            if n >= width:
                sets.append(np.unique(grams[start : start + n - width + 1]))
            else:
                whole = sum((mix(found.hashes[start + k : start + k + 1] * odd[k]) for k in range(n)), np.zeros(int(n > 0), np.uint64))
                sets.append(mix(whole + np.uint64(n)))
    return sets


def _set_name(grams: np.ndarray) -> np.uint64:
    """A 64-bit hash of a set."""
    with np.errstate(over="ignore"):
        return mix(np.array([mix(grams).sum(dtype=np.uint64) * np.uint64(3) + np.bitwise_xor.reduce(grams) + np.uint64(len(grams))], np.uint64))[0]


def _spread_grams(docs: DataFrame, width: int, buckets: int) -> DataFrame:
    """Packed rows: documents (ids, set names, set sizes), n-grams (set names, counts, hashes) and sets (names, sizes).

    Documents go to buckets by their ids, so that a set with many copies fills none.
    """

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for run in text_runs(batch.column(1)):
                sets = shingle_sets(run, width)
                names = np.array([_set_name(s) if len(s) else 0 for s in sets], np.uint64)
                sizes = np.array([len(s) for s in sets], np.int64)
                run_ids = ids[run.first : run.first + len(run)]
                rows = [(b, _DOCUMENTS, run_ids[at], names[at], sizes[at]) for b, at in by_bucket(mix(run_ids.astype(np.uint64)), buckets)]
                _, own = np.unique(names, return_index=True)
                own = own[sizes[own] > 0]
                rows += [(b, _SIZES, names[own[at]], sizes[own[at]], b"") for b, at in by_bucket(names[own], buckets)]
                grams = np.concatenate([np.zeros(0, np.uint64), *[sets[i] for i in own]])
                owner = np.repeat(np.arange(len(own)), sizes[own])
                for b, at in by_bucket(grams, buckets):
                    counts = np.bincount(owner[at], minlength=len(own))
                    here = np.flatnonzero(counts)
                    rows.append((b, _GRAMS, names[own[here]], narrow(counts[here]), grams[at]))
                yield packed_rows(rows, _PARTS)

    return docs.mapInArrow(spread, _PARTS_DDL)


def _pick(table: pa.Table, kind: int) -> pa.Table:
    return table.filter(pa.array(table["kind"].to_numpy() == kind))


def _keep_shared(buckets: int):
    """Of a bucket's n-grams, send on those of several sets, with their number of sets."""

    def keep(table: pa.Table) -> pa.Table:
        part = _pick(table, _GRAMS)
        names, counts, grams = joined(part["first"], np.uint64), joined_counts(part["second"], part["first"]), joined(part["third"], np.uint64)
        _, first = np.unique(names, return_index=True)  # a set that several tasks sent counts once
        kept = np.zeros(len(names), bool)
        kept[first] = True
        grams, owners = grams[np.repeat(kept, counts)], np.repeat(names[kept], counts[kept])
        order = np.argsort(grams)
        grams = grams[order]
        edges = np.flatnonzero(np.concatenate(([True], grams[1:] != grams[:-1], [True]))) if len(grams) else np.zeros(1, np.int64)
        sets = np.repeat(np.diff(edges), np.diff(edges)).astype(np.int32)
        common = sets > 1
        grams, owners, sets = grams[common], owners[order[common]], sets[common]
        # By set, so that its repeated name compresses well.
        order = np.argsort(owners, kind="stable")
        grams, owners, sets = grams[order], owners[order], sets[order]
        rows = [(b, _GRAMS, owners[x], narrow(sets[x]), grams[x]) for b, x in by_bucket(owners, buckets)]
        others = table.filter(pa.array(table["kind"].to_numpy() != _GRAMS))
        return pa.concat_tables([pa.Table.from_batches([packed_rows(rows, _PARTS)]), others.cast(_PARTS)])

    return keep


_SETS = pa.schema([("id", pa.int64()), ("name", pa.int64()), ("n_shingles", pa.int64()), ("shared", pa.binary()), ("index", pa.list_(pa.int64()))])
_SETS_DDL = "id bigint, name bigint, n_shingles bigint, shared binary, index array<bigint>"


def _assemble(percent: int):
    """Per document its set's name and size; per set that may link, its shared n-grams and index entries."""

    def assemble(table: pa.Table) -> pa.Table:
        docs, known, part = _pick(table, _DOCUMENTS), _pick(table, _SIZES), _pick(table, _GRAMS)
        ids, names, sizes = joined(docs["first"], np.int64), joined(docs["second"], np.int64), joined(docs["third"], np.int64)
        sets, first = np.unique(joined(known["first"], np.uint64), return_index=True)
        set_sizes = joined(known["second"], np.int64)[first]
        owners, spread, grams = joined(part["first"], np.uint64), joined_counts(part["second"], part["first"]), joined(part["third"], np.uint64)
        order = np.lexsort((grams, spread, owners))
        owners, grams = owners[order], grams[order]
        edges = np.searchsorted(owners, sets), np.searchsorted(owners, sets, "right")
        rows = {name: [] for name in _SETS.names}
        for k in np.flatnonzero((edges[1] - edges[0]) * 100 >= np.maximum(set_sizes * percent, 1)).tolist():
            mine, n = grams[edges[0][k] : edges[1][k]], int(set_sizes[k])
            # Rarest first: n-grams of this set alone come before the shared ones.
            entries = n - -(-n * percent // 100) + 1 - (n - len(mine))
            for name, value in zip(_SETS.names, (None, sets[k].astype(np.int64), n, np.sort(mine).tobytes(), mine[:entries].view(np.int64))):
                rows[name].append(value)
        live = pa.table([pa.array(rows[f.name], f.type) for f in _SETS], schema=_SETS)
        plain = [pa.array(ids), pa.array(names), pa.array(sizes), pa.nulls(len(ids), pa.binary()), pa.nulls(len(ids), pa.list_(pa.int64()))]
        return pa.concat_tables([pa.table(plain, schema=_SETS), live])

    return assemble


def join_region(ids: np.ndarray, sizes: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between the given sets that suffice to connect all linked ones.

    `sets` hold the n-grams that several sets share, `sizes` count all of a set.
    """
    order = np.argsort(sizes, kind="stable")
    ids, sizes, sets = ids[order], sizes[order], [sets[i] for i in order]
    m = len(ids)
    lengths = np.array([len(s) for s in sets])
    grams, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    first = np.concatenate(([0], np.cumsum(lengths)))
    # The index: (n-gram, set) as one ascending number; sets ascend by size.
    entries = np.sort(numbers * m + np.repeat(np.arange(m), lengths))
    visit = np.lexsort((sizes, np.array([numbers[first[i]] if lengths[i] else -1 for i in range(m)])))
    group, links = np.arange(m), []
    marked = np.zeros(len(grams), bool)
    overlap, low, high, small, large = np.zeros(0, np.int64), 0, 0, 1, 0
    before = np.zeros(0, np.int64)

    def looked_up(found: np.ndarray) -> np.ndarray:
        """How many of the n-grams each set from `low` to `high` holds."""
        start, end = np.searchsorted(entries, found * m + low), np.searchsorted(entries, found * m + high)
        lengths = end - start
        at = np.repeat(start - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        return np.bincount(entries[at] % m - low, minlength=high - low)

    for x in visit.tolist():
        mine, n = numbers[first[x] : first[x + 1]], int(sizes[x])
        marked[before] = True
        added = mine[~marked[mine]]
        marked[before] = False
        marked[mine] = True
        removed = before[~marked[before]]
        marked[mine] = False
        if small <= n <= large and len(added) + len(removed) < len(mine):
            overlap = overlap + looked_up(added) - looked_up(removed)
        else:
            small, large = n * 9 // 10, n * 10 // 9
            low = int(np.searchsorted(sizes, -(-small * percent // 100)))
            high = int(np.searchsorted(sizes, large * 100 // percent, "right"))
            overlap = looked_up(mine)
        before = mine
        similar = low + np.flatnonzero(overlap * 100 >= percent * (n + sizes[low:high] - overlap))
        for other in np.unique(group[similar]).tolist():
            if other != group[x]:
                y = int(similar[group[similar] == other][0])
                links.append((int(ids[x]), int(ids[y])))
                group[group == other] = group[x]
    return links


def _links(live: DataFrame, percent: int, block_sets: int) -> DataFrame:
    """(a, b): enough links between sets to connect all linked ones."""
    # Index entries are nodes beside the sets: sets have even numbers and entries odd ones.
    node = F.col("name").bitwiseAND(F.lit(-2))
    entries = live.select(node.alias("a"), F.explode("index").alias("entry"))
    regions = connected_groups(entries.select("a", F.col("entry").bitwiseOR(F.lit(1)).alias("b")))
    regions = regions.select(F.col("node").alias("_node"), F.col("component").alias("region"))
    sets = lookup_join(live.select("name", "n_shingles", "shared", node.alias("_node")), regions, "_node").drop("_node").checkpoint(eager=True)
    sizes = sets.groupBy("region").agg(F.ceil(F.count(F.lit(1)) / block_sets).cast("int").alias("blocks"), F.count(F.lit(1)).alias("_sets"))
    sized = lookup_join(sets, sizes.filter("_sets > 1").drop("_sets"), "region")
    block = F.pmod(F.xxhash64("name"), F.col("blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: (k != F.col("block")) | (F.col("blocks") == 1))
    tasks = sized.withColumn("block", block).withColumn("other", F.explode(others))
    tasks = tasks.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    n_tasks = 4 * bucket_count(live.sparkSession)
    key = F.xxhash64("region", "low", "high")

    def join(table: pa.Table) -> pa.Table:
        order = np.argsort(table["key"].to_numpy(), kind="stable")
        keys = table["key"].to_numpy()[order]
        ids, sizes, shared = table["name"].to_numpy()[order], table["n_shingles"].to_numpy()[order], table["shared"].take(pa.array(order))
        links = []
        for part in np.split(np.arange(len(keys)), np.flatnonzero(np.diff(keys)) + 1):
            grams = [np.frombuffer(shared[int(i)].as_py(), np.uint64) for i in part]
            links += join_region(ids[part], sizes[part], grams, percent)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    tasks = tasks.select(F.pmod(key, F.lit(n_tasks)).alias("task"), key.alias("key"), "name", "n_shingles", "shared")
    return tasks.groupBy("task").applyInArrow(join, "a bigint, b bigint")


def similar_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80, block_sets: int = BLOCK_SETS
) -> DataFrame:
    """(id, n_shingles, component_id): each document's set size and the smallest id it reaches by links.

    `id_col` is an integer column; `percent` is the similarity from which two documents link.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    buckets = bucket_count(spark)
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    parts = _spread_grams(rows.filter("id IS NOT NULL"), width, buckets)
    parts = parts.groupBy("bucket").applyInArrow(_keep_shared(buckets), _PARTS_DDL)
    sets = parts.groupBy("bucket").applyInArrow(_assemble(percent), _SETS_DDL).checkpoint(eager=True)
    # Stored first: joining and grouping links in one stage would take two Python workers a task.
    links = _links(sets.filter("shared IS NOT NULL"), percent, block_sets).checkpoint(eager=True)
    linked = connected_groups(links)
    named = split_hot_keys_join(sets.filter("id IS NOT NULL").select("id", "name", "n_shingles"), linked.withColumnRenamed("node", "name"), "name", how="left")
    named = named.select("id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component", "name")).alias("group")).checkpoint(eager=True)
    smallest = named.filter("group IS NOT NULL").groupBy("group").agg(F.min("id").alias("smallest"), F.max("id").alias("_largest"))
    smallest = smallest.filter("smallest < _largest").drop("_largest").checkpoint(eager=True)
    found = split_hot_keys_join(named, smallest, "group", how="left")
    found = found.select("id", "n_shingles", F.coalesce("smallest", "id").alias("component_id"))
    unnamed = rows.filter("id IS NULL").select("id", F.lit(None).cast("bigint").alias("n_shingles"), F.lit(None).cast("bigint").alias("component_id"))
    return found.unionByName(unnamed).withColumnRenamed("id", id_col)
