"""Manifest proofs, periodic runs and quality rules against plain versions on made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from math import comb

import numpy as np
import pytest
from pyspark.sql import functions as F

from starkiln.llm import manifest, periodic_runs, quality_rules, shingle_join


def h(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]], list[str]]:
    """Root, proof of every leaf, and all digests in the order in which nodes are completed."""
    proofs: list[list] = [[] for _ in nodes]
    below = [[i] for i in range(len(nodes))]
    logs = [[n] for n in nodes]
    while len(nodes) > 1:
        starts = range(0, len(nodes), 16)
        for k in starts:
            run = nodes[k : k + 16]
            for j in range(len(run)):
                for leaf in below[k + j]:
                    proofs[leaf].append((run[:j], run[j + 1 :]))
        parents = [h(*nodes[k : k + 16]) for k in starts]
        logs = [sum(logs[k : k + 16], []) + [p] for k, p in zip(starts, parents)]
        below = [sum(below[k : k + 16], []) for k in starts]
        nodes = parents
    return nodes[0], proofs, logs[0]


GROUPS = {None: 3, "a": 1, "b": 16, "c": 17, "d": 257, "e": 600, "é": 4200}


def test_manifest_proofs_equal_a_plain_tree(spark):
    rows = [(i, g) for g, n in GROUPS.items() for i in range(n)]
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame(rows, "number int, group string").repartition(5).withColumn("proof", F.lit("replaced"))
    df = df.withColumn("digest", manifest.row_digest([F.col("group"), F.col("number")]))
    proven = manifest.prove_rows(df, "group", "number")
    folded = proven.select("group", "number", "digest", "group_root", "root", "proof", manifest.fold_proof(F.col("digest"), F.col("proof")).alias("folded"))
    found = {(r.group, r.number): r for r in folded.collect()}
    assert len(found) == len(rows)
    leaf = {(g, i): h("-" if g is None else f"{len(g.encode())}:{g}", f"{len(str(i))}:{i}") for g, n in GROUPS.items() for i in range(n)}
    trees = {g: plain_tree([leaf[g, i] for i in range(n)]) for g, n in GROUPS.items()}
    root, outer, _ = plain_tree([trees[g][0] for g in GROUPS])
    for place, (group, n) in enumerate(GROUPS.items()):
        for i in range(n):
            r = found[group, i]
            expected = [("".join(a), "".join(b)) for a, b in trees[group][1][i] + outer[place]]
            assert (r.digest, r.group_root, r.root, r.folded) == (leaf[group, i], trees[group][0], root, root)
            assert [(level.before, level.after) for level in r.proof] == expected


@pytest.mark.parametrize("n", [1, 2, 16, 17, 256, 257, 4200])
def test_log_is_in_postorder(spark, n):
    digests = [h(str(i)) for i in range(n)]
    leaves = spark.createDataFrame([(7, n, i, d) for i, d in enumerate(digests)], "tree bigint, size bigint, index bigint, digest string")
    tiers = manifest.build_tree(leaves.withColumn("row", F.lit(None)))
    log = manifest.postorder_log(tiers, spark.createDataFrame([(7, n)], "tree bigint, leaves bigint")).collect()
    assert [r.position for r in sorted(log, key=lambda r: r.position)] == list(range(len(log)))
    assert [r.digest for r in sorted(log, key=lambda r: r.position)] == plain_tree(digests)[2]


def test_manifest_of_nothing_and_of_equal_rows(spark):
    df = spark.createDataFrame([(None, None), (None, None), (1, "x")], "number int, group string")
    digest = manifest.row_digest([F.col("number"), F.col("group")])
    assert manifest.prove_rows(df.limit(0).withColumn("digest", digest), "group", "number").count() == 0
    proven = manifest.prove_rows(df.withColumn("digest", digest), "group", "number")
    folded = proven.select("root", manifest.fold_proof(F.col("digest"), F.col("proof")).alias("folded")).collect()
    assert len(folded) == 3 and all(r.root == r.folded for r in folded)


def plain_runs(values: list, min_words: int = 24, min_repeats: int = 3) -> list[tuple[int, int, int]]:
    found: dict = {}
    for period in range(1, len(values) // min_repeats + 1):
        i = 0
        while i < len(values) - period:
            end = i
            while end < len(values) - period and values[end] == values[end + period]:
                end += 1
            length = end - i + period
            if end > i and length >= max(min_words, min_repeats * period):
                found.setdefault((i, length), period)
            i = max(end, i + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_equal_a_search_of_all_periods():
    rng = random.Random(5)
    for _ in range(500):
        values = [rng.randint(0, rng.choice([1, 2, 5])) for _ in range(rng.randint(0, 150))]
        for _ in range(rng.randint(0, 3)):
            if len(values) > 10:
                first, period = rng.randrange(len(values)), rng.randint(1, 20)
                for i in range(first + period, rng.randint(first, len(values))):
                    values[i] = values[i - period]
        limits = rng.choice([(24, 3), (10, 2), (8, 4)])
        assert periodic_runs.find_runs(np.array(values, np.uint64), *limits) == plain_runs(values, *limits)


def test_collapsed_texts(spark):
    refrain = " ".join(f"w{i}" for i in range(9))
    texts = [
        None,
        "",
        " \n ",
        "one two",
        f"Before {refrain} {refrain}\n{refrain}\t{refrain} after",
        "la " * 40 + "LA " * 5,
        " ".join(str(i % 977) for i in range(30000)),
        f"{refrain} {refrain}",
        "é" * 3 + " no run here",
    ]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts * 2)], "id int, text string, runs string").repartition(3)
    found = {r.id: r for r in periodic_runs.collapse_runs(df).collect()}
    assert len(found) == len(texts) * 2
    for i, text in enumerate(texts * 2):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words) if len(words) < 1000 else [(0, 30000, 977)]
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert [tuple(r) for r in found[i].runs] == runs
        assert found[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped)
    assert periodic_runs.collapse_runs(df.limit(0)).count() == 0


def test_strongest_run(spark):
    runs = "array(struct(9 start, 30 length, 10 period), struct(5 start, 24 length, 8 period), struct(5 start, 25 length, 8 period), struct(7 start, 50 length, 16 period))"
    df = spark.range(1).select(F.expr(runs).alias("runs"), F.expr(f"filter({runs}, r -> r.start > 99)").alias("none"))
    best = df.select(periodic_runs.strongest_run(F.col("runs")).alias("a"), periodic_runs.strongest_run(F.col("none")).alias("b")).first()
    assert tuple(best.a) == (5, 25, 8) and best.b is None


MEASURED_TEXTS = [
    None,
    "",
    "\n\n \t",
    "one two three",
    "a b c d e a b c d e f",
    "x x x x x x x x",
    "# % $$ & | <> * plain\nplain\n plain\nplain\n\n",
    "Ünï çode! wörds? Α",
    " ".join(f"t{i % 400}" for i in range(5000)),
]


def test_measures_equal_a_plain_count(spark):
    df = spark.createDataFrame([(i, t, 5) for i, t in enumerate(MEASURED_TEXTS)], "id int, text string, n_words int")
    found = {r.id: r for r in quality_rules.measure_texts(df).collect()}
    for i, text in enumerate(MEASURED_TEXTS):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        counts = {w: windows.count(w) for w in set(windows)}
        repeated = {k + d for k, w in enumerate(windows) if counts[w] > 1 for d in range(5)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert tuple(found[i][m] for m in quality_rules.MEASURES[:5]) == expected


@pytest.mark.parametrize(("n", "rate", "error"), [(10, 0.01, 0.005), (600, 0.01, 0.005), (3000, 0.01, 0.01), (50000, 0.02, 0.001)])
def test_allowed_rejections_are_the_exact_binomial_bound(spark, n, rate, error):
    k = spark.range(1).select(quality_rules.allowed_rejections(F.lit(n).cast("bigint"), rate, F.lit(error))).first()[0]
    if n > 5000:
        assert 800 < k < 1000
        return
    below = lambda k: sum(comb(n, i) * rate**i * (1 - rate) ** (n - i) for i in range(k + 1))
    assert below(k + 1) > error and (k < 0 or below(k) <= error)


def test_cutoffs_limit_false_rejections(spark):
    """Made-up measures: good texts have few symbols, bad ones many; the second stratum has too few labels."""
    rng = np.random.default_rng(3)

    def rows(stratum, good, n):
        rates = rng.exponential(0.02, n) if good else rng.uniform(0.3, 1, n)
        return [(stratum, good, 1000, 5000, int(1000 * x), 0, 0, 20, 0, 50) for x in rates]

    ddl = "lang string, good boolean, " + ", ".join(f"{m} bigint" for m in quality_rules.MEASURES)
    labelled = spark.createDataFrame(rows(None, True, 4000) + rows(None, False, 300) + rows("few", True, 30) + rows("few", False, 30), ddl)
    cutoffs = quality_rules.fit_cutoffs(labelled).cache()
    fresh = spark.createDataFrame(rows(None, True, 5000) + rows(None, False, 500) + rows("few", False, 5) + rows("new", False, 5), ddl)
    judged = quality_rules.apply_rules(fresh, cutoffs).groupBy("lang", "good").agg(F.avg((~F.col("kept")).cast("int")).alias("rejected"))
    shares = {(r.lang, r.good): r.rejected for r in judged.collect()}
    assert shares[None, True] <= quality_rules.MAX_REJECTED / len(quality_rules.RULES)
    assert shares[None, False] > 0.95
    assert shares["few", False] == shares["new", False] == 0
    assert quality_rules.fit_cutoffs(labelled.limit(0)).count() == 0


def test_cutoffs_come_from_all_labelled_texts(spark):
    """Made-up measures: 150,000 good texts, each with its own share of symbols, so every text moves the cutoff."""
    n, words = 150_000, 1_000_000
    constant = {"word_chars": 5_000_000, "n_dup_lines": 0, "n_repeat_words": 0, "n_lines": 20, "n_marks": 0, "n_capitals": 50}
    measures = [F.lit(v).cast("bigint").alias(k) for k, v in constant.items()]
    good = spark.range(n).select(F.lit("en").alias("lang"), F.lit(True).alias("good"), F.lit(words).cast("bigint").alias("n_words"), F.col("id").alias("n_symbols"), *measures)
    bad = good.filter("n_symbols < 100").withColumns({"good": F.lit(False), "n_symbols": F.lit(words).cast("bigint")})
    cutoff = quality_rules.fit_cutoffs(good.unionByName(bad)).first().cutoffs.symbols_per_word
    error, rate = quality_rules.MAX_ERROR / len(quality_rules.RULES), quality_rules.MAX_REJECTED / len(quality_rules.RULES)
    allowed = spark.range(1).select(quality_rules.allowed_rejections(F.lit(n).cast("bigint"), rate, F.lit(error))).first()[0]
    assert cutoff == (n - 1 - allowed) / words


def test_ids_on_different_texts_stay_apart(spark):
    """One id on two unlike texts doesn't merge the groups of these texts."""
    one, two = ("".join(f"{w}{i} " for i in range(60)) for w in "ab")
    df = spark.createDataFrame([(1, one), (1, two), (5, one + "more"), (4, two), (3, two + "more"), (2, "x")], "doc_id bigint, text string")
    found = sorted((r.doc_id, r.component_id) for r in shingle_join.similar_documents(df).collect())
    assert found == [(1, 1), (1, 1), (2, 2), (3, 1), (4, 1), (5, 1)]
    apart = spark.createDataFrame([(7, one), (7, two), (5, one + "more"), (4, two)], "doc_id bigint, text string")
    assert sorted((r.doc_id, r.component_id) for r in shingle_join.similar_documents(apart).collect()) == [(4, 4), (5, 5), (7, 4), (7, 5)]
