"""Corpus operators on small made-up tables, against plain Python versions where there are any."""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starkiln.llm import (
    bpe,
    buckets,
    components,
    decontamination,
    line_dedup,
    pii,
    quality,
    scoring,
    sharding,
    shingle_join,
    url_filter,
    vector_join,
)

WORDS = "alder birch cedar dogwood elm fir ginkgo hazel ivy juniper kapok larch maple nutmeg oak pine quince rowan spruce teak".split()


def sentence(seed: int, n: int) -> str:
    """Made-up prose: n words drawn from a short list."""
    rng = np.random.default_rng(seed)
    return " ".join(WORDS[i] + str(rng.integers(40)) for i in rng.integers(len(WORDS), size=n))


BASE = sentence(1, 120)
PASSAGE = sentence(2, 30)
ODD_TEXTS = [
    BASE,
    BASE,
    BASE.replace(" ", "\n", 3),
    BASE + " extra",
    None,
    "",
    " \n\t ",
    "one two",
    "One  TWO",
    "é" * 5000 + " ñandú " + "x" * 30000,
    sentence(3, 20000),
    f"before {PASSAGE} after",
    "a\n\nb  c<|endoftext|> d",
    "write to ann@example.org or +1 (521) 555-0162 now",
]
DOCS_DDL = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, site int, size string, id string, _site string"


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: repeated, null, empty and very long texts, null sources, columns with clashing names."""
    rows = [(i, t, None if i % 5 == 0 else "en", None if i % 4 == 0 else "s", None, "x", 1, None, "y", "z") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, DOCS_DDL).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS_DDL)


@pytest.fixture(scope="module")
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


def test_shards_hold_equal_bytes_and_edits_move_few_slots(spark, tmp_path):
    records = spark.range(5000).selectExpr("id", "1 + id % 97 AS size").withColumn("virtual_slot", sharding.virtual_slot("id", 512))
    sizes = sharding.slot_sizes(records)
    first = sharding.save_map(sharding.assign_slots(sizes, 4), str(tmp_path), 1)
    loads = [r[0] for r in first.groupBy("shard").sum("bytes").select("sum(bytes)").collect()]
    assert len(loads) == 4 and max(loads) - min(loads) < 100
    second = sharding.save_map(sharding.assign_slots(sizes, 5, sharding.load_map(spark, str(tmp_path))), str(tmp_path), 2)
    before, after = ({r.virtual_slot: r.shard for r in m.collect()} for m in (first, second))
    assert before.keys() == after.keys() and all(after[s] in (before[s], 4) for s in after)
    assert sharding.load_map(spark, str(tmp_path), 1).count() == first.count()
    placed = sharding.place_records(records, second, ["id"]).collect()
    for shard in range(5):
        slots = sorted(r.slot for r in placed if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_boilerplate_is_judged_by_site(spark):
    rows = [(i, "a" if i < 10 else None, "\n".join([f"text {i}", "home | about", "", f"text {i}"])) for i in range(12)] + [(99, "a", None)]
    table = spark.createDataFrame(rows, "doc_id int, source string, text string")
    found = {r.doc_id: r for r in line_dedup.drop_boilerplate(table, max_ratio=0.5, min_pages=3).collect()}
    assert found[0].text == "text 0\n\ntext 0" and found[0].dropped_lines == 1
    assert found[11].text == rows[11][2] and found[99].text is None


def test_lines_of_a_small_section_are_boilerplate(spark):
    footer = lambda i: "\nshared footer" if i < 6 else "\nsaid thrice" if i < 9 else ""
    table = spark.createDataFrame([(i, "s", sentence(200 + i, 20) + footer(i)) for i in range(600)], "doc_id int, source string, text string")
    found = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(table).collect()}
    assert found == {i: sentence(200 + i, 20) + ("" if i < 6 else footer(i)) for i in range(600)}


def test_one_page_of_many_copies_keeps_its_lines(spark):
    own = [sentence(100 + i, 60).replace(" ", "\n", 3) for i in range(40)]
    copied = sentence(99, 200).replace(" ", "\n", 3)
    copies = [copied if i % 2 else f"{copied} end{i}" for i in range(20)]  # a third of the source, half of them near copies
    rows = [(i, None, "s", f"{text}\nhome | about", 0) for i, text in enumerate(own + copies)]
    table = spark.createDataFrame(rows, "doc_id bigint, lang string, source string, text string, n_chars bigint")
    found = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(table).collect()}
    assert found == dict(enumerate(own + copies))
    lines_dropped = corpus_pipeline.drop_repeated_lines(spark, table, "").checkpoint()
    kept = {r.doc_id: r.text for r in corpus_pipeline.keep_one_of_each_group(spark, lines_dropped, "").collect()}
    assert kept == dict(enumerate(own + copies[:1]))


def test_line_dedup_of_odd_and_empty_tables(docs, nothing):
    assert line_dedup.drop_boilerplate(docs).count() == len(ODD_TEXTS)
    assert line_dedup.drop_boilerplate(nothing).count() == 0


def groups_by_brute_force(texts: list[str | None], width: int, percent: int) -> list[int]:
    sets = []
    for text in texts:
        w = split_words(text)
        sets.append({tuple(w[i : i + width]) for i in range(len(w) - width + 1)} or ({tuple(w)} if w else set()))
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_similar_documents_match_brute_force(spark, docs, nothing):
    found = {r.doc_id: r.component_id for r in shingle_join.similar_documents(docs, width=4, percent=85).collect()}
    assert [found[i] for i in range(len(ODD_TEXTS))] == groups_by_brute_force(ODD_TEXTS, 4, 85)
    assert shingle_join.similar_documents(nothing).count() == 0


def test_similar_documents_of_many_close_copies_in_blocks(spark):
    rng, texts = np.random.default_rng(4), []
    for _ in range(150):  # similarities on both sides of the threshold
        w = BASE.split(" ")
        for at in rng.integers(len(w), size=rng.integers(0, 5)):
            w[at] = f"new{rng.integers(1000)}"
        texts.append(" ".join(w))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    expected = groups_by_brute_force(texts, 5, 80)
    for block in (40, 3000):
        found = {r.doc_id: r.component_id for r in shingle_join.similar_documents(table, block_sets=block).collect()}
        assert [found[i] for i in range(len(texts))] == expected


def test_shared_ngrams_are_sent_by_set_with_short_counts(spark):
    near = spark.createDataFrame([(i, BASE + f" {i}") for i in range(20)], "id bigint, text string")
    parts = shingle_join._spread_grams(near, 5, 2)
    kept = parts.groupBy("bucket").applyInArrow(shingle_join._keep_shared(2), shingle_join._PARTS_DDL).filter(F.col("kind") == shingle_join._GRAMS).collect()
    assert kept
    for row in kept:
        owners = np.frombuffer(row["first"], np.uint64)
        assert (owners[1:] >= owners[:-1]).all() and len(row["second"]) == len(owners)


def test_counts_of_any_size_survive_packing():
    parts = [np.array(counts, np.int64) for counts in ([1, 255], [], [256, 3, 70_000], [65_535])]
    packed = pa.array([buckets.narrow(part).tobytes() for part in parts])
    hashes = pa.array([np.zeros(len(part), np.uint64).tobytes() for part in parts])
    assert buckets.joined_counts(packed, hashes).tolist() == [1, 255, 256, 3, 70_000, 65_535]


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    texts = {name: sentence(300 + i, 60) for i, name in enumerate("abcd")}
    rows = [(5, "a"), (5, "a"), (None, "b"), (None, "b"), (3, "b"), (4, "c"), (9, "c"), (9, "d")]
    table = spark.createDataFrame([(i, texts[name]) for i, name in rows], "doc_id bigint, text string")
    found = corpus_pipeline.keep_one_of_each_group(spark, table, "").collect()
    assert sorted((r.doc_id, r.text) for r in found) == sorted((i, texts[name]) for i, name in [(5, "a"), (3, "b"), (4, "c"), (9, "d")])


def test_connected_components_of_chains(spark):
    edges = spark.range(0, 300).filter("id % 50 != 49").selectExpr("id AS a", "id + 1 AS b").repartition(16)
    found = components.connected_components(edges).collect()
    assert len(found) == 300 and all(r.component == r.node // 50 * 50 for r in found)


def test_url_rules_and_reputation(spark):
    urls = ["http://A.bad.org/x?y", "https://www.Example.NET/en/1#t", "http://example.net", None, "no scheme", "ftp://fresh.bad.org", "http://good.org/q"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string").selectExpr("*", "'x' AS host", "1 AS verdict")
    outcomes = spark.createDataFrame([("a.bad.org", 1)] * 40 + [("good.org", 0)] * 40 + [(None, 1), ("b.org", None)], "host string, bad int")
    rules = [url_filter.Rule("net", "/", "block"), url_filter.Rule("example.net", "/en/", "allow")]
    found = {r.page_id: r for r in url_filter.judge_urls(pages, outcomes, rules).collect()}
    assert (found[0].host, found[0].path, found[0].rule, found[0].verdict) == ("a.bad.org", "/x", None, "block")
    assert (found[1].rule, found[1].verdict, found[2].rule) == ("example.net/en/", "allow", None)
    assert found[3].host == found[4].path == "" and found[6].verdict == "allow"
    assert found[6].bad_rate < found[5].bad_rate < found[0].bad_rate
    assert url_filter.judge_urls(pages, outcomes.limit(0), rules).count() == len(urls)


def test_similar_vectors_match_brute_force(spark):
    rng = np.random.default_rng(9)
    centres = rng.normal(size=(30, 32))
    vectors = [(c + rng.normal(size=32) * s).tolist() for c in centres for s in (0.0, 0.0, 0.2, 0.35, 0.5)]
    unit = np.array(vectors, np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    odd = [None, [0.0] * 32, [float("nan")] * 32, [None] + [1.0] * 31, [float("inf")] * 32, [], [1.0, 2.0]]
    table = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id int, embedding array<float>")
    for part in (20, 40_000):
        found = sorted(vector_join.similar_vectors(table, part_vectors=part).collect())
        assert [r.n_links for r in found] == [*(linked.sum(axis=1) - 1).tolist(), *[0] * len(odd)]
        assert all(linked[i, j] <= (found[i].component_id == found[j].component_id) for i in range(150) for j in range(150))
        assert [r.kept for r in found] == [r.vec_id == r.component_id for r in found]
    assert vector_join.similar_vectors(table.limit(0)).count() == 0


def test_token_ids_equal_the_tokenizers_own(docs, nothing, tokenizer):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer)
    encoded = {r.doc_id: r.token_ids for r in bpe.encode_documents(docs, tokenizer).collect()}
    digests = {r.doc_id: r for r in bpe.round_trip_digests(docs, tokenizer).collect()}
    for i, text in enumerate(ODD_TEXTS):
        ids = plain.encode(text or "", add_special_tokens=False).ids
        assert encoded[i] == ids and digests[i].n_tokens == len(ids)
        assert digests[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert bpe.encode_documents(nothing, tokenizer).count() == 0


def test_leaks_are_found_with_edits_and_clean_texts_left(spark, docs, nothing):
    edited = PASSAGE.replace("a", "o", 4).upper().replace(" ", ",\n")
    table = spark.createDataFrame([(0, f"x {edited} y"), (1, sentence(8, 400)), (2, None), (3, PASSAGE[:40]), (None, PASSAGE)], "doc_id int, text string")
    benchmark = spark.createDataFrame([(7, PASSAGE), (8, None), (9, "short"), (None, "z")], "item_id int, text string")
    for part in (16 << 20, 60):
        found = decontamination.find_leaks(table, benchmark, part_bytes=part).collect()
        assert sorted((str(r.doc_id), r.item_id) for r in found) == [("0", 7), ("None", 7)]
        assert sorted(str(r.doc_id) for r in decontamination.drop_leaking(table, benchmark, part_bytes=part).collect()) == ["1", "2", "3"]
    assert decontamination.find_leaks(docs, benchmark).count() == 1
    assert decontamination.find_leaks(nothing, benchmark).count() == decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_quality_on_held_out_texts(spark, docs, nothing):
    rows = [(i, sentence(i, 40) if i % 3 else " ".join(w.upper() + "!!" for w in sentence(i, 40).split(" ")), int(i % 3 > 0)) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id int, text string, quality int")
    model = quality.train(table.filter("doc_id < 200"))
    scored = quality.score_texts(table.filter("doc_id >= 200"), model).collect()
    assert np.mean([(r.score >= 0.5) == (r.quality == 1) for r in scored]) > 0.97
    odd = quality.score_texts(docs, model).collect()
    assert len(odd) == len(ODD_TEXTS) and all(0 <= r.score <= 1 for r in odd)
    assert quality.score_texts(docs, quality.train(table.limit(0))).count() == len(ODD_TEXTS)
    assert quality.score_texts(nothing, model).count() == 0


def test_language_scores_match_plain_counts(docs, nothing):
    found = {r.doc_id: r for r in scoring.score_corpus(docs, docs.doc_id % 3 != 0).collect()}
    tokens = [[*split_words(t), None] for t in ODD_TEXTS]
    counts = Counter(w for i, t in enumerate(tokens) if i % 3 for w in t)
    total, types = sum(counts.values()), len(counts)
    for i, t in enumerate(tokens):
        base = sum(math.log10((counts[w] + 1) / (total + types + 1)) for w in t)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(t), sum(w in counts for w in t), total)
        assert found[i].base_score == pytest.approx(base) and found[i].score < 0
    assert scoring.score_corpus(nothing, nothing.doc_id > 0).count() == 0


def test_pair_model_beats_frequencies_and_is_normalised(spark):
    rng = np.random.default_rng(3)
    pairs = rng.integers(1, 20, (12, 12))
    pairs[np.arange(12), (np.arange(12) + 1) % 12] = 900
    codes = (np.arange(12)[:, None] << 32 | np.arange(12)).astype(np.uint64)
    table = spark.createDataFrame([(0, bytearray(codes.tobytes()), bytearray(pairs.astype(np.int64).tobytes()))], "bucket int, hashes binary, counts binary")
    shares = pairs.sum(axis=0) / pairs.sum()
    vectors = scoring.train_vectors(table, shares)
    none = np.zeros(0)
    model = scoring.LanguageModel(none, none, none, shares, *vectors)
    found = np.array([[model.log10(np.array([i]), np.array([j]))[0] for j in range(12)] for i in range(12)])
    assert np.allclose((10**found).sum(axis=1), 1, atol=1e-4)
    assert (pairs * found).sum() > (pairs * np.log10(shares)).sum() * 0.6


def test_every_row_gets_its_own_language_scores(spark):
    rows = [(1, "a b a b"), (1, "b c"), (1, "b c"), (None, "a"), (None, None), (2, "a b a b")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = scoring.score_corpus(table, F.lit(True)).collect()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in found) == [(0, 1), (0, 2), (1, 3), (1, 3), (1, 5), (2, 5)]
    assert len({round(r.score, 6) for r in found if r.n_tokens == 5}) == len({round(r.score, 6) for r in found if r.n_tokens == 3}) == 1


def plain_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    digits = lambda m: re.sub(r"[^0-9]", "", m[0])

    def luhn(number: str) -> bool:
        total = 0
        for i, c in enumerate(reversed(number)):
            value = int(c) * (1 + i % 2)
            total += value - 9 if value > 9 else value
        return total % 10 == 0

    found = {
        "email": re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text),
        "ip": (m for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))),
        "card": (m for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (m for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(digits(m)) <= 15),
    }
    return {kind: [m.span() for m in matches] for kind, matches in found.items()}


def test_personal_data_patterns_and_other_spellings(spark, docs, nothing):
    rng = np.random.default_rng(6)
    for _ in range(5000):
        text = "".join(rng.choice(list("012 .-+@a()5"), size=rng.integers(50)))
        assert pii.pattern_spans(text) == plain_spans(text)
    # Made-up contact details.
    table = spark.createDataFrame([(1, "dial 415-555-0100 now"), (2, "it cost 1,234.50 on 2023-04-07 at 10:30"), (3, "é ann@example.org")], "doc_id int, text string")
    found = {r.doc_id: r for r in pii.find_personal_data(table).collect()}
    assert (found[1].n_phone, found[1].spans, found[2].spans, found[3].spans) == (0, "phone:5:17", "", "email:2:17")
    assert pii.find_personal_data(docs).count() == len(ODD_TEXTS) and pii.find_personal_data(nothing).count() == 0


def test_every_pipeline_stage_takes_odd_and_empty_tables(spark, docs, nothing, tokenizer, tmp_path):
    labels = [(i, i % 2, None) for i in range(len(ODD_TEXTS))] + [(None, 1, 0), (3, None, 1)]
    for name, table in (("odd", docs), ("empty", nothing)):
        folder = str(tmp_path / name)
        table.write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
        spark.createDataFrame([(1, PASSAGE), (None, None)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
        stored = spark.read.parquet(f"{folder}/documents.parquet")
        for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
            result = stage(spark, stored, folder)
            assert number == 4 or result.columns == stored.columns
            assert result.count() <= stored.count()
        assert corpus_pipeline.run(spark, folder).count() <= stored.count()
