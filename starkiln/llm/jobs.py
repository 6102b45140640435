"""Corpus jobs: each takes the session and a folder of tables and returns a DataFrame.

Tables read: documents (doc_id, text, lang, source, n_chars), pages (page_id,
url, html), labels (doc_id, quality, toxic), embeddings (vec_id, embedding)
and benchmark (item_id, text).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkiln.llm import (
    bpe,
    decontamination,
    line_dedup,
    pii,
    quality,
    quality_rules,
    scoring,
    sharding,
    shingle_join,
    url_filter,
    vector_join,
)
from starkiln.session import checkpoint_dir, scratch_path
from starkiln.sources.tables import read_table

URL_RULES = [
    url_filter.Rule("net", "/", "block"),
    url_filter.Rule("example.net", "/en/", "allow"),
    url_filter.Rule("example.com", "/de/", "block"),
    url_filter.Rule("org", "/fr/", "allow"),
]


def shard_documents(spark: SparkSession, tables_dir: str, n_shards: int = 8) -> DataFrame:
    """Deal all documents to shards of nearly equal bytes through a stored slot map."""
    checkpoint_dir(spark)
    text = F.coalesce(F.col("text"), F.lit(""))
    records = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        sharding.virtual_slot("doc_id").alias("virtual_slot"),
    )
    records = records.checkpoint(eager=True)
    slot_map = sharding.assign_slots(sharding.slot_sizes(records), n_shards)
    slot_map = sharding.save_map(slot_map, scratch_path(spark, "slot-map"), 1)
    placed = sharding.place_records(records, slot_map, ["doc_id", "text_crc32", "size"])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )


def drop_site_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the lines that stand on many of their source's pages."""
    checkpoint_dir(spark)
    return line_dedup.drop_boilerplate(read_table(spark, tables_dir, "documents"))


def filter_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every page URL by rules and by the pages seen on its host.

    A page counts as bad when its visible text has too few words or repeats too
    many of them (see `quality_rules`), so every outcome belongs to its page.
    """
    checkpoint_dir(spark)
    table = read_table(spark, tables_dir, "pages")
    pages = table.select("page_id", "url")
    text = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1>|<[^>]*>", " ")
    seen = quality_rules.measure_texts(table.select(url_filter.split_url(F.col("url"))[0].alias("host"), text.alias("text")))
    outcomes = seen.select("host", quality_rules.fixed_limits_failed().cast("int").alias("bad")).checkpoint(eager=True)
    return url_filter.judge_urls(pages, outcomes, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "bad_rate", "bad_rate_bound"
    )


def tokenize_documents(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Encode and decode every document; returns token counts and digests of ids and text."""
    return bpe.round_trip_digests(read_table(spark, tables_dir, "documents"), tokenizer_file or default_tokenizer())


def group_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by 85 % similar sets of four-word sequences."""
    return shingle_join.similar_documents(read_table(spark, tables_dir, "documents"), width=4, percent=85)


def link_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of near-equal vectors of every embedding, and its group."""
    return vector_join.similar_vectors(read_table(spark, tables_dir, "embeddings"), cosine=0.9)


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that stand in documents, with their place and number of edits."""
    return decontamination.find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def score_quality(spark: SparkSession, tables_dir: str, threshold: float = 0.7) -> DataFrame:
    """Score every document's quality; a fourth of the ids is held out from training."""
    checkpoint_dir(spark)
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "quality")
    held_out = quality.fold_of("doc_id", 4) == 2
    model = quality.train(docs.join(labels.filter(~held_out), "doc_id"))
    scored = quality.score_texts(docs, model).drop("text")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def score_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document under a language model; a seventh of the ids is held out."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = quality.fold_of("doc_id", 7) == 2
    scored = scoring.score_corpus(docs, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts, digest and spans."""
    return pii.find_personal_data(read_table(spark, tables_dir, "documents"))


def apply_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document by quality rules whose cutoffs are set on the labelled ones, per language."""
    checkpoint_dir(spark)
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "lang", "text")
    measured = quality_rules.measure_texts(docs).checkpoint(eager=True)
    labels = read_table(spark, tables_dir, "labels").groupBy("doc_id").agg((F.min("quality") == 1).alias("good"))
    cutoffs = quality_rules.fit_cutoffs(measured.join(labels, "doc_id")).checkpoint(eager=True)
    return quality_rules.apply_rules(measured, cutoffs).drop("lang", "n_lines", "n_marks", "n_capitals").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rules"
    )


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
