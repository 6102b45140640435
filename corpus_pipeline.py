"""A text corpus made ready for training, in five stages.

Each stage takes the session, the documents that the stage before it kept and
the folder of tables, and returns documents; the last returns token ids.
Between stages the documents are written as Parquet and read again, so a lost
executor costs no more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkiln.llm import bpe, decontamination, line_dedup, quality, shingle_join
from starkiln.llm.jobs import default_tokenizer
from starkiln.operators.lookup import lookup_join
from starkiln.session import checkpoint_dir, scratch_path
from starkiln.sources.tables import read_table

MIN_QUALITY = 0.5


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the classifier, fitted on the labelled ones, finds good."""
    labelled = read_table(spark, tables_dir, "documents").select("doc_id", "text").join(read_table(spark, tables_dir, "labels").select("doc_id", "quality"), "doc_id")
    scored = quality.score_texts(docs, quality.train(labelled), score_col="_quality")
    return scored.filter(F.col("_quality") >= MIN_QUALITY).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without their source's boilerplate lines."""
    checkpoint_dir(spark)
    kept = line_dedup.drop_boilerplate(docs)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, that of the smallest id, of each group of near copies.

    Rows are told apart by a number of their own, as ids can repeat or be null.
    It is written with them: numbers given anew at each reading could differ.
    """
    checkpoint_dir(spark)
    path = scratch_path(spark, "numbered")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    numbered = spark.read.parquet(path)
    groups = shingle_join.similar_documents(numbered, "_row", width=5, percent=80)
    copies = groups.filter(F.col("_row") != F.col("component_id")).select("_row", "component_id").checkpoint(eager=True)
    members = copies.unionByName(copies.select(F.col("component_id").alias("_row"), "component_id").distinct())
    members = lookup_join(numbered.select("_row", "doc_id"), members, "_row").checkpoint(eager=True)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    kept = members.groupBy("component_id").agg(F.min(order)["_row"].alias("_row")).select("_row")
    removed = lookup_join(members.select("_row"), kept, "_row", how="left_anti").checkpoint(eager=True)
    return lookup_join(numbered, removed, "_row", how="left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return decontamination.drop_leaking(docs, read_table(spark, tables_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of every document."""
    return bpe.encode_documents(docs.select("doc_id", "lang", "source", "text"), default_tokenizer()).drop("text")


STAGES = [
    ("quality", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near copies", keep_one_of_each_group),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table `documents`, written to the shared scratch folder in between."""
    docs = read_table(spark, tables_dir, "documents")
    root = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
