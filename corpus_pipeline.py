"""From raw documents to packed training sequences, one operator after another.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, tables)`` and returns a
DataFrame that is written as Parquet and read again as the next step's documents.

All steps read whole texts of any length and take null ones as empty, keep columns of any
name, and give an empty table for an empty one. Rows that repeat an id or lack one are
documents like all others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartframe.llm import quality, simhash, substrings, toxicity
from chartframe.llm.common import id_remainder
from chartframe.llm.jobs import TOXIC_FROM, packed
from chartframe.session import read_table, settle


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.keep_good(docs)


def drop_toxic_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that are likely toxic, judged by a classifier learned from the labels."""
    usable = id_remainder(F.col("doc_id"), 4) != 2
    model = toxicity.learn(docs, read_table(spark, tables, "labels"), usable)
    return toxicity.with_toxicity(docs, model, "_toxicity").where(F.col("_toxicity") < TOXIC_FROM).drop("_toxicity")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id, if any has one."""
    # written once, so that a row keeps its number
    rows = settle(docs.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("row")), "numbered")
    groups = simhash.near_duplicates(rows.select(F.col("number").alias("doc_id"), F.col("row.text").alias("text")))
    members = groups.select(F.col("doc_id").alias("number"), "component_id").join(rows.select("number", F.col("row.doc_id").alias("id")), "number")
    first = F.min_by("number", F.struct(F.col("id").isNull(), "id", "number"))
    return rows.join(members.groupBy("component_id").agg(first.alias("number")), "number", "left_semi").select("row.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Remove passages that a document has from all with larger ids.

    Rows without an id stay whole, and rows with the same id keep what they share.
    """
    cut = substrings.remove_repeats(docs)
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    return cut.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pack the tokenized documents into sequences of 1,024 tokens."""
    return packed(docs)


STAGES = [
    ("quality rules", keep_good_texts),
    ("toxicity", drop_toxic_texts),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents of ``tables``."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
