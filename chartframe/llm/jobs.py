"""The corpus operators as jobs over a folder of Parquet tables.

Each job takes ``(spark, tables)`` and returns one row per document (or page, or query)
with whole-number ids and short digests, so that results are easy to compare.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartframe.llm import (
    language_id,
    language_model,
    packing,
    pieces,
    quality,
    simhash,
    substrings,
    token_counts,
    toxicity,
    url_filter,
    vector_search,
)
from chartframe.llm.common import SPACE, id_remainder
from chartframe.session import read_table

URL_RULES = {
    "com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block",
}
TOXIC_FROM = 0.3


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of near-duplicate documents: fingerprints of 3-word shingles, at most 3 bits apart."""
    return simhash.near_duplicates(read_table(spark, tables, "documents"))


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Which web pages to fetch, from their URLs."""
    return url_filter.filter_urls(read_table(spark, tables, "pages"), URL_RULES)


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents are fit for training, from the shape of their text."""
    return quality.judge_quality(read_table(spark, tables, "documents"))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector among all vectors."""
    return vector_search.top_k(read_table(spark, tables, "embeddings"), F.col("vec_id") % 50 == 0, 5)


def packed(docs: DataFrame) -> DataFrame:
    """Documents packed into sequences of 1,024 tokens of the byte-level vocabulary."""
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        special = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"), special=special)


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens."""
    return packed(read_table(spark, tables, "documents"))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is held out to measure it."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    held_out = id_remainder(F.col("doc_id"), 4) == 2
    model = toxicity.learn(docs, read_table(spark, tables, "labels"), ~held_out)
    scored = toxicity.with_toxicity(docs, model, "score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document without passages that an earlier document has."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    words = F.trim(F.regexp_replace("kept_text", f"[{SPACE}]+", " "))
    return substrings.remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def text_likelihoods(spark: SparkSession, tables: str) -> DataFrame:
    """How likely each document is under a language model of nine tenths of them."""
    docs = read_table(spark, tables, "documents")
    held_out = id_remainder(F.col("doc_id"), 10) == 0
    return language_model.score_texts(docs, ~held_out).withColumn("held_out", held_out).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """How many tokens each document has."""
    return token_counts.count_tokens(read_table(spark, tables, "documents"), tokenizer_file("piece_bpe_32k.model"))


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's piece ids, and whether they decode to its text."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    file = tokenizer_file("piece_bpe_32k.model")
    decoded = pieces.decode(pieces.encode(docs, file), file)
    return decoded.select("doc_id", "ids", (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document; a fifth of the labels is held out to measure it."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text", "lang")
    held_out = id_remainder(F.col("doc_id"), 5) == 0
    told = language_id.with_language(docs.drop("lang"), language_id.learn(docs, ~held_out), "lang_pred")
    return told.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_pred_score").alias("score"))
