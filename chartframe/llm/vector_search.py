"""Exact nearest neighbours by inner product.

Queries and candidates are cut into tiles. A task multiplies one block of queries with
one shard of candidates and keeps each query's best few; the lists are then merged in a
tree, so that no task reads more than a fixed number of lists for a query.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartframe.session import settle

QUERY_BLOCK = 4096
SHARD = 16384
#: Lists of one query that a merge step puts together.
FAN_IN = 32


#: Stands for a missing id while lists are merged: it comes after all others.
NO_ID = (1 << 63) - 1


def whole_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``key`` (of the row), ``vec_id`` and ``v``, each component x as ``floor(scale * x)``.

    Vectors that are null, or hold null or non-finite components, are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.where(F.col("embedding").isNotNull()).where(finite)
    return kept.select(
        F.monotonically_increasing_id().alias("key"), F.coalesce(F.col("vec_id").cast("long"), F.lit(NO_ID)).alias("vec_id"),
        F.transform("embedding", lambda x: F.floor(scale * x.cast("double"))).alias("v"))


def _best_of_tile(k: int):
    def best(queries: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        names = ["query", "query_id", "part", "key", "vec_id", "score"]
        if queries.empty or shard.empty:
            return pd.DataFrame({n: pd.Series(dtype="int64") for n in names})
        shard = shard.sort_values(["vec_id", "key"])
        ids, keys = shard["vec_id"].to_numpy(), shard["key"].to_numpy()
        q_ids, q_keys = queries["query_id"].to_numpy(), queries["query"].to_numpy()
        c, q = np.stack(shard["v"].to_list()), np.stack(queries["asked"].to_list())
        n, found = len(ids), []
        largest = int(np.abs(c).max(initial=0)) * int(np.abs(q).max(initial=0)) * max(1, c.shape[1])
        # doubles multiply whole numbers exactly below 2**53; longer ones need Python's integers
        kind = np.float64 if largest * n < 2**53 else object
        c = c.astype(kind).T
        for at in range(0, len(q), 256):
            scores = q[at : at + 256].astype(kind) @ c
            # one number orders by score, then by smaller id
            order = scores * n + np.arange(n - 1, -1, -1)
            own = q_keys[at : at + 256, None] == keys[None, :]
            order[own] = -(largest + 1) * n
            top = np.argsort(-order, axis=1)[:, :k] if kind is object or n <= k else np.argpartition(-order, k - 1, axis=1)[:, :k]
            rows = np.repeat(np.arange(len(top)), top.shape[1])
            kept = ~own[rows, top.ravel()]
            rows, cols = rows[kept], top.ravel()[kept]
            found.append(pd.DataFrame({
                "query": q_keys[at + rows], "query_id": q_ids[at + rows], "key": keys[cols], "vec_id": ids[cols], "score": scores[rows, cols]}))
        return pd.concat(found).assign(part=int(shard["part"].iloc[0]))[names].astype("int64")

    return best


def _keep_best(lists: DataFrame, k: int, *group: str) -> DataFrame:
    order = Window.partitionBy("query", *group).orderBy(F.desc("score"), "vec_id", "key")
    return lists.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """For every query the ``k`` other vectors with the highest inner product.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` tells of a ``vec_id`` whether
    it is a query. Returns ``query_id, rank`` (from 1), ``vec_id, score``; ties go to the
    smaller id, and missing ids come last. Rows that repeat an id are vectors of their own: each
    is a candidate for all others, and each asks if its id does. Which rows take part says :func:`whole_vectors`; vectors of different
    length are never compared; a query with fewer candidates gets them all. Scores that a
    long cannot hold stop the job. An empty table gives an empty result.
    """
    # written once, so that a row keeps its key
    whole = settle(whole_vectors(vectors).withColumn("dim", F.size("v")), "vectors")
    is_query = (F.col("vec_id") != NO_ID) & is_query
    n, n_queries = whole.agg(F.count("*"), F.count_if(is_query)).first()
    shards, blocks = -(-n // SHARD) or 1, -(-n_queries // QUERY_BLOCK) or 1
    part = F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int")
    block = F.pmod(F.xxhash64("key", F.lit(1)), F.lit(blocks)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    queries = whole.where(is_query).select(
        F.col("key").alias("query"), F.col("vec_id").alias("query_id"), F.col("v").alias("asked"),
        F.col("dim").alias("for_dim"), every(shards).alias("for_part"), block.alias("for_block"),
    )
    candidates = whole.select("key", "vec_id", "v", "dim", part.alias("part"), every(blocks).alias("block"))
    asked = queries.groupBy("for_dim", "for_part", "for_block")
    lists = asked.cogroup(candidates.groupBy("dim", "part", "block")).applyInPandas(
        _best_of_tile(k), "query long, query_id long, part int, key long, vec_id long, score long"
    )
    while shards > FAN_IN:
        lists = lists.withColumn("part", F.floor(F.col("part") / FAN_IN).cast("int"))
        lists = _keep_best(lists, k, "part").drop("rank")
        shards = -(-shards // FAN_IN)
    return _keep_best(lists, k).select("query_id", "rank", F.nullif("vec_id", F.lit(NO_ID)).alias("vec_id"), "score")
