"""Passages that repeat across documents, removed from all but the first document.

A window is a fixed number of consecutive words. Windows are dealt to shards by the
smallest hash among their shorter word runs, so equal windows always meet and neighbours
mostly stay together as one segment. Segments whose hash occurs in one document only are
left out early. Each shard indexes its segments (:mod:`chartframe.llm.fm_index`) and
searches it backwards for windows that a document with a smaller id also has.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from chartframe.llm.common import map_rows, utf8
from chartframe.llm.fm_index import FMIndex
from chartframe.session import settle

WINDOW = 50
#: Words in the runs whose smallest hash names a window's shard.
RUN = 16
#: Bits of the filter of hashes that occur in several documents (16 MB).
FILTER_BITS = 1 << 27
#: Words that one index holds, unless a single hash has more.
INDEX_WORDS = 250_000
_WORDS = re.compile(rb"[^\x20\x09-\x0D]+")
_BASE = 0x9E3779B97F4A7C15
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> list[np.ndarray]:
    """Powers of a fixed odd number and of its inverse modulo 2**64."""
    if len(_POWERS[0]) < n:
        for at, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(2 * n, base, np.uint64)
            steps[0] = 1
            _POWERS[at] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` neighbouring word hashes."""
    up, down = _powers(len(hashes) + 1)
    sums = np.r_[np.uint64(0), np.cumsum(hashes * up[: len(hashes)], dtype=np.uint64)]
    found = (sums[length:] - sums[:-length]) * down[: len(sums) - length]
    found = (found ^ (found >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return found ^ (found >> np.uint64(32))


def segments(words: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows and shard hash of a text's segments.

    A segment has at most ``window`` windows: any two of them touch or overlap.
    """
    if len(words) < window:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),)
    run = min(RUN, window)
    low = run_hashes(np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)), run)
    width, reach = window - run + 1, 1
    while reach < width:  # smallest of 1, 2, 4, .. neighbours
        step = min(reach, width - reach)
        low, reach = np.minimum(low[:-step], low[step:]), reach + step
    new = np.r_[True, low[1:] != low[:-1]]
    at = np.arange(len(low))
    starts = np.flatnonzero(new | ((at - np.maximum.accumulate(np.where(new, at, 0))) % window == 0))
    return starts, np.diff(np.r_[starts, len(low)]), low[starts]


def _shared_hashes(texts: DataFrame, window: int) -> np.ndarray:
    """A bit for each shard hash that occurs in more than one document.

    Other hashes may share a bit, which costs time but changes no result.
    """

    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [np.unique(segments(t.as_py().split(), window)[2]) for t in batch["text"]]
        ids = np.repeat(np.asarray(batch["doc_id"]), [len(f) for f in found])
        return pa.record_batch([pa.array(np.concatenate([*found, np.zeros(0, np.uint64)]).view(np.int64)), pa.array(ids)], ["shard", "doc_id"])

    seen = map_rows(texts.select("doc_id", "text"), "shard long, doc_id long", rows)
    seen = seen.groupBy("shard").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b")
    bit = F.pmod("shard", F.lit(FILTER_BITS))
    bytes_ = seen.groupBy(F.floor(bit / 8).alias("at")).agg(F.bit_or(F.expr(f"shiftleft(1, cast(pmod(shard, {FILTER_BITS}) % 8 as int))")).alias("bits"))
    found, table = np.zeros(FILTER_BITS // 8, np.uint8), bytes_.toArrow()
    found[np.asarray(table["at"])] = np.asarray(table["bits"]).astype(np.uint8)
    return found


def _candidates(texts: DataFrame, shared: np.ndarray, window: int) -> DataFrame:
    """The segments whose hash may occur in several documents, with their words."""
    spark = texts.sparkSession
    filter_ = spark.sparkContext.broadcast(shared)

    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        bits, found = filter_.value, []
        for at, text in enumerate(batch["text"]):
            words = text.as_py().split()
            starts, counts, shards = segments(words, window)
            bit = shards.view(np.int64) % FILTER_BITS
            for k in np.flatnonzero((bits[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1):
                start, count = int(starts[k]), int(counts[k])
                passage = b" ".join(words[start : start + count + window - 1])
                found.append((at, start, count, shards[k].astype(np.int64), passage))
        at, start, count, shard, passage = zip(*found, strict=True) if found else ((),) * 5
        at = pa.array(at, pa.int64())
        return pa.record_batch(
            [batch["doc_id"].take(at), batch["text_key"].take(at), pa.array(start, pa.int64()), pa.array(count, pa.int64()),
             pa.array(np.array(shard, np.int64)), pa.array(passage, pa.binary())],
            ["doc_id", "text_key", "start", "windows", "shard", "passage"],
        )

    return map_rows(texts, "doc_id long, text_key long, start long, windows long, shard long, passage binary", rows)


def repeated_windows(passages: list[bytes], owners: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last window of each passage that a passage with a smaller owner also has.

    Passages without such a window get -1 twice.
    """
    codes: dict[bytes, int] = {}
    texts = [[codes.setdefault(w, len(codes) + 1) for w in p.split()] for p in passages]
    sizes = np.array([len(t) for t in texts])
    symbols = np.fromiter(chain.from_iterable((*t, 0) for t in texts), np.int64, int(sizes.sum()) + len(texts))
    base = np.r_[0, np.cumsum(sizes + 1)[:-1]]
    ranks = np.unique(owners, return_inverse=True)[1]
    index = FMIndex(symbols, np.repeat(ranks, sizes + 1), 2 * window)
    count = sizes - window + 1

    def search(at: np.ndarray, asked: np.ndarray, upward: bool) -> np.ndarray:
        """The first window from ``at`` on (or down) that occurs, or -1, for the passages ``asked``."""
        found, asked, at = np.full(len(passages), -1), asked.copy(), at.copy()
        low, high, known = np.zeros(len(asked), np.int64), np.full(len(asked), len(symbols)), np.zeros(len(asked), np.int64)
        while len(asked):
            symbol = symbols[base[asked] + at + window - 1 - known]
            low, high, occurs = index.extend(symbol, low, high, ranks[asked])
            known = known + occurs
            done = known == window
            found[asked[done]] = at[done]
            # the last known + 1 words occur nowhere: no window that holds them all can
            at = np.where(occurs, at, at + (window - known if upward else -1))
            low, high, known = np.where(occurs, low, 0), np.where(occurs, high, len(symbols)), np.where(occurs, known, 0)
            going = ~done & (at >= 0) & (at < count[asked])
            asked, at, low, high, known = asked[going], at[going], low[going], high[going], known[going]
        return found

    first = search(np.zeros(len(passages), np.int64), np.arange(len(passages)), True)
    some = np.flatnonzero(first >= 0)
    return first, search(count[some] - 1, some, False)


def _search_shards(window: int):
    """Index and search the passages of a partition, sorted by shard hash, some shards at a time."""

    def searched(rows: pd.DataFrame) -> pd.DataFrame:
        first, last = repeated_windows(rows["passage"].to_list(), rows["owner"].to_numpy(), window)
        return pd.DataFrame({"key": rows["key"], "owner": rows["owner"], "first": first, "last": last})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, size = [], 0
        for batch in batches:
            ends = batch["passage"].str.len().cumsum() // 6
            for _, part in batch.groupby(ends // INDEX_WORDS):
                waiting.append(part)
                size += int(part["passage"].str.len().sum()) // 6
                if size >= INDEX_WORDS:
                    rows = pd.concat(waiting, ignore_index=True)
                    whole = (rows["shard"] != rows["shard"].iloc[-1]).to_numpy()
                    if whole.any():
                        yield searched(rows[whole].reset_index(drop=True))
                        waiting = [rows[~whole]]
                        size = int(waiting[0]["passage"].str.len().sum()) // 6
        if waiting:
            yield searched(pd.concat(waiting, ignore_index=True))

    return run


def repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Word spans that a document with a smaller id also has, in windows of ``window`` words.

    Returns ``doc_id, text_key`` (XXH64 of the text) and ``start, end`` (words, end
    excluded). Spans of one document may overlap. Rows with a null id take no part.
    """
    text = utf8(F.col("text"))
    texts = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("text_key")
    )
    found = _candidates(texts, _shared_hashes(texts, window), window)
    found = settle(found.withColumn("key", F.xxhash64("shard", "passage")), "passages")
    # equal passages are searched once, for the first document that has them
    distinct = found.groupBy("shard", "key", "passage").agg(F.min("doc_id").alias("owner"))
    searched = distinct.repartition("shard").sortWithinPartitions("shard").mapInPandas(
        _search_shards(window), "key long, owner long, first long, last long"
    )
    searched = settle(searched, "repeats").withColumnRenamed("key", "of")
    later = F.col("doc_id") > F.col("owner")
    spans = found.select("doc_id", "text_key", "start", "windows", "key").join(searched, F.col("key") == F.col("of"))
    return spans.where(later | (F.col("first") >= 0)).select(
        "doc_id", "text_key",
        (F.col("start") + F.when(later, 0).otherwise(F.col("first"))).alias("start"),
        (F.col("start") + F.when(later, F.col("windows") - 1).otherwise(F.col("last")) + window).alias("end"),
    )


def cut_words(text: bytes, spans: list[dict]) -> tuple[bytes, int]:
    """A text without the words of some spans, and how many words that removed.

    White space after a removed word goes with it; all other white space stays.
    """
    places = [m.start() for m in _WORDS.finditer(text)]
    goes = np.zeros(len(places) + 1, np.int8)
    for span in spans:
        goes[span["start"] : span["end"]] = 1
    turns = np.flatnonzero(np.diff(np.r_[1, goes[:-1], 1]))  # kept runs begin and end here
    places.append(len(text))
    kept = b"".join(text[places[a] : places[b]] for a, b in zip(turns[::2], turns[1::2], strict=True))
    return kept.rstrip(), int(goes.sum())


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove every word covered by a window that a document with a smaller id also has.

    Returns all columns of ``docs`` and ``kept_text``, ``n_words`` (before) and ``n_removed``;
    columns of these names are replaced. Windows are judged on the input, not on what is
    left. One row for each input row: rows that repeat an id never remove each other's
    words; rows with a null id stay whole and remove nothing; null texts count as empty. An
    empty table gives an empty result.
    """
    spans = repeated_spans(docs, window).groupBy(F.col("doc_id").alias("of_doc"), F.col("text_key").alias("of_text")).agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    docs = docs.drop("kept_text", "n_words", "n_removed")
    # as one column the rows' own names cannot clash with those below
    whole = docs.select(F.struct("*").alias("row"), "doc_id", utf8(F.col("text")).alias("text"))
    same = (F.col("doc_id") == F.col("of_doc")) & (F.xxhash64("text") == F.col("of_text"))
    joined = whole.join(spans, same, "left").select("row", "text", "spans")

    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        kept, n_words, n_removed = [], [], []
        for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist(), strict=True):
            left, removed = cut_words(text, spans) if spans else (text, 0)
            kept.append(left.decode())
            n_words.append(len(text.split()))
            n_removed.append(removed)
        new = [pa.array(kept, pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())]
        return pa.record_batch([batch["row"], *new], ["row", "kept_text", "n_words", "n_removed"])

    schema = StructType([StructField("row", docs.schema), StructField("kept_text", StringType()),
                         StructField("n_words", LongType()), StructField("n_removed", LongType())])
    return map_rows(joined, schema, rows).select("row.*", "kept_text", "n_words", "n_removed")
