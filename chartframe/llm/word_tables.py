"""Tables of the distinct words of a corpus, and how tasks look words up in them.

A corpus has far too many distinct words to send to every task, yet a bounded number of
frequent ones covers most of its text. Those are broadcast; the remaining words of a
document are joined with the whole table.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Frequent words that are broadcast, and the longest of them in bytes: 26 MB at most.
FREQUENT = 400_000
LONGEST = 64
#: Distinct words that a task counts before it hands them on.
HELD = 1_000_000


def count_words(texts: DataFrame, split: Callable[[bytes], list[bytes]]) -> DataFrame:
    """How often each word occurs in the binary column ``text``: ``word, n``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def rows() -> pa.RecordBatch:
            return pa.record_batch([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch["text"]:
                counts.update(split(text.as_py()))
                if len(counts) > HELD:
                    yield rows()
                    counts.clear()
        yield rows()

    return texts.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame, limit: int = FREQUENT) -> pa.Table:
    """The rows of ``counts`` (``word, n`` and more) for the most frequent words.

    Words of equal frequency are all taken or all left, at most ``limit`` in total.
    """
    short = counts.where(F.length("word") <= LONGEST)
    # frequencies beyond the limit cannot matter one by one
    per_n = short.groupBy(F.least("n", F.lit(limit)).alias("n")).agg(F.count("*").alias("words"))
    more = F.sum("words").over(Window.orderBy(F.desc("n")))
    least = per_n.withColumn("total", more).where(F.col("total") <= limit).agg(F.min("n")).first()[0]
    return short.where(F.col("n") >= (least if least is not None else 1 << 62)).toArrow()
