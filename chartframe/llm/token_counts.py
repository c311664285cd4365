"""Token counts of documents without tokenizing each of them.

The distinct words of the corpus are visited in sorted order, which is a walk through
their trie: what a word shares with the one before it is not computed again. For every
prefix the walk keeps the number of its tokens and the last of them. Merges are local:
a piece can end a prefix only if it and the token before it stay apart when merged, and
exactly one piece does, so counts equal those of the tokenizer. Documents then add up the
counts of their words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartframe.llm.common import map_rows, utf8
from chartframe.llm.piece_table import SPACE_MARK, PieceTable
from chartframe.llm.word_tables import count_words, frequent_words
from chartframe.session import settle


class TrieWalk:
    """Token counts of words that arrive in sorted order."""

    def __init__(self, pieces: PieceTable) -> None:
        self.pieces = pieces
        self.word, self.tokens, self.last = "", [0], [""]

    def count(self, word: str) -> int:
        """Tokens of a word; prefixes shared with the word before are known already."""
        shared = 0
        for a, b in zip(self.word, word, strict=False):
            if a != b:
                break
            shared += 1
        del self.tokens[shared + 1 :], self.last[shared + 1 :]
        ids, tokens, last, apart = self.pieces.ids, self.tokens, self.last, self.pieces.stays_apart
        for end in range(shared + 1, len(word) + 1):
            for start in range(max(0, end - self.pieces.longest), end):
                piece = word[start:end]
                if piece in ids and apart(last[start], piece):
                    tokens.append(tokens[start] + 1)
                    last.append(piece)
                    break
            else:  # a character without a piece becomes its bytes, and nothing merges with it
                tokens.append(tokens[end - 1] + len(word[end - 1].encode()))
                last.append("")
        self.word = word
        return tokens[-1]


def word_tokens(counts: DataFrame, model: bytes) -> DataFrame:
    """Add ``tokens`` to a table of distinct words (``word, n``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        walk = TrieWalk(PieceTable(model))
        for batch in batches:
            words = (w.decode().replace(" ", SPACE_MARK) for w in batch["word"].to_pylist())
            yield pa.record_batch([batch["word"], batch["n"], pa.array(map(walk.count, words), pa.int64())], ["word", "n", "tokens"])

    ordered = counts.repartitionByRange("word").sortWithinPartitions("word")
    return ordered.select("word", "n").mapInArrow(run, "word binary, n long, tokens long")


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """Number of tokens of every whole text: ``doc_id, n_tokens``.

    ``model_file`` is a SentencePiece model with byte-pair merges. One row for each input
    row, repeated rows and null ids included; null and empty texts have no tokens; an
    empty table gives an empty result; other columns are ignored.
    """
    with open(model_file, "rb") as file:
        model = file.read()
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8(F.col("text")).alias("text"))
    known = settle(word_tokens(settle(count_words(texts, PieceTable.parts), "words"), model), "word-tokens")
    table = frequent_words(known)
    frequent = docs.sparkSession.sparkContext.broadcast(dict(zip(table["word"].to_pylist(), table["tokens"].to_pylist(), strict=True)))

    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        of, sums, rare = frequent.value, [], []
        for text in batch["text"]:
            parts = PieceTable.parts(text.as_py())
            found = [of.get(p, 0) for p in parts]
            sums.append(sum(found))
            rare.append(list(Counter(p for p, n in zip(parts, found, strict=True) if not n).items()))
        rare_type = pa.list_(pa.struct([("word", pa.binary()), ("times", pa.int64())]))
        rare = pa.array([[{"word": w, "times": n} for w, n in r] for r in rare], rare_type)
        return pa.record_batch([batch["doc_id"], pa.array(np.array(sums, np.int64)), rare], ["doc_id", "tokens", "rare"])

    counted = map_rows(texts, "doc_id long, tokens long, rare array<struct<word: binary, times: long>>", rows)
    counted = settle(counted.withColumn("row", F.monotonically_increasing_id()), "counted")
    words = counted.select("row", F.inline("rare")).join(known.select("word", F.col("tokens").alias("each")), "word")
    more = words.groupBy("row").agg(F.sum(F.col("times") * F.col("each")).alias("more"))
    total = F.col("tokens") + F.coalesce("more", F.lit(0))
    return counted.select("row", "doc_id", "tokens").join(more, "row", "left").select("doc_id", total.alias("n_tokens"))
