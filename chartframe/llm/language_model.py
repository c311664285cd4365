"""Scores of texts under a log-bilinear language model.

The model predicts a word's class from the two words before it: their vectors, weighed by
place, are multiplied with the vectors of all classes. Each frequent word is a class of its
own; all others share classes by their last letters, inside which counts decide. Training
tells true next classes from noise (noise-contrastive estimation), so it needs no sum over
classes; scoring does that sum for all distinct contexts of a batch as one matrix product.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartframe.llm.common import map_rows, utf8
from chartframe.llm.word_tables import count_words, frequent_words
from chartframe.session import settle

OWN, SHARED = 384, 127
END = OWN + SHARED  # the class of a text's end, which also stands before its start
CLASSES = END + 1
DIM, NOISE, STEP_WORDS, ROUNDS, RATE = 16, 64, 8192, 2, 0.1
SMOOTHING = 0.1
PLACES = 2


def split_words(text: bytes) -> list[bytes]:
    return text.lower().split()


def shared_class(word: bytes) -> int:
    """Class of a word without its own, from its last two bytes."""
    return OWN + xxhash.xxh32_intdigest(word[-2:]) % SHARED


class _SharedClasses(dict):
    def __missing__(self, ending: bytes) -> int:
        self[ending] = found = shared_class(ending)
        return found


_SHARED_CLASSES = _SharedClasses()


@dataclass
class Vocabulary:
    """Frequent words, each with its class and the logarithm of its smoothed count."""

    words: dict[bytes, int]
    logs: np.ndarray
    classes: np.ndarray

    def codes(self, text: bytes) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """Class of each word and of the end, each word's place among the frequent ones (or
        -1), and the words that are not frequent."""
        words = split_words(text)
        at = np.fromiter((self.words.get(w, -1) for w in words), np.int64, len(words))
        classes, rare = np.append(self.classes[at], END), [words[i] for i in np.flatnonzero(at < 0)]
        classes[:-1][at < 0] = [_SHARED_CLASSES[w[-2:]] for w in rare]
        return classes, at, rare


def _contexts(codes: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Next class and the two classes before it for all words of some coded texts, and where
    each text's words begin."""
    texts = [np.frombuffer(c.as_buffer(), "<u2") for c in codes]
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    start = np.full(PLACES, END, "<u2")
    padded = np.concatenate([start, *(part for t in texts for part in (t, start))]).astype(np.int64)
    at = np.arange(lengths.sum()) + PLACES * np.repeat(np.arange(1, len(texts) + 1), lengths)
    return padded[at], np.stack([padded[at - 1], padded[at - 2]], 1), np.cumsum(lengths) - lengths


def start_parameters(noise: np.ndarray) -> np.ndarray:
    """One row per class (vector as context, vector as next word, base score) and one that
    weighs the places of the context."""
    table = np.random.default_rng(7).normal(0, 0.1, (CLASSES + 1, 2 * DIM + 1))
    table[:CLASSES, -1] = np.log(noise)
    table[CLASSES] = np.r_[np.full(DIM, 1.0), np.full(DIM, 0.5), 0.0]
    return table


def _gather(rows: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    """Sum of the rows that go to each of ``n`` places."""
    order = np.argsort(at.astype(np.uint16), kind="stable")  # 16-bit keys sort in linear time
    sorted_at = at[order]
    starts = np.flatnonzero(np.r_[True, sorted_at[1:] != sorted_at[:-1]])
    out = np.zeros((n, rows.shape[1]), rows.dtype)
    out[sorted_at[starts]] = np.add.reduceat(rows[order], starts, axis=0)
    return out


def train_step(table: np.ndarray, squares: np.ndarray, noise: np.ndarray, target: np.ndarray, context: np.ndarray, rng: np.random.Generator) -> None:
    """One step of noise-contrastive estimation with per-parameter rates; changes ``table``."""
    seen, said, base, weigh = table[:CLASSES, :DIM], table[:CLASSES, DIM:-1], table[:CLASSES, -1], table[CLASSES, :-1].reshape(PLACES, DIM)
    drawn = rng.choice(CLASSES, NOISE, p=noise)
    first, second = seen[context[:, 0]], seen[context[:, 1]]
    guess = first * weigh[0] + second * weigh[1]
    sigmoid = lambda x: 0.5 + 0.5 * np.tanh(0.5 * x)
    base = base - np.log(NOISE * noise).astype(base.dtype)
    wanted, other = said[target], said[drawn]
    true = 1 - sigmoid((guess * wanted).sum(1) + base[target])
    false = -sigmoid(guess @ other.T + base[drawn])
    back = true[:, None] * wanted + false @ other
    up = np.zeros_like(table)
    up[:CLASSES, DIM:] = _gather(np.c_[true[:, None] * guess, true], target, CLASSES)
    up[:CLASSES, DIM:] += _gather(np.c_[false.T @ guess, false.sum(0)], drawn, CLASSES)
    for place, before in enumerate((first, second)):
        up[:CLASSES, :DIM] += _gather(back * weigh[place], context[:, place], CLASSES)
        up[CLASSES, place * DIM : (place + 1) * DIM] = (back * before).sum(0)
    up /= len(target)
    squares += up**2
    table += RATE * up / np.sqrt(squares + 1e-10)


def train(coded: DataFrame, noise: np.ndarray) -> np.ndarray:
    """Parameters after one pass over all ``coded`` texts, in rounds over different documents.

    In a round every task trains a copy on its own documents; the copies' mean, weighed by
    their words, starts the next round.
    """
    table = start_parameters(noise)
    for number in range(ROUNDS):

        def run(batches: Iterator[pa.RecordBatch], table: np.ndarray = table, number: int = number) -> Iterator[pa.RecordBatch]:
            mine = table.astype(np.float32)
            squares, rng, seen = np.zeros_like(mine), np.random.default_rng(number), 0
            for batch in batches:
                target, context, _ = _contexts(batch["codes"])
                order = rng.permutation(len(target))
                for at in range(0, len(order), STEP_WORDS):
                    part = order[at : at + STEP_WORDS]
                    train_step(mine, squares, noise, target[part], context[part], rng)
                seen += len(target)
            if seen:
                columns = [pa.array(np.arange(len(mine))), pa.array(np.full(len(mine), float(seen))), *map(pa.array, (mine.astype(float) * seen).T)]
                yield pa.record_batch(columns, ["row", "seen", *names])

        names = [f"p{i}" for i in range(table.shape[1])]
        part = coded.where(F.pmod(F.xxhash64("doc_id"), F.lit(ROUNDS)) == number).select("codes")
        copies = part.mapInArrow(run, "row long, seen double, " + ", ".join(f"{n} double" for n in names))
        for row in copies.groupBy("row").agg(*(F.sum(n) / F.sum("seen") for n in names)).collect():
            table[row[0]] = row[1:]
    return table


def log_probabilities(table: np.ndarray, target: np.ndarray, context: np.ndarray) -> np.ndarray:
    """Natural log-probability of each next class, normalised over all classes."""
    table = table.astype(np.float32)
    said, base, weigh = table[:CLASSES, DIM:-1], table[:CLASSES, -1], table[CLASSES, :-1].reshape(PLACES, DIM)
    pairs, which = np.unique(context @ np.array([CLASSES, 1]), return_inverse=True)
    guess = (table[:CLASSES, :DIM][np.stack([pairs // CLASSES, pairs % CLASSES], 1)] * weigh).sum(1)
    total = np.empty(len(pairs))
    for at in range(0, len(pairs), 4096):
        scores = guess[at : at + 4096] @ said.T + base
        top = scores.max(1, keepdims=True)
        total[at : at + 4096] = top[:, 0] + np.log(np.exp(scores - top).sum(1))
    return np.einsum("ij,ij->i", guess[which], said[target]) + base[target] - total[which]


def score_texts(docs: DataFrame, learns: Column) -> DataFrame:
    """Score every whole text under a model of the documents for which ``learns`` is true.

    Tokens are a text's words (ASCII lower case) and its end. Returns ``doc_id, n_tokens,
    n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (log10 probability
    under smoothed word counts) and ``score`` (under the model). One row for each input
    row, repeated rows and null ids included; null texts count as empty; an empty table
    gives an empty result; if nothing trains, every class is equally likely.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8(F.col("text")).alias("text"), learns.alias("learns"))
    counts = settle(count_words(texts.where("learns"), split_words), "words")
    n_docs, (n_words, kinds) = texts.where("learns").count(), counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    n_all, kinds = n_words + n_docs, kinds + (n_docs > 0)
    table = frequent_words(counts)
    words, n = np.array(table["word"].to_pylist(), object), np.asarray(table["n"]).astype(np.int64)
    order = np.lexsort((words, -n)) if len(n) else np.zeros(0, np.int64)
    words, n = words[order], n[order]
    own = [bytes(w) for w in words[:OWN]]
    ending = F.when(F.length("word") > 1, F.expr("substring(word, length(word) - 1, 2)")).otherwise(F.col("word"))
    in_shared, kinds_shared = np.zeros(CLASSES), np.zeros(CLASSES)
    for row in counts.where(~F.col("word").isin(own)).groupBy(ending.alias("e")).agg(F.sum("n").alias("n"), F.count("*").alias("k")).toLocalIterator():
        in_shared[shared_class(bytes(row["e"]))] += row["n"]
        kinds_shared[shared_class(bytes(row["e"]))] += row["k"]
    noise = in_shared + 1.0
    noise[: len(own)] += n[:OWN]
    noise[END] += n_docs
    noise /= noise.sum()
    classes = np.array([*range(len(own)), *(shared_class(bytes(w)) for w in words[OWN:]), END], np.int64)
    logs = np.log10(np.append(n, 1) + SMOOTHING)
    vocabulary = spark.sparkContext.broadcast(Vocabulary({bytes(w): i for i, w in enumerate(words)}, logs, classes))
    # a word's share of its class: (count + smoothing) / room, with room for one unseen word
    room = np.log10(in_shared + SMOOTHING * (kinds_shared + 1))
    base_room = float(np.log10(n_all + SMOOTHING * (kinds + 1)))
    end_score = float(np.log10(n_docs + SMOOTHING))

    def code(batch: pa.RecordBatch) -> pa.RecordBatch:
        known, rows = vocabulary.value, []
        for text in batch["text"]:
            codes, at, rare = known.codes(text.as_py())
            seen, shared = at[at >= 0], codes[:-1][codes[:-1] >= OWN]
            base = known.logs[seen].sum() + end_score - base_room * len(codes)
            in_class = known.logs[seen[seen >= OWN]].sum() - room[shared].sum()
            left = [{"word": w, "times": k} for w, k in Counter(rare).items()]
            rows.append((codes.astype("<u2").tobytes(), len(codes), len(seen) + (n_docs > 0), base, in_class, left))
        rare_type = pa.list_(pa.struct([("word", pa.binary()), ("times", pa.int64())]))
        types = [pa.binary(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), rare_type]
        columns = [pa.array([r[i] for r in rows], t) for i, t in enumerate(types)]
        return pa.record_batch([batch["doc_id"], batch["learns"], *columns], ["doc_id", "learns", "codes", "n_tokens", "known", "base", "in_class", "rare"])

    # texts are split into words once; training and scoring read two bytes a word
    coded = map_rows(
        texts, "doc_id long, learns boolean, codes binary, n_tokens long, known long, base double, in_class double, "
        "rare array<struct<word: binary, times: long>>", code
    )
    coded = settle(coded.withColumn("row", F.monotonically_increasing_id()), "coded-texts")
    model = train(coded.where("learns"), noise)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, 1000) for b in batches for at in range(0, b.num_rows, 1000)):
            target, context, starts = _contexts(batch["codes"])
            by_class = np.add.reduceat(log_probabilities(model, target, context), starts) / np.log(10)
            columns = [batch[name] for name in kept]
            yield pa.record_batch([*columns, pa.array(by_class + np.asarray(batch["in_class"]))], [*kept, "by_model"])

    kept = ["row", "doc_id", "n_tokens", "known", "base"]
    scored = coded.select(*kept, "in_class", "codes").mapInArrow(
        score, "row long, doc_id long, n_tokens long, known long, base double, by_model double"
    )
    words_left = coded.select("row", F.inline("rare")).join(counts, "word", "left")
    more = words_left.groupBy("row").agg(
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("more"),
        F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("more_known"),
    )
    add = lambda column, extra: F.col(column) + F.coalesce(extra, F.lit(0))
    return scored.join(more, "row", "left").select(
        "doc_id", "n_tokens", add("known", "more_known").alias("n_known"), F.lit(n_all).cast("long").alias("train_tokens"),
        add("base", "more").alias("base_score"), add("by_model", "more").alias("score"),
    )
