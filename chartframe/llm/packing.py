"""Packing tokenized documents into as few sequences as possible.

Documents become pieces of at most one sequence's length. How well pieces pack depends
only on how many there are of each length, so a grouping genetic algorithm works on these
counts, whose number the sequence length bounds, however many documents there are. A
solution is a set of bin patterns (lengths that share a sequence) with repeat counts.
Islands of solutions evolve as Spark tasks and exchange their best between epochs. Ranks
within each length then tell every piece its place in the chosen patterns.
"""

from __future__ import annotations

import base64
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartframe.session import settle

ISLANDS, EPOCHS, GENERATIONS, POPULATION = 6, 3, 12, 8

Patterns = dict[tuple[int, ...], int]

NAMES = ["doc_id", "piece", "start", "length", "ids_crc32", "chunk", "place"]
TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]


#: How the vocabulary's makers cut texts before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def open_tokenizer(ranks: str, special: dict[str, int] | None = None) -> tiktoken.Encoding:
    """The tokenizer of a rank file's content and of ``special`` tokens by their names."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    known = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("packing", pat_str=PATTERN, mergeable_ranks=known, special_tokens=special or {})


def pieces(docs: DataFrame, tokenizer: str, room: int, end_id: int, special: dict[str, int] | None = None) -> DataFrame:
    """Tokenize whole texts and cut those longer than ``room`` tokens.

    The pieces of a cut document are ``room`` tokens long, but the first may be shorter.
    Returns ``doc_id, piece, start, length, ids_crc32`` and, to number pieces of equal
    length, the task that made a piece (``chunk``) and its place among those of its length
    there (``place``).
    """
    with open(tokenizer, encoding="ascii") as file:
        model = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, names = open_tokenizer(model, special), tuple(special or ())

        def encode(text: str) -> list[int]:
            return opened.encode(text, allowed_special="all") if any(n in text for n in names) else opened.encode_ordinary(text)

        chunk, places = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = np.array([*encode(text.as_py()), end_id], "<u4").tobytes()
                total = len(ids) // 4
                starts = [0, *range(total % room or room, total, room)]
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], total], strict=True)):
                    rows.append((doc_id, piece, a, b - a, zlib.crc32(ids[4 * a : 4 * b]), chunk, places[b - a]))
                    places[b - a] += 1
            if rows:
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), TYPES, strict=True)]
                yield pa.record_batch(columns, NAMES)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long, chunk int, place long"
    )


def best_fit(left: np.ndarray, room: int, rng: np.random.Generator, skip: float = 0.0) -> Patterns:
    """Pack counts per length into patterns: the longest first, then always what fits best.

    ``left[n]`` is how many pieces of length n there are; the array is used up. With a
    chance of ``skip`` the second-best length is taken, which makes solutions differ.
    """
    found: Patterns = {}
    while (lengths := np.flatnonzero(left)).size:
        pattern, free, spare = [], room, left.copy()
        while free > 0:
            fit = lengths[: np.searchsorted(lengths, free, "right")]
            fit = fit[spare[fit] > 0]
            if not fit.size:
                break
            if pattern and spare[free] == 0 and fit.size > 1:
                # two pieces that fill the rest exactly are better than the longest alone
                exact = fit[spare[free - fit] > (2 * fit == free)]
                fit = exact if exact.size else fit
            take = int(fit[-2] if fit.size > 1 and rng.random() < skip else fit[-1])
            pattern.append(take)
            spare[take] -= 1
            free -= take
        needs = Counter(pattern)
        times = int(min(left[n] // k for n, k in needs.items()))
        key = tuple(sorted(pattern, reverse=True))
        found[key] = found.get(key, 0) + times
        for n, k in needs.items():
            left[n] -= k * times
    return found


def crossover(one: Patterns, other: Patterns, counts: np.ndarray, room: int, rng: np.random.Generator) -> Patterns:
    """Put well-filled bins of one solution into another and repack what they displace.

    Bins of ``other`` are kept as far as the pieces that the injected bins leave allow.
    """
    left, child = counts.copy(), {}

    def keep(pattern: tuple[int, ...], times: int) -> None:
        needs = Counter(pattern)
        times = int(min(times, *(left[n] // k for n, k in needs.items())))
        if times > 0:
            child[pattern] = child.get(pattern, 0) + times
            for n, k in needs.items():
                left[n] -= k * times

    full = [p for p in one if sum(p) >= room - rng.integers(0, 4)]
    for at in rng.permutation(len(full))[: max(1, len(full) // 2)]:
        keep(full[at], one[full[at]])
    for pattern in sorted(other, key=lambda p: -sum(p)):
        if sum(pattern) >= room - 8:
            keep(pattern, other[pattern])
    for pattern, times in best_fit(left, room, rng, 0.1).items():
        child[pattern] = child.get(pattern, 0) + times
    return child


def fitness(patterns: Patterns, room: int) -> tuple[int, float]:
    """Fewest sequences first; of equal ones, the most unevenly filled."""
    return sum(patterns.values()), -sum(t * (sum(p) / room) ** 2 for p, t in patterns.items())


def evolve(counts: np.ndarray, room: int, start: list[Patterns], seed: int) -> Patterns:
    """One island's best solution after some generations."""
    rng = np.random.default_rng(seed)
    least = -(-int(counts @ np.arange(len(counts))) // room)
    living = start + [best_fit(counts.copy(), room, rng, 0.05 * i) for i in range(POPULATION - len(start))]
    for _ in range(GENERATIONS):
        living.sort(key=lambda p: fitness(p, room))
        if fitness(living[0], room)[0] <= least:
            break
        half = living[: POPULATION // 2]
        pairs = rng.integers(0, len(half), (POPULATION - len(half), 2))
        living = half + [crossover(half[a], half[b], counts, room, rng) for a, b in pairs]
    return min(living, key=lambda p: fitness(p, room))


def pack_counts(spark: SparkSession, counts: np.ndarray, room: int) -> Patterns:
    """Patterns that hold exactly ``counts[n]`` pieces of each length n.

    Islands run as tasks. After each epoch their best solutions, at most a few thousand
    patterns each, go to all islands.
    """
    if not counts.any():
        return {}
    elites: list[Patterns] = []
    least = -(-int(counts @ np.arange(len(counts))) // room)
    for epoch in range(EPOCHS):
        start = sorted(elites, key=lambda p: fitness(p, room))[: POPULATION // 2]

        def island(parts: Iterator[pd.DataFrame], start: list[Patterns] = start, epoch: int = epoch) -> Iterator[pd.DataFrame]:
            for part in parts:
                for number in part["id"]:
                    best = evolve(counts, room, start, int(1000 * epoch + number))
                    yield pd.DataFrame({"island": number, "pattern": [list(p) for p in best], "times": list(best.values())})

        rows = spark.range(0, ISLANDS, 1, ISLANDS).mapInPandas(island, "island long, pattern array<int>, times long").collect()
        found: dict[int, Patterns] = {}
        for row in rows:
            found.setdefault(row["island"], {})[tuple(row["pattern"])] = row["times"]
        elites += [found[i] for i in sorted(found)]
        if min(fitness(p, room)[0] for p in elites) <= least:
            break
    return min(elites, key=lambda p: fitness(p, room))


def _slots(patterns: Patterns, room: int) -> dict[str, np.ndarray]:
    """Where the pieces of each length go, as runs of their ranks in order of (length, rank)."""
    ranks, runs, sequence = Counter(), [], 0
    for pattern in sorted(patterns):
        times, offset = patterns[pattern], 0
        for length, each in sorted(Counter(pattern).items(), reverse=True):
            runs.append((length, ranks[length], each, sequence, offset))
            ranks[length] += each * times
            offset += each * length
        sequence += times
    columns = np.array(sorted(runs), np.int64).reshape(-1, 5).T
    return dict(zip(("length", "rank", "each", "sequence", "offset"), columns, strict=True))


def pack_documents(docs: DataFrame, tokenizer: str, room: int = 1024, end_id: int = 2,
                   special: dict[str, int] | None = None) -> DataFrame:
    """Pack all documents into sequences of at most ``room`` tokens.

    ``tokenizer`` is the path of a byte-level vocabulary as a ``.tiktoken`` rank file; ``end_id`` follows each document's ids.
    A text that spells a token of ``special`` (name and id) gets its id there.
    Returns ``doc_id, piece`` (from 0), ``start`` (the document's ids before the piece),
    ``length, ids_crc32`` (of the ids as little-endian 32-bit numbers), ``sequence_id`` and
    ``offset`` (place in the sequence, gapless from 0). Each input row is packed, repeated
    rows and null ids included; a null or empty text is its end id alone; an empty table
    gives an empty result; other columns are ignored.
    """
    cut = settle(pieces(docs, tokenizer, room, end_id, special), "pieces")
    per_chunk = cut.groupBy("length", "chunk").agg(F.count("*").alias("n"))
    counts = np.zeros(room + 1, np.int64)
    for row in per_chunk.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row["length"]] = row["n"]
    slots = _slots(pack_counts(docs.sparkSession, counts, room), room)
    before = Window.partitionBy("length").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    firsts = per_chunk.select("length", "chunk", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    ranked = cut.join(firsts, ["length", "chunk"]).withColumn("rank", F.col("first") + F.col("place"))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # length and rank as one sortable number; ranks stay below 2**48
        starts = (slots["length"] << 48) | slots["rank"]
        for batch in batches:
            length, rank = np.asarray(batch["length"]), np.asarray(batch["rank"])
            run = np.searchsorted(starts, (length << 48) | rank, "right") - 1
            bin_, copy = np.divmod(rank - slots["rank"][run], slots["each"][run])
            columns = [batch[n] for n in NAMES[:5]] + [pa.array(slots["sequence"][run] + bin_), pa.array(slots["offset"][run] + copy * length)]
            yield pa.record_batch(columns, [*NAMES[:5], "sequence_id", "offset"])

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return ranked.select(*NAMES[:5], "rank").mapInArrow(placed, schema)
