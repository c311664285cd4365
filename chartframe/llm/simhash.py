"""Near-duplicate documents by SimHash fingerprints and covering-code anchors.

A fingerprint's 64 bits are cut into two halves. Two fingerprints that differ in at
most three bits differ in at most one bit of one half. The code words of the Hamming
code of length 31 cover a half: every value lies within one bit of a code word, its
anchor. A fingerprint is therefore copied to all anchors within two bits (covering
radius one plus one differing bit); any two linked fingerprints then meet at an anchor
and only fingerprints of one anchor are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartframe.llm.common import map_rows, utf8
from chartframe.llm.components import connected_components
from chartframe.session import settle

SEED = 42
MAX_BITS = 3
#: Anchors of up to this many fingerprints are compared pair by pair.
SMALL_ANCHOR = 32
#: Fingerprint pairs compared at once in larger anchors; bounds the memory of a step.
TILE = 1 << 22


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of a text's word shingles (ASCII lower case, repeats included).

    A text with fewer words than a shingle has one shingle, all its words; a text
    without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle)), strict=False) if len(words) >= shingle else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(SEED)), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):
        part = hashes[at : at + 65536].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(bits.view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (64 bits in a long) of every document."""

    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        prints = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch["text"]), np.uint64, batch.num_rows)
        return pa.record_batch([batch["doc_id"], pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8(F.col("text")).alias("text"))
    return map_rows(texts, "doc_id long, fingerprint long", rows)


def anchors(prints: np.ndarray) -> np.ndarray:
    """The 32 anchors (16 for each half) of each fingerprint, as an array of 32 columns.

    The syndrome of a value, the exclusive or of its set bits' numbers 1 to 31, names
    the bit that leads to its code word. The other code words within two bits follow
    from the 15 pairs of bits whose numbers give the same syndrome. A code word itself
    has no other within two bits; its columns repeat it.
    """
    numbers = np.arange(32, dtype=np.uint64)
    found = []
    for half in range(2):
        value = (prints >> np.uint64(32 * half)) & np.uint64(0x7FFFFFFF)
        syndrome = np.zeros_like(value)
        for number in range(1, 32):
            syndrome ^= ((value >> np.uint64(number - 1)) & np.uint64(1)) * np.uint64(number)
        flip = np.uint64(1) << numbers >> np.uint64(1)  # bit number -> mask, nothing for 0
        first = np.broadcast_to(numbers, (len(value), 32))
        second = first ^ syndrome[:, None]
        word = value[:, None] ^ flip[first] ^ flip[second]
        word[syndrome == 0] = value[syndrome == 0][:, None]
        keep = np.argsort(first > second, axis=1, kind="stable")[:, :16]
        found.append(np.take_along_axis(word, keep, 1) | np.uint64(half << 31))
    return np.concatenate(found, axis=1)


def _anchor_rows(batch: pa.RecordBatch) -> pa.RecordBatch:
    prints = np.asarray(batch["fingerprint"]).view(np.uint64)
    keys = np.sort(anchors(prints), axis=1)
    new = np.ones(keys.shape, bool)
    new[:, 1:] = keys[:, 1:] != keys[:, :-1]
    row, _ = np.nonzero(new)
    return pa.record_batch(
        [pa.array(keys[new].view(np.int64)), batch["fingerprint"].take(pa.array(row)), batch["node"].take(pa.array(row))],
        ["anchor", "fingerprint", "node"],
    )


def _dense_links(prints: np.ndarray, nodes: np.ndarray, bits: int) -> list[np.ndarray]:
    """Links that join each connected set of one anchor to its first member."""
    left, links = np.arange(len(prints)), []
    while len(left) > 1:
        start, frontier, left = left[0], left[:1], left[1:]
        while len(frontier) and len(left):
            near = np.zeros(len(left), bool)
            step = max(1, TILE // len(left))
            for at in range(0, len(frontier), step):
                part = prints[frontier[at : at + step]]
                near |= (np.bitwise_count(part[:, None] ^ prints[left][None, :]) <= bits).any(0)
            frontier, left = left[near], left[~near]
            links.append(np.stack([np.full(len(frontier), nodes[start]), nodes[frontier]]))
    return links


def _compare(bits: int):
    """Compare the fingerprints of each anchor; rows arrive sorted by anchor."""

    def links(keys: np.ndarray, prints: np.ndarray, nodes: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        sizes = np.diff(np.r_[starts, len(keys)])
        small = np.repeat(sizes <= SMALL_ANCHOR, sizes)
        found = [np.empty((2, 0), np.int64)]
        k, p, n = keys[small], prints[small], nodes[small]
        for apart in range(1, min(SMALL_ANCHOR, len(k))):
            same = k[apart:] == k[:-apart]
            if not same.any():
                break
            hit = np.flatnonzero(same & (np.bitwise_count(p[apart:] ^ p[:-apart]) <= bits))
            found.append(np.stack([n[hit], n[hit + apart]]))
        for start, size in zip(starts[sizes > SMALL_ANCHOR], sizes[sizes > SMALL_ANCHOR], strict=True):
            found += _dense_links(prints[start : start + size], nodes[start : start + size], bits)
        a, b = np.unique(np.sort(np.concatenate(found, axis=1), axis=0), axis=1)
        return pa.record_batch([pa.array(a), pa.array(b)], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_rows: list[list[np.ndarray]] = []  # of the anchor that the next batch may continue
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = [np.asarray(batch[0]), np.asarray(batch[1]).view(np.uint64), np.asarray(batch[2])]
            if rows[0][0] == rows[0][-1] and (not open_rows or open_rows[0][0][0] == rows[0][0]):
                open_rows.append(rows)
                continue
            rows = [np.concatenate(c) for c in zip(*open_rows, rows, strict=True)]
            last = np.searchsorted(rows[0], rows[0][-1])
            yield links(*(c[:last] for c in rows))
            open_rows = [[c[last:] for c in rows]]
        if open_rows:
            yield links(*(np.concatenate(c) for c in zip(*open_rows, strict=True)))

    return run


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints are linked by at most ``max_bits`` differing bits.

    Returns ``doc_id, fingerprint`` (16 hex digits) and ``component_id``, the smallest
    ``doc_id`` that a document reaches over any number of links, itself included. One
    row for each input row: repeated rows repeat, null and empty texts have fingerprint
    zero and are linked like any other, rows with a null ``doc_id`` are left out. An
    empty table gives an empty result. Other columns are ignored.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be 0 to {MAX_BITS}; anchors of this code cover no more")
    prints = settle(fingerprints(docs.where("doc_id is not null"), shingle), "fingerprints")
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    placed = map_rows(nodes, "anchor long, fingerprint long, node long", _anchor_rows)
    links = placed.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_compare(max_bits), "a long, b long")
    components = connected_components(links)
    labels = settle(
        nodes.join(components, "node", "left").select(
            F.col("fingerprint").alias("of"), F.coalesce("component", "node").alias("component_id")
        ),
        "components",
    )
    return prints.join(labels, F.col("fingerprint") == F.col("of")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
