"""SentencePiece encoding and decoding of whole texts, many at a time.

Each task cuts its texts into words and takes every different word once. The pieces in a
word are the edges of its lattice; a fold along them joins the word's symbols, the
best-scored pair first, as the model's byte-pair merges do. The texts then look up their
words' ids. Nothing is shuffled or kept between batches, so memory and disk do not grow
with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from chartframe.llm.piece_table import SPACE_MARK, PieceTable
from chartframe.llm.word_lattice import FOLDED, WordLattice

#: Longer words (characters) are encoded one by one: a fold's time grows with their square.
LONGEST_FOLD = 512
#: Bytes of text whose words are looked up together.
TOGETHER = 1 << 22


def _slices(batch: pa.RecordBatch, sizes: pa.Array) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about ``TOGETHER``, given each row's size (null: none)."""
    group = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64) // TOGETHER
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(group)]
    for start, end in zip(cuts, cuts[1:], strict=False):
        yield batch.slice(start, end - start)


def cut_words(texts: list[bytes | None]) -> tuple[pa.Array, np.ndarray]:
    """The parts of all texts as :meth:`PieceTable.parts` cuts them, and where each text's parts start."""
    # the model writes a space as its mark, so a mark in the text is a space to it
    spaced = [b" " + t.replace(SPACE_MARK.encode(), b" ") if t else b"" for t in texts]
    joined = b"".join(spaced)
    data = np.frombuffer(joined, np.uint8)
    bounds = np.cumsum([0, *map(len, spaced)])
    space, end = data == ord(" "), data == ord("\n")
    starts = end | space
    # only the first of several spaces starts a part, and so does what follows a line end
    starts[1:] &= ~(space[1:] & space[:-1])
    starts[1:] |= end[:-1]
    starts[bounds[:-1][np.diff(bounds) > 0]] = True
    places = np.append(np.flatnonzero(starts), len(data))
    parts = pa.Array.from_buffers(pa.binary(), len(places) - 1, [None, pa.py_buffer(places.astype(np.int32)), pa.py_buffer(joined)])
    return parts, np.searchsorted(places, bounds)


def encode_words(words: list[bytes], lattice: WordLattice, encoder: sentencepiece.SentencePieceProcessor) -> pa.ListArray:
    """The ids of each word."""
    texts = [w.decode(errors="replace").replace(" ", SPACE_MARK) for w in words]
    sizes = np.array([len(t) for t in texts], np.int64)
    # words of like length need about as many merges
    order = np.argsort(sizes, kind="stable")
    short = order[: np.count_nonzero(sizes <= LONGEST_FOLD)]
    ids, counts = [np.empty(0, np.int32)], [np.empty(0, np.int64)]
    group = np.cumsum(sizes[short] + 1) // FOLDED
    for some in np.split(short, np.flatnonzero(np.diff(group)) + 1) if len(short) else ():
        found = lattice.fold([texts[i] for i in some])
        ids.append(found[0])
        counts.append(found[1])
    for i in order[len(short) :]:
        # a line end before the word keeps the encoder's own first space away from it
        found = encoder.encode("\n" + texts[i].replace(SPACE_MARK, " "))[2:]
        ids.append(np.array(found, np.int32))
        counts.append(np.array([len(found)]))
    ends = np.append(0, np.cumsum(np.concatenate(counts))).astype(np.int32)
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return pa.ListArray.from_arrays(ends, np.concatenate(ids)).take(pa.array(place))


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """Add ``ids``, the piece ids of every whole text, as the model's own encoder gives them.

    ``model_file`` is a SentencePiece model with byte-pair merges. Returns ``doc_id, text,
    ids``, one row for each input row, repeated rows and null ids included; null and empty
    texts have no pieces; an empty table gives an empty result; other columns are ignored.
    """
    with open(model_file, "rb") as file:
        model = file.read()
    shared = docs.sparkSession.sparkContext.broadcast((model, WordLattice(PieceTable(model))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, lattice = shared.value
        encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        for batch in batches:
            for some in _slices(batch, pc.binary_length(batch["text"])):
                parts, bounds = cut_words(some["text"].cast(pa.binary()).to_pylist())
                parts = parts.dictionary_encode()
                found = encode_words(parts.dictionary.to_pylist(), lattice, encoder).take(parts.indices)
                ids = pa.ListArray.from_arrays(found.offsets.take(pa.array(bounds)), found.values)
                yield pa.record_batch([*some.columns, ids], ["doc_id", "text", "ids"])

    schema = StructType([docs.schema["doc_id"], StructField("text", StringType()), StructField("ids", ArrayType(IntegerType()))])
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(run, schema)


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """Add ``decoded``, the text of each row's ``ids``; null ids decode to the empty text.

    The model writes a space as its mark, so a mark in the original text comes back as a space.
    """
    with open(model_file, "rb") as file:
        model = file.read()
    names = encoded.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded = sentencepiece.SentencePieceProcessor(model_proto=model)
        spelled = pa.array([
            bytes([int(loaded.id_to_piece(i)[1:-1], 16)]) if loaded.is_byte(i) else loaded.id_to_piece(i).replace(SPACE_MARK, " ").encode()
            for i in range(len(loaded))
        ])
        for batch in batches:
            for some in _slices(batch, pc.list_value_length(batch["ids"])):
                ends = np.cumsum([0, *pc.list_value_length(some["ids"]).fill_null(0).to_pylist()], dtype=np.int32)
                parts = pa.ListArray.from_arrays(ends, spelled.take(some["ids"].flatten()))
                texts = [t[1:].decode(errors="replace") for t in pc.binary_join(parts, b"").to_pylist()]
                yield pa.record_batch([*some.columns, pa.array(texts, pa.string())], [*names, "decoded"])

    return encoded.mapInArrow(run, StructType([*encoded.schema.fields, StructField("decoded", StringType())]))
