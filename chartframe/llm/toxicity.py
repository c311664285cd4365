"""Toxic documents by compression distance.

Two zstandard dictionaries are made from labelled texts: one of what ordinary texts often
say, one of what toxic texts say, which is much the same with their typical words on top.
Both compress every window of a few words; how many bytes the toxic dictionary saves is
the window's evidence, weighed by how often labelled texts of either kind show such a
saving. The evidence is added up over passages of some hundred words, one from every
window on, and a logistic curve calibrated on such passages turns the highest sum into a
probability: a toxic passage counts the same however much ordinary text surrounds it.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from chartframe.llm.common import utf8

#: Labelled texts of each kind that the classifier learns from, and the bytes it takes of one.
SAMPLE_DOCS = 3000
SAMPLE_BYTES = 50_000
#: Word beginnings that are compared between the two kinds of text, in bytes.
SHORTEST, LONGEST = 5, 14
ORDINARY_WORDS = 1500
TOXIC_WORDS = 400
LEAST_EVIDENCE = 60.0
#: Savings in bytes are told apart up to here, and from -LOSS.
SAVING, LOSS = 40, 2
#: Windows that must show a saving for its own evidence.
LEAST_SEEN = 5
#: Words of a compressed window, and windows of a passage; a shorter text is one passage.
WINDOW, PASSAGE = 4, 40
#: A fixed start of every window. Both dictionaries hold it, so that both lengths include
#: the cost of a first match.
START = bytes(range(1, 33))


def _beginnings(text: bytes) -> Iterator[bytes]:
    for word in text.lower().split():
        word = b" " + word
        for length in range(SHORTEST, min(len(word), LONGEST) + 1):
            yield word[:length]


def typical_words(toxic: list[bytes], ordinary: list[bytes]) -> list[bytes]:
    """Word beginnings far more frequent in toxic than in ordinary texts, strongest first."""
    docs, here = Counter(), Counter()
    for text in toxic:
        found = Counter(_beginnings(text))
        docs.update(found.keys())
        here.update(found)
    here = Counter({w: here[w] for w, n in docs.items() if n >= 5})
    there = Counter()
    for text in ordinary:
        there.update(w for w in _beginnings(text) if w in here)
    n_here = max(1, sum(len(t.split()) for t in toxic))
    n_there = max(1, sum(len(t.split()) for t in ordinary))

    def evidence(word: bytes) -> float:
        a, b = here[word] / n_here, (there[word] + 0.5) / n_there
        return here[word] * math.log(a / b) - (a - b) * n_here if a > 2 * b else 0.0

    ranked = {w: e for w in here if (e := evidence(w)) >= LEAST_EVIDENCE}
    chosen: list[bytes] = []
    for word in sorted(ranked, key=lambda w: (-ranked[w], w)):
        if len(chosen) < TOXIC_WORDS and not any(word.startswith(c) or c.startswith(word) for c in chosen):
            chosen.append(word)
    following: dict[bytes, list[bytes]] = {}
    for word in here:
        following.setdefault(word[:-1], []).append(word)

    def whole(word: bytes) -> bytes:
        longer = word
        while nexts := following.get(longer):
            best = max(nexts, key=lambda w: (here[w], w))
            if here[best] < 0.8 * here[word]:
                break
            longer = best
        return longer

    return [whole(word) for word in chosen]


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters(
        window_log=15, hash_log=14, chain_log=14, search_log=5, min_match=4, target_length=64,
        strategy=zstandard.STRATEGY_LAZY2, write_content_size=False, write_dict_id=False,
    )
    words = zstandard.ZstdCompressionDict(content + START, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(compression_params=settings, dict_data=words)


@dataclass
class ToxicityModel:
    """Dictionaries, the evidence of each saving, and the curve from evidence to probability."""

    toxic: bytes
    ordinary: bytes
    weights: np.ndarray = field(default_factory=lambda: np.zeros(SAVING + LOSS + 1))
    slope: float = 0.0
    base: float = -20.0

    def open(self) -> None:
        """Make both compressors ready; a model is sent to tasks without them."""
        self._plain, self._toxic = _compressor(self.ordinary), _compressor(self.toxic + self.ordinary)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if not k.startswith("_")}

    def savings(self, text: bytes) -> np.ndarray:
        """Bytes that the toxic dictionary saves on each window of a text, as indexes of ``weights``."""
        words, found = text.lower().split(), []
        for at in range(0, len(words), WINDOW):
            window = START + b" " + b" ".join(words[at : at + WINDOW])
            saved = len(self._plain.compress(window)) - len(self._toxic.compress(window))
            found.append(min(SAVING, max(-LOSS, saved)) + LOSS)
        return np.array(found, np.uint8)

    def evidence(self, savings: np.ndarray) -> float:
        """Evidence of a text's most toxic passage, from the savings of its windows."""
        upto = np.concatenate([[0.0], np.cumsum(self.weights[savings])])
        width = min(PASSAGE, len(savings))
        return min(50.0, float((upto[width:] - upto[: len(upto) - width]).max()))

    def scores(self, evidence: np.ndarray) -> np.ndarray:
        x = self.slope * evidence + self.base
        return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(toxic: list[bytes], ordinary: list[bytes], toxic_share: float) -> ToxicityModel:
    """Learn from texts of both kinds; ``toxic_share`` is the share of toxic ones to expect.

    Without texts of both kinds every text scores close to zero.
    """
    common = Counter(w for text in ordinary for w in {b" " + w for w in text.lower().split()} if len(w) <= 32)
    common = [w for w, _ in sorted(common.items(), key=lambda x: (-x[1], x[0]))[:ORDINARY_WORDS]]
    typical = typical_words(toxic, ordinary)
    model = ToxicityModel(b"".join(reversed(typical)), b"".join(reversed(common)))
    if not toxic or not ordinary:
        return model
    model.open()
    savings = [model.savings(t) for t in toxic + ordinary]
    counts = np.array([np.bincount(s, minlength=len(model.weights)) for s in savings])
    labels = np.r_[np.ones(len(toxic)), np.zeros(len(ordinary))]
    rate = lambda rows: (rows.sum(0) + 0.5) / (rows.sum() + 0.5 * counts.shape[1])
    model.weights = np.log(rate(counts[labels == 1]) / rate(counts[labels == 0]))
    # savings that labelled texts hardly show count by the byte, like the largest common one
    common = int(np.flatnonzero(counts.sum(0) >= LEAST_SEEN).max(initial=LOSS + 1))
    beyond = np.arange(common + 1, len(model.weights))
    model.weights[beyond] = max(0.0, model.weights[common]) * (beyond - LOSS) / max(1, common - LOSS)
    model.slope, model.base = _logistic(np.array([model.evidence(s) for s in savings]), labels, toxic_share)
    return model


def _logistic(x: np.ndarray, labels: np.ndarray, share: float) -> tuple[float, float]:
    """Slope and base of a logistic curve; the kinds are weighed as ``share`` says (Newton's method)."""
    weight = np.where(labels == 1, share / labels.mean(), (1 - share) / (1 - labels.mean()))
    features, at = np.stack([x, np.ones_like(x)], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ at, -30, 30)))
        slope = features.T @ (weight * (labels - p)) - 1e-3 * at
        curve = (features * (weight * p * (1 - p))[:, None]).T @ features + 1e-3 * np.eye(2)
        step = np.clip(np.linalg.solve(curve, slope), -2, 2)
        at += step
        if np.abs(step).max() < 1e-8:
            break
    return float(at[0]), float(at[1])


def learn(docs: DataFrame, labels: DataFrame, usable: Column, sample_docs: int = SAMPLE_DOCS) -> ToxicityModel:
    """Fit a model on labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0; rows with other values are ignored);
    ``usable`` tells of a ``doc_id`` whether its label may be used. At most
    ``sample_docs`` texts of each kind are sent to the driver, those whose ids have the
    smallest hashes; of a longer text, 50,000 bytes from a place that its id decides.
    """
    known = labels.where(usable & F.col("toxic").isin(0, 1)).select("doc_id", "toxic").distinct()
    n = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}
    text = utf8(F.col("text"))
    place = F.pmod(F.xxhash64("doc_id", F.lit("place")), F.greatest(F.length(text) - SAMPLE_BYTES + 1, F.lit(1))).cast("int")
    texts = docs.select("doc_id", F.substring(text, place + 1, F.lit(SAMPLE_BYTES)).alias("text"))
    picked: dict[int, list[bytes]] = {}
    for kind in (1, 0):
        # a little more than needed by hash, then the exact number: no full sort of texts
        share = min(1.0, 1.5 * sample_docs / max(1, n.get(kind, 0)))
        order = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
        ids = known.where((F.col("toxic") == kind) & (order < int(share * (1 << 30)) + 1)).select("doc_id")
        # these few ids go to the texts, so that no text moves but the sample
        rows = texts.join(F.broadcast(ids), "doc_id").select(order.alias("place"), "doc_id", "text")
        rows = rows.orderBy("place", "doc_id", "text").limit(sample_docs)
        picked[kind] = [bytes(row["text"]) for row in rows.toLocalIterator()]
    return fit(picked[1], picked[0], n.get(1, 0) / max(1, sum(n.values())))


def with_toxicity(docs: DataFrame, model: ToxicityModel, name: str = "toxicity") -> DataFrame:
    """Add the score of each text's most toxic passage (0 to 1, higher: more likely toxic) as column ``name``.

    An older column of that name is replaced; all others stay, whatever their names. One row
    for each input row, repeated rows and null ids included; texts are read to their end
    whatever their length; null and empty texts get the score of a text without evidence; an
    empty table gives an empty result.
    """
    docs = docs.drop(name)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model.open()
        for batch in batches:
            evidence = np.array([model.evidence(model.savings(t.as_py())) for t in batch["text"]], float)
            yield pa.record_batch([batch["row"], pa.array(model.scores(evidence))], ["row", name])

    schema = StructType([StructField("row", docs.schema), StructField(name, DoubleType())])
    return docs.select(F.struct("*").alias("row"), utf8(F.col("text")).alias("text")).mapInArrow(run, schema).select("row.*", name)
