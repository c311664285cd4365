"""The language of texts, told by a small recurrent network over bytes.

A gated recurrent layer reads windows of a text from the left, a second one from the
right; from both states every byte gets a probability for each language, and a text's
probabilities are the means over all of its bytes. The network is trained by
backpropagation through time, with numpy, on windows drawn from labelled texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from chartframe.llm.common import map_rows, utf8

#: Windows that the network learns from, for each language, and at most from one text.
SAMPLE, SAMPLE_OF_TEXT = 6000, 32
#: Bytes of a window in training and in use.
SHORT, LONG = 48, 128
#: Values of a state, and windows that are read side by side.
WIDTH, SIDE = 8, 2048
BATCH, STEPS, RATE = 512, 400, 0.01
UNKNOWN = "und"
#: Stands where a window has no byte: it leaves the state as it is.
GAP = 256

Parameters = dict[str, np.ndarray]


def start_parameters(languages: int, width: int = WIDTH, seed: int = 3) -> Parameters:
    """Small random parameters: per direction what each byte adds to the two gates and the
    new state (``byte``) and what the old state adds (``state``), then the output layer."""
    rng = np.random.default_rng(seed)
    found = {"out": np.zeros((languages, 2 * width), "f4"), "base": np.zeros((languages, 1), "f4")}
    for side in "lr":
        found["byte" + side] = rng.normal(0, 0.1, (3 * width, GAP + 1)).astype("f4")
        found["byte" + side][:width, GAP] = -20  # a closed gate
        found["state" + side] = rng.normal(0, 0.3, (3 * width, width)).astype("f4")
    return found


def read_states(byte: np.ndarray, state: np.ndarray, windows: np.ndarray, memory: list | None = None) -> np.ndarray:
    """States after each byte of ``windows`` (places x windows), as places x width x windows.

    ``memory`` gets what :func:`learn_states` needs of every step.
    """
    width = state.shape[1]
    found = np.empty((len(windows), width, windows.shape[1]), byte.dtype)
    old = np.zeros_like(found[0])
    for place, here in enumerate(windows):
        now, before = np.take(byte, here, axis=1, mode="clip"), state @ old
        gates = now[: 2 * width]
        gates += before[: 2 * width]
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        new = before[2 * width :] * gates[width:]
        new += now[2 * width :]
        np.tanh(new, out=new)
        if memory is not None:
            memory.append((old, gates, before[2 * width :], new))
        change = new - old
        change *= gates[:width]
        old = np.add(old, change, out=found[place])
    return found


def learn_states(state: np.ndarray, windows: np.ndarray, memory: list, up: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slopes of ``byte`` and ``state``, given those of all states (``up``)."""
    width = state.shape[1]
    on_state, later = np.zeros_like(state), np.zeros_like(up[0])
    on_byte = np.empty((len(windows), 3 * width, windows.shape[1]), state.dtype)
    for place in range(len(windows) - 1, -1, -1):
        old, gates, before, new = memory[place]
        slope, opened, kept = up[place] + later, gates[:width], gates[width:]
        on_new = slope * opened * (1 - new**2)
        on_gates = np.concatenate([slope * (new - old), on_new * before]) * (2 * gates * (1 - gates))
        on_byte[place] = np.concatenate([on_gates, on_new])
        on_before = np.concatenate([on_gates, on_new * kept])
        on_state += on_before @ old.T
        later = slope * (1 - opened) + state.T @ on_before
    at = windows.ravel()
    summed = [np.bincount(at, on_byte[:, i].ravel(), GAP + 1) for i in range(3 * width)]
    summed = np.array(summed, state.dtype)
    summed[:, GAP] = 0
    return summed, on_state


def label_places(model: Parameters, windows: np.ndarray, memory: dict | None = None) -> np.ndarray:
    """Probability of each language at each byte: places x languages x windows."""
    keep = {side: [] for side in "lr"} if memory is not None else {}
    left = read_states(model["bytel"], model["statel"], windows, keep.get("l"))
    right = read_states(model["byter"], model["stater"], windows[::-1], keep.get("r"))[::-1]
    width = left.shape[1]
    chance = model["out"][:, :width] @ left
    chance += model["out"][:, width:] @ right
    chance += model["base"]
    chance -= chance.max(1, keepdims=True)
    np.exp(chance, out=chance)
    chance /= chance.sum(1, keepdims=True)
    if memory is not None:
        memory |= keep | {"states": np.concatenate([left, right], 1)}
    return chance


def slopes(model: Parameters, windows: np.ndarray, language: np.ndarray) -> tuple[float, Parameters]:
    """Mean negative log-probability of the right language over all bytes, and its slopes."""
    memory: dict = {}
    chance = label_places(model, windows, memory)
    real = windows != GAP
    at = np.arange(windows.shape[1])
    loss = -float(np.log(chance[:, language, at] + 1e-30)[real].mean())
    up = chance
    up[:, language, at] -= 1
    up *= (real / real.sum())[:, None, :].astype(up.dtype)
    width = model["statel"].shape[1]
    found = {"out": np.einsum("plw,psw->ls", up, memory["states"], optimize=True), "base": up.sum((0, 2))[:, None]}
    below = model["out"].T @ up
    found["bytel"], found["statel"] = learn_states(model["statel"], windows, memory["l"], below[:, :width])
    found["byter"], found["stater"] = learn_states(model["stater"], windows[::-1], memory["r"], below[::-1, width:])
    return loss, found


def train(windows: np.ndarray, language: np.ndarray, languages: int, steps: int = STEPS) -> Parameters:
    """Fit the network to labelled windows by stochastic descent with per-parameter rates."""
    model, rng = start_parameters(languages), np.random.default_rng(5)
    mean = {k: np.zeros_like(v) for k, v in model.items()}
    square = {k: np.zeros_like(v) for k, v in model.items()}
    for step in range(1, steps + 1):
        part = rng.integers(0, windows.shape[1], BATCH)
        _, found = slopes(model, windows[:, part], language[part])
        rate = RATE * min(1.0, 2 * (1 - step / (steps + 1)))
        for k, slope in found.items():
            mean[k] += 0.1 * (slope - mean[k])
            square[k] += 0.01 * (slope**2 - square[k])
            model[k] -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
    return model


class Windows:
    """All bytes of some texts, cut into windows of ``size`` bytes; ``counts`` has each text's number of windows."""

    def __init__(self, texts: list[bytes], size: int) -> None:
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.counts, ends = -(-lengths // size), np.cumsum(lengths)
        first = np.cumsum(self.counts) - self.counts
        self._ends = np.repeat(ends, self.counts)
        self._starts = np.repeat(ends - lengths - size * first, self.counts) + size * np.arange(len(self._ends))
        self._bytes, self._places = np.frombuffer(b"".join(texts), np.uint8), np.arange(size)[:, None]

    def __len__(self) -> int:
        return len(self._starts)

    def __getitem__(self, part: slice) -> np.ndarray:
        """Some of the windows as places x windows, with gaps after a text's end."""
        at = self._starts[part] + self._places
        windows = np.take(self._bytes, at, mode="clip").astype(np.int16)
        windows[at >= self._ends[part]] = GAP
        return windows


@dataclass
class LanguageModel:
    """The languages that the network knows, and its parameters."""

    languages: list[str]
    network: Parameters

    def chances(self, texts: list[bytes]) -> np.ndarray:
        """Probability of each language for each text; equal for texts without bytes."""
        found = np.full((len(texts), len(self.languages)), 1.0 / len(self.languages))
        windows = Windows([t.lower() for t in texts], LONG)
        sums = np.empty((len(self.languages), len(windows)))
        for at in range(0, len(windows), SIDE):
            part = windows[at : at + SIDE]
            chance = label_places(self.network, part)
            if (part[-1] == GAP).any():
                chance *= (part != GAP)[:, None, :]
            sums[:, at : at + SIDE] = chance.sum(0)
        some = np.flatnonzero(windows.counts)
        if len(some):
            by_text = np.add.reduceat(sums, (np.cumsum(windows.counts) - windows.counts)[some], axis=1)
            found[some] = (by_text / by_text.sum(0)).T
        return found


def learn(docs: DataFrame, usable: Column, sample: int = SAMPLE) -> LanguageModel:
    """Train a model on the texts of ``docs`` with a language for which ``usable`` is true.

    Each language gives at most ``sample`` windows of 48 bytes from all over its texts, one
    of a text or, if it has few texts, up to 32. Only these windows are sent to the driver.
    """
    known = docs.where(usable & F.col("lang").isNotNull() & (F.octet_length("text") > 0))
    counts = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel([], {})
    # some more than needed by their hash, then the exact number: no sort of whole tables
    of = lambda values: F.create_map(*(F.lit(x) for pair in values.items() for x in pair))[F.col("lang")]
    share = of({k: min(1.0, 1.5 * sample / n) for k, n in counts.items()})
    each = of({k: min(SAMPLE_OF_TEXT, -(-sample // n)) for k, n in counts.items()})
    order = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30))
    picked = known.select("lang", utf8(F.col("text")).alias("text"), order.alias("order")).where(F.col("order") <= share * (1 << 30))
    picked = picked.select("lang", "text", F.explode(F.sequence(F.lit(1), each)).alias("number"), "order")
    place = F.pmod(F.xxhash64("order", "number"), F.greatest(F.length("text") - SHORT + 1, F.lit(1)))
    picked = picked.select("lang", "order", "number", F.substring("text", place.cast("int") + 1, F.lit(SHORT)).alias("window"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("order", "number", "window"))
    rows = picked.withColumn("rank", rank).where(F.col("rank") <= sample).select("lang", "window").toArrow()
    languages = sorted(counts)
    number = {name: i for i, name in enumerate(languages)}
    windows = Windows([w.lower() for w in rows["window"].to_pylist()], SHORT)[:]
    return LanguageModel(languages, train(windows, np.array([number[k] for k in rows["lang"].to_pylist()]), len(languages)))


def with_language(docs: DataFrame, model: LanguageModel, name: str = "language") -> DataFrame:
    """Add the most likely language of each whole text as column ``name``, and its probability
    (0 to 1) as ``<name>_score``.

    Texts that are null or have no letter are of language ``und`` with score 0, and so is
    every text if the model learned from no text. Older columns of these names are replaced;
    all others stay, whatever their names. One row for each input row, repeated rows and
    null ids included; texts of any length are read to their end; of equally likely
    languages the first by name is taken; an empty table gives an empty result.
    """
    score = name + "_score"
    docs = docs.drop(name, score)
    kept = docs.schema.fields
    told = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)) & bool(model.languages)
    rows = docs.select(F.struct("*").alias("row"), F.when(told, utf8(F.col("text"))).alias("told"))

    def tell(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch["told"].to_pylist()
        some = [i for i, t in enumerate(texts) if t is not None]
        found, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        if some:
            chances = model.chances([texts[i] for i in some])
            found[some], scores[some] = np.array(model.languages, object)[chances.argmax(1)], chances.max(1)
        return pa.record_batch([batch["row"], pa.array(found, pa.string()), pa.array(scores)], ["row", name, score])

    schema = StructType([StructField("row", StructType(kept)), StructField(name, StringType()), StructField(score, DoubleType())])
    return map_rows(rows, schema, tell).select("row.*", name, score)
