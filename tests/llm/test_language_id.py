"""The language network: its slopes, its windows, and held-out accuracy on made-up languages."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from chartframe.llm import language_id


def test_slopes_equal_small_differences():
    rng = np.random.default_rng(1)
    model = {k: v.astype(float) for k, v in language_id.start_parameters(3, width=4).items()}
    model["out"] = rng.normal(size=model["out"].shape)
    windows = language_id.Windows([b"abcde", b"fgh", b"bcbdeff"], 7)[:]
    language = np.array([0, 1, 2])
    _, slopes = language_id.slopes(model, windows, language)
    for name, values in model.items():
        for row in range(len(values)):
            column = 98 + row % 4 if name.startswith("byte") else row % values.shape[1]
            kept, ends = values[row, column], []
            for step in (1e-6, -1e-6):
                values[row, column] = kept + step
                ends.append(language_id.slopes(model, windows, language)[0])
            values[row, column] = kept
            assert abs((ends[0] - ends[1]) / 2e-6 - slopes[name][row, column]) < 1e-6


def test_windows_hold_every_byte():
    texts = [b"", b"abc", b"abcd", b"", b"abcdefghi", b""]
    windows = language_id.Windows(texts, 4)
    assert windows.counts.tolist() == [0, 1, 1, 0, 3, 0] and len(windows) == 5
    joined = np.concatenate([windows[:2].T.ravel(), windows[2:].T.ravel()])
    assert bytes(joined[joined != language_id.GAP].astype(np.uint8)) == b"".join(texts)


def test_padding_does_not_change_a_text():
    model = language_id.start_parameters(2)
    one, padded = (language_id.Windows([b"some text"], size)[:] for size in (9, 40))
    assert np.allclose(language_id.label_places(model, one), language_id.label_places(model, padded)[:9], atol=1e-5)


# invented languages that share most letters
SYLLABLES = {"aa": ["ka", "lo", "mi", "tan"], "bb": ["ak", "ol", "im", "nat"], "cc": ["ka", "ol", "mü", "ße"]}


def text(language: str, words: int, rng: random.Random) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4))) for _ in range(words))


def test_held_out_texts_and_odd_rows(spark):
    rng = random.Random(4)
    rows = [(i, text(k, rng.randint(3, 80), rng), k) for i, k in enumerate(list(SYLLABLES) * 100)]
    rows += [(900, None, "aa"), (901, "", "bb"), (902, " 12 !? 3\n", "cc"), (903, text("cc", 50_000, rng), "cc"), (None, text("bb", 30, rng), None)]
    rows += [rows[0]]
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], "doc_id long, text string, lang string, row string, told string")
    model = language_id.learn(docs, F.col("doc_id") % 5 != 0)
    assert model.languages == ["aa", "bb", "cc"]
    told = language_id.with_language(docs.drop("lang"), model, "lang")
    assert told.columns == ["doc_id", "text", "row", "told", "lang", "lang_score"]
    found = told.collect()
    assert len(found) == len(rows)
    by_id = {r.doc_id: (r.lang, r.lang_score) for r in found}
    assert by_id[900] == by_id[901] == by_id[902] == ("und", 0.0)
    assert by_id[903][0] == "cc" and by_id[None][0] == "bb"
    held_out = [(by_id[i][0], k) for i, _, k in rows[:300] if i % 5 == 0]
    assert sum(a == b for a, b in held_out) >= 0.97 * len(held_out)
    assert all(0 <= r.lang_score <= 1 for r in found)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    model = language_id.learn(docs, F.lit(True))
    assert [(r.language, r.language_score) for r in language_id.with_language(docs, model).collect()] == [("und", 0.0)]
    assert language_id.with_language(docs.limit(0), model).collect() == []
