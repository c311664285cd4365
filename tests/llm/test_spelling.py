"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from chartframe.llm.spelling import spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(texts: list[str | None], shortest: int, least: int) -> dict[str, tuple]:
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", (t or "").translate(lower)))
    counts = {w: n for w, n in counts.items() if len(w) >= shortest and n >= least}
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        if best and counts[best] >= 2 * counts[w]:
            form[w] = best
    found = {}
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        found[w] = (form.get(w), root, n, len(near[w]), counts.get(form.get(w)))
    return found


SCHEMA = "doc_id long, text string, word string, n string, other string"


@pytest.mark.parametrize("shortest", [2, 5])
def test_equals_comparison_of_all_pairs(spark, shortest):
    # invented words of few letters, so that many are one edit apart, some by a letter outside ASCII
    rng = random.Random(2)
    words = ["".join(rng.choices("abÉé", k=rng.randint(1, 7))) for _ in range(500)]
    texts = [" ".join(rng.choices(words, [1 / (i + 1) for i in range(500)], k=400)) for _ in range(20)]
    texts += [texts[0], None, "", " \n", "ааа漢字 aaaaa-aaaaa 😀aaaab", "aaaaaa " * 30_000, "ABCDEfg×h İabcde"]
    docs = spark.createDataFrame([(i, t, "x", "y", None) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    found = spelling_variants(docs, shortest, 3).collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found} == expected(texts, shortest, 3)
    assert len({r.word for r in found}) == len(found)


def test_forms_are_followed_to_the_last(spark):
    chain = ["planet", "planat", "plamat", "plomat", "plomot", "plumot"]  # each one edit from the next
    docs = spark.createDataFrame([(1, " ".join(w for i, w in enumerate(chain) for _ in range(3 * 2**i)))], "doc_id long, text string")
    assert {r.word: r.root for r in spelling_variants(docs).collect()} == dict.fromkeys(chain, "plumot")


def test_empty_table(spark):
    assert spelling_variants(spark.createDataFrame([], SCHEMA)).collect() == []
