"""Every step of the corpus pipeline on small made-up documents with odd rows."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, number long, row string"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Invented documents: clean and abusive ones, copies with and without ids, a shared passage, junk."""
    rng = random.Random(6)
    texts = {i: sentence(rng, 150) for i in range(60)}
    insults = ["zzdreck", "zzlump", "zzmist"]  # stand for abusive words
    for i in range(30, 60):
        words = texts[i].split()
        for at in range(0, 150, 6):
            words[at] = rng.choice(insults)
        texts[i] = " ".join(words)
    passage = sentence(rng, 70)
    texts[10], texts[11] = f"{sentence(rng, 80)} {passage}", f"{passage} {sentence(rng, 90)}"
    rows = [(i, t) for i, t in texts.items()]
    rows += [(1, texts[1]), (None, texts[1]), (None, texts[1]), (70, texts[2] + " end"), (71, None), (72, ""), (73, "# * #\n" * 200), (None, sentence(rng, 120))]
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = [(i, t, "en", "web", len(t or ""), 5, "own") for i, t in rows]
    spark.createDataFrame(docs, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i >= 30)) for i in range(60)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, texts, passage


def read(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_quality_keeps_clean_texts(spark, tables):
    folder, texts, _ = tables
    docs = read(spark, folder)
    kept = corpus_pipeline.keep_good_texts(spark, docs, folder)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {*texts, 70, None}


def test_toxic_texts_go(spark, tables):
    folder, _, _ = tables
    docs = read(spark, folder)
    kept = corpus_pipeline.drop_toxic_texts(spark, docs, folder)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert ids >= set(range(30)) and not ids & set(range(30, 60))


def test_one_row_of_each_group_stays(spark, tables):
    folder, texts, _ = tables
    docs = read(spark, folder)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, folder)
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert [r.doc_id for r in rows if r.text == texts[1]] == [1]
    assert len([r for r in rows if r.doc_id is None]) == 1
    assert {2, 70} & {r.doc_id for r in rows} == {2} and len({71, 72} & {r.doc_id for r in rows}) == 1
    same_text = docs.where("text is not null").limit(1).selectExpr("cast(null as long) as doc_id", "* except(doc_id)")
    assert corpus_pipeline.keep_one_of_each_group(spark, same_text.unionByName(same_text), folder).count() == 1


def test_later_passages_go(spark, tables):
    folder, texts, passage = tables
    docs = read(spark, folder).where("doc_id in (10, 11) or doc_id is null")
    cut = corpus_pipeline.cut_repeated_passages(spark, docs, folder)
    assert cut.columns == docs.columns
    by_id = {r.doc_id: r for r in cut.collect()}
    assert by_id[10].text == texts[10] and by_id[11].text == texts[11].removeprefix(passage + " ")
    assert by_id[11].n_chars == len(by_id[11].text)


def test_whole_run_and_empty_tables(spark, tables):
    folder, _, _ = tables
    packed = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in packed} == {*range(30), None}
    for sequence in {r.sequence_id for r in packed}:
        pieces = sorted((r.offset, r.length) for r in packed if r.sequence_id == sequence)
        assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
        assert sum(n for _, n in pieces) <= 1024
    empty = read(spark, folder).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, folder).count() == 0
