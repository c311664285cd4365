"""Corpus operators against brute force on small made-up tables with odd rows."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chartframe.llm import (
    components,
    language_model,
    packing,
    pieces,
    quality,
    simhash,
    substrings,
    token_counts,
    toxicity,
    url_filter,
    vector_search,
)
from chartframe.llm.jobs import URL_RULES, packed, tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, n_words string, word string"


def words(rng, n):
    return ["".join(rng.choices("abcdeéZ", k=rng.randint(1, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Invented texts: ordinary, copied, slightly changed, empty, missing and very long ones."""
    rng = random.Random(5)
    base = [words(rng, n) for n in (0, 1, 2, 30, 60, 120, 300, 9000)]
    passage = words(rng, 60)
    found = {i: " ".join(w) for i, w in enumerate(base)}
    found[10] = found[6]
    changed = list(base[6])
    changed[100] = "changed"
    found[11] = "\n".join([" ".join(changed[:90]), " ".join(changed[90:])])
    found[12] = " ".join(words(rng, 40) + passage + words(rng, 10))
    found[13] = " ".join(words(rng, 5) + passage + words(rng, 45))
    found[14], found[15], found[16] = None, "  \t\n ", "a  b \u00a0 c\u2028d\n\n e "
    found[17] = "x" * 30_000
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}", "clash", "clash") for i, t in texts.items()]
    rows += [(3, texts[3], "en", "s0", "clash", "clash"), (None, texts[6], "en", "s0", None, None)]  # repeated, no id
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_components_reach_the_smallest_node(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(100, 160)] + [(rng.randrange(50), rng.randrange(50)) for _ in range(30)] + [(7, 7), (None, 3)]
    root = {n: n for pair in links if None not in pair for n in pair}
    for _ in root:
        for a, b in links:
            if a is not None:
                root[a] = root[b] = min(root[a], root[b])
    got = {r.node: r.component for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    linked = {n for a, b in links if a is not None and a != b for n in (a, b)}
    assert got == {n: root[n] for n in linked if root[n] != n}


def test_anchors_meet_for_every_pair_within_three_bits():
    rng = np.random.default_rng(3)
    one = rng.integers(0, 2**63, 500, dtype=np.uint64)
    other = one.copy()
    for _ in range(3):
        other ^= np.uint64(1) << rng.integers(0, 64, 500, dtype=np.uint64)
    assert all(set(a) & set(b) for a, b in zip(simhash.anchors(one), simhash.anchors(other), strict=True))


def test_near_duplicates_link_like_all_pairs(docs, texts, empty):
    rows = simhash.near_duplicates(docs).collect()
    prints = {i: simhash.fingerprint((t or "").encode(), 3) for i, t in texts.items()}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    assert sorted((r.doc_id, r.fingerprint, r.component_id) for r in rows) == sorted(
        (i, f"{prints[i]:016x}", group[i]) for i in [*texts, 3]
    )
    assert group[10] == 6 and prints[0] == 0
    assert simhash.near_duplicates(empty).count() == 0


def test_large_anchor_links_stay_few():
    prints = np.arange(64, dtype=np.uint64)
    links = np.concatenate(simhash._dense_links(prints, np.arange(64), 1), axis=1)
    assert links.shape[1] == 63 and set(links[1]) == set(range(1, 64))


def test_url_rules_and_parts(spark):
    urls = {
        1: "https://www.Example.com/en/x?y", 2: "http://a.example.com/en/", 3: "http://a.net/es/1#t", 4: "http://a.net/de/",
        5: "http://notcom/", 6: None, 7: "no scheme", 8: "http://x.com", 9: "http://x.com/EN/a", 10: "x://y.com/a://b.net/fr/",
    }
    rows = [(i, u, "clash") for i, u in urls.items()] + [(1, urls[1], "clash")]
    pages = spark.createDataFrame(rows, "page_id long, url string, score string")
    got = url_filter.filter_urls(pages, URL_RULES).collect()
    assert len(got) == len(rows) and {r.verdict for r in got} <= {"allow", "block"}
    by = {r.page_id: (r.host, r.path, r.rule) for r in got}
    assert by[1] == ("www.example.com", "/en/x", "www.example.com/en/")
    assert by[2][2] == "example.com/en/" and by[3] == ("a.net", "/es/1", "net/es/") and by[4][2] is None
    assert by[5][2] is None and by[6] == by[7] == ("", "", None) and by[8] == ("x.com", "", None)
    assert by[9] == ("x.com", "/EN/a", "com/") and by[10][2] == "com/"
    assert url_filter.filter_urls(pages.limit(0), URL_RULES).count() == 0


def test_quality_counts(docs, texts, empty):
    def expected(text):
        w = (text or "").encode().split()
        runs = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
        times = Counter(runs)
        return len(w), len({i + k for i, r in enumerate(runs) if times[r] > 1 for k in range(3)})

    got = quality.judge_quality(docs).collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_words, r.n_repeat_words) for r in got) == sorted(
        (i, *expected(t)) for i, t in [*texts.items(), (3, texts[3]), (-1, texts[6])]
    )
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns and kept.count() == sum(r.kept for r in got)
    assert quality.judge_quality(empty).count() == quality.keep_good(empty).count() == 0


def test_quality_limits_follow_the_corpus(spark):
    rng = random.Random(8)
    rows = []
    for i in range(3000):  # made up for the test: a third of the texts of source s0 is symbol junk
        source, lang = ("s0", "en") if i < 1000 else ("s1", "en") if i < 2000 else ("s2", "fi")
        text = ["".join(rng.choices("abcde", k=rng.randint(3, 7) * (1 + (lang == "fi")))) for _ in range(80)]
        if i < 1000 and i % 3 == 0:
            text = [w + "$%&"[rng.randrange(3)] * 3 for w in text]
        if i == 1500:  # words twice as long are usual in one language and junk in the other
            text = [w + w for w in text]
        rows.append((i, " ".join(text), lang, source))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    expected = {i for i in range(1000) if i % 3 == 0} | {1500}
    for part in (table, table.where("source <> 's1'"), table.where("source = 's0'")):
        ids = {r.doc_id for r in part.select("doc_id").collect()}
        assert {r.doc_id for r in quality.judge_quality(part).where("not kept").collect()} == expected & ids


def test_top_k_with_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = {i: [float(x) for x in rng.integers(-2, 3, 4) / 4] for i in range(60)}
    rows = [*vectors.items(), (70, None), (71, [1.0, None, 0.0, 0.0]), (72, [float("nan")] * 4), (0, vectors[0]), (None, vectors[1])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    is_query = F.col("vec_id") % 20 == 0
    got = sorted(tuple(r) for r in vector_search.top_k(table.repartition(3), is_query, 5).selectExpr(
        "query_id", "rank", "coalesce(vec_id, 1000)", "score").collect())
    # every whole row is a candidate for all others, also if it repeats an id or has none
    whole = [(1000 if i is None else i, np.floor(256 * np.array(v)).astype(int)) for i, v in rows if i not in (70, 71, 72)]
    want = []
    for at, (q, v) in enumerate(whole):
        if q % 20 == 0 and q < 1000:
            best = sorted((-int(v @ c), i) for k, (i, c) in enumerate(whole) if k != at)[:5]
            want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert got == sorted(want)
    assert vector_search.top_k(table.limit(0), is_query).count() == 0


def test_special_tokens_in_texts(spark):
    texts = ["a <|endoftext|> b", "<|endoftext|>", "<|endoftext", "a <|endoftext|><|endoftext|>\n"]  # spelled out on purpose
    encoder = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    found = {r.doc_id: r.ids_crc32 for r in packed(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert found == {i: zlib.crc32(np.array([*encoder.encode(t, add_special_tokens=False).ids, 2], "<u4").tobytes()) for i, t in enumerate(texts)}


def test_repeats_in_texts_of_any_length(spark):
    # invented texts around the length from which hash and place are kept apart
    long = [f"w{i}" for i in range(quality.PACKED_WORDS + 5)]
    texts = {1: long, 2: long[:-5], 3: [*long, *long[:4]], 4: [*long[:100], *long[50:60]]}
    docs = spark.createDataFrame([(i, " ".join(w), "en", "s") for i, w in texts.items()], "doc_id long, text string, lang string, source string")
    found = {r.doc_id: (r.n_words, r.n_repeat_words) for r in quality.text_counts(docs, "doc_id").collect()}
    assert found == {1: (len(long), 0), 2: (len(long) - 5, 0), 3: (len(long) + 4, 8), 4: (110, 20)}


def test_toxicity_recomputed_from_compressed_windows(spark):
    rng = random.Random(8)
    plain = [" ".join(words(rng, 60)) for _ in range(40)]
    toxic = [" ".join(w if i % 7 else rng.choice(["vilething", "meanword"]) for i, w in enumerate(words(rng, 60))) for _ in range(40)]  # invented insults
    model = toxicity.fit([t.encode() for t in toxic], [t.encode() for t in plain], 0.5)
    other = toxicity.ToxicityModel(model.toxic, model.ordinary, -model.weights, model.slope, model.base)
    texts = [plain[0], toxic[0], " ".join(plain[:20] + toxic[:3] + plain[20:]), "", None]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, row string")
    for used in (model, other):  # the same dictionaries with other weights give other scores
        used.open()
        for r in toxicity.with_toxicity(docs, used).collect():
            found = (r.text or "").encode().lower().split()
            windows = [toxicity.START + b" " + b" ".join(found[i : i + toxicity.WINDOW]) for i in range(0, len(found), toxicity.WINDOW)]
            saved = [len(used._plain.compress(w)) - len(used._toxic.compress(w)) for w in windows]
            weights = [used.weights[min(toxicity.SAVING, max(-toxicity.LOSS, s)) + toxicity.LOSS] for s in saved]
            width = min(toxicity.PASSAGE, len(weights))
            best = max(sum(weights[i : i + width]) for i in range(len(weights) - width + 1))
            assert r.toxicity == pytest.approx(1 / (1 + np.exp(-np.clip(used.slope * min(50, best) + used.base, -30, 30))))
    scores = {r.doc_id: r.toxicity for r in toxicity.with_toxicity(docs, model).collect()}
    assert min(scores[1], scores[2]) > 0.5 > max(scores[0], scores[3], scores[4])


def test_packing_round_trip(docs, texts, empty):
    encoder = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    rows = packing.pack_documents(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), tokenizer_file("byte_bpe_50k.tiktoken"), 64).collect()
    of_doc, bins = {}, {}
    for r in rows:
        of_doc.setdefault(r.doc_id, []).append(r)
        bins.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert set(of_doc) == set(texts)
    for i, parts in of_doc.items():
        ids = np.array([*encoder.encode(texts[i] or "", add_special_tokens=False).ids, 2], "<u4")
        parts.sort(key=lambda r: r.piece)
        assert sum(r.length for r in parts) == len(ids) and all(r.length == 64 for r in parts[1:])
        assert all(zlib.crc32(ids[r.start : r.start + r.length].tobytes()) == r.ids_crc32 for r in parts)
    for places in bins.values():
        places.sort()
        assert [a for a, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))] and sum(n for _, n in places) <= 64
    assert len(bins) <= -(-sum(r.length for r in rows) // 64) + 1
    assert packing.pack_documents(empty, tokenizer_file("byte_bpe_50k.tiktoken")).count() == 0


def test_toxicity_on_held_out_texts(spark, docs, empty):
    rng = random.Random(4)
    plain = words(rng, 500)
    rows = []
    for i in range(600):  # invented insults stand for toxic words
        text = rng.choices(plain, k=60)
        if i % 3 == 0:
            text[rng.randrange(60)], text[rng.randrange(60)] = "grumblefoot", "snotwhistle"
        rows.append((i, " ".join(text), int(i % 3 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn(table, table, F.col("doc_id") < 400)
    scored = toxicity.with_toxicity(table.where("doc_id >= 400"), model).collect()
    right = sum((r.toxicity >= 0.3) == bool(r.toxic) for r in scored)
    assert right >= 0.95 * len(scored)
    # a toxic passage is found inside a long ordinary text, at its start and at its end
    around, insult = rng.choices(plain, k=10_000), ["grumblefoot", "snotwhistle"] * 2
    long = [around, insult + around, around[:5000] + insult + around[5000:], around + insult]
    table = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(long)], "doc_id long, text string")
    assert [r.toxicity >= 0.3 for r in toxicity.with_toxicity(table, model).orderBy("doc_id").collect()] == [False, True, True, True]
    assert toxicity.with_toxicity(docs, model, "word").count() == docs.count()
    assert toxicity.with_toxicity(empty, toxicity.fit([], [], 0.0)).count() == 0


def test_repeats_are_removed_like_brute_force(docs, texts, empty):
    seen, expected = {}, {}
    for i in sorted(texts):
        w, gone = (texts[i] or "").encode().split(), set()
        for at in range(len(w) - 49):
            if seen.setdefault(tuple(w[at : at + 50]), i) < i:
                gone |= set(range(at, at + 50))
        expected[i] = hashlib.sha256(b" ".join(x for k, x in enumerate(w) if k not in gone)).digest(), len(gone)
    got = substrings.remove_repeats(docs).collect()
    assert len(got) == docs.count()
    for r in got:
        if r.doc_id is not None:
            assert (hashlib.sha256(b" ".join(r.kept_text.encode().split())).digest(), r.n_removed) == expected[r.doc_id]
        else:
            assert r.n_removed == 0 and r.kept_text == texts[6]
    assert substrings.remove_repeats(empty).count() == 0


def test_repeats_are_searched_a_few_words_at_a_time(monkeypatch):
    """A large batch is not indexed as a whole, and its results are those of a search of all passages."""
    rng, indexed, search = random.Random(6), [], substrings.repeated_windows

    def counted(passages, owners, window):
        indexed.append(sum(len(p.split()) for p in passages))
        return search(passages, owners, window)

    rows = []
    for shard in range(100):
        shared = [b"%05d" % rng.randrange(99_999) for _ in range(55)]
        rows += [(shard, b" ".join([b"%05d" % owner, *shared]), owner) for owner in range(3)]
    rows = pd.DataFrame(rows, columns=["shard", "passage", "owner"]).assign(key=range(300))
    monkeypatch.setattr(substrings, "repeated_windows", counted)
    monkeypatch.setattr(substrings, "INDEX_WORDS", 1000)
    found = pd.concat(substrings._search_shards(50)(iter([rows])))
    first, last = search(rows["passage"].to_list(), rows["owner"].to_numpy(), 50)
    assert found["key"].to_list() == list(range(300)) and (first >= 0).sum() == 200
    assert found["first"].to_list() == first.tolist() and found["last"].to_list() == last.tolist()
    assert sum(indexed) == 300 * 56 and max(indexed) <= 2 * 1000


def test_pieces_and_token_counts_equal_the_tokenizer(docs, texts, empty):
    file = tokenizer_file("piece_bpe_32k.model")
    encoder = sentencepiece.SentencePieceProcessor(model_file=file)
    encoded = pieces.decode(pieces.encode(docs, file), file).where("doc_id is not null").collect()
    assert all(list(r.ids) == encoder.encode(texts[r.doc_id] or "") and r.decoded == (texts[r.doc_id] or "") for r in encoded)
    counted = token_counts.count_tokens(docs, file).where("doc_id is not null").collect()
    assert sorted((r.doc_id, r.n_tokens) for r in counted) == sorted((i, len(encoder.encode(texts[i] or ""))) for i in [*texts, 3])
    assert pieces.encode(empty, file).count() == token_counts.count_tokens(empty, file).count() == 0


def test_pieces_of_odd_words_without_a_shuffle(spark, capsys):
    file = tokenizer_file("piece_bpe_32k.model")
    encoder = sentencepiece.SentencePieceProcessor(model_file=file)
    rng = random.Random(8)
    # made-up text: characters without a piece, spaces and their mark, very long words
    parts = ["a", "ing", "the", " ", "  ", "\n", "\t", "é", "漢", "\U0001F600", "\0", "▁"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(300)] + ["ab" * 250, "ab" * 300, "a" * 3000, None]
    encoded = pieces.encode(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), file)
    assert all(list(r.ids) == encoder.encode(r.text or "") for r in encoded.collect())
    encoded.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_language_model_learns_order(spark, docs, empty):
    rng = random.Random(6)
    after = {"a": "b", "b": "c", "c": "a"}  # each word follows one other
    rows = []
    for i in range(400):
        text = [rng.choice("abc")]
        for _ in range(60):
            text.append(after[text[-1]])
        rows.append((i, " ".join(text)))
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(2)
    scored = language_model.score_texts(table, F.col("doc_id") < 350).where("doc_id >= 350").collect()
    assert all(r.score > r.base_score + 5 and r.n_tokens == r.n_known == 62 for r in scored)
    assert language_model.score_texts(docs, F.lit(True)).count() == docs.count()
    assert language_model.score_texts(empty, F.lit(True)).count() == 0


def test_class_probabilities_add_up_to_one():
    table = language_model.start_parameters(np.full(language_model.CLASSES, 1 / language_model.CLASSES))
    every = np.arange(language_model.CLASSES)
    context = np.tile([3, 9], (len(every), 1))
    assert np.exp(language_model.log_probabilities(table, every, context)).sum() == pytest.approx(1, abs=1e-4)
