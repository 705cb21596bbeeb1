"""Corpus operators against brute force, exact round trips and held-out
accuracy.  All texts, names, numbers and insults here are made up."""

from __future__ import annotations

import datetime as dt
import hashlib
import random
import re
import time
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from areastats.llm import (exact, languages, leakage, near, personal, pieces, quality, repeats,
                           toxicity, url_lists)
from areastats.llm.components import connected_components
from areastats.session import new_work_folder

SCHEMA = "doc_id long, text string, lang string, score string, component string, id string"


def documents(spark, texts):
    """Rows with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, None, "x", None, "y") for i, t in enumerate(texts)], SCHEMA)


def prose(seed, n, words=tuple("the a river stone walks slowly under green trees and nobody sees it".split())):
    pick = random.Random(seed)
    return " ".join(pick.choice(words) + pick.choice("abcdefgh") for _ in range(n))


ODD = [None, "", " \n", "one", "one two three four five", "ONE two three four five", prose(1, 400),
       prose(1, 400), prose(1, 400) + " more", "é" * 900, "ab" * 700, prose(2, 9000)]


def test_exact_copies_match_grouping_by_hand(spark):
    texts = [*ODD, "a b", "ab", "a  b", "\x0ba\tb"]
    found = {r.doc_id: r for r in exact.exact_groups(documents(spark, texts), batches=3).collect()}
    bare = [re.sub(r"[\x20\x09-\x0D]", "", t or "") for t in texts]
    for i, text in enumerate(bare):
        group = [j for j, other in enumerate(bare) if other == text]
        keep = min(group, key=lambda j: (-len(texts[j] or ""), j))
        assert (found[i].keep_id, found[i].group_size, found[i].kept) == (keep, len(group), keep == i)
        assert found[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert exact.drop_exact_copies(documents(spark, texts)).count() == len(set(bare))


@pytest.mark.parametrize("n", [1, 2, 50, 30_000])
def test_filter_holds_all_its_keys_and_few_others(n):
    keys = np.unique(np.random.default_rng(n).integers(-2**63, 2**63 - 1, 2 * n))
    seed, width, cells = exact.build_filter(keys[::2])
    assert exact.may_contain(keys[::2], seed, width, cells).all()
    assert exact.may_contain(keys[1::2], seed, width, cells).mean() <= 0.02 + 2 / n


@pytest.mark.parametrize("pack", [3, 1 << 20])
def test_blocks_of_several_documents_are_found_however_few_fit_in_memory(monkeypatch, pack):
    monkeypatch.setattr(near, "PACK", pack)
    random_ids = np.random.default_rng(5)
    blocks = np.stack([random_ids.integers(0, 900, 4000), np.full(4000, 7), random_ids.integers(0, 3000, 4000),
                       np.zeros(4000, int)])
    blocks[2, ::3] = 11
    rows = [near.packed_rows(blocks[:, i:i + 100], 2) for i in range(0, 4000, 100)]
    rows = pa.Table.from_batches(rows).sort_by("part").to_batches()
    holders, got, linked = {}, {}, {}
    for doc, _, name, _ in blocks.T.tolist():
        holders.setdefault(name, set()).add(doc)
    for batch in near.shared_blocks(iter(rows)):
        for row in batch.to_pylist():
            got.setdefault(row["block"], set()).update((row["doc_id"], row["head"]))
            linked.setdefault(row["block"], set()).add(row["head"])
    assert got == {name: docs for name, docs in holders.items() if len(docs) > 1}
    assert all(len(heads) == 1 for name, heads in linked.items() if name != 11)


def test_blocks_of_many_long_texts_take_little_memory():
    pick = np.random.default_rng(5)
    texts = [" ".join(map(str, pick.integers(0, 50_000, 400))) for _ in range(2_000)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(2_000)), pa.array(texts)], ["doc_id", "text"])
    tracemalloc.start()
    rows = sum(len(x) for x in near.block_rows(iter([batch] * 2), 8, (np.zeros(0, np.uint64), np.zeros(0, np.int8))))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows > 4_000 and peak < 50_000_000


def test_near_copies_match_all_pairs(spark):
    base, pick = prose(3, 120).split(), random.Random(4)
    texts = list(ODD)
    for changes in (1, 2, 3, 4, 5, 6, 7) * 4:
        copy = list(base)
        for _ in range(changes):
            copy[pick.randrange(len(copy))] = "changed"
        texts.append(" ".join(copy))
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set())
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near.near_groups(documents(spark, texts)).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in range(len(texts))}


def test_near_copies_made_of_shared_passages_match_all_pairs(spark):
    passages, pick = [prose(50 + i, 14) for i in range(12)], random.Random(8)
    texts = [" ".join(pick.sample(passages, 6)) + " " + prose(900 + i, pick.choice([0, 2, 9])) for i in range(200)]
    original = prose(77, 60).split()
    for _ in range(150):
        copy = list(original)
        for _ in range(pick.randrange(6)):
            copy[pick.randrange(60)] = f"new{pick.randrange(10 ** 6)}"
        texts.append(" ".join(copy))
    texts = [*texts, *texts[:20]]
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in (t.split() for t in texts)]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if group[i] != group[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: r.component_id for r in near.near_groups(documents(spark, texts)).collect()}
    assert got == dict(enumerate(group)) and 50 < len(set(group)) < len(texts) - 50


def test_a_few_long_texts_of_one_block_are_compared_without_listing_their_shingles(spark):
    texts = [prose(700 + i, 800) for i in range(20)]
    docs, folder = documents(spark, texts).select("doc_id", "text"), new_work_folder(spark, "test")
    members = docs.selectExpr("1L AS block", "doc_id", "796L AS size", "doc_id AS component").localCheckpoint()
    common = spark.sparkContext.broadcast((np.zeros(0, np.uint64), np.zeros(0, np.int8)))
    pairs = near.open_pairs(members, docs, common, folder).select("a", "b").collect()
    assert sorted(map(tuple, pairs)) == [(a, b) for a in range(20) for b in range(a + 1, 20)]
    assert spark.read.parquet(f"{folder}/ranked").count() == 0


def test_scoring_many_texts_takes_little_memory():
    texts = pa.array([prose(i, 400) for i in range(1_000)])
    size, k = quality.WORD_BINS + len(quality.STRUCTURE), len(quality.STRUCTURE)
    model = quality.Model(0.0, np.zeros(size), np.zeros((size, quality.FACTORS)), np.zeros(k), np.ones(k))
    tracemalloc.start()
    scores = quality.predict(texts, model)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (scores == 0.5).all() and len(scores) == 1_000 and peak < 40_000_000


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 80), (80, 80)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(41)}, 80: 80, 90: 80}


def test_repeats_match_every_string_compared(spark):
    long = prose(5, 300)
    texts = [*ODD, long, long[100:299], long[300:500] + "x" * 300, "q" + long[700:899] + "z" + long[700:900]]
    data = [(t or "").encode() for t in texts]
    count = Counter(d[p:p + 200] for d in data for p in range(len(d) - 199))
    for row in repeats.cut_repeats(documents(spark, texts)).collect():
        raw = data[row.doc_id]
        gone = np.zeros(len(raw), bool)
        for p in range(len(raw) - 199):
            if count[raw[p:p + 200]] > 1:
                gone[p:p + 200] = True
        kept = np.frombuffer(raw, np.uint8)[~gone].tobytes()
        assert (row.n_removed, row.kept_sha256) == (gone.sum(), hashlib.sha256(kept).hexdigest())
        assert row.kept is None or row.kept == kept


def test_pieces_equal_the_library_and_decode_exactly(spark):
    texts = [*ODD, "  Hello  world\n\tfoo ", "naïve 你好 𝒳 ﬁ 12,345.6", "internationalization", "x" * 500]
    model = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    for row in pieces.encode_texts(documents(spark, texts)).collect():
        assert row.ids == model.encode(texts[row.doc_id] or "") and row.exact


def test_personal_data_formats_and_contexts(spark):
    texts = ["Write to a@b.example.com_x@y.example or 1.2.3.4.5.6.7.8, 999.1.1.1", "4111 1111 1111 1111",
             "+1 (555) 123-4567-", "9" * 30_000, None, "é 4111-1111-1111-1111"]
    texts += [f"please reach me at {i}x@mail.example.com" for i in range(8)] + ["please reach me at user12345"]
    got = {r.doc_id: r for r in personal.personal_data(documents(spark, texts)).collect()}
    assert got[0].spans == "email:9:24,email:24:36,ip:40:47,ip:48:55"
    assert [got[i].spans for i in (1, 2, 3, 4, 5)] == ["card:0:19", "phone:0:17", "", "", "card:2:21"]
    assert got[len(texts) - 1].spans == "email:19:28" and got[len(texts) - 1].n_email == 0


def test_leaks_follow_templates_and_consistent_values(spark):
    item = "Yesterday the baker Anna sold 12 loaves and 30 rolls for 45 dollars before noon in the market square"
    other = item.replace("Anna", "Peter").replace("12", "17").replace("30", "21").replace("45", "66")
    texts = [None, "", prose(6, 200), f"{prose(7, 50)} {item} {prose(8, 50)}", f"intro. {other}. end", item.upper()]
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    found = leakage.find_leaks(documents(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} >= {(3, 7), (4, 7)}
    assert {r.doc_id for r in found} <= {3, 4, 5}
    assert leakage.find_leaks(documents(spark, texts), benchmark.limit(0)).count() == 0


def leaking(spark, texts, *items):
    """Pairs of document and item numbers."""
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    return {(r.doc_id, r.item_id) for r in leakage.find_leaks(documents(spark, texts), benchmark).collect()}


def test_leaks_beside_like_sentences(spark):
    item = "In June the farmer Olaf sold 12 geese to the baker for 40 coins."
    like = "In June the farmer Ivan sold 15 geese last week."
    texts = [item, f"{like} {item}", f"{item} {like}", like,
             f"{like} {item.replace('to the', 'quickly to the')}"]
    assert leaking(spark, texts, item) == {(0, 0), (1, 0), (2, 0), (4, 0)}


def test_leaks_at_every_place_and_of_every_length(spark):
    words = "where do seven grey cats sleep when rain falls over these old roofs at night".split()
    items = [" ".join(words[:n]) for n in (1, 2, 3, 4, 5, 6, 7)]
    changed = " ".join([*words[:7], "snow", *words[8:]])
    texts = [f"{'so ' * i}{text} then" for text in (items[-1], changed) for i in range(5)] + ["Where, DO they"]
    found = leaking(spark, texts, *items, " ".join(words))
    assert found == {(d, i) for d in range(10) for i in range(7)} | {(d, 7) for d in range(5, 10)} | {(10, 0), (10, 1)}
    assert leaking(spark, ["We bought 3 plums", "Then we bought 3 plums"], "We bought 8 plums") == {(0, 0)}


def test_leaks_with_other_names_anywhere(spark):
    item = ("Tom has 5 red marbles in a bag. Tom gives 2 marbles to his friend. Tom then buys 7 marbles. "
            "How many marbles are left?")
    numbers = item.replace("5", "6").replace("2", "3").replace("7", "9")
    texts = [numbers.replace("Tom", name) for name in ("Tom", "Ben", "Émile")] + [item.lower(), item.upper()]
    assert leaking(spark, texts, item) == {(i, 0) for i in range(5)}
    assert leaking(spark, ["Rosa bought 3 plums", "Then Rosa bought 3 plums"], "Olga bought 8 plums") == {(0, 0)}
    assert leaking(spark, ["we saw Ivo Ödman and Åsa Lund there"], "we saw Ida Berg and Élan Moor there") == {(0, 0)}


def test_languages_of_mixed_text():
    english, german = "the house and the water with this that", "das haus und der schnee nicht schön für"
    russian = "это дом и вода"
    train = pa.array([" ".join(random.Random(i).choices(t.split(), k=60)) for t in (english, german, russian)
                      for i in range(20)])
    scores = languages.fit(train, pa.array(["en"] * 20 + ["de"] * 20 + ["ru"] * 20))
    mixed = f"{english} {english} {german} {german} {german}"
    got = languages.identify(pa.array([english, mixed, "вода", None, "12 !"]), scores).to_pylist()
    assert [g["lang"] for g in got] == ["en", "de", "ru", "und", "und"]
    assert [s["lang"] for s in got[1]["spans"]] == ["en", "de"]


def test_classifiers_on_held_out_texts():
    good = [prose(i, 80) for i in range(120)]
    junk = [" ".join(w + "!!" for w in prose(i, 80).upper().split()) for i in range(120)]
    labels = np.repeat([1.0, 0.0], 80)
    model = quality.fit(pa.array(good[:80] + junk[:80]), labels)
    score = quality.predict(pa.array([*good[80:], *junk[80:], None, ""]), model)
    assert (score[:40] > 0.5).all() and (score[40:80] < 0.5).all() and np.isfinite(score).all()
    rude = [prose(i, 150) + " you utter blockhead " + prose(i + 500, 150) for i in range(200, 320)]
    network = toxicity.fit(pa.array(rude[:80] + good[:80]), labels)
    score = toxicity.predict(pa.array([*rude[80:], *good[80:], None, ""]), network)
    assert (score[:40] > score[40:80].max()).mean() > 0.9 and ((score >= 0) & (score <= 1)).all()


def test_models_without_labels_give_scores():
    none, zero = pa.array([], pa.string()), np.zeros(0)
    assert quality.predict(pa.array(["a"]), quality.fit(none, zero)) == 0.5
    assert toxicity.predict(pa.array(["a"]), toxicity.fit(none, zero)) < 0.5


def test_urls_are_held_against_the_lists_of_their_time(spark):
    day = lambda n: dt.datetime(2021, 1, n)
    entries = spark.createDataFrame([("spam", "bad.example", True, day(5)), ("spam", "bad.example", False, day(9)),
                                     ("ads", "ok.example/ads", True, day(1)), (None, "x", True, day(1))],
                                    "list_name string, pattern string, listed boolean, at timestamp")
    rows = [(1, "http://www.bad.example/a", day(4), False), (2, "http://www.bad.example/a", day(5), True),
            (3, "http://www.bad.example/a", day(9), False), (4, "https://OK.example/ads/1?x", day(2), True),
            (5, "https://ok.example/", day(2), False), (6, None, day(2), False), (7, "::", None, False)]
    captures = spark.createDataFrame([r[:3] for r in rows], "page_id long, url string, fetched_at timestamp")
    got = {r.page_id: r.blocked for r in url_lists.filter_captures(captures, entries).collect()}
    assert got == {r[0]: r[3] for r in rows}


def test_empty_tables_give_empty_results(spark):
    none = documents(spark, []).limit(0)
    for result in (exact.exact_groups(none), near.near_groups(none), repeats.cut_repeats(none),
                   personal.personal_data(none), pieces.encode_texts(none)):
        assert result.count() == 0


def test_personal_data_in_a_text_full_of_numbers_takes_seconds(spark):
    parts = [f"+49 30 {10 ** 7 + i}, 10.0.{i % 256}.7 x{i}@a.b ab{i}cdef" for i in range(22_000)]
    text = ", ".join(parts)
    assert len(text) > 1_000_000
    start = time.monotonic()
    row = personal.personal_data(documents(spark, [text])).first()
    assert (row.n_email, row.n_ip, row.n_phone) == (22_000, 22_000, 22_000)
    last = text.rindex("x21999@")
    assert f"email:{last}:{last + 10}" in row.spans and time.monotonic() - start < 120
