"""Byte-pair encoding against the tokenizers library, and importance
resampling against a plain loop.  All texts here are made up."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
import xxhash

from areastats.llm import byte_pairs, resampling
from areastats.llm.resampling import Resampling
from tests.llm.test_text_operators import ODD, documents

TEXTS = [*ODD, "<|endoftext|>x  <|endoftext|> y", "=" * 3000, "    \n\n  x   ", "it's we'LL we'll 'sx''s 's's", "a\x85b ",
         "\x1c\x1d a", "aaa aaaa aaaaaaa", "՘'t"]


def strange(seed: int) -> str:
    pick = random.Random(seed)
    return "".join(pick.choice([pick.choice("abc '  \n\t"), chr(pick.choice(
        [pick.randrange(32, 127), pick.randrange(0x3000), pick.randrange(0xE000, 0x110000)]))]) for _ in range(300))


@pytest.fixture(scope="module")
def library():
    found = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.TOKENIZER_FILE))
    found.no_truncation()
    found.no_padding()
    return found


def test_ids_and_texts_equal_the_library(spark, library):
    texts = [*TEXTS, *map(strange, range(80))]
    rows = {r.doc_id: r for r in byte_pairs.encode_texts(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert rows[i].ids == ids
        assert rows[i].decoded == library.decode(ids, skip_special_tokens=False)


def test_any_ids_decode_like_the_library(library):
    pick = random.Random(1)
    lists = [[pick.randrange(50257) for _ in range(pick.randrange(30))] for _ in range(500)]
    found = byte_pairs.decode(pa.array(lists, pa.list_(pa.int32())), byte_pairs.load_merges())
    assert found.to_pylist() == [library.decode(ids, skip_special_tokens=False) for ids in lists]


def test_long_texts_are_cut_without_a_trace(library, monkeypatch):
    monkeypatch.setattr(byte_pairs, "LONGEST_PART", 50)
    texts = ["the cat's  hat \n " * 40, "x" * 200, None, "one two"]
    found = byte_pairs.encode(pa.array(texts), byte_pairs.load_merges()).to_pylist()
    assert found == [library.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_file_with_merges_out_of_order_is_refused(tmp_path):
    path = tmp_path / "tokenizer.json"
    path.write_text('{"added_tokens": [], "model": {"vocab": {"a": 0, "b": 1, "ab": 2, "abb": 3},'
                    ' "merges": ["ab b", "a b"]}}')
    with pytest.raises(ValueError, match="out of order"):
        byte_pairs.load_merges(str(path))


@pytest.mark.parametrize("empty", ["", "one row"])
def test_encoding_of_empty_tables_and_repeated_rows(spark, empty):
    rows = [(1, "a b", "x")] * 2 + [(None, "a b", "y")] if empty else []
    found = byte_pairs.encode_texts(spark.createDataFrame(rows, "doc_id long, text string, ids string")).collect()
    assert [r.decoded for r in found] == ["a b"] * len(rows)


def plain_features(text: str | None, longest: int) -> tuple[int, list[bytes]]:
    lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return len(words), [" ".join(words[i:i + n]).encode() for n in range(1, longest + 1)
                        for i in range(len(words) - n + 1)]


def plain_resampling(rows, target, how):
    found = [(doc, *plain_features(text, how.longest)) for doc, text in rows]
    s = Counter(zlib.crc32(x) % how.buckets for *_, features in found for x in features)
    t = Counter(zlib.crc32(x) % how.buckets for text in target for x in plain_features(text, how.longest)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + how.buckets) / ((s[b] + 1) * (t.total() + how.buckets))))
            for b in range(how.buckets)]
    out = []
    for doc, n_words, features in found:
        h = int(hashlib.sha256(f"{how.seed}:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[zlib.crc32(x) % how.buckets] for x in features)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out.append([doc, len(features), weight, score, n_words])
    able = sorted((r for r in out if r[4] >= how.fewest_words), key=lambda r: (-r[3], r[0]))
    drawn = {r[0]: i for i, r in enumerate(able[:how.percent * len(able) // 100], 1)}
    return sorted((*r[:4], drawn.get(r[0])) for r in out)


@pytest.mark.parametrize("how", [Resampling(), Resampling(longest=3, buckets=50, fewest_words=3, percent=60)])
def test_resampling_equals_a_plain_loop(spark, how):
    texts = [*TEXTS, *map(strange, range(60)), *(f"Word{i} word{i % 7} " * 15 for i in range(60))]
    target = ["word3 and word4", None, "", "WORD3 again"]
    found = resampling.resample(documents(spark, texts), documents(spark, target), how)
    assert sorted(map(tuple, found.collect()), key=lambda r: r[0]) == plain_resampling(list(enumerate(texts)), target, how)


def test_resampling_of_odd_tables(spark):
    schema = "doc_id long, text string, rank string, weight string"
    same = [(7, "a b c " * 9, "x", "y")] * 30 + [(None, None, None, None)]
    found = resampling.resample(spark.createDataFrame(same, schema), spark.createDataFrame([], schema)).collect()
    assert len(found) == 31 and sorted(r["rank"] for r in found if r["rank"]) == [1, 2, 3]
    assert resampling.resample(spark.createDataFrame([], schema), spark.createDataFrame(same, schema)).count() == 0


def test_hashes_equal_the_library_and_collisions_keep_features_apart(monkeypatch):
    texts = pa.array(["a bc def ghij klmno pqrstuv wxyzabcd", " ".join("é" * n + "x" * (n % 5) for n in range(1, 30))])
    f = resampling.find_features(texts, 2)
    features = [f.data[a:a + n].tobytes() for a, n in zip(f.start, f.size)]
    assert features == [x for text in texts.to_pylist() for x in plain_features(text, 2)[1]]
    assert resampling.hash_features(f, resampling.eight_bytes(f.data)).tolist() == list(map(xxhash.xxh64_intdigest, features))
    monkeypatch.setattr(resampling, "hash_features", lambda f, words: np.zeros(len(f.start), np.uint64))
    slot, _, count = resampling.intern(f, 10)
    assert len(set(slot.tolist())) == len(set(features)) and count[slot].tolist() == [features.count(x) for x in features]
