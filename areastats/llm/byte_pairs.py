"""Byte-level BPE: token ids of whole texts from a tokenizer file, and back.

A text is cut into words by the pattern of the byte-level scheme.  Distinct
words are merged together: the symbols of all of them lie in one flat array,
and each round applies the lowest-ranked merge that is left to every place
where it fits.  Ranks are found by binary search over the sorted keys of all
pairs.  A round touches only the places it changes, so one word of many
megabytes takes about as long as the same bytes in short words.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from areastats.llm.words import send_small_batches, slices, string_bytes

TOKENIZER_FILE = "byte_bpe_50k.json"
# A place where a long text can be cut without changing its words.
SAFE_CUT = regex.compile(r"(?<=[a-z]) (?=[a-z])")
LONGEST_PART = 8_000_000
SIGN, LETTER, NUMBER, SPACE = range(4)
CONTRACTIONS = ("s", "t", "m", "d", "re", "ve", "ll")
NO_RANK = np.iinfo(np.int64).max


@dataclass
class Merges:
    """A tokenizer: sorted keys of pairs with the rank of each, the token that
    each rank makes, the token of each byte, the bytes of each token, and the
    kind of each character."""

    keys: np.ndarray
    ranks: np.ndarray
    made: np.ndarray
    twins: np.ndarray
    of_byte: np.ndarray
    surface: pa.Array
    special: dict[str, int]
    kinds: np.ndarray

    def rank(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Rank of each pair of symbols, NO_RANK where nothing merges them."""
        wanted = first * (len(self.surface) + 1) + second
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], NO_RANK)


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a tokenizer file: printable
    Latin-1 characters stand for themselves, others for letters from 256 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)]


def character_kinds() -> np.ndarray:
    """Kind of every code point, by the tables of the installed tokenizer
    library: it may know fewer letters and numbers than newer tables."""
    cut = pre_tokenizers.ByteLevel(add_prefix_space=False)
    kinds = np.full(0x110000, SIGN, np.int8)
    every = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    for kind, group, like in ((LETTER, r"\p{L}", "x"), (NUMBER, r"\p{N}", "1")):
        likely = regex.findall(group, every)
        found = cut.pre_tokenize_str("".join(f"{like}{c}\n" for c in likely))
        joined = [a // 3 for _, (a, b) in found if a % 3 == 0 and b == a + 2]
        kinds[[ord(likely[i]) for i in joined]] = kind
    kinds[[ord(c) for c in regex.findall(r"\s", every)]] = SPACE
    return kinds


def load_merges(path: str | None = None) -> Merges:
    """Read a tokenizer file, by default the one in the folder TOKENIZER_DIR.

    Rounds by rank give the library's ids because every token is made by one
    merge, after its parts; another file is refused."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        content = json.load(file)
    vocabulary = content["model"]["vocab"]
    pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in content["model"]["merges"]]
    known = set(byte_letters())
    for first, second in pairs:
        if first not in known or second not in known or first + second in known:
            raise ValueError(f"merge of {first!r} and {second!r} is out of order")
        known.add(first + second)
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    value = {letter: byte for byte, letter in enumerate(byte_letters())}
    size = max([*vocabulary.values(), *special.values()]) + 1
    surface = [b""] * size
    for token, number in vocabulary.items():
        surface[number] = bytes(value[letter] for letter in token)
    for token, number in special.items():
        surface[number] = token.encode()
    first, second, made = (np.array([vocabulary[t] for t in column], np.int64)
                           for column in (*zip(*pairs), [a + b for a, b in pairs]))
    keys = first * (size + 1) + second
    order = np.argsort(keys)
    return Merges(keys[order], order, made, first == second,
                  np.array([vocabulary[letter] for letter in byte_letters()], np.int64),
                  pa.array(surface, pa.binary()), special, character_kinds())


class Rounds:
    """Places where a merge fits, by its rank."""

    def __init__(self) -> None:
        self.places: dict[int, list[np.ndarray]] = {}
        self.ranks: list[int] = []

    def add(self, places: np.ndarray, ranks: np.ndarray) -> None:
        fits = ranks != NO_RANK
        order = np.argsort(ranks[fits], kind="stable")
        places, ranks = places[fits][order], ranks[fits][order]
        first = np.flatnonzero(np.append(True, ranks[1:] != ranks[:-1])) if len(ranks) else []
        for rank, a, b in zip(ranks[first].tolist(), first, [*first[1:], len(ranks)]):
            if rank not in self.places:
                self.places[rank] = []
                heapq.heappush(self.ranks, rank)
            self.places[rank].append(places[a:b])

    def lowest(self) -> tuple[int, np.ndarray]:
        rank = heapq.heappop(self.ranks)
        return rank, np.sort(np.concatenate(self.places.pop(rank)))


def merge_words(data: np.ndarray, bounds: np.ndarray, m: Merges) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of words given as bytes in a row, and where each word's begin."""
    n = len(data)
    symbols = np.append(m.of_byte[data], len(m.surface))
    after, before = np.arange(1, n + 2), np.arange(-1, n)
    after[bounds[1:] - 1], before[bounds[:-1]] = n, n
    rank = np.append(m.rank(symbols[:-1], symbols[after[:-1]]), NO_RANK)
    rounds = Rounds()
    rounds.add(np.arange(n), rank[:n])
    while rounds.ranks:
        number, left = rounds.lowest()
        left = left[rank[left] == number]
        if m.twins[number] and len(left) > 1:
            # of three equal symbols the first two are merged
            first = np.append(True, after[left[:-1]] != left[1:])
            place = np.arange(len(left))
            left = left[(place - np.maximum.accumulate(np.where(first, place, 0))) % 2 == 0]
        right = after[left]
        symbols[left], symbols[right] = m.made[number], -1
        rank[right] = NO_RANK
        after[left] = after[right]
        before[after[left]] = left
        changed = np.unique(np.concatenate([left, before[left]]))
        changed = changed[changed < n]
        rank[changed] = m.rank(symbols[changed], symbols[after[changed]])
        rounds.add(changed, rank[changed])
    alive = symbols[:n] >= 0
    return symbols[:n][alive], np.append(0, np.cumsum(alive))[bounds]


def word_starts(points: np.ndarray, fresh: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Where words begin in code points; ``fresh`` marks where texts begin.

    A word is a run of letters, numbers or other signs with one space before
    it, or a contraction.  Other white space stays together, but for the last
    character before a word."""
    kind = kinds[points]
    first = fresh.copy()
    first[1:] |= kind[1:] != kind[:-1]
    starts = first.copy()
    starts[1:] &= fresh[1:] | (points[:-1] != 32)
    white = kind == SPACE
    starts |= first & white
    starts[:-1] |= white[:-1] & ~white[1:] & ~fresh[1:]
    marks = np.flatnonzero(starts & (points == 39))
    for ending in CONTRACTIONS:
        at = marks[marks + len(ending) < len(points)]
        for i, letter in enumerate(ending, 1):
            at = at[(points[at + i] == ord(letter)) & ~fresh[at + i]]
        starts[at + 1] = False
        after = at + len(ending) + 1
        starts[after[after < len(points)]] = True
    return starts


def split_texts(texts: pa.Array, m: Merges) -> tuple[pa.Array, np.ndarray]:
    """All words of ``texts`` in a row, and where each text's begin; special
    tokens are words of their own."""
    points = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), np.uint32)
    bounds = np.append(0, np.cumsum(np.asarray(pc.utf8_length(texts)).astype(np.int64)))
    fresh = np.zeros(len(points) + 1, bool)
    fresh[bounds] = True
    special = []
    if m.special:
        pattern = "|".join(map(regex.escape, m.special))
        for i in np.flatnonzero(np.asarray(pc.match_substring_regex(texts, pattern))):
            special += [bounds[i] + np.array(x.span()) for x in regex.finditer(pattern, texts[int(i)].as_py())]
    for a, b in special:
        fresh[[a, b]] = True
    starts = np.append(word_starts(points, fresh[:-1], m.kinds), True)
    for a, b in special:
        starts[a + 1:b] = False
    width = 1 + (points >= 0x80).astype(np.int32) + (points >= 0x800) + (points >= 0x10000)
    place = np.append(0, np.cumsum(width, dtype=np.int32)).astype(np.int32)
    cuts = place[starts]
    words = pa.StringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts),
                                        pa.py_buffer(string_bytes(texts)[0].tobytes()))
    return words, np.searchsorted(cuts, place[bounds])


def encode_part(texts: pa.Array, m: Merges) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of ``texts`` in a row, and where each text's begin."""
    words, bounds = split_texts(texts, m)
    coded = words.dictionary_encode()
    code = np.asarray(coded.indices)
    tokens, begins = merge_words(*string_bytes(coded.dictionary), m)
    sizes = np.diff(begins)
    for word, number in m.special.items():
        at = pc.index(coded.dictionary, word).as_py()
        if at >= 0:
            tokens[begins[at]], sizes[at] = number, 1
    counts = sizes[code]
    ends = np.append(0, np.cumsum(counts))
    place = np.arange(ends[-1]) + np.repeat(begins[code] - ends[:-1], counts)
    return tokens[place].astype(np.int32), ends[bounds]


def cut_long(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Very long texts in parts that are encoded alone, and where each text's
    parts begin."""
    if not pc.any(pc.greater(pc.binary_length(texts), LONGEST_PART)).as_py():
        return texts, np.arange(len(texts) + 1)
    parts, bounds = [], [0]
    for text in texts.to_pylist():
        at = 0
        while len(text) - at > LONGEST_PART and (cut := SAFE_CUT.search(text, at + LONGEST_PART)):
            parts.append(text[at:cut.start()])
            at = cut.start()
        parts.append(text[at:])
        bounds.append(len(parts))
    return pa.array(parts, pa.string()), np.array(bounds)


def encode(texts: pa.Array, m: Merges) -> pa.Array:
    """Lists of token ids."""
    texts, bounds = cut_long(pc.fill_null(texts, ""))
    found = [encode_part(part, m) for part in slices(texts)]
    sizes = np.concatenate([np.zeros(0, int), *(np.diff(ends) for _, ends in found)])
    offsets = np.append(0, np.cumsum(sizes))[bounds]
    ids = np.concatenate([np.zeros(0, np.int32), *(tokens for tokens, _ in found)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids))


def decode(ids: pa.Array, m: Merges) -> pa.Array:
    """The texts of lists of token ids; invalid UTF-8 becomes U+FFFD."""
    raw, begins = string_bytes(m.surface.take(ids.flatten()))
    offsets = np.asarray(ids.offsets).astype(np.int64)
    bounds = begins[offsets - offsets[0]].astype(np.int32)
    texts = pa.BinaryArray.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(bounds), pa.py_buffer(raw.tobytes())])
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([text.decode(errors="replace") for text in texts.to_pylist()], pa.string())


def encode_column(text: Column, m: Merges) -> Column:
    """Token ids of a text column; a null text counts as empty."""
    spark = SparkSession.active()
    send_small_batches(spark)
    shared = spark.sparkContext.broadcast(m)

    @F.arrow_udf("array<int>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield encode(texts, shared.value)

    return run(text)


def decode_column(ids: Column, m: Merges) -> Column:
    """The text of a column of token ids; null for null."""
    shared = SparkSession.active().sparkContext.broadcast(m)

    @F.arrow_udf("string")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            yield decode(pc.fill_null(lists, pa.scalar([], lists.type)), shared.value)

    return F.when(ids.isNotNull(), run(ids))


def encode_texts(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id, ids, decoded``: the token ids of each whole text, and the text
    that they decode to.

    One row per row of ``docs``, also for repeated rows and null ids.  Null and
    empty texts have no ids; other columns are ignored."""
    m = load_merges(path)
    ids = docs.select("doc_id", encode_column(F.col("text"), m).alias("ids"))
    return ids.select("doc_id", "ids", decode_column(F.col("ids"), m).alias("decoded"))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the
    decoded text, to compare two runs or two tokenizers without their output."""
    found = encode_texts(spark.read.parquet(f"{root}/documents.parquet"))
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
