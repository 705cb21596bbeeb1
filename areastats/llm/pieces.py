"""Encoding text into vocabulary pieces and back with a weighted transducer.

Three machines are compiled from a SentencePiece BPE model: a normaliser that
writes spaces as the word mark and puts one before a text, a transducer with
a path for every piece, and byte fallback for characters without a piece.  A
text is composed with them into a lattice of pieces, whose shortest path in
the tropical semiring is the encoding.  The weight of a piece after another
is 0 where the model's merges leave a boundary between the two, and infinite
where they would merge across it; with these weights exactly one path is
finite, and it is what the merges produce.

No piece has a word mark after another character, so every run of spaces
with the word behind it is solved alone, once per distinct word of a batch.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from areastats.llm.words import mix, send_small_batches, slices, string_bytes

MARK = "▁"
MODEL_FILE = "piece_bpe_32k.model"
BASE = np.uint64(0x9E3779B97F4A7C15)
# Bytes of texts that are decoded together.  Each takes some 30 bytes then, and
# larger slices are no faster.
DECODED_BYTES = 500_000


class Lookup:
    """A fixed hash table from distinct 64-bit keys to whole numbers."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.bits = max(4, int(np.ceil(np.log2(max(len(keys), 1) * 8))))
        self.keys = np.zeros(1 << self.bits, np.uint64)
        self.values = np.full(1 << self.bits, -1, np.int32)
        left, self.tries = np.arange(len(keys)), 0
        while len(left):
            slots = self.slots(keys[left], self.tries)
            free = self.values[slots] < 0
            _, first = np.unique(np.where(free, slots, -1), return_index=True)
            first = first[free[first]]
            self.keys[slots[first]], self.values[slots[first]] = keys[left[first]], values[left[first]]
            left = np.delete(left, first)
            self.tries += 1

    def slots(self, keys: np.ndarray, attempt: int) -> np.ndarray:
        return (((keys * BASE) >> np.uint64(64 - self.bits)).astype(np.int64) + attempt) % len(self.keys)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, or -1."""
        slots = self.slots(keys, 0)
        found = np.where(self.keys[slots] == keys, self.values[slots], -1)
        left = np.flatnonzero((found < 0) & (self.values[slots] >= 0))
        for attempt in range(1, self.tries):
            if not len(left):
                break
            slots = self.slots(keys[left], attempt)
            value = self.values[slots]
            found[left] = np.where(self.keys[slots] == keys[left], value, -1)
            left = left[(found[left] < 0) & (value >= 0)]
        return found


@dataclass
class Machine:
    """The compiled model.  ``rank`` orders merges (-1: a single character),
    ``left`` and ``right`` are the parts a piece is merged from."""

    pieces: Lookup
    pairs: Lookup
    rank: np.ndarray
    left: np.ndarray
    right: np.ndarray
    reachable: np.ndarray
    longest: int
    byte_start: int
    surface: pa.Array


def piece_hash(codes: list[int]) -> int:
    value = 0
    for code in codes:
        value = (value * int(BASE) + code + 1) % (1 << 64)
    return value


def compile_model(path: str) -> Machine:
    """Read the vocabulary and find the merges that make each piece."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    n = model.vocab_size()
    names = [model.id_to_piece(i) for i in range(n)]
    normal = [i for i in range(n) if not (model.is_control(i) or model.is_unknown(i)
                                          or model.is_byte(i) or model.is_unused(i))]
    of = {names[i]: i for i in normal}
    score = {i: model.get_score(i) for i in normal}
    order = {s: r for r, s in enumerate(sorted(set(score.values()), reverse=True))}
    rank, left, right = np.full(n, -1), np.full(n, -1), np.full(n, -1)
    pairs, reachable = {}, np.zeros(n, bool)
    for i in normal:
        text = names[i]
        for cut in range(1, len(text)):
            a, b = of.get(text[:cut]), of.get(text[cut:])
            if a is not None and b is not None:
                pairs[a * n + b] = i
        if len(text) == 1:
            reachable[i] = True
            continue
        rank[i] = order[score[i]]
        parts = list(text)
        while len(parts) > 2:
            merges = [(-score[of[a + b]], k) for k, (a, b) in enumerate(zip(parts, parts[1:]))
                      if a + b in of]
            if not merges:
                break
            k = min(merges)[1]
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        if len(parts) == 2 and parts[0] in of and parts[1] in of:
            left[i], right[i], reachable[i] = of[parts[0]], of[parts[1]], True
    surface = [bytes([int(names[i][3:5], 16)]) if model.is_byte(i)
               else names[i].replace(MARK, " ").encode() if i in score else b"" for i in range(n)]
    hashes = np.array([piece_hash([ord(c) for c in names[i]]) for i in normal], np.uint64)
    return Machine(Lookup(hashes, np.array(normal)),
                   Lookup(mix(np.array(list(pairs), np.uint64)), np.array(list(pairs.values()))),
                   rank, left, right, reachable, max(len(names[i]) for i in normal),
                   model.piece_to_id("<0x00>"), pa.array(surface, pa.binary()))


def boundary_holds(before: np.ndarray, after: np.ndarray, m: Machine) -> np.ndarray:
    """Whether no merge crosses the boundary between two pieces.

    Both are taken apart again, the part merged last first.  A merge across
    the boundary would have come first if it ranks before all merges undone
    so far; of equal ranks the one further left comes first."""
    holds = np.ones(len(before), bool)
    left, right, active = before.copy(), after.copy(), np.arange(len(before))
    limit = np.full(len(before), 2 * len(m.rank) + 2)
    while len(active):
        a, b = left[active], right[active]
        across = m.pairs.get(mix((a.astype(np.int64) * len(m.rank) + b).astype(np.uint64)))
        first = (across >= 0) & (2 * m.rank[across] < limit[active])
        holds[active[first]] = False
        undo_left = m.rank[a] > m.rank[b]
        whole = np.maximum(m.rank[a], m.rank[b]) < 0
        limit[active] = np.where(undo_left, 2 * m.rank[a], 2 * m.rank[b] + 1)
        left[active] = np.where(undo_left, m.right[a], a)
        right[active] = np.where(undo_left, b, m.left[b])
        active = active[~(first | whole)]
    return holds


def shortest_paths(points: np.ndarray, starts: np.ndarray, sizes: np.ndarray,
                   m: Machine) -> tuple[np.ndarray, np.ndarray]:
    """Solve words of like length side by side.  Gives tokens from left to
    right, all words in a row, and the number of each word's tokens.  A
    character without a piece is the token ``-1 - code point``."""
    n, width, span = len(starts), int(sizes.max()), m.longest
    last = np.zeros((width + 1, n), np.int64)
    length = np.ones((width + 1, n), np.int64)
    hashes = np.zeros((span + 1, n), np.uint64)
    rows = np.arange(n)
    for i in range(1, width + 1):
        code = points[np.minimum(starts + i - 1, len(points) - 1)]
        hashes[1:] = hashes[:-1] * BASE + (code + 1).astype(np.uint64)
        hashes[0] = 0
        reach = min(i, span)
        found = m.pieces.get(hashes[1:reach + 1].ravel()).reshape(reach, n)
        waiting = sizes >= i
        for size in range(reach, 0, -1):
            asked = rows[waiting & (found[size - 1] >= 0)]
            piece = found[size - 1, asked]
            before = last[i - size, asked]
            ok = m.reachable[piece]
            if i > size:
                known = before >= 0
                test = np.flatnonzero(ok & known)
                ok[test] = boundary_holds(before[test], piece[test], m)
            last[i, asked[ok]] = piece[ok]
            length[i, asked[ok]] = size
            waiting[asked[ok]] = False
        rest = rows[waiting]
        last[i, rest] = -1 - code[rest].astype(np.int64)
    place, count, stack = sizes.copy(), np.zeros(n, np.int64), []
    while (place > 0).any():
        inside = place > 0
        stack.append(np.where(inside, last[place, rows], 0))
        count += inside
        place -= np.where(inside, length[place, rows], 0)
    tokens = np.array(stack)
    take = count[:, None] - 1 - np.arange(len(stack))
    return tokens.T[rows[:, None], np.maximum(take, 0)][take >= 0], count


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions of consecutive runs that begin anywhere."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


def encode_words(words: pa.Array, m: Machine) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of each distinct word in a row, and where each word begins."""
    points = np.frombuffer(string_bytes(words)[0].tobytes().decode().replace(" ", MARK)
                           .encode("utf-32-le"), np.uint32)
    sizes = np.asarray(pc.utf8_length(words)).astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    order = np.argsort(sizes, kind="stable")
    tokens, counts, begin = [np.zeros(0, np.int64)], np.zeros(len(sizes), np.int64), 0
    while begin < len(order):
        longest = int(sizes[order[begin]] * 1.15) + 1
        end = np.searchsorted(sizes[order], longest, "right")
        group = order[begin:min(end, begin + max(1, 2_000_000 // longest))]
        begin += len(group)
        part, counts[group] = shortest_paths(points, starts[group], sizes[group], m)
        tokens.append(part)
    tokens = np.concatenate(tokens)
    if (tokens < 0).any():
        characters = [chr(-1 - t).encode() if t < 0 else b"?" for t in tokens[tokens < 0]]
        spread = np.ones(len(tokens), np.int64)
        spread[tokens < 0] = [len(c) for c in characters]
        owner = np.repeat(np.repeat(order, counts[order]), spread)
        unknown = np.repeat(tokens < 0, spread)
        tokens = np.repeat(tokens, spread)
        tokens[unknown] = m.byte_start + np.frombuffer(b"".join(characters), np.uint8)
        counts = np.bincount(owner, minlength=len(sizes))
    begins = np.zeros(len(sizes), np.int64)
    begins[order] = np.cumsum(counts[order]) - counts[order]
    return tokens[ragged(begins, counts)], np.concatenate([[0], np.cumsum(counts)])


def encode(texts: pa.Array, m: Machine) -> pa.Array:
    """Lists of token ids; null and empty texts have none."""
    parts = []
    for part in slices(texts):
        filled = pc.not_equal(part, "")
        marked = pc.binary_join_element_wise(pc.if_else(filled, " ", ""),
                                             pc.replace_substring(part, MARK, " "), "")
        raw, bounds = string_bytes(marked)
        space, line = raw == 32, raw == 10
        fresh = np.zeros(len(raw) + 1, bool)
        fresh[bounds] = True
        fresh[1:-1] |= (space[1:] & ~space[:-1]) | line[1:] | line[:-1]
        cuts = np.flatnonzero(fresh)
        words = pa.StringArray.from_buffers(
            max(len(cuts) - 1, 0), pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(raw.tobytes()))
        coded = words.dictionary_encode()
        code = np.asarray(coded.indices)
        tokens, begins = encode_words(coded.dictionary, m)
        counts = np.diff(begins)[code]
        ends = np.concatenate([[0], np.cumsum(counts)])
        offsets = ends[np.searchsorted(cuts, bounds)].astype(np.int32)
        parts.append(pa.ListArray.from_arrays(
            offsets, pa.array(tokens[ragged(begins[code], counts)], pa.int32())))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))


def decode(ids: pa.Array, m: Machine) -> pa.Array:
    """The texts of lists of token ids; invalid UTF-8 becomes U+FFFD."""
    raw, begins = string_bytes(m.surface)
    offsets = np.asarray(ids.offsets).astype(np.int64)
    token = np.asarray(ids.flatten())
    sizes = np.diff(begins)[token]
    data = raw[ragged(begins[token], sizes)]
    ends = np.concatenate([[0], np.cumsum(sizes)])[offsets - offsets[0]]
    first = np.minimum(ends[:-1], max(len(data) - 1, 0))
    marked = (np.diff(ends) > 0) & (data[first] == 32 if len(data) else False)
    data = np.delete(data, ends[:-1][marked])
    ends = ends - np.concatenate([[0], np.cumsum(marked)])
    out = pa.BinaryArray.from_buffers(pa.binary(), len(ids), [
        None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data.tobytes())])
    try:
        return out.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([x.decode(errors="replace") for x in out.to_pylist()], pa.string())


def default_model() -> str:
    """The model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def encode_column(text: Column, machine: Machine) -> Column:
    """``ids`` of a text column, and ``exact``: whether they decode to it.
    (The word mark itself reads as a space, so texts with it are not exact.)"""
    spark = SparkSession.active()
    send_small_batches(spark)
    shared = spark.sparkContext.broadcast(machine)

    @F.arrow_udf("struct<ids:array<int>, exact:boolean>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            texts = pc.fill_null(texts, "")
            ids = encode(texts, shared.value)
            same = [pc.equal(decode(ids.slice(at, len(part)), shared.value), part)
                    for at, part in numbered(slices(texts, DECODED_BYTES))]
            yield pa.StructArray.from_arrays(
                [ids, pa.concat_arrays(same) if same else pa.array([], pa.bool_())], ["ids", "exact"])

    return run(text)


def numbered(parts: Iterator[pa.Array]) -> Iterator[tuple[int, pa.Array]]:
    """Each slice with the position of its first row."""
    at = 0
    for part in parts:
        yield at, part
        at += len(part)


def decode_column(ids: Column, machine: Machine) -> Column:
    """The text of a column of token ids; null for null."""
    spark = SparkSession.active()
    send_small_batches(spark)
    shared = spark.sparkContext.broadcast(machine)

    @F.arrow_udf("string")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            yield decode(pc.fill_null(lists, pa.scalar([], lists.type)), shared.value)

    return F.when(ids.isNotNull(), run(ids))


def encode_texts(docs: DataFrame, model: str | None = None) -> DataFrame:
    """``doc_id, n_tokens, ids, exact`` of each document's whole text; null
    texts count as empty, repeated rows are encoded alike."""
    machine = compile_model(model or default_model())
    return (docs.select("doc_id", encode_column(F.col("text"), machine).alias("found"))
            .select("doc_id", F.size("found.ids").alias("n_tokens"), F.col("found.ids").alias("ids"),
                    F.col("found.exact").alias("exact")))


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document; see :func:`encode_texts`."""
    return encode_texts(spark.read.parquet(f"{root}/documents.parquet"))
