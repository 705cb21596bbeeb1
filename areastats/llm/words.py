"""Splitting Arrow text columns into words without a Python loop per word."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Texts are worked on in slices of about this many bytes, so a batch of very
# long documents needs no more memory than a batch of short ones.
SLICE_BYTES = 4_000_000
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def send_small_batches(spark: SparkSession) -> None:
    """Send at most 1,000 texts to a Python worker at once, which bounds its
    memory, unless the session has a number of its own."""
    if spark.conf.get(BATCH_ROWS) == "10000":
        spark.conf.set(BATCH_ROWS, "1000")


def row_key(docs: DataFrame) -> Column:
    """What tells the rows of ``docs`` apart: ``doc_id``, or a hash of id and
    text where ids are missing or repeated."""
    repeated = docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL")
    return F.xxhash64("doc_id", "text") if repeated.limit(1).count() else F.col("doc_id")


@dataclass
class Words:
    """The words of a slice of texts: distinct words, the distinct word at
    each place, and where each text's words begin (one more than texts)."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def document_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of at most ``max_bytes``, or of one longer text;
    null texts become empty ones."""
    texts = pc.fill_null(texts, "")
    sizes = np.asarray(pc.binary_length(texts)).astype(np.int64)
    start, total = 0, 0
    for i, size in enumerate(sizes):
        if total and total + size > max_bytes:
            yield texts.slice(start, i - start)
            start, total = i, 0
        total += size
    if start < len(texts):
        yield texts.slice(start)


def string_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings in a row, and where each begins."""
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(texts.type)
    bounds = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)
    bounds = bounds[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def split_words(texts: pa.Array) -> Words:
    """Words are runs without ASCII white space."""
    lists = pc.ascii_split_whitespace(texts)
    flat = lists.flatten()
    offsets = np.asarray(lists.offsets).astype(np.int64)
    offsets = offsets - offsets[0]
    full = np.asarray(pc.binary_length(flat)) > 0
    if not full.all():
        offsets = np.concatenate([[0], np.cumsum(full)])[offsets]
        flat = flat.filter(pa.array(full))
    coded = flat.dictionary_encode()
    return Words(coded.dictionary, np.asarray(coded.indices), offsets)


def letters_only(words: pa.Array) -> pa.Array:
    """Lower-case words without anything but letters."""
    return pc.replace_substring_regex(pc.utf8_lower(words), r"[^\p{L}]+", "")


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers over the whole range (a bijection)."""
    x = values.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each string: a polynomial in a 64-bit base over
    randomised bytes, then mixed."""
    raw, bounds = string_bytes(strings)
    sizes = np.diff(bounds)
    if not len(raw):
        return mix(np.full(len(sizes), seed + 1, np.uint64))
    table = mix(np.arange(256, dtype=np.uint64) + np.uint64(1 + 256 * seed))
    place = np.arange(len(raw)) - np.repeat(bounds[:-1], sizes)
    powers = np.cumprod(np.full(int(sizes.max()) + 1, 0x9E3779B97F4A7C15, np.uint64))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(table[raw] * powers[place])])
    return mix(sums[bounds[1:]] - sums[bounds[:-1]] + sizes.astype(np.uint64))


def trigrams(words: pa.Array, n_bins: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed character trigrams of each word between two edge marks, and
    where each word's trigrams begin; a word of n bytes has n + 1."""
    marked = pc.binary_join_element_wise("<", words, "> ", "")
    raw, bounds = string_bytes(marked)
    codes = raw.astype(np.int64)
    last = np.zeros(2, np.int64)
    first, second = np.append(codes[1:], last[:1]), np.append(codes[2:], last)[:len(codes)]
    hashed = (codes * 7919 + first * 104729 + second * 1299709) % 15485863 % n_bins
    place = np.arange(len(codes)) - np.repeat(bounds[:-1], np.diff(bounds))
    inside = place < np.repeat(np.diff(bounds), np.diff(bounds)) - 2
    return hashed[inside], bounds - 2 * np.arange(len(bounds))
