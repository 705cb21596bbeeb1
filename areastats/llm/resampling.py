"""Importance resampling towards a target distribution.

Features are runs of words, hashed into a fixed number of buckets.  A bucket's
gain tells how much more frequent its features are in target texts than in the
documents; a document weighs the sum of its features' gains.  Adding Gumbel
noise from a hash of the id and keeping the highest scores draws documents
without replacement in proportion to their weights, the same ones in each run.

Within a task, the features of a batch are interned in an open-addressed table
of numpy arrays.  Each occurrence probes from its 64-bit hash until it meets
its own bytes or a free slot; buckets and counts are kept by slot, so a
checksum is taken once per distinct feature and weights are gathered from the
slots of the occurrences.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from areastats.llm.words import send_small_batches, slices, string_bytes
from areastats.session import new_work_folder

# Every byte as it counts in a word: A-Z in lower case, a space for what
# separates words.  Letters, digits and all bytes of non-ASCII characters count.
WORD_BYTES = np.array([b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower()], np.uint8)
PRIMES = np.array([0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                   0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5], np.uint64)


@dataclass(frozen=True)
class Resampling:
    """``longest`` words make the longest feature.  Of the documents with at
    least ``fewest_words`` words, ``percent`` in a hundred are drawn."""

    longest: int = 1
    buckets: int = 10_000
    fewest_words: int = 20
    percent: int = 10
    seed: int = 2024


@dataclass
class Features:
    """Features of some texts: ``data`` holds their words with one space
    between, ``start`` and ``size`` the place of each feature, ``bounds`` where
    each text's features begin, and ``n_words`` the words of each text."""

    data: np.ndarray
    start: np.ndarray
    size: np.ndarray
    bounds: np.ndarray
    n_words: np.ndarray


def find_features(texts: pa.Array, longest: int) -> Features:
    """All runs of one to ``longest`` words, text by text."""
    raw, ends = string_bytes(pc.binary_join_element_wise(texts, "", "\n"))
    raw = WORD_BYTES[raw]
    inside = raw != 32
    after_word = np.append(False, inside[:-1])
    data = raw[inside | after_word]
    first = np.searchsorted(np.flatnonzero(inside & ~after_word), ends)
    stop = np.flatnonzero(data == 32)
    start = np.append(0, stop[:-1] + 1)[:len(stop)]
    n_words = np.diff(first)
    counts = np.stack([np.maximum(n_words - n, 0) for n in range(longest)], axis=1)
    bounds = np.append(0, np.cumsum(counts.sum(axis=1)))
    # each text's single words come first, then its pairs, and so on
    size_at = np.repeat(np.tile(np.arange(longest), len(n_words)), counts.ravel())
    run = np.cumsum(counts.ravel()) - counts.ravel()
    word = np.arange(bounds[-1]) - np.repeat(run - np.repeat(first[:-1], longest), counts.ravel())
    return Features(data, start[word], stop[word + size_at] - start[word], bounds, n_words)


def turn(values: np.ndarray, bits: int) -> np.ndarray:
    return (values << np.uint64(bits)) | (values >> np.uint64(64 - bits))


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one number."""
    padded = np.append(data, np.zeros(8, np.uint8))
    return np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))


def hash_features(f: Features, words: np.ndarray) -> np.ndarray:
    """xxHash64 of each feature.  Up to 31 bytes are hashed for all features
    together, longer ones by the library."""
    one, two, three, four, five = PRIMES
    size = f.size.astype(np.uint64)
    out = five + size
    for at in range(0, 24, 8):
        rows = np.flatnonzero(f.size >= at + 8)
        lane = turn(words[f.start[rows] + at] * two, 31) * one
        out[rows] = turn(out[rows] ^ lane, 27) * one + four
    at = f.size & ~7
    rows = np.flatnonzero(f.size & 4)
    half = words[f.start[rows] + at[rows]] & np.uint64(0xFFFFFFFF)
    out[rows] = turn(out[rows] ^ (half * one), 23) * two + three
    at = f.size & ~3
    for i in range(3):
        rows = np.flatnonzero((f.size & 3) > i)
        byte = f.data[f.start[rows] + at[rows] + i].astype(np.uint64)
        out[rows] = turn(out[rows] ^ (byte * five), 11) * one
    out = (out ^ (out >> np.uint64(33))) * two
    out = (out ^ (out >> np.uint64(29))) * three
    out ^= out >> np.uint64(32)
    for i in np.flatnonzero(f.size >= 32).tolist():
        out[i] = xxhash.xxh64_intdigest(f.data[f.start[i]:f.start[i] + f.size[i]].tobytes())
    return out


def equal_bytes(f: Features, words: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Whether features are the same, byte by byte."""
    same = f.size[left] == f.size[right]
    rows, at = np.flatnonzero(same), 0
    while len(rows):
        rest = np.minimum(f.size[left[rows]] - at, 8).astype(np.uint64)
        apart = words[f.start[left[rows]] + at] ^ words[f.start[right[rows]] + at]
        same[rows] = apart << (np.uint64(64) - np.uint64(8) * rest) == 0
        at += 8
        rows = rows[same[rows] & (f.size[left[rows]] > at)]
    return same


def intern(f: Features, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slot of each occurrence, and by slot the feature's bucket and count."""
    n = len(f.start)
    words = eight_bytes(f.data)
    hashes = hash_features(f, words)
    mask = (1 << max(1, 2 * n).bit_length()) - 1
    holder = np.full(mask + 1, -1, np.int64)
    slot = (hashes & np.uint64(mask)).astype(np.int64)
    left = np.arange(n)
    while len(left):
        free = left[holder[slot[left]] < 0]
        holder[slot[free]] = free
        owner = holder[slot[left]]
        same = hashes[owner] == hashes[left]
        same[same] = equal_bytes(f, words, owner[same], left[same])
        left = left[~same]
        slot[left] = (slot[left] + 1) & mask
    used = np.flatnonzero(holder >= 0)
    bucket = np.zeros(mask + 1, np.int64)
    data = f.data.tobytes()
    bucket[used] = [zlib.crc32(data[a:a + size]) % buckets
                    for a, size in zip(f.start[holder[used]].tolist(), f.size[holder[used]].tolist())]
    return slot, bucket, np.bincount(slot, minlength=mask + 1)


def bucket_counts(docs: DataFrame, how: Resampling) -> DataFrame:
    """``bucket, n``: features in each bucket, counted in each task first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(how.buckets, np.int64)
        for batch in batches:
            for texts in slices(batch.column(0)):
                _, bucket, count = intern(find_features(texts, how.longest), how.buckets)
                np.add.at(total, bucket[count > 0], count[count > 0])
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    return docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(docs: DataFrame, target: DataFrame, how: Resampling) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's smoothed shares in the target
    and in the documents.  One number per bucket reaches the driver."""
    spark = docs.sparkSession
    both = (bucket_counts(docs, how).select("bucket", F.col("n").alias("s"), F.lit(0).alias("t"))
            .unionByName(bucket_counts(target, how).select("bucket", F.lit(0).alias("s"), F.col("n").alias("t")))
            .unionByName(spark.range(how.buckets).select(F.col("id").alias("bucket"), F.lit(0).alias("s"),
                                                         F.lit(0).alias("t"))))
    rows = both.groupBy("bucket").agg(F.sum("s").alias("s"), F.sum("t").alias("t")).toPandas().sort_values("bucket")
    s, t = (rows[c].to_numpy().astype(float) for c in "st")
    return np.floor(1000 * np.log((t + 1) * (s.sum() + how.buckets) / ((s + 1) * (t.sum() + how.buckets)))).astype(int)


def weigh(text: Column, gains: np.ndarray, how: Resampling) -> Column:
    """``n_words, n_features, weight`` of a text column."""
    shared = SparkSession.active().sparkContext.broadcast(gains)

    @F.arrow_udf("struct<n_words:long, n_features:long, weight:long>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            parts = [np.zeros((3, 0), np.int64)]
            for texts in slices(column):
                f = find_features(texts, how.longest)
                slot, bucket, _ = intern(f, how.buckets)
                total = np.append(0, np.cumsum(shared.value[bucket][slot]))
                parts.append(np.stack([f.n_words, np.diff(f.bounds), np.diff(total[f.bounds])]))
            yield pa.StructArray.from_arrays([pa.array(x) for x in np.concatenate(parts, axis=1)],
                                             ["n_words", "n_features", "weight"])

    return run(text)


def resample(docs: DataFrame, target: DataFrame, how: Resampling = Resampling()) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` of every document; ``rank``
    counts the drawn ones from the highest score, ties by the smaller id, and
    is null for the others.

    Null and empty texts have no features and weigh 0.  Rows that repeat an id
    are documents of their own; a null id is hashed as empty and comes last
    among ties.  An empty target leaves only noise and frequency; no documents
    give an empty result.  Other columns are ignored.

    Ranks come from a sort over all tasks: each row's place in its partition
    plus the number of rows in the partitions before it."""
    spark = docs.sparkSession
    send_small_batches(spark)
    gains = bucket_gains(docs, target, how)
    folder = new_work_folder(spark, "resampling")
    name = F.concat(F.lit(f"{how.seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    noise = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("long")
    gumbel = F.floor(-1000 * F.log(-F.log((noise + 0.5) / F.lit(4294967296.0))))
    (docs.select("doc_id", weigh(F.col("text"), gains, how).alias("found")).select("doc_id", "found.*")
     .withColumn("score", F.col("weight") + gumbel)
     .withColumn("may_be_drawn", F.col("n_words") >= how.fewest_words)
     .write.parquet(f"{folder}/scores"))
    order = [F.desc("may_be_drawn"), F.desc("score"), F.asc_nulls_last("doc_id")]
    # the number of a row holds its partition above 33 bits and its place there below
    (spark.read.parquet(f"{folder}/scores").repartitionByRange(*order).sortWithinPartitions(*order)
     .withColumn("number", F.monotonically_increasing_id())
     .withColumn("part", F.shiftright("number", 33)).write.parquet(f"{folder}/sorted"))
    rows = spark.read.parquet(f"{folder}/sorted")
    sizes = rows.groupBy("part").agg(F.count("*"), F.count_if("may_be_drawn")).orderBy("part").collect()
    before = np.cumsum([0, *(size for _, size, _ in sizes)]).tolist()
    drawn = how.percent * sum(n for *_, n in sizes) // 100
    offsets = spark.createDataFrame([(part, n) for (part, *_), n in zip(sizes, before)], "part long, before long")
    rank = 1 + F.col("before") + F.col("number").bitwiseAND(F.lit((1 << 33) - 1))
    return (rows.join(F.broadcast(offsets), "part")
            .select("doc_id", "n_features", "weight", "score", F.when(rank <= drawn, rank).alias("rank")))


def resample_documents(spark: SparkSession, root: str) -> DataFrame:
    """Draw documents that resemble benchmark texts; see :func:`resample`."""
    return resample(spark.read.parquet(f"{root}/documents.parquet"),
                    spark.read.parquet(f"{root}/benchmark.parquet"))
