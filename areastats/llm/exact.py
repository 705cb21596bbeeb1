"""Exact deduplication against immutable snapshots.

A snapshot holds one entry per distinct text seen so far and, per bucket of
entries, a static binary-fuse filter of about nine bits an entry.  Digests of
a new batch are screened by the filters first.  Only positives are joined
with the entries, where SHA-256 and length of the whole normalised text
decide; the rest are new and only grouped among themselves.  Snapshots are
never changed: a batch adds its own.

Texts are equal when they are identical without ASCII white space; a null
text counts as empty.  Of equal texts the longest original stays, then the
one with the smallest id.
"""

from __future__ import annotations

import math
import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from areastats.llm.words import mix
from areastats.session import new_work_folder

WHITE_SPACE = "\t\n\x0b\x0c\r "
# Entries of one filter, which is built by one task.
BUCKET_ENTRIES = 500_000
FILTER_SCHEMA = "bucket long, seed long, width long, cells binary"


def cells_of(keys: np.ndarray, seed: int, width: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The three cells of each key, in neighbouring segments of ``width``
    cells, and its one-byte fingerprint."""
    h = mix(keys.view(np.uint64) ^ mix(np.array([seed + 1], np.uint64)))
    first = ((h >> np.uint64(32)) % np.uint64(size // width - 2)).astype(np.int64)
    inner = mix(h)
    mask = np.uint64(width - 1)
    cells = np.stack([(first + i) * width
                      + ((inner >> np.uint64(20 * i)) & mask).astype(np.int64) for i in range(3)])
    return cells, (h & np.uint64(255)).astype(np.uint8)


def build_filter(keys: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Seed, segment width and cells of a filter over distinct 64-bit keys.

    Keys are peeled off in waves: a key alone in a cell can be stored there
    after all keys of later waves, so cells are filled in reverse order."""
    n = len(keys)
    width = 1 << max(3, int(math.log(max(n, 2)) / math.log(3.33) + 2.25))
    room = 1.125 if n > 200_000 else 1.35
    size = (max(1, math.ceil(n * room / width)) + 2) * width
    for seed in range(1000):
        cells, prints = cells_of(keys, seed, width, size)
        count = np.bincount(cells.ravel(), minlength=size)
        owner = np.bincount(cells.ravel(), np.tile(np.arange(n), 3).astype(float), size)
        waves, left, front = [], n, np.flatnonzero(count == 1)
        while len(front):
            found, at = np.unique(owner[front].astype(np.int64), return_index=True)
            waves.append((found, front[at]))
            left -= len(found)
            touched = cells[:, found].ravel()
            np.subtract.at(count, touched, 1)
            np.subtract.at(owner, touched, np.tile(found, 3).astype(float))
            front = np.unique(touched)
            front = front[count[front] == 1]
        if not left:
            stored = np.zeros(size, np.uint8)
            for found, at in reversed(waves):
                stored[at] = prints[found] ^ np.bitwise_xor.reduce(stored[cells[:, found]])
            return seed, width, stored
    raise RuntimeError("no filter seed found; are the keys distinct?")


def may_contain(keys: np.ndarray, seed: int, width: int, stored: np.ndarray) -> np.ndarray:
    """True for every key of the filter and for about one other in 256."""
    cells, prints = cells_of(keys, seed, width, len(stored))
    return np.bitwise_xor.reduce(stored[cells]) == prints


def digests(docs: DataFrame) -> DataFrame:
    """``doc_id``, SHA-256 and length of the normalised text, its 64-bit key
    and the number of characters of the original."""
    text = F.coalesce("text", F.lit(""))
    return (docs.select("doc_id", F.length(text).alias("n_chars"),
                        F.translate(text, WHITE_SPACE, "").alias("bare"))
            .select("doc_id", "n_chars", F.octet_length("bare").alias("n_bytes"),
                    F.unhex(F.sha2("bare", 256)).alias("digest"))
            .withColumn("key", F.xxhash64("digest")))


def rank(n_chars: Column | str, doc_id: Column | str) -> Column:
    """Orders equal texts: more characters, then the smaller id, is greater."""
    return F.struct(F.col(n_chars).alias("n_chars"), F.bitwise_not(F.col(doc_id)).alias("id_down"))


def group_texts(rows: DataFrame) -> DataFrame:
    """One row per distinct text with the text that stays and the group size."""
    return (rows.groupBy("key", "digest", "n_bytes")
            .agg(F.max(rank("n_chars", "doc_id")).alias("best"), F.count("*").alias("size")))


def write_snapshot(entries: DataFrame, folder: str) -> None:
    """Write new entries and their filters to ``folder``, which must not exist.

    Distinct keys spread evenly over the buckets, so no group is large."""
    spark = entries.sparkSession
    entries.write.parquet(f"{folder}/entries")
    stored = spark.read.parquet(f"{folder}/entries")
    buckets = max(1, math.ceil(stored.count() / BUCKET_ENTRIES))

    def build(table: pa.Table) -> pa.Table:
        seed, width, cells = build_filter(np.unique(table.column("key").to_numpy()))
        return pa.table({"bucket": table.column("bucket")[:1], "seed": [seed], "width": [width],
                         "cells": pa.array([cells.tobytes()], pa.binary())})

    (stored.select("key", F.pmod("key", F.lit(buckets)).alias("bucket"))
     .groupBy("bucket").applyInArrow(build, FILTER_SCHEMA).write.parquet(f"{folder}/filters"))


def screen(groups: DataFrame, n_groups: int, snapshot: str) -> DataFrame:
    """``groups`` with ``maybe``: whether a snapshot's filters hold the key.

    Each task takes one filter and a bounded share of its bucket's keys."""
    filters = groups.sparkSession.read.parquet(f"{snapshot}/filters")
    buckets = max(1, filters.count())
    shares = max(1, math.ceil(n_groups / buckets / BUCKET_ENTRIES))
    keys = groups.select("key", F.pmod("key", F.lit(buckets)).alias("bucket"),
                         F.pmod(F.xxhash64("key"), F.lit(shares)).alias("share")).distinct()
    filters = filters.withColumn("share", F.explode(F.expr(f"sequence(0L, {shares - 1}L)")))

    def test(asked: pa.Table, held: pa.Table) -> pa.Table:
        keys = asked.column("key").to_numpy()
        if not len(held) or not len(keys):
            return pa.table({"key": pa.array([], pa.int64())})
        row = held.slice(0, 1).to_pylist()[0]
        found = may_contain(keys, row["seed"], row["width"], np.frombuffer(row["cells"], np.uint8))
        return pa.table({"key": keys[found]})

    found = (keys.groupBy("bucket", "share").cogroup(filters.groupBy("bucket", "share"))
             .applyInArrow(test, "key long"))
    return groups.join(found.withColumn("maybe", F.lit(True)), "key", "left")


def add_batch(rows: DataFrame, snapshots: list[str], folder: str) -> DataFrame:
    """Deduplicate one batch of digests against ``snapshots`` and write its
    new texts as the snapshot ``folder``.  Returns the batch's texts that a
    snapshot already holds, with their best row and size in this batch."""
    spark = rows.sparkSession
    group_texts(rows).write.parquet(f"{folder}-batch")
    groups = spark.read.parquet(f"{folder}-batch")
    n_groups, known = groups.count(), None
    identity = ["key", "digest", "n_bytes"]
    for snapshot in snapshots:
        positives = screen(groups, n_groups, snapshot).where("maybe").drop("maybe")
        entries = spark.read.parquet(f"{snapshot}/entries").select(identity)
        found = positives.join(entries, identity, "left_semi")
        known = found if known is None else known.unionByName(found)
    if known is None:
        write_snapshot(groups, folder)
        return groups.limit(0)
    known.write.parquet(f"{folder}-known")
    known = spark.read.parquet(f"{folder}-known")
    write_snapshot(groups.join(known.select(identity), identity, "left_anti"), folder)
    return known


def exact_groups(docs: DataFrame, batches: int = 2) -> DataFrame:
    """Put ``docs`` through ``batches`` batches, each screened against the
    snapshots of those before it.  One row per document: ``doc_id, keep_id,
    group_size, kept, text_sha256``.

    Rows that share an id are told apart by nothing else: both are kept if
    their id is the one that stays.  A null id is never preferred over
    another.  An empty table gives an empty result."""
    spark = docs.sparkSession
    folder = new_work_folder(spark, "exact")
    (digests(docs).withColumn("batch", F.pmod(F.xxhash64("doc_id", "key"), F.lit(batches)))
     .write.parquet(f"{folder}/digests"))
    rows = spark.read.parquet(f"{folder}/digests")
    snapshots, repeats = [], None
    for batch in range(batches):
        path = f"{folder}/snapshot-{batch}"
        known = add_batch(rows.where(F.col("batch") == batch), snapshots, path)
        repeats = known if repeats is None else repeats.unionByName(known)
        snapshots.append(path)
    more = (repeats.groupBy("digest")
            .agg(F.max("best").alias("more_best"), F.sum("size").alias("more_size")))
    entries = spark.read.parquet(*[f"{s}/entries" for s in snapshots])
    groups = (entries.join(more, "digest", "left")
              .select("digest", F.greatest("best", "more_best").alias("best"),
                      (F.col("size") + F.coalesce("more_size", F.lit(0))).alias("group_size")))
    keep_id = F.bitwise_not(F.col("best.id_down"))
    return (rows.select("doc_id", "digest").join(groups, "digest")
            .select("doc_id", keep_id.alias("keep_id"), "group_size",
                    F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def find_exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Exact copies among all documents; see :func:`exact_groups`."""
    return exact_groups(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs``, all columns, with one row of each group of equal texts.

    Rows are told apart by id and text, so a row stays whose id another text
    has too.  Of rows that share both, missing ids included, the longest
    original stays."""
    found = exact_groups(docs.select("doc_id", "text"))
    folder = new_work_folder(docs.sparkSession, "exact-kept")
    found.select(F.col("doc_id").alias("id"), "kept", F.col("text_sha256").alias("digest")).write.parquet(folder)
    found = docs.sparkSession.read.parquet(folder)
    bare = F.translate(F.coalesce(F.col("text"), F.lit("")), WHITE_SPACE, "")
    copies = found.where(~F.col("kept")).select("id", "digest").distinct()
    kept = docs.join(copies, docs["doc_id"].eqNullSafe(copies["id"]) & (F.sha2(bare, 256) == copies["digest"]), "left_anti")
    if not found.where("kept").groupBy("id", "digest").count().where("count > 1").limit(1).count():
        return kept
    same = Window.partitionBy("doc_id", F.sha2(bare, 256)).orderBy(F.desc(F.length("text")))
    place = f"place-{uuid.uuid4().hex}"
    return kept.withColumn(place, F.row_number().over(same)).where(F.col(f"`{place}`") == 1).drop(place)
