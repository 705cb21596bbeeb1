"""Removal of passages that repeat anywhere in a corpus, to the byte.

A suffix array over every byte is not needed to find strings of LENGTH bytes
that occur again, only its buckets.  They are refined in steps that reuse the
identifiers of the step before:

1. every run of LENGTH / 2 bytes gets a bucket identifier (a 64-bit hash);
2. a run of LENGTH bytes is named by the identifiers at its start and half
   way, and a longer stretch by those of its first and last LENGTH bytes.

Neighbouring starts share an anchor, the smallest identifier within their
LENGTH bytes, which depends on the text alone: equal strings have equal
anchors at equal places.  So only anchors are sorted into buckets.  Where the
stretch around an anchor is the same elsewhere, all its starts repeat; where
nothing else has the anchor, none does; only in buckets with several
stretches are single starts compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from areastats.llm.words import mix, send_small_batches, slices, string_bytes
from areastats.session import new_work_folder

LENGTH = 200
HALF = LENGTH // 2
SLICE_BYTES = 4_000_000
BASE = 0x9E3779B97F4A7C15
ANCHORS = "doc_id long, version long, first int, last int, anchor long, stretch long"
CUT = "struct<n_removed:long, n_spans:long, kept_sha256:string, kept:binary>"
STARTS = "doc_id long, version long, anchor long, name long, start int"


def identifiers(raw: np.ndarray) -> np.ndarray:
    """Bucket identifier of the HALF bytes from every place on."""
    n = len(raw)
    if n < HALF:
        return np.zeros(0, np.uint64)
    table = mix(np.arange(256, dtype=np.uint64) + np.uint64(11))
    up = np.cumprod(np.append(np.uint64(1), np.full(n, BASE, np.uint64)))
    down = np.cumprod(np.append(np.uint64(1), np.full(n, pow(BASE, -1, 1 << 64), np.uint64)))
    sums = np.append(np.uint64(0), np.cumsum(table[raw] * up[:n]))
    return mix((sums[HALF:] - sums[:-HALF]) * down[:n - HALF + 1])


def names(ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Identifier of the LENGTH bytes from ``starts`` on."""
    return mix(ids[starts] * np.uint64(3) + mix(ids[starts + HALF]))


def smallest(keys: np.ndarray, width: int) -> np.ndarray:
    """The smallest key of every ``width`` neighbours."""
    n = len(keys)
    blocks = np.append(keys, np.full(-n % width, ~np.uint64(0))).reshape(-1, width)
    before = np.minimum.accumulate(blocks, 1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(after[:n - width + 1], before[width - 1:n])


def stretches(texts: pa.Array):
    """For each stretch of starts with one anchor: its text's number, its
    first and last start, and identifiers of anchor and stretch."""
    raw, bounds = string_bytes(texts)
    ids = identifiers(raw)
    sizes = np.diff(bounds)
    counts = np.maximum(sizes - LENGTH + 1, 0)
    if not counts.sum():
        return None
    owner = np.repeat(np.arange(len(sizes)), counts)
    start = np.arange(len(owner)) + np.repeat(bounds[:-1] - np.cumsum(counts) + counts, counts)
    place = np.uint64((1 << 27) - 1)
    lowest = smallest((ids & ~place) | np.arange(len(ids), dtype=np.uint64), HALF + 1)[start]
    anchor = (lowest & place).astype(np.int64)
    fresh = np.ones(len(start), bool)
    fresh[1:] = (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])
    begin = np.flatnonzero(fresh)
    end = np.append(begin[1:], len(start)) - 1
    first, last, anchor = start[begin], start[end], anchor[begin]
    shape = ((last - first) * LENGTH + anchor - first).astype(np.uint64)
    stretch = mix(names(ids, first) + mix(names(ids, last) + mix(shape)))
    owner = owner[begin]
    return owner, first - bounds[owner], last - bounds[owner], ids[anchor], stretch


def signed(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64)


def anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = 0
        for part in slices(batch.column("text"), SLICE_BYTES):
            found, rows = stretches(part), batch.slice(at, len(part))
            at += len(part)
            if found:
                owner, first, last, anchor, stretch = found
                take = pa.array(owner)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").take(take), rows.column("version").take(take),
                     pa.array(first, pa.int32()), pa.array(last, pa.int32()),
                     pa.array(signed(anchor)), pa.array(signed(stretch))],
                    ["doc_id", "version", "first", "last", "anchor", "stretch"])


def start_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each start of the stretches in ``asked``, with its own identifier."""
    for batch in batches:
        at = 0
        for part in slices(batch.column("text"), SLICE_BYTES):
            rows = batch.slice(at, len(part))
            at += len(part)
            raw, bounds = string_bytes(part)
            ids = identifiers(raw)
            lists = rows.column("asked")
            asked, sizes = lists.flatten(), np.diff(np.asarray(lists.offsets))
            first, last = (np.asarray(asked.field(k)).astype(np.int64) for k in ("first", "last"))
            owner, counts = np.repeat(np.arange(len(part)), sizes), last - first + 1
            each = np.repeat(np.arange(len(first)), counts)
            start = np.arange(len(each)) - np.repeat(np.cumsum(counts) - counts, counts) + first[each]
            take = pa.array(owner[each])
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").take(take), rows.column("version").take(take),
                 asked.field("anchor").take(pa.array(each)),
                 pa.array(signed(names(ids, start + bounds[owner[each]]))), pa.array(start, pa.int32())],
                ["doc_id", "version", "anchor", "name", "start"])


def cut(texts: pa.Array, found: pa.Array, with_bytes: pa.Array) -> pa.Array:
    """Remove LENGTH bytes from every start in ``found``."""
    out = []
    for text, spans, wanted in zip(texts, found, with_bytes.to_pylist()):
        data = (text.as_py() or "").encode()
        removed = runs = 0
        if spans.is_valid:
            marks = np.zeros(len(data) + 1, np.int64)
            np.add.at(marks, np.asarray(spans.values.field("first")), 1)
            np.add.at(marks, np.asarray(spans.values.field("last")) + LENGTH, -1)
            gone = np.cumsum(marks)[:-1] > 0
            removed = int(gone.sum())
            runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            data = np.frombuffer(data, np.uint8)[~gone].tobytes()
        out.append((removed, runs, hashlib.sha256(data).hexdigest(), data if wanted else None))
    columns = list(zip(*out)) or [()] * 4
    kinds = (pa.int64(), pa.int64(), pa.string(), pa.binary())
    return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                      ["n_removed", "n_spans", "kept_sha256", "kept"])


def repeated_starts(docs: DataFrame) -> DataFrame:
    """``doc_id, version, found``: runs of starts, ``first`` to ``last``, whose
    LENGTH bytes also start elsewhere."""
    spark = docs.sparkSession
    send_small_batches(spark)
    folder = new_work_folder(spark, "repeats")
    by_stretch = Window.partitionBy("anchor", "stretch")
    by_anchor = Window.partitionBy("anchor")
    (docs.where(F.octet_length("text") >= LENGTH).mapInArrow(anchor_rows, ANCHORS)
     .withColumn("same", F.count("*").over(by_stretch))
     .withColumn("number", F.row_number().over(by_stretch.orderBy("stretch")))
     .withColumn("mixed", F.min("stretch").over(by_anchor) != F.max("stretch").over(by_anchor))
     .where("same > 1 OR mixed").drop("stretch").write.parquet(f"{folder}/stretches"))
    found = spark.read.parquet(f"{folder}/stretches")
    asked = (found.where("mixed AND number = 1").groupBy("doc_id", "version")
             .agg(F.collect_list(F.struct("first", "last", "anchor")).alias("asked")))
    alike = Window.partitionBy("anchor", "name")
    single = (join_rows(docs, asked, "inner").select("doc_id", "version", "text", "asked")
              .mapInArrow(start_rows, STARTS).withColumn("same", F.count("*").over(alike))
              .where("same > 1").select("doc_id", "version", F.col("start").alias("first"),
                                        F.col("start").alias("last")))
    return (found.where("same > 1").select("doc_id", "version", "first", "last").unionByName(single)
            .groupBy("doc_id", "version").agg(F.collect_list(F.struct("first", "last")).alias("found")))


def join_rows(docs: DataFrame, more: DataFrame, how: str) -> DataFrame:
    """Join on id and version; null ids are equal."""
    more = more.withColumnsRenamed({"doc_id": "id", "version": "of"})
    return docs.join(more, docs.doc_id.eqNullSafe(more.id) & (docs.version == more.of), how)


def cut_repeats(docs: DataFrame, with_bytes: bool = True) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` and, if asked for,
    the remaining bytes as ``kept``; one row per row of ``docs``.

    Null texts count as empty; texts shorter than LENGTH bytes stay whole;
    repeated rows are copies of each other like any other two documents."""
    text = F.coalesce("text", F.lit(""))
    docs = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("version"))
    result = F.arrow_udf(cut, CUT)(F.col("text"), F.col("found"), F.lit(with_bytes))
    rows = (join_rows(docs, repeated_starts(docs), "left")
            .select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), result.alias("cut"))
            .select("doc_id", "n_bytes", "cut.*"))
    return rows if with_bytes else rows.drop("kept")


def remove_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Cut repeated passages from all documents; see :func:`cut_repeats`."""
    return cut_repeats(spark.read.parquet(f"{root}/documents.parquet"), with_bytes=False)
