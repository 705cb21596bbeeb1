"""Near-duplicate documents: a Jaccard join on word shingles without loss.

Each shingle flips one bit of a document's parity sketch, so the Hamming
distance of two sketches is at most the symmetric difference of the two sets.
For similar sets that difference is a small share of their size, and the
sketch has more blocks than it can reach: by the pigeonhole principle, similar
documents agree in some blocks.  Sizes are split into bands with a sketch
width each; a document near the upper end of a band joins the next one too.

Two sets of sizes a <= b with similarity 3/4 or more differ in at most
(a + b) / 7 <= a / 3 shingles.  Of m blocks, m - a / 3 agree, so a third of a
document's shingles, plus one, of blocks are enough to share one, if all
documents choose them in the same order.  Blocks with rare shingles go first.
Common lines and passages then bring only those documents together that hold
little else.  How common a shingle is need not be known exactly: any order
that all documents share finds every pair.

Candidates are verified on the whole texts.  In each bucket of equal blocks all
documents are first compared with the one that has the fewest rare shingles,
which is the likeliest original.  Where that leaves several groups, members of
different groups are compared.  In crowded buckets they must also share one of
their rarest shingles: similar sets differ in so few that each has a shared one
among its first quarter.  A document that its bucket's original doesn't resemble
has more rare shingles than that, so it isn't held against all the others.  A
bucket is crowded when its pairs outnumber the shingles that its members would
be found by, so neither way takes more rows than the texts have shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from areastats.llm.components import connected_components
from areastats.llm.words import hash_strings, mix, row_key, send_small_batches, slices, split_words
from areastats.session import new_work_folder

SHINGLE = 5
# Texts of one slice; leaves 52 bits of a sorted key for the shingle.
SLICE_TEXTS = 4096
# Bytes of one slice.  A worker keeps the memory that its largest slice took, some
# hundred times this.
SLICE_BYTES = 500_000
# One row for each document, with its whole parity sketch (``bits``), where
# ``block`` and ``twin`` are two digests of its whole set; other rows hold many blocks of many documents in ``packed``.
PACKED = "part int, packed binary, doc_id long, size long, block long, twin long, bits binary"
BLOCKS = "doc_id long, size long, block long, twin long, head long, head_size long, bits binary"
# Blocks that a task collects before it packs them.
PACK = 1 << 18
# Blocks of more documents are frequent.
FREQUENT = 8
# Blocks in which members of different groups are always compared directly.
SMALL_BLOCK = 16
# Up to so many ids are sent to every task to pick their documents (16 MB);
# more are joined.
SENT_IDS = 2_000_000
# Shingles that are counted together in a task, those of them that count, and
# how many common ones order the blocks (12 bytes each, sent to every task).
COUNTED, REPEATED, COMMON = 1 << 21, 3, 500_000
SIMILAR_SIZES = "4 * least(size, other_size) >= 3 * greatest(size, other_size)"


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of each text (52-bit hashes), all in a row,
    and where each text's begin.  Fewer words make one shingle."""
    words = split_words(pc.ascii_lower(texts))
    hashes = hash_strings(words.distinct)[words.codes]
    sizes = np.diff(words.offsets)
    counts = np.where(sizes > 0, np.maximum(sizes - SHINGLE + 1, 1), 0)
    owner = np.repeat(np.arange(len(sizes)), counts)
    start = np.arange(len(owner)) + np.repeat(words.offsets[:-1] - np.cumsum(counts) + counts, counts)
    end = words.offsets[1:][owner]
    padded = np.append(hashes, np.zeros(SHINGLE, np.uint64))
    total = np.zeros(len(owner), np.uint64)
    for i in range(SHINGLE):
        total = mix(total + np.where(start + i < end, padded[start + i], np.uint64(i)))
    keys = np.sort((owner.astype(np.uint64) << np.uint64(52)) | (total >> np.uint64(12)))
    keys = keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys
    bounds = np.searchsorted(keys, np.arange(len(sizes) + 1).astype(np.uint64) << np.uint64(52))
    return keys & np.uint64((1 << 52) - 1), bounds


def repeated_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``shingle, n`` of shingles that several documents near each other have."""
    def counted(held: list[np.ndarray]) -> pa.RecordBatch:
        shingles = np.concatenate(held)
        held.clear()
        shingles.sort()
        more = REPEATED - 1
        often = shingles[more:][shingles[more:] == shingles[:-more]]
        first, n = runs(often)
        return pa.RecordBatch.from_arrays([pa.array(often[first].view(np.int64)), pa.array(n + more)], ["shingle", "n"])

    held = [np.zeros(0, np.uint64)]
    for batch in batches:
        for part in short_slices(batch.column("text")):
            held.append(shingle_sets(part)[0])
            if sum(map(len, held)) > COUNTED:
                yield counted(held)
                held = [np.zeros(0, np.uint64)]
    yield counted(held)


def common_shingles(docs: DataFrame, folder: str) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles, at most COMMON, sorted, and the bits of their counts."""
    spark = docs.sparkSession
    (docs.select("text").mapInArrow(repeated_shingles, "shingle long, n long").groupBy("shingle")
     .agg(F.sum("n").alias("n")).where(F.col("n") > FREQUENT)
     .withColumn("bits", F.length(F.bin("n"))).write.parquet(f"{folder}/common"))
    rows = spark.read.parquet(f"{folder}/common")
    total, least = 0, 64
    for row in rows.groupBy("bits").count().orderBy(F.desc("bits")).collect():
        total += row["count"]
        if total > COMMON:
            break
        least = row.bits
    found = rows.where(F.col("bits") >= least).select("shingle", "bits").toArrow()
    shingles = found.column("shingle").to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], found.column("bits").to_numpy()[order].astype(np.int8)


def commonness(shingles: np.ndarray, common: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The bits of each shingle's count, 0 for rare ones."""
    if not len(common[0]):
        return np.zeros(len(shingles), np.int8)
    at = np.minimum(np.searchsorted(common[0], shingles), len(common[0]) - 1)
    return np.where(common[0][at] == shingles, common[1][at], 0)


def short_slices(texts: pa.Array) -> Iterator[pa.Array]:
    for part in slices(texts, SLICE_BYTES):
        for at in range(0, len(part), SLICE_TEXTS - 1):
            yield part.slice(at, SLICE_TEXTS - 1)


def chosen_blocks(shingles: np.ndarray, often: np.ndarray, owner: np.ndarray, sizes: np.ndarray,
                  band: np.ndarray, enough: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Blocks that documents put into ``band`` are found by: the document's
    number and a hash of band, block number and block content.

    A block's content is the exclusive or of a code per bit, which is equal
    for equal bits.  A block is as common as the rarest of its shingles (``often``).
    Empty blocks come last in the order; the few documents with too few others
    use them as well."""
    blocks = np.int64(1) << (2 * band)
    place = mix(shingles + np.uint64(77))
    number = (place % blocks[owner].astype(np.uint64)).astype(np.int64)
    starts = np.cumsum(blocks) - blocks
    slot = starts[owner] + number
    order = np.argsort(slot)
    slot, code = slot[order], mix(place[order] + np.uint64(5))
    first = np.flatnonzero(np.append(True, slot[1:] != slot[:-1])) if len(slot) else np.zeros(0, int)
    content = np.bitwise_xor.reduceat(code, first) if len(first) else code
    rarest = np.minimum.reduceat(often[order], first) if len(first) else often
    used, document = slot[first], owner[order][first]
    name = mix(content + mix((used - starts[document] + (band[document] << 40)).astype(np.uint64)))
    rank = np.argsort((document.astype(np.uint64) << np.uint64(52))
                      | (rarest.astype(np.uint64) << np.uint64(46))
                      | (name >> np.uint64(18)))
    document, name = document[rank], name[rank]
    position = np.arange(len(document)) - np.searchsorted(document, document)
    taken = position < enough[document]
    documents, hashes = [document[taken]], [name[taken]]
    count = np.bincount(document, minlength=len(sizes))
    for i in np.flatnonzero(count < enough):
        empty = np.setdiff1d(np.arange(blocks[i]), used[(used >= starts[i])
                                                        & (used < starts[i] + blocks[i])] - starts[i])
        name = np.sort(mix(mix((empty + (band[i] << 40)).astype(np.uint64))))[:enough[i] - count[i]]
        documents.append(np.full(len(name), i))
        hashes.append(name)
    return np.concatenate(documents), np.concatenate(hashes)


def pack(blocks: np.ndarray) -> bytes:
    """Ids, sizes, names and ranks of blocks, ordered by the place of their bytes:
    the upper ones are mostly zero and compress well."""
    return np.ascontiguousarray(blocks).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view(np.int64).reshape(4, -1)


def packed_rows(blocks: np.ndarray, parts: int) -> pa.RecordBatch:
    part = (blocks[2].view(np.uint64) % np.uint64(parts)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    part, blocks = part[order], blocks[:, order]
    first = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
    packed = pa.array([pack(blocks[:, a:b]) for a, b in zip(first, np.append(first[1:], len(part)))], pa.binary())
    none = pa.nulls(len(first), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(part[first]), packed, none, none, none, none,
                                       pa.nulls(len(first), pa.binary())],
                                      ["part", "packed", "doc_id", "size", "block", "twin", "bits"])


def block_rows(batches: Iterator[pa.RecordBatch], parts: int,
               common: tuple[np.ndarray, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Rows of PACKED, with the blocks dealt into ``parts``.  Of equal sets in
    one task only the first has blocks; the digests link the others to it.
    Null ids have no blocks."""
    seen: set[int] = set()
    held: list[np.ndarray] = []
    for batch in batches:
        at = 0
        for part in short_slices(batch.column("text")):
            ids = batch.column("doc_id").slice(at, len(part))
            at += len(part)
            shingles, bounds = shingle_sets(part)
            sizes = np.diff(bounds)
            owner = np.repeat(np.arange(len(sizes)), sizes)
            digests = mix(np.arange(at, at + 2 * len(sizes)).astype(np.uint64).reshape(2, -1))
            full = np.flatnonzero(sizes * np.asarray(ids.is_valid()))
            if len(full):
                for i in (0, 1):
                    sums = np.add.reduceat(mix(shingles + np.uint64(i + 1)), bounds[np.flatnonzero(sizes)])
                    digests[i, full] = sums[np.isin(np.flatnonzero(sizes), full)]
            fresh = np.zeros(len(sizes), bool)
            for i, digest in zip(full.tolist(), digests[0, full].tolist()):
                if digest not in seen:
                    seen.add(digest)
                    fresh[i] = True
            plain = pa.array(np.arange(at, at + len(sizes)) % parts, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [plain, pa.nulls(len(sizes), pa.binary()), ids, pa.array(sizes),
                 *(pa.array(x.view(np.int64)) for x in digests), parity_bits(shingles, bounds)],
                ["part", "packed", "doc_id", "size", "block", "twin", "bits"])
            known, often = np.asarray(ids.fill_null(0)), commonness(shingles, common)
            rare = np.bincount(owner[often == 0], minlength=len(sizes))
            for up in (False, True):
                document, name = in_band(shingles, often, owner, sizes, fresh, up)
                held.append(np.stack([known[document], sizes[document], name.view(np.int64), rare[document]]))
            if sum(x.shape[1] for x in held) >= PACK:
                yield packed_rows(np.concatenate(held, axis=1), parts)
                held = []
    if sum(x.shape[1] for x in held):
        yield packed_rows(np.concatenate(held, axis=1), parts)


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of equal values begin, and how long they are."""
    first = np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.zeros(0, int)
    return first, np.diff(np.append(first, len(values)))


def shared(blocks: np.ndarray, at_least: int) -> tuple[pa.RecordBatch, np.ndarray]:
    """Rows of BLOCKS for blocks that ``at_least`` so many documents have,
    each beside the one with the fewest rare shingles, and what must be held for later ones: all
    other blocks, and of these enough to know them as frequent."""
    blocks = blocks[:, np.argsort(blocks[2], kind="stable")]
    _, count = runs(blocks[2])
    many = np.repeat(count >= at_least, count)
    found = blocks[:, many]
    found = found[:, np.lexsort((found[0], found[3], found[2]))]
    first, count = runs(found[2])
    head, place = np.repeat(first, count), np.arange(found.shape[1]) - np.repeat(first, count)
    several = np.zeros(len(head), bool)
    if len(first):
        several = np.repeat(np.minimum.reduceat(found[0], first) != np.maximum.reduceat(found[0], first), count)
    ids, sizes, names, _ = found[:, several]
    rows = pa.RecordBatch.from_arrays(
        [*map(pa.array, (ids, sizes, names)), pa.nulls(len(ids), pa.int64()), pa.array(found[0][head][several]),
         pa.array(found[1][head][several]), pa.nulls(len(ids), pa.binary())],
        ["doc_id", "size", "block", "twin", "head", "head_size", "bits"])
    return rows, np.concatenate([blocks[:, ~many], found[:, place <= FREQUENT]], axis=1)


def shared_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of BLOCKS from PACKED ones in order of ``part``: the documents, and
    the blocks that several of them have.

    Frequent blocks are passed on whenever many rows are held, so a block of
    very many documents takes no more memory than one of a few."""
    part, held, limit = None, [], 4 * PACK
    for batch in batches:
        plain = batch.filter(pc.is_null(batch.column("packed")))
        none = pa.nulls(len(plain), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [*(plain.column(c) for c in ("doc_id", "size", "block", "twin")), none, none, plain.column("bits")],
            ["doc_id", "size", "block", "twin", "head", "head_size", "bits"])
        for number, packed in zip(batch.column("part").to_pylist(), batch.column("packed")):
            if not packed.is_valid:
                continue
            if number != part and held:
                yield shared(np.concatenate(held, axis=1), 2)[0]
                held, limit = [], 4 * PACK
            part = number
            held.append(unpack(packed.as_buffer()))
            if sum(x.shape[1] for x in held) > limit:
                rows, rest = shared(np.concatenate(held, axis=1), FREQUENT + 1)
                held, limit = [rest], max(limit, 2 * rest.shape[1])
                yield rows
    if held:
        yield shared(np.concatenate(held, axis=1), 2)[0]


def in_band(shingles: np.ndarray, often: np.ndarray, owner: np.ndarray, sizes: np.ndarray,
            fresh: np.ndarray, up: bool) -> tuple[np.ndarray, np.ndarray]:
    """Blocks in a document's own band, or (``up``) in the next one for those
    that a document of the next band can be similar to.  Band b holds sizes
    from 4^(b-1) to below 4^b."""
    band = (np.frexp(np.maximum(sizes, 1))[1].astype(np.int64) + 1) // 2
    top = np.int64(1) << (2 * band)
    wanted = fresh & (4 * sizes >= 3 * top) if up else fresh
    apart = sizes // 3 if up else np.minimum(sizes // 3, (sizes + top - 1) // 7)
    take, number = wanted[owner], np.cumsum(wanted) - 1
    document, name = chosen_blocks(shingles[take], often[take], number[owner[take]], sizes[wanted],
                                   band[wanted] + up, (apart + 1)[wanted])
    return np.flatnonzero(wanted)[document], name


def parity_bits(shingles: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Whole parity sketches, of two to four bits a shingle."""
    sizes = np.diff(bounds)
    widths = np.int64(2) << np.maximum(np.frexp(sizes)[1].astype(np.int64), 5)
    ends = np.append(0, np.cumsum(widths))
    place = (mix(shingles + np.uint64(9)) & np.repeat(widths - 1, sizes).astype(np.uint64)).astype(np.int64)
    bits = np.bincount(place + np.repeat(ends[:-1], sizes), minlength=ends[-1]) & 1
    return pa.Array.from_buffers(pa.binary(), len(sizes), [
        None, pa.py_buffer((ends // 8).astype(np.int32)), pa.py_buffer(np.packbits(bits.astype(bool)).tobytes())])


def distances(left: pa.Array, right: pa.Array) -> pa.Array:
    """Hamming distance of sketches; the wider one is folded to fit."""
    out = []
    for a, b in zip(left, right):
        a, b = sorted((np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b)), key=len)
        out.append(np.bitwise_count(a ^ np.bitwise_xor.reduce(b.reshape(-1, len(a)))).sum())
    return pa.array(out, pa.int64())


def shared_shingles(left: pa.Array, right: pa.Array) -> pa.Array:
    """Number of shingles that each two texts have in common."""
    out, at = [np.zeros(0, np.int64)], 0
    for part in short_slices(left):
        sets = [shingle_sets(x) for x in (part, right.slice(at, len(part)))]
        keyed = [s | np.repeat(np.arange(len(part)).astype(np.uint64) << np.uint64(52), np.diff(b))
                 for s, b in sets]
        both = np.sort(np.concatenate(keyed))
        common = both[1:][both[1:] == both[:-1]]
        out.append(np.bincount((common >> np.uint64(52)).astype(np.int64), minlength=len(part)))
        at += len(part)
    return pa.array(np.concatenate(out), pa.int64())


def with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` whose ``doc_id`` is among ``ids``, without moving their texts
    while the ids are few."""
    ids = ids.distinct()
    few = ids.limit(SENT_IDS + 1).count() <= SENT_IDS
    return docs.join(F.broadcast(ids) if few else ids, "doc_id", "left_semi")


def verified(pairs: DataFrame, sketches: DataFrame, docs: DataFrame, folder: str) -> DataFrame:
    """The ``pairs`` (``a, b`` and their ``total`` size) that are similar.  Sketches
    rule out most of the others before whole texts are moved."""
    def with_both(rows: DataFrame, part: DataFrame, column: str) -> DataFrame:
        return (rows.join(part.withColumnsRenamed({"doc_id": "a", column: "left"}), "a")
                .join(part.withColumnsRenamed({"doc_id": "b", column: "right"}), "b"))

    distance = F.arrow_udf(distances, "long")(F.col("left"), F.col("right"))
    common = F.arrow_udf(shared_shingles, "long")(F.col("left"), F.col("right"))
    (with_both(pairs, sketches, "bits").withColumn("distance", distance)
     .where("7 * distance <= total").select("a", "b", "total")
     .write.parquet(folder))
    close = pairs.sparkSession.read.parquet(folder)
    ids = close.select(F.explode(F.array("a", "b")).alias("doc_id"))
    return (with_both(close, with_ids(docs, ids), "text").withColumn("common", common)
            .where("100 * common >= 75 * (total - common)").select("a", "b"))


def rarest_first(texts: pa.Array, common: tuple[np.ndarray, np.ndarray]) -> pa.Array:
    """``size`` of each text's set, and its ``first`` quarter of shingles and one
    more, from the rarest on."""
    sizes, parts = [np.zeros(0, int)], [pa.array([], pa.list_(pa.int64()))]
    for part in short_slices(texts):
        shingles, bounds = shingle_sets(part)
        size = np.diff(bounds)
        owner = np.repeat(np.arange(len(size)), size)
        order = np.lexsort((shingles, commonness(shingles, common), owner))
        first = np.arange(len(order)) - np.repeat(bounds[:-1], size) <= np.repeat(size // 4, size)
        sizes.append(size)
        parts.append(pa.ListArray.from_arrays(
            pa.array(np.append(0, np.cumsum(np.where(size, size // 4 + 1, 0))), pa.int32()),
            pa.array(shingles[order][first].view(np.int64))))
    return pa.StructArray.from_arrays([pa.array(np.concatenate(sizes)), pa.concat_arrays(parts)], ["size", "first"])


def divided(members: DataFrame, *more: Column) -> DataFrame:
    """The blocks whose members (``block, component``) are in several groups."""
    return (members.groupBy("block").agg(F.min("component").alias("low"), F.max("component").alias("high"), *more)
            .where("low != high").drop("low", "high"))


def crowded_blocks(members: DataFrame) -> DataFrame:
    """The ``block`` of those with more pairs than rare shingles of their members.

    ``members`` has ``block, doc_id, size`` and the block's number of rows ``n``.  A
    document's shingles serve all its large blocks, so each bears a share of them."""
    large = members.where(F.col("n") > SMALL_BLOCK)
    shares = large.groupBy("doc_id").agg(((F.max("size") / 4 + 1) / F.count("*")).alias("share"))
    return (large.join(shares, "doc_id").groupBy("block").agg(F.max("n").alias("n"), F.sum("share").alias("shingles"))
            .where("n * (n - 1) / 2 > shingles").select("block"))


def open_pairs(members: DataFrame, docs: DataFrame, common: Broadcast, folder: str) -> DataFrame:
    """Pairs ``a, b, total`` of ``members`` (``block, doc_id, size, component``)
    that share a block, are in different groups, and may be similar.

    Members of crowded blocks are joined by their rarest shingles instead.  At
    the first shingle that two sets share, those before it (``place``) are not
    shared, which bounds what they have in common.  A document leaves a shingle
    when even the smallest set there is too large for it."""
    left = members.join(divided(members, F.count("*").alias("n")), "block")
    left.write.parquet(f"{folder}/open")
    left = members.sparkSession.read.parquet(f"{folder}/open")
    crowded_blocks(left).write.parquet(f"{folder}/crowded")
    crowded = members.sparkSession.read.parquet(f"{folder}/crowded")
    often = left.join(crowded, "block", "left_semi").select("doc_id", "component").distinct()
    shingles = F.arrow_udf(lambda texts: rarest_first(texts, common.value), "struct<size:long, first:array<long>>")
    ranked = (with_ids(docs, often.select("doc_id")).join(often, "doc_id").select("doc_id", "component", shingles("text").alias("set"))
              .select("doc_id", "component", "set.size", F.posexplode("set.first").alias("place", "block")))
    ranked.write.parquet(f"{folder}/ranked")
    ranked = members.sparkSession.read.parquet(f"{folder}/ranked")
    ranked = (ranked.join(divided(ranked, F.min("size").alias("smallest")), "block")
              .where("7 * (size - place) >= 3 * (size + smallest)"))
    columns = ("block", "doc_id", "size", "component", "place")
    rest = (left.join(crowded, "block", "left_anti").withColumn("place", F.lit(0)).select(*columns)
            .unionByName(ranked.join(divided(ranked), "block").select(*columns)))
    other = rest.select("block", F.col("doc_id").alias("b"), F.col("size").alias("other_size"),
                        F.col("component").alias("other"), F.col("place").alias("other_place"))
    return (rest.withColumnRenamed("doc_id", "a").join(other, "block").where("component < other").where(SIMILAR_SIZES)
            .where("7 * least(size - place, other_size - other_place) >= 3 * (size + other_size)")
            .select("a", "b", (F.col("size") + F.col("other_size")).alias("total")).distinct())


def near_groups(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document of ``docs``.

    Texts that are null or without words have no shingles and link with
    nothing.  Rows that share an id are one document; a null id stands
    alone.  An empty table gives an empty result."""
    spark = docs.sparkSession
    send_small_batches(spark)
    folder = new_work_folder(spark, "near")
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    common = spark.sparkContext.broadcast(common_shingles(docs, folder))
    (docs.mapInArrow(lambda batches: block_rows(batches, parts, common.value), PACKED)
     .repartition("part").sortWithinPartitions("part")
     .mapInArrow(shared_blocks, BLOCKS).write.parquet(f"{folder}/blocks"))
    blocks = spark.read.parquet(f"{folder}/blocks")
    sketches = blocks.where("twin IS NOT NULL").select("doc_id", "bits")

    whole = blocks.where("twin IS NOT NULL AND size > 0 AND doc_id IS NOT NULL")
    first = (whole.groupBy("block", "twin").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("last"))
             .where("b != last").drop("last"))
    equal = whole.select("block", "twin", F.col("doc_id").alias("a")).join(first, ["block", "twin"])
    # of equal sets that have blocks, one is enough to find what is similar to all
    buckets = blocks.where("twin IS NULL")
    (whole.join(buckets.select("doc_id").distinct(), "doc_id", "left_semi").groupBy("block", "twin")
     .agg(F.min("doc_id").alias("doc_id")).select("doc_id").distinct().write.parquet(f"{folder}/distinct"))
    buckets = buckets.join(spark.read.parquet(f"{folder}/distinct"), "doc_id", "left_semi")
    stars = (buckets.where("doc_id != head")
             .withColumnRenamed("head_size", "other_size").where(SIMILAR_SIZES)
             .select(F.col("doc_id").alias("a"), F.col("head").alias("b"),
                     (F.col("size") + F.col("other_size")).alias("total")).distinct())
    verified(stars, sketches, docs, f"{folder}/close").unionByName(equal.select("a", "b")).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    grouped = connected_components(links)

    members = (buckets.select("block", "doc_id", "size").distinct()
               .join(grouped.withColumnRenamed("node", "doc_id"), "doc_id", "left")
               .select("block", "doc_id", "size", F.coalesce("component", "doc_id").alias("component")))
    verified(open_pairs(members, docs, common, folder), sketches, docs, f"{folder}/more-close").write.parquet(f"{folder}/more")
    more = spark.read.parquet(f"{folder}/more")
    final = connected_components(links.unionByName(more)) if more.limit(1).count() else grouped
    return (blocks.where("twin IS NOT NULL").select("doc_id", F.col("size").alias("n_shingles"))
            .join(final.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def find_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near copies among all documents; see :func:`near_groups`."""
    return near_groups(spark.read.parquet(f"{root}/documents.parquet"))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs``, all columns, with one document of each group of near copies:
    the one with the smallest id.  Rows with a missing or repeated id are judged
    by their own text; which of such a group stays is then up to a hash.  Texts
    without words, and exact repeats of a whole row, stay."""
    folder = new_work_folder(docs.sparkSession, "near-dropped")
    key = row_key(docs)
    (near_groups(docs.select(key.alias("doc_id"), "text")).where("component_id != doc_id")
     .select(F.col("doc_id").alias("copy")).distinct().write.parquet(folder))
    copies = docs.sparkSession.read.parquet(folder)
    return docs.join(copies, key == copies["copy"], "left_anti")
