"""Benchmark decontamination by template canonicalisation.

Numbers, names and units become typed placeholders, so a question asked again
with other values has the same template.  Windows of template words are hash
joined with those of the benchmark; each pair found is then compared as a
whole, one occurrence at a time.  The values in its placeholders must
correspond one to one: a document
that only has the sentence pattern in common, with values that do not follow
the item's, is left alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from areastats.llm.words import row_key
from areastats.session import new_work_folder

# Words of a window.
WINDOW = 5
# Share of an item's windows that a document must hold.
LEAK_FROM = 0.5
# Words of the shortest item for which a document is dropped.
DROP_FROM = 5
# Share of matching placeholders whose values must correspond.
CONSISTENT_FROM = 0.8
# Benchmark windows up to this number are sent to every executor (16 MB).
BROADCAST_WINDOWS = 500_000
TOKEN = r"[0-9]+(?:[.,:][0-9]+)*|\\p{L}+|[.!?]"
UNITS = ("km", "m", "cm", "mm", "miles", "feet", "inches", "kg", "g", "mg", "pounds", "tons", "l",
         "ml", "litres", "liters", "gallons", "s", "ms", "seconds", "minutes", "hours", "days",
         "weeks", "months", "years", "dollars", "cents", "euros", "percent", "degrees")


def benchmark_words(benchmark: DataFrame) -> tuple[str, str]:
    """SQL lists of the words that the benchmark writes in lower case
    somewhere, and of those it only writes with a capital: its names."""
    words = (benchmark.select(F.explode(F.expr(r"regexp_extract_all(coalesce(text, ''), '\\p{L}+', 0)")).alias("word"))
             .groupBy(F.lower("word").alias("low")).agg(F.max(F.col("word") == F.lower("word")).alias("ordinary"))
             .collect())
    return tuple(", ".join(["''", *(f"'{w.low}'" for w in words if w.ordinary == ordinary)])
                 for ordinary in (True, False))


def with_template(rows: DataFrame, words: tuple[str, str]) -> DataFrame:
    """Add to rows with ``text`` the template form of each word, ``forms``,
    and the words themselves, ``own``.

    A number is ``#n``; a unit after a number ``#u``; a name ``#a``; any other
    word is lower-cased.  Names are the benchmark's own in any case, capitalised
    words that it never writes in lower case, and capitalised words directly
    after a lower-case one.  ``words`` is from :func:`benchmark_words`."""
    ordinary, names = words
    units = ", ".join(f"'{u}'" for u in UNITS)
    return (rows.withColumn("tokens", F.expr(f"regexp_extract_all(coalesce(text, ''), '{TOKEN}', 0)"))
            .withColumn("before", F.expr("slice(concat(array('.'), tokens), 1, size(tokens))"))
            .withColumn("forms", F.expr(f"""
                filter(zip_with(tokens, before, (v, b) -> CASE
                    WHEN v < ':' THEN IF(v IN ('.', '!'), '', '#n')
                    WHEN v = '?' THEN ''
                    WHEN b < ':' AND b NOT IN ('.', '!') AND lower(v) IN ({units}) THEN '#u'
                    WHEN v != lower(v) AND b >= 'a' AND substr(v, 2) = lower(substr(v, 2)) THEN '#a'
                    WHEN lower(v) IN ({ordinary}) THEN lower(v)
                    WHEN v != lower(v) OR lower(v) IN ({names}) THEN '#a'
                    ELSE lower(v) END), t -> t != '')"""))
            .withColumn("own", F.expr("filter(tokens, v -> v NOT IN ('.', '!', '?'))"))
            .drop("tokens", "before"))


def windows(forms: str) -> Column:
    """Hashes of the windows that begin at every word; fewer words than a
    window make one."""
    return F.expr(f"""transform(sequence(1, greatest(size({forms}) - {WINDOW - 1}, 1)),
                                i -> xxhash64(slice({forms}, i, {WINDOW})))""")


def short_runs(lengths: list[int]) -> Column:
    """Hashes of all runs of so many literal words, for items that are shorter
    than a window: their template alone would fit too much."""
    runs = [f"""IF(size(own) < {n}, array(), transform(sequence(1, size(own) - {n - 1}),
                   i -> xxhash64('literal', transform(slice(own, i, {n}), v -> lower(v)))))""" for n in lengths]
    return F.expr(f"concat({', '.join(['cast(array() AS array<bigint>)', *runs])})")


def item_windows(benchmark: DataFrame, words: tuple[str, str]) -> DataFrame:
    """``item_id``, ``forms``, ``own`` words and ``grams`` (hashes of all
    windows) of the items that have any word."""
    return (with_template(benchmark.select("item_id", "text"), words).where(F.size("forms") > 0)
            .select("item_id", "forms", "own", windows("forms").alias("grams")))


def pieces_of(hits: str, begins: str) -> str:
    """The array ``hits`` cut before each element ``p.h`` for which ``begins``
    holds; ``p.b`` is the element before it."""
    cuts = f"""filter(sequence(1, size({hits})), k -> k = 1 OR exists(array(struct(
        element_at({hits}, k) AS h, element_at({hits}, greatest(k - 1, 1)) AS b)), p -> {begins}))"""
    return f"""transform(array(struct({cuts} AS cuts)), c -> zip_with(c.cuts,
        concat(slice(c.cuts, 2, size({hits})), array(size({hits}) + 1)),
        (x, y) -> slice({hits}, x, y - x)))[0]"""


def with_readings(compared: DataFrame) -> DataFrame:
    """Add ``readings``: ways to lay the item over the document, each an array
    of places ``i`` in the document and ``j`` in the item with equal windows.

    A reading is a stretch without insertions (equal ``i - j``), one that goes
    forward in the item, as copies with inserted words do, or the first place
    of every window.  So a like sentence elsewhere in the document does not
    mix its values with those of a copy."""
    return (compared
            .withColumn("hits", F.expr("""filter(
                transform(grams, (g, i) -> struct(i + 1 AS i, cast(array_position(item_grams, g) AS int) AS j)),
                h -> h.j > 0)"""))
            .withColumn("aligned", F.expr("""transform(
                array_sort(transform(hits, h -> struct(h.i - h.j AS shift, h.i AS i, h.j AS j))),
                h -> struct(h.i AS i, h.j AS j))"""))
            .withColumn("firsts", F.expr("""transform(shared, g -> struct(
                cast(array_position(grams, g) AS int) AS i, cast(array_position(item_grams, g) AS int) AS j))"""))
            .withColumn("readings", F.expr(f"""concat(array(firsts),
                {pieces_of('aligned', 'p.h.i - p.h.j != p.b.i - p.b.j')},
                {pieces_of('hits', 'p.h.j <= p.b.j')})""")))


def matches() -> Column:
    """``overlap`` and ``consistent`` of each reading that holds enough of the
    item."""
    slots = f"""array_distinct(flatten(transform(r, h -> filter(
        transform(sequence(0, least({WINDOW}, size(item_forms)) - 1), k -> struct(
            item_forms[h.j - 1 + k] AS t, lower(own[h.i - 1 + k]) AS d, lower(item_own[h.j - 1 + k]) AS i)),
        p -> p.t LIKE '#%'))))"""
    one_to_one = """IF(size(s) = 0, 1D,
        least(size(array_distinct(transform(s, p -> struct(p.t, p.d)))),
              size(array_distinct(transform(s, p -> struct(p.t, p.i))))) / size(s))"""
    return F.expr(f"""transform(
        filter(transform(readings, r -> struct(
                   size(array_distinct(transform(r, h -> h.j))) / size(array_distinct(item_grams)) AS overlap, r AS r)),
               m -> m.overlap >= {LEAK_FROM}),
        m -> struct(m.overlap AS overlap,
                    transform(transform(array(m.r), r -> {slots}), s -> {one_to_one})[0] AS consistent))""")


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document and a benchmark item it holds: ``doc_id, item_id,
    overlap`` (share of the item's windows) and ``consistent`` (share of
    distinct placeholder values that correspond one to one).

    Null and empty texts match nothing; rows that share an id are one
    document; without a benchmark or documents the result is empty."""
    spark = docs.sparkSession
    folder = new_work_folder(spark, "leaks")
    words = benchmark_words(benchmark)
    item_windows(benchmark, words).write.parquet(f"{folder}/items")
    items = spark.read.parquet(f"{folder}/items")
    short = items.where(F.size("own") < WINDOW)
    lengths = sorted(r.n for r in short.select(F.size("own").alias("n")).distinct().collect())
    grams = (items.select("item_id", F.explode("grams").alias("gram"),
                          F.size(F.array_distinct("grams")).alias("n"), F.lit(False).alias("literal")).distinct()
             .union(short.select("item_id", F.expr("xxhash64('literal', transform(own, v -> lower(v)))"),
                                 F.lit(1), F.lit(True))))
    few = grams.count() <= BROADCAST_WINDOWS
    texts = docs.select("doc_id", "text").where(F.length("text") > 0)
    asked = (with_template(texts, words)
             .select("doc_id", F.explode(F.concat(windows("forms"), short_runs(lengths))).alias("gram")))
    (asked.join(F.broadcast(grams) if few else grams, "gram").distinct()
     .groupBy("doc_id", "item_id", "literal").agg(F.count("*").alias("shared"), F.min("n").alias("n"))
     .where(F.col("shared") / F.col("n") >= LEAK_FROM).select("doc_id", "item_id", "literal")
     .write.parquet(f"{folder}/pairs"))
    found = spark.read.parquet(f"{folder}/pairs")
    pairs = found.where(~F.col("literal")).drop("literal")
    known = items.select("item_id", F.col("forms").alias("item_forms"),
                         F.col("own").alias("item_own"), F.col("grams").alias("item_grams"))
    compared = (with_template(texts.join(pairs.select("doc_id").distinct(), "doc_id", "left_semi"), words)
                .select("doc_id", "own", windows("forms").alias("grams"))
                .join(pairs, "doc_id").join(known, "item_id")
                .withColumn("shared", F.array_intersect("item_grams", "grams"))
                .withColumn("overlap", F.size("shared") / F.size(F.array_distinct("item_grams")))
                .where(F.col("overlap") >= LEAK_FROM).drop("overlap"))
    return (with_readings(compared).select("doc_id", "item_id", F.explode(matches()).alias("match"))
            .select("doc_id", "item_id", "match.*")
            .where(F.col("consistent") >= CONSISTENT_FROM)
            .union(found.where("literal").select("doc_id", "item_id", F.lit(1.0), F.lit(1.0)))
            .groupBy("doc_id", "item_id").agg(F.max("overlap").alias("overlap"),
                                              F.max("consistent").alias("consistent")))


def find_benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items held by documents; see :func:`find_leaks`."""
    return find_leaks(spark.read.parquet(f"{root}/documents.parquet"),
                      spark.read.parquet(f"{root}/benchmark.parquet"))


def drop_leaking_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs``, all columns, without those that hold a benchmark item of at
    least DROP_FROM words; shorter ones occur in any text.  Each row is judged by
    its own text, also where ids are missing or repeated."""
    folder = new_work_folder(docs.sparkSession, "leaking")
    key = row_key(docs)
    long = benchmark.where(F.size(F.regexp_extract_all("text", F.lit(r"\S+"), 0)) >= DROP_FROM)
    (find_leaks(docs.select(key.alias("doc_id"), "text"), long).select(F.col("doc_id").alias("leaking")).distinct()
     .write.parquet(folder))
    found = docs.sparkSession.read.parquet(folder)
    return docs.join(found, key == found["leaking"], "left_anti")
