"""Personal data: exact formats as seeds, then bootstrapped contexts.

E-mail addresses, IP addresses, payment cards and phone numbers are found by
their format.  These seeds score the words that stand before them (patterns);
patterns that mostly lead to known identifiers score the other tokens with
digits that they lead to, and tokens with a high score join the known ones.
After a few rounds the tokens found this way are reported beside the seeds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from areastats.session import new_work_folder

# The formats.  Possessive quantifiers and the conditions at the start give
# the matches of the plain forms without backtracking through long runs:
# a match begins at a run's start or where the match before it ended.
EMAIL = r"(?:\\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\\.[A-Za-z0-9-]++)++"
IP = r"(?:\\G|(?<![0-9]))[0-9]++\\.[0-9]++\\.[0-9]++\\.[0-9]++"
CARD = (r"(?<![0-9])(?<![0-9][\\x20-])[0-9](?:[\\x20-]?[0-9]){13,18}+(?![\\x20-]?[0-9])")
PHONE = r"\\+[0-9][\\x20().0-9-]+[0-9]"
# Tokens that may be identifiers: six or more letters and digits with a digit.
TOKEN = r"(?<![\\w-])(?=[A-Za-z_-]*+[0-9])[\\w-]{6,}+"

KINDS = ("email", "ip", "card", "phone")
# What a text must contain for a format to be looked for.
NEEDS = {"email": "contains(text, '@')", "ip": "text RLIKE '[0-9][.][0-9]'",
         "card": "text RLIKE '[0-9][0-9 -]{12}'", "phone": "contains(text, '+')",
         "token": "text RLIKE '[0-9]'"}
LUHN = """aggregate(transform(split(reverse(regexp_replace(m.value, '[^0-9]', '')), ''), (c, i) ->
    IF(i % 2 = 0, coalesce(try_cast(c AS int), 0),
       (2 * coalesce(try_cast(c AS int), 0)) % 10 + (2 * coalesce(try_cast(c AS int), 0)) div 10)),
    0L, (a, x) -> a + x) % 10 = 0"""
VALID = {"email": "true", "card": LUHN,
         "ip": "NOT exists(split(m.value, '[.]'), p -> length(ltrim('0', p)) > 3"
               " OR coalesce(try_cast(ltrim('0', p) AS int), 0) > 255)",
         "phone": "length(regexp_replace(m.value, '[^0-9]', '')) BETWEEN 10 AND 15",
         "token": "true"}
SPAN = "array<struct<start:int, stop:int, value:string, context:string>>"

# A pattern counts once this many known identifiers follow it, and a token
# joins the known ones at this score.
SUPPORT, ACCEPT_FROM, ROUNDS = 5, 0.6, 3


def chunks(array: str) -> str:
    """``array`` in pieces of about the square root of its length.  Lists that
    grow while they are gone through are copied at each step; in pieces, that
    stays cheap for texts with very many matches."""
    wide = f"cast(ceil(sqrt(size({array}))) AS int)"
    return (f"transform(sequence(0, greatest(cast(ceil(size({array}) / greatest({wide}, 1)) AS int) - 1, 0)),"
            f" k -> slice({array}, k * greatest({wide}, 1) + 1, greatest({wide}, 1)))")


def spans(pattern: str, kind: str) -> Column:
    """Valid matches of ``pattern`` in ``text`` with code point positions and
    the last characters before each.

    Positions are sums over the parts between matches and the matches, first
    within a piece of the list and then over the pieces before it."""
    parts = f"""filter(zip_with(regexp_extract_all(text, '{pattern}', 0), split(text, '{pattern}', -1),
        (m, p) -> named_struct('m', m, 'gap', length(p), 'context', right(p, 40))), x -> x.m IS NOT NULL)"""
    summed = f"""transform({chunks('parts')}, piece -> aggregate(piece,
        named_struct('at', 0, 'found', cast(array() AS {SPAN})),
        (s, x) -> named_struct('at', s.at + x.gap + length(x.m), 'found',
            concat(s.found, array(named_struct('start', s.at + x.gap, 'stop',
                s.at + x.gap + length(x.m), 'value', x.m, 'context', x.context))))))"""
    starts = """aggregate(pieces, named_struct('at', 0, 'starts', cast(array() AS array<int>)),
        (s, p) -> named_struct('at', s.at + p.at, 'starts', concat(s.starts, array(s.at))), s -> s.starts)"""
    placed = f"""flatten(zip_with(pieces, {starts}, (p, at) -> transform(p.found, m -> named_struct(
        'start', m.start + at, 'stop', m.stop + at, 'value', m.value, 'context', m.context))))"""
    # an array of one element gives a name to what is used several times
    found = f"transform(array({parts}), parts -> transform(array({summed}), pieces -> {placed})[0])[0]"
    return F.expr(f"IF({NEEDS[kind]}, filter({found}, m -> {VALID[kind]}), cast(array() AS {SPAN}))")


def mentions(docs: DataFrame) -> DataFrame:
    """``doc_id``, a ``version`` that tells apart texts of one id, and the
    spans of each kind and of other tokens that no base span covers."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = texts.select("doc_id", F.xxhash64("text").alias("version"),
                         *[spans(p, k).alias(k) for k, p in
                           zip((*KINDS, "token"), (EMAIL, IP, CARD, PHONE, TOKEN))])
    # each piece of the tokens is held against the base spans around it
    around = "filter(base, b -> b.start < element_at(piece, -1).stop AND piece[0].start < b.stop)"
    free = f"""flatten(transform({chunks('token')}, piece -> IF(size(piece) = 0, piece, transform(array({around}),
        near -> filter(piece, t -> NOT exists(near, b -> b.start < t.stop AND t.start < b.stop)))[0])))"""
    return found.withColumn("base", F.expr("concat(email, ip, card, phone)")).withColumn("token", F.expr(free)).drop("base")


def bootstrap(found: DataFrame) -> DataFrame:
    """Tokens accepted as identifiers: ``value`` and the ``kind`` of the known
    identifiers that stand in its contexts most.

    All steps are counts of distinct pairs, so a frequent pattern or value is
    reduced before it moves."""
    spark = found.sparkSession
    folder = new_work_folder(spark, "contexts")
    pairs = None
    for kind in (*KINDS, "token"):
        part = (found.select(F.explode(kind).alias("m"))
                .select(F.lit(kind).alias("kind"), F.col("m.value").alias("value"),
                        F.regexp_extract(F.lower(F.regexp_replace("m.context", "[0-9]+", "#")),
                                         r"(\S+\s+\S+)\s*$", 1).alias("pattern")))
        pairs = part if pairs is None else pairs.unionByName(part)
    pairs.where("pattern != ''").distinct().write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    known = pairs.where("kind != 'token'").select("value", "kind").distinct()
    for turn in range(ROUNDS):
        names = known.select("value", F.col("kind").alias("known_kind"))
        scored = (pairs.join(names, "value", "left").groupBy("pattern")
                  .agg(F.count("known_kind").alias("hits"), F.count("*").alias("size"),
                       F.mode("known_kind", True).alias("kind"))
                  .where(F.col("hits") >= SUPPORT)
                  .select("pattern", "kind", (F.col("hits") / F.col("size")).alias("share")))
        fresh = (pairs.where("kind = 'token'").select("pattern", "value").join(scored, "pattern")
                 .groupBy("value")
                 .agg((1 - F.exp(F.sum(F.log(1.0001 - F.col("share"))))).alias("score"),
                      F.max_by("kind", F.struct("share", "kind")).alias("kind"))
                 .where(F.col("score") >= ACCEPT_FROM).select("value", "kind"))
        (pairs.where("kind != 'token'").select("value", "kind").distinct().unionByName(fresh)
         .write.parquet(f"{folder}/known-{turn}"))
        known = spark.read.parquet(f"{folder}/known-{turn}")
    return known.join(pairs.where("kind != 'token'").select("value"), "value", "left_anti")


def joined(spans_: str) -> Column:
    """``kind:start:end`` of spans, by start and then kind."""
    return F.expr(f"""array_join(transform(array_sort({spans_}),
        s -> concat_ws(':', element_at(array{KINDS}, s.place), s.start, s.stop)), ',')""")


def placed(kind: str, place: int) -> str:
    return (f"transform({kind}, s -> named_struct('start', s.start, 'place', {place},"
            " 'stop', s.stop))")


def personal_data(docs: DataFrame) -> DataFrame:
    """Counts of each format, a digest of their spans, and all spans: one row
    per row of ``docs``.  Null and empty texts have no spans; rows that
    repeat an id and text get the same result."""
    spark = docs.sparkSession
    folder = new_work_folder(spark, "personal")
    mentions(docs).write.parquet(f"{folder}/mentions")
    found = spark.read.parquet(f"{folder}/mentions")
    places = F.expr("array_position(array('email', 'ip', 'card', 'phone'), kind)").cast("int")
    more = (found.select("doc_id", "version", F.explode("token").alias("m"))
            .select("doc_id", "version", "m.*").join(bootstrap(found), "value")
            .groupBy("doc_id", "version")
            .agg(F.collect_set(F.struct("start", places.alias("place"), "stop")).alias("more")))
    base = "concat(" + ", ".join(placed(k, i + 1) for i, k in enumerate(KINDS)) + ")"
    rows = (found.select("doc_id", "version", *[F.size(k).cast("long").alias(f"n_{k}") for k in KINDS],
                         F.expr(base).alias("base"))
            .withColumn("id", F.col("doc_id")).drop("doc_id"))
    return (rows.join(more, rows.id.eqNullSafe(more.doc_id) & (rows.version == more.version), "left")
            .select(F.col("id").alias("doc_id"), *[f"n_{k}" for k in KINDS],
                    F.sha2(joined("base"), 256).alias("base_sha256"),
                    joined("IF(more IS NULL, base, concat(base, more))").alias("spans")))


def find_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document; see :func:`personal_data`."""
    return personal_data(spark.read.parquet(f"{root}/documents.parquet"))
