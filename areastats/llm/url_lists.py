"""URL filters whose lists change over time.

List entries are dated: an address or host is added on one day and taken off
on another.  They become validity intervals, and each capture is held against
the entries that were active when it was fetched, not against today's list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``list_name, pattern, valid_from, valid_to`` (exclusive, null: open).

    ``entries`` has ``list_name, pattern, listed`` (true: added, false: taken
    off) and ``at``.  A repeated state changes nothing; of two changes at the
    same time, being listed wins.  Rows with a null in any of these columns
    say nothing and are left out."""
    history = Window.partitionBy("list_name", "pattern").orderBy("at")
    return (entries.select("list_name", F.lower("pattern").alias("pattern"), "listed", "at").dropna()
            .groupBy("list_name", "pattern", "at").agg(F.max("listed").alias("listed"))
            .withColumn("was", F.lag("listed", 1, False).over(history))
            .where(F.col("listed") != F.col("was"))
            .withColumn("valid_to", F.lead("at").over(history))
            .where("listed").select("list_name", "pattern", F.col("at").alias("valid_from"), "valid_to"))


def url_patterns(url: Column) -> Column:
    """What an entry may name to cover ``url``: its host, every parent domain,
    and the host with the first folder of the path."""
    host = F.lower(F.try_parse_url(url, F.lit("HOST")))
    labels = F.split(host, r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    folder = F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/[^/]+", 0)
    return F.when(host.isNotNull(), F.array_distinct(
        F.concat(parents, F.array(F.concat(host, F.lower(F.coalesce(folder, F.lit(""))))))))


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """As-of join of ``captures`` (``page_id, url, fetched_at``) with dated
    list ``entries``: one row per capture with ``blocked``, the names of the
    ``lists`` that cover it and its most specific ``pattern``.

    Intervals of one pattern on one list never overlap, so a capture meets at
    most one row per list and pattern.  A null or malformed URL, or a null
    time, is covered by nothing.  Rows that repeat id, URL and time give one
    row."""
    intervals = validity_intervals(entries)
    asked = captures.select("page_id", "url", "fetched_at").distinct()
    hits = (asked.where(F.col("fetched_at").isNotNull())
            .withColumn("pattern", F.explode(url_patterns(F.col("url"))))
            .join(intervals, "pattern")
            .where((F.col("fetched_at") >= F.col("valid_from"))
                   & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to"))))
            .select("page_id", "url", "fetched_at", "list_name", "pattern"))
    none = asked.select("*", F.lit(None).cast("string").alias("list_name"),
                        F.lit(None).cast("string").alias("pattern"))
    return (hits.unionByName(none).groupBy("page_id", "url", "fetched_at")
            .agg(F.count("list_name").alias("n"), F.sort_array(F.collect_set("list_name")).alias("lists"),
                 F.max_by("pattern", F.struct(F.length("pattern"), "pattern")).alias("pattern"))
            .select("page_id", "url", "fetched_at", (F.col("n") > 0).alias("blocked"), "lists", "pattern"))
