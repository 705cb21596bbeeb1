"""Held-out split and a bounded, balanced sample of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def training_documents(docs: DataFrame, labels: DataFrame, label: str, held_out: Column,
                       per_class: int, longest: int = 50_000) -> DataFrame:
    """``label`` and ``text`` of at most ``per_class`` labelled documents of
    either class that are not held out, chosen by a hash of their ids.

    The choice is made on the label table, so only the chosen texts move.
    Rows with a null id, label or text, and texts of more than ``longest``
    characters, are not used for learning, which bounds the sample's size.
    """
    known = (labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
             .where(~held_out).select("doc_id", F.col(label).alias("label"))
             .withColumn("place", F.xxhash64("doc_id")))
    chosen = None
    for value in (0, 1):
        part = known.where(F.col("label") == value).orderBy("place", "doc_id").limit(per_class)
        chosen = part if chosen is None else chosen.unionByName(part)
    texts = docs.select("doc_id", "text").where(F.length("text") <= longest)
    return (texts.join(F.broadcast(chosen.select("doc_id", "label").distinct()), "doc_id")
            .select("label", "text"))
