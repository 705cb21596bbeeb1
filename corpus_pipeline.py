"""Preparation of a text corpus for training: low quality, copies and
benchmark questions go, and what stays is encoded.

Every stage takes ``(spark, docs, root)`` and returns the rows it keeps, with
all columns; the last one returns token ids.  Stages are written to the shared
folder and read again, so a failure costs one stage at most.

Each row is judged by its own text, also where ids are missing or repeated, so
no text that occurs once is lost with another row of its id.  A null text counts
as empty; one empty text stays unless the quality classifier rejects it.  An
empty table passes through all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areastats.llm import exact, leakage, near, pieces, quality
from areastats.session import new_work_folder


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality.quality_model(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return docs.where(quality.quality_score(F.col("text"), model) >= quality.KEEP_FROM)


def keep_one_copy(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One of each group of equal texts."""
    return exact.drop_exact_copies(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One of each group of texts that share most of their word shingles."""
    return near.drop_near_copies(docs)


def keep_unseen(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark question."""
    return leakage.drop_leaking_documents(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each document."""
    return pieces.encode_texts(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", keep_one_copy),
    ("near duplicates", keep_one_near_copy),
    ("benchmark decontamination", keep_unseen),
    ("encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Put the documents under ``root`` through all stages."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    folder = new_work_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
