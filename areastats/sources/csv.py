"""Headered CSV files with free-text headers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from areastats.functions.headers import normalized_names


def read_headered_csv(spark: SparkSession, path: str, normalize: bool = False,
                      drop: tuple[str, ...] = ()) -> DataFrame:
    """Every column as text, ``NA`` read as NULL, no type inference.

    Header texts are kept as column names; with ``normalize`` they are
    lower-cased with spaces, colons and hyphens turned into '_' (and ``drop``
    fragments removed), failing if two headers collide.  Files whose columns
    differ in name or order from the first one's fail the job.
    """
    df = (spark.read.option("header", True).option("nullValue", "NA")
          .option("inferSchema", False).option("enforceSchema", False).option("escape", '"').option("multiLine", False)
          .csv(path))
    if normalize:
        df = df.toDF(*normalized_names(df.columns, drop))
    return df
