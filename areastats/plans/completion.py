"""Life expectancy estimated for tracts whose life table has none."""

from __future__ import annotations

import logging
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from areastats.functions.values import safe_log10
from areastats.operators.geography import county_of
from areastats.plans.development import score, tract_development_index
from areastats.session import new_work_folder
from areastats.sources import tables

FEATURES = ("hs_grad", "bac_deg", "grad_deg", "log_earn", "school_enroll", "county_life")
FOLDS = 5
log = logging.getLogger(__name__)


def moments(tracts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Of the tracts with all values: the mean of each feature and of
    ``life_exp``, and for each fold the sums of products of (1, features,
    life_exp) less these means.  Fits, and their errors on any fold, follow from
    these few sums, so the tracts are read twice whatever the number of fits."""
    columns = [*FEATURES, "life_exp"]
    full = tracts.dropna(subset=columns)
    means = np.array(full.agg(*map(F.avg, columns)).first(), float)
    if np.isnan(means).any():
        return np.zeros(len(columns)), np.zeros((FOLDS, len(columns) + 1, len(columns) + 1))
    terms = [F.lit(1.0), *[F.col(c) - F.lit(float(m)) for c, m in zip(columns, means)]]
    pairs = [(i, j) for i in range(len(terms)) for j in range(i, len(terms))]
    rows = (full.groupBy((F.crc32("geoid") % FOLDS).alias("fold"))
            .agg(*[F.sum(terms[i] * terms[j]) for i, j in pairs]).collect())
    sums = np.zeros((FOLDS, len(terms), len(terms)))
    for fold, *values in rows:
        for (i, j), value in zip(pairs, values):
            sums[fold, i, j] = sums[fold, j, i] = value
    return means, sums


def fit(sums: np.ndarray) -> np.ndarray:
    """Intercept and slopes of the least squares fit with a penalty of one on
    the square of each slope of the standardised features; features that don't
    vary get 0."""
    n = sums[0, 0]
    mean = sums[0, 1:] / n
    spread = sums[1:, 1:] - n * np.outer(mean, mean)
    deviation = np.sqrt(np.maximum(np.diag(spread)[:-1], 0) / n)
    scale = np.where(deviation > 1e-9, 1 / np.maximum(deviation, 1e-9), 0)
    inner = spread[:-1, :-1] * np.outer(scale, scale)
    slopes = scale * np.linalg.solve(inner + np.eye(len(scale)), spread[:-1, -1] * scale)
    return np.append(mean[-1] - slopes @ mean[:-1], slopes)


def held_out_error(sums: np.ndarray) -> float | None:
    """Root mean square error, in years, on tracts that the fit has not seen:
    each fold is estimated from the others.  None without at least two folds."""
    total, squares, n = sums.sum(axis=0), 0.0, 0.0
    for fold in sums:
        if fold[0, 0] and total[0, 0] > fold[0, 0]:
            weights = np.append(-fit(total - fold), 1)
            squares, n = squares + weights @ fold @ weights, n + fold[0, 0]
    return float(np.sqrt(max(squares, 0) / n)) if n else None


def estimated_life(means: np.ndarray, sums: np.ndarray) -> Column:
    """Life expectancy from the features; null where one is missing."""
    total = sums.sum(axis=0)
    if not total[0, 0]:
        return F.lit(None).cast("double")
    start, *slopes = fit(total).tolist()
    parts = [(F.col(c) - F.lit(float(m))) * F.lit(b) for c, m, b in zip(FEATURES, means, slopes)]
    return reduce(Column.__add__, parts, F.lit(start + float(means[-1])))


def tracts_with_features(spark: SparkSession, root: str) -> DataFrame:
    counties = tables.county_health_raw(spark, root).select(
        F.col("fips").alias("county"), F.col("life_expectancy").alias("county_life"))
    return (tract_development_index(spark, root)
            .withColumns({"county": county_of("geoid"), "log_earn": safe_log10("pers_earn")})
            .join(counties, "county", "left"))


def complete_tract_index(spark: SparkSession, root: str) -> DataFrame:
    """Development index of every tract, with life expectancy estimated where
    the life table has none (``estimated``), from education, earnings,
    enrollment and the county's life expectancy.  The error on tracts kept out
    of the fit goes to the log."""
    folder = new_work_folder(spark, "tract-features")
    tracts_with_features(spark, root).write.parquet(folder)
    tracts = spark.read.parquet(folder)
    means, sums = moments(tracts)
    log.info("life expectancy: %s tracts fitted, error on tracts kept out: %s years",
             int(sums[:, 0, 0].sum()), held_out_error(sums))
    guess = estimated_life(means, sums)
    filled = tracts.withColumns({"estimated": F.col("life_exp").isNull() & guess.isNotNull(),
                                 "life_exp": F.coalesce("life_exp", guess)})
    return score(filled, ["geoid", "estimated"]).select("geoid", "life_exp", "estimated", "ahdi_health", "ahdi")
