"""Quality classifier: a factorisation machine over hashed words, structure
statistics and metadata.

A document is a sparse vector x.  Its score is the logistic function of
``w0 + sum w_i x_i + sum_{i<j} <v_i, v_j> x_i x_j``; the pairwise part is
computed in linear time as half of ``(sum v_i x_i)^2 - sum v_i^2 x_i^2``,
summed over the factors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from areastats.llm.labels import fold, training_documents
from areastats.llm.words import hash_strings, send_small_batches, slices, split_words, string_bytes

# Bins for hashed words; structure and metadata features follow them.
WORD_BINS = 1 << 16
STRUCTURE = ("upper", "digit", "mark", "space", "line", "wide", "word_length", "distinct_words",
             "top_word", "log_words", "log_chars", "constant")
FACTORS = 6
# Documents of either class that the model is fitted on.
TRAINING_DOCUMENTS = 2000
# Bytes of texts that are scored together.  A worker keeps the memory that its
# largest slice took, some 25 times this.
SLICE_BYTES = 500_000
# Documents below this score count as low quality.
KEEP_FROM = 0.5


@dataclass
class Features:
    """Sparse rows: feature ``bins`` and ``values``, and where rows begin."""

    bins: np.ndarray
    values: np.ndarray
    offsets: np.ndarray


@dataclass
class Model:
    bias: float
    weights: np.ndarray
    factors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray


def structure(texts: pa.Array, words, counts: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Statistics of each text's characters and words, one column each."""
    raw, bounds = string_bytes(texts)
    sizes = np.maximum(np.diff(bounds), 1)
    n = len(texts)
    kinds = np.zeros(256, np.uint8)
    for low, high, kind in ((33, 126, 3), (65, 90, 1), (97, 122, 0), (48, 57, 2), (9, 13, 5),
                            (32, 32, 4), (10, 10, 5), (128, 255, 6)):
        kinds[low:high + 1] = kind
    owner = np.repeat(np.arange(n), np.diff(bounds))
    table = np.bincount(owner * 8 + kinds[raw], minlength=8 * n).reshape(n, 8)
    n_words = np.diff(words.offsets)
    lengths = np.asarray(pc.binary_length(words.distinct)).astype(np.float64)
    total = np.bincount(words.document_of_word(), lengths[words.codes], n)
    distinct = np.bincount(rows, minlength=n)
    top = np.zeros(n)
    np.maximum.at(top, rows, counts)
    some = np.maximum(n_words, 1)
    return np.column_stack([table[:, 1:7] / sizes[:, None], total / some, distinct / some,
                            top / some, np.log1p(n_words), np.log1p(np.diff(bounds)), np.ones(n)])


def featurise(texts: pa.Array) -> tuple[Features, np.ndarray]:
    """Hashed words (damped counts, unit length per text) and statistics."""
    words = split_words(texts)
    n = len(texts)
    bins = (hash_strings(words.distinct) % np.uint64(WORD_BINS)).astype(np.int64)
    pairs, counts = np.unique(words.document_of_word() * WORD_BINS + bins[words.codes],
                              return_counts=True)
    rows, values = pairs // WORD_BINS, np.log1p(counts)
    norms = np.sqrt(np.bincount(rows, values * values, n))
    offsets = np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=n))])
    return (Features(pairs % WORD_BINS, values / norms[rows], offsets),
            structure(texts, words, counts, rows))


def with_structure(features: Features, stats: np.ndarray, model: Model) -> Features:
    """Append the standardised statistics to each row as dense features."""
    scaled = np.clip((stats - model.centre) / model.spread, -4, 4) / 2
    n, k = scaled.shape
    at = np.repeat(features.offsets[1:], k)
    return Features(np.insert(features.bins, at, np.tile(WORD_BINS + np.arange(k), n)),
                    np.insert(features.values, at, scaled.ravel()),
                    features.offsets + k * np.arange(n + 1))


def logits(features: Features, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """Each row's logit and its factor sums (every row has features)."""
    starts = features.offsets[:-1]
    if not len(starts):
        return np.zeros(0), np.zeros((0, FACTORS))
    x = features.values[:, None]
    scaled = model.factors[features.bins] * x
    sums = np.add.reduceat(scaled, starts)
    squares = np.add.reduceat(scaled * scaled, starts)
    linear = np.add.reduceat(model.weights[features.bins] * features.values, starts)
    return model.bias + linear + 0.5 * (sums * sums - squares).sum(1), sums


def fit(texts: pa.Array, labels: np.ndarray, epochs: int = 12, rate: float = 0.08,
        seed: int = 7) -> Model:
    """Fit by mini-batch AdaGrad on the log loss, both classes weighing the
    same.  Without rows of both classes the model gives 0.5 to everything."""
    k = len(STRUCTURE)
    random = np.random.default_rng(seed)
    size = WORD_BINS + k
    model = Model(0.0, np.zeros(size), random.normal(0, 0.02, (size, FACTORS)), np.zeros(k),
                  np.ones(k))
    if len(set(labels.tolist())) < 2:
        model.factors[:] = 0
        return model
    parts = [featurise(s) for s in slices(texts)]
    stats = np.concatenate([s for _, s in parts])
    model.centre = stats.mean(0)
    model.spread = stats.std(0) + 1e-6
    model.centre[-1], model.spread[-1] = 0, 1
    rows = []
    for features, part in parts:
        full = with_structure(features, part, model)
        rows += [(full.bins[a:b], full.values[a:b])
                 for a, b in zip(full.offsets[:-1], full.offsets[1:])]
    weight = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    past_w, past_v, past_b = np.full(size, 1e-3), np.full((size, FACTORS), 1e-3), 1e-3
    for _ in range(epochs):
        order = random.permutation(len(rows))
        for begin in range(0, len(order), 64):
            chosen = order[begin:begin + 64]
            sizes = [len(rows[i][0]) for i in chosen]
            batch = Features(np.concatenate([rows[i][0] for i in chosen]),
                             np.concatenate([rows[i][1] for i in chosen]),
                             np.concatenate([[0], np.cumsum(sizes)]))
            out, sums = logits(batch, model)
            slope = (1 / (1 + np.exp(-out)) - labels[chosen]) * weight[chosen] / len(chosen)
            each = np.repeat(slope, sizes) * batch.values
            used, place = np.unique(batch.bins, return_inverse=True)
            grad_w = np.bincount(place, each) + 1e-5 * model.weights[used]
            per_factor = each[:, None] * (np.repeat(sums, sizes, axis=0)
                                          - model.factors[batch.bins] * batch.values[:, None])
            grad_v = np.column_stack([np.bincount(place, per_factor[:, f])
                                      for f in range(FACTORS)]) + 1e-5 * model.factors[used]
            past_b += slope.sum() ** 2
            past_w[used] += grad_w ** 2
            past_v[used] += grad_v ** 2
            model.bias -= rate * slope.sum() / np.sqrt(past_b)
            model.weights[used] -= rate * grad_w / np.sqrt(past_w[used])
            model.factors[used] -= rate * grad_v / np.sqrt(past_v[used])
    return model


def predict(texts: pa.Array, model: Model) -> np.ndarray:
    """Scores from 0 to 1; null texts count as empty."""
    out = [np.zeros(0)]
    for part in slices(texts, SLICE_BYTES):
        features, stats = featurise(part)
        out.append(1 / (1 + np.exp(-logits(with_structure(features, stats, model), model)[0])))
    return np.concatenate(out)


def quality_model(docs: DataFrame, labels: DataFrame,
                  per_class: int = TRAINING_DOCUMENTS) -> Model:
    """Fit on at most ``per_class`` labelled documents of either class, none
    of them from the held-out third."""
    sample = training_documents(docs, labels, "quality", fold(F.col("doc_id"), 3) == 1,
                                per_class).toArrow()
    return fit(sample.column("text").combine_chunks(),
               sample.column("label").to_numpy().astype(np.float64))


def quality_score(text: Column, model: Model) -> Column:
    """Score of a text column under ``model``; nulls are scored as empty."""
    spark = SparkSession.active()
    send_small_batches(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(predict(texts, shared.value), pa.float64())

    return score(text)


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score the whole text of every document: ``doc_id, held_out, score,
    predicted``.  Repeated rows are scored alike; an empty table gives an
    empty result."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = quality_model(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return (docs.select("doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"),
                        quality_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= KEEP_FROM).cast("int")))
