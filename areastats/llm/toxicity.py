"""Toxicity: a bidirectional gated recurrent network with attention pooling.

Each word enters as an embedding of the word itself and one of its first
characters (where training saw them often enough), which stand for inflected
and compound forms, beside the mean embedding of its character trigrams.  The
network reads windows of words; windows overlap, all of them are scored, and
the highest window decides a document's score, so one insult in a very long
text counts as much as in a short one.  Training and scoring are numpy.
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
from areastats.llm.words import letters_only, send_small_batches, slices, split_words, trigrams

WINDOW, STRIDE = 24, 16
WORD_SIZE, CHAR_SIZE, CHAR_BINS, HIDDEN = 8, 8, 2048, 8
STEM = 5
# Documents of either class that the network is fitted on.
TRAINING_DOCUMENTS = 1500
# Words and stems found in fewer training documents are not learnt by name.
KNOWN_FROM = 3
TOXIC_FROM = 0.7
# Learning rate of embeddings, as a share of that of all other parameters.
SLOW = 0.02


@dataclass
class Network:
    """Known words and stems (row 0 of their embeddings stands for all others
    and the last for padding), parameters, and the calibration of the score."""

    known: pa.Array
    stems: pa.Array
    params: dict[str, np.ndarray]
    slope: float = 1.0
    shift: float = 0.0


def word_ids(words: pa.Array, known: pa.Array) -> np.ndarray:
    return np.asarray(pc.fill_null(pc.index_in(words, known), -1)).astype(np.int64) + 1


def windows(offsets: np.ndarray, pad: int) -> tuple[np.ndarray, np.ndarray]:
    """Word positions of every window (``pad`` beyond a text's end) and the
    text each window belongs to.  Every text has at least one window."""
    sizes = np.diff(offsets)
    count = 1 + np.maximum(0, -(-(sizes - WINDOW) // STRIDE))
    owner = np.repeat(np.arange(len(sizes)), count)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    within = (number * STRIDE)[:, None] + np.arange(WINDOW)
    return np.where(within < sizes[owner][:, None], offsets[owner][:, None] + within, pad), owner


def gate(x: np.ndarray) -> np.ndarray:
    """The logistic function, in place."""
    np.negative(x, out=x)
    np.exp(x, out=x)
    x += 1
    return np.reciprocal(x, out=x)


def run(inputs: np.ndarray, ids: np.ndarray, params: dict, keep: list | None = None):
    """Read windows in both directions and pool; gives each window's logit.

    ``inputs``: 2 x words x 3*HIDDEN, the input part of the gates of every
    word.  ``keep`` collects what the backward pass needs."""
    n, h = len(ids), np.zeros((2, len(ids), HIDDEN), np.float32)
    states = np.empty((WINDOW, 2, n, HIDDEN), np.float32)
    for t in range(WINDOW):
        x = np.stack([inputs[0][ids[:, t]], inputs[1][ids[:, WINDOW - 1 - t]]])
        u = np.matmul(h, params["recurrent"])
        both = gate(x[..., :2 * HIDDEN] + u[..., :2 * HIDDEN])
        update, reset = both[..., :HIDDEN], both[..., HIDDEN:]
        new = 2 * gate(2 * (x[..., 2 * HIDDEN:] + reset * u[..., 2 * HIDDEN:])) - 1
        if keep is not None:
            keep.append((h, u, update, reset, new))
        h = new + update * (h - new)
        states[t] = h
    forward, backward = states[:, 0], states[::-1, 1]
    score = forward @ params["look"][:HIDDEN] + backward @ params["look"][HIDDEN:]
    share = np.exp(score - score.max(0))
    share /= share.sum(0)
    value = forward @ params["out"][:HIDDEN] + backward @ params["out"][HIDDEN:]
    return (share * value).sum(0) + params["bias"][0], states, share, value


def gate_inputs(embedded: np.ndarray, params: dict) -> np.ndarray:
    return np.matmul(embedded, params["input"]) + params["gates"][:, None]


def embed(ids: np.ndarray, grams: np.ndarray, bounds: np.ndarray, params: dict) -> np.ndarray:
    """Embeddings of word and stem beside the mean of the trigram embeddings."""
    chars = np.add.reduceat(params["char"][grams], bounds[:-1])
    chars /= np.diff(bounds)[:, None]
    return np.concatenate([params["word"][ids[:, 0]], params["stem"][ids[:, 1]], chars], axis=1)


def gradients(params: dict, ids: np.ndarray, grams: np.ndarray, bounds: np.ndarray,
              places: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> dict:
    """Gradient of the weighted log loss of windows ``places`` over words
    given by ``ids`` and trigrams (the words of this batch only)."""
    kept: list = []
    embedded = embed(ids, grams, bounds, params)
    logit, states, share, value = run(gate_inputs(embedded, params), places, params, kept)
    grad = {name: np.zeros_like(p) for name, p in params.items()}
    error = ((1 / (1 + np.exp(-logit)) - labels) * weight).astype(np.float32)
    pooled = (share * value).sum(0)
    d_value, d_score = error * share, error * share * (value - pooled)
    sides = (states[:, 0], states[::-1, 1])
    d_states = np.empty_like(states)
    for s, side in enumerate(sides):
        part = slice(s * HIDDEN, (s + 1) * HIDDEN)
        grad["out"][part] = np.einsum("tn,tnh->h", d_value, side)
        grad["look"][part] = np.einsum("tn,tnh->h", d_score, side)
        d = d_value[..., None] * params["out"][part] + d_score[..., None] * params["look"][part]
        d_states[:, s] = d if s == 0 else d[::-1]
    grad["bias"][0] = error.sum()
    d_inputs = np.zeros((2, len(ids), 3 * HIDDEN), np.float32)
    d_h = np.zeros_like(states[0])
    for t in reversed(range(WINDOW)):
        h, u, update, reset, new = kept[t]
        d_h = d_h + d_states[t]
        d_new = d_h * (1 - update) * (1 - new * new)
        d_update = d_h * (h - new) * update * (1 - update)
        d_reset = d_new * u[..., 2 * HIDDEN:] * reset * (1 - reset)
        d_x = np.concatenate([d_update, d_reset, d_new], axis=-1)
        d_u = np.concatenate([d_update, d_reset, d_new * reset], axis=-1)
        for s, column in enumerate((t, WINDOW - 1 - t)):
            np.add.at(d_inputs[s], places[:, column], d_x[s])
        grad["recurrent"] += np.matmul(h.transpose(0, 2, 1), d_u)
        d_h = d_h * update + np.matmul(d_u, params["recurrent"].transpose(0, 2, 1))
    grad["gates"] = d_inputs.sum(1)
    grad["input"] = np.matmul(embedded.T, d_inputs)
    d_embedded = np.matmul(d_inputs, params["input"].transpose(0, 2, 1)).sum(0)
    np.add.at(grad["word"], ids[:, 0], d_embedded[:, :WORD_SIZE])
    np.add.at(grad["stem"], ids[:, 1], d_embedded[:, WORD_SIZE:2 * WORD_SIZE])
    sizes = np.diff(bounds)
    np.add.at(grad["char"], grams,
              np.repeat(d_embedded[:, 2 * WORD_SIZE:] / sizes[:, None], sizes, axis=0))
    return grad


def start(known: pa.Array, odds: np.ndarray, stems: pa.Array, stem_odds: np.ndarray,
          random: np.random.Generator) -> Network:
    """Random parameters; the first number of the embedding of a known word
    or stem starts as its log odds of standing in a toxic document."""
    def draw(*shape):
        return random.normal(0, 0.3, shape).astype(np.float32)

    params = {"word": 0.1 * draw(len(known) + 2, WORD_SIZE),
              "stem": 0.1 * draw(len(stems) + 2, WORD_SIZE),
              "char": 0.1 * draw(CHAR_BINS, CHAR_SIZE),
              "input": draw(2, 2 * WORD_SIZE + CHAR_SIZE, 3 * HIDDEN),
              "recurrent": draw(2, HIDDEN, 3 * HIDDEN),
              "gates": np.zeros((2, 3 * HIDDEN), np.float32),
              "look": draw(2 * HIDDEN), "out": draw(2 * HIDDEN), "bias": np.zeros(1, np.float32)}
    params["word"][1:-1, 0] = odds
    params["stem"][1:-1, 0] = stem_odds
    return Network(known, stems, params)


def train(params: dict, ids: np.ndarray, grams: np.ndarray, bounds: np.ndarray,
          places: np.ndarray, labels: np.ndarray, epochs: int,
          random: np.random.Generator, rate: float = 0.01) -> None:
    """Adam on mini-batches of windows; both classes weigh the same.  The
    embeddings, which have few examples each, learn slower than the rest."""
    weight = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    first = {k: np.zeros_like(p) for k, p in params.items()}
    second = {k: np.zeros_like(p) for k, p in params.items()}
    step = 0
    for _ in range(epochs):
        order = random.permutation(len(places))
        for begin in range(0, len(order), 128):
            chosen = order[begin:begin + 128]
            used, local = np.unique(places[chosen], return_inverse=True)
            sizes = np.diff(bounds)[used]
            ends = np.concatenate([[0], np.cumsum(sizes)])
            take = np.repeat(bounds[used] - ends[:-1], sizes) + np.arange(ends[-1])
            grad = gradients(params, ids[used], grams[take], ends,
                             local.reshape(len(chosen), WINDOW), labels[chosen],
                             weight[chosen] / len(chosen))
            step += 1
            for k, p in params.items():
                first[k] += 0.1 * (grad[k] - first[k])
                second[k] += 0.01 * (grad[k] ** 2 - second[k])
                pace = SLOW * rate if k in ("word", "stem", "char") else rate
                p -= pace * (first[k] / (1 - 0.9 ** step)
                             / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-6)).astype(np.float32)


def window_logits(params: dict, ids, grams, bounds, places: np.ndarray) -> np.ndarray:
    inputs = gate_inputs(embed(ids, grams, bounds, params), params)
    return np.concatenate([run(inputs, places[i:i + 2048], params)[0]
                           for i in range(0, len(places), 2048)])


def with_padding(words: pa.Array, network: Network):
    """Ids and trigrams of distinct words, with padding as the last one."""
    cleaned = pa.concat_arrays([letters_only(words), pa.array([""], words.type)])
    grams, bounds = trigrams(cleaned, CHAR_BINS)
    ids = np.column_stack([word_ids(cleaned, network.known),
                           word_ids(pc.utf8_slice_codeunits(cleaned, 0, STEM), network.stems)])
    ids[-1] = len(network.known) + 1, len(network.stems) + 1
    return ids, grams, bounds


def top_windows(logit: np.ndarray, owner: np.ndarray, each: int) -> np.ndarray:
    """The ``each`` highest windows of every text."""
    order = np.lexsort((-logit, owner))
    begins = np.searchsorted(owner[order], owner[order])
    return order[np.arange(len(order)) - begins < each]


def document_odds(forms: pa.Array, codes: np.ndarray, document: np.ndarray, labels: np.ndarray,
                  learn: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct forms found in enough documents, their log odds of standing in
    a toxic one, and the odds of every word (0 for rare forms).  The odds are
    smoothed and drawn towards 0 by their own uncertainty."""
    coded = forms.dictionary_encode()
    names, form = coded.dictionary, np.asarray(coded.indices)
    pairs = np.unique(document * np.int64(len(names)) + form[codes])
    rows, column = pairs // len(names), pairs % len(names)
    toxic = np.bincount(column[(labels == 1)[rows] & learn[rows]], minlength=len(names))
    clean = np.bincount(column[(labels == 0)[rows] & learn[rows]], minlength=len(names))
    share = (labels[learn] == 1).mean()
    toxic, clean = toxic + 4 * share, clean + 4 * (1 - share)
    odds = np.log(toxic / clean * (1 - share) / share)
    odds = np.sign(odds) * np.maximum(np.abs(odds) - 1.5 * np.sqrt(1 / toxic + 1 / clean), 0)
    often = toxic + clean >= KNOWN_FROM + 4
    return names.filter(pa.array(often)), odds[often], np.where(often, odds, 0)[form]


def fit(texts: pa.Array, labels: np.ndarray, seed: int = 5) -> Network:
    """Only documents are labelled, so windows are chosen in turns: first by
    the odds of their words, then by the network itself.  A fifth of the
    documents sets the scale of the score.  Without rows of both classes
    every document scores near 0."""
    random = np.random.default_rng(seed)
    if len(set(labels.tolist())) < 2:
        none = pa.array([], pa.string())
        network = start(none, np.zeros(0), none, np.zeros(0), random)
        network.slope, network.shift = 0.0, -3.0
        return network
    words = split_words(texts)
    cleaned = letters_only(words.distinct)
    learn = random.permutation(len(labels)) % 5 > 0
    document = words.document_of_word()
    names, odds, of_word = document_odds(cleaned, words.codes, document, labels, learn)
    stems, stem_odds, of_stem = document_odds(pc.utf8_slice_codeunits(cleaned, 0, STEM),
                                              words.codes, document, labels, learn)
    network = start(names, odds, stems, stem_odds, random)
    pad = len(words.distinct)
    ids, grams, bounds = with_padding(words.distinct, network)
    places, owner = windows(words.offsets, len(words.codes))
    places = np.append(words.codes, pad)[places]
    logit = np.append(of_word + of_stem, 0)[places].max(1)
    for epochs in (6, 4):
        best = top_windows(logit, owner, 1)
        others = random.choice(len(places), min(len(places), 4 * len(labels)), replace=False)
        chosen = np.concatenate([best, others[labels[owner[others]] == 0]])
        chosen = chosen[learn[owner[chosen]]]
        train(network.params, ids, grams, bounds, places[chosen], labels[owner[chosen]], epochs,
              random)
        logit = window_logits(network.params, ids, grams, bounds, places)
    highest = np.full(len(labels), -np.inf)
    np.maximum.at(highest, owner, logit)
    network.slope, network.shift = calibrate(highest[~learn], labels[~learn])
    return network


def calibrate(logit: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve through held-back documents,
    drawn towards slope 1 and shift 0 when there are few of them."""
    slope, shift = 1.0, 0.0
    for _ in range(500):
        error = 1 / (1 + np.exp(-np.clip(slope * logit + shift, -30, 30))) - labels
        slope -= 0.05 * ((error * logit).sum() + slope - 1) / (len(labels) + 1)
        shift -= 0.05 * (error.sum() + shift) / (len(labels) + 1)
    return max(slope, 0.05), shift


def predict(texts: pa.Array, network: Network) -> np.ndarray:
    """Scores from 0 to 1 of whole texts; nulls count as empty."""
    out = [np.zeros(0)]
    for part in slices(texts):
        words = split_words(part)
        places, owner = windows(words.offsets, len(words.codes))
        places = np.append(words.codes, len(words.distinct))[places]
        logit = window_logits(network.params, *with_padding(words.distinct, network), places)
        highest = np.maximum.reduceat(logit, np.searchsorted(owner, np.arange(len(part))))
        out.append(1 / (1 + np.exp(-(network.slope * highest + network.shift).astype(np.float64))))
    return np.concatenate(out)


def toxicity_network(docs: DataFrame, labels: DataFrame,
                     per_class: int = TRAINING_DOCUMENTS) -> Network:
    """Fit on at most ``per_class`` labelled documents of either class, none
    of them from the held-out third."""
    sample = training_documents(docs, labels, "toxic", fold(F.col("doc_id"), 3) == 1,
                                per_class).toArrow()
    return fit(sample.column("text").combine_chunks(),
               sample.column("label").to_numpy().astype(np.float64))


def toxicity_score(text: Column, network: Network) -> Column:
    """Score of a text column under ``network``; nulls are scored as empty."""
    spark = SparkSession.active()
    send_small_batches(spark)
    shared = spark.sparkContext.broadcast(network)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(predict(texts, shared.value), pa.float64())

    return score(text)


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Score the whole text of every document: ``doc_id, held_out, score,
    predicted``.  Repeated rows are scored alike; an empty table gives an
    empty result."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    network = toxicity_network(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return (docs.select("doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"),
                        toxicity_score(F.col("text"), network).alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int")))
