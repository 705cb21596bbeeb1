"""Language identification of mixed-language text.

The script of a word narrows the languages it can belong to.  Character
trigrams score the word under each of them, and a Viterbi path over the words
of a text, with a penalty for each change of language, labels spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from areastats.llm.labels import fold
from areastats.llm.words import letters_only, send_small_batches, slices, split_words, string_bytes, trigrams

BINS = 1 << 15
# Log odds that a change of language costs.
SWITCH = 12.0
# Documents of each language that the trigram scores are counted on.
TRAINING_DOCUMENTS = 300
# First code points of Unicode ranges and the script of each.
SCRIPTS = ((0x41, "latin"), (0x370, "greek"), (0x400, "cyrillic"), (0x530, "armenian"),
           (0x590, "hebrew"), (0x600, "arabic"), (0x780, "other"), (0x900, "indic"),
           (0xE00, "thai"), (0xE80, "other"), (0x10A0, "georgian"), (0x1100, "hangul"),
           (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"),
           (0x3040, "kana"), (0x3100, "other"), (0x3400, "han"), (0xA000, "other"),
           (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "other"))
SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})
RESULT = "struct<lang:string, share:double, spans:array<struct<words:int, lang:string>>>"


@dataclass
class Scores:
    """Languages, log probability of each trigram bin under each, and which
    language uses which script."""

    languages: list[str]
    grams: np.ndarray
    uses: np.ndarray


def scripts(words: pa.Array) -> np.ndarray:
    """Script of each word's first letter, or -1 for empty words."""
    first = pc.utf8_slice_codeunits(words, 0, 1)
    filled = np.asarray(pc.binary_length(first)) > 0
    raw, _ = string_bytes(first)
    points = np.frombuffer(raw.tobytes().decode().encode("utf-32-le"), np.uint32)
    names = np.array([SCRIPT_NAMES.index(name) for _, name in SCRIPTS])
    out = np.full(len(words), -1)
    out[filled] = names[np.searchsorted([p for p, _ in SCRIPTS], points, "right") - 1]
    return out


def fit(texts: pa.Array, langs: pa.Array) -> Scores:
    """Count trigrams and scripts of each language's words."""
    coded = pc.cast(langs, pa.string()).dictionary_encode()
    names, code = coded.dictionary.to_pylist(), np.asarray(coded.indices)
    counts = np.zeros((BINS, len(names)))
    used = np.zeros((len(SCRIPT_NAMES), len(names)))
    start = 0
    for part in slices(texts):
        words = split_words(part)
        cleaned = letters_only(words.distinct)
        grams, bounds = trigrams(cleaned, BINS)
        lang = np.repeat(code[start:start + len(part)], np.diff(words.offsets))
        start += len(part)
        script = scripts(cleaned)
        for i in range(len(names)):
            times = np.bincount(words.codes[lang == i], minlength=len(cleaned)) * (script >= 0)
            counts[:, i] += np.bincount(grams, np.repeat(times, np.diff(bounds)), BINS)
            used[:, i] += np.bincount(script + 1, times, len(SCRIPT_NAMES) + 1)[1:]
    probability = (counts + 0.5) / (counts.sum(0) + 0.5 * BINS)
    return Scores(names, np.log(probability).astype(np.float32), used >= 0.01 * used.sum(0))


def word_scores(cleaned: pa.Array, scores: Scores) -> np.ndarray:
    """Score of each word under each language, at most 0 for the best one.
    Words without letters, and of scripts that no language uses, score 0."""
    grams, bounds = trigrams(cleaned, BINS)
    total = np.add.reduceat(scores.grams[grams], bounds[:-1])
    script = scripts(cleaned)
    allowed = scores.uses[script]
    open_to_some = (script >= 0) & allowed.any(1)
    total = np.where(allowed, total, -np.inf)
    best = total.max(1, keepdims=True)
    best[~open_to_some] = 0
    return np.where(open_to_some[:, None], np.maximum(total - best, -50), 0).astype(np.float32)


def best_path(scores: np.ndarray, codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Viterbi: the language of every word.  Texts of like length are worked
    on side by side, one word of each at a time."""
    sizes = np.diff(offsets)
    out = np.zeros(len(codes), np.int64)
    scores = np.append(scores, np.zeros((1, scores.shape[1]), scores.dtype), 0)
    order = np.argsort(-sizes, kind="stable")
    order = order[sizes[order] > 0]
    begin = 0
    while begin < len(order):
        longest = sizes[order[begin]]
        room = max(1, 2_000_000 // longest)
        end = min(begin + room, np.searchsorted(-sizes[order], -(longest // 2), "right"))
        end = max(end, begin + 1)
        group = order[begin:end]
        begin = end
        within = np.arange(longest)[:, None]
        inside = within < sizes[group]
        places = np.where(inside, offsets[group] + within, 0)
        words = np.where(inside, codes[places], len(scores) - 1)
        back = np.empty((longest, len(group), scores.shape[1]), np.int16)
        total = scores[words[0]]
        stay = np.arange(scores.shape[1], dtype=np.int16)
        for t in range(1, longest):
            top = total.argmax(1)
            switched = total[np.arange(len(group)), top][:, None] - SWITCH
            move = switched > total
            back[t] = np.where(move, top[:, None], stay)
            total = np.where(move, switched, total) + scores[words[t]]
        state = total.argmax(1)
        labels = np.empty((longest, len(group)), np.int64)
        for t in range(longest - 1, -1, -1):
            labels[t] = state
            if t:
                state = back[t][np.arange(len(group)), state]
        out[places[inside]] = labels[inside]
    return out


def identify(texts: pa.Array, scores: Scores) -> pa.Array:
    """Main language (by letters), its share of letters, and spans of words."""
    names = pa.array([*scores.languages, "und"], pa.string())
    parts = []
    for part in slices(texts):
        words = split_words(part)
        cleaned = letters_only(words.distinct)
        letters = np.asarray(pc.utf8_length(cleaned))[words.codes]
        n, k = len(part), len(scores.languages)
        if k and len(words.codes):
            path = best_path(word_scores(cleaned, scores), words.codes, words.offsets)
        else:
            path = np.zeros(len(words.codes), np.int64)
        document = words.document_of_word()
        table = np.bincount(document * max(k, 1) + path, letters, n * max(k, 1)).reshape(n, -1)
        total = table.sum(1)
        known = (total > 0) & (k > 0)
        best = np.where(known, table.argmax(1), k)
        share = np.where(known, table.max(1) / np.maximum(total, 1), 0)
        fresh = np.ones(len(path), bool)
        fresh[1:] = (path[1:] != path[:-1]) | (document[1:] != document[:-1])
        starts = np.flatnonzero(fresh)
        runs = pa.StructArray.from_arrays(
            [pa.array(np.diff(np.append(starts, len(path))), pa.int32()),
             names.take(pa.array(path[starts] if k else np.zeros(len(starts), np.int64)))],
            ["words", "lang"])
        bounds = np.searchsorted(starts, words.offsets).astype(np.int32)
        parts.append(pa.StructArray.from_arrays(
            [names.take(pa.array(best)), pa.array(share), pa.ListArray.from_arrays(bounds, runs)],
            ["lang", "share", "spans"]))
    return pa.concat_arrays(parts) if parts else None


def language_scores(docs: DataFrame, held_out: Column,
                    per_language: int = TRAINING_DOCUMENTS, longest: int = 50_000) -> Scores:
    """Fit on at most ``per_language`` documents of each language that are not
    held out and have at most ``longest`` characters."""
    by_language = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (docs.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & ~held_out)
              .select("doc_id", "lang").withColumn("place", F.row_number().over(by_language))
              .where(F.col("place") <= per_language).select("doc_id", "lang").distinct())
    sample = (docs.select("doc_id", "text").where(F.length("text") <= longest)
              .join(F.broadcast(chosen), "doc_id").select("text", "lang").toArrow())
    return fit(sample.column("text").combine_chunks(), sample.column("lang").combine_chunks())


def identify_language(text: Column, scores: Scores) -> Column:
    """``lang`` (``und`` for a text that is null or has no letters), its
    ``share`` of the letters, and ``spans`` of words in one language."""
    spark = SparkSession.active()
    send_small_batches(spark)
    shared = spark.sparkContext.broadcast(scores)

    @F.arrow_udf(RESULT)
    def label(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield identify(texts, shared.value)

    return label(text)


def label_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of the whole text of every document: ``doc_id, held_out,
    lang_pred, score, spans``.  Repeated rows are labelled alike; an empty
    table gives an empty result."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held_out = fold(F.col("doc_id"), 4) == 2
    scores = language_scores(docs, held_out)
    found = identify_language(F.col("text"), scores)
    return (docs.select("doc_id", held_out.alias("held_out"), found.alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"),
                    F.col("found.share").alias("score"), F.col("found.spans").alias("spans")))
