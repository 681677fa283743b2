"""Language identification with a linear-chain conditional random field over the words of a text.

Every word gets a score for each language from its character trigrams, its
affixes and a lexicon, and learned transitions tie neighbouring words together.
Forward-backward then gives each word's language probabilities, also where a
text switches languages; a document's language is the one most words have.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginlab.llm.words import IS_SPACE, Words, find_words, hash_words, text_slices

UNKNOWN = "und"
#: Documents per language and characters of each that the model is fitted on, and the languages it can learn.
SAMPLE_DOCS, SAMPLE_CHARS, MAX_LANGUAGES = 400, 600, 100
_TRIGRAMS, _AFFIXES = 1 << 15, 1 << 13
_WINDOW = 24


class Tagger(NamedTuple):
    """Weights of a fitted model: one column per language."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray
    lexicon: np.ndarray


def _lower_words(texts: pa.Array) -> Words:
    """Words of the lower-cased texts, each text ending in a space so that no trigram spans two texts."""
    return find_words(pc.binary_join_element_wise(pc.utf8_lower(texts), " ", ""))


def _features(words: Words, lexicon: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trigram rows of all word bytes with each word's first one, and per word the rows of affixes and lexicon."""
    data = np.where(IS_SPACE[words.data], 32, words.data).astype(np.uint32)
    around = (np.roll(data, 1) << 16) | (data << 8) | np.roll(data, -1)
    inside = data != 32
    trigrams = ((around[inside] * np.uint32(2654435761)) >> np.uint32(17)).astype(np.int64)
    begins = np.concatenate([[0], np.cumsum(inside)])[words.starts]
    head = (around[np.minimum(words.starts + 1, words.ends - 1)] * np.uint32(2246822519)) >> np.uint32(19)
    tail = (around[np.maximum(words.ends - 2, words.starts)] * np.uint32(3266489917)) >> np.uint32(19)
    own = hash_words(words)
    entry = np.searchsorted(lexicon, own)
    known = lexicon[np.minimum(entry, len(lexicon) - 1)] == own if len(lexicon) else np.zeros(len(own), bool)
    entry = np.where(known, entry, len(lexicon))
    rows = np.stack([_TRIGRAMS + head, _TRIGRAMS + _AFFIXES + tail, _TRIGRAMS + 2 * _AFFIXES + entry])
    return trigrams, begins, rows.astype(np.int64)


def _word_scores(model: Tagger, words: Words) -> np.ndarray:
    if not len(words.starts):
        return np.zeros((0, len(model.languages)), np.float32)
    trigrams, begins, rows = _features(words, model.lexicon)
    scores = np.add.reduceat(model.weights[trigrams], begins, axis=0)
    for kind in rows:
        scores += model.weights[kind]
    return scores


def _scored_texts(model: Tagger, texts: pa.Array, piece_bytes: int = 1 << 20) -> tuple[np.ndarray, np.ndarray]:
    """Scores of all words of a column, and where each text's words begin.

    Features take many times the text's size, so they are made for a small piece of it at a time.
    """
    scores, counts = [np.zeros((0, len(model.languages)), np.float32)], [np.zeros(1, np.int64)]
    for piece in text_slices([pa.record_batch([texts], names=["text"])], "text", piece_bytes):
        words = _lower_words(piece.column(0))
        scores.append(_word_scores(model, words)), counts.append(np.diff(words.first))
    return np.concatenate(scores), np.cumsum(np.concatenate(counts))


def marginals(scores: np.ndarray, first: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Forward-backward over all sequences [first[i], first[i + 1]) side by side: each word's label probabilities."""
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = first[:-1][order], lengths[order]
    local = np.exp(scores - scores.max(axis=1, keepdims=True)) if len(scores) else scores
    moves = np.exp(transitions - transitions.max()).astype(np.float32)
    forward = np.empty_like(local)
    running = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), side="left")
    state = None
    for step, active in enumerate(running):
        at = starts[:active] + step
        state = local[at] if state is None else (state[:active] @ moves) * local[at]
        state /= state.sum(axis=1, keepdims=True)
        forward[at] = state
    ahead = np.ones((0, local.shape[1]), np.float32)
    for step in range(len(running) - 1, -1, -1):
        active = running[step]
        at = starts[:active] + step
        ahead = np.concatenate([ahead, np.ones((active - len(ahead), local.shape[1]), np.float32)])
        both = forward[at] * ahead
        here = local[at] * ahead
        forward[at] = both / both.sum(axis=1, keepdims=True)
        ahead = here @ moves.T
        ahead /= ahead.sum(axis=1, keepdims=True)
    return forward


def fit(texts: list[str], labels: list[str], rounds: int = 60) -> Tagger:
    """Fit on labelled snippets; half the training sequences switch to another snippet's language midway."""
    languages = sorted(set(labels))
    words = _lower_words(pa.array(texts, pa.string()))
    values, counts = np.unique(hash_words(words), return_counts=True)
    lexicon = values[counts >= 3]
    trigrams, begins, rows = _features(words, lexicon)
    n_words = len(words.starts)
    gold = np.repeat(np.searchsorted(languages, labels), np.diff(words.first))
    half = _WINDOW // 2
    pieces = np.arange(n_words // half * half).reshape(-1, half)
    mixed = np.random.default_rng(7).permutation(len(pieces))
    pairs = len(pieces) // 4
    straight, crossed = pieces[mixed[:2 * pairs]], pieces[np.sort(mixed[2 * pairs:])]
    order = np.concatenate([np.hstack([straight[:pairs], straight[pairs:]]).ravel(), crossed.ravel()])
    first = np.append(np.arange(0, len(order), _WINDOW), len(order))
    gold_order, n = gold[order], len(languages)
    target = np.eye(n, dtype=np.float32)[gold_order]
    inner = np.ones(len(order), bool)
    inner[first[:-1]] = False
    nexts = np.flatnonzero(inner)
    seen = np.zeros((n, n))
    np.add.at(seen, (gold_order[nexts - 1], gold_order[nexts]), 1)
    model = Tagger(languages, np.zeros((_TRIGRAMS + 2 * _AFFIXES + len(lexicon) + 1, n), np.float32),
                   np.log((seen + 1) / (seen + 1).sum(axis=1, keepdims=True)).astype(np.float32), lexicon)
    word_of = np.repeat(np.arange(n_words), np.diff(np.append(begins, len(trigrams))))
    squares = np.full_like(model.weights, 1e-6)
    for _ in range(rounds if n > 1 else 0):
        scores = np.add.reduceat(model.weights[trigrams], begins, axis=0) + model.weights[rows].sum(axis=0)
        error = np.zeros((n_words, n), np.float32)
        np.add.at(error, order, marginals(scores[order], first, model.transitions) - target)
        slope = 1e-3 * model.weights
        for label in range(n):
            slope[:, label] += np.bincount(trigrams, error[word_of, label], len(slope))
            for kind in rows:
                slope[:, label] += np.bincount(kind, error[:, label], len(slope))
        squares += slope ** 2
        model.weights[:] -= 0.3 * slope / np.sqrt(squares)
    return model


def learn_languages(docs: DataFrame, text: Column, lang: Column, key: Column) -> Tagger | None:
    """Fit a tagger on about SAMPLE_DOCS documents of each language, chosen by a hash of ``key``.

    A snippet of SAMPLE_CHARS characters, from anywhere in the text, stands for
    a document.  Returns None if no document has both letters and a language.
    """
    labelled = docs.select(text.alias("text"), lang.cast("string").alias("lang"), F.xxhash64(key).alias("pick")).where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(MAX_LANGUAGES).collect()
    if not counts:
        return None
    share = F.create_map(*(x for lang, count in counts for x in (F.lit(lang), F.lit(min(1.0, SAMPLE_DOCS / count)))))
    start = F.pmod(F.shiftright("pick", 20), F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(1))) + 1
    sample = labelled.where(F.pmod("pick", F.lit(1 << 20)) < F.element_at(share, F.col("lang")) * (1 << 20)).select(
        F.substring("text", start.cast("int"), F.lit(SAMPLE_CHARS)).alias("text"), "lang").toArrow()
    if not sample.num_rows:
        return None
    return fit(sample["text"].to_pylist(), sample["lang"].to_pylist())


def tag_documents(docs: DataFrame, model: Tagger | None, text: Column, carry: list[Column], keep_text: bool = False) -> DataFrame:
    """The ``carry`` columns with lang_pred and score, the mean probability of that language over all words.

    Null texts and texts without letters get ``und`` and score 0, as every text
    does without a model.  ``keep_text`` adds the text as the column ``text``,
    so that it need not be carried, and sent to the workers, a second time.
    """
    rows = docs.select(text.cast("string").alias("text"), F.struct(*carry).alias("carried"))
    kept = ["text"] if keep_text else []
    schema = rows.select("carried", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score"), *kept).schema

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = (batch.append_column("filled", batch.column(0)) for batch in batches)  # slices have no nulls in this one
        for batch in text_slices(whole, "filled", (16 << 20) // max(4, len(model.languages) if model else 0)):
            texts = batch.column(2)
            best, score = np.zeros(len(texts), np.int64), np.zeros(len(texts))
            letters = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)
            if model:
                scores, first = _scored_texts(model, texts)
                chance = marginals(scores, first, model.transitions)
                filled = np.flatnonzero(np.diff(first))
                if len(filled):
                    mean = np.add.reduceat(chance, first[filled], axis=0, dtype=np.float64)
                    mean /= np.diff(first)[filled, None]
                    best[filled], score[filled] = mean.argmax(axis=1), np.clip(mean.max(axis=1), 0, 1)
            known = letters & (model is not None)
            names = np.array([*(model.languages if model else []), UNKNOWN], object)
            yield pa.record_batch([batch.column(1), pa.array(names[np.where(known, best, -1)], pa.string()),
                                   pa.array(np.where(known, score, 0.0)), *[batch.column(0)] * keep_text],
                                  names=["carried", "lang_pred", "score", *kept])

    return rows.mapInArrow(tag, schema).select("carried.*", "lang_pred", "score", *kept)


def _held_out(key: str) -> Column:
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out from learning."""
    docs = spark.read.parquet(os.path.join(source, "documents.parquet"))
    held = _held_out("doc_id")
    model = learn_languages(docs.where(~held), F.col("text"), F.col("lang"), F.col("doc_id"))
    return tag_documents(docs, model, F.col("text"), [F.col("doc_id"), held.alias("held_out")])


def in_known_language(spark: SparkSession, docs: DataFrame, source: str, least_score: float = 0.35) -> DataFrame:
    """Drop documents without letters and those where no language has ``least_score`` of the words."""
    model = learn_languages(docs, F.col("text"), F.col("lang"), F.col("doc_id"))
    others = [F.col(f"`{x}`") for x in docs.columns if x != "text"]
    rest = F.struct(*others or [F.lit(0).alias("none")]).alias("rest")
    tagged = tag_documents(docs, model, F.col("text"), [rest], keep_text=True)
    return tagged.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least_score)).select(
        *[F.col("text") if x == "text" else F.col(f"rest.`{x}`") for x in docs.columns])
