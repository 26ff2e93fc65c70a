"""Language of texts, also of texts in several languages.

Each language has a model of its bytes: how likely one follows the two before
it.  The script of a word narrows down which languages it may belong to, its
bytes give it a score in each of these, and the best labelling of all words in
a row pays a penalty for every change of language.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helixframe.llm.text import LOWER, blocks, buffers, words
from helixframe.session import ship_package

UNKNOWN = "und"
TRIPLE_BITS = 18
SWITCH_PENALTY = 12.0
LANGUAGES = 1000
#: First byte, in UTF-8, from which characters belong to a script: none, Latin, Greek, Cyrillic, Armenian, Hebrew,
#: Arabic and neighbours, South Asian, South-East Asian and others, punctuation, Kana and Han, Hangul, rarer ones.
SCRIPT_STARTS = [0x00, 0xC3, 0xCD, 0xD0, 0xD4, 0xD6, 0xD8, 0xE0, 0xE1, 0xE2, 0xE3, 0xEA, 0xF0]
SCRIPTS = len(SCRIPT_STARTS)
SCRIPT = (np.searchsorted(SCRIPT_STARTS, np.arange(256), side="right") - 1).astype(np.uint8)
SCRIPT[0x80:0xC3] = 0
SCRIPT[[*range(65, 91), *range(97, 123)]] = 1
SCRIPT[0xE2] = 0


class LanguageModel(NamedTuple):
    """Languages, log-probability of each byte triple in each, and which scripts each is written in."""

    languages: list[str]
    triples: np.ndarray
    scripts: np.ndarray


def _triples(data: np.ndarray) -> np.ndarray:
    """A number for each byte with the two before it; letters are lower-cased."""
    low = np.r_[np.uint8(32), np.uint8(32), LOWER[data]].astype(np.uint32)
    code = (low[:-2] << 16) | (low[1:-1] << 8) | low[2:]
    return (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - TRIPLE_BITS)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of triples, and below 0 of scripts, of each language in the task's texts."""
    total: dict[str, np.ndarray] = {}
    size = SCRIPTS + (1 << TRIPLE_BITS)
    for batch in batches:
        for part in blocks(batch["text"]):
            data, offsets = buffers(batch["text"][part])
            where, scripts = _triples(data) + np.uint32(SCRIPTS), SCRIPT[data]
            for i, language in enumerate(batch["lang"][part].to_pylist()):
                own = total.setdefault(language, np.zeros(size, np.int64))
                at = slice(offsets[i], offsets[i + 1])
                if at.stop - at.start > 1 << 14:
                    own += np.bincount(where[at], minlength=size)
                else:
                    np.add.at(own, where[at], 1)
                own[:SCRIPTS] += np.bincount(scripts[at], minlength=SCRIPTS)
    for language, own in total.items():
        used = np.flatnonzero(own)
        yield pa.RecordBatch.from_arrays([pa.array([language] * len(used)), pa.array(used - SCRIPTS, pa.int32()),
                                          pa.array(own[used])], ["lang", "feature", "n"])


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Learn from all documents with a ``text`` and a ``lang``.

    What reaches the driver is one number for each language and hashed byte
    triple.  More than 1,000 languages, or none, raise ``ValueError``.
    """
    ship_package(docs.sparkSession)
    found = (docs.select("text", "lang").where("text != '' and lang is not null")
             .mapInArrow(_counts, "lang string, feature int, n long")
             .groupBy("lang", "feature").agg(F.sum("n").alias("n")))
    table = found.toArrow().combine_chunks()
    names = sorted(set(table["lang"].to_pylist())) if table.num_rows else []
    if not 0 < len(names) <= LANGUAGES:
        raise ValueError(f"the texts have {len(names)} languages")
    counts = np.zeros((len(names), SCRIPTS + (1 << TRIPLE_BITS)))
    place = {name: i for i, name in enumerate(names)}
    counts[[place[x] for x in table["lang"].to_pylist()], table["feature"].to_numpy() + SCRIPTS] = table["n"].to_numpy()
    scripts, triples = counts[:, 1:SCRIPTS], counts[:, SCRIPTS:]
    share = scripts / np.maximum(scripts.sum(axis=1, keepdims=True), 1)
    smooth = triples + 0.5 * (triples.sum(axis=0) > 0) + 0.01
    logs = np.log(smooth / smooth.sum(axis=1, keepdims=True)).T
    return LanguageModel(names, np.ascontiguousarray(logs - logs.mean(axis=1, keepdims=True)).astype(np.float32),
                         np.c_[np.ones(len(names), bool), share >= 0.005])


def label_words(scores: np.ndarray, bounds: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """Best language of each word when each change of language within a text costs ``penalty`` (Viterbi).

    Word ``t`` of all texts is handled at once, longest texts first.
    """
    sizes = np.diff(bounds)
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = bounds[:-1][order], sizes[order]
    labels = np.zeros(len(scores), np.int16)
    if not len(scores):
        return labels
    active = np.searchsorted(-sizes, -np.arange(1, sizes[0] + 1), side="right")
    best = np.zeros((len(sizes), scores.shape[1]), np.float32)
    came = np.full(scores.shape, -1, np.int16)  # -1: from the same language
    for t, n in enumerate(active.tolist()):
        at, now = starts[:n] + t, best[:n]
        top = now.argmax(axis=1)
        switch = now[np.arange(n), top][:, None] - penalty
        moved = switch > now
        came[at] = np.where(moved, top[:, None], -1)
        best[:n] = np.where(moved, switch, now) + scores[at]
        best[:n] -= best[:n].max(axis=1, keepdims=True)
    label = best.argmax(axis=1)
    for t in range(len(active) - 1, -1, -1):
        n = active[t]
        at = starts[:n] + t
        labels[at] = label[:n]
        before = came[at, label[:n]]
        label[:n] = np.where(before >= 0, before, label[:n])
    return labels


def word_scores(texts: pa.Array, model: LanguageModel) -> tuple[np.ndarray, object]:
    """Score of each word in each language; languages not written in its script are far behind."""
    scores, found_words = [], []
    for part in blocks(texts):
        found = words(texts[part])
        data, _ = buffers(texts[part])
        if len(found.starts):
            sums = np.zeros((len(data) + 1, len(model.languages)))
            np.cumsum(model.triples[_triples(data)], axis=0, out=sums[1:], dtype=np.float64)
            own = sums[np.minimum(found.ends + 1, len(data))] - sums[found.starts]
            script = np.maximum.reduceat(np.r_[SCRIPT[data], np.uint8(0)], np.c_[found.starts, found.ends].ravel())[::2]
            able = model.scripts[:, script].T
            own[~able & able.any(axis=1, keepdims=True)] -= 50
            scores.append(own.astype(np.float32))
        found_words.append(found)
    return (np.concatenate(scores) if scores else np.zeros((0, len(model.languages)), np.float32)), found_words


def _predict(model, spans: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = model.value
        names = np.array([*fitted.languages, UNKNOWN], object)
        for batch in batches:
            for part in blocks(batch["text"], 16 << 20):
                texts = batch["text"][part]
                scores, found = word_scores(texts, fitted)
                bounds = np.r_[0, np.cumsum(np.concatenate([np.diff(f.bounds) for f in found]))]
                sizes = np.concatenate([f.ends - f.starts for f in found])
                labels = label_words(scores, bounds)
                row = np.repeat(np.arange(len(texts)), np.diff(bounds))
                n = len(fitted.languages)
                amount = np.bincount(row * n + labels, weights=sizes, minlength=len(texts) * n).reshape(-1, n)
                lettered = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)
                best = np.where(lettered, amount.argmax(axis=1), n)
                score = np.where(lettered, amount.max(axis=1) / np.maximum(amount.sum(axis=1), 1), 0.0)
                own = batch.slice(part.start, part.stop - part.start)
                columns, fields = [pa.array(names[best], pa.string()), pa.array(score)], ["lang_pred", "lang_score"]
                if spans:
                    edge = np.ones(len(labels), bool)
                    edge[1:] = labels[1:] != labels[:-1]
                    edge[bounds[:-1][bounds[:-1] < len(labels)]] = True
                    first = np.flatnonzero(edge)
                    offsets = np.r_[0, np.cumsum(edge)][bounds].astype(np.int32)
                    length = np.diff(np.r_[first, len(labels)])
                    values = pa.StructArray.from_arrays(
                        [pa.array(first - bounds[row[first]], pa.int64()), pa.array(length, pa.int64()),
                         pa.array(names[labels[first]], pa.string())], ["first_word", "n_words", "lang"])
                    columns.append(pa.ListArray.from_arrays(pa.array(offsets), values))
                    fields.append("lang_spans")
                yield pa.RecordBatch.from_arrays([*own.columns, *columns], [*own.schema.names, *fields])
    return run


def predict_languages(docs: DataFrame, model: LanguageModel, spans: bool = False) -> DataFrame:
    """Add the language of each whole text, from its ``text`` alone.

    ``lang_pred`` is the language that most of the text is labelled with, or
    ``und`` for null texts and those without a letter; ``lang_score`` its
    share, by length of the words.  With ``spans``, ``lang_spans`` lists the
    stretches of words in one language.
    """
    if taken := {"lang_pred", "lang_score", "lang_spans"} & set(docs.columns):
        raise ValueError(f"the documents already have columns {sorted(taken)}")
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span = F.array(F.struct(F.lit(0).cast("long").alias("first_word"), F.lit(0).cast("long").alias("n_words"),
                            F.lit("").alias("lang"))).alias("lang_spans")
    schema = docs.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("lang_score"), *[span] * spans).schema
    return docs.mapInArrow(_predict(shared, spans), schema)
