"""Passages of test sets in a corpus, found with an FM-index over each shard of it.

A shard (one batch of documents) becomes a sequence of word numbers.  Only
words of the test phrases have numbers, and only stretches of them that are
long enough to hold a phrase enter the index, which changes no result.  All
phrases are searched backwards at once through a wavelet matrix over the
Burrows-Wheeler transform; sampled suffix positions give the places, and the
places are merged into spans.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helixframe.llm.text import ALPHANUMERIC, blocks, buffers, ranges, words
from helixframe.session import ship_package

WINDOW_WORDS = 10
#: Characters of test items that one set of phrases holds; larger test sets become several sets.
PHRASE_SET_CHARS = 20_000_000
SAMPLE_EVERY = 8
SHARD_BYTES = 8 << 20


class WaveletMatrix:
    """Counts of any symbol before any place, in one step per bit of the symbols."""

    def __init__(self, symbols: np.ndarray):
        self.bits = max(1, int(symbols.max(initial=0)).bit_length())
        self.ones: list[np.ndarray] = []
        self.zeros: list[int] = []
        for level in reversed(range(self.bits)):
            bit = (symbols >> level) & 1 == 1
            self.ones.append(np.r_[0, np.cumsum(bit, dtype=np.int32)].astype(np.int32))
            self.zeros.append(int(len(bit) - self.ones[-1][-1]))
            symbols = np.concatenate([symbols[~bit], symbols[bit]])

    def rank(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """How often each symbol stands before its place."""
        start, end = np.zeros_like(places), places
        for k, level in enumerate(reversed(range(self.bits))):
            one = (symbols >> level) & 1 == 1
            ones, zeros = self.ones[k], self.zeros[k]
            start = np.where(one, zeros + ones[start], start - ones[start])
            end = np.where(one, zeros + ones[end], end - ones[end])
        return end - start


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in lexical order, by doubling the sorted length until all differ."""
    _, rank = np.unique(text, return_inverse=True)
    n, step = len(text), 1
    while True:
        after = np.zeros(n, np.int64)
        after[:-step or None] = (rank[step:] + 1) if step < n else 0
        key = rank * (n + 1) + after
        order = np.argsort(key)
        ordered = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.r_[False, ordered[1:] != ordered[:-1]])
        if rank[order[-1]] == n - 1:
            return order
        step *= 2


class FMIndex:
    """Index of stretches of symbols (1 and up); no match reaches across two stretches."""

    def __init__(self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        """``symbols[starts[i]:starts[i] + lengths[i]]`` is a stretch."""
        n = len(lengths)
        ends = np.cumsum(lengths + 1)
        self.source = np.full(int(ends[-1]), -1, np.int64)
        inner = np.ones(len(self.source), bool)
        inner[ends - 1] = False
        self.source[inner] = ranges(starts, lengths)
        text = np.zeros(len(self.source), np.int64)
        text[inner] = symbols[self.source[inner]]
        unlike = text + n
        unlike[ends - 1] = np.arange(n)  # the end of each stretch differs from all else
        order = suffix_order(unlike)
        before = text[order - 1]
        self.matrix = WaveletMatrix(before)
        self.first = np.r_[0, np.cumsum(np.bincount(text, minlength=int(text.max()) + 1))]
        self.before = before
        # a place is kept for every few suffixes, and for those that begin a stretch
        self.sampled = (order % SAMPLE_EVERY == 0) | (before == 0)
        self.kept = order[self.sampled]
        self.kept_before = np.r_[0, np.cumsum(self.sampled)]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of suffixes that begin with each phrase; a row may begin with zeros, which don't count."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.before), np.int64)
        live = np.flatnonzero(phrases.max(axis=1, initial=0) < len(self.first) - 1)
        high[np.setdiff1d(np.arange(len(phrases)), live)] = 0
        for k in reversed(range(phrases.shape[1])):
            symbol = phrases[live, k]
            live, symbol = live[symbol > 0], symbol[symbol > 0]
            low[live] = self.first[symbol] + self.matrix.rank(symbol, low[live])
            high[live] = self.first[symbol] + self.matrix.rank(symbol, high[live])
            live = live[low[live] < high[live]]
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Places in ``symbols`` of the suffixes with these ranks."""
        found, steps = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        left = np.arange(len(rows))
        while len(left):
            done = self.sampled[rows]
            found[left[done]] = self.kept[self.kept_before[rows[done]]]
            left, rows = left[~done], rows[~done]
            symbol = self.before[rows]
            rows = self.first[symbol] + self.matrix.rank(symbol, rows)
            steps[left] += 1
        return self.source[found + steps]


class Phrases(NamedTuple):
    """Distinct phrases as rows of word numbers, filled up with zeros in front, and the items that hold them."""

    vocabulary: np.ndarray
    rows: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_phrase: np.ndarray


def phrases_of(item_ids: pa.Array, texts: pa.Array, window: int = WINDOW_WORDS) -> Phrases:
    """All windows of ``window`` words of the items; an item with fewer, but not none, is one phrase."""
    found = words(texts, ALPHANUMERIC)
    n_words = np.diff(found.bounds)
    counts = np.where(n_words >= window, n_words - window + 1, np.minimum(n_words, 1))
    starts = ranges(found.bounds[:-1], counts)
    item = np.repeat(np.arange(len(texts)), counts)
    lengths = np.minimum(n_words[item], window)
    vocabulary, numbers = np.unique(found.hashes, return_inverse=True)
    at = starts[:, None] + np.arange(window) - (window - lengths)[:, None]
    rows = np.where(at >= starts[:, None], (numbers + 1)[np.clip(at, 0, max(len(numbers) - 1, 0))], 0) if len(numbers) \
        else np.zeros((0, window), np.int64)
    rows, which = np.unique(rows, axis=0, return_inverse=True)
    return Phrases(vocabulary, rows, (rows > 0).sum(axis=1), item_ids.to_numpy(zero_copy_only=False)[item].astype(np.int64),
                   which.ravel())


def number_words(hashes: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """1 and up for words of the vocabulary, 0 for others."""
    numbers = np.zeros(len(hashes), np.int64)
    if len(vocabulary):
        bits = np.uint64(64 - max(10, 4 + len(vocabulary).bit_length()))
        may = np.zeros(1 << (64 - int(bits)), bool)
        may[(vocabulary >> bits).astype(np.int64)] = True
        likely = np.flatnonzero(may[(hashes >> bits).astype(np.int64)])
        at = np.minimum(np.searchsorted(vocabulary, hashes[likely]), len(vocabulary) - 1)
        same = vocabulary[at] == hashes[likely]
        numbers[likely[same]] = at[same] + 1
    return numbers


def find_phrases(hashes: np.ndarray, bounds: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """Places of phrases among the words of several texts: first word, and number of the phrase."""
    none = np.zeros(0, np.int64)
    if not len(phrases.rows):
        return none, none
    numbers = number_words(hashes, phrases.vocabulary)
    known = np.r_[False, numbers > 0, False]
    cut = np.zeros(len(numbers) + 1, bool)
    cut[bounds] = True
    begins = np.flatnonzero(known[1:] & (~known[:-1] | cut) & np.r_[known[1:-1], False])
    ends = np.flatnonzero(known[:-1] & (~known[1:] | cut))
    long = ends - begins >= phrases.lengths.min()
    if not long.any():
        return none, none
    index = FMIndex(numbers, begins[long], (ends - begins)[long])
    low, high = index.search(phrases.rows)
    return index.locate(ranges(low, high - low)), np.repeat(np.arange(len(low)), high - low)


def _contamination(phrase_sets: list, clean: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch["text"], SHARD_BYTES):
                texts = batch["text"][part]
                found = words(texts, ALPHANUMERIC)
                n = len(found.hashes)
                change, doc, item = np.zeros(n + 1, np.int64), [], []
                for shared in phrase_sets:
                    phrases = pickle.loads(shared.value)
                    place, phrase = find_phrases(found.hashes, found.bounds, phrases)
                    np.add.at(change, place, 1)
                    np.add.at(change, place + phrases.lengths[phrase], -1)
                    order = np.argsort(phrases.item_phrase, kind="stable")
                    first = np.searchsorted(phrases.item_phrase[order], np.arange(len(phrases.rows) + 1))
                    own_doc = np.searchsorted(found.bounds, place, side="right") - 1
                    pairs = np.unique(np.c_[own_doc, phrase], axis=0) if len(place) else np.zeros((0, 2), np.int64)
                    held = np.diff(first)[pairs[:, 1]]
                    doc.append(np.repeat(pairs[:, 0], held))
                    item.append(phrases.items[order][ranges(first[pairs[:, 1]], held)])
                hit = np.cumsum(change[:-1]) > 0
                pairs = np.unique(np.c_[np.concatenate(doc), np.concatenate(item)], axis=0)
                counts = np.bincount(pairs[:, 0], minlength=len(texts))
                hits = np.r_[0, np.cumsum(hit)]
                columns = [pa.array(np.diff(found.bounds), pa.int64()), pa.array(np.diff(hits[found.bounds]), pa.int64()),
                           pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(counts)].astype(np.int32)),
                                                    pa.array(pairs[:, 1], pa.int64()))]
                own = batch.slice(part.start, part.stop - part.start)
                names = [*own.schema.names, "n_words", "n_hit", "items"]
                if clean:
                    columns.append(_without(texts, found, hit))
                    names.append("clean_text")
                yield pa.RecordBatch.from_arrays([*own.columns, *columns], names)
    return run


def _without(texts: pa.Array, found, hit: np.ndarray) -> pa.Array:
    """The texts less each span from the first to the last of neighbouring words that are hit."""
    edge = np.zeros(len(hit) + 1, bool)
    edge[found.bounds] = True
    before, after = np.r_[False, hit[:-1]], np.r_[hit[1:], False]
    first = np.flatnonzero(hit & (~before | edge[:-1]))
    last = np.flatnonzero(hit & (~after | edge[1:]))
    data, offsets = buffers(texts)
    keep = np.ones(len(data), bool)
    keep[ranges(found.starts[first], found.ends[last] - found.starts[first])] = False
    places = np.r_[0, np.cumsum(keep)][offsets]
    return pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(places.astype(np.int64)), pa.py_buffer(data[keep].tobytes())).cast(pa.string())


def mark_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                       clean: bool = False) -> DataFrame:
    """Add what each document shares with the items of ``benchmark`` (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and all characters outside
    ASCII, lower-cased from A to Z.  A phrase is ``window`` consecutive words
    of an item, or a shorter item as a whole.  New columns: ``n_words``;
    ``n_hit``, the words inside any occurrence of a phrase; ``items``, the
    sorted ids of items with phrases in the document; and, if asked for,
    ``clean_text``, the text without the spans that are hit.  Null texts have
    no words and an empty clean text.  Items without an id or words are left
    out; repeated items count once.

    Test sets of any size are read in sets of bounded size, which tasks load
    one after another.
    """
    if taken := {"n_words", "n_hit", "items", "clean_text"} & set(docs.columns):
        raise ValueError(f"the documents already have columns {sorted(taken)}")
    spark = docs.sparkSession
    ship_package(spark)
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n_sets = -(-chars // PHRASE_SET_CHARS) or 1
    phrase_sets = []
    for k in range(n_sets):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_sets)) == k).toArrow().combine_chunks()
        columns = [own[c].combine_chunks() if own.num_rows else pa.array([], kind)
                   for c, kind in (("item_id", pa.int64()), ("text", pa.string()))]
        phrase_sets.append(spark.sparkContext.broadcast(pickle.dumps(phrases_of(*columns, window))))
    schema = docs.select("*", F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_hit"),
                         F.array(F.lit(0).cast("long")).alias("items"), *[F.lit("").alias("clean_text")] * clean).schema
    return docs.mapInArrow(_contamination(phrase_sets, clean), schema)
