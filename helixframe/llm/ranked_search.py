"""The documents that match a question best, by sequential reads of impact-sorted lists.

Documents are searched in shards, each within one task.  A shard's index
lists, for every term of the questions, what the term adds to each document
that holds it, largest first.  A search reads all lists of a question from
the top, further each round.  What was read of a document is its least
score; with the next unread entry of each list that did not name it yet, its
greatest.  It ends when no other document can reach the best ones and their
own scores are final.  The best of all shards are then ranked together.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from helixframe.llm.text import ALPHANUMERIC, blocks, ranges, words
from helixframe.session import job_dir, ship_package

#: Different terms and questions, summed over the questions of one pass over the documents.
PASS_ENTRIES = 500_000
#: Postings of a shard, about; a longer document makes a longer shard.
SHARD_POSTINGS = 1 << 20
FIRST_READ = 32


class Questions(NamedTuple):
    """Distinct terms in order, and for question i its terms ``term[bounds[i]:bounds[i + 1]]`` with their repeats."""

    ids: list
    hashes: np.ndarray
    term: np.ndarray
    repeats: np.ndarray
    bounds: np.ndarray


class Postings(NamedTuple):
    """Document number, term and occurrences, and the length in terms of every document."""

    doc: np.ndarray
    term: np.ndarray
    count: np.ndarray
    lengths: np.ndarray


def read_questions(ids: list, texts: list) -> Questions:
    found = words(pa.array(texts, pa.string()), ALPHANUMERIC)
    hashes, term = np.unique(found.hashes, return_inverse=True)
    owner = np.repeat(np.arange(len(ids)), np.diff(found.bounds))
    pairs, repeats = np.unique(owner * max(len(hashes), 1) + term, return_counts=True)
    owner, term = np.divmod(pairs, max(len(hashes), 1))
    return Questions(ids, hashes, term, repeats, np.searchsorted(owner, np.arange(len(ids) + 1)))


def find_postings(texts: pa.Array, hashes: np.ndarray) -> Postings:
    """Occurrences in the whole texts of the terms with the given sorted hashes."""
    found = words(texts, ALPHANUMERIC)
    lengths = np.diff(found.bounds)
    place = np.minimum(np.searchsorted(hashes, found.hashes), len(hashes) - 1)
    known = hashes[place] == found.hashes
    doc = np.repeat(np.arange(len(texts)), lengths)[known]
    pairs, counts = np.unique(doc * len(hashes) + place[known], return_counts=True)
    return Postings(*np.divmod(pairs, len(hashes)), counts, lengths)


def _count_terms(questions):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = questions.value.hashes
        # documents that hold a term each, then all documents that have terms, and all terms
        totals = np.zeros(len(hashes) + 2, np.int64)
        for batch in batches:
            for part in blocks(batch["text"]):
                found = find_postings(batch["text"][part], hashes)
                totals[:-2] += np.bincount(found.term, minlength=len(hashes))
                totals[-2:] += np.count_nonzero(found.lengths), found.lengths.sum()
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["term", "total"])
    return run


def term_weights(docs_with: np.ndarray, n_docs: int) -> np.ndarray:
    """Weight of a term that ``docs_with`` of all documents hold, in thousandths."""
    return np.floor(1000 * np.log((2 * n_docs + 2) / (2 * docs_with + 1))).astype(np.int64)


class Shard:
    """Impact-sorted lists of some documents: ``doc`` and ``impact`` from ``bounds[t]`` to ``bounds[t + 1]`` for term t."""

    def __init__(self, doc_ids: np.ndarray, found: Postings, weights: np.ndarray, n_docs: int, n_terms: int):
        length = 75 + 25 * found.lengths * n_docs // max(n_terms, 1)
        part = 10**9 * found.count // (1000 * found.count + 12 * length[found.doc])
        order = np.lexsort((-part, found.term))
        self.ids, self.doc = doc_ids, found.doc[order]
        self.impact = (part * weights[found.term])[order]
        self.bounds = np.searchsorted(found.term[order], np.arange(len(weights) + 1))

    def search(self, terms: np.ndarray, repeats: np.ndarray, k: int, best: list) -> list:
        """The k best (-score, doc_id) of ``best`` and this shard, in order; scores are above 0."""
        starts, ends = self.bounds[terms], self.bounds[terms + 1]
        some = ends > starts
        starts, ends, repeats = starts[some], ends[some], repeats[some]
        depth, n = FIRST_READ, len(self.ids)
        floor = -best[-1][0] if len(best) == k else 0
        while len(starts):
            stops = np.minimum(starts + depth, ends)
            sizes = stops - starts
            rows = ranges(starts, sizes)
            docs, which = self.doc[rows], np.repeat(np.arange(len(starts)), sizes)
            # the most that a document gets from a list which has not named it yet
            ahead = np.where(stops < ends, self.impact[np.minimum(stops, ends - 1)], 0) * repeats
            least = np.bincount(docs, weights=self.impact[rows] * repeats[which], minlength=n)
            open_ = ahead.sum() - np.bincount(docs, weights=ahead[which], minlength=n)
            if k < n:
                floor = max(floor, int(np.partition(least, n - k)[n - k]))
            able = (least + open_ >= max(floor, 1)).nonzero()[0]
            # documents that no list named yet all have least 0 and the same open part
            if not len(able):
                return best
            if not open_[able].any():
                found = zip((-least[able]).astype(np.int64).tolist(), self.ids[able].tolist(), strict=True)
                return sorted([*best, *found])[:k]
            depth *= 4
        return best


def _search(questions, weights, n_docs: int, n_terms: int, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, weight = questions.value, weights.value
        best: list[list] = [[] for _ in asked.ids]

        def search(parts: list) -> None:
            if not parts:
                return
            shift = np.cumsum([0] + [len(p.lengths) for _, p in parts])
            joined = Postings(np.concatenate([p.doc + s for (_, p), s in zip(parts, shift, strict=False)]),
                              *(np.concatenate([p[i] for _, p in parts]) for i in (1, 2, 3)))
            shard = Shard(np.concatenate([ids for ids, _ in parts]), joined, weight, n_docs, n_terms)
            for i, (a, b) in enumerate(zip(asked.bounds[:-1], asked.bounds[1:], strict=True)):
                best[i] = shard.search(asked.term[a:b], asked.repeats[a:b], k, best[i])

        parts, size = [], 0
        for batch in batches:
            for part in blocks(batch["text"]):
                found = find_postings(batch["text"][part], asked.hashes)
                parts.append((batch["doc_id"][part].to_numpy(), found))
                size += len(found.doc)
                if size >= SHARD_POSTINGS:
                    search(parts)
                    parts, size = [], 0
        search(parts)
        rows = [(i, doc, -score) for i, found in enumerate(best) for score, doc in found]
        columns = list(zip(*rows, strict=True)) or [[], [], []]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["question", "doc_id", "score"])
    return run


def _passes(items: DataFrame, path: str) -> Iterator[Questions]:
    """The questions in groups of bounded size, read one after the other from a written table."""
    size = F.length("text") + 1
    (items.where("item_id is not null and text is not null").select("item_id", "text").distinct()
     .withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(1 << 16))).write.parquet(path))
    saved = items.sparkSession.read.parquet(path)
    parts, total = [], 0
    for row in saved.groupBy("part").agg(F.sum(size).alias("size")).orderBy("part").toLocalIterator():
        if parts and total + row["size"] > PASS_ENTRIES * 8:
            yield _collect(saved, parts)
            parts, total = [], 0
        parts.append(row["part"])
        total += row["size"]
    if parts:
        yield _collect(saved, parts)


def _collect(saved: DataFrame, parts: list[int]) -> Questions:
    rows = saved.where(F.col("part").between(parts[0], parts[-1])).select("item_id", "text").collect()
    return read_questions([r["item_id"] for r in rows], [r["text"] for r in rows])


def best_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` highest-scoring documents of every item: ``item_id``, ``rank`` from 1, ``doc_id``, ``score``.

    Terms are runs of ASCII letters and digits and of other characters
    outside ASCII, with A to Z lower-cased.  A term counts the more the fewer
    documents hold it, and the less the longer the document; scores are whole
    numbers.  Equal scores go to the smaller ``doc_id``.  Items without terms,
    or whose terms no document holds, have no rows; null ids and null texts
    take no part, and repeated items count once.  Other columns are ignored.
    Documents are read twice for each group of about 4 MB of items.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), "text")
    path = job_dir(spark, "ranked_search")
    kind = items.schema["item_id"].dataType
    result = None
    for asked in _passes(items, f"{path}/items"):
        if not len(asked.hashes):
            continue
        shared = spark.sparkContext.broadcast(asked)
        counted = texts.mapInArrow(_count_terms(shared), "term long, total long").groupBy("term").agg(F.sum("total").alias("total"))
        totals = np.zeros(len(asked.hashes) + 2, np.int64)
        for row in counted.collect():  # a row for each term of this group of items, at most
            totals[row["term"]] = row["total"]
        n_docs, n_terms = (int(x) for x in totals[-2:])
        weights = spark.sparkContext.broadcast(term_weights(totals[:-2], n_docs))
        found = texts.mapInArrow(_search(shared, weights, n_docs, n_terms, k), "question long, doc_id long, score long")
        order = Window.partitionBy("question").orderBy(F.desc("score"), "doc_id")
        ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        names = spark.createDataFrame(list(enumerate(asked.ids)), f"question long, item_id {kind.simpleString()}")
        part = ranked.join(F.broadcast(names), "question").select("item_id", "rank", "doc_id", "score")
        result = part if result is None else result.union(part)
    empty = spark.createDataFrame([], f"item_id {kind.simpleString()}, rank int, doc_id long, score long")
    return empty if result is None else result
