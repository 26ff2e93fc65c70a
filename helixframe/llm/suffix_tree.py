"""Scores of texts under a probabilistic suffix tree of words.

The tree's nodes are contexts: the last few words.  A context is a candidate
if it occurs often enough, and stays if what follows it differs from what
follows the context without its first word.  The next word is predicted by the
longest context that the text ends in; what its own counts leave open goes to
the shorter one, down to single words, where unseen words have a share too.

The logarithm of a text's probability is a sum with one term for each run of
words in it: what the run's last word gains by the words before it, and what
the run as a context leaves to the shorter one.  So the tree is a table of
runs with their terms, joined to the runs of the texts, and grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helixframe.llm.text import blocks, mix, words
from helixframe.session import checkpointed, ship_package

DEPTH = 3
#: Least count of a context, and of a word after it.
LEAST_COUNT = 10
#: Share of all tokens from which counts and terms go to every task: at most 500,000 words, and as many runs of each length.
COMMON_SHARE = 2e-6
#: Bits of a hash that tell its place in a bitmap, which spares the joins most runs that aren't in the table.
PLACE_BITS = 26
#: Least divergence, in nats a token, of what follows a context from what follows the shorter one.
DIVERGENCE = 0.01
DISCOUNT = 0.5
END = np.uint64(0)


class SuffixTree(NamedTuple):
    """A fitted tree: ``counts`` (``word``, ``n``) holds all words, ``terms`` (``run``, ``n``, ``term``) all runs that have a term."""

    n_tokens: int
    n_words: int
    depth: int
    counts: DataFrame
    terms: DataFrame


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts with an end token after each text, and the n + 1 bounds of the texts."""
    found = words(texts)
    return np.insert(found.hashes, found.bounds[1:], END), found.bounds + np.arange(len(found.bounds))


def extend(context: np.ndarray, ending: np.ndarray) -> np.ndarray:
    """Hash of a run from those of the run without its last word and without its first."""
    return mix(context * np.uint64(0x9FB21C651E98DF25) + ending + np.uint64(1))


def runs(hashes: np.ndarray, bounds: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each length from 2, the tokens at which a run ends, and the runs without their last and first word.

    A text's first run starts with the end of the text before.
    """
    place = np.arange(len(hashes)) - np.repeat(bounds[:-1], np.diff(bounds))
    keys = np.r_[END, hashes]
    for length in range(2, longest + 1):
        at = np.flatnonzero(place >= length - 2)
        yield at, keys[at], keys[at + 1]
        keys[1:] = extend(keys[:-1], keys[1:])


def bitmap(table: DataFrame, name: str) -> np.ndarray:
    """Bits set at the places of a column's hashes; its size is fixed, and a set bit promises nothing."""
    place = F.shiftrightunsigned(name, 64 - PLACE_BITS)
    found = table.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("at")).agg(
        F.expr("bit_or(shiftleft(1L, cast(place & 63 as int)))").alias("bits")).toArrow()
    bits = np.zeros(1 << (PLACE_BITS - 6), np.uint64)
    bits[found["at"].to_numpy()] = found["bits"].to_numpy().astype(np.int64).view(np.uint64)
    return bits


def may_hold(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys >> np.uint64(64 - PLACE_BITS)
    return (bits[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


class Lookup:
    """Places of values in a sorted array, by way of a bitmap that rules most absent ones out."""

    def __init__(self, keys: np.ndarray):
        self.keys, self.shift = keys, np.uint64(64 - min(26, max(10, len(keys).bit_length() + 4)))
        self.may = np.zeros(1 << (64 - int(self.shift)), bool)
        self.may[(keys >> self.shift).astype(np.int64)] = True

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which values are there, and where in the array."""
        likely = np.flatnonzero(self.may[(values >> self.shift).astype(np.int64)])
        if not len(likely):
            return likely, likely
        at = np.minimum(np.searchsorted(self.keys, values[likely]), len(self.keys) - 1)
        same = self.keys[at] == values[likely]
        return likely[same], at[same]


def _summed(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """Distinct rows of keys (all arrays but the last) with the sum of the last array."""
    columns = [np.concatenate(c) for c in zip(*parts, strict=True)]
    order = np.lexsort(columns[-2::-1]) if len(columns) > 2 else np.argsort(columns[0])
    columns = [c[order] for c in columns]
    fresh = np.zeros(len(order), bool)
    fresh[:1] = True
    for c in columns[:-1]:
        fresh[1:] |= c[1:] != c[:-1]
    first = np.flatnonzero(fresh)
    return (*[c[first] for c in columns[:-1]], np.add.reduceat(columns[-1], first) if len(first) else columns[-1])


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = []
        for part in blocks(batch["text"], 4 << 20):
            hashes, _ = tokens(batch["text"][part])
            parts.append(_summed([(hashes, np.ones(len(hashes), np.int64))]))
        if parts:
            word, n = _summed(parts)
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], ["word", "n"])


def _run_counts(shared, length: int):
    """Counts of the runs of one length whose shorter runs may both be frequent."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch["text"], 4 << 20):
                *_, (_, context, ending) = runs(*tokens(batch["text"][part]), length)
                likely = may_hold(shared.value, context) & may_hold(shared.value, ending)
                context, ending = context[likely], ending[likely]
                key = extend(context, ending)
                order = np.argsort(key)
                key = key[order]
                first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]][:len(key)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(context[order[first]].view(np.int64)), pa.array(ending[order[first]].view(np.int64)),
                     pa.array(np.diff(np.r_[first, len(key)]))], ["context", "ending", "n"])
    return run


def _with_run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        context, ending = (batch[c].to_numpy().view(np.uint64) for c in ("context", "ending"))
        yield batch.append_column("run", pa.array(extend(context, ending).view(np.int64)))


def _column(table: pa.Table, name: str) -> np.ndarray:
    values = table[name].to_numpy()
    return values.astype(np.int64).view(np.uint64) if name in ("word", "run") else values


def fit_suffix_tree(docs: DataFrame, depth: int = DEPTH) -> SuffixTree:
    """Learn from all ``text`` of the documents; null texts count as empty.

    Counts and terms stay tables.  A corpus without documents raises ``ValueError``.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select("text")
    counts = checkpointed(texts.mapInArrow(_word_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    n_tokens, n_words = counts.agg(F.sum("n"), F.count("*")).first()
    if not n_tokens:
        raise ValueError("there are no texts to learn from")
    shorter = counts.where(F.col("n") >= LEAST_COUNT).select(
        F.col("word").alias("run"), "n", ((F.col("n") - DISCOUNT) / n_tokens).alias("p"))
    terms = []
    for length in range(2, depth + 2):
        shared = spark.sparkContext.broadcast(bitmap(shorter, "run"))
        counted = (texts.mapInArrow(_run_counts(shared, length), "context long, ending long, n long")
                   .groupBy("context", "ending").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)
                   .mapInArrow(_with_run, "context long, ending long, n long, run long"))
        # a run is no more frequent than the shorter ones in it, so both are there
        found = checkpointed(
            counted.join(shorter.select(F.col("run").alias("context"), F.col("n").alias("total")), "context")
            .join(shorter.select(F.col("run").alias("ending"), F.col("p").alias("expected")), "ending")
            .select("run", "context", "n", "total", "expected", ((F.col("n") - DISCOUNT) / F.col("total")).alias("share")))
        rest, expected_rest = F.col("rest"), F.greatest(F.col("expected_rest"), F.lit(1e-12))
        contexts = checkpointed(found.groupBy("context").agg(
            F.first("total").alias("total"), F.greatest(1 - F.sum("share"), F.lit(1e-12)).alias("rest"),
            (1 - F.sum("expected")).alias("expected_rest"), F.sum(F.col("share") * F.log(F.col("share") / F.col("expected"))).alias("gain"))
            .where(F.col("gain") + rest * F.log(rest / expected_rest) >= DIVERGENCE).select("context", "total", "rest"))
        # a word's share adds to what the shorter context expects of it, so what is left goes to all words
        p = F.coalesce(F.col("share") + rest * F.col("expected"), F.col("expected"))
        shorter = checkpointed(found.drop("total").join(contexts.drop("total"), "context", "left").select(
            "run", "n", p.alias("p"), F.log10(p / F.col("expected") / rest).alias("term")))
        terms += [contexts.select(F.col("context").alias("run"), F.col("total").alias("n"), F.log10("rest").alias("term")),
                  shorter.where("term is not null").select("run", "n", "term")]
    every = reduce(DataFrame.union, terms).groupBy("run").agg(F.max("n").alias("n"), F.sum("term").alias("term"))
    return SuffixTree(int(n_tokens), int(n_words), depth, counts, checkpointed(every))


def _score(shared, longest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        n_tokens, n_words, common, common_counts, common_runs, common_terms, others = shared.value
        counts, terms, row = Lookup(common), Lookup(common_runs), TaskContext.get().partitionId() << 40
        for batch in batches:
            for part in blocks(batch["text"], 4 << 20):
                hashes, bounds = tokens(batch["text"][part])
                at, which = counts.find(hashes)
                known = np.zeros(len(hashes), bool)
                known[at] = True
                base, score = np.zeros(len(hashes)), np.zeros(len(hashes))
                base[at] = np.log10((common_counts[which] + 1) / (n_tokens + n_words + 1))
                score[at] = np.log10((common_counts[which] - DISCOUNT) / n_tokens)
                ends, keys = [], []
                longer = ((at, extend(context, ending)) for at, context, ending in runs(hashes, bounds, longest))
                for at, key in chain([(np.arange(len(hashes)), hashes)], longer):
                    found, which = terms.find(key)
                    score[at[found]] += common_terms[which]
                    likely = may_hold(others, key)
                    ends.append(at[likely])
                    keys.append(key[likely])
                ends, keys = np.concatenate(ends), np.concatenate(keys)
                order = np.argsort(ends, kind="stable")
                run_bounds = np.searchsorted(ends[order], bounds).astype(np.int32)
                sums = [np.r_[0, np.cumsum(x)][bounds] for x in (known, base, score, ~known)]
                n = len(bounds) - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(row, row + n)), batch["doc_id"][part], pa.array(np.diff(bounds), pa.int64()),
                     pa.array(np.diff(sums[0]), pa.int64()), pa.array(np.diff(sums[1])), pa.array(np.diff(sums[2])),
                     pa.ListArray.from_arrays(pa.array(sums[3].astype(np.int32)), pa.array(hashes[~known].view(np.int64))),
                     pa.ListArray.from_arrays(pa.array(run_bounds), pa.array(keys[order].view(np.int64)))],
                    ["row", "doc_id", "n_tokens", "n_known", "base_score", "score", "rare", "runs"])
                row += n
    return run


def score_texts(docs: DataFrame, tree: SuffixTree) -> DataFrame:
    """Log10-probability of each document's whole ``text``, its end included.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``base_score`` (single words with add-one counts) and ``score`` (the
    tree's), one row per row of ``docs``.  Null texts count as empty: they are
    an end alone.  Common words and runs are scored where the text is; the
    others are joined with their counts and terms.
    """
    spark = docs.sparkSession
    ship_package(spark)
    is_common = F.col("n") >= COMMON_SHARE * tree.n_tokens
    words_of, runs_of = tree.counts.where(is_common).toArrow(), tree.terms.where(is_common).toArrow()
    other_runs = tree.terms.where(~is_common)
    common = [_column(t, c)[np.argsort(_column(t, k))] for t, k, c in (
        (words_of, "word", "word"), (words_of, "word", "n"), (runs_of, "run", "run"), (runs_of, "run", "term"))]
    shared = spark.sparkContext.broadcast((tree.n_tokens, tree.n_words, *common, bitmap(other_runs, "run")))
    scored = checkpointed(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _score(shared, tree.depth + 1), "row long, doc_id long, n_tokens long, n_known long, base_score double, score double, "
        "rare array<long>, runs array<long>"))
    rare = scored.select("row", F.explode("rare").alias("word")).join(
        tree.counts.where(~is_common), "word", "left")
    seen = F.coalesce("n", F.lit(0))
    share = F.when(F.col("n") > 0, F.col("n") - DISCOUNT).otherwise(DISCOUNT * tree.n_words) / tree.n_tokens
    added = rare.groupBy("row").agg(
        F.sum((seen > 0).cast("long")).alias("more_known"), F.sum(F.log10(share)).alias("more_score"),
        F.sum(F.log10((seen + 1) / F.lit(float(tree.n_tokens + tree.n_words + 1)))).alias("more_base"))

    by_runs = scored.select("row", F.explode("runs").alias("run")).join(other_runs, "run").groupBy("row").agg(
        F.sum("term").alias("run_score"))

    def total(name: str, *more: str):
        return sum((F.coalesce(m, F.lit(0)) for m in more), F.col(name)).alias(name)

    return scored.drop("rare", "runs").join(added, "row", "left").join(by_runs, "row", "left").select(
        "doc_id", "n_tokens", total("n_known", "more_known"), total("base_score", "more_base"),
        total("score", "more_score", "run_score"))
