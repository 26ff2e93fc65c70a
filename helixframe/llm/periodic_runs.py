"""Passages in which the same words come again and again at a fixed distance.

A run is a stretch of words in which every word equals the one ``period``
places on.  It holds each of its words several times, so a word that is
rarer than that within its segment lies in no run and splits the segment;
the parts are counted anew until no word splits one.  Ordinary text falls
apart in a few steps.  What is left is compared with itself at the distances
at which its windows come again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helixframe.llm.text import blocks, buffers, ranges, words
from helixframe.session import ship_package

MIN_WORDS = 6
REPEATS = 4
SAME_CASE = np.arange(256, dtype=np.uint8)
RUNS = "array<struct<start:long,length:long,period:long>>"
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def split_by_rarity(ids: np.ndarray, bounds: np.ndarray, repeats: int, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches of ``ids`` that can hold runs.

    ``bounds`` separates the texts.  Within a stretch every word occurs
    ``repeats`` times at least, and it has ``min_words`` words or more.
    """
    starts, ends = bounds[:-1], bounds[1:]
    base = int(ids.max()) + 1 if len(ids) else 1
    done = [np.zeros((2, 0), np.int64)]
    while True:
        long = ends - starts >= min_words
        starts, ends = starts[long], ends[long]
        if not len(starts):
            break
        sizes = ends - starts
        place = ranges(starts, sizes)
        segment = np.repeat(np.arange(len(starts)), sizes)
        _, which, counts = np.unique(segment * base + ids[place], return_inverse=True, return_counts=True)
        common = counts[which] >= repeats
        whole = np.bincount(segment[~common], minlength=len(starts)) == 0
        done.append(np.stack([starts[whole], ends[whole]]))
        kept = common & ~whole[segment]
        place, segment = place[kept], segment[kept]
        if not len(place):
            break
        cut = np.flatnonzero((np.diff(place) != 1) | (np.diff(segment) != 0)) + 1
        starts, ends = place[np.r_[0, cut]], place[np.r_[cut - 1, len(place) - 1]] + 1
    starts, ends = np.concatenate(done, axis=1)
    order = np.argsort(starts)
    return starts[order], ends[order]


def recurring_lags(ids: np.ndarray, starts: np.ndarray, ends: np.ndarray, repeats: int) -> np.ndarray:
    """Pairs (segment, lag), in order, that hold the period of every run in the segments.

    In a run of smallest period q, a window of q words or more comes again
    after exactly q words.  Windows of 1, 2, 4, ... words therefore show all
    periods above half their width and up to it.
    """
    found = [np.zeros((0, 2), np.int64)]
    width, number = 1, np.arange(len(starts))
    sizes = ends - starts
    place, segment = ranges(starts, sizes), np.repeat(number, sizes)
    last = ends[segment]
    names = ids[place]
    while len(place):
        order = np.argsort(names, kind="stable")
        following = np.flatnonzero((names[order[1:]] == names[order[:-1]]) & (segment[order[1:]] == segment[order[:-1]]))
        first, second = order[following], order[following + 1]
        lag = place[second] - place[first]
        fits = (lag <= width) & (2 * lag > width)
        found.append(np.unique(np.stack([segment[first[fits]], lag[fits]], axis=1), axis=0))
        # a window of twice the width is named by the names of its halves
        half = np.searchsorted(place, place + width)
        whole = (place + 2 * width <= last) & ((last - starts[segment]) >= repeats * (width + 1))
        pairs = names[whole] * (int(names.max()) + 1) + names[half[whole]]
        names = np.unique(pairs, return_inverse=True)[1].astype(np.int64)
        place, segment, last = place[whole], segment[whole], last[whole]
        width *= 2
    return np.unique(np.concatenate(found), axis=0)


def find_runs(ids: np.ndarray, bounds: np.ndarray, min_words: int = MIN_WORDS, repeats: int = REPEATS) -> np.ndarray:
    """All runs as rows (start, length, period), by start and period.

    ``ids`` numbers the words of several texts, ``bounds`` separates these.
    """
    starts, ends = split_by_rarity(ids, bounds, repeats, min_words)
    runs: dict[tuple[int, int], int] = {}
    for segment, lag in recurring_lags(ids, starts, ends, repeats).tolist():
        start, end = int(starts[segment]), int(ends[segment])
        same = np.zeros(end - start - lag + 2, np.int8)
        same[1:-1] = ids[start:end - lag] == ids[start + lag:end]
        edges = np.flatnonzero(np.diff(same))
        for a, b in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
            length = b - a + lag
            if length >= max(min_words, repeats * lag):
                # lags rise, so a multiple of the smallest period comes later
                runs.setdefault((start + a, length), lag)
    return np.array(sorted((a, n, q) for (a, n), q in runs.items()), np.int64).reshape(-1, 3)


def _collapse(raw: bytes, runs: np.ndarray) -> str:
    kept = raw.split()
    if len(runs):
        change = np.zeros(len(kept) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        kept = [kept[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return b" ".join(kept).decode("utf-8")


def _add_runs(text: int, names: tuple[str, str], min_words: int, repeats: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for part in blocks(whole.column(text)):
                batch = whole.slice(part.start, part.stop - part.start)
                texts = batch.column(text)
                found = words(texts, case=SAME_CASE)
                ids = np.unique(found.hashes, return_inverse=True)[1].astype(np.int64)
                runs = find_runs(ids, found.bounds, min_words, repeats)
                cuts = np.searchsorted(runs[:, 0], found.bounds)
                owner = np.repeat(np.arange(len(texts)), np.diff(cuts))
                runs[:, 0] -= found.bounds[owner]
                data, offsets = buffers(texts)
                collapsed = [_collapse(data[offsets[i]:offsets[i + 1]].tobytes(), runs[cuts[i]:cuts[i + 1]])
                             for i in range(len(texts))]
                rows = pa.StructArray.from_arrays([pa.array(c) for c in runs.T], ["start", "length", "period"])
                lists = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), rows).cast(_RUNS)
                yield pa.RecordBatch.from_arrays([*batch.columns, lists, pa.array(collapsed, pa.string())],
                                                 [*batch.schema.names, *names])
    return run


def collapse_runs(docs: DataFrame, text: str = "text", runs: str = "runs", collapsed: str = "collapsed",
                  min_words: int = MIN_WORDS, repeats: int = REPEATS) -> DataFrame:
    """Add the periodic runs of every whole text, and the text with each run cut to its first period.

    Words are separated by ASCII white space and compared as written.  Column
    ``runs`` lists every stretch that no neighbouring word extends, with
    ``repeats`` periods and ``min_words`` words at least, as (start word from
    0, length, smallest period), by start and period.  Column ``collapsed``
    holds the words outside repeated periods, joined by one space; a null text
    has no runs and an empty one.  Repeated rows are treated alike.  Raises
    ``ValueError`` for ``repeats`` below 3 or names that ``docs`` already has.
    """
    if repeats < 3:
        raise ValueError("a run has three periods at least")
    if {runs, collapsed} & set(docs.columns):
        raise ValueError(f"the documents already have a column {runs} or {collapsed}")
    ship_package(docs.sparkSession)
    schema = docs.select("*", F.lit(None).cast(RUNS).alias(runs), F.lit(None).cast("string").alias(collapsed)).schema
    return docs.mapInArrow(_add_runs(docs.columns.index(text), (runs, collapsed), min_words, repeats), schema)


def summarize_runs(found: DataFrame, runs: str = "runs", collapsed: str = "collapsed") -> DataFrame:
    """One row a document: number of runs, the run with the most periods, and checksums of runs and text.

    Of runs with equally many periods the earliest counts, then the one of
    the smallest period; a document without runs has nulls there.
    """
    more = F.array_sort(runs, lambda a, b: F.coalesce(
        F.nullif(F.signum(b["length"] * a["period"] - a["length"] * b["period"]).cast("int"), F.lit(0)),
        F.nullif(F.signum(a["start"] - b["start"]).cast("int"), F.lit(0)),
        F.signum(a["period"] - b["period"]).cast("int")))
    lines = F.array_join(F.transform(runs, lambda r: F.concat(
        F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n"))), "")
    best = F.get(more, F.lit(0))
    return found.select("doc_id", F.size(runs).cast("long").alias("n_runs"), best.alias("best"),
                        F.sha2(lines, 256).alias("runs_sha256"), F.sha2(collapsed, 256).alias("collapsed_sha256")).select(
        "doc_id", "n_runs", "best.start", "best.length", "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
