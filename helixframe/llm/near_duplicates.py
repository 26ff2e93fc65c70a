"""Near-duplicate documents by MinHash bands, checked on whole shingle sets.

Documents whose shingle sets agree are first merged into one.  Each of the
rest gets the minima of many universal hash functions over its set; documents
that share all minima of a band meet in a bucket.  A bucket never makes pairs:
its members go to the bucket's least document, are dealt out in chunks of
bounded size, and only a spanning set of links confirmed on the whole sets
leaves a chunk.  Groups of several chunks are finished by comparing what is
not yet connected with the other chunks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helixframe.llm.components import connected_components
from helixframe.llm.text import blocks, mix, ranges, words
from helixframe.session import checkpointed, ship_package

#: With 5 minima a band and 24 bands, a pair of similarity 0.8 is missed once in 14,000 times, one of 0.85 once in a million.
ROWS, BANDS = 5, 24
CHUNK_DOCS = 1000
CHUNK_SHINGLES = 2_000_000
_ODD = mix(np.arange(1, 2 * ROWS * BANDS + 65, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of every text in a row, and the n + 1 bounds of the texts.

    A text of fewer than ``width`` words has its whole sequence as one
    shingle; one without words has none.
    """
    found = words(texts)
    n_words = np.diff(found.bounds)
    counts = np.where(n_words >= width, n_words - width + 1, np.minimum(n_words, 1))
    hashes, factors = found.hashes, _ODD[-width:]
    sums = np.zeros(len(hashes), np.uint64)
    for k in range(width):
        sums[:len(hashes) - k] += hashes[k:] * factors[k]
    for i in np.flatnonzero((n_words > 0) & (n_words < width)).tolist():
        own = hashes[found.bounds[i]:found.bounds[i + 1]]
        sums[found.bounds[i]] = (own * factors[:len(own)]).sum() + np.uint64(len(own))
    flat = mix(sums[ranges(found.bounds[:-1], counts)])
    bounds = np.r_[0, np.cumsum(counts)]
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        flat[a:b].sort()
    fresh = np.ones(len(flat), bool)
    fresh[1:] = flat[1:] != flat[:-1]
    fresh[bounds[:-1][counts > 0]] = True
    return flat[fresh], np.r_[0, np.cumsum(fresh)][bounds]


def minima(shingles: np.ndarray) -> np.ndarray:
    """Least value of each universal hash function ``a * x + b`` over one non-empty set."""
    n = ROWS * BANDS
    least = np.full(n, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 512):
        values = np.multiply.outer(_ODD[:n], shingles[at:at + 512])
        values += _ODD[n:2 * n, None]
        np.minimum(least, values.min(axis=1), out=least)
    return least


def _sketches(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = _ODD[:ROWS]
        for batch in batches:
            for part in blocks(batch["text"]):
                flat, bounds = shingle_sets(batch["text"][part], width)
                sizes = np.diff(bounds)
                sums = np.r_[np.uint64(0), np.cumsum(flat)]
                other = np.r_[np.uint64(0), np.cumsum(mix(flat ^ _ODD[7]))]
                bands = np.zeros((len(sizes), BANDS), np.uint64)
                for i in np.flatnonzero(sizes).tolist():
                    bands[i] = (minima(flat[bounds[i]:bounds[i + 1]]).reshape(BANDS, ROWS) * factors).sum(axis=1)
                bands = mix(bands + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
                offsets = np.r_[0, np.cumsum(np.where(sizes > 0, BANDS, 0))].astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][part], pa.array(sizes, pa.int64()),
                     pa.array((sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64)),
                     pa.array((other[bounds[1:]] - other[bounds[:-1]]).view(np.int64)),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(bands[sizes > 0].ravel()))],
                    ["doc_id", "n_shingles", "sum_a", "sum_b", "bands"])
    return run


def _overlaps(flat: np.ndarray, bounds: np.ndarray, percent: int):
    """Functions that gather sets and that tell which gathered sets are similar enough to one set."""
    sizes = np.diff(bounds)
    order = np.argsort(flat, kind="stable")
    ordered = flat[order]
    codes = np.empty(len(flat), np.int64)
    codes[order] = np.cumsum(np.r_[False, ordered[1:] != ordered[:-1]])
    mark = np.zeros(len(flat), bool)

    def gather(others: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return others, codes[ranges(bounds[:-1][others], sizes[others])], np.cumsum(sizes[others]) - sizes[others]

    def similar(i: int, gathered: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
        others, elements, starts = gathered
        own = codes[bounds[i]:bounds[i + 1]]
        mark[own] = True
        same = np.add.reduceat(mark[elements], starts, dtype=np.int64)
        mark[own] = False
        return 100 * same >= percent * (sizes[others] + sizes[i] - same)

    return gather, similar


def spanning_links(flat: np.ndarray, bounds: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """A spanning forest of the links between non-empty sets that are similar enough.

    Each set reached is compared with those not reached yet, so a group of
    connected sets costs little more than one pass.
    """
    if len(bounds) == 3:
        same = len(np.intersect1d(flat[:bounds[1]], flat[bounds[1]:], assume_unique=True))
        return [(0, 1)] if 100 * same >= percent * (len(flat) - same) else []
    gather, similar = _overlaps(flat, bounds, percent)
    links: list[tuple[int, int]] = []
    rest, reached = gather(np.arange(1, len(bounds) - 1)), [0]
    while len(rest[0]):
        if not reached:
            reached, rest = [int(rest[0][0])], gather(rest[0][1:])
            continue
        i = reached.pop()
        near = similar(i, rest)
        if near.any():
            found = rest[0][near].tolist()
            links += [(i, j) for j in found]
            reached += found
            rest = gather(rest[0][~near])
    return links


def crossing_links(flat: np.ndarray, bounds: np.ndarray, percent: int, rest: np.ndarray,
                   component: np.ndarray) -> list[tuple[int, int]]:
    """Links from every set flagged in ``rest`` to the others, one for each component but its own."""
    gather, similar = _overlaps(flat, bounds, percent)
    others = gather(np.flatnonzero(~rest))
    links: list[tuple[int, int]] = []
    for i in np.flatnonzero(rest).tolist() if len(others[0]) else []:
        near = others[0][similar(i, others)]
        near = near[component[near] != component[i]]
        links += [(i, int(j)) for j in near[np.unique(component[near], return_index=True)[1]]]
    return links


def _links(width: int, percent: int):
    """Links within each group of rows with one ``target`` and ``chunk``; the rows come sorted by these."""
    def close(held: list[tuple]) -> list[tuple[int, int]]:
        if len(held) < 2:
            return []
        doc_ids, rest, component, sets = zip(*held, strict=True)
        flat, bounds = np.concatenate(sets), np.r_[0, np.cumsum([len(s) for s in sets])]
        found = crossing_links(flat, bounds, percent, np.array(rest), np.array(component)) if any(rest) \
            else spanning_links(flat, bounds, percent)
        return [(doc_ids[i], doc_ids[j]) for i, j in found]

    def batch_of(links: list[tuple[int, int]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held = None, []
        for batch in batches:
            links = []
            for part in blocks(batch["text"]):
                flat, bounds = shingle_sets(batch["text"][part], width)
                rows = batch.slice(part.start, part.stop - part.start)
                columns = (rows[c].to_pylist() for c in ("target", "chunk", "doc_id", "rest", "component"))
                for i, (target, chunk, *about) in enumerate(zip(*columns, strict=True)):
                    if key != (target, chunk):
                        links += close(held)
                        key, held = (target, chunk), []
                    if bounds[i] < bounds[i + 1]:
                        held.append((*about, flat[bounds[i]:bounds[i + 1]].copy()))
            yield batch_of(links)
        yield batch_of(close(held))
    return run


def _compare(texts: DataFrame, groups: DataFrame, width: int, percent: int) -> DataFrame:
    """Confirmed links among the documents that ``groups`` (target, chunk, doc_id, rest, component) puts together."""
    return (texts.join(groups, "doc_id").select("target", "chunk", "doc_id", "rest", "component", "text")
            .repartition("target", "chunk").sortWithinPartitions("target", "chunk")
            .mapInArrow(_links(width, percent), "a long, b long"))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by similar shingle sets.

    Words are runs without ASCII white space, lower-cased from A to Z; a set
    holds the distinct shingles of ``width`` words of the whole text.  Two
    documents are linked when their intersection is at least ``percent``
    hundredths of their union, and a group is all that links reach.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the least doc_id of
    the group) and ``kept`` (true for that document), one row per row of
    ``docs``.  Texts that are null or have no words are linked with nothing.
    Rows with one doc_id count as one document.  Rows without a doc_id are
    kept, in no group.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = checkpointed(rows.mapInArrow(
        _sketches(width), "doc_id long, n_shingles long, sum_a long, sum_b long, bands array<long>"))
    same = ["n_shingles", "sum_a", "sum_b"]
    full = sketches.where("n_shingles > 0 and doc_id is not null")
    first = full.groupBy(*same).agg(F.min("doc_id").alias("first"))
    member = checkpointed(full.select("doc_id", *same).join(first, same).select("doc_id", "first").distinct())
    # a document that stands for its copies; a doc_id with several texts may stand for some of them only
    standing = full.join(first.withColumnRenamed("first", "doc_id"), ["doc_id", *same], "left_semi")
    entries = standing.select("doc_id", "n_shingles", F.posexplode("bands").alias("band", "value")).distinct()
    buckets = entries.groupBy("band", "value").agg(F.min("doc_id").alias("target"), F.count("*").alias("n")).where("n > 1")
    placed = checkpointed(entries.join(buckets, ["band", "value"]).select("target", "doc_id", "n_shingles").distinct())
    sizes = placed.groupBy("target").agg(F.count("*").alias("docs"), F.sum("n_shingles").alias("shingles")).where("docs > 1")
    chunks = F.greatest(F.ceil(F.col("docs") / CHUNK_DOCS), F.ceil(F.col("shingles") / CHUNK_SHINGLES)).cast("int")
    dealt = placed.join(sizes.select("target", chunks.alias("chunks")), "target")
    everywhere = F.when(F.col("doc_id") == F.col("target"), F.sequence(F.lit(0), F.col("chunks") - 1)) \
        .otherwise(F.array(F.pmod(F.hash("doc_id"), F.col("chunks"))))
    groups = dealt.select("target", F.explode(everywhere).alias("chunk"), "doc_id",
                          F.lit(False).alias("rest"), F.lit(0).cast("long").alias("component"))
    links = checkpointed(_compare(rows, groups.distinct(), width, percent).distinct())
    copies = member.where("doc_id != first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    # documents with several texts connect the groups of each
    several = copies.groupBy("a").agg(F.count("*").alias("n")).where("n > 1").select("a")
    links = links.union(copies.join(several, "a", "left_semi"))
    component = checkpointed(connected_components(links))
    links = links.union(_across_chunks(rows, dealt.where("chunks > 1"), component, width, percent))
    component = connected_components(links)
    reached = member.groupBy("doc_id").agg(F.min("first").alias("first")).join(
        component.withColumnRenamed("node", "first"), "first", "left").select(
        "doc_id", F.coalesce("component", "first").alias("component"))
    return (sketches.select("doc_id", "n_shingles").join(reached, "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def _across_chunks(rows: DataFrame, dealt: DataFrame, component: DataFrame, width: int, percent: int) -> DataFrame:
    """Links that groups of several chunks still lack.

    In each such group, all documents outside its largest component so far
    are compared with every other chunk.
    """
    own = dealt.join(component.withColumnRenamed("node", "doc_id"), "doc_id", "left") \
        .withColumn("component", F.coalesce("component", "doc_id"))
    counts = own.groupBy("target", "component").agg(F.count("*").alias("n"))
    largest = counts.groupBy("target").agg(F.max_by("component", F.struct("n", "component")).alias("largest"),
                                           F.sum("n").alias("all"), F.max("n").alias("most")).where("all > most")
    mixed = own.join(largest, "target").withColumn("rest", F.col("component") != F.col("largest")) \
        .withColumn("rests", F.ceil((F.col("all") - F.col("most")) / CHUNK_DOCS).cast("int"))
    place = F.pmod(F.hash("doc_id"), F.col("chunks"))
    part = F.pmod(F.xxhash64("doc_id"), F.col("rests")).cast("int")
    per_rest = F.transform(F.sequence(F.lit(0), F.col("chunks") - 1), lambda c: part * F.col("chunks") + c)
    per_other = F.transform(F.sequence(F.lit(0), F.col("rests") - 1), lambda r: r * F.col("chunks") + place)
    groups = mixed.where("rest").select("target", "doc_id", "rest", "component", F.explode(per_rest).alias("chunk")).union(
        mixed.select("target", "doc_id", F.lit(False), "component", F.explode(per_other)))
    return _compare(rows, groups, width, percent).distinct()
