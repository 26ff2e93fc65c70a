"""Best place in the genome of short reads, with substitutions and gaps, on both strands.

A read that differs from a stretch of the genome by e edits at most holds one
of its e + 1 segments unchanged.  The starts of the segments are looked up in
a table of the genome's k-mers by a join; each hit names a place where the
read may lie.  There it is aligned within the band that e gaps allow.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helixframe.operators.reads import COMPLEMENT, base_matrix
from helixframe.session import checkpointed, ship_package
from helixframe.sources.alignments import tiles_with_overhang

#: A read of n bases may have n // 20 edits.
BASES_PER_EDIT = 20
#: Lengths of seeds; a read takes the longest that its segments hold.
SEEDS = (16, 13, 10)
CODES = np.full(256, 4, np.uint8)
CODES[[ord(c) for c in "ACGT"]] = range(4)
# An alignment's cost is one number: edits, then gaps, then where it starts.
EDIT, GAP, START = 1 << 40, 1 << 32, (1 << 32) - 1
NEVER = 1 << 60
PLACES = "seq string, strand string, contig string, edits int, gaps int, start long, end long, low long, high long"


def seed_codes(rows: np.ndarray, k: int) -> np.ndarray:
    """A number for each window of k bases of each row of bases; -1 where a base isn't A, C, G or T."""
    codes = CODES[rows]
    n = max(codes.shape[1] - k + 1, 0)
    found, known = np.full((len(rows), n), k, np.int64), np.ones((len(rows), n), bool)
    for i in range(k):
        part = codes[:, i:i + n]
        found = (found << 2) | (part & 3)
        known &= part < 4
    return np.where(known, found, -1)


def _genome_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for contig, start, seq, ext in zip(*(batch[c].to_pylist() for c in ("contig", "start", "seq", "ext")), strict=True):
            bases = np.frombuffer(ext.encode("ascii", "replace"), np.uint8)[None]
            for k in SEEDS:
                codes = seed_codes(bases, k)[0, :len(seq)]
                at = np.flatnonzero(codes >= 0)
                yield pa.RecordBatch.from_arrays([pa.array(codes[at]), pa.array([contig] * len(at), pa.string()), pa.array(start + at)],
                                                 ["code", "contig", "pos"])


def _read_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        seqs = batch["seq"].to_pandas()
        for strand in "+-":
            lengths = seqs.str.len()
            for n in np.unique(lengths):
                own = seqs[lengths == n]
                parts = int(n) // BASES_PER_EDIT + 1
                k = next((k for k in SEEDS if k <= n // parts), None)
                if k is None:
                    continue
                rows = base_matrix(own)[0]
                if strand == "-":
                    rows = COMPLEMENT[rows[:, ::-1]]
                starts = np.arange(parts) * int(n) // parts
                codes = seed_codes(rows, k)[:, starts]
                row, which = np.nonzero(codes >= 0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own.iloc[row], pa.string()), pa.array([strand] * len(row), pa.string()),
                     pa.array(codes[row, which]), pa.array(starts[which])], ["seq", "strand", "code", "offset"])


def align(reads: np.ndarray, windows: np.ndarray, edits: int) -> np.ndarray:
    """Least costs of the reads within their windows, as rows (edits, gaps, start, end, least start, greatest start).

    All reads have one length, and windows reach ``edits`` bases beyond on
    both sides; 0 in a window is outside the genome.  Of equally good
    alignments the one that starts, then ends, first counts; the last two
    columns are the outermost starts of all with as few edits.
    """
    n, length = reads.shape
    width = 2 * edits + 1
    inside = windows != 0
    gap = np.array([EDIT + GAP, EDIT, EDIT])[:, None, None]
    first = np.arange(width)
    cost = np.stack([np.broadcast_to(c, (n, width)) for c in (first, first, START - first)]).astype(np.int64)
    cost[:, ~inside[:, :width]] = NEVER
    for i in range(length):
        seen = windows[:, i:i + width]
        step = np.where(seen == reads[:, i, None], 0, EDIT)
        fresh = np.where(seen != 0, cost + step, NEVER)
        fresh[:, :, :-1] = np.minimum(fresh[:, :, :-1], cost[:, :, 1:] + gap)
        for b in range(1, width):
            skipped = np.where(seen[:, b] != 0, fresh[:, :, b - 1] + gap[:, :, 0], NEVER)
            fresh[:, :, b] = np.minimum(fresh[:, :, b], skipped)
        cost = fresh
    best = cost.argmin(axis=2)
    least = np.take_along_axis(cost, best[:, :, None], 2)[:, :, 0]
    return np.stack([least[0] // EDIT, least[0] % EDIT // GAP, least[0] & START, length + best[0],
                     least[1] & START, START - (least[2] & START)], axis=1)


def _align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = {"string": pa.string(), "int": pa.int32(), "long": pa.int64()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (c.split(" ") for c in PLACES.split(", "))])
    for batch in batches:
        frame = batch.to_pandas()
        frame["n"] = frame["seq"].str.len()
        for n, part in frame.groupby("n"):
            n, edits = int(n), int(n) // BASES_PER_EDIT
            reads = base_matrix(part["seq"])[0]
            back = (part["strand"] == "-").to_numpy()
            reads = np.where(back[:, None], COMPLEMENT[reads[:, ::-1]], reads)
            reads[CODES[reads] == 4] = 1  # any other letter matches nothing
            windows = np.zeros((len(part), n + 2 * edits), np.uint8)
            for row, (text, skip) in enumerate(zip(part["window"], part["skip"], strict=True)):
                bases = np.frombuffer(text.encode("ascii", "replace"), np.uint8)[:windows.shape[1] - skip]
                windows[row, skip:skip + len(bases)] = bases
            found = align(reads, windows, edits)
            fits = found[:, 0] <= edits
            origin = (part["diagonal"].to_numpy() - edits)[fits]
            found, part = found[fits], part[fits]
            out = pd.DataFrame({"seq": part["seq"], "strand": part["strand"], "contig": part["contig"],
                                "edits": found[:, 0].astype(np.int32), "gaps": found[:, 1].astype(np.int32)})
            for k, name in enumerate(("start", "end", "low", "high")):
                out[name] = origin + found[:, k + 2]
            yield pa.RecordBatch.from_pandas(out, schema, preserve_index=False)


def map_reads(reads: DataFrame, tiles: DataFrame, tile_bases: int = 5000) -> DataFrame:
    """Best place of every distinct ``seq`` of ``reads`` that has one.

    ``tiles`` holds the genome as (``contig``, ``start``, ``seq``), each tile
    but a contig's last ``tile_bases`` long.  A read of n bases is mapped
    where it needs n // 20 edits at most; reads of under 10 bases never are.
    Of several places the one with the fewest edits counts, then the fewest
    inserted and deleted bases, then the first by contig, start, end and
    strand.  ``unique`` is false if a place with equally few edits lies on
    another contig or strand, or starts more than 10 bases away.  Returns
    ``seq, contig, start, end, strand, edits, unique``.
    """
    ship_package(reads.sparkSession)
    longest = reads.agg(F.max(F.length("seq"))).first()[0] or 0
    ext = checkpointed(tiles_with_overhang(tiles, min(longest + 2 * (longest // BASES_PER_EDIT) + 1, tile_bases))
                       .repartition("contig", "start"))
    genome = ext.mapInArrow(_genome_seeds, "code long, contig string, pos long")
    seeds = reads.where("seq is not null").select("seq").distinct().mapInArrow(
        _read_seeds, "seq string, strand string, code long, offset long")
    edits = F.floor(F.length("seq") / BASES_PER_EDIT)
    # reads and genome unpack to far more than Spark guesses from their inputs: none may go whole through the driver
    hits = (seeds.join(genome.hint("merge"), "code").select("seq", "strand", "contig", (F.col("pos") - F.col("offset")).alias("diagonal"))
            .distinct().withColumn("origin", F.col("diagonal") - edits))
    begin = F.greatest("origin", F.lit(0))
    placed = hits.withColumns({"begin": begin, "tile": F.floor(begin / tile_bases) * tile_bases})
    windows = placed.join(ext.select("contig", F.col("start").alias("tile"), "ext").hint("merge"), ["contig", "tile"]).select(
        "seq", "strand", "contig", "diagonal", (F.col("begin") - F.col("origin")).alias("skip"),
        F.substring("ext", (F.col("begin") - F.col("tile") + 1).cast("int"), (F.length("seq") + 2 * edits).cast("int")).alias("window"))
    places = windows.mapInArrow(_align, PLACES)
    side = F.struct("contig", "strand")
    level = places.groupBy("seq", "edits").agg(
        F.min(F.struct("gaps", "contig", "start", "end", "strand")).alias("place"), F.min("low").alias("low"),
        F.max("high").alias("high"), F.min(side).alias("side"), F.max(side).alias("other"))
    best = level.groupBy("seq").agg(F.min(F.struct("edits", "place", "low", "high", "side", "other")).alias("b"))
    near = (F.col("b.low") >= F.col("b.place.start") - 10) & (F.col("b.high") <= F.col("b.place.start") + 10)
    return best.select("seq", "b.place.contig", "b.place.start", "b.place.end", "b.place.strand", "b.edits",
                       ((F.col("b.side") == F.col("b.other")) & near).alias("unique"))
