"""Genome seed index: k-mers with positions, without high-copy repeats."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helixframe.sources.alignments import tiles_with_overhang


def genome_kmers(tiles: DataFrame, k: int) -> DataFrame:
    """``(kmer, contig, pos)`` for every forward-strand window of only A, C, G, T.

    Each tile is extended by the first ``k - 1`` bases of the next tile, so
    windows crossing a tile border are counted once, by the tile they start
    in.  Positions are 0-based contig offsets.  Tiles are spread over tasks
    before the windows are cut, since a reference file is often a single
    input split.
    """
    ext = tiles_with_overhang(tiles, k - 1).repartition("contig", "start")
    ext_seq = F.col("ext")
    windows = F.transform(F.sequence(F.lit(1), F.length("seq")),
                          lambda i: ext_seq.substr(i, F.lit(k)))
    return (ext.select("contig", "start", F.posexplode(windows).alias("i", "kmer"))
            .select("kmer", "contig", (F.col("start") + F.col("i")).cast("long").alias("pos"))
            .filter((F.length("kmer") == k) & F.col("kmer").rlike("^[ACGT]+$")))


def build_seed_index(tiles: DataFrame, k: int = 21, max_hits: int = 8) -> DataFrame:
    """Occurrences of k-mers that occur at most ``max_hits`` times in the genome.

    Occurrences are counted by an aggregation (combined map-side, so a
    repeat with millions of copies costs one row per task), the rare k-mers
    are kept and joined back to their occurrences.  The occurrence table is
    persisted because both sides of that join read it.
    """
    occ = genome_kmers(tiles, k).persist(StorageLevel.MEMORY_AND_DISK)
    rare = (occ.groupBy("kmer").agg(F.count("*").cast("int").alias("hits"))
            .filter(F.col("hits") <= max_hits))
    return occ.join(rare, "kmer").select("kmer", "contig", "pos", "hits")
