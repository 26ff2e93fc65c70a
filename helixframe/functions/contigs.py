"""Contig naming and ordering.

Genome, gene annotation, bands, reads and variants come from sources that
disagree on the ``chr`` prefix.  Everything is joined on the normalised name.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Names that take a "chr" prefix: the numbered autosomes 1-22, then X, Y and MT.
PREFIXED_NAMES = [str(i) for i in range(1, 23)] + ["X", "Y", "MT"]

# Position of the named sex and mitochondrial contigs after the autosomes.
NAMED_CONTIG_RANK = {"chrX": 23, "chrY": 24, "chrMT": 25}
OTHER_CONTIG_RANK = 26
UNPLACED_RANK = 27


def normalize_contig(col: Column | str) -> Column:
    """``chr`` + name for 1-22, X, Y and MT (so MT gives chrMT); others unchanged.

    Case-sensitive and untrimmed: ``chr1`` and ``KI270728.1`` stay as they are.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isin(PREFIXED_NAMES), F.concat(F.lit("chr"), c)).otherwise(c)


def contig_rank(col: Column | str) -> Column:
    """Sort rank of a normalised contig name.

    chr1..chr22 in numeric order, then chrX, chrY, chrMT, then every other
    name (ordered by name as a second key), and '*' (no contig) last.
    """
    c = F.col(col) if isinstance(col, str) else col
    autosome = F.regexp_extract(c, r"^chr([1-9][0-9]?)$", 1)
    rank = (F.when(c == "*", F.lit(UNPLACED_RANK))
            .when((autosome != "") & (autosome.cast("int") <= 22), autosome.cast("int")))
    for name, value in NAMED_CONTIG_RANK.items():
        rank = rank.when(c == name, F.lit(value))
    return rank.otherwise(F.lit(OTHER_CONTIG_RANK))
