"""Structural variants from clusters of discordant read pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from helixframe.functions.contigs import normalize_contig
from helixframe.sources.alignments import (DUPLICATE, MATE_REVERSE, MATE_UNMAPPED, PAIRED, READ1, REVERSE,
                                           SECONDARY, SUPPLEMENTARY, UNMAPPED, has, lacks)


def discordant_pairs(aln: DataFrame, mad_factor: float = 5.0) -> DataFrame:
    """First mates of mapped pairs that are discordant, with a type by orientation.

    The insert-size limit per sample is ``median + mad_factor * MAD`` of
    |tlen| over the sample's pairs on one contig (exact medians, combined
    per task).  Same-contig pairs beyond it are deletions when the leftmost
    read is forward and its mate reverse, duplications when the orientation
    is reversed, inversions when both point the same way; pairs across
    contigs are translocations.
    """
    first = (aln.filter(has(PAIRED | READ1) & lacks(UNMAPPED | MATE_UNMAPPED | SECONDARY | SUPPLEMENTARY
                                                   | DUPLICATE))
             .withColumn("mate_contig", F.when(F.col("rnext") == "=", F.col("contig"))
                         .otherwise(normalize_contig("rnext"))))
    same = first.filter(F.col("mate_contig") == F.col("contig")).withColumn("size", F.abs("tlen"))
    med = same.groupBy("sample").agg(F.median("size").alias("med"))
    mad = (same.join(med, "sample").groupBy("sample")
           .agg(F.median(F.abs(F.col("size") - F.col("med"))).alias("mad")))
    limits = med.join(mad, "sample").select("sample", (F.col("med") + F.lit(mad_factor) * F.col("mad")).alias("limit"),
                                            "med")
    left_fwd = F.when(F.col("pos") <= F.col("pnext"), ~has(REVERSE)).otherwise(~has(MATE_REVERSE))
    right_rev = F.when(F.col("pos") <= F.col("pnext"), has(MATE_REVERSE)).otherwise(has(REVERSE))
    typed = (first.join(limits, "sample")
             .withColumn("sv_type",
                         F.when(F.col("mate_contig") != F.col("contig"), F.lit("translocation"))
                         .when(has(REVERSE) == has(MATE_REVERSE), F.lit("inversion"))
                         .when(F.abs("tlen") <= F.col("limit"), F.lit(None))
                         .when(left_fwd & right_rev, F.lit("deletion"))
                         .otherwise(F.lit("duplication")))
             .filter(F.col("sv_type").isNotNull()))
    return typed.select("sample", "qname", "sv_type", "contig", "mate_contig",
                        F.least("pos", "pnext").alias("left"), F.greatest("pos", "pnext").alias("right"), "med")


def call_structural(aln: DataFrame, min_support: int = 3, mad_factor: float = 5.0) -> DataFrame:
    """Clusters of discordant pairs supporting one event.

    Pairs of one sample, type and contig pair are ordered by their left
    end; a new cluster starts where the gap to the previous left end is
    larger than the sample's median insert size (``lag`` and a running
    sum).  The window holds only discordant pairs of one contig, a small
    fraction of the reads.  Events need ``min_support`` pairs.
    """
    d = discordant_pairs(aln, mad_factor)
    key = ["sample", "sv_type", "contig", "mate_contig"]
    w = Window.partitionBy(*key).orderBy("left", "qname")
    clustered = (d.withColumn("gap", F.col("left") - F.lag("left").over(w))
                 .withColumn("new", F.when(F.col("gap").isNull() | (F.col("gap") > F.col("med")), 1).otherwise(0))
                 .withColumn("cluster", F.sum("new").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    return (clustered.groupBy(*key, "cluster")
            .agg(F.count("*").alias("support"), F.max("left").alias("start"), F.min("right").alias("end"))
            .filter(F.col("support") >= min_support)
            .select("sample", "sv_type", "contig", F.col("start").cast("long"), "mate_contig",
                    F.col("end").cast("long"), F.col("support").cast("long")))
