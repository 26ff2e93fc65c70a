"""From single-cell reads to molecules: the gene of each read, and tags that stand for one molecule."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helixframe.operators.intervals import overlap_join

MAX_MISMATCHES = 5


def _mismatches(a: F.Column, b: F.Column) -> F.Column:
    return F.size(F.filter(F.zip_with(F.split(a, ""), F.split(b, ""), lambda x, y: ~x.eqNullSafe(y)), lambda apart: apart))


def _one_gene(hits: DataFrame, reads: DataFrame, key: list[str]) -> DataFrame:
    """The reads with ``n_genes`` they fit and, where that is one, ``gene_id``."""
    found = hits.groupBy(*key).agg(F.min("gene_id").alias("gene_id"), F.max("gene_id").alias("other"),
                                   F.count("*").alias("n_hits"))
    one = F.col("gene_id") == F.col("other")
    return reads.join(found, key, "left").withColumn(
        "n_genes", F.when(F.col("n_hits").isNull(), 0).when(F.col("gene_id").isNull(), 0).when(one, 1).otherwise(2)
    ).withColumn("gene_id", F.when(one, F.col("gene_id"))).drop("other")


def assign_probes(reads: DataFrame, probes: DataFrame, max_mismatches: int = MAX_MISMATCHES) -> DataFrame:
    """Find each cDNA read's panel probe, and through it its gene.

    A read fits a probe that lies whole within it, with one half unchanged
    and the other at most ``max_mismatches`` substitutions away.  ``reads``
    holds ``run_file``, ``record`` and ``seq``.  Adds ``status``: 'assigned'
    when all fitting probes that count are of one gene, 'ambiguous' when they
    are of several, 'excluded' when only probes fit that the panel leaves out,
    'no_probe' otherwise; and ``gene_id``, null unless assigned.  All probes
    have one even length.
    """
    key = ["run_file", "record"]
    width = probes.agg(F.max(F.length("probe_seq"))).first()[0] or 2
    half = width // 2
    left, right = F.substring("probe_seq", 1, half), F.substring("probe_seq", half + 1, width - half)
    halves = probes.select("gene_id", "included", F.inline(F.array(
        F.struct(left.alias("part"), right.alias("rest"), F.lit(half).alias("shift")),
        F.struct(right.alias("part"), left.alias("rest"), F.lit(-half).alias("shift")))))
    starts = F.sequence(F.lit(1), F.length("seq") - half + 1)
    windows = reads.where(F.length("seq") >= width).select(*key, "seq", F.explode(starts).alias("at")).withColumn(
        "part", F.substring("seq", F.col("at"), F.lit(half)))
    begin = F.col("at") + F.col("shift")
    inside = (begin >= 1) & (begin + half - 1 <= F.length("seq"))
    hits = windows.join(halves, "part").where(inside).where(
        _mismatches(F.substring("seq", begin, F.lit(half)), F.col("rest")) <= max_mismatches)
    counted = hits.select(*key, F.when(F.col("included"), F.col("gene_id")).alias("gene_id"))
    status = (F.when(F.col("n_genes") == 1, "assigned").when(F.col("n_genes") > 1, "ambiguous")
              .when(F.col("n_hits") > 0, "excluded").otherwise("no_probe"))
    return _one_gene(counted, reads, key).withColumn("status", status).drop("seq", "n_genes", "n_hits")


def assign_genes(placed: DataFrame, genes: DataFrame) -> DataFrame:
    """Find the one gene that each placed read overlaps.

    ``placed`` holds ``run_file``, ``record`` and the read's place (``contig``,
    ``start``, ``end``, null without one) and whether it is ``unique``;
    ``genes`` the ``gene_id``, ``contig``, ``start`` and ``end`` of whole
    genes, introns included.  Strands are ignored.  Adds ``status`` (the first
    that holds of 'unmapped', 'multimapped', 'intergenic', 'ambiguous',
    'assigned') and ``gene_id``, null unless assigned.
    """
    key = ["run_file", "record"]
    wanted = placed.where("unique").select(*key, "contig", "start", "end")
    spans = genes.select("gene_id", "contig", F.col("start").alias("r_start"), F.col("end").alias("r_end"))
    found = _one_gene(overlap_join(wanted, spans).select(*key, "gene_id"), placed, key)
    status = (F.when(F.col("contig").isNull(), "unmapped").when(~F.col("unique"), "multimapped")
              .when(F.col("n_genes") == 0, "intergenic").when(F.col("n_genes") > 1, "ambiguous").otherwise("assigned"))
    return found.withColumn("status", status).drop("n_genes", "n_hits")


def count_molecules(tagged: DataFrame) -> DataFrame:
    """Molecules and reads per sample, barcode and gene.

    ``tagged`` has a row for each read with its ``sample``, ``barcode``,
    ``gene_id`` and molecule tag ``umi``; tags of other letters than A, C, G
    and T are left out.  A tag with one substitution against a tag of the
    same cell and gene that more reads have is a reading error of that one.
    Such tags share all letters but one, so they meet in a group for that
    place; no pairs of tags are made.
    """
    cell_gene = ["sample", "barcode", "gene_id"]
    support = (tagged.where(F.col("umi").rlike("^[ACGT]+$")).groupBy(*cell_gene, "umi")
               .agg(F.count("*").alias("reads")))
    places = F.sequence(F.lit(1), F.length("umi"))
    masked = support.select(*cell_gene, "umi", "reads", F.explode(places).alias("i")).withColumn(
        "mask", F.overlay("umi", F.lit("_"), F.col("i"), F.lit(1)))
    best = masked.groupBy(*cell_gene, "mask").agg(F.max("reads").alias("most"), F.min("reads").alias("least"),
                                                  F.collect_list(F.struct("umi", "reads")).alias("tags"))
    # four letters at one place: a group has four tags at most
    errors = (best.where("most > least").select(*cell_gene, "most", F.inline("tags")).where("reads < most")
              .select(*cell_gene, "umi").distinct().withColumn("error", F.lit(True)))
    return (support.join(errors, [*cell_gene, "umi"], "left").groupBy(*cell_gene)
            .agg(F.count_if(F.col("error").isNull()).alias("umi_count"), F.sum("reads").alias("reads")))
