"""Gene annotation (GTF lines) as tables.

The gene model is reference data of fixed size (tens of thousands of
genes), so joins against it are broadcast by the optimizer's size check;
nothing here assumes that, it only keeps the tables narrow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helixframe.functions.contigs import contig_rank, normalize_contig
from helixframe.functions.names import gtf_attribute

# Flag families of quality-control gene sets, matched case-sensitively:
# mitochondrial names start with "MT-", ribosomal with "RPS" or "RPL", and
# haemoglobin names are "HB" followed by a character other than "(", "P", ")".
MT_PREFIX = "MT-"
RIBO_PREFIXES = ("RPS", "RPL")
HB_PATTERN = r"^HB[^(P)]"


def gene_lines(gene_models: DataFrame) -> DataFrame:
    """GTF rows of feature ``gene`` with parsed ids, names and biotype."""
    return (gene_models.filter(F.col("feature") == "gene")
            .select(F.col("seqname"), F.col("start"), F.col("end"), F.col("strand"),
                    gtf_attribute("attributes", "gene_id").alias("gene_id"),
                    gtf_attribute("attributes", "gene_name").alias("gene_name"),
                    gtf_attribute("attributes", "gene_biotype").alias("gene_biotype")))


def gene_lookup(gene_models: DataFrame) -> DataFrame:
    """One row per gene_id: its name (first line by seqname, start) and biotype."""
    order = F.struct("seqname", "start", "gene_name")
    return (gene_lines(gene_models).filter(F.col("gene_id").isNotNull())
            .groupBy("gene_id")
            .agg(F.min_by("gene_name", order).alias("gene_name"),
                 F.min_by("gene_biotype", order).alias("gene_biotype")))


def flag_genes(gene_models: DataFrame, mt_prefix: str = MT_PREFIX,
               ribo_prefixes: tuple[str, ...] = RIBO_PREFIXES,
               hb_pattern: str = HB_PATTERN) -> DataFrame:
    """Mitochondrial, ribosomal and haemoglobin flags per gene_id.

    A null name gives false for all three flags.
    """
    name = F.col("gene_name")
    ribo = F.lit(False)
    for prefix in ribo_prefixes:
        ribo = ribo | name.startswith(prefix)
    return gene_lookup(gene_models).select(
        "gene_id", "gene_name",
        F.coalesce(name.startswith(mt_prefix), F.lit(False)).alias("mt"),
        F.coalesce(ribo, F.lit(False)).alias("ribo"),
        F.coalesce(name.rlike(hb_pattern), F.lit(False)).alias("hb"))


def map_gene_ids(gene_ids: DataFrame, gene_models: DataFrame) -> DataFrame:
    """Attach gene names to the distinct gene ids of ``gene_ids``.

    Genes without a match are kept with a null name.  ``known`` says the id
    is in the gene model; ``name_unique`` that its name belongs to exactly
    one gene id there (null when there is no name).
    """
    lookup = gene_lookup(gene_models)
    name_ids = (lookup.filter(F.col("gene_name").isNotNull())
                .groupBy("gene_name").agg(F.count("*").alias("ids_with_name")))
    ids = gene_ids.select("gene_id").distinct()
    return (ids.join(lookup.select("gene_id", "gene_name", F.lit(True).alias("known")),
                     "gene_id", "left")
            .join(name_ids, "gene_name", "left")
            .select("gene_id", "gene_name",
                    F.coalesce("known", F.lit(False)).alias("known"),
                    F.when(F.col("gene_name").isNotNull(),
                           F.col("ids_with_name") == 1).alias("name_unique")))


def gene_positions(gene_models: DataFrame) -> DataFrame:
    """One 0-based, half-open position per gene name.

    Only gene lines that carry a name take part.  When a name has several
    genes the winner is the lowest by contig order, then start, then id.
    """
    genes = (gene_lines(gene_models).filter(F.col("gene_name").isNotNull())
             .withColumn("contig", normalize_contig("seqname"))
             .withColumn("rank", contig_rank("contig")))
    order = F.struct("rank", "contig", "start", "gene_id")
    return (genes.groupBy("gene_name")
            .agg(F.min_by(F.struct("gene_id", "contig", "start", "end"), order).alias("w"))
            .select("gene_name", "w.gene_id", "w.contig",
                    (F.col("w.start") - 1).alias("start"), F.col("w.end").alias("end")))


def exon_lines(gene_models: DataFrame) -> DataFrame:
    """GTF exon rows with normalised contig and gene/transcript ids (1-based, inclusive)."""
    return (gene_models.filter(F.col("feature") == "exon")
            .select(normalize_contig("seqname").alias("contig"), "start", "end", "strand",
                    gtf_attribute("attributes", "gene_id").alias("gene_id"),
                    gtf_attribute("attributes", "transcript_id").alias("transcript_id")))
