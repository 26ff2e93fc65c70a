"""Jobs that place reads in the genome, or on the probes of a panel, and count molecules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helixframe.functions.contigs import normalize_contig
from helixframe.operators import molecules as mol
from helixframe.operators.barcodes import call_cells
from helixframe.operators.mapping import map_reads
from helixframe.operators.reads import correct_barcodes, mates, split_barcode_umi
from helixframe.plans.reads import records, trimmed_pairs
from helixframe.session import checkpointed, job_dir, rewritten
from helixframe.sources.genes import gene_lines
from helixframe.sources.tables import read_back, read_table

#: Bases of a first mate that holds a cell barcode and a molecule tag alone.
BARCODE_READ = 28


def genome(spark: SparkSession, data_dir: str) -> DataFrame:
    """The genome's tiles under normalised contig names."""
    return read_table(spark, data_dir, "genome_tiles").withColumn("contig", normalize_contig("contig"))


def map_genome_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best place of both trimmed mates of every kept whole-genome pair."""
    pairs = records(spark, data_dir).where(F.length("r1.seq") != BARCODE_READ)
    # written before they are filtered: Spark would otherwise trim once more for the filter
    trimmed = rewritten(trimmed_pairs(pairs).select("run_file", "record", "r1", "r2", "reason"), job_dir(spark, "trimmed_pairs"))
    reads = mates(trimmed.where("reason is null"), "run_file", "record").select("run_file", "record", "mate", "seq")
    return reads.join(map_reads(reads, genome(spark, data_dir)), "seq", "left").select(
        "run_file", "record", "mate", "contig", "start", "end", "strand", "edits", "unique")


def cdna_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Untrimmed second mates of the pairs whose first mate is a barcode: ``sample, run_file, record, seq``."""
    return records(spark, data_dir).where(F.length("r1.seq") == BARCODE_READ).select(
        "sample", "run_file", "record", F.col("r2.seq").alias("seq"))


def assign_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel probe and gene of every cDNA read."""
    return mol.assign_probes(cdna_reads(spark, data_dir), read_table(spark, data_dir, "probes")).select(
        "sample", "run_file", "record", "status", "gene_id")


def assign_cdna_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gene of every cDNA read by its place in the genome."""
    reads = checkpointed(cdna_reads(spark, data_dir))
    genes = gene_lines(read_table(spark, data_dir, "gene_models")).select(
        "gene_id", normalize_contig("seqname").alias("contig"), (F.col("start") - 1).alias("start"), "end")
    placed = checkpointed(reads.join(map_reads(reads, genome(spark, data_dir)), "seq", "left"))
    return mol.assign_genes(placed, genes).select("sample", "run_file", "record", "status", "gene_id")


def _called_counts(spark: SparkSession, data_dir: str, assigned: DataFrame, path: str) -> DataFrame:
    """Molecule counts of called cells, which are written apart from those of other barcodes, per sample."""
    barcodes = correct_barcodes(split_barcode_umi(records(spark, data_dir))).where("barcode is not null").select(
        "run_file", "record", "barcode", "umi")
    tagged = assigned.where("status = 'assigned'").join(barcodes, ["run_file", "record"])
    counts = checkpointed(mol.count_molecules(tagged))
    called = call_cells(counts).select("sample", "barcode", "called")
    marked = counts.join(called, ["sample", "barcode"])
    marked.write.partitionBy("called", "sample").parquet(path)
    return read_back(spark, path, marked).where("called").select(
        "sample", "barcode", "gene_id", "umi_count", "reads")


def count_panel_molecules(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole fixed-panel job: molecules per called cell and gene, by probes.

    The counts are written below ``out_dir`` in folders by ``called`` and
    ``sample``, so those of barcodes that aren't cells stay apart.
    """
    path = f"{(out_dir or job_dir(spark, 'panel_counts')).rstrip('/')}/counts"
    return _called_counts(spark, data_dir, assign_probes(spark, data_dir), path)


def transcript_counting_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole 3' job: molecules by place in the genome, written as for a panel, and figures for each sample."""
    path = f"{(out_dir or job_dir(spark, 'transcript_counts')).rstrip('/')}/counts"
    assigned = checkpointed(assign_cdna_reads(spark, data_dir))
    cells = _called_counts(spark, data_dir, assigned, path).groupBy("sample", "barcode").agg(
        F.sum("reads").alias("reads"), F.sum("umi_count").alias("molecules"), F.count_if(F.col("umi_count") > 0).alias("genes"))
    per_sample = cells.groupBy("sample").agg(
        F.count("*").alias("cells"), F.sum("reads").alias("cell_reads"), F.sum("molecules").alias("molecules"),
        F.median("molecules").alias("median_molecules"), F.median("genes").alias("median_genes"))
    barcodes = correct_barcodes(split_barcode_umi(records(spark, data_dir))).select("run_file", "record", "barcode")
    reads = assigned.join(barcodes, ["run_file", "record"]).groupBy("sample").agg(
        F.count("*").alias("reads"), F.count("barcode").alias("valid_barcodes"),
        F.count_if(F.col("status") != "unmapped").alias("mapped"), F.count_if(F.col("status") == "assigned").alias("assigned"))
    none = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("cells", "cell_reads", "molecules")]
    return reads.join(per_sample, "sample", "left").select(
        "sample", "reads", "valid_barcodes", "mapped", "assigned", *none, "median_molecules", "median_genes",
        F.when(F.col("cell_reads") > 0, 1 - F.col("molecules") / F.col("cell_reads")).alias("saturation"))
