"""Molecule count matrices in long form.

A count matrix is ``(cell_id, sample, barcode, gene_id, umi_count)`` with
one row per non-zero entry: an absent row means zero.  Entries are
hash-partitioned by ``cell_id`` once, here; every per-cell aggregation
downstream (QC metrics, normalisation, size factors) then runs without
another shuffle, because a partitioning on ``cell_id`` satisfies any
grouping that includes it.  A cell holds at most one row per gene, so the
partitioning cannot be skewed by a large sample.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helixframe.functions.names import cell_id

#: Rows of the raw table that one task cleans.  Their text packs so well that sizes in bytes would put many millions in one.
ROWS_PER_TASK = 250_000


def clean_counts(umi_counts: DataFrame) -> DataFrame:
    """Deduplicated non-zero entries keyed by cell and gene.

    Rows equal in (sample, barcode, gene_id) are one entry; entries with
    count 0 are dropped.  Spike-in and other ids absent from the gene
    model are kept, as are pooled libraries.  The number of tasks grows with
    the rows, so that each needs the same memory at any size.  Where more than
    one is needed, there are at least as many as a shuffle has by default:
    with fewer, Spark deals the entries anew before a join, and by their
    packed bytes, which again puts millions in one task.
    """
    spark = umi_counts.sparkSession
    tasks, least = -(-umi_counts.count() // ROWS_PER_TASK), spark.sparkContext.defaultParallelism
    if tasks > 1:
        least = max(least, int(spark.conf.get("spark.sql.shuffle.partitions")))
    tasks = max(least, tasks)
    entries = (umi_counts
               .select("sample", "barcode", "gene_id", "umi_count")
               .filter(F.col("umi_count") != 0)
               .withColumn("cell_id", cell_id("sample", "barcode"))
               .repartition(tasks, "cell_id"))
    return (entries.groupBy("cell_id", "sample", "barcode", "gene_id")
            .agg(F.max("umi_count").alias("umi_count")))


def cells_of(entries: DataFrame) -> DataFrame:
    """The cell table ``(cell_id, sample, barcode)`` of a count table."""
    return entries.select("cell_id", "sample", "barcode").distinct()


def missing_gene_ids(entries: DataFrame, genes: DataFrame) -> DataFrame:
    """Gene ids of the counts absent from the gene model, with their entries."""
    return (entries.join(genes.select("gene_id"), "gene_id", "left_anti")
            .groupBy("gene_id").agg(F.count("*").alias("entries"),
                                    F.sum("umi_count").alias("umi_count")))
