"""Normalisation of count tables and group-level sums."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_scalar(df: DataFrame, scalar: DataFrame) -> DataFrame:
    """Attach the columns of a one-row table (a global aggregate) to every row.

    The one-row side is broadcast: a global aggregation returns exactly one
    row, so its size is bounded whatever the input size.
    """
    return df.crossJoin(F.broadcast(scalar))


def normalize_log1p(entries: DataFrame, target: float = 1e4) -> DataFrame:
    """``logx = ln(1 + count * target / cell_total)`` per entry.

    Totals run over all genes of the cell.  The window is partitioned by
    ``cell_id``, the partitioning the count table already has.
    """
    total = F.sum("umi_count").over(Window.partitionBy("cell_id"))
    return entries.withColumn("logx", F.log1p(F.col("umi_count") * F.lit(float(target)) / total))


def cell_totals(entries: DataFrame) -> DataFrame:
    return entries.groupBy("cell_id").agg(F.sum("umi_count").alias("cell_total"))


def size_factors(totals: DataFrame, column: str = "cell_total") -> DataFrame:
    """``size_factor = total / mean(total)`` over all rows of ``totals``."""
    mean = totals.agg(F.avg(column).alias("__mean"))
    return (with_scalar(totals, mean)
            .withColumn("size_factor", F.col(column) / F.col("__mean")).drop("__mean"))


def log_norm_counts(entries: DataFrame) -> DataFrame:
    """``logcounts = log2(1 + count / size_factor)`` with library-size factors.

    Unlike :func:`normalize_log1p` the factor is the cell total divided by
    the mean cell total, and the log is base 2.
    """
    sf = size_factors(cell_totals(entries)).select("cell_id", "size_factor")
    return (entries.join(sf, "cell_id")
            .withColumn("logcounts", F.log2(F.lit(1.0) + F.col("umi_count") / F.col("size_factor"))))


def pseudobulk(entries: DataFrame, cells: DataFrame, group: str = "celltype") -> DataFrame:
    """Per sample, group value and gene: cells, total, detected and mean count.

    ``cells`` gives each cell its group (null is its own group).  The sum
    is partially aggregated before the shuffle, so a large sample or group
    sends one row per partition and gene, not its raw entries.
    """
    groups = cells.select("cell_id", "sample", group)
    sizes = groups.groupBy("sample", group).agg(F.count("*").alias("cells"))
    sums = (entries.select("cell_id", "gene_id", "umi_count")
            .join(groups, "cell_id")
            .groupBy("sample", group, "gene_id")
            .agg(F.sum("umi_count").alias("total_counts"),
                 F.count_if(F.col("umi_count") > 0).alias("detected")))
    cond = (sums["sample"] == sizes["sample"]) & sums[group].eqNullSafe(sizes[group])
    return (sums.join(sizes, cond)
            .select(sums["sample"], sums[group], "gene_id", F.col("cells").cast("long"),
                    F.col("total_counts").cast("long"), F.col("detected").cast("long"),
                    (F.col("total_counts") / F.col("cells")).alias("mean_count")))
