"""Single-cell quality control: per-cell and per-gene metrics, MAD outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helixframe.session import checkpointed

TOP_GENES = 20
FLAGS = ("mt", "ribo", "hb")


def cell_qc_metrics(entries: DataFrame, flags: DataFrame, top: int = TOP_GENES) -> DataFrame:
    """Per-cell totals, detected genes, their log1p, flagged shares and top-gene share.

    ``entries`` is a count table (absent = 0) partitioned by ``cell_id``;
    ``flags`` has ``gene_id`` and boolean ``mt``, ``ribo``, ``hb``.  Genes
    absent from ``flags`` are unflagged.  Percentages run 0-100.  The top
    share keeps only the ``top`` largest counts of a cell, a list bounded by
    the number of genes.
    """
    x = F.col("umi_count")
    joined = entries.join(flags.select("gene_id", *FLAGS), "gene_id", "left")
    aggs = [F.sum(x).alias("total_counts"),
            F.count_if(x > 0).alias("n_genes_by_counts")]
    for flag in FLAGS:
        aggs.append(F.coalesce(F.sum(F.when(F.col(flag), x)), F.lit(0))
                    .cast("long").alias(f"total_counts_{flag}"))
    aggs.append(F.slice(F.sort_array(F.collect_list(x), asc=False), 1, top).alias("top_counts"))
    per_cell = joined.groupBy("cell_id", "sample", "barcode").agg(*aggs)
    top_sum = F.aggregate("top_counts", F.lit(0).cast("long"), lambda a, v: a + v)
    total = F.col("total_counts")
    cols = [F.col("cell_id"), F.col("sample"), F.col("barcode"),
            total.cast("long").alias("total_counts"),
            F.col("n_genes_by_counts").cast("long").alias("n_genes_by_counts"),
            F.log1p(total).alias("log1p_total_counts"),
            F.log1p("n_genes_by_counts").alias("log1p_n_genes_by_counts")]
    cols += [F.col(f"total_counts_{f}") for f in FLAGS]
    cols += [(F.lit(100.0) * F.try_divide(F.col(f"total_counts_{f}"), total)).alias(f"pct_counts_{f}")
             for f in FLAGS]
    cols.append((F.lit(100.0) * F.try_divide(top_sum, total)).alias(f"pct_counts_in_top_{top}_genes"))
    return per_cell.select(*cols)


def gene_qc_metrics(entries: DataFrame) -> DataFrame:
    """Per sample and gene: cells expressing, total, mean and dropout percentage.

    The denominator is the sample's number of cells, because absent entries
    are zeros.  The per-sample cell count is a small table joined back.
    """
    n_cells = entries.groupBy("sample").agg(F.countDistinct("barcode").alias("n_cells"))
    per_gene = (entries.groupBy("sample", "gene_id")
                .agg(F.count_if(F.col("umi_count") > 0).alias("n_cells_by_counts"),
                     F.sum("umi_count").alias("total_counts")))
    return (per_gene.join(n_cells, "sample")
            .select("sample", "gene_id",
                    F.col("n_cells_by_counts").cast("long"),
                    F.col("total_counts").cast("long"),
                    (F.col("total_counts") / F.col("n_cells")).alias("mean_counts"),
                    (F.lit(100.0) * (F.lit(1.0) - F.col("n_cells_by_counts") / F.col("n_cells")))
                    .alias("pct_dropout_by_counts")))


def median_and_mad(df: DataFrame, cols: list[str], by: list[str]) -> DataFrame:
    """Exact median and unscaled MAD of ``cols`` within each ``by`` group.

    Two exact ``median`` aggregations.  Each is partially aggregated before
    the shuffle, so a large group does not gather its raw rows in one task;
    the per-group state is a map of distinct values.
    """
    meds = df.groupBy(*by).agg(*[F.median(c).alias(f"{c}__med") for c in cols])
    dev = df.join(meds, by)
    mads = dev.groupBy(*by).agg(
        *[F.median(F.abs(F.col(c) - F.col(f"{c}__med"))).alias(f"{c}__mad") for c in cols])
    return meds.join(mads, by)


def is_mad_outlier(x: str, k: float) -> F.Column:
    """Strictly outside ``median ± k·MAD``; with MAD 0 any value off the median is one."""
    med, mad = F.col(f"{x}__med"), F.col(f"{x}__mad")
    return (F.col(x) < med - F.lit(k) * mad) | (F.col(x) > med + F.lit(k) * mad)


def filter_cells_mad(qc: DataFrame, k: float = 5, max_mt: float = 10,
                     by: str = "sample") -> DataFrame:
    """Flag per-sample MAD outliers among cells.

    ``outlier``: log total, log detected genes or top-20 share beyond k MADs.
    ``mt_outlier``: mitochondrial share beyond k-2 MADs or above ``max_mt``.
    ``kept``: neither.

    The metrics, one row per cell, are written once: medians, deviations and
    flags read them, and each would otherwise clean and sum all counts anew.
    """
    qc = checkpointed(qc)
    general = ["log1p_total_counts", "log1p_n_genes_by_counts", f"pct_counts_in_top_{TOP_GENES}_genes"]
    metrics = general + ["pct_counts_mt"]
    stats = median_and_mad(qc.select(by, *metrics), metrics, [by])
    outlier = is_mad_outlier(general[0], k)
    for m in general[1:]:
        outlier = outlier | is_mad_outlier(m, k)
    mt_outlier = is_mad_outlier("pct_counts_mt", k - 2) | (F.col("pct_counts_mt") > F.lit(max_mt))
    decided = qc.join(stats, by)
    return (decided
            .withColumn("outlier", F.coalesce(outlier, F.lit(False)))
            .withColumn("mt_outlier", F.coalesce(mt_outlier, F.lit(False)))
            .withColumn("kept", ~(F.col("outlier") | F.col("mt_outlier")))
            .drop(*[c for c in decided.columns if "__" in c]))
