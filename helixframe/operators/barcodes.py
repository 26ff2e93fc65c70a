"""Cell calling from molecule totals per barcode."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def call_cells(counts: DataFrame, expected: int = 3000, quantile: float = 0.99,
               fraction: float = 0.1) -> DataFrame:
    """Separate cells from empty droplets per sample.

    Barcodes are ranked by total molecules (ties by barcode); the cut is
    ``fraction`` of the ``quantile`` (linear interpolation) of totals among
    the first ``expected`` ranks.  The ranking window holds one sample's
    barcode totals, one row per barcode rather than per molecule.
    """
    totals = counts.groupBy("sample", "barcode").agg(F.sum("umi_count").cast("long").alias("total"))
    ranked = totals.withColumn("rank", F.row_number().over(
        Window.partitionBy("sample").orderBy(F.col("total").desc(), F.col("barcode"))))
    cut = (ranked.filter(F.col("rank") <= expected).groupBy("sample")
           .agg(F.percentile("total", quantile).alias("q")))
    return (ranked.join(cut, "sample")
            .select("sample", "barcode", "total", F.col("rank").cast("int"),
                    (F.col("total") >= F.col("q") * F.lit(fraction)).alias("called")))
