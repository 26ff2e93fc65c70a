"""Report tables: histograms and long-form metric summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def metric_histogram(df: DataFrame, column: str, bins: int, by: str) -> DataFrame:
    """Equal-width histogram of ``column`` per ``by`` group, empty bins included.

    Bins span [min, max] of the group; all are half-open except the last,
    which is closed.  When min = max every value falls in bin 1.
    """
    x = F.col(column).cast("double")
    rng = df.groupBy(by).agg(F.min(x).alias("lo"), F.max(x).alias("hi"))
    lo, hi = F.col("lo"), F.col("hi")
    binned = (df.select(by, x.alias("x")).join(rng, by)
              .select(by, F.when(hi == lo, F.lit(1))
                      .otherwise(F.least(F.lit(bins), F.lit(1) + F.floor(
                          (F.col("x") - lo) * F.lit(bins) / (hi - lo)).cast("int"))).alias("bin"))
              .groupBy(by, "bin").agg(F.count("*").alias("cells")))
    grid = rng.select(by, "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    span = hi - lo
    return (grid.join(binned, [by, "bin"], "left")
            .select(by, "bin",
                    (lo + (F.col("bin") - 1) * span / F.lit(bins)).alias("bin_lo"),
                    (lo + F.col("bin") * span / F.lit(bins)).alias("bin_hi"),
                    F.coalesce("cells", F.lit(0)).cast("long").alias("cells")))


def long_metrics(df: DataFrame, key: str, stage: str, metrics: list[str]) -> DataFrame:
    """Unpivot ``metrics`` of ``df`` into ``(key, stage, metric, value double)``."""
    cast = df.select(key, *[F.col(m).cast("double").alias(m) for m in metrics])
    return (cast.unpivot([key], metrics, "metric", "value")
            .withColumn("stage", F.lit(stage))
            .select(key, "stage", "metric", "value"))
