"""Per-cell annotations: current-annotation merge, label counts, composition, sampling."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from helixframe.functions.names import cell_id, md5_fraction

ANNOTATION_FIELDS = ["donor", "condition", "batch", "celltype", "annotated_at"]


def current_annotation(log: DataFrame) -> DataFrame:
    """One row per (sample, barcode): the newest annotation of the log.

    Newest means the greatest ``annotated_at``; ties go to a non-null
    celltype, then the smaller celltype, then the smaller batch.  Row order
    and arrival order play no part, so an older row arriving later never
    replaces a newer one.
    """
    order = F.struct((-F.unix_micros("annotated_at")).alias("t"),
                     F.col("celltype").isNull().alias("no_type"),
                     F.col("celltype"), F.col("batch"))
    return (log.groupBy("sample", "barcode")
            .agg(F.min_by(F.struct(*ANNOTATION_FIELDS), order).alias("a"))
            .select("sample", "barcode", *[F.col(f"a.{c}").alias(c) for c in ANNOTATION_FIELDS]))


def attach_annotation(cells: DataFrame, current: DataFrame) -> DataFrame:
    """Left-join a current-annotation table to the distinct cells of ``cells``."""
    keyed = cells.select("sample", "barcode").distinct()
    return (keyed.join(current.select("sample", "barcode", *ANNOTATION_FIELDS)
                       .withColumn("annotated", F.lit(True)), ["sample", "barcode"], "left")
            .select(cell_id("sample", "barcode").alias("cell_id"), "sample", "barcode",
                    *ANNOTATION_FIELDS, F.coalesce("annotated", F.lit(False)).alias("annotated")))


def attach_current_annotation(cells: DataFrame, log: DataFrame) -> DataFrame:
    return attach_annotation(cells, current_annotation(log))


def merge_annotation_table(spark: SparkSession, log: DataFrame, path: str) -> DataFrame:
    """Merge ``log`` into the versioned current-annotation table at ``path``.

    The newest version is unioned with the log and reduced to one row per
    cell, then written as the next ``version`` partition; readers take the
    newest version.  Merging the same log twice yields the same rows.  A
    result with two rows for one cell is rejected before it is published.
    """
    rows = log.select("sample", "barcode", *ANNOTATION_FIELDS)
    version = 1
    try:
        existing = spark.read.parquet(path)
        latest = existing.agg(F.max("version")).first()[0]
        if latest is not None:
            version = latest + 1
            rows = rows.unionByName(existing.filter(F.col("version") == latest)
                                    .select("sample", "barcode", *ANNOTATION_FIELDS))
    except AnalysisException as error:  # only a table that isn't there yet is fine
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    merged = current_annotation(rows)
    staged = f"{path}.staging/version={version}"
    merged.write.mode("overwrite").parquet(staged)
    check = spark.read.parquet(staged)
    repeated = check.groupBy("sample", "barcode").count().filter("count > 1").limit(1).count()
    if repeated:
        raise ValueError("merged annotation table has two rows for one cell")
    check.withColumn("version", F.lit(version)).write.mode("append").partitionBy("version").parquet(path)
    return spark.read.parquet(path).filter(F.col("version") == version).drop("version")


def label_counts(cells: DataFrame, column: str = "celltype") -> DataFrame:
    """Cells per label value (null its own row), share and frequency rank.

    The windows run over the aggregated table, one row per distinct label.
    """
    counts = cells.groupBy(column).agg(F.count("*").alias("cells"))
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("cells").desc(), F.col(column).asc_nulls_last())
    return counts.select(column, "cells",
                         (F.col("cells") / F.sum("cells").over(everything)).alias("share"),
                         F.row_number().over(order).alias("rank"))


def celltype_composition(cells: DataFrame) -> DataFrame:
    """Share of each celltype value among a sample's cells, with its main condition."""
    by_sample = Window.partitionBy("sample")
    cond = (cells.filter(F.col("condition").isNotNull())
            .groupBy("sample", "condition").count()
            .groupBy("sample")
            .agg(F.min_by("condition", F.struct(-F.col("count"), F.col("condition")))
                 .alias("condition")))
    comp = cells.groupBy("sample", "celltype").agg(F.count("*").alias("cells"))
    return (comp.withColumn("share", F.col("cells") / F.sum("cells").over(by_sample))
            .join(cond, "sample", "left")
            .select("sample", "celltype", "condition", "cells", "share"))


def subsample_cells(entries: DataFrame, rate: float, seed: str) -> DataFrame:
    """Cells whose md5 draw of ``seed:cell_id`` falls below ``rate``, with totals.

    The draw depends only on the key, so the kept set does not change with
    partitioning and the fraction is ``rate`` in expectation.
    """
    return (entries.filter(md5_fraction(seed, "cell_id") < F.lit(rate))
            .groupBy("cell_id", "sample", "barcode")
            .agg(F.sum("umi_count").cast("long").alias("total_counts")))
