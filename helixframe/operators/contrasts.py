"""Differential-expression set-up: contrasts, member cells, expressed genes, covariates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helixframe.operators.normalize import with_scalar


def make_contrasts(groups: DataFrame, column: str = "celltype") -> DataFrame:
    """Group-against-rest and pairwise contrasts from the distinct group values.

    Groups are compared case-sensitively and sorted by name.  The group
    table has one row per group, a small dimension, so the pair enumeration
    (a self-join on ``a < b``) and the one-row list of all groups stay small.
    Fewer than two groups is an error.
    """
    g = groups.select(F.col(column).alias("g")).filter(F.col("g").isNotNull()).distinct()
    if g.limit(2).count() < 2:
        raise ValueError("need at least two groups to build contrasts")
    everything = g.agg(F.sort_array(F.collect_list("g")).alias("all"))
    vs_rest = with_scalar(g, everything).select(
        F.lit("group_vs_rest").alias("mode"), F.concat(F.col("g"), F.lit("_VS_rest")).alias("contrast_id"),
        F.array("g").alias("reference"), F.array_except("all", F.array("g")).alias("test"))
    a, b = g.alias("a"), g.alias("b")
    pairs = a.join(b, F.col("a.g") < F.col("b.g")).select(
        F.lit("pairwise").alias("mode"), F.concat(F.col("a.g"), F.lit("_VS_"), F.col("b.g")).alias("contrast_id"),
        F.array(F.col("a.g")).alias("reference"), F.array(F.col("b.g")).alias("test"))
    return vs_rest.unionByName(pairs)


def label_contrast_cells(cells: DataFrame, contrasts: DataFrame, column: str = "celltype") -> DataFrame:
    """One row per contrast and member cell with its side ('reference' or 'test').

    Contrast sides are exploded into (contrast, group, side) rows and
    equi-joined to the cells on the group value; cells in neither side are
    dropped.  A contrast with an empty side is an error.
    """
    empty = contrasts.filter((F.size("reference") == 0) | (F.size("test") == 0)).limit(1).collect()
    if empty:
        raise ValueError(f"contrast {empty[0]['contrast_id']} has an empty side")
    return (cells.select("cell_id", column).join(group_members(contrasts, column), column)
            .select("contrast_id", "cell_id", "side"))


def group_members(contrasts: DataFrame, column: str = "celltype") -> DataFrame:
    """(contrast_id, group value, side): contrast membership at the level of groups."""
    sides = contrasts.select("contrast_id", F.inline(F.array(
        F.struct(F.lit("reference").alias("side"), F.col("reference").alias("groups")),
        F.struct(F.lit("test").alias("side"), F.col("test").alias("groups")))))
    return sides.select("contrast_id", "side", F.explode("groups").alias(column))


def filter_expressed(entries: DataFrame, cells: DataFrame, groups: DataFrame, min_freq: float = 0.1,
                     column: str = "celltype") -> DataFrame:
    """Genes detected in more than ``min_freq`` of a contrast's member cells.

    Membership is decided by the cell's group, so detection is counted once
    per (group, gene) and then summed over each contrast's groups: the
    entries are aggregated before meeting the contrasts instead of being
    repeated once per contrast.  ``cells``: (cell_id, group); ``groups``:
    :func:`group_members`.
    """
    typed = cells.select("cell_id", column).filter(F.col(column).isNotNull())
    sizes = typed.groupBy(column).agg(F.count("*").alias("n"))
    m = groups.join(sizes, column).groupBy("contrast_id").agg(F.sum("n").alias("m"))
    per_group = (entries.filter(F.col("umi_count") > 0).select("cell_id", "gene_id")
                 .join(typed, "cell_id")
                 .groupBy(column, "gene_id").agg(F.count("*").alias("d")))
    detected = (per_group.join(groups.select("contrast_id", column), column)
                .groupBy("contrast_id", "gene_id").agg(F.sum("d").alias("detected")))
    return (detected.join(m, "contrast_id")
            .withColumn("share", F.col("detected") / F.col("m"))
            .filter(F.col("share") > F.lit(min_freq))
            .select("contrast_id", "gene_id", F.col("detected").cast("long"), "share"))


def detection_rate(entries: DataFrame, members: DataFrame, kept_genes: DataFrame) -> DataFrame:
    """Standardised number of kept genes detected per contrast and member cell.

    Mean and sample standard deviation are aggregates per contrast joined
    back, not a window, because a group-against-rest contrast holds every
    cell.  Genes kept by the same contrasts are counted together in each cell,
    so the entries aren't repeated for each contrast.
    """
    # one row a gene, small enough for every task
    wanted = kept_genes.groupBy("gene_id").agg(F.sort_array(F.collect_set("contrast_id")).alias("contrasts"))
    detected = (entries.filter(F.col("umi_count") > 0).select("cell_id", "gene_id")
                .join(F.broadcast(wanted), "gene_id")
                .groupBy("cell_id", "contrasts").agg(F.count("*").alias("n"))
                .select("cell_id", "n", F.explode("contrasts").alias("contrast_id"))
                .groupBy("contrast_id", "cell_id").agg(F.sum("n").alias("n_detected")))
    per_cell = (members.select("contrast_id", "cell_id")
                .join(detected, ["contrast_id", "cell_id"], "left")
                .withColumn("n_detected", F.coalesce("n_detected", F.lit(0)).cast("long")))
    stats = per_cell.groupBy("contrast_id").agg(F.avg("n_detected").alias("mu"),
                                                F.stddev_samp("n_detected").alias("sd"),
                                                F.count("*").alias("members"))
    ok = (F.col("members") >= 2) & (F.col("sd") > 0)
    return (per_cell.join(stats, "contrast_id")
            .select("contrast_id", "cell_id", "n_detected",
                    F.when(ok, (F.col("n_detected") - F.col("mu")) / F.col("sd")).alias("ngeneson")))


def group_means(values: DataFrame, cells: DataFrame, groups: DataFrame, kept_genes: DataFrame,
                value: str = "logcounts", column: str = "celltype") -> DataFrame:
    """Mean value per contrast, kept gene and side, absent entries counting as zero.

    Values are summed once per (group, gene) and then combined per contrast
    side, as in :func:`filter_expressed`.
    """
    typed = cells.select("cell_id", column).filter(F.col(column).isNotNull())
    group_sizes = typed.groupBy(column).agg(F.count("*").alias("n"))
    sizes = groups.join(group_sizes, column).groupBy("contrast_id", "side").agg(F.sum("n").alias("n"))
    per_group = (values.select("cell_id", "gene_id", value).join(typed, "cell_id")
                 .groupBy(column, "gene_id").agg(F.sum(value).alias("s")))
    sums = (per_group.join(groups, column)
            .join(kept_genes.select("contrast_id", "gene_id"), ["contrast_id", "gene_id"], "left_semi")
            .groupBy("contrast_id", "gene_id", "side").agg(F.sum("s").alias("s")))
    grid = kept_genes.select("contrast_id", "gene_id").join(sizes, "contrast_id")
    means = (grid.join(sums, ["contrast_id", "gene_id", "side"], "left")
             .withColumn("mean", F.coalesce("s", F.lit(0.0)) / F.col("n")))
    return (means.groupBy("contrast_id", "gene_id")
            .agg(F.max(F.when(F.col("side") == "reference", F.col("mean"))).alias("reference_mean"),
                 F.max(F.when(F.col("side") == "test", F.col("mean"))).alias("test_mean"))
            .withColumn("test_higher", F.col("test_mean") >= F.col("reference_mean")))
