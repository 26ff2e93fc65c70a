"""Rank-correlation scores of cells against labelled atlas profiles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from helixframe.operators.markers import atlas_profile_values
from helixframe.session import ship_package


def _spearman_block(pid: list[str], y: np.ndarray):
    """Correlations of a batch of cells with every profile (the profile table is reference-sized)."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            x = np.zeros((len(pdf), y.shape[1]))
            for row, entries in enumerate(pdf["m"]):
                if entries is not None:
                    for gi, v in (entries.items() if isinstance(entries, dict) else entries):
                        x[row, gi] = v
            out_cell, out_prof, out_r = [], [], []
            for p in range(len(pid)):
                mask = ~np.isnan(y[p])
                if mask.sum() >= 2:
                    rx = pd.DataFrame(x[:, mask]).rank(axis=1, method="average").to_numpy()
                    ry = pd.Series(y[p, mask]).rank(method="average").to_numpy()
                    rx = rx - rx.mean(axis=1, keepdims=True)
                    ry = ry - ry.mean()
                    nx = np.sqrt((rx * rx).sum(axis=1))
                    ny = np.sqrt((ry * ry).sum())
                    with np.errstate(invalid="ignore", divide="ignore"):
                        r = np.where((nx > 0) & (ny > 0), (rx @ ry) / (nx * ny), np.nan)
                else:
                    r = np.full(len(pdf), np.nan)
                out_cell.extend(pdf["cell_id"].tolist())
                out_prof.extend([pid[p]] * len(pdf))
                out_r.extend(r.tolist())
            yield pd.DataFrame({"cell_id": out_cell, "profile_id": out_prof,
                                "r": [None if np.isnan(v) else v for v in out_r]})
    return run


def atlas_label_scores(logcounts: DataFrame, cells: DataFrame, atlas: DataFrame,
                       marker_names: DataFrame, name_to_id: DataFrame, quantile: float = 0.8) -> DataFrame:
    """Score of every cell against every atlas label, and the best label per cell.

    For each cell and profile: Spearman correlation (mid-ranks) over the
    marker genes the profile measures, the cell's absent genes counting as
    0; null when either side is constant.  A label's score is the
    ``quantile`` (linear) of its profiles' correlations.  Cells are
    processed in Arrow batches; the profile matrix, reference data of fixed
    size, travels with the function.
    """
    ship_package(logcounts.sparkSession)
    genes = marker_names.select("gene_name").distinct().orderBy("gene_name").collect()
    names = [r["gene_name"] for r in genes]
    index = logcounts.sparkSession.createDataFrame([(n, i) for i, n in enumerate(names)],
                                                   "gene_name string, gi int")
    values = atlas_profile_values(atlas).join(index.select("gene_name"), "gene_name")
    found = values.where("profile_id is not null").select("profile_id", "label", "gene_name", "v").toPandas()
    by = found.groupby(["profile_id", "label"], dropna=False)
    matrix = np.full((by.ngroups, len(names)), np.nan)
    matrix[by.ngroup(), found["gene_name"].map({n: i for i, n in enumerate(names)})] = found["v"]
    profiles = by.size().reset_index()[["profile_id", "label"]]
    labels = logcounts.sparkSession.createDataFrame(
        list(profiles.astype(object).where(profiles.notna(), None).itertuples(index=False, name=None)), "profile_id string, label string")
    ids = name_to_id.join(index, "gene_name").select("gene_id", "gi")
    per_cell = (logcounts.join(ids, "gene_id")
                .groupBy("cell_id").agg(F.map_from_entries(F.collect_list(F.struct("gi", "logcounts"))).alias("m")))
    vecs = cells.select("cell_id").join(per_cell, "cell_id", "left")
    corr = vecs.mapInPandas(_spearman_block(profiles["profile_id"].tolist(), matrix), "cell_id string, profile_id string, r double")
    scores = (corr.join(labels, "profile_id").groupBy("cell_id", "label")
              .agg(F.percentile("r", quantile).alias("score")))
    w = Window.partitionBy("cell_id").orderBy(F.col("score").desc_nulls_last(), "label")
    return (scores.withColumn("first", F.row_number().over(w) == 1)
            .select("cell_id", "label", "score",
                    (F.col("first") & F.col("score").isNotNull()).alias("best")))


def wide_scores(scores: DataFrame, labels: list[str]) -> DataFrame:
    """One row per cell: ``<label>_score`` columns and the best label."""
    best = scores.filter("best").select("cell_id", F.col("label").alias("labels"))
    wide = (scores.groupBy("cell_id").pivot("label", labels).agg(F.first("score")))
    for lab in labels:
        wide = wide.withColumnRenamed(lab, f"{lab}_score")
    return wide.join(best, "cell_id", "left")


def prune_labels(scores: DataFrame, deviations: float = 3.0) -> DataFrame:
    """Withdraw labels that stand out less from a cell's other labels than is usual for that label.

    ``delta`` is the best score less the median of the cell's scores.  A label
    is withdrawn where ``delta`` lies more than ``deviations`` scaled median
    deviations below the median of all cells with it.  Cells without a score
    have neither label nor delta.
    """
    cells = scores.groupBy("cell_id").agg(F.max(F.when(F.col("best"), F.col("label"))).alias("label"),
                                          (F.max("score") - F.median("score")).alias("delta"))
    usual = cells.where("label is not null").groupBy("label").agg(F.median("delta").alias("med"))
    apart = cells.join(usual, "label").groupBy("label").agg(
        F.first("med").alias("med"), (1.4826 * F.median(F.abs(F.col("delta") - F.col("med")))).alias("mad"))
    doubtful = F.col("delta") < F.col("med") - deviations * F.col("mad")
    return cells.join(apart, "label", "left").select(
        "cell_id", "label", "delta", F.when(~doubtful, F.col("label")).alias("pruned_label"))
