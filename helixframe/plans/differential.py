"""Differential-expression set-up jobs: contrasts, members, expressed genes, covariates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helixframe.operators import contrasts as ct
from helixframe.operators import hurdle
from helixframe.operators import normalize as norm
from helixframe.plans import single_cell as sc
from helixframe.plans.sql_fragments import ANNOTATION, SINGLE_CELL_BASE, with_ctes
from helixframe.session import checkpointed, job_dir
from helixframe.sources.tables import read_text_partitions

DE_BASE = (*SINGLE_CELL_BASE, ANNOTATION,
           """kept_annot AS (SELECT a.cell_id, a.celltype FROM annotated_cells a
                JOIN kept_cells k USING (cell_id))""",
           "groups AS (SELECT DISTINCT celltype AS g FROM kept_annot WHERE celltype IS NOT NULL)",
           """contrasts AS (
  SELECT 'group_vs_rest' AS mode, o.g || '_VS_rest' AS contrast_id, [o.g] AS reference,
    (SELECT list(x.g ORDER BY x.g) FROM groups x WHERE x.g <> o.g) AS test FROM groups o
  UNION ALL
  SELECT 'pairwise', a.g || '_VS_' || b.g, [a.g], [b.g] FROM groups a JOIN groups b ON a.g < b.g)""",
           """members AS (
  SELECT c.contrast_id, k.cell_id,
    CASE WHEN list_contains(c.reference, k.celltype) THEN 'reference' ELSE 'test' END AS side
  FROM contrasts c JOIN kept_annot k
    ON list_contains(c.reference, k.celltype) OR list_contains(c.test, k.celltype)
  WHERE c.mode = 'group_vs_rest')""",
           "msize AS (SELECT contrast_id, count(*) AS m FROM members GROUP BY contrast_id)",
           """expressed AS (
  SELECT mb.contrast_id, e.gene_id, count(*) AS detected, count(*) / any_value(s.m) AS share
  FROM entries e JOIN members mb USING (cell_id) JOIN msize s USING (contrast_id)
  WHERE e.umi_count > 0 GROUP BY 1, 2 HAVING count(*) / any_value(s.m) > 0.1)""")


def contrast_inputs(spark: SparkSession, data_dir: str):
    """(kept annotated cells, group-against-rest members, kept entries, group membership)."""
    cells = checkpointed(sc.kept_annotated_cells(spark, data_dir).select("cell_id", "celltype"))
    contrasts = ct.make_contrasts(cells).filter("mode = 'group_vs_rest'")
    members = ct.label_contrast_cells(cells, contrasts)
    return cells, members, sc.kept_entries(spark, data_dir), ct.group_members(contrasts)


MAKE_CONTRASTS_SQL = with_ctes(*DE_BASE[:len(DE_BASE) - 3], final="SELECT mode, contrast_id, reference, test FROM contrasts")


def make_contrasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group-against-rest and pairwise contrasts over the kept cells' current cell types."""
    return ct.make_contrasts(sc.kept_annotated_cells(spark, data_dir))


LABEL_CONTRAST_CELLS_SQL = with_ctes(*DE_BASE[:len(DE_BASE) - 2], final="SELECT contrast_id, cell_id, side FROM members")


def label_contrast_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reference or test side of every kept cell in every group-against-rest contrast."""
    return contrast_inputs(spark, data_dir)[1]


FILTER_EXPRESSED_GENES_SQL = with_ctes(*DE_BASE, final="""
SELECT contrast_id, gene_id, detected::BIGINT AS detected, share FROM expressed""")


def filter_expressed_genes(spark: SparkSession, data_dir: str, min_freq: float = 0.1) -> DataFrame:
    """Genes detected in more than ``min_freq`` of each contrast's cells."""
    cells, _, entries, groups = contrast_inputs(spark, data_dir)
    return ct.filter_expressed(entries, cells, groups, min_freq)


DETECTION_RATE_SQL = with_ctes(*DE_BASE, """nd AS (
  SELECT mb.contrast_id, mb.cell_id, count(x.gene_id)::BIGINT AS n_detected
  FROM members mb LEFT JOIN (SELECT e.cell_id, e.gene_id, x.contrast_id FROM entries e
    JOIN expressed x USING (gene_id) WHERE e.umi_count > 0) x
    ON x.cell_id = mb.cell_id AND x.contrast_id = mb.contrast_id
  GROUP BY 1, 2)""", final="""
SELECT contrast_id, cell_id, n_detected,
  CASE WHEN count(*) OVER (PARTITION BY contrast_id) >= 2
        AND stddev_samp(n_detected) OVER (PARTITION BY contrast_id) > 0
       THEN (n_detected - avg(n_detected) OVER (PARTITION BY contrast_id))
            / stddev_samp(n_detected) OVER (PARTITION BY contrast_id) END AS ngeneson
FROM nd""")


def detection_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised detected-gene count per contrast and member cell."""
    cells, members, entries, groups = contrast_inputs(spark, data_dir)
    return ct.detection_rate(entries, members, ct.filter_expressed(entries, cells, groups))


GROUP_MEAN_EXPRESSION_SQL = with_ctes(
    *DE_BASE, "kept_entries AS (SELECT e.* FROM entries e JOIN kept_cells USING (cell_id))",
    "totals AS (SELECT cell_id, sum(umi_count) AS t FROM kept_entries GROUP BY cell_id)",
    "sf AS (SELECT cell_id, t / avg(t) OVER () AS sf FROM totals)",
    """logc AS (SELECT cell_id, gene_id, log2(1 + umi_count / sf) AS v
                FROM kept_entries JOIN sf USING (cell_id))""",
    "ssize AS (SELECT contrast_id, side, count(*) AS n FROM members GROUP BY 1, 2)",
    """sums AS (SELECT mb.contrast_id, l.gene_id, mb.side, sum(l.v) AS s FROM logc l
                JOIN members mb USING (cell_id) GROUP BY 1, 2, 3)""", final="""
SELECT contrast_id, gene_id, reference_mean, test_mean, test_mean >= reference_mean AS test_higher FROM (
SELECT x.contrast_id, x.gene_id,
  coalesce((SELECT s FROM sums WHERE sums.contrast_id = x.contrast_id AND sums.gene_id = x.gene_id
            AND side = 'reference'), 0) / (SELECT n FROM ssize WHERE ssize.contrast_id = x.contrast_id
            AND side = 'reference') AS reference_mean,
  coalesce((SELECT s FROM sums WHERE sums.contrast_id = x.contrast_id AND sums.gene_id = x.gene_id
            AND side = 'test'), 0) / (SELECT n FROM ssize WHERE ssize.contrast_id = x.contrast_id
            AND side = 'test') AS test_mean
FROM expressed x)""")


def group_mean_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean log-normalised expression per contrast, expressed gene and side."""
    cells, _, entries, groups = contrast_inputs(spark, data_dir)
    values = norm.log_norm_counts(entries)
    return ct.group_means(values, cells, groups, ct.filter_expressed(entries, cells, groups)).select(
        "contrast_id", "gene_id", "reference_mean", "test_mean", "test_higher")


def _hurdle_inputs(spark: SparkSession, data_dir: str):
    """(contrasts, group means, fits) of the group-against-rest contrasts."""
    cells = checkpointed(sc.kept_annotated_cells(spark, data_dir).select("cell_id", "celltype"))
    contrasts = checkpointed(ct.make_contrasts(cells).filter("mode = 'group_vs_rest'"))
    members, groups = ct.label_contrast_cells(cells, contrasts), ct.group_members(contrasts)
    values = checkpointed(norm.log_norm_counts(sc.kept_entries(spark, data_dir)).select(
        "cell_id", "gene_id", "umi_count", "logcounts"))
    kept = checkpointed(ct.filter_expressed(values, cells, groups))
    fits = hurdle.fit_hurdle(values, members, kept, ct.detection_rate(values, members, kept))
    return contrasts, ct.group_means(values, cells, groups, kept), fits


def hurdle_fit_per_gene(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-part model and likelihood-ratio test of the group, per contrast and expressed gene."""
    return _hurdle_inputs(spark, data_dir)[2].drop("reference_level", "test_level")


def hurdle_effects_fdr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold change and false discovery rate per contrast and expressed gene."""
    contrasts, means, fits = _hurdle_inputs(spark, data_dir)
    return hurdle.gene_effects(checkpointed(fits), means, contrasts)


def hurdle_differential_expression(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                   max_fdr: float = 0.05) -> DataFrame:
    """The whole job: fit and test every contrast, write all gene tables, and sum each contrast up.

    The table of all genes is written below ``out_dir``, one folder per
    contrast.  Returns tested and significant genes of each contrast, and how
    many of these are higher on the test side.
    """
    path = f"{(out_dir or job_dir(spark, 'hurdle')).rstrip('/')}/genes"
    hurdle_effects_fdr(spark, data_dir).write.partitionBy("contrast_id").parquet(path)
    significant = F.col("fdr") <= max_fdr
    return (read_text_partitions(spark, path, "contrast_id").groupBy("contrast_id", "reference", "test")
            .agg(F.count("p_value").alias("tested"), F.count_if(significant).alias("significant"),
                 F.count_if(significant & (F.col("coef") > 0)).alias("higher_in_test"),
                 F.count_if("filled").alias("filled")))
