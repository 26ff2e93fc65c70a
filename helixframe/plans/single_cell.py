"""Single-cell preprocessing jobs over the raw tables.

Each function takes ``(spark, data_dir)`` plus parameters, reads the raw
tables it needs from ``data_dir`` and returns a DataFrame.  Jobs that
persist results write below ``out_dir`` (default: a fresh folder under the
session's shared checkpoint folder).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helixframe.operators import annotations as ann
from helixframe.operators import cell_qc
from helixframe.operators import normalize as norm
from helixframe.plans.sql_fragments import (ANNOTATION, CELL_QC, ENTRIES, FLAGS, GENE_LOOKUP,
                                            GENE_ROWS, MAD_FLAGS, SINGLE_CELL_BASE, with_ctes)
from helixframe.session import checkpointed, job_dir, rewritten
from helixframe.sources import counts as cnt
from helixframe.sources import genes as gn
from helixframe.sources.tables import read_back, read_table, read_text_partitions

CELL_QC_COLUMNS = ["sample", "barcode", "total_counts", "n_genes_by_counts", "log1p_total_counts",
                   "log1p_n_genes_by_counts", "total_counts_mt", "total_counts_ribo",
                   "total_counts_hb", "pct_counts_mt", "pct_counts_ribo", "pct_counts_hb",
                   "pct_counts_in_top_20_genes"]


# --- shared steps -----------------------------------------------------------

def count_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return cnt.clean_counts(read_table(spark, data_dir, "umi_counts"))


def qc_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-cell QC metrics with ``cell_id`` (the input of MAD filtering)."""
    flags = gn.flag_genes(read_table(spark, data_dir, "gene_models"))
    return cell_qc.cell_qc_metrics(count_entries(spark, data_dir), flags)


def mad_table(spark: SparkSession, data_dir: str, k: float = 5, max_mt: float = 10) -> DataFrame:
    return cell_qc.filter_cells_mad(qc_table(spark, data_dir), k=k, max_mt=max_mt)


def kept_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(cell_id, sample, barcode)`` of cells that pass MAD filtering."""
    return mad_table(spark, data_dir).filter("kept").select("cell_id", "sample", "barcode")


def kept_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries of kept cells (semi-join on the cell key)."""
    return count_entries(spark, data_dir).join(kept_cells(spark, data_dir).select("cell_id"),
                                               "cell_id", "left_semi")


def current_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    cells = read_table(spark, data_dir, "umi_counts").select("sample", "barcode")
    return ann.attach_current_annotation(cells, read_table(spark, data_dir, "cell_metadata"))


def kept_annotated_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept cells with their current annotation (celltype may be null)."""
    return (current_annotations(spark, data_dir)
            .join(kept_cells(spark, data_dir).select("cell_id"), "cell_id", "left_semi"))


# --- queries ----------------------------------------------------------------

LOAD_COUNT_MATRIX_SQL = with_ctes(
    ENTRIES, final="SELECT cell_id, sample, barcode, gene_id, umi_count FROM entries")


def load_count_matrix(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      write: bool = True) -> DataFrame:
    """Clean long count table keyed by cell and gene.

    Unless ``write`` is off, the counts, the cell table, the gene table (id, name,
    feature type) and the gene ids absent from the gene model are written
    as Parquet below ``out_dir``.
    """
    entries = count_entries(spark, data_dir)
    if write:
        out = out_dir or job_dir(spark, "load_count_matrix")
        gene_models = read_table(spark, data_dir, "gene_models")
        entries.write.mode("overwrite").partitionBy("sample").parquet(f"{out}/counts")
        stored = read_back(spark, f"{out}/counts", entries)
        cnt.cells_of(stored).write.mode("overwrite").parquet(f"{out}/cells")
        (gn.map_gene_ids(stored, gene_models)
         .withColumn("feature_type", F.lit("Gene Expression"))
         .write.mode("overwrite").parquet(f"{out}/genes"))
        cnt.missing_gene_ids(stored, gn.gene_lookup(gene_models)).write.mode("overwrite").parquet(
            f"{out}/missing_gene_ids")
        entries = stored
    return entries.select("cell_id", "sample", "barcode", "gene_id", "umi_count")


FLAG_GENES_SQL = with_ctes(GENE_ROWS, GENE_LOOKUP, FLAGS,
                           final="SELECT gene_id, gene_name, mt, ribo, hb FROM flags")


def flag_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mitochondrial, ribosomal and haemoglobin flags per gene id."""
    return gn.flag_genes(read_table(spark, data_dir, "gene_models"))


CELL_QC_METRICS_SQL = with_ctes(ENTRIES, GENE_ROWS, GENE_LOOKUP, FLAGS, CELL_QC,
                                final="SELECT " + ", ".join(CELL_QC_COLUMNS) + " FROM cell_qc")


def cell_qc_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-cell totals, detected genes, logs, flagged shares and top-20 share."""
    return qc_table(spark, data_dir).select(*CELL_QC_COLUMNS)


GENE_QC_METRICS_SQL = with_ctes(ENTRIES, final="""
SELECT e.sample, gene_id,
  (count(*) FILTER (WHERE umi_count > 0))::BIGINT AS n_cells_by_counts,
  sum(umi_count)::BIGINT AS total_counts,
  sum(umi_count) / n.n_cells AS mean_counts,
  100.0 * (1 - (count(*) FILTER (WHERE umi_count > 0)) / n.n_cells) AS pct_dropout_by_counts
FROM entries e JOIN (SELECT sample, count(DISTINCT barcode) AS n_cells FROM entries GROUP BY sample) n
  USING (sample)
GROUP BY e.sample, gene_id, n.n_cells""")


def gene_qc_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sample and gene: cells expressing, total, mean and dropout percentage."""
    return cell_qc.gene_qc_metrics(count_entries(spark, data_dir))


FILTER_CELLS_MAD_SQL = with_ctes(*SINGLE_CELL_BASE, final="""
SELECT sample, barcode, outlier, mt_outlier, NOT outlier AND NOT mt_outlier AS kept
FROM mad_flags""")


def filter_cells_mad(spark: SparkSession, data_dir: str, k: float = 5,
                     max_mt: float = 10) -> DataFrame:
    """Per-sample MAD outlier flags and the keep decision for every cell."""
    return mad_table(spark, data_dir, k, max_mt).select("sample", "barcode", "outlier",
                                                       "mt_outlier", "kept")


SAMPLE_QC_FILTER_SQL = with_ctes(*SINGLE_CELL_BASE, final="""
SELECT sample, count(*)::BIGINT AS cells,
  (count(*) FILTER (WHERE outlier))::BIGINT AS outliers,
  (count(*) FILTER (WHERE mt_outlier))::BIGINT AS mt_outliers,
  (count(*) FILTER (WHERE outlier OR mt_outlier))::BIGINT AS removed,
  (count(*) FILTER (WHERE NOT outlier AND NOT mt_outlier))::BIGINT AS kept
FROM mad_flags GROUP BY sample""")


def summarize_filter(flags: DataFrame) -> DataFrame:
    return (flags.groupBy("sample")
            .agg(F.count("*").alias("cells"),
                 F.count_if("outlier").alias("outliers"),
                 F.count_if("mt_outlier").alias("mt_outliers"),
                 F.count_if(F.col("outlier") | F.col("mt_outlier")).alias("removed"),
                 F.count_if("kept").alias("kept")))


def sample_qc_filter(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     k: float = 5, max_mt: float = 10) -> DataFrame:
    """Whole per-sample preprocessing: flags, metrics, outliers, filtered dataset.

    Writes, partitioned by sample: the unfiltered counts (``counts_raw``),
    each kept cell's counts (``counts``) and QC metrics with decisions
    (``cells``).  Returns one summary row per sample, computed from the
    written decisions.
    """
    out = out_dir or job_dir(spark, "sample_qc_filter")
    entries = count_entries(spark, data_dir)
    flags = gn.flag_genes(read_table(spark, data_dir, "gene_models"))
    decided = cell_qc.filter_cells_mad(cell_qc.cell_qc_metrics(entries, flags), k=k, max_mt=max_mt)
    decided.write.mode("overwrite").partitionBy("sample").parquet(f"{out}/cells")
    cells = read_back(spark, f"{out}/cells", decided)
    entries.write.mode("overwrite").partitionBy("sample").parquet(f"{out}/counts_raw")
    (read_back(spark, f"{out}/counts_raw", entries)
     .join(cells.filter("kept").select("cell_id"), "cell_id", "left_semi")
     .write.mode("overwrite").partitionBy("sample").parquet(f"{out}/counts"))
    return summarize_filter(cells).select("sample", "cells", "outliers", "mt_outliers",
                                          "removed", "kept")


COMBINE_SAMPLES_SQL = with_ctes(*SINGLE_CELL_BASE, final="""
SELECT e.cell_id, e.sample, e.barcode,
  (count(*) FILTER (WHERE umi_count > 0))::BIGINT AS n_genes,
  sum(umi_count)::BIGINT AS total_counts
FROM entries e JOIN kept_cells k USING (cell_id)
GROUP BY e.cell_id, e.sample, e.barcode""")


def combine_samples(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    write: bool = True) -> DataFrame:
    """Stack the kept cells of all samples into one dataset.

    Cell names are the sample-qualified ``cell_id``; the gene table is the
    union of genes with an entry in any sample.  Writes counts, cells and
    genes as one dataset and returns the cell table.
    """
    entries = kept_entries(spark, data_dir)
    cells = (entries.groupBy("cell_id", "sample", "barcode")
             .agg(F.count_if(F.col("umi_count") > 0).alias("n_genes"),
                  F.sum("umi_count").alias("total_counts")))
    if write:
        out = out_dir or job_dir(spark, "combine_samples")
        entries.write.mode("overwrite").parquet(f"{out}/counts")
        stored = spark.read.parquet(f"{out}/counts")
        (stored.groupBy("cell_id", "sample", "barcode")
         .agg(F.count_if(F.col("umi_count") > 0).alias("n_genes"),
              F.sum("umi_count").alias("total_counts"))
         .write.mode("overwrite").parquet(f"{out}/cells"))
        (gn.map_gene_ids(stored.select("gene_id"), read_table(spark, data_dir, "gene_models"))
         .write.mode("overwrite").parquet(f"{out}/genes"))
        cells = spark.read.parquet(f"{out}/cells")
    return cells.select("cell_id", "sample", "barcode", F.col("n_genes").cast("long"),
                        F.col("total_counts").cast("long"))


SPLIT_BY_SAMPLE_SQL = with_ctes(ENTRIES, final="""
SELECT sample, count(DISTINCT barcode)::BIGINT AS cells, count(*)::BIGINT AS entries,
  sum(umi_count)::BIGINT AS total_counts
FROM entries GROUP BY sample""")


def split_by_sample(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    column: str = "sample") -> DataFrame:
    """Write entries partitioned by ``column``; summarise each written part.

    A later step reads one sample with
    ``spark.read.parquet(path).filter(col(column) == value)``, which the
    partition filter prunes to that sample's folder alone.
    """
    out = out_dir or job_dir(spark, "split_by_sample")
    entries = count_entries(spark, data_dir)
    entries.write.mode("overwrite").partitionBy(column).parquet(out)
    parts = read_back(spark, out, entries)
    return (parts.groupBy(column)
            .agg(F.countDistinct("barcode").alias("cells"), F.count("*").alias("entries"),
                 F.sum("umi_count").alias("total_counts")))


def read_split_part(spark: SparkSession, path: str, value: str, column: str = "sample") -> DataFrame:
    """Read one part of a dataset written by :func:`split_by_sample`; its values are text."""
    return read_text_partitions(spark, path, column).filter(F.col(column) == value)


SUBSAMPLE_CELLS_SQL = with_ctes(ENTRIES, final="""
SELECT cell_id, sample, barcode, sum(umi_count)::BIGINT AS total_counts
FROM entries
WHERE ('0x' || substr(md5('0:' || cell_id), 1, 8))::BIGINT / 4294967296.0 < 0.1
GROUP BY cell_id, sample, barcode""")


def subsample_cells(spark: SparkSession, data_dir: str, rate: float = 0.1,
                    seed: str = "0") -> DataFrame:
    """A repeatable random fraction of cells with their total counts."""
    entries = count_entries(spark, data_dir)
    return ann.subsample_cells(entries, rate, seed)


MAP_GENE_IDS_SQL = with_ctes(GENE_ROWS, GENE_LOOKUP, final="""
SELECT u.gene_id, l.gene_name, l.gene_id IS NOT NULL AS known,
  CASE WHEN l.gene_name IS NOT NULL THEN n.ids = 1 END AS name_unique
FROM (SELECT DISTINCT gene_id FROM umi_counts) u
LEFT JOIN gene_lookup l USING (gene_id)
LEFT JOIN (SELECT gene_name, count(*) AS ids FROM gene_lookup WHERE gene_name IS NOT NULL
           GROUP BY gene_name) n ON n.gene_name = l.gene_name""")


def map_gene_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gene names for the gene ids of the count table, unmatched ids kept."""
    return gn.map_gene_ids(read_table(spark, data_dir, "umi_counts"),
                           read_table(spark, data_dir, "gene_models"))


GENE_POSITIONS_SQL = with_ctes(GENE_ROWS, final="""
SELECT gene_name, gene_id, contig, start - 1 AS start, "end" FROM (
  SELECT *, row_number() OVER (PARTITION BY gene_name ORDER BY
    CASE WHEN contig = '*' THEN 27
         WHEN regexp_matches(contig, '^chr([1-9]|1[0-9]|2[0-2])$') THEN CAST(substr(contig, 4) AS INT)
         WHEN contig = 'chrX' THEN 23 WHEN contig = 'chrY' THEN 24 WHEN contig = 'chrMT' THEN 25
         ELSE 26 END, contig, start, gene_id) AS rn
  FROM (SELECT *, CASE WHEN seqname IN ('1','2','3','4','5','6','7','8','9','10','11','12','13',
      '14','15','16','17','18','19','20','21','22','X','Y','MT') THEN 'chr' || seqname
      ELSE seqname END AS contig FROM gene_rows WHERE gene_name IS NOT NULL))
WHERE rn = 1""")


def gene_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One 0-based half-open genome position per gene name."""
    return gn.gene_positions(read_table(spark, data_dir, "gene_models"))


UPSERT_CELL_ANNOTATIONS_SQL = with_ctes(ANNOTATION, final="""
SELECT cell_id, sample, barcode, donor, condition, batch, celltype, annotated_at, annotated
FROM annotated_cells""")


def upsert_cell_annotations(spark: SparkSession, data_dir: str,
                            table_dir: str | None = None) -> DataFrame:
    """Merge the annotation log into one current annotation per cell.

    The current-annotation table under ``table_dir`` is keyed by cell;
    merging the same log again changes nothing.  Returns the cells of the
    count table with their current annotation.
    """
    cells = read_table(spark, data_dir, "umi_counts").select("sample", "barcode")
    log = read_table(spark, data_dir, "cell_metadata")
    path = table_dir or job_dir(spark, "cell_annotations")
    current = ann.merge_annotation_table(spark, log, path)
    return ann.attach_annotation(cells, current)


LABEL_COUNTS_SQL = with_ctes(ANNOTATION, final="""
SELECT celltype, count(*)::BIGINT AS cells, count(*) / sum(count(*)) OVER () AS share,
  (row_number() OVER (ORDER BY count(*) DESC, celltype ASC NULLS LAST))::INT AS rank
FROM annotated_cells GROUP BY celltype""")


def label_counts(spark: SparkSession, data_dir: str, column: str = "celltype") -> DataFrame:
    """Cells per current cell type, most frequent first."""
    return ann.label_counts(current_annotations(spark, data_dir), column)


SAMPLE_CELLTYPE_COMPOSITION_SQL = with_ctes(*SINGLE_CELL_BASE, ANNOTATION, 
    "kept_annot AS (SELECT a.* FROM annotated_cells a JOIN kept_cells k USING (cell_id))",
    """cond AS (SELECT sample, condition FROM (
  SELECT sample, condition, row_number() OVER (PARTITION BY sample ORDER BY count(*) DESC, condition) rn
  FROM kept_annot WHERE condition IS NOT NULL GROUP BY sample, condition) WHERE rn = 1)""", final="""
SELECT k.sample, k.celltype, c.condition, count(*)::BIGINT AS cells,
  count(*) / sum(count(*)) OVER (PARTITION BY k.sample) AS share
FROM kept_annot k LEFT JOIN cond c USING (sample)
GROUP BY k.sample, k.celltype, c.condition""")


def sample_celltype_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each current cell type among a sample's kept cells."""
    return ann.celltype_composition(kept_annotated_cells(spark, data_dir))


PSEUDOBULK_EXPRESSION_SQL = with_ctes(*SINGLE_CELL_BASE, ANNOTATION, 
    """kept_annot AS (SELECT a.cell_id, a.sample, a.celltype FROM annotated_cells a
                 JOIN kept_cells k USING (cell_id))""",
    "group_cells AS (SELECT sample, celltype, count(*) AS n FROM kept_annot GROUP BY sample, celltype)",
    final="""
SELECT k.sample, k.celltype, e.gene_id, g.n::BIGINT AS cells, sum(e.umi_count)::BIGINT AS total_counts,
  (count(*) FILTER (WHERE e.umi_count > 0))::BIGINT AS detected, sum(e.umi_count) / g.n AS mean_count
FROM entries e JOIN kept_annot k USING (cell_id)
JOIN group_cells g ON g.sample = k.sample AND g.celltype IS NOT DISTINCT FROM k.celltype
GROUP BY k.sample, k.celltype, e.gene_id, g.n""")


def pseudobulk_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts summed per sample, current cell type and gene over kept cells."""
    # the join with the kept cells leaves their entries alone
    return norm.pseudobulk(count_entries(spark, data_dir), checkpointed(kept_annotated_cells(spark, data_dir)))


QC_METRIC_HISTOGRAM_SQL = with_ctes(ENTRIES, GENE_ROWS, GENE_LOOKUP, FLAGS, CELL_QC, 
    """rng AS (SELECT sample, min(total_counts)::DOUBLE AS lo, max(total_counts)::DOUBLE AS hi
          FROM cell_qc GROUP BY sample)""",
    """binned AS (SELECT c.sample, CASE WHEN r.hi = r.lo THEN 1
    ELSE least(100, 1 + floor((c.total_counts - r.lo) * 100 / (r.hi - r.lo)))::INT END AS bin
  FROM cell_qc c JOIN rng r USING (sample))""",
    "bins AS (SELECT sample, lo, hi, b AS bin FROM rng, range(1, 101) t(b))", final="""
SELECT b.sample, b.bin::INT AS bin, b.lo + (b.bin - 1) * (b.hi - b.lo) / 100 AS bin_lo,
  b.lo + b.bin * (b.hi - b.lo) / 100 AS bin_hi, count(x.bin)::BIGINT AS cells
FROM bins b LEFT JOIN binned x ON x.sample = b.sample AND x.bin = b.bin
GROUP BY b.sample, b.bin, b.lo, b.hi""")


def qc_metric_histogram(spark: SparkSession, data_dir: str, bins: int = 100,
                        column: str = "total_counts") -> DataFrame:
    """Per-sample histogram of a cell QC metric in equal-width bins."""
    from helixframe.operators.reports import metric_histogram
    return metric_histogram(qc_table(spark, data_dir), column, bins, "sample")


KEPT_ENTRIES = "kept_entries AS (SELECT e.* FROM entries e JOIN kept_cells USING (cell_id))"

NORMALIZE_LOG1P_SQL = with_ctes(*SINGLE_CELL_BASE, KEPT_ENTRIES, final="""
SELECT cell_id, gene_id,
  ln(1 + umi_count * 10000.0 / sum(umi_count) OVER (PARTITION BY cell_id)) AS logx
FROM kept_entries""")


def normalize_log1p(spark: SparkSession, data_dir: str, target: float = 1e4) -> DataFrame:
    """``ln(1 + count * target / cell_total)`` for every entry of kept cells."""
    return norm.normalize_log1p(kept_entries(spark, data_dir), target).select(
        "cell_id", "gene_id", "logx")


LOG_NORM_COUNTS_SQL = with_ctes(
    *SINGLE_CELL_BASE, KEPT_ENTRIES,
    "totals AS (SELECT cell_id, sum(umi_count) AS t FROM kept_entries GROUP BY cell_id)",
    "sf AS (SELECT cell_id, t / avg(t) OVER () AS sf FROM totals)", final="""
SELECT cell_id, gene_id, log2(1 + umi_count / sf) AS logcounts
FROM kept_entries JOIN sf USING (cell_id)""")


def log_norm_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size-factor log2 normalisation of kept cells' entries."""
    return norm.log_norm_counts(kept_entries(spark, data_dir)).select(
        "cell_id", "gene_id", "logcounts")


EXPORT_PANEL_REFERENCE_SQL = with_ctes(*SINGLE_CELL_BASE, ANNOTATION, final="""
SELECT e.cell_id AS barcode, e.gene_id, g.gene_name, e.umi_count::BIGINT AS count, a.celltype AS annotation
FROM entries e JOIN kept_cells k USING (cell_id) JOIN annotated_cells a USING (cell_id)
LEFT JOIN gene_lookup g USING (gene_id)
WHERE a.celltype IS NOT NULL AND trunc(e.umi_count) <> 0""")


def export_panel_reference(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           max_bytes: int | None = None) -> DataFrame:
    """Typed reference bundle for a spatial gene panel; returns the exported entries.

    Cells are kept cells with a current cell type.  Writes matrix,
    features, barcodes and cell-type files, gzip-compressed and sorted, and
    fails when the bundle would exceed ``max_bytes`` (2 GiB by default).
    """
    from helixframe.operators import export
    cells = kept_annotated_cells(spark, data_dir).filter(F.col("celltype").isNotNull())
    names = gn.map_gene_ids(read_table(spark, data_dir, "umi_counts"), read_table(spark, data_dir, "gene_models"))
    # every file, its size and the result read the entries: they are worked out once
    panel = rewritten(export.panel_entries(count_entries(spark, data_dir), cells, names), job_dir(spark, "panel_entries"))
    out = out_dir or job_dir(spark, "export_panel_reference")
    export.export_panel_reference(panel, out, max_bytes or export.MAX_BUNDLE_BYTES)
    return panel
