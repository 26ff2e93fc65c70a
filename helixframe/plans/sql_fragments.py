"""Reference SQL (DuckDB dialect) that states what the single-cell queries return.

Each query that has an exact definition carries a ``*_SQL`` constant next to
its code; the tests run it over the same raw tables, registered as views
under their own names, and compare with the Spark result.  The shared
steps below are named common table expressions that those constants
combine.
"""

from __future__ import annotations


def with_ctes(*ctes: str, final: str) -> str:
    """``WITH a AS (...), b AS (...) <final>``."""
    return "WITH " + ",\n".join(ctes) + "\n" + final


ENTRIES = """entries AS (
  SELECT sample || ':' || barcode AS cell_id, sample, barcode, gene_id,
         max(umi_count) AS umi_count
  FROM umi_counts WHERE umi_count <> 0
  GROUP BY sample, barcode, gene_id)"""

GENE_ROWS = """gene_rows AS (
  SELECT seqname, start, "end",
    CASE WHEN regexp_matches(attributes, '(?:^|;)\\s*gene_id "')
         THEN regexp_extract(attributes, '(?:^|;)\\s*gene_id "([^"]*)"', 1) END AS gene_id,
    CASE WHEN regexp_matches(attributes, '(?:^|;)\\s*gene_name "')
         THEN regexp_extract(attributes, '(?:^|;)\\s*gene_name "([^"]*)"', 1) END AS gene_name
  FROM gene_models WHERE feature = 'gene')"""

GENE_LOOKUP = """gene_lookup AS (
  SELECT gene_id, gene_name FROM (
    SELECT gene_id, gene_name, row_number() OVER (
      PARTITION BY gene_id ORDER BY seqname, start, gene_name NULLS FIRST) AS rn
    FROM gene_rows WHERE gene_id IS NOT NULL) WHERE rn = 1)"""

FLAGS = """flags AS (
  SELECT gene_id, gene_name,
    coalesce(starts_with(gene_name, 'MT-'), false) AS mt,
    coalesce(starts_with(gene_name, 'RPS') OR starts_with(gene_name, 'RPL'), false) AS ribo,
    coalesce(regexp_matches(gene_name, '^HB[^(P)]'), false) AS hb
  FROM gene_lookup)"""

CELL_QC = """ranked_entries AS (
  SELECT e.*, row_number() OVER (PARTITION BY cell_id ORDER BY umi_count DESC) AS top_rank
  FROM entries e),
cell_qc AS (
  SELECT r.cell_id, r.sample, r.barcode,
    sum(umi_count)::BIGINT AS total_counts,
    (count(*) FILTER (WHERE umi_count > 0))::BIGINT AS n_genes_by_counts,
    ln(1 + sum(umi_count)) AS log1p_total_counts,
    ln(1 + count(*) FILTER (WHERE umi_count > 0)) AS log1p_n_genes_by_counts,
    coalesce(sum(umi_count) FILTER (WHERE f.mt), 0)::BIGINT AS total_counts_mt,
    coalesce(sum(umi_count) FILTER (WHERE f.ribo), 0)::BIGINT AS total_counts_ribo,
    coalesce(sum(umi_count) FILTER (WHERE f.hb), 0)::BIGINT AS total_counts_hb,
    100.0 * coalesce(sum(umi_count) FILTER (WHERE f.mt), 0) / sum(umi_count) AS pct_counts_mt,
    100.0 * coalesce(sum(umi_count) FILTER (WHERE f.ribo), 0) / sum(umi_count) AS pct_counts_ribo,
    100.0 * coalesce(sum(umi_count) FILTER (WHERE f.hb), 0) / sum(umi_count) AS pct_counts_hb,
    100.0 * sum(umi_count) FILTER (WHERE top_rank <= 20) / sum(umi_count)
      AS pct_counts_in_top_20_genes
  FROM ranked_entries r LEFT JOIN flags f USING (gene_id)
  GROUP BY r.cell_id, r.sample, r.barcode)"""

MAD_FLAGS = """qc_median AS (
  SELECT sample,
    median(log1p_total_counts) AS m1, median(log1p_n_genes_by_counts) AS m2,
    median(pct_counts_in_top_20_genes) AS m3, median(pct_counts_mt) AS m4
  FROM cell_qc GROUP BY sample),
qc_mad AS (
  SELECT c.sample,
    median(abs(log1p_total_counts - m1)) AS d1, median(abs(log1p_n_genes_by_counts - m2)) AS d2,
    median(abs(pct_counts_in_top_20_genes - m3)) AS d3, median(abs(pct_counts_mt - m4)) AS d4
  FROM cell_qc c JOIN qc_median USING (sample) GROUP BY c.sample),
mad_flags AS (
  SELECT c.*,
    coalesce(log1p_total_counts < m1 - 5 * d1 OR log1p_total_counts > m1 + 5 * d1
      OR log1p_n_genes_by_counts < m2 - 5 * d2 OR log1p_n_genes_by_counts > m2 + 5 * d2
      OR pct_counts_in_top_20_genes < m3 - 5 * d3 OR pct_counts_in_top_20_genes > m3 + 5 * d3,
      false) AS outlier,
    coalesce(pct_counts_mt < m4 - 3 * d4 OR pct_counts_mt > m4 + 3 * d4 OR pct_counts_mt > 10,
      false) AS mt_outlier
  FROM cell_qc c JOIN qc_median USING (sample) JOIN qc_mad USING (sample)),
kept_cells AS (
  SELECT cell_id, sample, barcode FROM mad_flags WHERE NOT outlier AND NOT mt_outlier)"""

ANNOTATION = """current_annotation AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY sample, barcode
      ORDER BY annotated_at DESC, (celltype IS NULL), celltype, batch) AS rn
    FROM cell_metadata) WHERE rn = 1),
annotated_cells AS (
  SELECT c.cell_id, c.sample, c.barcode, a.donor, a.condition, a.batch, a.celltype,
         a.annotated_at, a.sample IS NOT NULL AS annotated
  FROM (SELECT DISTINCT sample || ':' || barcode AS cell_id, sample, barcode FROM umi_counts) c
  LEFT JOIN current_annotation a USING (sample, barcode))"""

SINGLE_CELL_BASE = (ENTRIES, GENE_ROWS, GENE_LOOKUP, FLAGS, CELL_QC, MAD_FLAGS)
