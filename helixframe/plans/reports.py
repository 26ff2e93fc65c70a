"""Report jobs: one long table of per-sample metrics from several stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from helixframe.operators import alignment as al
from helixframe.operators import reads as rd
from helixframe.operators.reports import long_metrics
from helixframe.plans import single_cell as sc
from helixframe.plans.alignments import ALIGNMENT_STATS_SQL
from helixframe.plans.reads import READ_QC_SUMMARY_SQL, records
from helixframe.plans.single_cell import SAMPLE_QC_FILTER_SQL
from helixframe.sources import alignments as src
from helixframe.sources.tables import read_table

READ_METRICS = ["pairs", "q30_rate", "gc_rate", "duplication_rate"]
ALIGNMENT_METRICS = ["mapped_records", "error_rate", "insert_median"]
CELL_METRICS = ["cells", "kept"]


def _long_sql(inner: str, stage: str, metrics: list[str]) -> str:
    parts = [f"SELECT sample, '{stage}' AS stage, '{m}' AS metric, CAST({m} AS DOUBLE) AS value FROM ({inner})"
             for m in metrics]
    return "\nUNION ALL\n".join(parts)


QC_SUMMARY_REPORT_SQL = "\nUNION ALL\n".join([
    _long_sql(READ_QC_SUMMARY_SQL, "reads", READ_METRICS),
    _long_sql(ALIGNMENT_STATS_SQL, "alignment", ALIGNMENT_METRICS),
    _long_sql(SAMPLE_QC_FILTER_SQL, "cells", CELL_METRICS)])


def qc_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read, alignment and cell metrics per sample in one long table."""
    reads = rd.read_qc_summary(records(spark, data_dir))
    aln = al.alignment_stats(src.primary(src.distinct_alignments(read_table(spark, data_dir, "alignments"))))
    cells = sc.summarize_filter(sc.mad_table(spark, data_dir))
    return (long_metrics(reads, "sample", "reads", READ_METRICS)
            .unionByName(long_metrics(aln, "sample", "alignment", ALIGNMENT_METRICS))
            .unionByName(long_metrics(cells, "sample", "cells", CELL_METRICS)))
