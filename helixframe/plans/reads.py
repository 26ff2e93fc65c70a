"""Read-level jobs over raw paired FASTQ records: ingest, trimming, QC, barcodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helixframe.operators import reads as rd
from helixframe.plans.sql_fragments import with_ctes
from helixframe.session import job_dir, rewritten
from helixframe.sources import fastq
from helixframe.sources.tables import read_back, read_table

# DuckDB versions of the shared steps: one row per (run_file, record) with
# the sample parsed from the R1 file name, and the two mates as rows.
RECORDS = """records AS (
  SELECT *, regexp_replace(regexp_replace(regexp_extract(run_file, '[^/]*$'), '\\.[^.]*$', ''),
                           '_L([0-9]{3})(_R[12].*)?$', '') AS sample
  FROM (SELECT DISTINCT ON (run_file, record) * FROM read_pairs))"""
MATES = """mates AS (
  SELECT sample, run_file, record, 1 AS mate, r1.seq AS seq, r1.qual AS qual FROM records
  UNION ALL
  SELECT sample, run_file, record, 2 AS mate, r2.seq AS seq, r2.qual AS qual FROM records)"""


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw records with their sample name."""
    return fastq.with_sample(fastq.distinct_records(read_table(spark, data_dir, "read_pairs")))


INGEST_FASTQ_RUNS_SQL = with_ctes(RECORDS, final="""
SELECT sample, regexp_replace(sample, '_S[0-9]+$', '') AS display_name,
  CAST(regexp_extract(regexp_replace(regexp_extract(run_file, '[^/]*$'), '\\.[^.]*$', ''),
       '_L([0-9]{3})(_R[12].*)?$', 1) AS INT) AS lane,
  run_file, record, split_part(regexp_replace(r1.header, '^@', ''), ' ', 1) AS read_name,
  r1.seq AS r1_seq, r1.qual AS r1_qual, r2.seq AS r2_seq, r2.qual AS r2_qual
FROM records
WHERE split_part(regexp_replace(r1.header, '^@', ''), ' ', 1)
    = split_part(regexp_replace(r2.header, '^@', ''), ' ', 1)""")


def ingest_fastq_runs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validated pair table partitioned by sample; mismatched mates quarantined.

    Fails when there is no input record.  Writes ``pairs`` (partitioned by
    sample) and ``quarantine`` below ``out_dir`` and returns the written
    pairs.
    """
    raw = read_table(spark, data_dir, "read_pairs")
    fastq.require_rows(raw, "read_pairs")
    out = out_dir or job_dir(spark, "ingest_fastq_runs")
    valid, bad = fastq.split_valid(fastq.parse_pairs(fastq.distinct_records(raw)))
    bad.select("run_file", "record", "read_name", "mate_name").write.mode("overwrite").parquet(
        f"{out}/quarantine")
    valid.write.mode("overwrite").partitionBy("sample").parquet(f"{out}/pairs")
    return read_back(spark, f"{out}/pairs", valid).select(*fastq.PAIR_COLUMNS)


TRIM_POLY_G_SQL = with_ctes(RECORDS, MATES, """runs AS (
  SELECT *, CASE WHEN length(regexp_extract(seq, 'G+$', 0)) >= 10
                 THEN length(regexp_extract(seq, 'G+$', 0)) ELSE 0 END AS removed FROM mates)""",
                            final="""
SELECT run_file, record, mate, substr(seq, 1, length(seq) - removed) AS seq,
  substr(qual, 1, length(seq) - removed) AS qual, removed::INT AS removed
FROM runs""")


def trim_poly_g(spark: SparkSession, data_dir: str, min_run: int = rd.POLY_G_MIN) -> DataFrame:
    """Both mates with trailing runs of at least ``min_run`` G removed."""
    return rd.poly_g_trimmed(fastq.distinct_records(read_table(spark, data_dir, "read_pairs")),
                             min_run)


def _mate_sql(m: str) -> str:
    seq, qual = f"{m}.seq", f"{m}.qual"
    return f"""
  length({seq}) < 15 AS {m}_short,
  length({seq}) - length(replace({seq}, 'N', '')) > 5 AS {m}_n,
  length(regexp_replace({qual}, '[0-~]', '', 'g')) / length({seq}) > 0.4 AS {m}_lowq,
  (CASE WHEN length({seq}) < 2 THEN 0.0 ELSE
     len(list_filter(range(2, length({seq}) + 1),
                     lambda i: substr({seq}, i, 1) <> substr({seq}, i - 1, 1))) / (length({seq}) - 1)
   END) < 0.3 AS {m}_lowc"""


FILTER_READS_SQL = with_ctes(RECORDS, f"""checks AS (
  SELECT run_file, record, {_mate_sql('r1')}, {_mate_sql('r2')} FROM records)""", final="""
SELECT run_file, record, reason IS NULL AS passed, reason FROM (
  SELECT run_file, record, CASE
    WHEN r1_short OR r2_short THEN 'too_short'
    WHEN r1_n OR r2_n THEN 'too_many_n'
    WHEN coalesce(r1_lowq, false) OR coalesce(r2_lowq, false) THEN 'low_quality'
    WHEN r1_lowc OR r2_lowc THEN 'low_complexity' END AS reason
  FROM checks)""")


def filter_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass/fail and the first failing reason of every untrimmed pair."""
    return rd.filter_reads(fastq.distinct_records(read_table(spark, data_dir, "read_pairs")))


def _count_sql(col: str, klass: str) -> str:
    return f"length(regexp_replace({col}, '[^{klass}]', '', 'g'))"


READ_QC_SUMMARY_SQL = with_ctes(RECORDS, final=f"""
SELECT r.sample, count(*)::BIGINT AS pairs, (2 * count(*))::BIGINT AS reads,
  sum(length(r1.seq) + length(r2.seq))::BIGINT AS bases,
  sum({_count_sql('r1.qual', '5-~')} + {_count_sql('r2.qual', '5-~')})
    / sum(length(r1.seq) + length(r2.seq)) AS q20_rate,
  sum({_count_sql('r1.qual', '?-~')} + {_count_sql('r2.qual', '?-~')})
    / sum(length(r1.seq) + length(r2.seq)) AS q30_rate,
  sum({_count_sql('r1.seq', 'GC')} + {_count_sql('r2.seq', 'GC')})
    / sum({_count_sql('r1.seq', 'ACGT')} + {_count_sql('r2.seq', 'ACGT')}) AS gc_rate,
  avg(length(r1.seq)) AS mean_r1_length, avg(length(r2.seq)) AS mean_r2_length,
  1 - any_value(d.n) / count(*) AS duplication_rate
FROM records r JOIN (SELECT sample, count(*) AS n FROM (SELECT DISTINCT sample, r1.seq, r2.seq
  FROM records) GROUP BY sample) d USING (sample)
GROUP BY r.sample""")


def read_qc_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sample reads, bases, Q20/Q30, GC and duplication rates."""
    return rd.read_qc_summary(records(spark, data_dir))


PER_CYCLE_PROFILE_SQL = with_ctes(RECORDS, MATES, """bases AS (
  SELECT sample, mate, i AS cycle, substr(seq, i, 1) AS b, substr(qual, i, 1) AS q
  FROM (SELECT sample, mate, seq, qual, unnest(range(1, length(seq) + 1)) AS i FROM mates))""",
                                  final="""
SELECT sample, mate, cycle::INT AS cycle, count(*)::BIGINT AS reads, avg(ascii(q) - 33) AS mean_quality,
  avg((b = 'A')::INT) AS share_a, avg((b = 'C')::INT) AS share_c, avg((b = 'G')::INT) AS share_g,
  avg((b = 'T')::INT) AS share_t, avg((b = 'N')::INT) AS share_n
FROM bases GROUP BY sample, mate, cycle""")


def per_cycle_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base composition and mean quality per sample, mate and cycle."""
    prof = rd.per_cycle_profile(records(spark, data_dir))
    return prof.select("sample", "mate", F.col("cycle").cast("int"), F.col("reads").cast("long"),
                       "mean_quality", "share_a", "share_c", "share_g", "share_t", "share_n")


KMERS = """kmers AS (
  SELECT sample, mate, substr(seq, i, 20) AS kmer
  FROM (SELECT sample, mate, seq, unnest(range(1, length(seq) - 18)) AS i FROM mates)
  WHERE regexp_full_match(substr(seq, i, 20), '[ACGT]+'))"""

OVERREPRESENTED_KMERS_SQL = with_ctes(RECORDS, MATES, KMERS, """kcounts AS (
  SELECT sample, mate, kmer, count(*) AS occurrences,
    sum(count(*)) OVER (PARTITION BY sample, mate) AS windows,
    row_number() OVER (PARTITION BY sample, mate ORDER BY count(*) DESC, kmer) AS rank
  FROM kmers GROUP BY sample, mate, kmer)""", final="""
SELECT sample, mate, rank::INT AS rank, kmer, occurrences::BIGINT AS occurrences,
  occurrences / windows AS share
FROM kcounts WHERE rank <= 10""")


def overrepresented_kmers(spark: SparkSession, data_dir: str, k: int = 20,
                          top: int = 10) -> DataFrame:
    """Top ``top`` k-mers per sample and mate with their share of all windows."""
    return rd.overrepresented_kmers(records(spark, data_dir), k, top)


def approx_overrepresented_kmers(spark: SparkSession, data_dir: str, k: int = 20,
                                 report_share: float = 0.01,
                                 max_error_share: float = 0.001) -> DataFrame:
    """Heavy-hitter k-mers per sample and mate with bounded count error."""
    return rd.heavy_hitter_kmers(records(spark, data_dir), k, report_share, max_error_share)


SPLIT_BARCODES = """split AS (
  SELECT sample, run_file, record, substr(r1.seq, 1, 16) AS raw_barcode,
         substr(r1.seq, 17, 12) AS umi
  FROM records WHERE length(r1.seq) = 28)"""

CORRECT_BARCODES_SQL = with_ctes(
    RECORDS, SPLIT_BARCODES,
    "per_bc AS (SELECT sample, raw_barcode, count(*) AS n FROM split GROUP BY sample, raw_barcode)",
    """wl AS (SELECT sample, raw_barcode AS barcode, n FROM per_bc
              WHERE n >= 20 AND regexp_full_match(raw_barcode, '[ACGT]+'))""",
    """cand AS (SELECT p.sample, p.raw_barcode, w.barcode, w.n FROM per_bc p JOIN wl w
      ON p.sample = w.sample AND hamming(p.raw_barcode, w.barcode) = 1
      WHERE NOT EXISTS (SELECT 1 FROM wl x WHERE x.sample = p.sample AND x.barcode = p.raw_barcode))""",
    """best AS (SELECT sample, raw_barcode, count(*) AS n_best, min(barcode) AS barcode FROM (
      SELECT *, max(n) OVER (PARTITION BY sample, raw_barcode) AS top FROM cand) WHERE n = top
      GROUP BY sample, raw_barcode)""", final="""
SELECT s.sample, s.run_file, s.record, s.raw_barcode, s.umi,
  CASE WHEN w.barcode IS NOT NULL THEN s.raw_barcode WHEN b.n_best = 1 THEN b.barcode END AS barcode,
  CASE WHEN w.barcode IS NOT NULL THEN 'exact' WHEN b.n_best = 1 THEN 'corrected'
       WHEN b.n_best > 1 THEN 'ambiguous' ELSE 'no_match' END AS status
FROM split s LEFT JOIN wl w ON w.sample = s.sample AND w.barcode = s.raw_barcode
LEFT JOIN best b ON b.sample = s.sample AND b.raw_barcode = s.raw_barcode""")


def correct_barcodes(spark: SparkSession, data_dir: str,
                     min_records: int = rd.WHITELIST_MIN_RECORDS) -> DataFrame:
    """Barcode and molecule tag per single-cell record, rescued against a whitelist."""
    return rd.correct_barcodes(rd.split_barcode_umi(records(spark, data_dir)), min_records)


def approx_molecules_per_barcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reads and estimated distinct molecule tags per sample and raw barcode."""
    return rd.molecules_per_barcode(rd.split_barcode_umi(records(spark, data_dir)))


CALL_CELLS_SQL = """
WITH u AS (SELECT DISTINCT * FROM umi_counts),
t AS (SELECT sample, barcode, sum(umi_count)::BIGINT AS total FROM u GROUP BY sample, barcode),
r AS (SELECT *, row_number() OVER (PARTITION BY sample ORDER BY total DESC, barcode) AS rank FROM t),
p AS (SELECT sample, quantile_cont(total, 0.99) AS p99 FROM r WHERE rank <= 3000 GROUP BY sample)
SELECT sample, barcode, total, rank::INT AS rank, total >= p99 / 10 AS called
FROM r JOIN p USING (sample)"""


def call_cells(spark: SparkSession, data_dir: str, expected: int = 3000,
               quantile: float = 0.99, fraction: float = 0.1) -> DataFrame:
    """Cells versus empty droplets per sample from molecule totals."""
    from helixframe.operators.barcodes import call_cells as call
    umi = read_table(spark, data_dir, "umi_counts").dropDuplicates(
        ["sample", "barcode", "gene_id", "umi_count"])
    return call(umi, expected, quantile, fraction)


def trimmed_pairs(pairs: DataFrame) -> DataFrame:
    """Every record with trimmed mates and ``reason``, the first filter that these fail (null if none)."""
    trimmed = rd.trim_pairs(pairs)
    return trimmed.withColumn("reason", rd.read_filter_reason(
        F.col("r1.seq"), F.col("r1.qual"), F.col("r2.seq"), F.col("r2.qual")))


def trimming_summary(decided: DataFrame) -> DataFrame:
    """Per sample: pairs read and kept, bases cut by each step, and pairs dropped per reason."""
    return decided.groupBy("sample").agg(
        F.count("*").alias("pairs"), F.count_if(F.col("reason").isNull()).alias("kept"),
        F.sum(F.col("r1_poly_g") + F.col("r2_poly_g")).alias("poly_g_bases"),
        F.sum(F.col("r1_adapter") + F.col("r2_adapter")).alias("adapter_bases"),
        *[F.count_if(F.col("reason") == r).alias(r) for r in ("too_short", "too_many_n", "low_quality", "low_complexity")])


def trim_reads_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """What trimming does to each sample's pairs, without writing them."""
    return trimming_summary(trimmed_pairs(records(spark, data_dir)))


def trim_reads(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole read-trimming job: adapters, poly-G tails, pair filters, trimmed FASTQ per sample.

    Pairs are range-partitioned by (sample, run file, record) and sorted
    once; both mates are written from the same task into
    ``fastq/sample=<s>/mate=<1|2>`` as gzip text, so the R1 and R2 parts of
    a task hold the same pairs in the same order.  Returns, per sample, the
    pairs read and kept, bases removed by each trimming step and pairs
    dropped per filter reason.
    """
    out = out_dir or job_dir(spark, "trim_reads")
    # sorting, files and summary read the trimmed pairs: they are worked out once
    decided = rewritten(trimmed_pairs(records(spark, data_dir)).drop("landed_at"), job_dir(spark, "trimmed_pairs"))
    kept = decided.filter(F.col("reason").isNull())
    lines = kept.select("sample", "run_file", "record", F.inline(F.array(
        F.struct(F.lit(1).alias("mate"), rd.fastq_lines("r1").alias("value")),
        F.struct(F.lit(2).alias("mate"), rd.fastq_lines("r2").alias("value")))))
    (lines.repartitionByRange("sample", "run_file", "record")
     .sortWithinPartitions("sample", "mate", "run_file", "record")
     .select("sample", "mate", "value")
     .write.mode("overwrite").partitionBy("sample", "mate").option("compression", "gzip").text(f"{out}/fastq"))
    return trimming_summary(decided)
