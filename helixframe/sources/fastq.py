"""Paired FASTQ records as a validated pair table.

Raw records arrive as ``(run_file, record, r1, r2, landed_at)`` where
``r1``/``r2`` are ``struct<header, seq, qual>`` and ``run_file`` is the R1
path.  Sample, display name and lane come from the file name; the read name
from the R1 header.  A pair whose R2 header names another read is
quarantined, not returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helixframe.functions.names import fastq_display_name, fastq_lane, fastq_sample, read_name

PAIR_COLUMNS = ["sample", "display_name", "lane", "run_file", "record", "read_name",
                "r1_seq", "r1_qual", "r2_seq", "r2_qual"]


def distinct_records(read_pairs: DataFrame) -> DataFrame:
    """One row per (run_file, record): records delivered twice count once."""
    return read_pairs.dropDuplicates(["run_file", "record"])


def with_sample(df: DataFrame) -> DataFrame:
    return df.withColumn("sample", fastq_sample("run_file"))


def parse_pairs(records: DataFrame) -> DataFrame:
    """Sample, display name, lane, read names and a mate-name check per record."""
    return records.select(
        fastq_sample("run_file").alias("sample"),
        fastq_display_name("run_file").alias("display_name"),
        fastq_lane("run_file").alias("lane"),
        "run_file", "record",
        read_name("r1.header").alias("read_name"),
        read_name("r2.header").alias("mate_name"),
        F.col("r1.seq").alias("r1_seq"), F.col("r1.qual").alias("r1_qual"),
        F.col("r2.seq").alias("r2_seq"), F.col("r2.qual").alias("r2_qual"),
        *[c for c in ["landed_at"] if c in records.columns])


def split_valid(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid pairs, quarantined pairs) by whether both mates name the same read."""
    same = F.coalesce(F.col("read_name") == F.col("mate_name"), F.lit(False))
    return parsed.filter(same).drop("mate_name"), parsed.filter(~same)


def require_rows(df: DataFrame, what: str) -> None:
    if df.limit(1).count() == 0:
        raise ValueError(f"no input: {what} is empty")
