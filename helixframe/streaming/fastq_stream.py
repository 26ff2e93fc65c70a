"""Continuous FASTQ ingest and a live per-file quality table with Structured Streaming.

Run files land as Parquet record files in a landing folder, in arrival
order.  Both jobs read that folder as a stream, drop records delivered
twice with a streaming ``dropDuplicates`` on the record key (its state
lives in the checkpoint, with no watermark, so a file landing months late
is still compared with everything seen), and keep their progress in a
checkpoint folder so a stop and restart neither loses nor repeats a record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from helixframe.functions.names import fastq_lane, fastq_sample
from helixframe.functions.sequences import count_quality_at_least
from helixframe.sources import fastq
from helixframe.sources.tables import read_text_partitions

STREAM_PAIR_COLUMNS = ["sample", "display_name", "lane", "run_file", "record", "read_name", "landed_at"]


def landing_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of raw records from the Parquet files of ``landing_dir``, oldest file first.

    The file age limit is lifted so that a file landing long after the
    others is still picked up.
    """
    schema = spark.read.parquet(landing_dir).schema
    reader = (spark.readStream.schema(schema).option("latestFirst", "false")
              .option("maxFileAge", "36500d"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def _unique_records(stream: DataFrame) -> DataFrame:
    return stream.dropDuplicates(["run_file", "record"])


def start_fastq_ingest(spark: SparkSession, landing_dir: str, table_dir: str, quarantine_dir: str,
                       checkpoint_dir: str, available_now: bool = True,
                       max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Start the ingest: valid pairs appended to a sample-partitioned table.

    Pairs whose mate headers name different reads go to ``quarantine_dir``.
    Both outputs use the streaming file sink, whose commit log makes each
    micro-batch visible exactly once; progress and deduplication state are
    kept under ``checkpoint_dir``.
    """
    parsed = fastq.parse_pairs(_unique_records(landing_stream(spark, landing_dir, max_files_per_trigger)))
    valid, bad = fastq.split_valid(parsed)
    queries = []
    for df, path, name, part in ((valid.select(*STREAM_PAIR_COLUMNS, "r1_seq", "r1_qual", "r2_seq", "r2_qual"),
                                  table_dir, "pairs", ["sample"]),
                                 (bad.select("run_file", "record", "read_name", "mate_name", "landed_at"),
                                  quarantine_dir, "quarantine", [])):
        writer = (df.writeStream.format("parquet").outputMode("append")
                  .option("checkpointLocation", f"{checkpoint_dir}/{name}"))
        if part:
            writer = writer.partitionBy(*part)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        queries.append(writer.start(path))
    return queries


def run_fastq_ingest(spark: SparkSession, landing_dir: str, table_dir: str, quarantine_dir: str,
                     checkpoint_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process everything landed so far, then return the pair table as written."""
    for q in start_fastq_ingest(spark, landing_dir, table_dir, quarantine_dir, checkpoint_dir,
                                True, max_files_per_trigger):
        q.awaitTermination()
    return read_text_partitions(spark, table_dir)


def run_quality_table(records: DataFrame) -> DataFrame:
    """Per run file: pairs, bases, Q30 rate and first landing time (stream or batch)."""
    bases = F.length("r1.seq") + F.length("r2.seq")
    q30 = count_quality_at_least("r1.qual", 30) + count_quality_at_least("r2.qual", 30)
    return (records.groupBy("run_file")
            .agg(F.count("*").alias("pairs"), F.sum(bases).alias("bases"), F.sum(q30).alias("q30"),
                 F.min("landed_at").alias("landed_at"))
            .select("run_file", fastq_sample("run_file").alias("sample"), fastq_lane("run_file").alias("lane"),
                    F.col("pairs").cast("long"), F.col("bases").cast("long"),
                    F.try_divide(F.col("q30").cast("double"), F.col("bases")).alias("q30_rate"),
                    "landed_at"))


def start_run_qc(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                 available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep a per-run-file quality table current as files land.

    The aggregation state (one row per run file) lives in the checkpoint.
    Each micro-batch writes the updated rows of the files it touched to
    ``table_dir/batch=<id>`` (overwriting that folder if the batch is
    replayed after a failure); :func:`read_run_qc` keeps the newest row per
    file, so rows of files that received no new records are never changed.
    """
    table = run_quality_table(_unique_records(landing_stream(spark, landing_dir, max_files_per_trigger)))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_dir}/batch={batch_id}")

    writer = (table.writeStream.outputMode("update").foreachBatch(publish)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_run_qc(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current per-file quality table: the newest published row of every run file."""
    rows = spark.read.parquet(table_dir)
    newest = rows.groupBy("run_file").agg(F.max("batch").alias("batch"))
    return rows.join(newest, ["run_file", "batch"]).drop("batch").select(
        "run_file", "sample", "lane", "pairs", "bases", "q30_rate", "landed_at")
