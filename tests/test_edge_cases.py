"""Small tables with odd rows, and the results worked out by hand."""

from pyspark.sql import Row
from helixframe.operators import reads
from helixframe.sources.tables import read_back, read_text_partitions


def _record(**changes):
    base = {"source_file": "a.vcf", "contig": "1", "pos": 5, "ref": "A", "alt": "G", "genotypes": {"s": "0/1:1.0"}}
    return Row(**(base | changes))


def test_empty_reads_reach_no_cycle(spark):
    mate = Row(header="@a", seq="AC", qual="FF")
    row = Row(sample="s", run_file="f", record=0, r1=mate, r2=Row(header="@a", seq="", qual=""))
    got = reads.per_cycle_profile(spark.createDataFrame([row])).collect()
    assert sorted((r["mate"], r["cycle"], r["reads"]) for r in got) == [(1, 1, 1), (1, 2, 1)]


def test_sample_names_that_look_like_numbers_stay_apart(spark, out_dir):
    df = spark.createDataFrame([("007", 1), ("7", 2)], "sample string, n int")
    df.write.mode("overwrite").partitionBy("sample").parquet(out_dir)
    for found in (read_back(spark, out_dir, df), read_text_partitions(spark, out_dir)):
        assert {(r["sample"], r["n"]) for r in found.collect()} == {("007", 1), ("7", 2)}
