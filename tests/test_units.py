"""Hand-worked cases for operators, on small rows built by each test."""

import math

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from helixframe.functions.contigs import contig_rank, normalize_contig
from helixframe.functions.names import fastq_display_name, fastq_lane, fastq_sample, gtf_attribute
from helixframe.operators import cell_qc, contrasts, normalize, reads


def test_fastq_file_names(spark):
    df = spark.createDataFrame([("runs/r1/pbmc_S1_L002_R1_001.fastq.gz",), ("x/lib_L001.fq",)], "p string")
    got = df.select(fastq_sample("p"), fastq_display_name("p"), fastq_lane("p")).collect()
    assert tuple(got[0]) == ("pbmc_S1", "pbmc", 2)
    assert tuple(got[1]) == ("lib", "lib", 1)


def test_contig_names_and_order(spark):
    names = ["1", "22", "MT", "KI270728.1", "chr1", "X", "*", "chr10", "chrY"]
    df = spark.createDataFrame([(n,) for n in names], "c string")
    norm = [r[0] for r in df.select(normalize_contig("c")).collect()]
    assert norm == ["chr1", "chr22", "chrMT", "KI270728.1", "chr1", "chrX", "*", "chr10", "chrY"]
    ordered = (df.select(normalize_contig("c").alias("c")).distinct()
               .orderBy(contig_rank("c"), "c").collect())
    assert [r[0] for r in ordered] == ["chr1", "chr10", "chr22", "chrX", "chrY", "chrMT", "KI270728.1", "*"]


def test_gtf_attribute_absent_is_null(spark):
    df = spark.createDataFrame([('gene_id "G1"; gene_name "A";',), ('gene_id "G2"; gene_biotype "x";',)],
                               "a string")
    assert [r[0] for r in df.select(gtf_attribute("a", "gene_name")).collect()] == ["A", None]


def test_gene_flags(spark):
    from helixframe.sources.genes import flag_genes
    names = ["MT-CO1", "mt-Co1", "RPL3", "HBB", "HBP1", "HBEGF", "HB", None]
    rows = [("1", "src", "gene", i + 1, i + 10, ".", "+", ".",
             f'gene_id "G{i}";' + (f' gene_name "{n}";' if n else "")) for i, n in enumerate(names)]
    gm = spark.createDataFrame(rows, "seqname string, source string, feature string, start long, end long, "
                                     "score string, strand string, frame string, attributes string")
    got = {r["gene_id"]: (r["mt"], r["ribo"], r["hb"]) for r in flag_genes(gm).collect()}
    assert got["G0"] == (True, False, False)
    assert got["G1"] == (False, False, False)
    assert got["G2"] == (False, True, False)
    assert got["G3"] == (False, False, True)
    assert got["G4"] == (False, False, False)
    assert got["G5"] == (False, False, True)
    assert got["G6"] == (False, False, False)
    assert got["G7"] == (False, False, False)


@pytest.mark.parametrize("values,expected", [([1, 2, 3, 4, 8], [False] * 5),
                                             ([1, 2, 3, 4, 9], [False, False, False, False, True]),
                                             ([0, 0, 0, 1], [False, False, False, True])])
def test_mad_outliers(spark, values, expected):
    df = spark.createDataFrame([("s", i, float(v)) for i, v in enumerate(values)], "sample string, i int, x double")
    stats = cell_qc.median_and_mad(df, ["x"], ["sample"])
    got = (df.join(stats, "sample").withColumn("o", cell_qc.is_mad_outlier("x", 5))
           .orderBy("i").select("o").collect())
    assert [r[0] for r in got] == expected


def test_mito_limit_is_strict(spark):
    rows = [Row(sample="s", cell_id=str(i), log1p_total_counts=1.0, log1p_n_genes_by_counts=1.0,
                pct_counts_in_top_20_genes=50.0, pct_counts_mt=float(m)) for i, m in enumerate([8, 9, 10, 11, 12])]
    got = cell_qc.filter_cells_mad(spark.createDataFrame(rows), k=5, max_mt=10).orderBy("cell_id").collect()
    assert [r["kept"] for r in got] == [True, True, True, False, False]


def test_normalize_log1p_example(spark):
    df = spark.createDataFrame([("c", "g1", 1), ("c", "g2", 3)], "cell_id string, gene_id string, umi_count long")
    got = sorted(r["logx"] for r in normalize.normalize_log1p(df).collect())
    assert got == pytest.approx([math.log(2501), math.log(7501)])


def test_contrasts_from_three_groups(spark):
    g = spark.createDataFrame([("A",), ("B",), ("C",), ("B",), (None,)], "celltype string")
    got = contrasts.make_contrasts(g).collect()
    rest = {r["contrast_id"]: (r["reference"], r["test"]) for r in got if r["mode"] == "group_vs_rest"}
    assert rest == {"A_VS_rest": (["A"], ["B", "C"]), "B_VS_rest": (["B"], ["A", "C"]),
                    "C_VS_rest": (["C"], ["A", "B"])}
    assert sorted(r["contrast_id"] for r in got if r["mode"] == "pairwise") == ["A_VS_B", "A_VS_C", "B_VS_C"]


def test_contrasts_need_two_groups(spark):
    with pytest.raises(ValueError):
        contrasts.make_contrasts(spark.createDataFrame([("A",)], "celltype string"))


def test_expressed_gene_boundary(spark):
    cells = spark.createDataFrame([(str(i), "A" if i < 5 else "B") for i in range(10)], "cell_id string, celltype string")
    groups = spark.createDataFrame([("k", "reference", "A"), ("k", "test", "B")],
                                   "contrast_id string, side string, celltype string")
    e = spark.createDataFrame([("0", "once", 1), ("0", "twice", 1), ("7", "twice", 2)],
                              "cell_id string, gene_id string, umi_count long")
    got = [r["gene_id"] for r in contrasts.filter_expressed(e, cells, groups).collect()]
    assert got == ["twice"]


def test_detection_rate_example(spark):
    members = spark.createDataFrame([("k", c, "test") for c in "abc"], "contrast_id string, cell_id string, side string")
    e = spark.createDataFrame([("a", "g1", 1), ("b", "g1", 1), ("b", "g2", 1), ("c", "g1", 1), ("c", "g2", 1),
                               ("c", "g3", 1)], "cell_id string, gene_id string, umi_count long")
    kept = spark.createDataFrame([("k", g) for g in ["g1", "g2", "g3"]], "contrast_id string, gene_id string")
    got = {r["cell_id"]: r["ngeneson"] for r in contrasts.detection_rate(e, members, kept).collect()}
    assert got == pytest.approx({"a": -1.0, "b": 0.0, "c": 1.0})


def test_poly_g_trim(spark):
    pairs = spark.createDataFrame([Row(run_file="f", record=0, r1=Row(header="@a", seq="ACGT" + "G" * 10, qual="I" * 14),
                                       r2=Row(header="@a", seq="AC" + "G" * 9, qual="I" * 11)),
                                   Row(run_file="f", record=1, r1=Row(header="@b", seq="G" * 12, qual="#" * 12),
                                       r2=Row(header="@b", seq="GGGGGGGGGGNG", qual="#" * 12))])
    got = {(r["record"], r["mate"]): (r["seq"], r["qual"], r["removed"]) for r in reads.poly_g_trimmed(pairs).collect()}
    assert got[(0, 1)] == ("ACGT", "IIII", 10)
    assert got[(0, 2)] == ("AC" + "G" * 9, "I" * 11, 0)
    assert got[(1, 1)] == ("", "", 12)
    assert got[(1, 2)] == ("GGGGGGGGGGNG", "#" * 12, 0)


def test_read_filter_reasons_in_order(spark):
    good = "ACGTTGCAAGCTTAGC"
    rows = [("short", "ACG", "FFF", good, "F" * 16),
            ("n", "N" * 6 + good, "F" * 22, good, "F" * 16),
            ("lowq", good, "#" * 16, good, "F" * 16),
            ("lowc", "A" * 20, "F" * 20, good, "F" * 16),
            ("ok", good, "F" * 16, good, "F" * 16)]
    df = spark.createDataFrame([Row(run_file=n, record=0, r1=Row(header="@x", seq=s1, qual=q1),
                                    r2=Row(header="@x", seq=s2, qual=q2)) for n, s1, q1, s2, q2 in rows])
    got = {r["run_file"]: r["reason"] for r in reads.filter_reads(df).collect()}
    assert got == {"short": "too_short", "n": "too_many_n", "lowq": "low_quality", "lowc": "low_complexity",
                   "ok": None}


def test_adapter_trimming(spark):
    # made-up pairs: a fragment of 40 bases read into the adapter with errors, one without overlap, plain reads
    adapter, fragment = reads.ADAPTER, "ACGTTGCAACTGATCGATTACGGCATCAAGCTTACGGAT" + "N"
    back = fragment[::-1].translate(str.maketrans("ACGT", "TGCA"))
    pairs = [(fragment + adapter[:7], "C" + back[1:] + adapter[:5]), ("ACGTTGCA" + adapter + "TTTT", "TTGCAACG" + adapter[:5]),
             ("ACGTTGCAAGA", "ACGTTGCAAG" + "G" * 12), ("", "")]
    rows = [Row(run_file="f", record=i, r1=Row(header="@a", seq=a, qual="F" * len(a)), r2=Row(header="@a", seq=b, qual="F" * len(b)))
            for i, (a, b) in enumerate(pairs)]
    got = reads.trim_pairs(spark.createDataFrame(rows)).orderBy("record").collect()
    assert [(len(r["r1"]["seq"]), len(r["r2"]["seq"])) for r in got] == [(40, 40), (8, 13), (11, 9), (0, 0)]
    assert [(r["r1_adapter"], r["r2_adapter"], r["r2_poly_g"]) for r in got] == [(7, 5, 0), (17, 0, 0), (0, 0, 13), (0, 0, 0)]
    assert got[0]["r2"]["qual"] == "F" * 40


def test_each_step_of_trimming_is_worked_out_once(spark, capsys):
    mate = "struct<header: string, seq: string, qual: string>"
    pairs = spark.createDataFrame([], f"run_file string, record long, r1 {mate}, r2 {mate}")
    trimmed = reads.trim_pairs(pairs)
    reason = reads.read_filter_reason(F.col("r1.seq"), F.col("r1.qual"), F.col("r2.seq"), F.col("r2.qual"))
    capsys.readouterr()
    trimmed.select("record", "r1", "r2", reason.alias("reason")).explain()
    assert 0 < capsys.readouterr().out.count(f", {reads.ADAPTER})") <= 4  # whether and where, in both mates


def test_count_entries_are_cleaned_by_more_tasks_when_there_are_more(spark, monkeypatch):
    from helixframe.sources import counts
    monkeypatch.setattr(counts, "ROWS_PER_TASK", 50)
    raw = spark.range(5000).selectExpr("'s' AS sample", "concat('b', id % 500) AS barcode", "concat('g', id) AS gene_id", "1L AS umi_count")
    entries = counts.clean_counts(raw)
    assert entries.rdd.getNumPartitions() == 100
    assert entries.count() == 5000


def test_count_entries_keep_their_tasks_in_joins(spark, monkeypatch):
    from helixframe.sources import counts
    monkeypatch.setattr(counts, "ROWS_PER_TASK", 50)
    raw = spark.range(100).selectExpr("'s' AS sample", "concat('b', id) AS barcode", "'g' AS gene_id", "1L AS umi_count")
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "23")
    try:
        assert counts.clean_counts(raw).rdd.getNumPartitions() == 23
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)


def test_cell_metrics_are_worked_out_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    columns = "cell_id string, sample string, log1p_total_counts double, log1p_n_genes_by_counts double, " \
              "pct_counts_in_top_20_genes double, pct_counts_mt double"
    qc = spark.range(10).selectExpr("string(id) AS cell_id", "'s' AS sample", "1D AS log1p_total_counts", "1D AS log1p_n_genes_by_counts",
                                    "1D AS pct_counts_in_top_20_genes", "1D AS pct_counts_mt").mapInPandas(count, columns)
    assert cell_qc.filter_cells_mad(qc).where("kept").count() == 10
    assert seen.value == 10
