"""Codon changes on both strands and panels on a small map, worked out by hand."""

from pyspark.sql import functions as F

from helixframe.operators.coding import amino_acid, coding_changes
from helixframe.operators.panel import buffered_sites, place_on_map, summarize_chunks


def test_changes_on_both_strands(spark):
    # made-up genome: ATG GC|T TAA forward over two stretches and two tiles; the same bases read backwards are TTA AGC CAT
    tiles = spark.createDataFrame([("chr1", 0, "CCATGG"), ("chr1", 6, "CGGGTTAAC")], "contig string, start long, seq string")
    stretches = spark.createDataFrame([("t+", "g", "+", "chr1", 2, 7), ("t+", "g", "+", "chr1", 10, 14), ("t-", "h", "-", "chr1", 10, 14),
                                       ("t-", "h", "-", "chr1", 2, 7), ("end", "e", "+", "chr1", 12, 18)],
                                      "transcript_id string, gene_id string, strand string, contig string, start long, end long")
    variants = spark.createDataFrame([("chr1", 7, "C", "A"), ("chr1", 11, "T", "C"), ("chr1", 12, "T", "C"), ("chr1", 5, "A", "G"), ("chr1", 9, "G", "A")],
                                     "contig string, pos long, ref string, alt string")
    rows = {(r["pos"], r["transcript_id"]): (r["cds_pos"], r["protein_pos"], r["ref_codon"], r["alt_codon"], r["ref_aa"], r["alt_aa"], r["effect"], r["known"])
            for r in coding_changes(variants, stretches, tiles).collect()}
    assert rows == {
        (7, "t+"): (5, 2, "GCT", "GAT", "A", "D", "missense", True), (7, "t-"): (5, 2, "AGC", "ATC", "S", "I", "missense", True),
        (11, "t+"): (6, 2, "GCT", "GCC", "A", "A", "synonymous", True), (11, "t-"): (4, 2, "AGC", "GGC", "S", "G", "missense", True),
        (12, "t+"): (7, 3, "TAA", "CAA", "*", "Q", "stop_lost", True), (12, "t-"): (3, 1, "TTA", "TTG", "L", "L", "synonymous", True),
        (5, "t+"): (3, 1, "ATG", "ATG", "M", "M", "synonymous", False), (5, "t-"): (7, 3, "CAT", "CAT", "H", "H", "synonymous", False)}
    late = spark.createDataFrame([("chr1", 15, "C", "A"), ("chr1", 16, "N", "A")], "contig string, pos long, ref string, alt string")
    found = {r["pos"]: (r["cds_pos"], r["ref_codon"], r["effect"]) for r in coding_changes(late, stretches, tiles).collect()}
    assert found == {15: (3, "AAC", "missense"), 16: (4, None, "incomplete")}
    assert spark.range(1).select(amino_acid(F.lit("TGG"))).first()[0] == "W"


def test_sites_lie_on_the_map_and_in_chunks(spark):
    points = spark.createDataFrame([("chr1", 100, 1.0), ("chr1", 200, 3.0), ("chr1", 300, 9.0)], "contig string, pos long, cm double")
    sites = spark.createDataFrame([("chr1", p) for p in (50, 100, 150, 200, 220, 300, 900)] + [("chr2", 5_000_000)], "contig string, pos long")
    placed = place_on_map(sites, points)
    assert {(r["contig"], r["pos"]): round(r["cm"], 9) for r in placed.collect()} == {
        ("chr1", 50): 1, ("chr1", 100): 1, ("chr1", 150): 2, ("chr1", 200): 3, ("chr1", 220): 4.2, ("chr1", 300): 9, ("chr1", 900): 9, ("chr2", 5_000_000): 5}
    chunks = summarize_chunks(buffered_sites(placed, window=4, buffer=1.5))
    assert {tuple(r) for r in chunks.collect()} == {("chr1", 0, 50, 200, 4, 50, 220, 5), ("chr1", 1, 220, 220, 1, 200, 220, 2),
                                                    ("chr1", 2, 300, 900, 2, 300, 900, 2), ("chr2", 1, 5_000_000, 5_000_000, 1, 5_000_000, 5_000_000, 1)}
