"""Genes of reads and molecule tags, on small made-up tables."""

from collections import Counter

import numpy as np

from helixframe.operators.molecules import assign_genes, assign_probes, count_molecules


def test_tags_fold_into_better_supported_neighbours(spark):
    rng = np.random.default_rng(8)
    tags = ["".join(t) for t in rng.choice(list("ACGT"), (12, 4))]
    rows = [("s", f"c{rng.integers(0, 3)}", f"g{rng.integers(0, 2)}", str(rng.choice(tags))) for _ in range(600)]
    rows += [("s", c, g, u[:i] + "ACGT"[rng.integers(0, 4)] + u[i + 1:]) for (_, c, g, u), i in zip(rows[:300], rng.integers(0, 4, 300), strict=True)]
    rows += [("s", "c0", "g0", "ACNT"), ("s", "c9", "g9", "NNNN"), ("s", "c8", "g0", "AAAA"), ("s", "c8", "g0", "AAAC")]
    support = Counter(r for r in rows if set(r[3]) <= set("ACGT"))
    expected = {}
    for (s, c, g, u), n in support.items():
        near = [m for (s2, c2, g2, v), m in support.items() if (s2, c2, g2) == (s, c, g) and sum(a != b for a, b in zip(u, v, strict=True)) == 1]
        kept, reads = expected.get((s, c, g), (0, 0))
        expected[(s, c, g)] = (kept + all(m <= n for m in near), reads + n)
    table = spark.createDataFrame(rows, "sample string, barcode string, gene_id string, umi string")
    got = {(r["sample"], r["barcode"], r["gene_id"]): (r["umi_count"], r["reads"]) for r in count_molecules(table).collect()}
    assert got == expected
    assert got[("s", "c8", "g0")] == (2, 2)  # equal support folds neither


def test_reads_find_their_probe(spark):
    one, two, three = "ACGTACGGTC", "TTGACCATGG", "GGGTTTCCCA"
    probes = spark.createDataFrame([("p1", "g1", one, True), ("p2", "g2", two, True), ("p3", "g3", three, False), ("p4", "g1", "CATCATGATG", True)],
                                   "probe_id string, gene_id string, probe_seq string, included boolean")
    seqs = [one, "NN" + one + "A", "ACGTATTTTC", one[:5] + "ACGTC", one[:7], one + two, three + "AC", one + three, "AAAAAAAAAAAA", None, one + "CATCATGATG"]
    reads = spark.createDataFrame([("f", i, s) for i, s in enumerate(seqs)], "run_file string, record long, seq string")
    got = {r["record"]: (r["status"], r["gene_id"]) for r in assign_probes(reads, probes, max_mismatches=2).collect()}
    none = ("no_probe", None)
    assert [got[i] for i in range(len(seqs))] == [("assigned", "g1"), ("assigned", "g1"), none, ("assigned", "g1"), none, ("ambiguous", None),
                                                   ("excluded", None), ("assigned", "g1"), none, none, ("assigned", "g1")]


def test_reads_take_the_one_gene_they_overlap(spark):
    genes = spark.createDataFrame([("g1", "chr1", 100, 200), ("g2", "chr1", 190, 300), ("g1", "chr1", 150, 160)],
                                  "gene_id string, contig string, start long, end long")
    rows = [("chr1", 90, 101, True), ("chr1", 90, 100, True), ("chr1", 195, 196, True), ("chr2", 100, 150, True), ("chr1", 250, 260, False),
            (None, None, None, None)]
    placed = spark.createDataFrame([("f", i, *r) for i, r in enumerate(rows)], "run_file string, record long, contig string, start long, end long, unique boolean")
    got = {r["record"]: (r["status"], r["gene_id"]) for r in assign_genes(placed, genes).collect()}
    assert [got[i] for i in range(6)] == [("assigned", "g1"), ("intergenic", None), ("ambiguous", None), ("intergenic", None),
                                          ("multimapped", None), ("unmapped", None)]
