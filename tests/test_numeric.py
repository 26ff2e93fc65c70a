"""Model-based operators against brute-force NumPy versions on rows the tests build."""

import math

import numpy as np
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from helixframe.operators import reads


def _points(spark, n=60, dims=4, seed=3):
    rng = np.random.default_rng(seed)
    x = np.vstack([rng.normal(0, 1, (n // 2, dims)), rng.normal(6, 1, (n - n // 2, dims))])
    x[1] = x[0]  # an exact duplicate point, so one distance is zero
    ids = [f"c{i:03d}" for i in range(n)]
    return x, ids, spark.createDataFrame([(i, [float(v) for v in row]) for i, row in zip(ids, x)],
                                         "cell_id string, v array<double>")


def test_heavy_hitter_kmers_within_bounds(spark):
    rng = np.random.default_rng(2)
    hot = "ACGTACGTTTGGCCAAGGTT"
    seqs = []
    for i in range(300):
        s = "".join(rng.choice(list("ACGT"), 60))
        if i % 3 == 0:
            s = s[:10] + hot + s[30:]
        seqs.append(s)
    df = spark.createDataFrame([Row(sample="s", run_file="f", record=i,
                                    r1=Row(header="@r", seq=s, qual="F" * len(s)),
                                    r2=Row(header="@r", seq=s[::-1], qual="F" * len(s)))
                                for i, s in enumerate(seqs)]).repartition(4)
    got = reads.heavy_hitter_kmers(df, 20, 0.01, 0.001).collect()
    counts, total = {}, 0
    for s in seqs:
        for i in range(len(s) - 19):
            counts[s[i:i + 20]] = counts.get(s[i:i + 20], 0) + 1
            total += 1
    reported = {r["kmer"]: r["est_occurrences"] for r in got if r["mate"] == 1}
    for kmer, f in counts.items():
        if f >= 0.01 * total:
            assert kmer in reported
    for kmer, est in reported.items():
        assert counts[kmer] >= 0.009 * total
        assert abs(est - counts[kmer]) <= 0.001 * total


def test_molecule_estimate_bound(spark):
    rows = [("s", "AAAACCCCGGGGTTTT", f"{i:012d}") for i in range(5000)] + \
           [("s", "CCCCAAAAGGGGTTTT", f"{i % 7:012d}") for i in range(50)]
    df = spark.createDataFrame(rows, "sample string, raw_barcode string, umi string")
    got = {r["raw_barcode"]: r["est_molecules"] for r in reads.molecules_per_barcode(df).collect()}
    assert abs(got["AAAACCCCGGGGTTTT"] - 5000) <= max(2, 0.03 * 5000)
    assert got["CCCCAAAAGGGGTTTT"] == 7
