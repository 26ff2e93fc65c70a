import random
from collections import Counter

import pytest

from helixframe.operators import reads

PAIRS = "sample string, r1 struct<seq:string,qual:string>, r2 struct<seq:string,qual:string>"


@pytest.fixture()
def pairs(spark, monkeypatch):
    """Made-up overlapping reads of one stretch, some with N or a run of G, counted by several tasks."""
    monkeypatch.setattr(reads, "KMER_RECORDS_PER_TASK", 40)
    draw = random.Random(1)
    stretch = "".join(draw.choices("ACGT", k=300))
    rows = []
    for i in range(200):
        at = draw.randrange(200)
        first, second = stretch[at:at + 90], stretch[at:at + draw.randrange(5, 90)][::-1]
        if i % 7 == 0:
            first = first[:40] + "N" + first[41:]
        if i % 11 == 0:
            second = second + "G" * 30
        rows.append((f"s{i % 2}", (first, ""), (second if i % 13 else None, "")))
    return rows


@pytest.mark.parametrize("k", [5, 20, 35])
def test_kmers_counted_by_several_tasks_equal_a_plain_count(spark, pairs, k):
    counts = {}
    for sample, *both in pairs:
        for mate, (seq, _) in enumerate(both, 1):
            windows = [seq[i:i + k] for i in range(len(seq or "") - k + 1)]
            counts.setdefault((sample, mate), Counter()).update(w for w in windows if not w.strip("ACGT"))
    want = [(*group, rank, kmer, n, pytest.approx(n / found.total())) for group, found in sorted(counts.items())
            for rank, (kmer, n) in enumerate(sorted(found.items(), key=lambda item: (-item[1], item[0]))[:10], 1)]
    got = reads.overrepresented_kmers(spark.createDataFrame(pairs, PAIRS), k).collect()
    assert sorted(map(tuple, got)) == want


def test_reads_travel_in_few_pieces(spark, pairs):
    long_reads = reads.mates(spark.createDataFrame(pairs, PAIRS), "sample").where("length(seq) = 90").toPandas()
    pieces = "\n".join(p for out in reads._kmer_pieces(20, 1000)([long_reads]) for p in out["pieces"])
    assert len(pieces) < 6 * long_reads["seq"].str.len().sum()  # all windows together have 16 times their letters
