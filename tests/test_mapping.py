"""Read mapping against an alignment with every stretch of a small genome."""

import numpy as np

from helixframe.operators.mapping import map_reads

TURN = str.maketrans("ACGT", "TGCA")


def _places(read: str, genome: dict[str, str]):
    """All (edits, gaps, contig, start, end, strand) with few enough edits, by comparing with every start."""
    most, found = len(read) // 20, []
    for strand in "+-":
        text = read if strand == "+" else read[::-1].translate(TURN)
        for contig, bases in genome.items():
            for start in range(len(bases) + 1):
                row = [(j, j) for j in range(min(len(text) + most, len(bases) - start) + 1)]
                for i, letter in enumerate(text, 1):
                    fresh = [(i, i)]
                    for j in range(1, len(row)):
                        wrong = letter == "N" or letter != bases[start + j - 1]
                        fresh.append(min((row[j - 1][0] + wrong, row[j - 1][1]), (row[j][0] + 1, row[j][1] + 1),
                                         (fresh[j - 1][0] + 1, fresh[j - 1][1] + 1)))
                    row = fresh
                    if min(row)[0] > most:
                        break
                else:
                    found += [(e, g, contig, start, start + j, strand) for j, (e, g) in enumerate(row) if e <= most]
    return sorted(found)


def _expected(read, genome):
    found = _places(read, genome)
    if not found:
        return None
    edits, _, contig, start, end, strand = found[0]
    unique = all(e > edits or (c == contig and s == strand and abs(a - start) <= 10) for e, _, c, a, _, s in found)
    return contig, start, end, strand, edits, unique


def test_reads_lie_where_a_full_search_puts_them(spark):
    rng = np.random.default_rng(6)
    one = "".join(rng.choice(list("ACGT"), 330))
    genome = {"chr1": one, "chr2": "".join(rng.choice(list("ACGT"), 100)) + one[100:180] + "AT" * 25}
    reads = ["", "ACGTACG", "N" * 30, "".join(rng.choice(list("ACGT"), 60)), "AT" * 12, one[-30:] + "GC", "G" + one[:45], one[110:170]]
    for _ in range(60):  # made up: cut from known places, then changed
        contig = rng.choice(list(genome))
        n = int(rng.choice([18, 25, 43, 60]))
        start = int(rng.integers(0, len(genome[contig]) - n))
        bases = list(genome[contig][start:start + n])
        for _ in range(rng.integers(0, n // 20 + 2)):
            at = int(rng.integers(0, len(bases)))
            bases[at:at + 1] = [[], ["N"], [rng.choice(list("ACGT"))], [bases[at], rng.choice(list("ACGT"))]][rng.integers(0, 4)]
        text = "".join(bases)
        reads.append(text if rng.random() < 0.5 else text[::-1].translate(TURN))
    tiles = spark.createDataFrame([(c, s, g[s:s + 100]) for c, g in genome.items() for s in range(0, len(g), 100)],
                                  "contig string, start long, seq string")
    table = spark.createDataFrame([(r,) for r in [*reads, reads[-1], None]], "seq string")
    got = {r["seq"]: tuple(r)[1:] for r in map_reads(table, tiles, tile_bases=100).collect()}
    for read in reads:
        expected = _expected(read, genome) if len(read) >= 10 else None
        assert got.get(read) == expected, read
    assert sum(r in got for r in reads) > 35
    assert map_reads(table.limit(0), tiles, tile_bases=100).count() == 0


def test_seeds_of_few_reads_are_not_broadcast(spark, capsys):
    tiles = spark.createDataFrame([("chr1", 0, "ACGTTGCA" * 10)], "contig string, start long, seq string")
    reads = spark.createDataFrame([("ACGTTGCA" * 4,)], "seq string")
    capsys.readouterr()
    map_reads(reads, tiles, tile_bases=100).explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join [code" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)


def test_the_genome_is_not_broadcast(spark, capsys):
    tiles = spark.createDataFrame([("chr1", 0, "ACGTTGCA" * 10)], "contig string, start long, seq string")
    reads = spark.createDataFrame([("ACGTTGCA" * 4,)], "seq string")
    capsys.readouterr()
    map_reads(reads, tiles, tile_bases=100).explain()
    assert "Broadcast" not in capsys.readouterr().out
