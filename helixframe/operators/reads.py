"""Read processing: trimming, filtering, quality summaries and k-mer statistics.

Inputs are pair tables with one row per (run_file, record) and the mates in
``r1``/``r2`` structs (or flat ``r1_seq``/``r1_qual`` columns after ingest).
Per-base work is expressed with built-in string and array functions, so it
runs inside the JVM; per-cycle counts explode reads into bases and rely on
partial aggregation to shrink them before the shuffle.  k-mers are counted
with NumPy, from pieces of reads that hold many windows each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from helixframe.functions.sequences import count_matching, count_quality_at_least
from helixframe.session import ship_package

# Read filter defaults: minimum length, maximum N bases, the quality below
# which a base counts as low, the maximum low-quality share and the minimum
# share of positions whose base differs from the previous one.
MIN_LENGTH = 15
MAX_N = 5
LOW_QUALITY = 15
MAX_LOW_QUALITY_SHARE = 0.40
MIN_COMPLEXITY = 0.30
POLY_G_MIN = 10
#: Read pairs for each task that counts k-mers.
KMER_RECORDS_PER_TASK = 25_000
#: Length of the part of a k-mer that decides which task counts it.
KMER_KEY = 9


def mates(records: DataFrame, *keys: str) -> DataFrame:
    """One row per record and mate: ``(*keys, mate, seq, qual)``."""
    both = F.array(
        F.struct(F.lit(1).alias("mate"), F.col("r1.seq").alias("seq"), F.col("r1.qual").alias("qual")),
        F.struct(F.lit(2).alias("mate"), F.col("r2.seq").alias("seq"), F.col("r2.qual").alias("qual")))
    return records.select(*keys, F.inline(both))


def trim_poly_g(seq: F.Column, qual: F.Column, min_run: int = POLY_G_MIN):
    """(trimmed seq, trimmed qual, removed) for a trailing run of >= ``min_run`` G."""
    run = F.length(seq) - F.length(F.rtrim(seq, F.lit("G")))
    removed = F.when(run >= min_run, run).otherwise(F.lit(0))
    keep = F.length(seq) - removed
    return seq.substr(F.lit(1), keep), qual.substr(F.lit(1), keep), removed


def poly_g_trimmed(records: DataFrame, min_run: int = POLY_G_MIN) -> DataFrame:
    """Both mates of every record with trailing poly-G runs removed."""
    m = mates(records, "run_file", "record")
    seq, qual, removed = trim_poly_g(F.col("seq"), F.col("qual"), min_run)
    return m.select("run_file", "record", "mate", seq.alias("seq"), qual.alias("qual"),
                    removed.cast("int").alias("removed"))


def _mate_checks(seq: F.Column, qual: F.Column) -> dict[str, F.Column]:
    length = F.length(seq)
    low = F.length(qual) - count_quality_at_least(qual, LOW_QUALITY)
    runs = F.length(F.regexp_replace(seq, r"(.)\1+", "$1"))
    complexity = F.when(length < 2, F.lit(0.0)).otherwise(
        (runs - 1) / (length - 1))
    return {"too_short": length < MIN_LENGTH,
            "too_many_n": count_matching(seq, "N") > MAX_N,
            "low_quality": F.try_divide(low, length) > MAX_LOW_QUALITY_SHARE,
            "low_complexity": complexity < MIN_COMPLEXITY}


def read_filter_reason(r1_seq, r1_qual, r2_seq, r2_qual) -> F.Column:
    """First failing reason of a pair (either mate), in a fixed order; null if it passes."""
    c1, c2 = _mate_checks(r1_seq, r1_qual), _mate_checks(r2_seq, r2_qual)
    reason = None
    for name in ("too_short", "too_many_n", "low_quality", "low_complexity"):
        fails = F.coalesce(c1[name], F.lit(False)) | F.coalesce(c2[name], F.lit(False))
        reason = F.when(fails, F.lit(name)) if reason is None else reason.when(fails, F.lit(name))
    return reason


def filter_reads(records: DataFrame) -> DataFrame:
    """Pass/fail decision and the first failing reason for every pair."""
    reason = read_filter_reason(F.col("r1.seq"), F.col("r1.qual"), F.col("r2.seq"), F.col("r2.qual"))
    return records.select("run_file", "record", reason.alias("reason")).select(
        "run_file", "record", F.col("reason").isNull().alias("passed"), "reason")


def read_qc_summary(records: DataFrame) -> DataFrame:
    """Per-sample reads, bases, Q20/Q30 and GC rates, mean lengths, duplication rate.

    The duplication rate counts distinct (r1, r2) sequence pairs with a
    separate two-step distinct count, shuffled by the sequences themselves,
    so one large sample is spread over many tasks.
    """
    l1, l2 = F.length("r1.seq"), F.length("r2.seq")
    stats = (records.groupBy("sample").agg(
        F.count("*").alias("pairs"),
        F.sum(l1 + l2).alias("bases"),
        F.sum(count_quality_at_least("r1.qual", 20) + count_quality_at_least("r2.qual", 20)).alias("q20"),
        F.sum(count_quality_at_least("r1.qual", 30) + count_quality_at_least("r2.qual", 30)).alias("q30"),
        F.sum(count_matching("r1.seq", "GC") + count_matching("r2.seq", "GC")).alias("gc"),
        F.sum(count_matching("r1.seq", "ACGT") + count_matching("r2.seq", "ACGT")).alias("acgt"),
        F.avg(l1).alias("mean_r1_length"), F.avg(l2).alias("mean_r2_length")))
    distinct_pairs = (records.select("sample", F.col("r1.seq").alias("s1"), F.col("r2.seq").alias("s2"))
                      .distinct().groupBy("sample").agg(F.count("*").alias("distinct_pairs")))
    return (stats.join(distinct_pairs, "sample").select(
        "sample", F.col("pairs").cast("long"), (F.col("pairs") * 2).cast("long").alias("reads"),
        F.col("bases").cast("long"),
        F.try_divide(F.col("q20"), F.col("bases")).alias("q20_rate"),
        F.try_divide(F.col("q30"), F.col("bases")).alias("q30_rate"),
        F.try_divide(F.col("gc"), F.col("acgt")).alias("gc_rate"),
        "mean_r1_length", "mean_r2_length",
        (F.lit(1.0) - F.col("distinct_pairs") / F.col("pairs")).alias("duplication_rate")))


def per_cycle_profile(records: DataFrame) -> DataFrame:
    """Reads, mean quality and base shares per sample, mate and cycle; empty reads reach no cycle."""
    m = mates(records, "sample").where("seq != ''")
    bases = m.select("sample", "mate", F.posexplode(
        F.arrays_zip(F.split("seq", "").alias("b"), F.split("qual", "").alias("q"))))
    b = F.col("col.b")
    shares = [(F.count_if(b == base) / F.count("*")).alias(f"share_{base.lower()}")
              for base in "ACGTN"]
    return (bases.groupBy("sample", "mate", (F.col("pos") + 1).alias("cycle"))
            .agg(F.count("*").alias("reads"),
                 F.avg(F.ascii(F.col("col.q")) - 33).alias("mean_quality"), *shares))


def kmer_windows(seq: F.Column, k: int) -> F.Column:
    """Array of every window of ``k`` characters of ``seq`` (empty if shorter)."""
    n = F.length(seq) - k + 1
    return F.when(n > 0, F.transform(F.sequence(F.lit(1), n), lambda i: seq.substr(i, F.lit(k)))
                  ).otherwise(F.array().cast("array<string>"))


def _bases(texts: pd.Series) -> tuple[str, np.ndarray]:
    """The texts joined by line ends, and 0 to 3 for each A, C, G and T of them, 4 for other characters."""
    text = "\n".join(texts)
    number = np.full(256, 4, np.uint8)
    number[np.frombuffer(b"ACGT", np.uint8)] = range(4)
    return text, number[np.frombuffer(text.encode("ascii", "replace"), np.uint8)]


def _whole_windows(bases: np.ndarray, k: int) -> np.ndarray:
    """Starts of the windows of ``k`` characters that are all A, C, G or T."""
    others = np.r_[0, np.cumsum(bases == 4)]
    return np.flatnonzero(others[k:] == others[:-k])


def _numbered(bases: np.ndarray, k: int) -> np.ndarray:
    """A value for every window of ``k`` bases, in alphabetical order."""
    if k > 31:  # too long for an integer
        return np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(bases + 1, k)).view(f"S{k}")[:, 0]
    value = np.zeros(len(bases) - k + 1, np.int64)
    for i in range(k):
        value = value * 4 + bases[i:i + len(value)]
    return value


def _least_parts(bases: np.ndarray, k: int) -> np.ndarray:
    """For every window of ``k`` bases the least of the mixed values of its parts of ``KMER_KEY`` bases."""
    width = min(KMER_KEY, k)
    least = _numbered(bases, width).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    least ^= least >> np.uint64(32)
    covered, wanted = 1, k - width + 1
    while covered < wanted:
        step = min(covered, wanted - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    return least


def _kmer_pieces(k: int, tasks: int):
    """Cut reads into pieces whose windows go to one task, and join those of a batch, sample and mate."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for (sample, mate), part in pdf.groupby(["sample", "mate"], sort=False):
                text, bases = _bases(part["seq"])
                if len(bases) < k:
                    continue
                at = _whole_windows(bases, k)
                task = (_least_parts(bases, k)[at] % np.uint64(tasks)).astype(np.int64)
                first = np.flatnonzero(np.r_[True, (np.diff(at) != 1) | (np.diff(task) != 0)][:len(at)])
                last = np.r_[first[1:], len(at)][:len(first)] - 1
                pieces = pd.Series([text[i:j] for i, j in zip(at[first].tolist(), (at[last] + k).tolist())], dtype=object)
                found = pieces.groupby(task[first]).agg("\n".join)
                yield pd.DataFrame({"sample": sample, "mate": mate, "task": found.index, "pieces": found.to_numpy()})
    return cut


def _top_windows(k: int, top: int):
    """Count a task's windows; ``windows`` is their number for each sample and mate, given once."""
    def count(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for (sample, mate), part in pdf.groupby(["sample", "mate"], sort=False):
            text, bases = _bases(part["pieces"])
            at = _whole_windows(bases, k)
            values = _numbered(bases, k)[at]
            kmers, occurrences = np.unique(values, return_counts=True)
            for i, best in enumerate(np.argsort(-occurrences, kind="stable")[:top]):
                start = at[np.argmax(values == kmers[best])]
                out.append((sample, mate, text[start:start + k], occurrences[best], 0 if i else len(at)))
        return pd.DataFrame(out, columns=["sample", "mate", "kmer", "occurrences", "windows"])
    return count


def overrepresented_kmers(records: DataFrame, k: int = 20, top: int = 10) -> DataFrame:
    """Most frequent k-mers per sample and mate with their share of all windows.

    Neighbouring windows mostly share the part by which they are dealt to
    tasks, so they travel as one piece of the read, not as a text each.
    Equal windows meet in one task; only its ``top`` ones are compared further.
    """
    ship_package(records.sparkSession)
    tasks = max(1, -(-records.count() // KMER_RECORDS_PER_TASK))
    reads = mates(records, "sample").select("sample", "mate", "seq").where("sample is not null and seq is not null")
    counts = (reads.mapInPandas(_kmer_pieces(k, tasks), "sample string, mate int, task long, pieces string")
              .repartition(tasks, "task").groupBy("task")
              .applyInPandas(_top_windows(k, top), "sample string, mate int, kmer string, occurrences long, windows long"))
    group = Window.partitionBy("sample", "mate")
    return (counts.withColumns({"all": F.sum("windows").over(group),
                                "rank": F.row_number().over(group.orderBy(F.desc("occurrences"), "kmer"))})
            .where(F.col("rank") <= top)
            .select("sample", "mate", "rank", "kmer", "occurrences", (F.col("occurrences") / F.col("all")).alias("share")))


# --- heavy hitters with bounded error ---------------------------------------

def _misra_gries_reduce(counts: dict, capacity: int) -> dict:
    """Keep ``capacity`` counters: subtract the (capacity+1)-th largest count."""
    if len(counts) <= capacity:
        return counts
    cut = sorted(counts.values(), reverse=True)[capacity]
    return {key: c - cut for key, c in counts.items() if c > cut}


def _partition_summaries(k: int, capacity: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summaries: dict[tuple, dict] = {}
        for pdf in batches:
            for (sample, mate), part in pdf.groupby(["sample", "mate"], sort=False):
                counts = summaries.setdefault((sample, mate), {})
                windows = (s[i:i + k] for s in part["seq"] if s for i in range(len(s) - k + 1))
                batch = pd.Series([w for w in windows if not w.strip("ACGT")], dtype=object)
                for kmer, c in batch.value_counts().items():
                    counts[kmer] = counts.get(kmer, 0) + int(c)
                summaries[(sample, mate)] = _misra_gries_reduce(counts, capacity)
        rows = [(s, m, kmer, c) for (s, m), counts in summaries.items() for kmer, c in counts.items()]
        yield pd.DataFrame(rows, columns=["sample", "mate", "kmer", "count"])
    return summarise


def heavy_hitter_kmers(records: DataFrame, k: int = 20, report_share: float = 0.01,
                       max_error_share: float = 0.001) -> DataFrame:
    """k-mers with share >= ``report_share`` per sample and mate, with bounded error.

    Each task keeps a Misra-Gries summary of ``capacity`` counters per
    (sample, mate), reduced after every Arrow batch, so memory stays
    bounded whatever the partition size.  A task's summary under-counts a
    k-mer by at most its own windows / (capacity + 1); Spark sums the
    summaries by k-mer, so the merged estimate under-counts by at most
    ``N / (capacity + 1)`` (N = counted windows), which the capacity keeps
    below half of ``max_error_share``.  Reporting k-mers whose estimate is at
    least ``report_share - max_error_share / 2`` keeps every true heavy
    hitter and nothing below ``report_share - max_error_share``.
    """
    capacity = int(2.0 / max_error_share) + 1
    m = mates(records, "sample")
    totals = (m.select("sample", "mate", F.size(F.filter(kmer_windows(F.col("seq"), k),
                                                         lambda w: w.rlike("^[ACGT]+$"))).alias("n"))
              .groupBy("sample", "mate").agg(F.sum("n").alias("windows")))
    ship_package(records.sparkSession)
    summaries = m.select("sample", "mate", "seq").mapInPandas(
        _partition_summaries(k, capacity), "sample string, mate int, kmer string, count long")
    merged = summaries.groupBy("sample", "mate", "kmer").agg(F.sum("count").alias("est"))
    threshold = report_share - max_error_share / 2
    return (merged.join(totals, ["sample", "mate"])
            .filter(F.col("est") >= F.lit(threshold) * F.col("windows"))
            .select("sample", "mate", "kmer", F.col("est").cast("long").alias("est_occurrences"),
                    (F.col("est") / F.col("windows")).alias("est_share")))


# --- single-cell barcodes ---------------------------------------------------

BARCODE_LENGTH = 16
UMI_LENGTH = 12
WHITELIST_MIN_RECORDS = 20


def split_barcode_umi(records: DataFrame, barcode_length: int = BARCODE_LENGTH,
                      umi_length: int = UMI_LENGTH) -> DataFrame:
    """Raw barcode and molecule tag from R1 of single-cell reads of the expected length."""
    r1 = F.col("r1.seq")
    return (records.filter(F.length(r1) == barcode_length + umi_length)
            .select("sample", "run_file", "record",
                    F.substring(r1, 1, barcode_length).alias("raw_barcode"),
                    F.substring(r1, barcode_length + 1, umi_length).alias("umi")))


def _substitutions(barcode: F.Column, length: int) -> F.Column:
    """Every sequence one A/C/G/T substitution away from ``barcode``."""
    positions = F.sequence(F.lit(1), F.lit(length))
    bases = F.array(*[F.lit(b) for b in "ACGT"])
    return F.flatten(F.transform(positions, lambda i: F.transform(
        F.filter(bases, lambda b: b != barcode.substr(i, F.lit(1))),
        lambda b: F.concat(barcode.substr(F.lit(1), i - 1), b, barcode.substr(i + 1, F.lit(length))))))


def correct_barcodes(split: DataFrame, min_records: int = WHITELIST_MIN_RECORDS,
                     length: int = BARCODE_LENGTH) -> DataFrame:
    """Rescue barcodes one substitution away from a per-sample whitelist.

    The whitelist holds raw barcodes of only A, C, G, T seen in at least
    ``min_records`` records.  Decisions are made once per distinct raw
    barcode (a small table next to the records) and joined back.
    """
    per_barcode = split.groupBy("sample", "raw_barcode").agg(F.count("*").alias("records"))
    whitelist = (per_barcode.filter((F.col("records") >= min_records)
                                    & F.col("raw_barcode").rlike("^[ACGT]+$"))
                 .select("sample", F.col("raw_barcode").alias("barcode"),
                         F.col("records").alias("wl_records")))
    misses = per_barcode.join(whitelist.withColumnRenamed("barcode", "raw_barcode"),
                              ["sample", "raw_barcode"], "left_anti")
    neighbours = misses.select("sample", "raw_barcode",
                               F.explode(_substitutions(F.col("raw_barcode"), length)).alias("barcode"))
    hits = (neighbours.join(whitelist, ["sample", "barcode"])
            .groupBy("sample", "raw_barcode")
            .agg(F.max("wl_records").alias("best"),
                 F.max_by("barcode", F.struct("wl_records", "barcode")).alias("candidate"),
                 F.count_if(F.lit(True)).alias("n")))
    tied = (neighbours.join(whitelist, ["sample", "barcode"]).join(hits, ["sample", "raw_barcode"])
            .filter(F.col("wl_records") == F.col("best"))
            .groupBy("sample", "raw_barcode").agg(F.count("*").alias("n_best")))
    decided = (per_barcode.select("sample", "raw_barcode")
               .join(whitelist.select("sample", F.col("barcode").alias("raw_barcode"),
                                      F.lit(True).alias("listed")), ["sample", "raw_barcode"], "left")
               .join(hits, ["sample", "raw_barcode"], "left")
               .join(tied, ["sample", "raw_barcode"], "left")
               .select("sample", "raw_barcode",
                       F.when(F.col("listed"), F.lit("exact"))
                       .when(F.col("n_best") == 1, F.lit("corrected"))
                       .when(F.col("n_best") > 1, F.lit("ambiguous"))
                       .otherwise(F.lit("no_match")).alias("status"),
                       F.when(F.col("listed"), F.col("raw_barcode"))
                       .when(F.col("n_best") == 1, F.col("candidate")).alias("barcode")))
    return (split.join(decided, ["sample", "raw_barcode"], "left")
            .select("sample", "run_file", "record", "raw_barcode", "umi", "barcode", "status"))


def molecules_per_barcode(split: DataFrame, lg_nom_entries: int = 16) -> DataFrame:
    """Reads and estimated distinct molecule tags per sample and raw barcode.

    Distinct tags are counted with a theta sketch: exact while a barcode has
    fewer than ``2**lg_nom_entries`` distinct tags, within about
    ``1/sqrt(2**lg_nom_entries)`` relative error above that.  Sketches are
    merged map-side, so a barcode with a huge share of the reads costs one
    sketch per task, not its reads.
    """
    return (split.groupBy("sample", "raw_barcode")
            .agg(F.count("*").alias("reads"),
                 F.theta_sketch_estimate(F.theta_sketch_agg("umi", lg_nom_entries)).alias("est"))
            .select("sample", "raw_barcode", F.col("reads").cast("long"),
                    F.col("est").cast("long").alias("est_molecules")))


# --- adapter trimming -------------------------------------------------------

# Start of the Illumina TruSeq adapter, read into when a fragment is shorter
# than the read.
ADAPTER = "AGATCGGAAGAGC"
# Shortest fragment found by the overlap of its mates, and the most positions
# at which these may differ.
MIN_OVERLAP = 30
MAX_OVERLAP_DIFFERENCES = 5
COMPLEMENT = np.arange(256, dtype=np.uint8)
COMPLEMENT[[ord(c) for c in "ACGT"]] = [ord(c) for c in "TGCA"]


def base_matrix(seqs: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """The reads' bases as one row of bytes each, filled up with 0, and their lengths."""
    rows = np.array([s.encode("ascii", "replace") for s in seqs], "S")
    return rows.view(np.uint8).reshape(len(rows), -1), seqs.str.len().to_numpy()


def fragment_length(r1: pd.Series, r2: pd.Series, min_overlap: int, max_differences: int) -> np.ndarray:
    """Length of the fragment that both mates cover whole, 0 where they don't show one.

    It is the greatest length at which the start of the first mate and the
    reverse complement of the start of the second agree.
    """
    (a, n), (b, m) = base_matrix(r1), base_matrix(r2)
    b, shorter = COMPLEMENT[b], np.minimum(n, m)
    found = np.zeros(len(a), np.int32)
    for length in range(int(shorter.max(initial=0)), min_overlap - 1, -1):
        rows = np.flatnonzero((shorter >= length) & (found == 0))
        apart = (a[rows, :length] != b[rows, :length][:, ::-1]).sum(axis=1)
        found[rows[apart <= max_differences]] = length
    return found


def overlap_column(r1: F.Column, r2: F.Column, min_overlap: int = MIN_OVERLAP,
                   max_differences: int = MAX_OVERLAP_DIFFERENCES) -> F.Column:
    """:func:`fragment_length` of two sequence columns."""
    @F.pandas_udf("int")
    def length(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(fragment_length(a, b, min_overlap, max_differences))
    return length(r1, r2)


def trim_pairs(records: DataFrame, adapter: str = ADAPTER, poly_g: int = POLY_G_MIN) -> DataFrame:
    """Trailing poly-G, then what was read beyond the fragment, removed from both mates of every pair.

    A fragment shorter than its reads shows in mates that are each other's
    reverse complement over its whole length; both keep that length.  Other
    mates are cut from their first full copy of ``adapter`` on.  Returns the
    records with trimmed ``r1``/``r2`` structs and the bases removed by each
    step.
    """
    ship_package(records.sparkSession)
    # plain columns until the end: of a struct, Spark would copy each field's whole expression to wherever it is used
    out = records
    for mate in ("r1", "r2"):
        _, _, removed = trim_poly_g(F.col(f"{mate}.seq"), F.col(f"{mate}.qual"), poly_g)
        out = out.withColumn(f"{mate}_poly_g", removed)
    for mate in ("r1", "r2"):
        out = out.withColumn(f"{mate}_seq", F.col(f"{mate}.seq").substr(F.lit(1), F.length(f"{mate}.seq") - F.col(f"{mate}_poly_g")))
    out = out.withColumn("fragment", overlap_column(F.col("r1_seq"), F.col("r2_seq")))
    for mate in ("r1", "r2"):
        seq = F.col(f"{mate}_seq")
        at = F.instr(seq, adapter)
        keep = F.when(F.col("fragment") > 0, F.col("fragment")).when(at > 0, at - 1).otherwise(F.length(seq))
        out = out.withColumn(f"{mate}_keep", keep)
    for mate in ("r1", "r2"):
        seq, keep = F.col(f"{mate}_seq"), F.col(f"{mate}_keep")
        out = out.withColumn(f"{mate}_adapter", F.length(seq) - keep).withColumn(
            mate, F.struct(F.col(f"{mate}.header").alias("header"), seq.substr(F.lit(1), keep).alias("seq"),
                           F.col(f"{mate}.qual").substr(F.lit(1), keep).alias("qual")))
    return out.drop("fragment", "r1_seq", "r2_seq", "r1_keep", "r2_keep")


def fastq_lines(mate: str) -> F.Column:
    """The four FASTQ lines of one mate as a single text value."""
    return F.concat_ws("\n", F.col(f"{mate}.header"), F.col(f"{mate}.seq"), F.lit("+"), F.col(f"{mate}.qual"))
