"""What single-base variants change in proteins: codons and amino acids of every coding transcript."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from helixframe.operators.intervals import overlap_join

#: The standard genetic code: amino acids of the codons in the order TTT, TTC, TTA, TTG, TCT, ... GGG; * is a stop.
GENETIC_CODE = "FFLLSSSSYY**CC*WLLLLPPPPHHQQRRRRIIIMTTTTNNKKSSRRVVVVAAAADDEEGGGG"


def amino_acid(codon: F.Column) -> F.Column:
    """One-letter amino acid of a codon of T, C, A and G."""
    at = [F.instr(F.lit("TCAG"), F.substring(codon, i, 1)) - 1 for i in (1, 2, 3)]
    return F.substring(F.lit(GENETIC_CODE), at[0] * 16 + at[1] * 4 + at[2] + 1, F.lit(1))


def coding_sequences(stretches: DataFrame, tiles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(stretches with ``before``, the coding bases ahead of each on the forward strand; forward sequence of each transcript).

    ``stretches`` holds ``transcript_id, gene_id, strand, contig, start, end``
    (0-based, half-open), ``tiles`` the genome.  Bases beyond a contig's end
    read N.  A transcript is joined in one row; its length is bounded by
    biology, not by the data.
    """
    ordered = Window.partitionBy("transcript_id").orderBy("start", "end")
    placed = stretches.withColumn("before", F.coalesce(
        F.sum(F.col("end") - F.col("start")).over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    spans = tiles.select("contig", F.col("start").alias("r_start"), (F.col("start") + F.length("seq")).alias("r_end"), "seq")
    first = F.greatest("start", "r_start")
    part = F.substring("seq", (first - F.col("r_start") + 1).cast("int"), (F.least("end", "r_end") - first).cast("int"))
    bases = overlap_join(placed.select("transcript_id", "contig", "start", "end", "before"), spans).select(
        "transcript_id", "before", first.alias("at"), part.alias("part"))
    stretch = bases.groupBy("transcript_id", "before").agg(F.sort_array(F.collect_list(F.struct("at", "part"))).alias("parts"))
    filled = placed.select("transcript_id", "before", (F.col("end") - F.col("start")).cast("int").alias("size")).join(
        stretch, ["transcript_id", "before"], "left").select("transcript_id", "before", F.rpad(
            F.coalesce(F.array_join(F.transform("parts", lambda p: p["part"]), ""), F.lit("")), F.col("size"), F.lit("N")).alias("part"))
    whole = filled.groupBy("transcript_id").agg(F.sort_array(F.collect_list(F.struct("before", "part"))).alias("parts"))
    return placed, whole.select("transcript_id", F.array_join(F.transform("parts", lambda p: p["part"]), "").alias("forward"))


def coding_changes(variants: DataFrame, stretches: DataFrame, tiles: DataFrame) -> DataFrame:
    """Codon and amino acid before and after each variant, per coding transcript that it hits.

    ``variants`` holds single-base ``contig, pos`` (from 1)``, ref, alt``.
    ``known`` is false where ``ref`` isn't the genome's base.  ``effect`` is
    'incomplete', with null codons, where a codon lacks a base.
    """
    placed, sequences = coding_sequences(stretches, tiles)
    spans = placed.select("transcript_id", "gene_id", "strand", "contig", F.col("start").alias("r_start"), F.col("end").alias("r_end"), "before")
    hits = overlap_join(variants.withColumns({"start": F.col("pos") - 1, "end": F.col("pos")}), spans).groupBy(
        "contig", "pos", "ref", "alt", "transcript_id", "gene_id", "strand").agg(
        F.min(F.col("before") + F.col("start") - F.col("r_start")).alias("ahead"))
    back = F.col("strand") == "-"
    turned = F.reverse(F.translate("forward", "ACGT", "TGCA"))
    found = (hits.join(sequences, "transcript_id")
             .withColumn("known", F.substring("forward", (F.col("ahead") + 1).cast("int"), F.lit(1)) == F.col("ref"))
             .withColumn("place", F.when(back, F.length("forward") - 1 - F.col("ahead")).otherwise(F.col("ahead")))
             .withColumn("base", F.when(back, F.translate("alt", "ACGT", "TGCA")).otherwise(F.col("alt")))
             .withColumn("codon", F.substring(F.when(back, turned).otherwise(F.col("forward")),
                                              (F.floor(F.col("place") / 3) * 3 + 1).cast("int"), F.lit(3))))
    whole = F.col("codon").rlike("^[ACGT]{3}$")
    changed = F.overlay("codon", "base", (F.col("place") % 3 + 1).cast("int"), F.lit(1))
    coded = found.withColumns({"ref_codon": F.when(whole, F.col("codon")), "alt_codon": F.when(whole, changed)}).withColumns(
        {"ref_aa": amino_acid(F.col("ref_codon")), "alt_aa": amino_acid(F.col("alt_codon"))})
    effect = (F.when(F.col("ref_codon").isNull(), "incomplete").when(F.col("ref_aa") == F.col("alt_aa"), "synonymous")
              .when(F.col("alt_aa") == "*", "stop_gained").when(F.col("ref_aa") == "*", "stop_lost").otherwise("missense"))
    return coded.select("contig", "pos", "ref", "alt", "transcript_id", "gene_id", (F.col("place") + 1).cast("long").alias("cds_pos"),
                        (F.floor(F.col("place") / 3) + 1).cast("long").alias("protein_pos"), "ref_codon", "alt_codon", "ref_aa", "alt_aa",
                        effect.alias("effect"), "known")
