"""Reference panels for imputation: sites on the genetic map, cut into overlapping chunks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from helixframe.operators.intervals import overlap_join

#: Without map points, a million bases count as a centimorgan.
BASES_PER_CM = 1_000_000


def place_on_map(sites: DataFrame, points: DataFrame) -> DataFrame:
    """Add ``cm`` to sites (``contig``, ``pos``), interpolated between the map's points (``contig``, ``pos``, ``cm``).

    Beyond a contig's first and last point their own values hold.  The
    stretches between points are joined to the sites by overlap, so a contig's
    sites needn't be sorted in one task.
    """
    ahead = Window.partitionBy("contig").orderBy("pos")  # the map is reference data
    stretches = (points.select("contig", "pos", "cm").distinct()
                 .select("contig", F.col("pos").alias("r_start"), F.col("cm").alias("from_cm"),
                         F.lead("pos").over(ahead).alias("r_end"), F.lead("cm").over(ahead).alias("to_cm"))
                 .where("r_end is not null"))
    ends = points.groupBy("contig").agg(F.min("pos").alias("first_pos"), F.min_by("cm", "pos").alias("first_cm"),
                                        F.max_by("cm", "pos").alias("last_cm"))
    spots = sites.select("contig", "pos").distinct()
    between = overlap_join(spots.withColumns({"start": F.col("pos"), "end": F.col("pos") + 1}), stretches).select(
        "contig", "pos", (F.col("from_cm") + (F.col("to_cm") - F.col("from_cm")) * (F.col("pos") - F.col("r_start"))
                          / (F.col("r_end") - F.col("r_start"))).alias("between"))
    edge = F.when(F.col("pos") < F.col("first_pos"), F.col("first_cm")).otherwise(F.col("last_cm"))
    placed = spots.join(between, ["contig", "pos"], "left").join(ends, "contig", "left").select(
        "contig", "pos", F.coalesce("between", edge, F.col("pos") / BASES_PER_CM).alias("cm"))
    return sites.join(placed, ["contig", "pos"])


def buffered_sites(sites: DataFrame, window: float = 4.0, buffer: float = 0.5) -> DataFrame:
    """The sites of every chunk and its surroundings: ``chunk``, and ``core`` where the site is the chunk's own.

    Chunks are ``window`` centimorgans wide.  Sites up to ``buffer`` from the
    outermost ones of a chunk belong to its surroundings, so a site is looked
    for in its own chunk and the two beside it alone.
    """
    if not 0 <= buffer <= window:
        raise ValueError("the buffer can't be wider than the window")
    own = sites.withColumn("own", F.floor(F.col("cm") / window))
    cores = own.groupBy("contig", F.col("own").alias("chunk")).agg(F.min("cm").alias("low"), F.max("cm").alias("high"))
    near = own.withColumn("chunk", F.explode(F.array(F.col("own") - 1, F.col("own"), F.col("own") + 1)))
    return (near.join(cores, ["contig", "chunk"])
            .where((F.col("cm") >= F.col("low") - buffer) & (F.col("cm") <= F.col("high") + buffer))
            .withColumn("core", F.col("own") == F.col("chunk")).drop("own", "low", "high"))


def summarize_chunks(placed: DataFrame) -> DataFrame:
    """Extent and number of sites of every chunk's core and of its buffered region."""
    core = F.when(F.col("core"), F.col("pos"))
    return placed.groupBy("contig", "chunk").agg(
        F.min(core).alias("core_start"), F.max(core).alias("core_end"), F.count(core).alias("core_sites"),
        F.min("pos").alias("buffer_start"), F.max("pos").alias("buffer_end"), F.count("*").alias("buffer_sites"))
