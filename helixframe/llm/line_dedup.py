"""Repeated and nearly repeated lines across documents, found without Python code.

Equal lines meet by hash.  For lines a few edits apart, each distinct line of
length l is cut into ``max_edits + 1`` segments: a line within ``max_edits``
edits must hold one of them unchanged, at a place that the two lengths narrow
down to a few.  Lines that share such a segment are compared by an edit
distance that gives up outside its band.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helixframe.llm.joins import join_small
from helixframe.session import checkpointed

MAX_EDITS = 2
MIN_CHARS = 20
#: Frequent letters, whose counts rule most pairs out that share a segment by being variants of one line.
COUNTED = "etaoinsr"


def _segment(length: Column, i: int, parts: int) -> tuple[Column, Column]:
    """Start (from 0) and length of segment ``i`` of a line; the last ones take what division leaves."""
    base, longer = F.floor(length / parts), parts - length % parts
    start = base * i + F.greatest(F.lit(i) - longer, F.lit(0))
    return start, base + (longer <= i).cast("int")


def segment_keys(line: Column, max_edits: int) -> list[tuple[bool, Column]]:
    """Hashes of the substrings at which a line may hold a segment of a line no longer than it.

    Each comes with whether it is also one of the line's own segments.  For a
    line shorter by ``gap``, segment i may have moved by the edits before it,
    and the edits behind it must make up for the rest of the gap.
    """
    keys = []
    for gap in range(max_edits + 1):
        length = F.length(line) - gap
        for i in range(max_edits + 1):
            start, size = _segment(length, i, max_edits + 1)
            for shift in range(max(-i, gap - (max_edits - i)), min(i, gap + max_edits - i) + 1):
                part = F.substring(line, (start + shift + 1).cast("int"), size.cast("int"))
                keys.append((gap == 0 and shift == 0, F.xxhash64(length, F.lit(i), part)))
    return keys


def letter_counts(line: Column) -> Column:
    """Counts of eight letters, each modulo 256, in the eight bytes of a long."""
    counts = [(F.length(line) - F.length(F.replace(line, F.lit(c)))).cast("long") for c in COUNTED]
    packed = F.lit(0).cast("long")
    for k, count in enumerate(counts):
        packed = packed.bitwiseOR(F.shiftleft(count.bitwiseAND(F.lit(255)), 8 * k))
    return packed


def count_difference(a: Column, b: Column) -> Column:
    """Sum of the differences of two lines' letter counts; an edit adds two at most."""
    total = F.lit(0)
    for k in range(len(COUNTED)):
        apart = F.abs(F.shiftrightunsigned(a, 8 * k).bitwiseAND(F.lit(255)) - F.shiftrightunsigned(b, 8 * k).bitwiseAND(F.lit(255)))
        total = total + F.least(apart, 256 - apart)
    return total


def similar_lines(lines: DataFrame, firsts: DataFrame, max_edits: int, min_chars: int) -> DataFrame:
    """Pairs of distinct lines at most ``max_edits`` edits apart, as ``hash`` and the ``earlier`` line's first place.

    ``lines`` holds ``line`` and its ``hash``; ``firsts`` the ``hash`` and first
    place of each distinct line.
    """
    found = segment_keys(F.col("line"), max_edits)
    keyed = (lines.where(F.length("line") >= max(min_chars, 2 * (max_edits + 1)))
             .select("hash", F.array(*[k for _, k in found], letter_counts(F.col("line"))).alias("keys"))
             .groupBy("hash").agg(F.first("keys").alias("keys"))
             .withColumn("letters", F.col("keys")[len(found)]))
    held = keyed.select("hash", "letters", F.explode(F.slice("keys", 1, len(found))).alias("key"))
    own = F.array(*[F.col("keys")[k] for k, (is_own, _) in enumerate(found) if is_own])
    cut = keyed.select(F.col("hash").alias("other"), F.col("letters").alias("other_letters"), F.explode(own).alias("key"))
    alike = (held["key"] == cut["key"]) & (held["hash"] != cut["other"]) & (
        count_difference(held["letters"], cut["other_letters"]) <= 2 * max_edits)
    pairs = checkpointed(held.join(cut, alike).select(
        F.least("hash", "other").alias("a"), F.greatest("hash", "other").alias("b")).distinct())
    wanted = checkpointed(pairs.select(F.col("a").alias("hash")).union(pairs.select("b")).distinct())
    texts = checkpointed(join_small(lines.select("hash", "line"), wanted, "hash", "left_semi").dropDuplicates(["hash"]))
    places = join_small(firsts.select("hash", "first"), wanted, "hash", "left_semi")
    near = (pairs.join(texts.toDF("a", "line_a"), "a").join(texts.toDF("b", "line_b"), "b")
            .where(F.levenshtein("line_a", "line_b", max_edits) >= 0).select("a", "b")
            .join(places.toDF("a", "first_a"), "a").join(places.toDF("b", "first_b"), "b"))
    later = F.col("first_a") > F.col("first_b")
    return near.select(F.when(later, F.col("a")).otherwise(F.col("b")).alias("hash"),
                       F.least("first_a", "first_b").alias("earlier"))


def split_words(text: Column) -> Column:
    """Words as ``near_duplicates`` takes them."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.filter(F.split(lower, r"[ \t\n\x0B\f\r]+"), lambda word: word != "")


def shingles(words: Column, width: int) -> Column:
    """Distinct hashes of the runs of ``width`` words; fewer words are one run.

    ``words`` must be a written column: an expression would be computed anew for each run.
    """
    runs = F.sequence(F.lit(1), F.greatest(F.size(words) - width + 1, F.lit(1)))
    return F.array_distinct(F.transform(runs, lambda i: F.xxhash64(F.slice(words, i, width))))


def _without(docs: DataFrame, by_source: DataFrame) -> DataFrame:
    """The documents with ``kept_lines``: what is left of those that lose lines, else null."""
    dropped = checkpointed(by_source.groupBy(F.col("doc_id").alias("dropped_from")).agg(
        F.flatten(F.collect_list("drops")).alias("drops")))
    kept = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("drops", F.xxhash64(F.xxhash64(line), i)))
    joined = join_small(docs, dropped, F.col("doc_id") == F.col("dropped_from"), "left", F.size("drops"))
    return joined.withColumn("kept_lines", F.when(F.col("drops").isNotNull(), kept))


def _text() -> Column:
    """The text that the kept lines make up."""
    return F.when(F.col("kept_lines").isNull(), F.col("text")).otherwise(F.array_join("kept_lines", "\n"))


def whole_copies(docs: DataFrame, by_source: DataFrame, percent: int, width: int) -> DataFrame:
    """Pairs ``doc_id`` and ``source`` that stay similar enough if the document keeps the lines it has from there.

    The texts compared are those that the documents end with, so a step that
    links documents of this similarity finds each pair.  For that, the source
    must not be left as a copy itself.
    """
    most = checkpointed(by_source.where("source != doc_id and 2 * size > chars").select("doc_id", "source"))
    pairs = checkpointed(most.join(most.select(F.col("doc_id").alias("source")), "source", "left_anti").select("doc_id", "source"))
    members = checkpointed(pairs.select("doc_id").union(pairs.select("source")).distinct())
    left = _without(join_small(docs.select("doc_id", "text"), members, "doc_id", "left_semi"),
                    by_source.join(pairs, ["doc_id", "source"], "left_anti"))
    texts = checkpointed(left.select("doc_id", split_words(_text()).alias("words")))
    both = pairs.join(texts, "doc_id").join(texts.toDF("source", "source_words"), "source")
    own, other = shingles(F.col("words"), width), shingles(F.col("source_words"), width)
    same = F.size(F.array_intersect(own, other))
    alike = 100 * same >= percent * (F.size(own) + F.size(other) - same)
    # several texts may have one doc_id: all must be similar
    return checkpointed(both.select("doc_id", "source", alike.alias("alike"))).groupBy("doc_id", "source").agg(
        F.min("alike").alias("alike")).where("alike").select("doc_id", "source")


def drop_repeated_lines(docs: DataFrame, max_edits: int = MAX_EDITS, min_chars: int = MIN_CHARS,
                        leave_percent: int | None = None, width: int = 5) -> DataFrame:
    """Remove lines that an earlier line of the corpus equals, or is at most ``max_edits`` edits from.

    Earlier means a lower ``doc_id``, or a higher place in the same document.
    Lines shorter than ``min_chars`` are compared for equality alone, and
    blank lines stay.  With ``leave_percent``, a document made up mostly of
    one other document's lines keeps them if the two share so many hundredths
    of their runs of ``width`` words: a step that removes whole documents of
    that similarity then finds it whole, rather than a few odd lines of it.

    Returns the rows and columns of ``docs`` with the shortened ``text``, and
    ``dropped_lines``, their number.  Null texts stay null.  Rows without a
    ``doc_id`` are neither changed nor compared; rows with the same
    ``doc_id`` count as one document.
    """
    if "dropped_lines" in docs.columns:
        raise ValueError("the documents already have a column dropped_lines")
    names = docs.columns
    docs = docs.toDF(*[c if c in ("doc_id", "text") else f"column_{i}" for i, c in enumerate(names)])
    lines = (docs.where("doc_id is not null and text is not null")
             .select("doc_id", F.length("text").alias("chars"), F.posexplode(F.split("text", "\n")).alias("place", "line"))
             .where("trim(line) != ''").withColumn("hash", F.xxhash64("line")))
    firsts = checkpointed(lines.select("hash", "doc_id", "place").groupBy("hash").agg(
        F.min(F.struct("doc_id", "place")).alias("first"), F.count("*").alias("n")))
    near = similar_lines(lines, firsts, max_edits, min_chars).groupBy("hash").agg(F.min("earlier").alias("earlier"))
    repeated = firsts.select("hash", "first", "n").join(near, "hash", "left").where("n > 1 or earlier is not null")
    drops = (lines.select("hash", "doc_id", "place", "chars", F.length("line").alias("size")).join(repeated, "hash")
             .where("earlier is not null or first != struct(doc_id, place)")
             .select("doc_id", "chars", "size", F.xxhash64("hash", "place").alias("drop"),
                     F.coalesce("earlier", "first")["doc_id"].alias("source")))
    by_source = drops.groupBy("doc_id", "source").agg(
        F.sum("size").alias("size"), F.max("chars").alias("chars"), F.collect_set("drop").alias("drops"))
    if leave_percent is not None:
        by_source = checkpointed(by_source)
        by_source = by_source.join(whole_copies(docs, by_source, leave_percent, width), ["doc_id", "source"], "left_anti")
    shortened = _without(docs, by_source)
    gone = F.when(F.col("kept_lines").isNull(), F.lit(0)).otherwise(F.size(F.split("text", "\n")) - F.size("kept_lines"))
    return shortened.select(*[(_text() if c == "text" else F.col(c)).alias(name) for c, name in zip(docs.columns, names, strict=True)],
                            gone.alias("dropped_lines"))
