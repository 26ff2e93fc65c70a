"""From raw documents to token ids: the steps that prepare a training corpus, in order.

Every step takes what the one before it kept, so quality filtering spares the
later steps the junk, repeated lines go before whole documents are compared,
and test passages go before anything is encoded.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helixframe.llm.decontamination import mark_contamination
from helixframe.llm.line_dedup import drop_repeated_lines
from helixframe.llm.near_duplicates import near_duplicates
from helixframe.llm.piece_encoding import encode_texts, read_model
from helixframe.llm.quality import fit_quality, score_quality
from helixframe.llm.queries import QUALITY_THRESHOLD, tokenizer_file, training_labels
from helixframe.session import job_dir
from helixframe.sources.tables import read_table


def _with_text(docs: DataFrame, names: list[str]) -> DataFrame:
    """The columns ``names``, with ``n_chars`` counted anew."""
    return docs.select(*[F.length("text").cast("long").alias(c) if c == "n_chars" else F.col(c) for c in names])


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the compression classifier doesn't reject."""
    model = fit_quality(docs, training_labels(spark, sf_dir))
    return score_quality(docs, model, name="quality_score").where(F.col("quality_score") >= QUALITY_THRESHOLD).select(*docs.columns)


def drop_lines_seen_before(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents less the lines of earlier ones; a document of which nothing is left goes.

    Copies that the comparison of whole documents will remove stay whole for it.
    """
    shortened = drop_repeated_lines(docs, leave_percent=80)
    return _with_text(shortened.where("dropped_lines = 0 or trim(text) != ''"), docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the least doc_id."""
    copies = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def remove_test_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents less the passages of benchmark items; a document that was nothing else goes."""
    marked = mark_contamination(docs, read_table(spark, sf_dir, "benchmark"), clean=True)
    left = marked.where("n_hit = 0 or n_hit < n_words")
    text = F.when(F.col("n_hit") > 0, F.col("clean_text")).otherwise(F.col("text"))
    return _with_text(left.withColumn("text", text), docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of each document, and the text that they decode to."""
    model = read_model(tokenizer_file("piece_bpe_32k.model"))
    encoded = encode_texts(docs.select("doc_id", "lang", "source", "text"), model, decoded="decoded")
    return encoded.select("doc_id", "lang", "source", "ids", F.col("decoded").alias("text"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good_documents),
    ("line_dedup", drop_lines_seen_before),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", remove_test_passages),
    ("pieces", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each stage's result is written and read again."""
    docs, base = read_table(spark, sf_dir, "documents"), job_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base}/{name}")
        docs = spark.read.parquet(f"{base}/{name}")
    return docs
