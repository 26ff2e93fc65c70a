"""The text operators as whole jobs over a folder of tables, each taking ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helixframe.llm.decontamination import mark_contamination
from helixframe.llm.knn_join import nearest_by_inner_product
from helixframe.llm.language_id import fit_languages, predict_languages
from helixframe.llm.line_dedup import drop_repeated_lines
from helixframe.llm.near_duplicates import near_duplicates
from helixframe.llm.piece_encoding import piece_digests, read_model
from helixframe.llm.quality import fit_quality, score_quality
from helixframe.llm.ranked_search import best_documents
from helixframe.llm.suffix_tree import fit_suffix_tree, score_texts
from helixframe.llm.token_files import read_token_files, read_tokenizer, write_token_files
from helixframe.llm.web_archive import convert_arc, mark_revisits, pages_as_arc, read_warc, write_warc
from helixframe.session import job_dir
from helixframe.sources.tables import read_table

QUALITY_THRESHOLD = 0.3


def fold(n: int, column: str = "doc_id"):
    """A document's fold: the CRC-32 of its id, as text, modulo ``n``."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % n


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def documents_as_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and SHA-256 of every document's piece ids, and SHA-256 of what they decode to."""
    model = read_model(tokenizer_file("piece_bpe_32k.model"))
    return piece_digests(read_table(spark, data_dir, "documents").select("doc_id", "text"), model)


def documents_as_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place, length and checksum, as read back from token files."""
    path = job_dir(spark, "token_files")
    write_token_files(read_table(spark, data_dir, "documents"), path, read_tokenizer(tokenizer_file("byte_bpe_50k.json")))
    return read_token_files(spark, path)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels of four fifths of the labelled documents; the others are held out."""
    return read_table(spark, data_dir, "labels").where(fold(5) != 0)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is of good quality, learnt from four fifths of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_quality(docs, fit_quality(docs, training_labels(spark, data_dir)))
    return scored.select("doc_id", F.coalesce(fold(5) == 0, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 hundredths of their three-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), width=3, percent=85)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that lie in ten-word passages of benchmark items, and the items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    marked = mark_contamination(docs, read_table(spark, data_dir, "benchmark")).drop("text")
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return marked.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                         F.sha2(names, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document less the lines that earlier documents hold already, up to two edits."""
    return drop_repeated_lines(read_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best inner products of every fiftieth embedding with all others, in steps of 1/256."""
    finite = "embedding is not null and forall(embedding, x -> x is not null and abs(double(x)) < double('infinity'))"
    vectors = read_table(spark, data_dir, "embeddings").where(finite).select(
        F.col("vec_id").alias("id"), F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return nearest_by_inner_product(vectors, vectors.where("id % 50 = 0"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from three quarters of them."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_languages(docs.where(fold(4) != 2))
    return predict_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(fold(4) == 2, F.lit(False)).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def pages_through_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's record as read back from WARC files that were converted from ARC files."""
    path = job_dir(spark, "warc")
    page_id = F.regexp_extract("archive", r"page-(-?\d+)", 1).try_cast("long")
    records = convert_arc(pages_as_arc(read_table(spark, data_dir, "pages"))).withColumn("page_id", page_id)
    write_warc(mark_revisits(records, "page_id"), path)
    found = read_warc(spark, path).withColumn("page_id", page_id)
    target = found.where("record_type = 'revisit'").select("refers_to").distinct().join(
        found.select(F.col("record_id").alias("refers_to"), F.col("page_id").alias("response_page")), "refers_to").distinct()
    return found.join(target, "refers_to", "left").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", F.col("response_page").alias("refers_to"))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document, learnt from six sevenths of them, with that of single words to compare."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(fold(7) == 2, F.lit(False))
    tree = fit_suffix_tree(docs.where(~held_out))
    return score_texts(docs, tree).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(tree.n_tokens).alias("train_tokens"), "base_score", "score")


def documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item best, over all documents."""
    return best_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
