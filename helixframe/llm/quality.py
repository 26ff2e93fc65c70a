"""Quality scores by compression with dictionaries of good and of bad text.

A text like the good examples compresses better with their dictionary than
with that of the bad ones.  The difference of the two sizes over their sum,
averaged over the pieces of a text, is turned into a probability by a
logistic curve fitted to labelled texts that are in neither dictionary.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helixframe.session import ship_package

PIECE_CHARS = 1000
DICTIONARY_BYTES = 400_000
LEVEL = 3
#: Labelled documents of each class that the dictionaries and the curve are fitted to, at most.
SAMPLE_DOCS = 4000


class QualityModel(NamedTuple):
    """Two zstandard dictionaries, the curve's slope and offset, and the share of good texts."""

    good: bytes
    bad: bytes
    slope: float
    offset: float
    prior: float


def pieces(text: str) -> list[bytes]:
    return [text[i:i + PIECE_CHARS].encode("utf-8", "replace") for i in range(0, len(text), PIECE_CHARS)]


def _compressors(good: bytes, bad: bytes) -> list:
    import zstandard

    found = []
    for data in (good, bad):
        dictionary = zstandard.ZstdCompressionDict(data)
        dictionary.precompute_compress(level=LEVEL)
        found.append(zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False))
    return found


def _leaning(text: str | None, by_good, by_bad) -> float | None:
    """Mean of (size with bad - size with good) / (sum of both) over the text's pieces."""
    if not text:
        return None
    total, parts = 0.0, pieces(text)
    for part in parts:
        good, bad = len(by_good.compress(part)), len(by_bad.compress(part))
        total += (bad - good) / (bad + good)
    return total / len(parts)


def _score_column(model, text: str, name: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = model.value
        by_good, by_bad = _compressors(fitted.good, fitted.bad)
        for batch in batches:
            leaning = [_leaning(t.as_py(), by_good, by_bad) for t in batch[text]]
            x = np.array([np.nan if v is None else v for v in leaning])
            z = np.clip(fitted.slope * x + fitted.offset, -30, 30)
            score = np.where(np.isnan(x), fitted.prior, 1 / (1 + np.exp(-z)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score)], [*batch.schema.names, name])
    return run


def _leanings(good: bytes, bad: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_good, by_bad = _compressors(good, bad)
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array([_leaning(t.as_py(), by_good, by_bad) for t in batch["text"]], pa.float64()), batch["label"]],
                ["leaning", "label"])
    return run


def fit_curve(x: np.ndarray, label: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve of greatest weighted likelihood, slightly shrunk, by Newton steps."""
    scale = x.std() or 1.0
    design = np.c_[x / scale, np.ones(len(x))]
    beta, shrink = np.zeros(2), np.diag([1e-2, 1e-6])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        slope = design.T @ (weight * (label - p)) - shrink @ beta
        curve = (design * (weight * p * (1 - p))[:, None]).T @ design + shrink
        step = np.linalg.solve(curve, slope)
        beta += step * min(1.0, 5 / max(1e-12, np.abs(step).max()))
        if np.abs(step).max() < 1e-9:
            break
    return float(beta[0] / scale), float(beta[1])


def fit_quality(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> QualityModel:
    """Fit the classifier to labelled documents.

    ``labels`` holds ``doc_id`` and ``quality`` (1 good, 0 bad); a document
    labelled twice counts by its lower label, and null labels, ids and texts
    are left out.  Of each class ``sample_docs`` documents, drawn by a hash
    of their id, give two pieces each to that class's dictionary, and as many
    others fit the curve; fewer where fewer exist.  Both classes need ten
    documents at least, otherwise ``ValueError`` is raised.
    """
    import zstandard

    spark = docs.sparkSession
    ship_package(spark)
    known = (labels.where("quality in (0, 1) and doc_id is not null")
             .groupBy("doc_id").agg(F.min("quality").cast("int").alias("label")))
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    if min(sizes.get(0, 0), sizes.get(1, 0)) < 10:
        raise ValueError("each class needs ten labelled documents at least")
    drawn = None
    for label in (0, 1):
        part = (known.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id")
                .limit(min(sample_docs, sizes[label])))
        drawn = part if drawn is None else drawn.union(part)
    texts = (docs.select("doc_id", "text").where("text != ''")
             .join(F.broadcast(drawn), "doc_id").withColumn("fold", F.pmod(F.hash("doc_id"), F.lit(4))))
    n_pieces = F.ceil(F.length("text") / PIECE_CHARS)
    cuts = [F.col("text").substr((F.pmod(F.xxhash64("doc_id") + k, n_pieces) * PIECE_CHARS + 1).cast("int"),
                                 F.lit(PIECE_CHARS)) for k in range(4)]  # none overlap
    rows = (texts.where("fold > 0").select("doc_id", "label", F.explode(F.array(*cuts)).alias("piece"))
            .distinct().collect())
    rows.sort(key=lambda r: (hash((r["doc_id"], len(r["piece"]))), r["piece"]))
    trained = []
    for label in (1, 0):
        samples = [r["piece"].encode("utf-8", "replace") for r in rows if r["label"] == label]
        size = min(DICTIONARY_BYTES, max(1024, sum(map(len, samples)) // 4))
        try:
            trained.append(zstandard.train_dictionary(size, samples, k=200, d=8).as_bytes())
        except zstandard.ZstdError:  # too few or too short for training: the texts themselves serve
            trained.append(b"\n".join(samples)[:size])
    good, bad = trained
    found = texts.where("fold = 0").select("text", "label").mapInArrow(
        _leanings(good, bad), "leaning double, label int").collect()
    x, label = np.array([r["leaning"] for r in found]), np.array([r["label"] for r in found], float)
    prior = sizes[1] / (sizes[0] + sizes[1])
    share = {1: prior, 0: 1 - prior}
    drawn_share = {k: max((label == k).mean(), 1e-9) if len(label) else 1.0 for k in (0, 1)}
    weight = np.array([share[int(v)] / drawn_share[int(v)] for v in label])
    slope, offset = fit_curve(x, label, weight) if len(set(label)) == 2 else (0.0, float(np.log(prior / (1 - prior))))
    return QualityModel(good, bad, slope, offset, prior)


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", name: str = "score") -> DataFrame:
    """Add column ``name``: the probability (0 to 1) that each whole text is good.

    Null and empty texts, which tell nothing, get the share of good texts
    among the labels.
    """
    if name in docs.columns:
        raise ValueError(f"the documents already have a column {name}")
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)
    schema = docs.select("*", F.lit(0.5).alias(name)).schema
    schema[name].nullable = True
    return docs.mapInArrow(_score_column(shared, text, name), schema)
