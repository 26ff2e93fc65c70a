"""Which web addresses to keep: hand-written rules first, a classifier for the rest.

The classifier is a logistic regression on the character n-grams of an
address's host and path, each hashed to a fixed number of weights.  It is
fitted to a small table of labelled addresses.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helixframe.llm.text import blocks, buffers, mix
from helixframe.session import ship_package

GRAM_SIZES = (3, 4, 5)
BUCKETS = 1 << 18
#: Labelled addresses of each class that the classifier is fitted to, at most.
SAMPLE_URLS = 2000
STEPS = 500
SHRINK = 1e-4


class UrlModel(NamedTuple):
    """A weight for each bucket of n-grams, and the offset."""

    weights: np.ndarray
    offset: float


def split_url(urls: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (after the first ``://``, A to Z in lower case) and ``path`` (up to ``?`` or ``#``).

    Both are empty for a null and for an address without ``://``.
    """
    part = [F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit("")) for i in (1, 2)]
    return urls.withColumns({"host": F.translate(part[0], string.ascii_uppercase, string.ascii_lowercase), "path": part[1]})


def _grams(hosts: pa.Array, paths: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Address number and bucket of every n-gram of the hosts and, apart from them, of the paths."""
    rows, buckets = [], []
    for kind, texts in enumerate((hosts, paths)):
        data, offsets = buffers(texts)
        owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
        end = offsets[1:][owner]
        code = np.zeros(len(data), np.uint64)
        for size in range(1, max(GRAM_SIZES) + 1):
            n = max(len(data) - size + 1, 0)
            code = (code[:n] << np.uint64(8)) | data[size - 1:]
            if size in GRAM_SIZES:
                inside = np.arange(n) + size <= end[:n]
                tagged = code[inside] | np.uint64((kind * 16 + size) << 48)
                rows.append(owner[:n][inside])
                buckets.append((mix(tagged) % np.uint64(BUCKETS)).astype(np.int64))
    return np.concatenate(rows), np.concatenate(buckets)


def _scale(rows: np.ndarray, n: int) -> np.ndarray:
    """What an n-gram of each address counts: long addresses weigh no more than short ones."""
    return 1 / np.sqrt(np.maximum(np.bincount(rows, minlength=n), 1))


def fit_url_model(labelled: DataFrame, sample_urls: int = SAMPLE_URLS) -> UrlModel:
    """Fit the classifier to ``url`` and ``blocked`` (boolean) of labelled addresses.

    Of each class ``sample_urls`` different addresses are used at most, drawn
    by a hash; an address with both labels counts as blocked, null labels and
    addresses are left out.  Raises ``ValueError`` if a class has no address.
    """
    known = labelled.where("url is not null and blocked is not null").groupBy("url").agg(F.max("blocked").alias("blocked"))
    drawn = [split_url(known.where(F.col("blocked") == value).orderBy(F.xxhash64("url"), "url").limit(sample_urls))
             .select("host", "path", "blocked").collect() for value in (False, True)]
    if not all(drawn):
        raise ValueError("both classes need labelled addresses")
    sample = drawn[0] + drawn[1]
    n = len(sample)
    rows, buckets = _grams(pa.array([r["host"] for r in sample]), pa.array([r["path"] for r in sample]))
    used, column = np.unique(buckets, return_inverse=True)
    pairs, counts = np.unique(rows * len(used) + column, return_counts=True)
    scale = _scale(rows, n)
    rows, column = np.divmod(pairs, max(len(used), 1))
    value = counts * scale[rows]
    label = np.array([r["blocked"] for r in sample], float)
    # accelerated gradient steps on the mean log-loss, whose curvature this bounds
    step = 1 / (0.25 * (1 + (value ** 2).sum() / n) + SHRINK)
    weights = ahead = np.zeros(len(used) + 1)
    for t in range(STEPS):
        z = np.bincount(rows, weights=ahead[column] * value, minlength=n) + ahead[-1]
        wrong = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - label) / n
        slope = np.append(np.bincount(column, weights=wrong[rows] * value, minlength=len(used)), wrong.sum())
        moved = ahead - step * (slope + SHRINK * np.append(ahead[:-1], 0))
        ahead = moved + t / (t + 3) * (moved - weights)
        weights = moved
    full = np.zeros(BUCKETS)
    full[used] = weights[:-1]
    return UrlModel(full, float(weights[-1]))


def _score(model, host: int, path: int, name: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = model.value
        for whole in batches:
            for part in blocks(whole.column(path)):
                batch = whole.slice(part.start, part.stop - part.start)
                rows, buckets = _grams(batch.column(host), batch.column(path))
                z = np.bincount(rows, weights=fitted.weights[buckets], minlength=len(batch)) * _scale(rows, len(batch))
                score = 1 / (1 + np.exp(-np.clip(z + fitted.offset, -30, 30)))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score)], [*batch.schema.names, name])
    return run


def matching_rule(rules: Sequence[tuple[str, str]]):
    """The longest of the hand-written ``rules`` that fits columns ``host`` and ``path``, as (rule, verdict), or null.

    A rule such as ``example.com/en/`` fits its host and all subdomains,
    where the path starts with the rule's.  Of equally long ones the one with
    the longer host counts.
    """
    parts = []
    for rule, verdict in sorted(rules, key=lambda r: (-len(r[0]), r[0].index("/") * -1, r[0])):
        host, path = rule[:rule.index("/")], rule[rule.index("/"):]
        parts.append(F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"),
                              F.lit(host).alias("host"), F.lit(path).alias("path")))
    fits = F.filter(F.array(*parts), lambda r: F.endswith(F.concat(F.lit("."), F.col("host")), F.concat(F.lit("."), r["host"]))
                    & F.startswith(F.col("path"), r["path"]))
    return F.get(fits, F.lit(0))


def judge_urls(urls: DataFrame, rules: Sequence[tuple[str, str]], model: UrlModel, url: str = "url",
               threshold: float = 0.5) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``block_score`` and ``verdict`` (``allow`` or ``block``) to every address.

    The longest fitting rule decides; where none fits, ``rule`` is null and an
    address whose score (0 to 1) reaches ``threshold`` is blocked.  Null and
    empty addresses have no host and no path.  Raises ``ValueError`` if
    ``urls`` has a column of one of these names.
    """
    if {"host", "path", "rule", "block_score", "verdict"} & set(urls.columns):
        raise ValueError("the addresses already have a column host, path, rule, block_score or verdict")
    spark = urls.sparkSession
    ship_package(spark)
    split = split_url(urls, url)
    schema = split.select("*", F.lit(None).cast("double").alias("block_score")).schema
    at = {name: split.columns.index(name) for name in ("host", "path")}
    scored = split.mapInArrow(_score(spark.sparkContext.broadcast(model), at["host"], at["path"], "block_score"), schema)
    found = matching_rule(rules) if rules else F.lit(None).cast("struct<rule:string,verdict:string>")
    learnt = F.when(F.col("block_score") >= threshold, "block").otherwise("allow")
    return scored.withColumn("rule", found).withColumn("verdict", F.coalesce("rule.verdict", learnt)).withColumn("rule", F.col("rule.rule"))
