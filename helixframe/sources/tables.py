"""Access to the raw input tables, one Parquet dataset per table name."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_back(spark: SparkSession, path: str, written: DataFrame) -> DataFrame:
    """Read a dataset just written from ``written``, with the same column types.

    Without them, Spark guesses the types of partition columns from folder
    names, and samples ``007`` and ``7`` would become one number.
    """
    return spark.read.schema(written.schema).parquet(path)


def read_text_partitions(spark: SparkSession, path: str, column: str = "sample") -> DataFrame:
    """Read a dataset partitioned by ``column``, whose values are text even if all look like numbers."""
    found = spark.read.parquet(path).schema
    kinds = ", ".join(f"`{f.name}` {'string' if f.name == column else f.dataType.simpleString()}" for f in found)
    return spark.read.schema(kinds).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``data_dir``.

    Reading is lazy: Catalyst prunes the columns and pushes filters that the
    calling operator uses into the Parquet scan.
    """
    return spark.read.parquet(table_path(data_dir, name))
