"""Session helpers: building a session, finding the shared work folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "helixframe",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library assumes.

    On a cluster, leave ``master`` unset so the launcher decides, and size
    ``spark.sql.shuffle.partitions`` to the data (AQE coalesces small ones).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that must cut lineage or stage intermediate tables write below it,
    because on a cluster it is the one location every executor can reach.
    Raises when the session names no such folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder "
            "(for example on HDFS or an object store) for this session")
    return path


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or ``fallback`` when it has none.

    Only for local runs and tests: a cluster session is expected to name its
    shared folder itself.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if path:
        return path
    os.makedirs(fallback, exist_ok=True)
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def job_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of ``job`` under the shared folder."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/helixframe/{job}/{uuid.uuid4().hex}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers.

    Operators that run Python code on executors (``mapInPandas``,
    ``applyInPandas``) call this first.  The package is zipped once per
    application and added with ``addPyFile``, which copies it to every
    executor.
    """
    import shutil
    import tempfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="helixframe-pyfiles-")
    archive = shutil.make_archive(os.path.join(staging, "helixframe"), "zip",
                                  root_dir=os.path.dirname(package_dir),
                                  base_dir=os.path.basename(package_dir))
    sc.addPyFile(archive)
    _SHIPPED.add(app)


def checkpointed(df):
    """Eagerly checkpoint ``df`` to the session's shared checkpoint folder.

    Used where a long plan feeds several branches: the branches then read
    the written result instead of recomputing its lineage, and a lost
    executor does not force the whole lineage to rerun.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint(eager=True)


def rewritten(df, path: str):
    """Write ``df`` to the new folder ``path`` and read it back.

    Loops use this for the table that they change each time: a checkpoint
    keeps the conditions that Spark has derived for its columns, and over many
    steps these grow until planning takes longer than the work.
    """
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
