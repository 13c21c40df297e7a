"""Session helpers: a tuned local session and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "lapsewise", **extra: str) -> SparkSession:
    """Return a session with the settings the jobs are designed for.

    Adaptive execution re-plans joins and coalesces shuffle partitions at
    run time; skew-join splitting guards the hot distributors; the UI is off
    because batch jobs have no use for it.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
    )
    for key, value in extra.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    On a cluster this is the folder named by ``spark.checkpoint.dir`` (or the
    context's checkpoint directory).  Only when the session names none, as in
    a local run, a fresh folder is made and registered, so that reliable
    checkpoints work.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        # The context appends a random sub-folder; its parent is the shared root.
        return os.path.dirname(current.rstrip("/"))
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        configured = tempfile.mkdtemp(prefix="lapsewise-")
        spark.conf.set(CHECKPOINT_CONF, configured)
    sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure reliable checkpoints have a folder and executors can import
    this package; return the shared root."""
    ship_package(spark)
    return shared_dir(spark)


_SHIPPED_CONF = "spark.lapsewise.packageShipped"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in executor Python workers.

    Code that runs Python on the executors (Arrow-batched pandas functions,
    per-partition NumPy blocks) refers to this package's classes and
    functions.  When the package is not installed on the executors, a zip of
    it is added to the context once, as ``--py-files`` would do.
    """
    if spark.conf.get(_SHIPPED_CONF, "false") == "true":
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="lapsewise-pkg-"), "lapsewise.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    spark.sparkContext.addPyFile(target)
    spark.conf.set(_SHIPPED_CONF, "true")


def checkpoint_once(df):
    """Store ``df`` in the shared folder, computing it once, and return it read back.

    What is summed up from many lines comes in as many parts as they did.  As
    written here, in contrast to a cached copy, small parts are put together, or
    every later step would start a task for each of them.
    """
    folder = f"{ensure_checkpoint_dir(df.sparkSession)}/stored-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
