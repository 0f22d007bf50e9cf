"""Session helpers: a local session for tests and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured the way the library expects (UTC, AQE on)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("formledger")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    configure(spark)
    return spark


def configure(spark: SparkSession) -> None:
    """Session settings every job relies on; safe to call repeatedly."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    if shared_root(spark, create=False) is None:
        # Only a session without a configured shared folder (local runs and tests)
        # gets a private one; clusters name theirs in spark.checkpoint.dir.
        master = spark.sparkContext.master or ""
        if master.startswith("local"):
            spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="formledger-ckpt-"))


def shared_root(spark: SparkSession, create: bool = True) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint dir)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        ckpt = spark.sparkContext.getCheckpointDir()
        if ckpt:
            root = ckpt.rsplit("/", 1)[0]
    if not root and create:
        configure(spark)
        return shared_root(spark, create=False)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder to write to."""
    if spark.sparkContext.getCheckpointDir() is None:
        root = shared_root(spark)
        if root is None:
            raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for checkpoints")
        spark.sparkContext.setCheckpointDir(root)


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared folder."""
    root = shared_root(spark)
    if root is None:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job output")
    path = f"{root.rstrip('/')}/formledger/{job}/{uuid.uuid4().hex}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path
