"""Session helpers: a local session for tests and the shared checkpoint folder."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, **conf) -> SparkSession:
    """Build a local session with the settings the jobs expect (UTC, AQE, no UI)."""
    b = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("snaplinks")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "16g")
    )
    for k, v in conf.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


_LOCAL_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job state, from ``spark.checkpoint.dir``.

    The setting is read from the session.  Only a local session without the setting
    gets a private folder (one per application); a cluster session without it is an
    error, because job state must live on storage every executor can reach.
    """
    sc = spark.sparkContext
    d = sc.getConf().get("spark.checkpoint.dir", None)
    if not d:
        try:
            d = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            d = None
    if not d:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        d = _LOCAL_ROOTS.setdefault(sc.applicationId, tempfile.mkdtemp(prefix="snaplinks-ckpt-"))
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(d)
    return d


# Version of the on-disk layout of stores and stream state; a new layout gets new
# folders instead of resuming from state it cannot read.
STATE_LAYOUT = "v2"


def job_folder(spark: SparkSession, *parts: str) -> str:
    """A folder below the checkpoint root for one job's tables and stream state."""
    root = checkpoint_root(spark)
    return os.path.join(root, "snaplinks", STATE_LAYOUT, *parts)


def source_tag(root: str) -> str:
    """A short name for an input folder, the same from any working directory."""
    address = root.rstrip("/") if "://" in root else os.path.abspath(root)
    return hashlib.sha1(address.encode()).hexdigest()[:12]


def materialize(df):
    """Cut a DataFrame's lineage with a reliable checkpoint in the shared folder.

    The input is persisted while the checkpoint is written, so it is computed once
    (a plain eager checkpoint computes it twice), and unpersisted afterwards; the
    result reads the checkpoint files, which survive the loss of any executor.
    """
    from pyspark import StorageLevel

    checkpoint_root(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = kept.checkpoint(eager=True)
    kept.unpersist()
    return out
