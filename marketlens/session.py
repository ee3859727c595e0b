"""Session setup and shared scratch locations.

Jobs that write intermediate tables, stream checkpoints or cut lineage need a
folder every executor can reach.  That folder is ``spark.checkpoint.dir``, read
from the session.  Only when it is unset (a local run or a test) do we create a
private folder, so a cluster always uses the shared location it names.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def build_session(master: str = "local[*]", app: str = "marketlens",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """A session with the settings every job here assumes.

    AQE re-plans joins and coalesces shuffle partitions from runtime sizes, and
    skew-join splitting handles hot keys such as one very popular shop.  The
    number of shuffle partitions is the cluster's own unless given.  When
    the deployment names no checkpoint folder, a private one is registered
    (local runs only).
    """
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.session.timeZone", UTC)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    checkpoint_root(spark)
    return spark


def use_utc(spark: SparkSession) -> None:
    """All dates and hours in the reports are UTC calendar values."""
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir).  When
    neither is set, a local run gets a private folder; on a cluster that is an
    error, since executors could not read each other's files there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not re.match(r"local($|\[)", master):
            raise ValueError(f"set spark.checkpoint.dir to a folder that all executors of {master} share")
        root = tempfile.mkdtemp(prefix="marketlens-ckpt-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique location under the checkpoint root for one run's output.

    The folder is not created: the first write creates it, so writers can
    refuse to write over anything that already exists.
    """
    root = checkpoint_root(spark)
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so local paths can be used with the os module."""
    return path[5:] if path.startswith("file:") else path
