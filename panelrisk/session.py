"""Session helpers: a tuned local session for tests and tools, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark import SparkContext
from pyspark.sql import SparkSession

# Settings every session of this library benefits from: UTC timestamps so that
# ingest times compare the same everywhere, AQE for runtime re-planning of
# joins and skewed partitions, RocksDB streaming state, and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming de-duplication keeps every record key seen; RocksDB keeps that
    # state off the JVM heap and spills it to local disk.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "panelrisk") -> SparkSession:
    """A local session with the recommended settings and a fresh checkpoint folder."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    work_root(spark)
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    On a cluster this is ``spark.checkpoint.dir``, which must name storage every
    executor can reach. Only a local-mode session without that setting gets a
    fresh folder of its own, since there the machine is the whole cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        root = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="panelrisk-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return _full_address(sc, root.rstrip("/"))


def _full_address(sc: SparkContext, path: str) -> str:
    """``path`` with its file system, which readers other than Spark would otherwise not know."""
    if "://" not in path:
        plain = sc._jvm.org.apache.hadoop.fs.Path(path)
        path = plain.getFileSystem(sc._jsc.hadoopConfiguration()).makeQualified(plain).toString()
    return path.replace("file:/", "file:///", 1) if path.startswith("file:/") and not path.startswith("file://") else path


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder under the work root that no earlier run used."""
    return f"{work_root(spark)}/{job}/{uuid.uuid4().hex[:12]}"
