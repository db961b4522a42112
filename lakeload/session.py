"""Session settings the engine relies on, and where it keeps its work files."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every load needs.  Timestamps in control data and files are UTC;
# the charset switch lets the CSV reader accept names such as windows-1252.
# Scans name their files one by one, and Spark would look up each in a task of
# its own.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.legacy.javaCharsets": "true",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}

# State of streams, such as all message ids seen so far, is kept on disk and
# saved as changes, so it may outgrow an executor's heap.  A stream keeps the
# store that its checkpoint began with.
STREAM_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the readers and merges depend on, and
    point reliable checkpoints at the cluster's checkpoint folder."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
    return spark


def cut(df):
    """Write an intermediate result as a table in the shared checkpoint
    folder and continue from it, so later plans stay short.  The written
    table survives the loss of executors, and unlike an RDD checkpoint the
    input is computed once."""
    spark = df.sparkSession
    path = work_dir(spark, "cut")
    df.write.parquet(path)
    return spark.read.parquet(path)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Work files (staged members, converted workbooks, stream checkpoints,
    target versions written by jobs that are not given a warehouse) go under
    it, so every executor sees them.  Raises when the session names none.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        sc = spark.sparkContext
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for work files")
        # Local mode: every executor runs on this machine, so a fresh
        # folder here is shared by all of them.
        import tempfile

        root = tempfile.mkdtemp(prefix="run-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one job's files."""
    return f"{checkpoint_root(spark)}/lakeload/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers of ``spark``.

    Clusters normally install the package on every node; for sessions that
    did not, this zips it into the shared work folder and adds it with
    ``addPyFile`` once per context."""
    import os
    import zipfile

    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    folder = work_dir(spark, "pyfiles")
    local = folder[len("file:"):] if folder.startswith("file:") else folder
    if "://" in local:
        _SHIPPED.add(id(sc))
        return
    os.makedirs(local, exist_ok=True)
    target = os.path.join(local, "lakeload.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as z:
        for dirpath, _, names in os.walk(pkg):
            for n in names:
                if n.endswith(".py") or n.endswith(".sql"):
                    full = os.path.join(dirpath, n)
                    z.write(full, os.path.join("lakeload", os.path.relpath(full, pkg)))
    sc.addPyFile(target)
    _SHIPPED.add(id(sc))


def builder(app_name: str = "lakeload", master: str | None = None):
    """A session builder with the engine's settings and the UI off."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    b = b.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    b = b.config("spark.sql.adaptive.enabled", "true")
    for key, value in (REQUIRED_CONF | STREAM_CONF).items():
        b = b.config(key, value)
    return b
