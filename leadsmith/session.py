"""Session helpers: a local session for tests and tools, and shared work folders.

On a cluster, jobs that must write intermediate tables (sinks of the batch
queries, stream checkpoints, lineage cuts) place them under the shared folder
named by ``spark.checkpoint.dir``. Only when that setting is absent (local
runs, tests) do we create a private folder and set it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def local_session(
    cores: int | str = "*", shuffle_partitions: int = 8, app: str = "leadsmith", driver_memory: str = "8g"
) -> SparkSession:
    """A local session with the settings the library assumes (UTC, AQE, no UI)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", driver_memory)
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared work folder, creating a private one only when none is configured."""
    current = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getConf().get(CHECKPOINT_DIR_KEY, None)
    if not current:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_DIR_KEY} must name a folder shared by all executors when running on a cluster"
            )
        current = tempfile.mkdtemp(prefix="leadsmith-work-")
        spark.conf.set(CHECKPOINT_DIR_KEY, current)
    spark.sparkContext.setCheckpointDir(current)
    return current


def full_address(spark: SparkSession, path: str) -> str:
    """The path with its file system. One without a scheme lies where Spark puts it, on the default file system."""
    hadoop, conf = spark.sparkContext._jvm.org.apache.hadoop.fs, spark.sparkContext._jsc.hadoopConfiguration()
    return hadoop.Path(path).makeQualified(hadoop.FileSystem.getDefaultUri(conf), hadoop.Path("/")).toString()


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique address under the shared work folder for one job's output, the same for Spark and Python."""
    base = full_address(spark, ensure_checkpoint_dir(spark)).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df):
    """Materialise ``df`` in the shared work folder and return a frame reading it back.

    Used before an expensive plan is scanned several times, so the work runs once
    and survives lost executors.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared work folder and return a frame reading it back.

    Unlike a checkpoint, later filters and column choices reach the stored files.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SHIPPED: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per application).

    Operators that run Python on executors (HTML tokenizing, delivery, stream
    folds) call this; when the package is installed on the cluster it is a
    no-op, otherwise the package is zipped into the shared work folder and
    added with ``addPyFile``.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    if sc.getConf().get("spark.leadsmith.installed", "false") == "true":
        _SHIPPED.add(app)
        return
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg_dir)
    target = work_path(spark, "pylib") + ".zip"
    if "://" in target and not target.startswith("file:"):
        # Remote work folder: build the archive on the driver; addPyFile ships it.
        local_target = os.path.join(tempfile.mkdtemp(prefix="leadsmith-lib-"), "leadsmith.zip")
    else:
        local_target = target[len("file:"):] if target.startswith("file:") else target
    with zipfile.ZipFile(local_target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            if "__pycache__" in folder:
                continue
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(local_target)
    _SHIPPED.add(app)
