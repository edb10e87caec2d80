"""Session helpers: UTC time, adaptive execution and a shared work folder."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession


#: Joined rows are much wider than the shuffled ones, so a product code's reviews are split from this size on.
SKEW_THRESHOLD = "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"
#: Parts that shuffles begin with; adaptive execution puts small ones together.
FIRST_PARTS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
#: Most that a task reads of a table's files. Stored reviews are some ten times as large once read.
READ_BY_TASK = "spark.sql.files.maxPartitionBytes"
#: Up to this many, a shuffle writes its parts without sorting rows in memory first.
MOST_UNSORTED_PARTS = 200


def build_session(app_name: str = "opinio", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or get a session configured for these jobs.

    On a cluster the master, memory and checkpoint folder come from the
    submitting environment; locally a ``master`` such as ``local[8]`` can be
    passed.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               # The state of streaming queries lives on local disk rather than executor memory.
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    prepare_session(spark)
    return spark


def prepare_session(spark: SparkSession) -> SparkSession:
    """Pin the settings the jobs rely on, also on a session made elsewhere.

    Month boundaries are UTC months; adaptive execution re-plans joins and
    splits skewed partitions at run time (one product code may hold a large
    share of all reviews). A task that writes rows of few table partitions
    keeps a file open for each, where it would otherwise sort all its rows
    by partition first and hold them in memory for that. Stored tables are
    compressed with zstd, as review texts take far less room that way.
    Shuffles begin with many parts whatever the session's usual number is, so
    that a task's share of a large table fits in its memory. For the same
    reason, and to keep all cores busy to the end, tasks read small shares of
    compressed tables.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", "16")
    spark.conf.set("spark.sql.parquet.compression.codec", "zstd")
    if spark.conf.get(SKEW_THRESHOLD, None) is None:
        spark.conf.set(SKEW_THRESHOLD, "64MB")
    if spark.conf.get(FIRST_PARTS, None) is None and int(spark.conf.get("spark.sql.shuffle.partitions")) < MOST_UNSORTED_PARTS:
        spark.conf.set(FIRST_PARTS, str(MOST_UNSORTED_PARTS))
    if spark.conf.get(READ_BY_TASK, None) is None:
        spark.conf.set(READ_BY_TASK, "16MB")
    ensure_checkpoint_dir(spark)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job tables.

    This is the folder named by ``spark.checkpoint.dir`` (or set with
    ``SparkContext.setCheckpointDir``); when there is none, the SQL warehouse
    folder is used, which a cluster places on shared storage as well.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        # Spark adds a per-application folder below the configured one.
        return current.rstrip("/").rsplit("/", 1)[0]
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return warehouse.rstrip("/") + "/_opinio"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder to write to."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = shared_root(spark)
    sc.setCheckpointDir(root + "/checkpoints")
    return sc.getCheckpointDir()


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/runs/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_tables(spark: SparkSession, label: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A function that stores a DataFrame in the shared folder and returns it read back.

    For the steps of one computation: all that was stored is removed at the
    end, so results must not read it later.
    """
    folder = new_run_folder(spark, label)
    numbers = count()

    def store(rows: DataFrame) -> DataFrame:
        path = f"{folder}/{next(numbers)}"
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    try:
        yield store
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so a local path can be used with ``os``."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of ``spark``.

    When the package is installed on the executors (or passed with
    ``--py-files``) workers already import it; otherwise it is zipped once
    per driver process and added with ``addPyFile``, which Spark serves to
    every executor.
    """
    import importlib.util
    import tempfile
    import zipfile

    key = spark.sparkContext.applicationId
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg_dir)
    name = os.path.basename(pkg_dir)
    spec = importlib.util.find_spec(name)
    if spec is None:
        return
    archive = os.path.join(tempfile.mkdtemp(prefix=f"{name}-pyfiles-"), f"{name}.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            if "__pycache__" in folder:
                continue
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, root))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(key)
