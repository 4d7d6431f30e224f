"""Session settings and the shared working folder for written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings the operators are designed for: UTC display, adaptive execution
# (runtime broadcast of small per-series statistics, skew-join splitting,
# partition coalescing) and Arrow for the Python stages.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", app: str = "seriesguard", **conf) -> SparkSession:
    """A session with the recommended settings; extra settings override them."""
    builder = SparkSession.builder.master(master).appName(app)
    for k, v in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for tables and checkpoints, from ``spark.checkpoint.dir``.

    On a cluster this names shared storage. When a local session has none,
    one is created and recorded in the session so later calls agree.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = tempfile.mkdtemp(prefix="seriesguard-")
        spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh, unused location under the shared folder for one run's table."""
    root = work_root(spark).rstrip("/")
    return f"{root}/seriesguard/{name}-{uuid.uuid4().hex[:12]}"


def local_path(uri: str) -> str:
    """Filesystem path of a ``file:`` URI or a plain path."""
    return uri[len("file:"):] if uri.startswith("file:") else uri


def exists(spark: SparkSession, uri: str) -> bool:
    """Whether a location holds data, through the Hadoop filesystem of the URI."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(uri)
    return bool(path.getFileSystem(conf).exists(path))


TASK_SIZE_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
READ_SIZE_CONF = "spark.sql.files.maxPartitionBytes"


def bound_tasks(spark: SparkSession) -> None:
    """Keep the memory of a task the same however long the history is, unless the session sets the size of tasks.

    Readings are packed tightly when they are shuffled or stored: 64 MB of them, Spark's usual size
    of a task, can take 1 GB or more once sorted. Tasks that read files sort or group them too, before
    a shuffle, and would get up to 128 MB.
    """
    for conf in (TASK_SIZE_CONF, READ_SIZE_CONF):
        if spark.conf.get(conf, None) is None:
            spark.conf.set(conf, "16m")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (for pandas and Arrow functions).

    The package is zipped once per application in a temporary folder of the
    driver and handed to ``addPyFile``, which serves it to every executor.
    """
    import os
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    folder = os.path.realpath(tempfile.mkdtemp(prefix="seriesguard-code-"))
    target = os.path.join(folder, f"seriesguard-{uuid.uuid4().hex[:8]}.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(app)
