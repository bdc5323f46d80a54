"""Spark session settings and the shared working folder.

Every job in this package is a plain DataFrame program, so any session works.
``build_session`` only bundles the settings the jobs are tuned for: adaptive
query execution (runtime broadcast of small sides, coalescing of small shuffle
partitions, splitting of skewed join partitions), UTC timestamps and no web UI.

Jobs that store tables, models or stream checkpoints write below one shared
folder, the session's ``spark.checkpoint.dir``; on a cluster it must be a
folder every executor can reach (HDFS, object store, shared mount).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

TUNING = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "motionml",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in TUNING.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local-mode session without the setting gets a fresh folder of its own
    (local mode has only one machine, so a local folder is shared by all
    tasks). A cluster session without it is an error: a machine-local folder
    would not be visible to the executors.
    """
    configured = spark.conf.get(CHECKPOINT_KEY, None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; point it at a folder all executors share")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="motionml-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the shared folder, for one run of a job."""
    return f"{shared_dir(spark)}/{label}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write below the shared folder."""
    root = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{root}/rdd-checkpoints")
    return root


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers on every executor.

    The few steps that run Python on executors (file hashing, correlation
    statistics, byte-order-mark checks) refer to functions of this package, so
    the package is zipped once per application into the shared folder and
    added with ``addPyFile``; Spark distributes it to the executors.
    """
    context = spark.sparkContext
    if context.applicationId in _SHIPPED:
        return
    import io
    import zipfile

    from motionml.sources.store import _Files
    package_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package_dir)
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, parent))
    archive = f"{fresh_dir(spark, 'packages')}/motionml.zip"
    _Files(spark).create_bytes(archive, buffer.getvalue())
    context.addPyFile(archive)
    _SHIPPED.add(context.applicationId)
