"""Session helpers: the settings every job relies on, and the shared folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "flockstat",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session configured for flockstat jobs.

    UTC session time, adaptive execution with skew-join splitting and runtime
    broadcast conversion, and no web UI.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> None:
    """All times are read and rendered in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def _is_local(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir``, or else from the context's own
    checkpoint folder.  Only a local session with neither gets a fresh temporary
    folder; on a cluster one of them is required, because a machine-local folder
    is not visible to other executors.
    """
    context = spark.sparkContext
    current = context.getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None) or current
    if not root:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder (HDFS, S3, ...)")
        root = tempfile.mkdtemp(prefix="flockstat-")
    if current is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/flockstat/{label}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``flockstat`` importable by Python workers (pandas UDFs, mapInPandas).

    The package is zipped once per Spark context and added with
    ``addPyFile``, which distributes it to every executor; where the package is
    already installed on the executors this changes nothing.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="flockstat-code-"), "flockstat.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.relpath(path, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(key)
