"""Spark session helpers and the shared working folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def local_session(app_name: str = "solarcast", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session with adaptive execution on and the web UI off.

    On a cluster, build the session with the cluster's own settings instead;
    every job here only needs ``spark.checkpoint.dir`` to name a shared folder.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables and stores below it, so that every executor
    (and a restarted job) sees them. Raises when the setting is missing.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return base.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder for one run of job ``name``."""
    return f"{shared_dir(spark)}/solarcast/{name}-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, as ``--py-files`` would.

    Zips the installed package on the driver and adds it with ``addPyFile``.
    Not needed where the package is installed on every executor.
    """
    import os
    import tempfile
    import zipfile

    import solarcast

    marker = "spark.solarcast.shipped"
    if spark.conf.get(marker, "false") == "true":
        return
    root = os.path.dirname(os.path.abspath(solarcast.__file__))
    out = os.path.join(tempfile.mkdtemp(prefix="solarcast-pyfiles-"), "solarcast.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(root):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.relpath(path, os.path.dirname(root)))
    spark.sparkContext.addPyFile(out)
    spark.conf.set(marker, "true")
