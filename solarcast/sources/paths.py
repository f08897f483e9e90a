"""Looking at paths through Spark's file system layer, wherever the data is stored."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _store(spark: SparkSession, path: str):
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm_path


def exists(spark: SparkSession, path: str) -> bool:
    store, at = _store(spark, path)
    return store.exists(at)


def is_folder(spark: SparkSession, path: str) -> bool:
    store, at = _store(spark, path)
    return store.exists(at) and store.getFileStatus(at).isDirectory()


def folders(spark: SparkSession, path: str) -> list[str]:
    """The folders directly below ``path``, in order of name; none if it does not exist."""
    store, at = _store(spark, path)
    found = store.listStatus(at) if store.exists(at) else []
    return sorted(str(f.getPath().toString()) for f in found if f.isDirectory())


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    store, at = _store(spark, path)
    store.create(at, True).close()


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling run made itself."""
    store, at = _store(spark, path)
    store.delete(at, True)
