"""A run folder: where one job run keeps its intermediate and published tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from solarcast.session import run_dir


class Run:
    """Tables written below one folder of the shared checkpoint area.

    ``save`` writes a DataFrame and returns it read back, which cuts the
    lineage: later stages, and tasks retried after a lost executor, start from
    the written table instead of recomputing the plan above it.
    """

    def __init__(self, spark: SparkSession, name: str, path: str | None = None):
        self.spark = spark
        self.path = (path or run_dir(spark, name)).rstrip("/")

    def table_path(self, name: str) -> str:
        return f"{self.path}/{name}"

    def save(self, df: DataFrame, name: str, partition_by=None) -> DataFrame:
        if partition_by:
            # Rows of one partition are brought together, large partitions split, so few files arise.
            df = df.hint("rebalance", *partition_by)
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.table_path(name))
        return self.load(name, df.schema if not partition_by else None)

    def load(self, name: str, schema=None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.table_path(name))
