"""The dated report store: published reports partitioned by (kind, report_date).

A write replaces exactly the (kind, report_date) partitions present in its
rows and leaves every other partition untouched (dynamic partition overwrite),
so rerunning a day's report replaces only that report, and repeating a write
changes nothing. The store is created by its first write.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from solarcast.constants import REPORT_COLUMNS
from solarcast.functions.time import day_lit
from solarcast.sources import paths
from solarcast.sources.schemas import FEATURE_VIEW

PARTITION_COLUMNS = ("kind", "report_date")

STORE_SCHEMA = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("report_date", T.DateType()),
        T.StructField("site_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        *[FEATURE_VIEW[c] for c in REPORT_COLUMNS],
    ]
)


def report_rows(rows: DataFrame, kind: str, report_date=None, date_col: str | None = None) -> DataFrame:
    """Rows in the store layout: kind, report_date, site_id, ts and the ten report columns.

    The date is either one literal ``report_date`` or the column ``date_col``.
    """
    date = day_lit(report_date) if date_col is None else F.col(date_col).cast("date")
    return rows.select(
        F.lit(kind).alias("kind"),
        date.alias("report_date"),
        F.col("site_id").cast("long").alias("site_id"),
        "ts",
        *[F.col(c).cast(FEATURE_VIEW[c].dataType).alias(c) for c in REPORT_COLUMNS],
    )


def write_reports(rows: DataFrame, store_path: str, reports: Sequence[tuple] = ()) -> None:
    """Replace the (kind, report_date) partitions present in ``rows``.

    ``reports`` names the (kind, date) pairs that the rows stand for. A named
    pair without a row becomes an empty report instead of keeping its old rows.
    """
    spark = rows.sparkSession
    stored = [(kind, str(date)) for kind, date in reports if paths.exists(spark, f"{store_path}/kind={kind}/report_date={date}")]
    if stored:
        filled = {(r.kind, str(r.report_date)) for r in rows.select(*PARTITION_COLUMNS).distinct().collect()}
        for kind, date in set(stored) - filled:
            empty = spark.createDataFrame([], STORE_SCHEMA).drop(*PARTITION_COLUMNS)
            empty.write.mode("overwrite").parquet(f"{store_path}/kind={kind}/report_date={date}")
    (
        rows.select(*STORE_SCHEMA.fieldNames())
        .hint("rebalance", *PARTITION_COLUMNS)
        .sortWithinPartitions("site_id", "ts")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(store_path)
    )


def read_store(spark: SparkSession, store_path: str) -> DataFrame:
    """All reports in the store, partition columns typed by the declared schema."""
    return spark.read.schema(STORE_SCHEMA).parquet(store_path).select(*STORE_SCHEMA.fieldNames())


def catalog(store: DataFrame) -> DataFrame:
    """One row per report: kind, date, display label, rows and distinct sites."""
    per_site = store.groupBy(*PARTITION_COLUMNS, "site_id").agg(F.count("*").alias("_n"))
    out = per_site.groupBy(*PARTITION_COLUMNS).agg(
        F.sum("_n").cast("long").alias("n_rows"), F.count("*").alias("n_sites")
    )
    label = F.concat_ws("_", F.col("kind"), F.date_format("report_date", "yyyy-MM-dd"))
    return out.select("kind", "report_date", label.alias("label"), "n_rows", "n_sites")
