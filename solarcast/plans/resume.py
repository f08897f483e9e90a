"""A fleet forecast run that can stop part-way and resume where it stopped.

The run folder holds the feature table, the model table and one forecast
part per bucket of sites, plus a ledger: a bucket is recorded only after its
part is completely written. Resuming skips recorded buckets, rewrites any
bucket left half-written, and publishes the report only when every bucket is
done, by replacing the whole (Prediction, day) partition. The published report
is therefore exactly that of an uninterrupted run, and resuming again changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from solarcast.constants import KIND_PREDICTION, SITE_KEYS, SNAPSHOT_DATE
from solarcast.plans.features import materialized_view, require_ready
from solarcast.plans.forecast import forecast_day, forecast_rows, report_from_forecast
from solarcast.plans.inputs import table
from solarcast.plans.publish import forecast_report_energy
from solarcast.plans.run import Run
from solarcast.operators import timeseries as tsr
from solarcast.plans.training import train
from solarcast.functions.time import to_date_value
from solarcast.sources import paths
from solarcast.sources.report_store import read_store, report_rows, write_reports

FORECAST_SCHEMA = T.StructType(
    [
        T.StructField("site_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("pv_power_w_avg", T.DoubleType()),
        T.StructField("energy_kwh", T.DoubleType()),
        T.StructField("day_energy_kwh", T.DoubleType()),
    ]
)
LEDGER_SCHEMA = T.StructType([T.StructField("step", T.StringType()), T.StructField("bucket", T.IntegerType())])


def site_bucket(n_buckets: int):
    return F.pmod(F.xxhash64(F.col("site_id")), F.lit(n_buckets)).cast("int")


def finished(spark: SparkSession, run: Run) -> set:
    """The (step, bucket) entries recorded in the run's ledger (at most one per bucket)."""
    path = run.table_path("ledger")
    if not paths.exists(spark, path):
        return set()
    rows = spark.read.schema(LEDGER_SCHEMA).parquet(path).distinct().collect()
    return {(r.step, r.bucket) for r in rows}


def record(spark: SparkSession, run: Run, step: str, bucket: int = -1) -> None:
    """Durably record a finished step; one small file per entry."""
    entry = spark.range(1).select(F.lit(step).alias("step"), F.lit(bucket).cast("int").alias("bucket"))
    entry.coalesce(1).write.mode("overwrite").parquet(run.table_path(f"ledger/entry={step}_{bucket}"))


def check_settings(spark: SparkSession, run: Run, as_of, n_buckets: int) -> None:
    """Record what a new run forecasts; refuse to resume one that was started otherwise."""
    path, now = run.table_path("settings"), (to_date_value(as_of), n_buckets)
    if paths.exists(spark, f"{path}/_SUCCESS"):
        before = tuple(spark.read.parquet(path).select("as_of", "n_buckets").first())
        if before != now:
            raise ValueError(f"this run was started with as_of, n_buckets = {before}, not {now}")
    else:
        spark.createDataFrame([now], "as_of date, n_buckets int").coalesce(1).write.mode("overwrite").parquet(path)


def run_fleet_forecast(spark: SparkSession, tables_dir: str, run: Run, as_of=SNAPSHOT_DATE,
                       store_path: str | None = None, n_buckets: int = 8,
                       max_buckets: int | None = None) -> bool:
    """Run or resume a fleet forecast in ``run``; True once the report is published.

    ``max_buckets`` bounds the buckets processed by this call (for time-boxed
    runs); the next call continues from the ledger. It must have the same
    ``as_of`` and ``n_buckets``, or it is refused.
    """
    day = forecast_day(as_of)
    check_settings(spark, run, as_of, n_buckets)
    done = finished(spark, run)
    if ("features", -1) not in done:
        materialized_view(spark, tables_dir, run)
        record(spark, run, "features")
    view = run.load("features")
    if ("models", -1) not in done:
        readiness = run.save(tsr.forecast_day_check(view, table(spark, tables_dir, "sites"), as_of), "readiness")
        require_ready(readiness)
        run.save(train(view, as_of, SITE_KEYS, run=run).models, "models")
        record(spark, run, "models")
    models = run.load("models")
    processed = 0
    for b in range(n_buckets):
        if ("forecast", b) in done:
            continue
        if max_buckets is not None and processed >= max_buckets:
            return False
        part = forecast_rows(view, models.filter(site_bucket(n_buckets) == b), day, SITE_KEYS)
        part.write.mode("overwrite").parquet(run.table_path(f"parts/bucket={b}"))
        record(spark, run, "forecast", b)
        processed += 1
    forecast = spark.read.schema(FORECAST_SCHEMA).parquet(
        *[run.table_path(f"parts/bucket={b}") for b in range(n_buckets)]
    )
    store = store_path or run.table_path("reports")
    write_reports(report_rows(report_from_forecast(forecast, view, day), KIND_PREDICTION, day), store, [(KIND_PREDICTION, day)])
    record(spark, run, "published")
    return True


def published_forecast(spark: SparkSession, store_path: str, as_of=SNAPSHOT_DATE) -> DataFrame:
    """The Prediction report of the forecast day with quarter energy."""
    return forecast_report_energy(read_store(spark, store_path), forecast_day(as_of))
