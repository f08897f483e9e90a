"""Streaming maintenance of the current readings and the energy totals built on them.

The reading log is read as a file stream. Each micro-batch runs in
``foreachBatch``: rows failing the ingest checks go to a quarantine folder
keyed by the batch id, accepted rows are merged into a day-partitioned
current-readings table (see ``merge_into_table``), and derived totals are
recomputed for the days the batch touched only, then swapped in by dynamic
partition overwrite.

Why this is exactly-once: the stream's checkpoint replays an unfinished batch
with the same rows and id after a restart; every write of a batch is keyed by
its id or replaces whole day partitions, and the merge rule is idempotent. So
a batch applied twice, or stopped half-way and applied again, leaves the same
tables. Because the merge is an order-free maximum, the final tables do not
depend on arrival order or batching: a late write replaces older ones whenever
it arrives, and an older write arriving after a newer one changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solarcast.operators import energy as en
from solarcast.operators import readings as rd
from solarcast.plans.readings import CURRENT_TABLE_SCHEMA, merge_into_table, read_current_table
from solarcast.plans.run import Run
from solarcast.sources import paths
from solarcast.sources.schemas import PV_QUARTERS

# Rows written more than this long after their slot ended are late.
LATENESS_LIMIT = "6 HOURS"


def reading_stream(spark: SparkSession, source_dir: str, file_glob: str | None = "pv_quarters.parquet",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """The reading log as a stream of new Parquet files.

    ``file_glob`` names the log in ``source_dir``: one file, or a folder whose
    files are then streamed. Without it every file in ``source_dir`` is read.

    A micro-batch takes all files that have arrived unless
    ``max_files_per_trigger`` limits them. Each batch rewrites the days it
    touches, so a backlog cut into many batches would rewrite them many times.
    """
    if file_glob and paths.is_folder(spark, f"{source_dir.rstrip('/')}/{file_glob}"):
        source_dir, file_glob = f"{source_dir.rstrip('/')}/{file_glob}", None
    reader = spark.readStream.schema(PV_QUARTERS)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


# Totals by name, from the current readings of whole days.
TOTALS = {
    "hourly": lambda current: en.hourly_energy(rd.site_quarter_power(current)),
    "daily": lambda current: en.daily_energy(rd.site_quarter_power(current)),
}


def _replace_days(totals: DataFrame, path: str) -> None:
    (
        totals.withColumn("day", F.col("day") if "day" in totals.columns else F.col("hour_start").cast("date"))
        .hint("rebalance", "day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(path)
    )


class ReadingsSink:
    """The ``foreachBatch`` function maintaining the tables below ``run``.

    ``late_after`` routes rows written too long after their slot to a side
    output; ``totals`` names the derived table kept up to date (None: none).
    ``derive`` makes it from the current readings of the days that changed; it
    must return a row for each of these days, or its old rows stay.
    """

    def __init__(self, run: Run, late_after: str | None = None, totals: str | None = None,
                 derive: Callable[[DataFrame], DataFrame] | None = None):
        self.run = run
        self.late_after = late_after
        self.totals = totals
        self.derive = derive or TOTALS.get(totals)
        self.staged: list[str] = []  # staging folders made by this object

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # The batch is not cached: its files are cheap to read again, and a backlog may be larger than memory.
        spark, run = batch.sparkSession, self.run
        split = rd.ingest(batch)
        split.quarantine.write.mode("overwrite").parquet(run.table_path(f"quarantine/batch={batch_id}"))
        accepted = split.accepted
        if self.late_after:
            slot_end = F.col("ts") + F.expr("INTERVAL 15 MINUTES")
            late = F.col("recorded_at") > slot_end + F.expr(f"INTERVAL {self.late_after}")
            accepted.filter(late).write.mode("overwrite").parquet(run.table_path(f"late/batch={batch_id}"))
            accepted = accepted.filter(~late)
        staging = run.table_path(f"staging/batch={batch_id}")
        staged = merge_into_table(spark, run.table_path("current_readings"), accepted, staging)
        # A restart can only repeat the latest batch; the staged copies before it are done with.
        for earlier in self.staged:
            paths.remove_own(spark, earlier)
        self.staged = [staging]
        if self.totals:
            days = staged.select("day").distinct()
            current = spark.read.schema(CURRENT_TABLE_SCHEMA).parquet(run.table_path("current_readings"))
            touched = current.join(days, "day", "left_semi").drop("day")
            _replace_days(self.derive(touched), run.table_path(self.totals))


def run_stream(spark: SparkSession, stream: DataFrame, run: Run, sink: ReadingsSink) -> None:
    """Process everything available now, with progress checkpointed in ``run``."""
    query = (
        stream.writeStream.foreachBatch(sink)
        .option("checkpointLocation", run.table_path("checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def readings_stream_upsert(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """The current-readings table maintained from the reading log read as a stream."""
    run = Run(spark, "readings_stream_upsert", out_path)
    run_stream(spark, reading_stream(spark, tables_dir), run, ReadingsSink(run))
    return read_current_table(spark, run.table_path("current_readings"))


def energy_stream_hourly(spark: SparkSession, tables_dir: str, out_path: str | None = None,
                         lateness: str = LATENESS_LIMIT) -> DataFrame:
    """Hourly measured energy per site from the stream, late rows routed aside."""
    run = Run(spark, "energy_stream_hourly", out_path)
    run_stream(spark, reading_stream(spark, tables_dir), run, ReadingsSink(run, lateness, "hourly"))
    return spark.read.parquet(run.table_path("hourly")).select(
        "site_id", "hour_start", "energy_kwh", "n_quarters"
    )


def stream_daily_actuals(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Daily measured energy per site, revised as corrections and late rows stream in."""
    run = Run(spark, "stream_daily_actuals", out_path)
    run_stream(spark, reading_stream(spark, tables_dir), run, ReadingsSink(run, None, "daily"))
    return spark.read.parquet(run.table_path("daily")).select(
        "site_id", "day", "energy_kwh", "n_quarters", "n_null"
    )
