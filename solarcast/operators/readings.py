"""The quarter-hour reading log: quarantine, latest-write merge and site totals.

The log is append-only: every write of a slot is a row. The current value of
an ``(inverter_id, ts)`` slot is its row with the latest ``recorded_at``; among
rows written at the same moment the larger power wins, NULL counting lowest.
That choice is a maximum over an ordering, so it is commutative, associative
and idempotent: merging the log in any batches, in any order, or twice, gives
the same table. Every merge below is that one selection.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solarcast.functions.solar import slot_energy_kwh, sum_or_zero
from solarcast.functions.time import day_of, hour_start, on_quarter_grid, seconds_between, ts_lit
from solarcast.operators.versions import known_at, versions

READING_COLUMNS = ("site_id", "inverter_id", "ts", "pv_power_w_avg", "is_daylight", "recorded_at")
SLOT_KEY = ("inverter_id", "ts")

REASON_NULL_TS = "null_ts"
REASON_OFF_GRID = "off_grid"


@dataclass(frozen=True)
class Ingested:
    """Accepted rows (unchanged) and quarantined rows (with a ``reason``)."""

    accepted: DataFrame
    quarantine: DataFrame


def rejection_reason(ts_col: str = "ts"):
    """The first failing check of a reading row, or NULL when it is usable."""
    ts = F.col(ts_col)
    return (
        F.when(ts.isNull(), F.lit(REASON_NULL_TS))
        .when(~on_quarter_grid(ts), F.lit(REASON_OFF_GRID))
    )


def ingest(log: DataFrame) -> Ingested:
    """Split the log into accepted rows and a quarantine of unusable rows.

    A row is rejected when ``ts`` is NULL or off the quarter-hour grid. Both
    outputs are narrow filters over one scan; nothing is shuffled or dropped,
    and exact copies stay repeated.
    """
    tagged = log.withColumn("reason", rejection_reason())
    accepted = tagged.filter(F.col("reason").isNull()).drop("reason")
    quarantine = tagged.filter(F.col("reason").isNotNull())
    return Ingested(accepted, quarantine)


def ingest_counts(log: DataFrame) -> DataFrame:
    """Row counts by outcome: ``accepted`` and one row per rejection reason."""
    outcome = F.coalesce(rejection_reason(), F.lit("accepted"))
    return log.groupBy(outcome.alias("outcome")).agg(F.count("*").alias("n_rows"))


def _latest_first():
    # Newest write first: latest recorded_at, then larger power with NULL
    # lowest, then a fixed order on the rest, so that the choice never depends
    # on arrival order. Rows equal in all of these are identical copies.
    return [
        F.col("recorded_at").desc_nulls_last(),
        F.col("pv_power_w_avg").desc_nulls_last(),
        F.col("is_daylight").desc_nulls_last(),
        F.col("site_id").desc_nulls_last(),
    ]


def latest_writes(rows: DataFrame, key=SLOT_KEY) -> DataFrame:
    """One row per slot: the latest write under the merge rule.

    The first row of each slot in newest-first order. The rows are brought
    together by slot before anything is sorted: few writes are superseded, so
    choosing within each piece of the log first would sort whole input splits
    and hardly shrink the shuffle. A site with many inverters is spread over tasks.
    """
    newest = Window.partitionBy(*key).orderBy(*_latest_first())
    ranked = rows.select(*READING_COLUMNS).repartition(*key).withColumn("_rank", F.row_number().over(newest))
    return ranked.filter(F.col("_rank") == 1).select(*READING_COLUMNS)


def merge_readings(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch of accepted rows into a current-readings table."""
    rows = batch.select(*READING_COLUMNS)
    if current is not None:
        rows = current.select(*READING_COLUMNS).unionByName(rows)
    return latest_writes(rows)


def readings_as_of(accepted: DataFrame, cutoff) -> DataFrame:
    """Current readings as known at ``cutoff``: only rows recorded by then."""
    return latest_writes(accepted.filter(F.col("recorded_at") <= ts_lit(cutoff)))


def reading_versions(accepted: DataFrame) -> DataFrame:
    """Every value that a slot ever had, with the time span in which it was current."""
    return versions(accepted.select(*READING_COLUMNS), SLOT_KEY, "recorded_at", _latest_first())


def site_power_at(changes: DataFrame, moments) -> DataFrame:
    """Site power per quarter-hour as known at each of ``moments``: an array ``powers`` in their order.

    ``changes`` are the reading versions. All moments are summed side by side,
    so the log is aggregated once however many there are.
    """
    sums = [F.sum(F.when(known_at(ts_lit(m)), F.col("pv_power_w_avg"))) for m in moments]
    return changes.groupBy("site_id", "ts").agg(F.array(*sums).alias("powers"))


def site_power_then_and_now(changes: DataFrame, moments: Sequence[Column]) -> DataFrame:
    """``site_power_by_hour`` of the current readings as known at each of ``moments``, and today.

    ``pv_power_w_avg`` is an array in the order of ``moments``, ``actual`` the
    power known today. Both come from one pass over the reading versions; what
    a version counts for is settled before the rows are brought together.
    """
    power, seen = F.col("pv_power_w_avg"), [known_at(m) for m in moments]
    now, then = F.col("known_until").isNull(), [f"_then_{i}" for i in range(len(seen))]
    counted = changes.filter(reduce(or_, seen, now)).select(
        "site_id", "ts", hour_start("ts").alias("_hour"), now.alias("_now"), F.when(now, power).alias("_power"),
        F.when(now, F.col("is_daylight")).alias("_daylight"), *[F.when(s, power).alias(c) for s, c in zip(seen, then)])
    sites = counted.repartition("site_id", "_hour").groupBy("site_id", "_hour", "ts").agg(
        F.array(*[F.sum(c) for c in then]).alias("pv_power_w_avg"),
        F.sum("_power").alias("actual"), F.max("_daylight").alias("is_daylight"), F.count_if("_now").alias("_current"))
    return sites.filter("_current > 0").drop("_current")


def site_quarter_power(current: DataFrame, keys=("site_id", "ts")) -> DataFrame:
    """Site power per quarter-hour: the sum of its inverters' current values.

    Power is the sum of non-NULL values (NULL when all are NULL), the daylight
    flag the largest non-NULL value. Nothing is filled or interpolated.
    """
    return current.groupBy(*keys).agg(
        F.sum("pv_power_w_avg").alias("pv_power_w_avg"),
        F.max("is_daylight").alias("is_daylight"),
        F.count("*").alias("n_inverters"),
        F.max("recorded_at").alias("last_recorded_at"),
    )


def site_power_by_hour(current: DataFrame) -> DataFrame:
    """``site_quarter_power`` with the hour of ``ts`` as ``_hour``, the rows of a site's hour kept together.

    Hourly tables can be joined to it without moving the quarters again.
    """
    hours = current.withColumn("_hour", hour_start("ts")).repartition("site_id", "_hour")
    return site_quarter_power(hours, ("site_id", "_hour", "ts"))


def duplicate_summary(accepted: DataFrame) -> DataFrame:
    """Per site: exact copies, distinct slots, superseded writes and conflicts.

    The log is shuffled and sorted once by slot, newest write first. Each row
    is then compared with the one before it, so a task holds no table of its
    slots and no slot's rows are gathered into a list.
    """
    slot = Window.partitionBy("site_id", *SLOT_KEY)
    values = ("recorded_at", "pv_power_w_avg", "is_daylight")
    newest_first = slot.orderBy(*[F.col(c).desc_nulls_last() for c in values])
    before = F.lag(F.struct(*values)).over(newest_first)
    rows = accepted.select("site_id", *SLOT_KEY, *values).select(
        "site_id",
        F.row_number().over(newest_first).alias("_row"),
        before.eqNullSafe(F.struct(*values)).alias("_copy"),
        F.dense_rank().over(newest_first).alias("_distinct"),
        F.first("recorded_at").over(newest_first).eqNullSafe(F.col("recorded_at")).alias("_latest"),
    )
    return rows.groupBy("site_id").agg(
        F.count("*").alias("n_rows"),
        F.count_if("_copy").alias("n_exact_copies"),
        F.count_if(F.col("_row") == 1).alias("n_slots"),
        F.count_if(~F.col("_copy") & (F.col("_row") > 1)).alias("n_superseded"),
        # The second distinct row of a slot, if it was written at the same moment as the first.
        F.count_if(~F.col("_copy") & (F.col("_distinct") == 2) & F.col("_latest")).alias("n_conflicts"),
    )


def lateness_by_day(accepted: DataFrame) -> DataFrame:
    """Per site and day of ``ts``: how long after its slot ended each row was written."""
    delay_s = seconds_between("recorded_at", F.col("ts") + F.expr("INTERVAL 15 MINUTES"))
    return (
        accepted.withColumn("_delay", delay_s)
        .groupBy("site_id", day_of("ts").alias("day"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col("_delay") > 3600).alias("n_late_1h"),
            F.count_if(F.col("_delay") > 86400).alias("n_late_24h"),
            F.max("_delay").alias("max_delay_s"),
        )
    )
