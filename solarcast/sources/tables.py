"""Readers for the input tables: Parquet folders and relational databases."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solarcast.functions.time import to_date_value
from solarcast.sources.schemas import FEATURE_VIEW, TABLE_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(base_dir, name))


def conform(df: DataFrame, schema) -> DataFrame:
    """Cast ``df`` to ``schema``: missing columns become NULL, extras are kept.

    NaN in floating columns becomes NULL, since the jobs treat both as missing.
    """
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            c = F.col(field.name).try_cast(field.dataType)
        else:
            c = F.lit(None).cast(field.dataType)
        if field.dataType.typeName() == "double":
            c = F.nanvl(c, F.lit(None).cast("double"))
        cols.append(c.alias(field.name))
    extras = [F.col(c) for c in df.columns if c not in {f.name for f in schema.fields}]
    return df.select(*cols, *extras)


def ts_predicates(first_day, last_day, parts: int) -> list[str]:
    """SQL conditions on ``ts`` that split a table into ``parts``; every row meets exactly one.

    The days from ``first_day`` to ``last_day`` are dealt out evenly. The first
    part also takes all earlier rows and those without ``ts``, the last one all later rows.
    """
    start, end = to_date_value(first_day), to_date_value(last_day) + dt.timedelta(days=1)
    seconds = int((end - start).total_seconds())
    if parts < 1 or seconds <= 0:
        raise ValueError("parts must be positive and the days in order")
    midnight = dt.datetime.combine(start, dt.time())
    cuts = [str(midnight + dt.timedelta(seconds=seconds * i // parts)) for i in range(1, parts)]
    if not cuts:
        return ["1 = 1"]
    return [
        f"ts < '{cuts[0]}' OR ts IS NULL",
        *[f"ts >= '{low}' AND ts < '{high}'" for low, high in zip(cuts, cuts[1:])],
        f"ts >= '{cuts[-1]}'",
    ]


def read_feature_view_jdbc(spark: SparkSession, url: str, table: str, properties: Mapping[str, str],
                           first_day=None, last_day=None, parts: int = 1) -> DataFrame:
    """Read a quarter-hour feature view from a database over JDBC.

    ``parts`` tasks each read a range of ``ts`` that the database itself
    selects. ``first_day`` and ``last_day`` say where most rows lie and only
    even out the ranges: rows outside, and rows without ``ts``, are read too.
    Timestamps are read without a zone. The result is cast to the feature-table schema.
    """
    props = {"preferTimestampNTZ": "true", **properties}
    if parts > 1:
        df = spark.read.jdbc(url, table, predicates=ts_predicates(first_day, last_day, parts), properties=props)
    else:
        df = spark.read.jdbc(url, table, properties=props)
    return conform(df, FEATURE_VIEW)
