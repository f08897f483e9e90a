"""Semicolon-separated report export with decimal commas.

Spreadsheets in a Swedish locale read ';' as the field separator and ',' as
the decimal mark. Doubles print in their shortest round-trip form with '.'
replaced by ','; timestamps as 'yyyy-MM-dd HH:mm:ss'; NULL as an empty field.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from solarcast.constants import REPORT_COLUMNS

SEPARATOR = ";"


def format_field(c: Column, dtype: T.DataType) -> Column:
    """Text of one field; NULL stays NULL so that it prints as an empty field."""
    if isinstance(dtype, (T.DoubleType, T.FloatType, T.DecimalType)):
        return F.translate(c.cast("string"), ".", ",")
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    return c.cast("string")


def csv_fields(report: DataFrame, columns: Sequence[str] = REPORT_COLUMNS,
               leading: Sequence[str] = ("site_id", "ts")) -> DataFrame:
    """The report as text fields, in export order: ``leading`` then ``columns``."""
    cols = [*leading, *columns]
    return report.select(*[format_field(F.col(c), report.schema[c].dataType).alias(c) for c in cols])


def header_line(columns: Sequence[str] = REPORT_COLUMNS, leading: Sequence[str] = ("site_id", "ts")) -> str:
    return SEPARATOR.join([*leading, *columns])


def csv_lines(report: DataFrame, columns: Sequence[str] = REPORT_COLUMNS) -> DataFrame:
    """One row per report row: site_id, ts and the full text line."""
    keyed = report.select("site_id", "ts", *columns)
    return keyed.select(
        "site_id", "ts", F.concat_ws(
            SEPARATOR,
            *[F.coalesce(format_field(F.col(c), keyed.schema[c].dataType), F.lit("")) for c in keyed.columns],
        ).alias("line"),
    )


def write_csv(report: DataFrame, path: str, columns: Sequence[str] = REPORT_COLUMNS) -> None:
    """Write the report as ';'-separated text files with a header line.

    Each output file starts with the header, so every part opens on its own in
    a spreadsheet. Rows are ordered by site and time within each file.
    """
    fields = csv_fields(report.sortWithinPartitions("site_id", "ts"), columns)
    (
        fields.write.mode("overwrite")
        .option("header", True)
        .option("sep", SEPARATOR)
        .option("quoteAll", False)
        .option("nullValue", "")
        .option("emptyValue", "")
        .csv(path)
    )
