"""Regression accuracy: MAE, MSE and R^2 as grouped aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def regression_metrics(rows: DataFrame, group_cols: Sequence, actual: str = "actual",
                       prediction: str = "prediction") -> DataFrame:
    """``n_rows``, ``mae``, ``mse`` and ``r2`` of ``prediction`` against ``actual`` per group.

    R^2 is ``1 - SSE / SST`` about the group's own mean. With a constant actual
    it is 1.0 for a perfect prediction and 0.0 otherwise; below two rows it is
    NULL. One pass: the population variance gives SST without a second scan.
    """
    err = F.col(prediction) - F.col(actual)
    agg = rows.groupBy(*group_cols).agg(
        F.count("*").alias("n_rows"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err * err).alias("mse"),
        F.var_pop(actual).alias("_var"),
        (F.min(actual) == F.max(actual)).alias("_constant"),
    )
    r2 = (
        F.when(F.col("n_rows") < 2, F.lit(None).cast("double"))
        .when(F.col("_constant"), F.when(F.col("mse") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(F.lit(1.0) - F.col("mse") / F.col("_var"))
    )
    return agg.withColumn("r2", r2).drop("_var", "_constant")
