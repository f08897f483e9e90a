"""Day-ahead solar production forecasting on Apache Spark.

The package turns a fleet's raw quarter-hour inverter log, hourly weather
forecasts, sun positions and spot prices into a per-site feature table, fits a
Lasso regression per site with time-ordered cross-validation, forecasts
tomorrow's power per quarter-hour and publishes forecasts and measured outcomes
as date-partitioned reports.

Layout:

* ``sources``   -- declared schemas, table readers, the dated report store and
  the semicolon CSV export.
* ``functions`` -- column expressions (time grid, sun encoding, energy, text
  normalisation) that stay inside Spark's code generation.
* ``operators`` -- DataFrame -> DataFrame building blocks (ingest, merge,
  features, split, Lasso, metrics, energy analytics).
* ``plans``     -- end-to-end jobs over a folder of tables, one per report.
* ``streaming`` -- Structured Streaming jobs over the reading log.
"""

__version__ = "0.1.0"
