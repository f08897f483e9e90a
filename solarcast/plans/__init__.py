"""End-to-end jobs over a folder of input tables.

Every public function whose first two parameters are ``(spark, tables_dir)``
reads the input tables from ``tables_dir`` (one Parquet folder or file per
table, named after the table) and returns a DataFrame.
"""
