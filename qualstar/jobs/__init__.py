"""Runnable jobs: each takes a SparkSession and the folder holding the input
tables (one Parquet file per table) and returns its result as a DataFrame.
Jobs that write tables put them in a fresh folder under the session's
shared checkpoint folder (``spark.checkpoint.dir``)."""
