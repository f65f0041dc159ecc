"""Runnable jobs and reports.

Each job takes a SparkSession and the input data directory, and returns its result as a DataFrame.
Jobs that write files also take ``output_dir``, which defaults to a new directory under the
cluster's checkpoint directory.

The ``*_sql`` modules compute the same results in DuckDB SQL, as an independent cross-check.
"""
