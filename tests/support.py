"""Helpers for comparing Spark results with DuckDB and brute-force reference implementations."""

import io
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame, SparkSession

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string"}

# Make small tables execute like large ones, with many partitions and shuffle joins.
CLUSTER_LIKE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def settings(spark: SparkSession, options: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key) for key in options}
    for key, value in options.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def run_duckdb_query(sql: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    """Run SQL in DuckDB with each Parquet table in ``data_dir`` registered as a view."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        pattern = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(pattern)).create_view(path.stem)
    return connection.sql(sql)


def _row_sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [repr(value) for value in row if isinstance(value, float)]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float | int):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_rows_equal(result: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, with a relative tolerance of 1e-9 for floats."""
    actual_rows = sorted(map(tuple, result.collect()), key=_row_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_row_sort_key)
    for left, right in zip(actual_rows, expected_rows, strict=False):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the DuckDB query result."""
    expected = run_duckdb_query(sql, data_dir)
    spark_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    expected_dtypes = list(zip(expected.columns, spark_types, strict=True))
    assert result.dtypes == expected_dtypes, f"{result.dtypes} != {expected_dtypes}"
    assert_rows_equal(result, expected.fetchall())


def compute_pairwise_auc(
    df: pd.DataFrame, score_col: str = "churn_probability"
) -> float:
    """Compute ROC AUC by comparing every churner's score with every non-churner's."""
    positives, negatives = (
        df.loc[df.churned == label, score_col].to_numpy() for label in (1, 0)
    )
    return float((np.sign(positives[:, None] - negatives[None, :]).mean() + 1) / 2)


def read_report(output_dir: Path | str, name: str) -> pd.DataFrame:
    """Read a report with pandas. The report must consist of exactly one CSV file."""
    (path,) = (Path(output_dir) / name).glob("*.csv")
    return pd.read_csv(path)


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plan of each DataFrame collected, counted or written in the block."""
    plans, df_class = [], type(spark.range(0))

    def capture_plan(action: Callable) -> Callable:
        def wrapper(df: DataFrame) -> object:
            plans.append(get_physical_plan(df))
            return action(df)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(df_class, "collect", capture_plan(df_class.collect))
        patch.setattr(df_class, "count", capture_plan(df_class.count))
        patch.setattr(df_class, "write", property(capture_plan(df_class.write.fget)))
        yield plans


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()
