"""Helpers for comparing Spark results with DuckDB reference queries, ignoring row order."""

from collections import Counter
from collections.abc import Callable
from datetime import date, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from clicktally.defaults import RUN_DATE
from clicktally.periods import Days
from clicktally.plans.sql import daily_table_sql, loaded_before
from clicktally.session import run_concurrently


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run ``query`` in DuckDB with the input tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(query).to_arrow_table()


def run_reference_refreshes(data_dir: str, first_day: date) -> Counter:
    """Run each daily refresh in DuckDB in order and return the final rows from ``first_day`` on."""
    daily_rows = Counter()
    for run_date in Days(first_day + timedelta(10), RUN_DATE).dates():
        window = Days.settled(run_date)
        rows = run_sql(
            loaded_before(run_date, daily_table_sql(window)), data_dir
        ).to_pylist()
        daily_rows = Counter(
            {row: n for row, n in daily_rows.items() if row[0] not in window}
        )
        daily_rows.update(tuple(row.values()) for row in rows)
    return daily_rows


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort by the non-float columns, then by the floats, rounded to ignore precision errors."""
    float_columns = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = {
        name: table[name] for name in table.column_names if name not in float_columns
    }
    sort_keys |= {name: pc.round(table[name], 6) for name in float_columns}
    return table.take(
        pc.sort_indices(
            pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
        )
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns and rows, within a tolerance for floats."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    expected = expected.cast(
        pa.schema(field.with_nullable(True) for field in actual.schema)
    )
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=field.name
            )
        elif not actual_col.equals(expected_col):
            assert actual_col.to_pylist() == expected_col.to_pylist(), field.name


def assert_matches_sql(actual_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that ``actual_df`` matches the result of ``query`` on the tables in ``data_dir``."""
    assert_same_rows(actual_df.toArrow(), run_sql(query, data_dir))


def assert_report_matches_sql(
    spark: SparkSession,
    report_fn: Callable[..., DataFrame],
    query: str,
    data_dirs: list[str],
) -> None:
    """Assert that ``report_fn(spark, data_dir)`` matches ``query`` per directory, concurrently."""

    def check_dataset(data_dir: str) -> None:
        try:
            assert_matches_sql(report_fn(spark, data_dir), query, data_dir)
        except Exception as exc:
            exc.add_note(f"on the tables in {data_dir}")
            raise

    run_concurrently(spark, check_dataset, data_dirs)
