"""Helpers for comparing Spark results against DuckDB results or expected rows."""

import importlib
import importlib.util
import math
from pathlib import Path

import duckdb

from trailmill.jobs import JOBS

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "TIMESTAMP": "timestamp_ntz",
    "DATE": "date",
}


def read_reference_sql(job_name):
    """Return a job's reference SQL from its companion ``_sql`` module, or None if it has none."""
    module = f"{JOBS[job_name].__module__}_sql"
    return (
        getattr(importlib.import_module(module), job_name.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


def query(data_dir, sql):
    """Run SQL in DuckDB against the tables in ``data_dir``."""
    connection = duckdb.connect()
    unversioned_tables = {path.stem: path for path in Path(data_dir).glob("*.parquet")}
    latest_versions = {
        path.parent.name: path for path in sorted(Path(data_dir).glob("*/v[0-9]-*"))
    }
    for name, path in (unversioned_tables | latest_versions).items():
        files = (
            sorted(map(str, path.rglob("*.parquet"))) if path.is_dir() else [str(path)]
        )
        connection.read_parquet(files, hive_partitioning=False).create_view(name)
    return connection.execute(sql)


def fetch_rows(data_dir, sql):
    return query(data_dir, sql).fetchall()


def assert_matches_sql(actual_df, data_dir, sql, ordered=False):
    expected = query(data_dir, sql)
    assert actual_df.dtypes == [
        (name, _SPARK_TYPES.get(str(dtype), dtype))
        for name, dtype, *_ in expected.description
    ]
    assert_same_rows(actual_df.collect(), expected.fetchall(), ordered)


def assert_same_rows(actual, expected, ordered=False):
    actual, expected = ([tuple(row) for row in rows] for rows in (actual, expected))
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(
            expected, key=_sort_key
        )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, wanted {expected_row}, in {len(actual)} and {len(expected)} rows"
    assert len(actual) == len(expected)


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted


def _sort_key(row):
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value:.6e}" for value in row if isinstance(value, float)
    ]
