"""Helpers for comparing results."""

import importlib
import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from creditgrove.execution import create_local_dataframe
from tests.odd_rows import EDGE_CASE_BUILDERS


def get_reference_sql(query):
    """Return a query's reference SQL from its companion ``_sql`` module, or None if it has none."""
    return getattr(
        importlib.import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )


def run_sql(data_dir, statement):
    """Run a statement in DuckDB against the tables in ``data_dir`` and return the rows as dicts."""
    with duckdb.connect() as connection:
        for table in EDGE_CASE_BUILDERS:
            connection.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        result = connection.sql(statement)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def evaluate_expression(spark, expression, values, data_type="string"):
    """Evaluate an expression with the values as column ``x`` and return the results in input order."""
    return column(
        create_local_dataframe(
            spark, [(value,) for value in values], f"x {data_type}"
        ).select(expression)
    )


def rank_error(values, quantile, probability):
    """Return the distance from the target rank to the nearest rank of ``quantile``, which must be in ``values``."""
    assert quantile in values
    min_rank = sum(value < quantile for value in values) + 1
    max_rank = sum(value <= quantile for value in values)
    target_rank = probability * len(values)
    return max(min_rank - target_rank, target_rank - max_rank, 0)


def get_file_mtimes(directory):
    """Map each data file under a directory to its modification time."""
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("part-*")}


def collect_dicts(df):
    return [row.asDict() for row in df.collect()]


def column(df, name=None):
    return [row[name or 0] for row in df.collect()]


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_same_rows(actual, expected):
    """Assert that rows and column order match, ignoring row order and allowing for floating-point error."""
    actual, expected = (
        collect_dicts(rows) if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    actual, expected = (sorted(rows, key=_sort_key) for rows in (actual, expected))
    for got, wanted in zip(actual, expected):
        assert list(got) == list(wanted), f"columns {list(got)} are not {list(wanted)}"
        mismatches = {
            name: (got[name], wanted[name])
            for name in got
            if not _close(got[name], wanted[name])
        }
        assert not mismatches, f"{mismatches} in {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sort_key(value):
    if isinstance(value, dict):
        return _sort_key(list(value.values()))
    if isinstance(value, list):
        return str([_sort_key(item) for item in value])
    if isinstance(value, float):
        return str(int(value)) if value.is_integer() else f"{value:.7g}"
    return str(value)


def _close(got, wanted):
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return (
            math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
            or math.isnan(got)
            and math.isnan(wanted)
        )
    return got == wanted
