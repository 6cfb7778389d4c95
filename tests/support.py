"""Helpers for writing small extracts and for comparing Spark's results with DuckDB's."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from decimal import Decimal
from inspect import getmodule
from pathlib import Path
from types import ModuleType

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from starmart import plain_sql
from starmart.jobs import JOBS, Job
from starmart.schema import MONEY_TYPE
from starmart.sources.extracts import SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    MONEY_TYPE: pa.decimal128(18, 2),
}
PARSERS = {"date": date.fromisoformat, MONEY_TYPE: Decimal}


def write_extracts(output_dir: Path, **tables: Sequence[Sequence]) -> str:
    """Write every extract as Parquet, empty unless given in ``tables``. Dates and money values may be strings."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, fields in SCHEMAS.items():
        columns = {}
        for index, field in enumerate(fields):
            parse = PARSERS.get(field.type, str)
            values = [
                parse(row[index]) if isinstance(row[index], str) else row[index]
                for row in tables.get(name, [])
            ]
            columns[field.name] = pa.array(values, ARROW_TYPES[field.type])
        pq.write_table(pa.table(columns), output_dir / f"{name}.parquet")
    return str(output_dir)


def discover_jobs(*modules: ModuleType) -> list[Job]:
    """Return all registered jobs defined in ``modules``, so that new jobs are tested automatically."""
    return [job for job in JOBS.values() if getmodule(job) in modules]


def run_sql(source: str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB, with the extracts in ``source`` registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{source}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def run_reference_sql(source: str, name: str) -> pa.Table:
    """Run the library's reference SQL statement ``name`` in DuckDB."""
    return run_sql(source, plain_sql.build_statement(name))


def collect_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as plain tuples, preserving their order."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_multiset(data: DataFrame | pa.Table) -> Counter:
    """Collect all rows into a multiset, ignoring order but counting duplicates."""
    return Counter(collect_tuples(data))


def assert_df_equal(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding."""
    actual_table = actual.toArrow()
    assert [(field.name, field.type) for field in actual_table.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    float_columns = [
        field.name for field in actual_table.schema if pa.types.is_floating(field.type)
    ]
    actual_rows, expected_rows = (
        collect_multiset(table.drop_columns(float_columns))
        for table in (actual_table, expected)
    )
    unexpected = list((actual_rows - expected_rows).items())[:3]
    missing = list((expected_rows - actual_rows).items())[:3]
    assert (unexpected, missing) == ([], [])
    sort_keys = [
        (name, "ascending")
        for name in actual_table.column_names
        if name not in float_columns
    ]
    for name in float_columns:
        assert actual_table.sort_by(sort_keys)[name].to_pylist() == pytest.approx(
            expected.sort_by(sort_keys)[name].to_pylist()
        )


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan, after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def broadcast_limit(spark: SparkSession, size: int) -> Iterator[None]:
    """Temporarily set the auto broadcast join threshold to ``size`` bytes."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)
    try:
        yield
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
