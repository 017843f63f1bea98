"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from parcelflow.feeds import LISTINGS, column_name
from parcelflow.settings import BROADCAST_BYTE_LIMIT, GROUP_ROW_LIMIT, configured
from parcelflow.sources.tables import SCHEMAS
from parcelflow.sql_specs import build_spec_query


def data_folder(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def low_size_limits(spark: SparkSession, rows: int = 5, size: int = 200):
    """Lower the size limits so small inputs use the code paths for large groups and lookups."""
    return configured(spark, {GROUP_ROW_LIMIT: rows, BROADCAST_BYTE_LIMIT: size})


def to_arrow_table(table: str, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table with the named table's full schema. Missing columns are null."""
    schema = SCHEMAS[table]
    if table == LISTINGS.table:
        schema += "".join(
            f", {column_name(field)}_1 string" for field in LISTINGS.repeated_fields
        )
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))


def write_tables(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Write every table to `folder` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in SCHEMAS:
        pq.write_table(
            to_arrow_table(table, tables.get(table, ())), folder / f"{table}.parquet"
        )
    return str(folder)


def make_residential_records(*rows: Mapping) -> list[dict]:
    """Build residential records, defaulting to row IDs from 1 and a shared month and load time."""
    defaults = {
        "file_month": "202401",
        "loaded_at": datetime(2024, 2, 1),
        "property_type": "Residential",
    }
    return [
        {"row_id": row_id, **defaults, **row}
        for row_id, row in enumerate(rows, start=1)
    ]


def run_duckdb_query(folder: str, query: str) -> pa.Table:
    """Run SQL in DuckDB over the tables of a data folder."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(folder) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(query))


def to_tuples(rows: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    if isinstance(rows, pa.Table):
        return list(zip(*(column.to_pylist() for column in rows.columns)))
    return [
        tuple(row) for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    ]


def _row_sort_key(row: tuple) -> tuple:
    """Sort by non-float columns first so rounding errors do not change which rows are paired."""
    exact_key = [repr(None if isinstance(value, float) else value) for value in row]
    return exact_key, [f"{value:.6e}" for value in row if isinstance(value, float)]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that two results are equal as multisets, within floating-point tolerance."""
    actual, expected = (
        sorted(to_tuples(rows), key=_row_sort_key) for rows in (actual, expected)
    )
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_spec(result_df: DataFrame, spec_name: str, folder: str) -> None:
    expected = run_duckdb_query(folder, build_spec_query(spec_name))
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected)


def get_executed_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the physical plan of each query in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_last_execution_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            status_store.executionsList().last().executionId()
            if status_store.executionsCount()
            else -1
        )

    baseline_id = get_last_execution_id()
    yield plans
    queries = map(
        status_store.execution, range(baseline_id + 1, get_last_execution_id() + 1)
    )
    plans += [
        query.get().physicalPlanDescription() for query in queries if query.isDefined()
    ]
