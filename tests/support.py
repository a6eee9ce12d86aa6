"""Test helpers for building input tables from Python rows and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from wattledger.definitions import build_sql_definition
from wattledger.sources.schemas import INPUT_SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "timestamp": pa.timestamp("us", "UTC"),
}


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=UTC)


def meter_row(plant: str | None, ts: datetime, reading: float | None) -> tuple:
    """Build an on-time raw meter row, received five minutes after its event time."""
    return plant, ts.strftime("%d.%m.%Y %H:%M"), reading, ts + timedelta(minutes=5)


def hourly_rows(
    plant: str, readings: Iterable[float | None], start: datetime = datetime(2024, 1, 2)
) -> list[tuple]:
    return [
        meter_row(plant, start + timedelta(hours=hour), reading)
        for hour, reading in enumerate(readings)
    ]


def write_source(source_dir: Path, **tables: Sequence[tuple]) -> str:
    """Append the rows to each input table as one Parquet file and return the source directory."""
    for table_name, rows in tables.items():
        columns = [column.split() for column in INPUT_SCHEMAS[table_name].split(", ")]
        arrays = {
            column: pa.array([row[index] for row in rows], _ARROW_TYPES[dtype])
            for index, (column, dtype) in enumerate(columns)
        }
        table_dir = source_dir / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.table(arrays),
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(source_dir)


def run_sql(source: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(source).glob("*.parquet"):
            if path.stem in sql:
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def get_reference_rows(source: str, query_name: str) -> list[tuple]:
    """Run the query's reference SQL in DuckDB and return the resulting rows."""
    return collect_rows(run_sql(source, build_sql_definition(query_name)))


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows in a deterministic order, with timezone-aware timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        (
            column.cast(_ARROW_TYPES["timestamp"])
            if getattr(column.type, "tz", None)
            else column
        )
        for column in table.columns
    ]
    return _sort_rows(zip(*(column.to_pylist() for column in columns)))


def assert_rows_equal(result_df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, including duplicates, within a float tolerance."""
    actual_rows = collect_rows(result_df)
    expected_rows = _sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_definition(
    result_df: DataFrame, source: str, query_name: str
) -> None:
    expected = run_sql(source, build_sql_definition(query_name))
    assert result_df.columns == expected.column_names
    assert_rows_equal(result_df, collect_rows(expected))


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and wanted is not None:
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(value: object) -> tuple:
        if value is None or value != value:
            return (0, value is None)
        return (1, round(value, 6) if isinstance(value, float) else value)

    return sorted(map(tuple, rows), key=lambda row: tuple(map(sort_key, row)))
