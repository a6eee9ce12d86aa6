"""Declared schemas of the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Production type codes published by the market feeds: B01 and B04 through B20.
TYPE_CODES = ("B01", *(f"B{number:02d}" for number in range(4, 21)))

# Maps each production type code to its megawatt column in wide-format tables.
TYPE_COLUMNS = {code: f"{code.lower()}_mw" for code in TYPE_CODES}

_TYPE_COLUMNS_DDL = ", ".join(f"{column} double" for column in TYPE_COLUMNS.values())

INPUT_SCHEMAS = {
    "meter_readings": "plant string, ts_text string, reading double, received_at timestamp_ntz",
    "meter_files": "file_id bigint, file_name string, received_at timestamp_ntz, content string",
    "plants": "plant string, area string, location string, psr_type string",
    "production_types": "psr_type string, generation_type string",
    "day_ahead_prices": "area string, ts timestamp, price_eur_mwh double, fetched_at timestamp",
    "grid_load": "area string, ts timestamp, load_mw double, fetched_at timestamp",
    "area_generation": (
        "area string, psr_type string, ts timestamp, generation_mw double, fetched_at timestamp"
    ),
    "unit_generation": (
        "plant string, area string, ts timestamp, generation_mw double, consumption_mw double, "
        "fetched_at timestamp"
    ),
    "border_flows": (
        "area string, to_area string, ts timestamp, flow_mw double, fetched_at timestamp"
    ),
    "installed_capacity": f"area string, ts timestamp, {_TYPE_COLUMNS_DDL}, fetched_at timestamp",
    "daily_weather": "location string, day date, tavg double",
    "market_documents": (
        "doc_id bigint, area string, document_type string, process_type string, "
        "fetched_at timestamp, xml string"
    ),
}


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


def validate_schema(df: DataFrame, table: str) -> DataFrame:
    """Return ``df`` if it matches the declared schema of ``table``. Extra columns are allowed."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} "
        f"but is {actual_types.get(field.name, 'missing')}"
        for field in StructType.fromDDL(INPUT_SCHEMAS[table])
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table}: {'; '.join(mismatches)}")
    return df
