"""Helpers for applying NumPy functions to a text column in size-bounded chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattledger.runtime import limit_arrow_batch_size, limit_parquet_batch_size

CHUNK_BYTES = 2 << 20
# Fixed per-row overhead, which also bounds the row count in chunks of very short texts.
_ROW_BYTES = 256

Columns = Sequence[Any]


def sanitize_text(column: str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, aliased as ``text``."""
    return F.coalesce(F.make_valid_utf8(column), F.lit("")).alias("text")


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into about ``chunk_bytes`` of string and list data each."""
    for batch in batches:
        row_sizes = np.full(len(batch), _ROW_BYTES)
        for column in batch.columns:
            if pa.types.is_list(column.type):
                row_sizes += 4 * np.asarray(
                    column.value_lengths().fill_null(0), np.int64
                )
            elif column.type in (pa.string(), pa.large_string()):
                row_sizes += np.asarray(pc.binary_length(column).fill_null(0))
        starts = np.flatnonzero(
            np.diff(np.cumsum(row_sizes) // chunk_bytes, prepend=-1)
        )
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            # Copy the slice because Arrow's if_else misreads sliced string arrays.
            yield pa.concat_batches([batch.slice(start, end - start)])


def map_batches(
    df: DataFrame,
    schema: str,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields plain columns in ``schema`` order."""
    _limit_buffers(df)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: _iter_output_batches(func(batches), arrow_schema), schema
    )


def map_chunks(
    df: DataFrame,
    schema: str,
    func: Callable[[pa.RecordBatch], Columns],
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each chunk of rows, producing any number of output rows."""
    return map_batches(
        df, schema, lambda batches: map(func, iter_chunks(batches, chunk_bytes))
    )


def with_computed_columns(
    df: DataFrame,
    schema: str,
    func: Callable[[pa.RecordBatch], Columns],
    input_cols: Sequence[Column] = (),
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema``, replacing existing columns with the same names.

    ``func`` receives chunks of ``input_cols``, which defaults to the full sanitized text. Other
    columns stay in the JVM, so column pruning still applies.
    """
    _limit_buffers(df)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @F.arrow_udf(spark_schema)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        chunks = iter_chunks(
            map(pa.RecordBatch.from_struct_array, batches), chunk_bytes
        )
        for batch in _iter_output_batches(map(func, chunks), arrow_schema):
            yield batch.to_struct_array()

    result = compute_columns(F.struct(*(input_cols or [sanitize_text()])))
    return with_struct_fields(df, result, spark_schema.names)


def with_struct_fields(
    df: DataFrame, struct: Column, field_names: Sequence[str]
) -> DataFrame:
    """Add struct fields as columns, evaluating the struct once. Safe for any input column names."""
    packed_df = df.select(F.struct("*").alias("row"), struct.alias("added"))
    return unpack_rows(
        packed_df, df.columns, {name: F.col("added")[name] for name in field_names}
    )


def unpack_rows(
    packed_df: DataFrame, columns: Sequence[str], new_cols: dict[str, Column]
) -> DataFrame:
    """Select ``columns`` from the ``row`` struct and add ``new_cols``, overwriting by name."""
    row_cols = {name.lower(): F.col("row")[name].alias(name) for name in columns}
    return packed_df.select(
        *(row_cols | {name: col.alias(name) for name, col in new_cols.items()}).values()
    )


def _limit_buffers(df: DataFrame) -> None:
    """Limit Parquet and Arrow input batch sizes, since chunking only bounds the computation."""
    limit_parquet_batch_size(df.sparkSession)
    limit_arrow_batch_size(df.sparkSession)


def _iter_output_batches(
    results: Iterable[Columns], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield the results as record batches, then release unused memory to the OS.

    Python workers are reused and would otherwise hold one operator's peak memory for all later ones.
    """
    for columns in results:
        yield _to_record_batch(columns, schema)
    # Include the system pool because NumPy allocates from it.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
