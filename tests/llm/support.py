"""Helpers for building small test corpora and comparing results with reference SQL queries."""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import assert_rows_equal, collect_rows

TEXT = pa.string()
LONG = pa.int64()
INT = pa.int32()
SCHEMAS = {
    "documents": {
        "doc_id": LONG,
        "text": TEXT,
        "lang": TEXT,
        "source": TEXT,
        "n_chars": LONG,
    },
    "labels": {"doc_id": LONG, "quality": INT, "toxic": INT},
    "pages": {"page_id": LONG, "url": TEXT, "html": TEXT},
    "embeddings": {"vec_id": LONG, "embedding": pa.list_(pa.float32())},
}
# Output and intermediate column names used by the operators, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "row added label score predicted held_out n_tokens n_words rate copies host content salt line "
    "words ids decoded vector cell count key pool wrapper notices pseudonyms quality toxic odd.name"
).split()


def generate_text(
    rng: random.Random, num_words: int, vocabulary: Sequence[str] = ()
) -> str:
    """Generate random text in ten-word sentences."""
    words = [
        (
            rng.choice(vocabulary)
            if vocabulary
            else "".join(rng.choices("abcdeghilmnorstu", k=5))
        )
        for _ in range(num_words)
    ]
    return " ".join(word + "." * (i % 10 == 9) for i, word in enumerate(words))


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    texts = list(texts)
    ids = pa.array(range(len(texts)), LONG)
    return spark.createDataFrame(
        pa.table({"doc_id": ids, "text": pa.array(texts, TEXT)})
    )


def collect_sorted(df: DataFrame, sort_key: str = "doc_id") -> list[dict]:
    return df.toArrow().sort_by(sort_key).to_pylist()


def read_rows(source_dir: str, table: str) -> list[dict]:
    return pq.read_table(
        f"{source_dir}/{table}.parquet", columns=list(SCHEMAS[table])
    ).to_pylist()


def write_corpus(
    output_dir: Path, extra_columns: Sequence[str] = (), **tables: Sequence[tuple]
) -> str:
    """Write all corpus tables (empty by default) as Parquet, adding missing ``extra_columns``."""
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        columns = {
            column: pa.array([row[index] for row in rows], dtype)
            for index, (column, dtype) in enumerate(schema.items())
        }
        placeholders = {
            column: pa.array(["x"] * len(rows), TEXT) for column in extra_columns
        }
        pq.write_table(
            pa.table(columns | placeholders | columns), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def assert_matches_sql(df: DataFrame, source_dir: str, query: str) -> None:
    """Assert that the leading columns of ``df`` match the DuckDB query's schema and rows."""
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), [str], int
        )
        for name, schema in SCHEMAS.items():
            connection.read_parquet(f"{source_dir}/{name}.parquet").select(
                *schema
            ).create_view(name)
        expected = connection.sql(query).to_arrow_table()
    actual = df.select(df.columns[: expected.num_columns]).toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_rows_equal(actual, collect_rows(expected))
