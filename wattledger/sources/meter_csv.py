"""Parse semicolon-separated meter exports from storage or from a table of file contents.

Columns are resolved by name for each file, because sites order them differently. Spark's CSV
reader resolves columns by position across all files and would silently swap plant and timestamp.

Both readers return *validated lines*: ``plant``, ``ts_text`` and ``reading``, plus the ``reason``
and the raw ``line`` for rejected lines. Multiline fields are not supported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.functions.columns import prevent_filter_pushdown, is_true
from wattledger.functions.csv_text import parse_header, split_fields, unquote
from wattledger.functions.numeric import parse_decimal
from wattledger.runtime import materialize, ensure_parallelism
from wattledger.sources.files import with_missing_files

# Maps each output column to its name in the export's header.
HEADER_NAMES = {"plant": "Kraftwerk", "ts_text": "Timestamp", "reading": "Zaehlerstand"}

# The warehouse table that the exports are loaded into.
RAW_READINGS_TABLE = "raw.raw_readings"
RAW_READINGS_SCHEMA = "file_id bigint, plant string, ts_text string, reading double"

# When a file stored in a table exceeds this size, its lines are repartitioned before validation.
HUGE_FILE_BYTES = 2 * 1024 * 1024


def split_meter_files(files: DataFrame, separator: str = ";") -> DataFrame:
    """Split the file in each row's ``content`` into validated lines with a ``line_no``.

    Other columns are passed through. A file without a valid header yields one rejected row.
    """
    is_large = is_true(F.octet_length("content") > HUGE_FILE_BYTES)
    regular_df = _extract_body_lines(
        ensure_parallelism(files, "file_id").where(~is_large), separator
    )
    large_df = _extract_body_lines(files.where(is_large), separator).repartition(
        "file_id", "line_no"
    )
    return _validate_lines(regular_df.unionByName(large_df), separator)


def read_meter_csv(spark: SparkSession, path: str, separator: str = ";") -> DataFrame:
    """Read the files under ``path`` as validated lines with ``file_name`` and a hashed ``file_id``.

    Files are read line by line, so large files are split across tasks. Lines and files are
    accepted or rejected by the same rules as in :func:`split_meter_files`.
    """
    text_df = spark.read.text(path, lineSep="\n")
    line = F.col("line")
    lines = text_df.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.regexp_replace("value", r"\r\z", "").alias("line"),
    )
    # Count the occurrences of each candidate header so that repeated headers can be rejected later.
    is_header_candidate = F.least(
        *(line.contains(name) for name in HEADER_NAMES.values())
    )
    first_lines = (
        lines.withColumn(
            "position", F.struct("split_start", F.monotonically_increasing_id())
        )
        .groupBy("file_name", F.when(is_header_candidate, line))
        .agg(
            F.min(F.struct("position", "line")).alias("first"),
            F.count("*").alias("copies"),
        )
        .groupBy("file_name")
        .agg(
            F.min("first")["line"].alias("header"),
            F.min_by("copies", "first").alias("copies"),
        )
    )
    # Materialize the layouts so that Spark knows their size and broadcasts them if small enough.
    layouts = materialize(
        with_missing_files(first_lines, text_df)
        .fillna({"header": ""})
        .transform(_with_layout, separator)
    )
    is_usable = F.col("layout.is_usable")
    body = lines.join(layouts.where(is_usable), "file_name").where(
        ~line.isin("", F.col("header"))
    )
    rejected_count = F.when(is_usable, F.col("copies") - 1).otherwise(1).cast("int")
    headers = layouts.withColumn(
        "line", F.explode(F.array_repeat("header", rejected_count))
    )
    columns = F.xxhash64("file_name").alias("file_id"), "file_name", "layout", "line"
    return _validate_lines(
        body.select(*columns).unionByName(headers.select(*columns)), separator
    )


def get_accepted_lines(validated_df: DataFrame) -> DataFrame:
    return validated_df.where(F.col("reason").isNull()).drop("line", "reason")


def get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    return validated_df.where(F.col("reason").isNotNull()).drop(*HEADER_NAMES)


def _extract_body_lines(files: DataFrame, separator: str) -> DataFrame:
    """Return each file's non-empty data lines, or just its header if invalid, with its layout."""
    content = F.replace(F.coalesce("content", F.lit("")), F.lit("\r\n"), F.lit("\n"))
    is_usable = F.col("layout.is_usable")
    lines = F.when(is_usable, F.split("content", "\n")).otherwise(F.array("header"))
    passthrough_columns = [name for name in files.columns if name != "content"]
    return (
        files.withColumn("content", content)
        .withColumn("header", F.substring_index("content", "\n", 1))
        .transform(_with_layout, separator)
        .select(
            *passthrough_columns, "layout", F.posexplode(lines).alias("line_no", "line")
        )
        .where(~is_usable | ((F.col("line_no") > 0) & (F.col("line") != "")))
        .withColumn("line_no", F.col("line_no") + 1)
    )


def _with_layout(files: DataFrame, separator: str) -> DataFrame:
    """Add a ``layout`` with the header's field count and required column positions (1-based)."""
    positions = {
        name: F.array_position("names", label).cast("int")
        for name, label in HEADER_NAMES.items()
    }
    layout = F.struct(
        (F.col("header") == "").alias("is_empty"),
        (F.least(*positions.values()) > 0).alias("is_usable"),
        F.array_size("names").alias("width"),
        *(position.alias(name) for name, position in positions.items()),
    )
    parsed_df = files.withColumn("names", parse_header(F.col("header"), separator))
    return parsed_df.withColumn("layout", prevent_filter_pushdown(layout)).drop("names")


def _validate_lines(lines: DataFrame, separator: str) -> DataFrame:
    layout = F.col("layout")
    reading_text = F.col("reading")
    fields = {
        name: F.nullif(unquote(F.get("fields", layout[name] - 1)), F.lit(""))
        for name in HEADER_NAMES
    }
    reason = (
        F.when(layout["is_empty"], "no_header")
        .when(~layout["is_usable"], "missing_columns")
        .when(F.array_size("fields") != layout["width"], "wrong_field_count")
        .when((reading_text != "NaN") & F.col("number").isNull(), "invalid_reading")
    )
    return (
        lines.withColumn(
            "fields", prevent_filter_pushdown(split_fields(F.col("line"), separator))
        )
        .withColumns(fields)
        .withColumn("number", prevent_filter_pushdown(parse_decimal(reading_text)))
        .withColumns({"reason": reason, "reading": F.col("number")})
        .withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))
        .drop("layout", "fields", "number")
    )
