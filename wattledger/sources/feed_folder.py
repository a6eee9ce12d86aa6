"""Read and write price, load and generation feeds as CSV files in one unpartitioned folder.

The feed type and column order are inferred from each file's header, not from its name.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattledger.functions import csv_text
from wattledger.functions.clock import format_local_time, parse_instant
from wattledger.functions.columns import prevent_filter_pushdown
from wattledger.functions.numeric import finite_or_null, parse_decimal
from wattledger.operators.feeds import GENERATION, LOAD, PRICE
from wattledger.runtime import materialize
from wattledger.settings import DEFAULTS
from wattledger.sources.files import with_missing_files

_FEEDS = (PRICE, LOAD, GENERATION)
_TIME_HEADER = "timestamp"
_ROWS_PER_FILE = 500_000

# Matches missing or non-finite values, which do not invalidate a record.
_EMPTY_OR_NON_FINITE_PATTERN = r"(?i)\A([+-]?(nan|inf|infinity))?\z"


def write_feed_folder(
    feeds: Iterable[DataFrame], path: str, zone: str = DEFAULTS.zone
) -> None:
    """Overwrite ``path`` with the feeds as CSV files, formatting ``ts`` as local time."""
    for index, df in enumerate(feeds):
        output_df = df.withColumn(
            "ts", format_local_time("ts", zone)
        ).withColumnRenamed("ts", _TIME_HEADER)
        output_df.write.option("maxRecordsPerFile", _ROWS_PER_FILE).csv(
            path,
            mode="append" if index else "overwrite",
            header=True,
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )


def read_feed_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read the files under ``path``, returning one row per record and one per invalid file.

    Valid records have ``feed``, ``area``, ``psr_type`` (empty except for generation), ``ts``,
    ``value`` and ``fetched_at`` (the file's modification time). Rejected rows have a ``reason``
    and the raw ``line``.

    Files are read line by line, so large files can be split across tasks. In files with unbalanced
    quotes on any line, multiline quoted fields are reassembled; a stray quote does not merge lines.
    """
    raw_df = spark.read.text(path, lineSep="\n")
    line = F.col("line")
    lines = _read_lines(raw_df)
    headers = _find_headers(lines)
    # Materialize the layouts so Spark knows their size and broadcasts them if small enough.
    layouts = materialize(_with_layout(with_missing_files(headers, raw_df)))

    multiline_files = layouts.where("has_open_quote").select("file_name")
    if not multiline_files.isEmpty():
        merged_records = _merge_multiline_records(
            _add_line_numbers(lines, multiline_files)
        )
        other_lines = lines.join(multiline_files, "file_name", "anti").select(
            merged_records.columns
        )
        lines = other_lines.unionByName(merged_records)
    records = lines.select(
        "file_name", "fetched_at", _strip_carriage_return(line).alias("line")
    )

    has_feed = F.col("feed").isNotNull()
    data_records = records.join(layouts.where(has_feed), "file_name").where(
        ~line.isin("", F.col("header"))
    )
    rejected_count = F.when(has_feed, F.col("copies") - 1).otherwise(1).cast("int")
    rejected_headers = layouts.select(
        "file_name",
        F.when(has_feed, "repeated_header").otherwise("no_feed_header").alias("reason"),
        F.explode(F.array_repeat("header", rejected_count)).alias("line"),
    )
    return _validate_records(data_records).unionByName(
        rejected_headers, allowMissingColumns=True
    )


def _read_lines(raw_df: DataFrame) -> DataFrame:
    return raw_df.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line"),
    )


def _strip_carriage_return(line: Column) -> Column:
    return F.rtrim(line, F.lit("\r"))


def _add_line_numbers(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Return the lines of the given files with a per-file line ``number``."""
    split_keys = ["file_name", "split_start"]
    lines_with_id = lines.withColumn("id", F.monotonically_increasing_id())
    selected_lines = materialize(lines_with_id.join(files, "file_name", "semi"))
    running_count = F.sum("size").over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    offsets = materialize(
        selected_lines.groupBy(split_keys)
        .agg(F.count("*").alias("size"), F.max("id").alias("last"))
        .select(*split_keys, (running_count - F.col("last")).alias("shift"))
    )
    line_number = (F.col("id") + F.col("shift")).alias("number")
    return selected_lines.join(offsets, split_keys).select(
        "file_name", "fetched_at", "line", line_number
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Convert numbered lines to records, merging the lines spanned by a quoted field."""
    span_lines = _find_multiline_spans(lines).select(
        "file_name", "record", F.explode(F.sequence("first", "last")).alias("number")
    )
    span_lines = materialize(span_lines)
    join_keys = ["file_name", "number"]
    sorted_lines = F.sort_array(F.collect_list(F.struct("number", "line")))
    multiline_records = (
        lines.join(span_lines, join_keys)
        .groupBy("file_name", "fetched_at", "record")
        .agg(F.array_join(sorted_lines["line"], "\n").alias("line"))
    )
    return (
        lines.join(span_lines, join_keys, "anti")
        .drop("number")
        .unionByName(multiline_records.drop("record"))
    )


def _find_multiline_spans(lines: DataFrame) -> DataFrame:
    """Return the ``first`` and ``last`` line number of each multiline ``record``.

    Only lines with an unescaped quote affect whether a quoted field is open. Each one either resets
    that state to a known value, carries it forward, or toggles it. The state after a line is
    therefore the most recent reset value, flipped once for each toggle since.
    """
    line = F.col("line")
    opens = F.col("opens")
    reopens = F.col("reopens")
    file_window = Window.partitionBy("file_name").orderBy("number")
    running_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    resets_state = ~F.col("closes") | (opens == reopens)
    last_reset = F.last(
        F.when(resets_state, opens.cast("int") + F.col("turns")), True
    ).over(running_window)
    return (
        lines.where(csv_text.has_unescaped_quote(line))
        .select(
            "file_name",
            "number",
            csv_text.opens_quoted_field(line, ",").alias("opens"),
            csv_text.closes_quoted_field(line, ",").alias("closes"),
            csv_text.opens_quoted_field(F.concat(F.lit('"'), line), ",").alias(
                "reopens"
            ),
        )
        .withColumn("turns", F.count_if(~resets_state & opens).over(running_window))
        .withColumn("is_open", (F.zeroifnull(last_reset) + F.col("turns")) % 2 == 1)
        .withColumn(
            "continues", F.col("closes") & F.lag("is_open", 1, False).over(file_window)
        )
        .withColumn("record", F.count_if(~F.col("continues")).over(running_window))
        .groupBy("file_name", "record")
        .agg(F.min("number").alias("first"), F.max("number").alias("last"))
        .where(F.col("first") < F.col("last"))
    )


def _find_headers(lines: DataFrame) -> DataFrame:
    """Find each file's ``header`` (the first line naming the time column) and count its copies."""
    line = F.col("line")
    has_time_header = line.contains(_TIME_HEADER)
    is_unbalanced = csv_text.has_unbalanced_quotes(line)
    header = F.when(has_time_header, _strip_carriage_return(line))
    header_position = F.when(F.col("header").isNotNull(), F.col("position"))
    return (
        lines.where(has_time_header | is_unbalanced)
        .withColumn(
            "position", F.struct("split_start", F.monotonically_increasing_id())
        )
        .groupBy("file_name", header.alias("header"))
        .agg(
            F.min("position").alias("position"),
            F.count("*").alias("copies"),
            F.bool_or(is_unbalanced).alias("has_open_quote"),
        )
        .groupBy("file_name")
        .agg(
            F.min_by("header", header_position).alias("header"),
            F.min_by("copies", header_position).alias("copies"),
            F.bool_or("has_open_quote").alias("has_open_quote"),
        )
    )


def _with_layout(files: DataFrame) -> DataFrame:
    """Add the header's uniquely matching ``feed``, its ``width`` and 1-based column positions."""

    def column_position(name: str) -> Column:
        return F.array_position("names", name).cast("int")

    candidates = [
        F.when(
            F.least(*map(column_position, (_TIME_HEADER, feed.value, *feed.series)))
            > 0,
            F.struct(
                F.lit(feed.name).alias("feed"),
                column_position(feed.value).alias("value_at"),
            ),
        )
        for feed in _FEEDS
    ]
    matches = F.array_compact(F.array(*candidates))
    return (
        files.withColumn("names", csv_text.parse_header(F.col("header"), ","))
        .withColumn("fit", F.when(F.array_size(matches) == 1, matches[0]))
        .select(
            *files.columns,
            "fit.*",
            F.array_size("names").alias("width"),
            column_position(_TIME_HEADER).alias("ts_at"),
            column_position("area").alias("area_at"),
            column_position("psr_type").alias("psr_type_at"),
        )
    )


def _with_text_fields(records: DataFrame, *names: str) -> DataFrame:
    """Add each field as ``<name>_text``. Empty fields become null, or empty strings if quoted.

    Each step is a separate projection. Inlining the expressions at every use would duplicate them
    and make the generated code too large for the JVM to compile.
    """
    raw_fields = {
        f"{name}_text": F.get("fields", F.col(f"{name}_at") - 1) for name in names
    }
    unquoted_fields = {
        name: F.when(F.col(name) != "", csv_text.unquote(F.col(name)))
        for name in raw_fields
    }
    return records.withColumns(raw_fields).withColumns(unquoted_fields)


def _validate_records(records: DataFrame) -> DataFrame:
    def text_col(name: str) -> Column:
        return F.col(f"{name}_text")

    psr_type = F.when(F.col("feed") == GENERATION.name, text_col("psr_type")).otherwise(
        ""
    )
    parsed_fields = F.struct(
        text_col("area").alias("area"),
        psr_type.alias("psr_type"),
        parse_instant(text_col("ts")).alias("ts"),
        parse_decimal(text_col("value")).alias("value"),
    )
    reason = (
        F.when(F.array_size("fields") != F.col("width"), "wrong_field_count")
        .when(csv_text.has_unbalanced_quotes(F.col("line")), "open_quote")
        .when(F.col("ts").isNull(), "invalid_time")
        .when(F.col("area").isNull() | F.col("psr_type").isNull(), "missing_series")
        .when(
            F.col("value").isNull()
            & ~text_col("value").rlike(_EMPTY_OR_NON_FINITE_PATTERN),
            "invalid_value",
        )
    )
    return (
        records.withColumn(
            "fields", prevent_filter_pushdown(csv_text.split_fields(F.col("line"), ","))
        )
        .transform(_with_text_fields, "area", "psr_type", "ts", "value")
        .withColumn("typed", prevent_filter_pushdown(parsed_fields))
        .select("*", "typed.*")
        .withColumns({"reason": reason, "value": finite_or_null("value")})
        .withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))
        .select(
            "feed",
            "area",
            "psr_type",
            "ts",
            "value",
            "fetched_at",
            "file_name",
            "reason",
            "line",
        )
    )
