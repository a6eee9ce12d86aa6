"""Tests for meter CSV parsing against Python's CSV reader and for lossless feed round trips."""

import csv
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests import odd_tables
from tests.support import assert_rows_equal, collect_rows, utc, write_source
from wattledger.plans import exports, refresh
from wattledger.sources import meter_csv
from wattledger.sources.feed_csv import read_feed, write_feed_csv

FEED_SCHEMA = "area string, psr_type string, ts timestamp, note string, value double"


def parse_valid_rows(content):
    reader = csv.reader((content or "").lstrip("\ufeff").splitlines(), delimiter=";")
    header = next(reader, [])
    if not set(meter_csv.HEADER_NAMES.values()) <= set(header):
        return
    for fields in reader:
        if len(fields) == len(header):
            plant, ts_text, reading_text = (
                fields[header.index(name)] for name in meter_csv.HEADER_NAMES.values()
            )
            if reading_text in ("", "NaN"):
                yield plant or None, ts_text or None, None
            elif re.fullmatch(r"[-+.e\d]+", reading_text):
                yield plant or None, ts_text or None, float(reading_text)


@pytest.mark.parametrize("huge_from", [1_000, 1_000_000])
def test_loads_meter_csv_from_table(spark, odd_source, monkeypatch, huge_from):
    monkeypatch.setattr(meter_csv, "HUGE_FILE_BYTES", huge_from)
    files = odd_tables.generate_tables()["meter_files"]
    expected = [
        (file_id, *row)
        for file_id, _, _, content in files
        for row in parse_valid_rows(content)
    ]
    assert_rows_equal(refresh.load_meter_csv(spark, odd_source), expected)


def test_loads_meter_csv_from_storage_when_split_across_tasks(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", 500)
    contents = [
        content or "" for *_, content in odd_tables.generate_tables()["meter_files"]
    ]
    for file_id, content in enumerate(contents):
        (tmp_path / f"{file_id}.csv").write_bytes(content.encode())
    loaded_df = refresh.load_meter_csv(spark, str(tmp_path), files="*.csv")
    assert_rows_equal(
        loaded_df.drop("file_id"),
        [row for text in contents for row in parse_valid_rows(text)],
    )


def test_quarantine_output_matches_for_storage_and_table_sources(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", 500)
    header = "Kraftwerk;Timestamp;Zaehlerstand"
    # Synthetic malformed files.
    malformed = [
        "",
        "\n",
        "A;2.1.2024 8:00;5",
        "Plant;Time",
        f"{header}\nA;t;1\n{header}\r\n{header}",
    ]
    contents = malformed + [
        content or "" for *_, content in odd_tables.generate_tables()["meter_files"]
    ]
    for file_id, content in enumerate(contents):
        (tmp_path / f"site ü {file_id}.csv").write_bytes(content.encode())
    files = [
        (n, f"{n}.csv", utc(2024, 1, 1), content) for n, content in enumerate(contents)
    ]
    source = write_source(tmp_path, meter_files=files)

    def load_and_read_quarantine(pattern):
        target = f"{tmp_path}/{'storage' if pattern else 'table'}"
        refresh.load_meter_csv(spark, source, target, files=pattern)
        file_name = F.substring_index("file_name", "%20", -1)
        return spark.read.parquet(f"{target}/quarantine/lines").select(
            file_name, "reason", "line"
        )

    expected = collect_rows(load_and_read_quarantine(None))
    assert (
        sum(
            name in [f"{n}.csv" for n in range(len(malformed))] for name, *_ in expected
        )
        == 6
    )
    assert_rows_equal(load_and_read_quarantine("*.csv"), expected)


def test_quarantine_records_file_line_number_and_reason(
    spark, tmp_path, target, caplog
):
    # Synthetic malformed files.
    contents = [
        None,
        "Timestamp;Kraftwerk\nx;y\nx;y",
        'Kraftwerk;Timestamp;Zaehlerstand\n\nA;t\nA;t;1,5\n5" pipe;t;2',
    ]
    files = [
        (file_id, "export.csv", utc(2024, 1, 1), text)
        for file_id, text in enumerate(contents)
    ]
    with caplog.at_level("INFO", "wattledger"):
        loaded_df = refresh.load_meter_csv(
            spark, write_source(tmp_path, meter_files=files), target
        )
    assert_rows_equal(loaded_df, [(2, '5" pipe', "t", 2)])
    assert "raw_readings: 1 rows written" in caplog.messages
    assert_rows_equal(
        spark.read.parquet(f"{target}/quarantine/lines").select(
            "file_id", "line_no", "reason"
        ),
        [
            (0, 1, "no_header"),
            (1, 1, "missing_columns"),
            (2, 3, "wrong_field_count"),
            (2, 4, "invalid_reading"),
        ],
    )


def test_feed_csv_round_trips_edge_case_strings_and_numbers(spark, target):
    texts = [
        "",
        " a ",
        'say "hi", ok',
        "back\\",
        "two\nlines",
        "cr\r\nlf",
        "#1",
        "\0",
        "Öl/../x",
        "x" * 400,
    ]
    numbers = [None, 0.1 + 0.2, -0.0, 1e-300, 1.7976931348623157e308]
    rows = [
        (
            text,
            "B01",
            utc(2024, 2, 5, 0, 0, 0, index),
            note,
            numbers[index % len(numbers)],
        )
        for index, text in enumerate(texts)
        for note in (text, None)
    ]
    write_feed_csv(spark.createDataFrame(rows, FEED_SCHEMA), target)
    actual = (
        read_feed(spark, target, FEED_SCHEMA).drop("local_time").toArrow().to_pylist()
    )
    assert {tuple(row.values()) for row in actual} == set(rows)
    assert len(actual) == len(rows)


def test_repeated_dst_hour_is_written_with_both_utc_offsets(spark, tmp_path, target):
    rows = [
        ("CENTRAL", utc(2023, 10, 29, hour), 1.5, utc(2024, 1, 1)) for hour in (1, 0)
    ]
    exports.load_feed_export(spark, write_source(tmp_path, grid_load=rows), target)
    (file,) = Path(target, "feeds", "load_history", "by_area=CENTRAL").glob("*.csv")
    assert file.read_text().splitlines() == [
        "ts,load_mw,area",
        "2023-10-29 02:00:00+02:00,1.5,CENTRAL",
        "2023-10-29 02:00:00+01:00,1.5,CENTRAL",
    ]


def test_read_feed_filters_by_area_type_and_period(spark, target):
    partition_cols = ("area", "psr_type")
    rows = [
        (area, code, utc(2024, 2, 5, hour), None, 1.0)
        for area in ("A", "b/c", "D")
        for code in ("B01", "B04")
        for hour in range(3)
    ]
    write_feed_csv(spark.createDataFrame(rows, FEED_SCHEMA), target, partition_cols)
    period = {"start": "2024-02-05 02:00+01:00", "end": "2024-02-05 02:00+00:00"}
    filtered_df = read_feed(
        spark,
        target,
        FEED_SCHEMA,
        partition_cols,
        areas=["A", "b/c"],
        psr_types=["B04"],
        **period,
    )
    assert_rows_equal(
        filtered_df.select(*partition_cols, "ts"),
        [(area, "B04", utc(2024, 2, 5, 1)) for area in ("A", "b/c")],
    )


def test_export_overwrites_previous_files_and_skips_empty_series(
    spark, odd_source, target
):
    def get_exported_feeds():
        return {
            file.relative_to(target).parts[1] for file in Path(target).rglob("*.csv")
        }

    exports.market_feed_export(spark, odd_source, target)
    assert len(get_exported_feeds()) == 7
    summary_df = exports.market_feed_export(
        spark, odd_source, target, as_of="2030-01-01T00:00Z"
    )
    assert summary_df.isEmpty()
    assert get_exported_feeds() == {"capacity"}


@pytest.mark.parametrize(
    ("table", "job"),
    [
        ("installed_capacity", exports.capacity_feed_export),
        ("unit_generation", exports.unit_generation_export),
    ],
)
def test_unknown_value_columns_are_passed_through(
    spark, odd_source, tmp_path, table, job
):
    extended_df = spark.read.parquet(f"{odd_source}/{table}.parquet").withColumn(
        "storage_mw", F.lit(2.5)
    )
    extended_df.write.parquet(f"{tmp_path}/{table}.parquet")
    assert_rows_equal(
        job(spark, str(tmp_path)).select("storage_mw").distinct(), [(2.5,)]
    )


def test_as_of_requires_utc_offset(spark, odd_source):
    with pytest.raises(ValueError, match="needs an offset"):
        exports.price_feed_export(spark, odd_source, as_of="2024-02-11 15:00")


def test_reads_external_feed_from_unpartitioned_directory(spark, tmp_path):
    (tmp_path / "load_A.csv").write_text(
        "timestamp,load_mw,area\n2025-07-01 13:30:00+02:00,6.5,A\n"
    )
    schema = "ts timestamp, load_mw double, area string"
    feed_df = read_feed(
        spark, str(tmp_path), schema, by=(), areas=["A"], time_header="timestamp"
    )
    assert_rows_equal(feed_df.drop("local_time"), [(utc(2025, 7, 1, 11, 30), 6.5, "A")])


def test_skewed_area_is_written_by_multiple_tasks(spark, target, configure):
    configure("spark.wattledger.min_slice_rows", 500)
    skewed_df = spark.range(6_000).selectExpr(
        "if(id < 10, 'A', 'B') AS area", "timestamp(id) AS ts"
    )
    write_feed_csv(skewed_df, target)
    assert len(list(Path(target, "by_area=A").glob("*.csv"))) == 1
    assert len(list(Path(target, "by_area=B").glob("*.csv"))) > 3
    assert read_feed(spark, target, skewed_df.schema).count() == 6_000
