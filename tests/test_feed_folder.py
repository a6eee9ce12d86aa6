"""Test that feed files remain splittable regardless of quoting and are parsed only once."""

import re

import pytest

from tests.support import assert_rows_equal
from wattledger.runtime import materialize
from wattledger.sources import feed_folder
from wattledger.sources.feed_folder import read_feed_folder


@pytest.mark.parametrize("broadcast_bytes", [-1, 1 << 20])
def test_reassembles_quoted_fields_across_splits_without_whole_file_read(
    spark, configure, tmp_path, monkeypatch, broadcast_bytes
):
    configure("spark.sql.files.maxPartitionBytes", 64)
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    original_read_text = type(spark.read).text

    def read_without_wholetext(reader, path, wholetext=False, **options):
        assert not wholetext
        return original_read_text(reader, path, **options)

    monkeypatch.setattr(type(spark.read), "text", read_without_wholetext)
    multiline_value = "a\n\n" * 60
    # The malformed quoting is synthetic test data.
    cases = [
        ('"stray,x', "open_quote"),
        ("plain,x", "plain"),
        (f'"{multiline_value}",x', multiline_value),
        ('"one\r\n""two""\nthree","and\nmore"\r', 'one\r\n"two"\nthree'),
        ('"comma\n,",x', "comma\n,"),
        ('"\n","\n"', "\n"),
        ('inch",x', "open_quote"),
        ('"never closed,x', "open_quote"),
        ("last,x", "last"),
    ]
    header = "timestamp,load_mw,area,note\n"
    timestamp = "2024-02-05 10:00:00+01:00"
    body = "\n".join(
        f"{timestamp},{index},{text}" for index, (text, _) in enumerate(cases)
    )
    (tmp_path / "quoted.csv").write_bytes((header + body).encode())
    (tmp_path / "plain.csv").write_text(f"{header}{timestamp},99,other,x\n")
    rows = sorted(
        read_feed_folder(spark, str(tmp_path)).collect(), key=lambda row: row.value
    )
    assert [row.reason or row.area for row in rows] == [
        *(expected for _, expected in cases),
        "other",
    ]


def test_trims_lines_and_extracts_fields_once(spark, tmp_path, monkeypatch):
    def get_optimized_plan(df):
        return df._jdf.queryExecution().optimizedPlan().toString()

    def materialize_spy(df):
        materialized_plans.append(get_optimized_plan(df))
        return materialize(df)

    materialized_plans = []
    monkeypatch.setattr(feed_folder, "materialize", materialize_spy)
    (tmp_path / "load.csv").write_text(
        "timestamp,load_mw,area\n2024-02-05 10:00:00+01:00,1,N\n"
    )
    final_plan = get_optimized_plan(read_feed_folder(spark, str(tmp_path)))
    assert len(re.findall(r"fields#\d+\[", final_plan)) == 4
    assert [plan.count("rtrim(") for plan in (*materialized_plans, final_plan)] == [
        1,
        1,
    ]


def test_handles_empty_quoted_missing_and_repeated_fields(spark, tmp_path):
    header = "timestamp,generation_mw,area,psr_type"
    timestamp = "2024-02-05 10:00:00+01:00"
    # The malformed lines are synthetic test data.
    cases = [
        *[(f'"{timestamp}","1.5","N","B""1"', ("N", 'B"1', 1.5, None))] * 2,
        (f'{timestamp},"","",""', ("", "", None, None)),
        (f"{timestamp},,N,B01", ("N", "B01", None, None)),
        (f"{timestamp},2,N,", ("N", None, 2.0, "missing_series")),
        (f'{timestamp},"x",N,B01', ("N", "B01", None, "invalid_value")),
        (",3,N,B01", ("N", "B01", 3.0, "invalid_time")),
        (timestamp, (None, None, None, "wrong_field_count")),
        (f"{header}\r", (None, None, None, "repeated_header")),
    ]
    lines = [header, *(line for line, _ in cases)]
    (tmp_path / "generation.csv").write_bytes(
        "".join(f"{line}\r\n" for line in lines).encode()
    )
    records_df = read_feed_folder(spark, str(tmp_path))
    assert_rows_equal(
        records_df.select("area", "psr_type", "value", "reason"),
        [row for _, row in cases],
    )
