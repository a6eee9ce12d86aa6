"""Test column expressions against Python's datetime and numeric behaviour."""

import math
import re
from datetime import UTC, datetime, timedelta
from itertools import product
from zoneinfo import ZoneInfo

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.odd_tables import INVALID_TIMESTAMPS
from tests.support import assert_rows_equal, utc
from wattledger.functions import clock, numeric


@pytest.fixture(params=["UTC", "Europe/Berlin", "Asia/Kathmandu"])
def session_zone(request, configure):
    configure("spark.sql.session.timeZone", request.param)


def values(spark, items):
    return spark.createDataFrame(pa.table({"value": items}))


def reference_parse_meter_time(text):
    match = re.fullmatch(
        r"(\d\d?)\.(\d\d?)\.(\d{4}) (\d\d?):(\d\d?)", text or "", re.ASCII
    )
    if match is None:
        return None
    day, month, year, hour, minute = map(int, match.groups())
    try:
        return datetime(year, month, day, hour, minute)
    except ValueError:
        return None


def test_parse_meter_time_matches_reference(spark, session_zone):
    parts = (
        ["0", "1", "01", "29", "30", "31", "32"],
        ["00", "2", "02", "03", "12", "13"],
        ["0000", "0001", "1900", "2023", "2024", "9999"],
        ["0:0", "02:30", "2:5", "23:59", "24:00", "10:60"],
    )
    ts_strings = ["{}.{}.{} {}".format(*combination) for combination in product(*parts)]
    ts_strings += [
        *INVALID_TIMESTAMPS,
        "٠١.٠١.٢٠٢٤ ٠٧:٠٠",
        "01.01.2024T07:00",
        "01.01.2024  7:00",
        "$1",
    ]
    parsed_df = values(spark, ts_strings).withColumn(
        "ts", clock.parse_meter_time("value")
    )
    assert_rows_equal(
        parsed_df, [(text, reference_parse_meter_time(text)) for text in ts_strings]
    )


def test_wall_clock_arithmetic_ignores_dst(spark, session_zone):
    ts_strings = [
        "2024-03-31 02:30:00",
        "2024-03-31 03:00:00",
        "2024-01-01 00:00:00",
        "1969-12-31 23:59",
    ]
    ts = F.col("value").cast("timestamp_ntz")
    result = values(spark, ts_strings).select(
        clock.to_epoch_minutes(ts),
        clock.from_epoch_minutes(clock.to_epoch_minutes(ts)),
        clock.delivery_hour(ts),
    )
    minute = timedelta(minutes=1)
    assert_rows_equal(
        result,
        [
            (
                (time - datetime(1970, 1, 1)) // minute,
                time,
                (time - minute).replace(minute=0),
            )
            for time in map(datetime.fromisoformat, ts_strings)
        ],
    )


@pytest.mark.parametrize("zone", ["Europe/Berlin", "America/St_Johns", "UTC"])
def test_converts_to_local_time_across_both_dst_transitions(spark, session_zone, zone):
    start_times = [utc(2023, 3, 25, 22), utc(2023, 10, 28, 22), utc(1880, 1, 1)]
    instants = [
        start + timedelta(minutes=45 * step)
        for start in start_times
        for step in range(8)
    ]
    result = values(spark, instants).select(
        clock.format_local_time("value", zone),
        clock.to_local_date("value", zone),
        clock.truncate_to_utc_hour("value"),
    )
    local_times = [instant.astimezone(ZoneInfo(zone)) for instant in instants]
    assert_rows_equal(
        result,
        [
            (str(local), local.date(), local.astimezone(UTC).replace(minute=0))
            for local in local_times
        ],
    )


def test_parse_decimal_accepts_only_decimal_literals(spark):
    valid_cases = {"1": 1, "-1.": -1, "+.5": 0.5, "2E3": 2000, "1e999": math.inf}
    invalid_inputs = [
        "",
        ".",
        "1,5",
        " 1",
        "1\n",
        "1d",
        "0x10",
        "inf",
        "NaN",
        "1e",
        "1_000",
    ]
    parsed_df = values(spark, [*valid_cases, *invalid_inputs]).withColumn(
        "n", numeric.parse_decimal(F.col("value"))
    )
    assert_rows_equal(
        parsed_df, [*valid_cases.items(), *((text, None) for text in invalid_inputs)]
    )


def test_stable_mean_is_exact_for_identical_values(spark):
    assert values(spark, [0.1] * 23).agg(numeric.stable_mean("value")).first()[0] == 0.1
