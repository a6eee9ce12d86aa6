"""Inject faults into known counter series and check that the repair restores the originals."""

import math
import random
from datetime import datetime
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_rows_equal,
    hourly_rows,
    meter_row,
    collect_rows,
    write_source,
)
from wattledger.plans import health

STEADY_READINGS = [1000.0 + 20 * hour for hour in range(96)]
SOLAR_READINGS = list(
    accumulate(60.0 if 9 <= hour % 24 < 17 else 0.0 for hour in range(96))
)


def override_readings(overrides):
    return [
        overrides.get(hour, reading) for hour, reading in enumerate(STEADY_READINGS)
    ]


# Maps each plant to its observed readings, true counter values and expected faults by hour.
CASES = {
    "sound": (STEADY_READINGS, STEADY_READINGS, {}),
    "dark at night": (SOLAR_READINGS, SOLAR_READINGS, {}),
    "swap": (
        override_readings({30: STEADY_READINGS[31], 31: STEADY_READINGS[30]}),
        STEADY_READINGS,
        {30: "swapped", 31: "swapped"},
    ),
    "dip": (override_readings({30: 5.0}), STEADY_READINGS, {30: "dip"}),
    "double dip": (
        override_readings({30: 500.0, 31: 5.0}),
        STEADY_READINGS,
        {30: "dip", 31: "dip"},
    ),
    "two dips": (
        override_readings({30: 5.0, 32: 500.0}),
        STEADY_READINGS,
        {30: "dip", 32: "dip"},
    ),
    "no values": (
        override_readings({0: None, 30: None, 31: math.nan}),
        override_readings({0: STEADY_READINGS[1]}),
        dict.fromkeys([0, 30, 31], "missing"),
    ),
    "spike": (override_readings({30: 99_999.0}), STEADY_READINGS, {30: "spike"}),
    "double spike": (
        override_readings({30: 9e4, 31: 9e5}),
        STEADY_READINGS,
        {30: "spike", 31: "spike"},
    ),
    "two spikes": (
        override_readings({30: 9e4, 32: 9e5}),
        STEADY_READINGS,
        {30: "spike", 32: "spike"},
    ),
    "spike after dip": (
        override_readings({30: 5.0, 31: 9e5}),
        STEADY_READINGS,
        {30: "dip", 31: "spike"},
    ),
    "freeze": (
        override_readings(dict.fromkeys(range(31, 35), STEADY_READINGS[30])),
        STEADY_READINGS,
        dict.fromkeys(range(31, 35), "frozen"),
    ),
    "new meter that dips": (
        override_readings(
            {**{hour: 20.0 * (hour - 30) for hour in range(30, 96)}, 50: 1.0}
        ),
        override_readings({hour: STEADY_READINGS[hour - 1] for hour in range(30, 96)}),
        {30: "replaced", 50: "dip"},
    ),
    "dip at the end": (
        override_readings({95: 5.0}),
        override_readings({95: STEADY_READINGS[94]}),
        {95: "dip"},
    ),
}


def test_classifies_and_repairs_each_fault_type(spark, tmp_path, whole_and_sliced):
    rows = [
        row
        for plant, (observed, _, _) in CASES.items()
        for row in hourly_rows(plant, observed)
    ]
    repaired = collect_rows(
        health.repair_meter_series(spark, write_source(tmp_path, meter_readings=rows))
    )
    for plant, (_, true_counter, faults) in CASES.items():
        plant_rows = [row for row in repaired if row[0] == plant]
        assert [row[3] for row in plant_rows] == pytest.approx(true_counter), plant
        assert {
            hour: row[5] for hour, row in enumerate(plant_rows) if row[5]
        } == faults, plant


def test_repairs_noisy_counters_with_random_faults_within_tolerance(spark, tmp_path):
    rng, rows, true_energy = random.Random(1), [], []
    for plant in "ABCDE":
        counter = list(accumulate(rng.uniform(15, 25) for _ in range(600)))
        true_energy += [curr - prev for prev, curr in pairwise(counter)]
        observed = counter[:300] + [reading - counter[299] for reading in counter[300:]]
        for hour in rng.sample(range(15, 590, 10), 25):
            first, second = observed[hour : hour + 2]
            faults = [
                [second, first],
                [first - 700, second],
                [None, second],
                [first] * 5,
            ]
            fault = rng.choice(faults)
            observed[hour : hour + len(fault)] = fault
        rows += hourly_rows(plant, observed)
    source = write_source(tmp_path, meter_readings=rows)
    energy = [row[4] for row in collect_rows(health.repair_meter_series(spark, source))]
    non_null_energy = [value for value in energy if value is not None]
    errors = [
        abs(actual - expected)
        for actual, expected in zip(non_null_energy, true_energy, strict=True)
    ]
    assert max(non_null_energy) <= 25
    assert sum(errors) < 0.015 * sum(true_energy)


def test_interpolation_fills_multi_year_gap(spark, tmp_path):
    hours = (datetime(2024, 1, 1) - datetime(2021, 1, 1)).days * 24
    rows = [
        meter_row("A", datetime(2021, 1, 1), 0),
        meter_row("A", datetime(2024, 1, 1), 2 * hours),
    ]
    interpolated_df = health.hourly_interpolation(
        spark, write_source(tmp_path, meter_readings=rows)
    )
    assert_rows_equal(
        interpolated_df.agg(
            F.count("*"), F.count_distinct("ts"), F.min("energy"), F.max("energy")
        ),
        [(hours + 1, hours + 1, 2, 2)],
    )
