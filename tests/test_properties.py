"""Property-based tests for invariants that hold for any meter readings."""

from datetime import datetime, timedelta
from itertools import groupby, pairwise

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.support import assert_rows_equal, meter_row, collect_rows
from wattledger.operators import counters, faults, readings
from wattledger.sources.schemas import INPUT_SCHEMAS

METER_ROWS = st.lists(
    st.tuples(
        st.sampled_from("AAAB"),
        st.integers(0, 30).map(
            lambda step: datetime(2024, 1, 2) + timedelta(minutes=100 * step)
        ),
        st.integers(0, 12).map(lambda step: 25.0 * step),
    ),
    min_size=12,
    max_size=50,
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


def create_parsed_df(spark, rows):
    raw_df = spark.createDataFrame(
        [meter_row(*row) for row in rows], INPUT_SCHEMAS["meter_readings"]
    )
    return readings.parse_timestamps(raw_df)


def group_by_plant(rows):
    return {
        plant: list(plant_rows)
        for plant, plant_rows in groupby(sorted(rows), key=lambda row: row[0])
    }


def remove_decreasing_readings(plant_rows):
    return plant_rows[:1] + [
        row for prev, row in pairwise(plant_rows) if row[2] >= prev[2]
    ]


@HYPOTHESIS_SETTINGS
@given(rows=METER_ROWS)
def test_deltas_sum_to_net_counter_change(spark, whole_and_sliced, rows):
    expected = []
    for plant, plant_rows in group_by_plant(rows).items():
        net_change = plant_rows[-1][2] - plant_rows[0][2]
        total_drop = sum(max(prev[2] - row[2], 0) for prev, row in pairwise(plant_rows))
        expected.append(
            (
                plant,
                net_change,
                net_change + total_drop,
                remove_decreasing_readings(plant_rows)[-1][2] - plant_rows[0][2],
            )
        )
    totals_df = faults.reconcile_deltas(
        faults.build_fault_trace(create_parsed_df(spark, rows))
    )
    assert_rows_equal(
        totals_df.select("plant", "raw_total", "masked_total", "bridged_total"),
        expected,
    )


@HYPOTHESIS_SETTINGS
@given(rows=METER_ROWS)
def test_monotonic_readings_match_fixed_point_of_single_pass_removal(
    spark, whole_and_sliced, rows
):
    expected = []
    for plant_rows in group_by_plant(rows).values():
        while plant_rows != remove_decreasing_readings(plant_rows):
            plant_rows = remove_decreasing_readings(plant_rows)
        expected += plant_rows
    assert_rows_equal(
        counters.enforce_monotonic_readings(create_parsed_df(spark, rows)).drop(
            "energy"
        ),
        expected,
    )


@HYPOTHESIS_SETTINGS
@given(rows=METER_ROWS)
def test_hourly_grid_is_contiguous_and_non_decreasing(spark, rows):
    for plant_rows in group_by_plant(
        collect_rows(counters.interpolate_hourly(create_parsed_df(spark, rows)))
    ).values():
        for prev, row in pairwise(plant_rows):
            assert row[1] - prev[1] == timedelta(hours=1)
            assert row[4] == row[2] - prev[2] >= 0
