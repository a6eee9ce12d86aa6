"""Test the version history of meter readings on a hand-worked example."""

import math
from datetime import datetime

from tests.support import assert_rows_equal, write_source
from wattledger.plans import health

ONE = datetime(2024, 1, 2, 1)
TWO = datetime(2024, 1, 2, 2)


def day(day_of_month):
    return datetime(2024, 2, day_of_month)


def test_overwrites_create_versions_and_support_as_of_queries(
    spark, tmp_path, target, whole_and_sliced
):
    source = write_source(
        tmp_path,
        meter_readings=[
            ("A", "02.01.2024 01:00", 80.0, day(1)),
            ("A", "02.01.2024 01:00", 100.0, day(9)),
            ("A", "02.01.2024 02:00", 120.0, day(1)),
            ("A", "02.01.2024 02:00", 5.0, day(1)),
            ("A", "2.1.2024 2:00", 120.0, day(2)),
            ("A", "02.01.2024 02:00", 85.0, day(4)),
            ("A", "02.01.2024 02:00", 120.0, day(5)),
            ("A", "02.01.2024 02:00", math.nan, day(6)),
            ("B", "02.01.2024 02:00", 500.0, day(1)),
            ("B", "02.01.2024 02:00", 1.0, day(2)),
        ],
        meter_files=[
            (1, "a.csv", day(3), "Timestamp;Kraftwerk;Zaehlerstand\n2.1.2024 2:00;A;90")
        ],
    )
    # 90 is below the corrected previous reading (100), but not the one valid when it arrived (80).
    expected_history = [
        ("A", ONE, 1, 80.0, day(1), day(9), False),
        ("A", ONE, 2, 100.0, day(9), None, False),
        ("A", TWO, 1, 120.0, day(1), day(3), False),
        ("A", TWO, 2, 90.0, day(3), day(4), True),
        ("A", TWO, 3, 85.0, day(4), day(5), False),
        ("A", TWO, 4, 120.0, day(5), None, False),
        ("B", TWO, 1, 500.0, day(1), day(2), False),
        ("B", TWO, 2, 1.0, day(2), None, False),
    ]
    for _ in range(2):
        assert_rows_equal(
            health.reading_revisions(spark, source, target), expected_history
        )

    def read_snapshot(as_of):
        return health.get_readings_as_of(spark, target, as_of).select(
            "plant", "ts", "reading"
        )

    assert_rows_equal(read_snapshot("2024-01-31"), [])
    assert_rows_equal(
        read_snapshot("2024-02-03"),
        [("A", ONE, 80.0), ("A", TWO, 90.0), ("B", TWO, 1.0)],
    )
    assert_rows_equal(
        read_snapshot(None), [("A", ONE, 100.0), ("A", TWO, 120.0), ("B", TWO, 1.0)]
    )
