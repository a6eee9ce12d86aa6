"""Test matching metered plant names to the plant register on a hand-worked example."""

from datetime import datetime

from tests.support import assert_rows_equal, write_source
from wattledger.plans import health


def test_matching_ignores_case_and_surrounding_spaces_but_not_accents_or_inner_spaces(
    spark, tmp_path
):
    expected = [
        ("Nord", "Nord", "registered", 2),
        ("\tNord", None, "unregistered", 1),
        ("Großbach", "Großbach", "registered", 0),
        (" GROSSBACH ", "Großbach", "variant", 3),
        ("Fluss", "Fluss", "registered", 0),
        ("ﬂuß", "Fluss", "variant", 1),
        ("Süd 1", "Süd 1", "silent", 0),
        ("Sud 1", None, "unregistered", 1),
        ("Süd  1", None, "unregistered", 1),
        ("West", "West", "registered", 1),
        ("WEST", "WEST", "silent", 0),
        ("west", None, "ambiguous", 1),
    ]
    metered_names = [
        None,
        *(name for name, _, _, row_count in expected for _ in range(row_count)),
    ]
    source = write_source(
        tmp_path,
        meter_readings=[
            (name, None, None, datetime(2024, 1, 2)) for name in metered_names
        ],
        plants=[
            (name, None, None, None) for name, match, _, _ in expected if name == match
        ],
    )
    assert_rows_equal(health.resolve_plant_names(spark, source), expected)
