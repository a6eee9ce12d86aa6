"""Test that physical plans retain the properties needed to scale on a large cluster."""

import re

import pytest

from wattledger.plans import (
    documents,
    exports,
    health,
    market,
    readings,
    reports,
    study,
)


@pytest.fixture
def plan_of(spark, small_source, capsys):
    def explain(query):
        query(spark, small_source).explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "query",
    [
        readings.flag_last_day,
        reports.expected_energy,
        health.incident_neighbourhoods,
        study.incident_window,
        study.energy_histogram,
        study.daily_context,
        market.capacity_factor,
    ],
)
def test_avoids_cartesian_joins_and_python_udfs(plan_of, query):
    assert not re.search(
        "CartesianProduct|NestedLoop|Python|Pandas|Arrow", plan_of(query)
    )


@pytest.mark.parametrize(
    "query", [study.clean_readings, reports.hourly_profile, health.delta_reconciliation]
)
def test_non_skewed_plants_are_scanned_shuffled_and_sorted_once(plan_of, query):
    operators = extract_operators(plan_of(query))
    assert [operators.count(name) for name in ("Scan", "Exchange", "Sort")] == [1, 1, 1]


def test_skewed_plant_is_partitioned_by_slice_and_rescanned_with_pushed_filter(
    plan_of, sliced
):
    plan = plan_of(readings.raw_delta)
    assert re.search(r"hashpartitioning\(plant#\d+, _slice#\d+", plan)
    assert re.search(r"PushedFilters: .*In\(plant", plan)


def test_unused_fault_trace_columns_add_no_scans(plan_of, sliced):
    assert extract_operators(plan_of(study.consecutive_drops)).count("Scan") == 2


def test_unused_columns_are_pruned(plan_of):
    assert "ReadSchema: struct<plant:string,ts_text:string>" in plan_of(
        reports.incomplete_days
    )


def test_trailing_window_filter_is_pushed_down(plan_of):
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(ts.*LessThan\(ts",
        plan_of(exports.trailing_window),
    )


@pytest.mark.parametrize("query", [documents.xml_summary, documents.xml_points])
def test_python_udf_returns_only_document_outline(plan_of, query):
    plan = plan_of(query)
    assert "ReadSchema: struct<doc_id:bigint,xml:string>" in plan
    assert "outline#" in plan and "series#" not in plan
