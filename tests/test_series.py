"""Test sliced window functions against a pure-Python reference over sorted rows."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal
from wattledger.operators import series as series_module
from wattledger.operators.series import Series
from wattledger.runtime import materialize


def generate_skewed_rows(seed):
    """Generate rows with a hot key, a heavily duplicated sort value and some nulls."""
    rng = random.Random(seed)
    values = {
        position: rng.choice([None, *range(-3, 9)]) for position in [None, *range(60)]
    }
    rows = [(rng.choice("AAAAAABC"), rng.choice(list(values))) for _ in range(70)]
    rows += [("A", 30)] * 25 + [("alone", 1)]
    rng.shuffle(rows)
    return [(key, position, values[position]) for key, position in rows]


def walk(rows):
    """Yield each row in sort order with the preceding and following values for its key."""
    sorted_rows = sorted(
        rows, key=lambda row: (row[0], row[1] is not None, row[1] or 0)
    )
    for _, group in groupby(sorted_rows, key=lambda row: row[0]):
        group = list(group)
        values = [row[2] for row in group]
        for index, row in enumerate(group):
            yield row, values[:index], values[index + 1 :]


def drop_nulls(values):
    return [value for value in values if value is not None]


def create_series(spark, rows):
    df = materialize(spark.createDataFrame(rows, "key string, place int, value int"))
    return Series.of(df, ["key"], ["place"])


def max_slice_size(series):
    sizes = series.rows.groupBy(*series.keys, "_slice").count()
    return sizes.agg(F.max("count")).first()[0]


@pytest.mark.parametrize("seed", range(2))
def test_lag_and_lead_span_short_and_empty_slices(spark, whole_and_sliced, seed):
    rows = generate_skewed_rows(seed)
    result = (
        create_series(spark, rows)
        .where(F.col("place").isNull() | ~F.col("place").between(5, 20))
        .lag("value", "back_1", "back_2", "back_3")
        .lead("value", "on_1", "on_2")
        .select("key", "place", "value", "back_1", "back_2", "back_3", "on_1", "on_2")
    )
    filtered_rows = [row for row in rows if row[1] is None or not 5 <= row[1] <= 20]
    padding = [None] * 3
    assert_rows_equal(
        result,
        [
            (*row, *(before[::-1] + padding)[:3], *(after + padding)[:2])
            for row, before, after in walk(filtered_rows)
        ],
    )


@pytest.mark.parametrize("seed", range(2))
def test_window_aggregates_match_reference(spark, whole_and_sliced, seed):
    rows = generate_skewed_rows(seed)
    series = create_series(spark, rows)
    reference_fns = {
        Series.earlier_max: lambda curr, before, after: max(
            drop_nulls(before), default=None
        ),
        Series.later_min: lambda curr, before, after: min(
            drop_nulls(after), default=None
        ),
        Series.earlier_sum: lambda curr, before, after: sum(drop_nulls(before)),
        Series.total: lambda curr, before, after: (
            sum(drop_nulls([curr, *before, *after]))
            if drop_nulls([curr, *before, *after])
            else None
        ),
    }
    for window_fn, reference_fn in reference_fns.items():
        assert_rows_equal(
            window_fn(series, "value", "result").select("key", "place", "result"),
            [
                (*row[:2], reference_fn(row[2], before, after))
                for row, before, after in walk(rows)
            ],
        )


def test_global_row_numbering_is_contiguous_and_distributed(spark):
    df = materialize(
        spark.range(5_000).select((F.col("id") * 7919 % 5_000).alias("value"))
    )
    series = Series.of(df, [], ["value"])
    assert max_slice_size(series) < 500
    assert series.numbered("number").rows.where("number != value").isEmpty()


@pytest.mark.parametrize("place", ["id", "0"], ids=["distinct rows", "identical rows"])
def test_hot_key_is_split_across_slices(spark, configure, place):
    configure("spark.wattledger.min_slice_rows", 1_000)
    df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, -1, id % 1000) AS key", f"{place} AS place"
    )
    assert max_slice_size(Series.of(materialize(df), ["key"], ["place"])) < 90_000 / 16


def test_uniform_keys_use_unsliced_window(spark, configure):
    configure("spark.wattledger.min_slice_rows", 1_000)
    df = spark.range(90_000).selectExpr("id % 1000 AS key", "id AS place")
    assert Series.of(df, ["key"], ["place"]).heavy is None


def test_slice_count_is_bounded(spark, sliced, monkeypatch):
    monkeypatch.setattr(series_module, "MAX_CUTS", 4)
    series = Series.of(spark.range(10_000), [], ["id"])
    assert series.rows.select("_slice").distinct().count() <= 5
    assert series.numbered("number").rows.where("number != id").isEmpty()


@pytest.mark.parametrize(
    "derive",
    [
        lambda df: df.join(df.select("id"), "id"),
        lambda df: df.where("id < 50").union(df.where("id >= 50")),
        lambda df: df.distinct(),
        lambda df: df.repartition(3),
    ],
    ids=["join", "union", "aggregate", "shuffle"],
)
def test_series_accepts_derived_dataframes(spark, derive):
    series = Series.of(derive(materialize(spark.range(100))), [], ["id"])
    assert_rows_equal(
        series.numbered("number").select("id", "number"), [(n, n) for n in range(100)]
    )
