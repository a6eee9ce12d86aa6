"""Check statistical tests, fits and estimates against published values and direct computations."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime

import numpy as np
import pytest

from tests.support import (
    assert_rows_equal,
    get_reference_rows,
    hourly_rows,
    collect_rows,
    write_source,
)
from wattledger.operators import distributions, influences, outliers, significance
from wattledger.plans import market, study

TOTALS_SCHEMA = "plant string, day date, total double"


@pytest.fixture(params=["small_source", "odd_source"])
def source(request):
    if request.param == "odd_source":
        request.getfixturevalue("sliced")
    return request.getfixturevalue(request.param)


def create_energy_df(spark, *groups):
    rows = [
        (f"plant {n}", float(value))
        for n, group in enumerate(groups)
        for value in group
    ]
    return spark.createDataFrame(rows, "plant string, energy double")


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        if value is not None:
            groups[key].append(value)
    return groups


def load_clean_energy(source, predicate):
    rows = get_reference_rows(source, "clean_readings")
    return group_by_key(
        (plant, e) for plant, _, _, e in rows if e is not None and predicate(e)
    )


def beta_cdf(x, a, b):
    """Evaluate the regularised incomplete beta function using its power series."""
    if x > (a + 1) / (a + b + 2):
        return 1 - beta_cdf(1 - x, b, a)
    total, term, n = 0.0, 1.0, 0
    while term > 1e-17 * total:
        total = total + term
        term = term * x * (a + b + n) / (a + 1 + n)
        n = n + 1
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    return math.exp(a * math.log(x) + b * math.log1p(-x) - log_beta) / a * total


def chi_squared_tail(statistic, dof):
    half = statistic / 2
    powers = np.arange(dof % 2 / 2, dof / 2)
    terms = (
        math.exp(power * math.log(half) - half - math.lgamma(power + 1))
        for power in powers
    )
    return dof % 2 * math.erfc(math.sqrt(half)) + sum(terms)


def fit_least_squares(rows):
    """Return the intercept, slopes and R-squared for rows of ``(total, 1, *features)``."""
    totals = np.array(rows)[:, 0]
    features = np.array(rows)[:, 1:]
    coefs, residuals, rank, _ = np.linalg.lstsq(features, totals)
    if rank < features.shape[1]:
        return [None] * (features.shape[1] + 1)
    return [
        *coefs,
        1 - residuals.sum() / (len(rows) * totals.var()) if np.ptp(totals) else None,
    ]


def anova(groups):
    pooled = np.concatenate(groups)
    k, n = len(groups), len(pooled)
    ss_between = sum(
        len(group) * (np.mean(group) - pooled.mean()) ** 2 for group in groups
    )
    ss_within = sum(len(group) * np.var(group) for group in groups)
    p_value = beta_cdf(ss_within / (ss_within + ss_between), (n - k) / 2, (k - 1) / 2)
    return k, n, (ss_between / (k - 1)) / (ss_within / (n - k)), p_value


def kruskal(groups):
    pooled = np.concatenate(groups)
    n = len(pooled)
    rank = {
        value: (pooled < value).sum() + ((pooled == value).sum() + 1) / 2
        for value in pooled
    }
    rank_sum_term = sum(sum(map(rank.get, group)) ** 2 / len(group) for group in groups)
    tie_term = sum(size**3 - size for size in Counter(pooled).values())
    statistic = (12 / (n * (n + 1)) * rank_sum_term - 3 * (n + 1)) / (
        1 - tie_term / (n**3 - n)
    )
    return len(groups), n, statistic, chi_squared_tail(statistic, len(groups) - 1)


def assert_near_quantile(estimate, values, quantile, rank_error):
    values, n = sorted(values), len(values)
    low = math.floor((quantile - rank_error) * n)
    high = math.ceil((quantile + rank_error) * n) + 1
    assert values[max(low, 1) - 1] <= estimate <= values[min(high, n) - 1]


@pytest.mark.parametrize(
    ("groups", "f_test", "h_test"),
    [
        (([1, 2, 3], [4, 5, 6], [7, 8, 9]), (27, 0.001), (7.2, 0.0273237224)),
        (
            ([1, 2, 2], [2, 3, 4], [4, 5, 5]),
            (12.2, 0.0076883474),
            (6.3859649123, 0.0410492606),
        ),
    ],
)
def test_anova_and_kruskal_match_textbook_values(spark, groups, f_test, h_test):
    df = create_energy_df(spark, *groups)
    assert_rows_equal(significance.anova_base(df), [(3, 9, *f_test)])
    assert_rows_equal(significance.kruskal_peak(df, threshold=0), [(3, 9, *h_test)])


def test_undefined_statistics_are_null(spark):
    single_plant_df = create_energy_df(spark, [1, 2, 50, 60, 70], [50])
    assert_rows_equal(significance.anova_base(single_plant_df), [(1, 2, None, None)])
    assert_rows_equal(significance.kruskal_peak(single_plant_df), [(1, 2, None, None)])
    constant_df = create_energy_df(spark, [0.1, 0.1, 0.1, 60], [0.7, 0.7, 60])
    assert_rows_equal(significance.anova_base(constant_df), [(2, 5, None, None)])
    assert_rows_equal(significance.kruskal_peak(constant_df), [(2, 2, None, None)])


def test_histograms_match_numpy_at_and_around_bin_edges(spark):
    edges = {
        band: np.linspace(low, high, 50)
        for band, (low, high) in distributions.BANDS.items()
    }
    edge_values = np.concatenate(list(edges.values()))
    values = np.concatenate(
        [
            edge_values,
            np.nextafter(edge_values, -np.inf),
            np.nextafter(edge_values, np.inf),
        ]
    )
    histogram = distributions.energy_histogram(create_energy_df(spark, values))
    assert_rows_equal(
        histogram.select("band", "bin", "value_count"),
        [
            (band, bin_index, count)
            for band in edges
            for bin_index, count in enumerate(np.histogram(values, edges[band])[0])
        ],
    )


def compute_sigma_clipped_stats(values, passes=10):
    inliers = np.array(values, dtype=float)
    for _ in range(passes):
        inliers = inliers[np.abs(inliers - inliers.mean()) <= 3 * inliers.std()]
    return (
        len(values),
        len(inliers),
        inliers.mean(),
        inliers.std(),
        inliers.mean() + 3 * inliers.std(),
    )


def test_sigma_clipping_respects_pass_limit_and_keeps_constants(
    spark, whole_and_sliced
):
    groups = [*range(30), *(100.0**power for power in range(2, 8))], [0.1] * 7
    assert_rows_equal(
        outliers.clipped_base_load(create_energy_df(spark, *groups), passes=3),
        [
            (f"plant {n}", *compute_sigma_clipped_stats(values, passes=3))
            for n, values in enumerate(groups)
        ],
    )


def test_trend_ignores_meter_faults_and_partial_days(spark, tmp_path):
    start = datetime(2024, 2, 5)
    rising = [5000.0, *(5000 + np.cumsum([10 + hour // 24 / 4 for hour in range(240)]))]
    replaced = [value - 5500 * (hour > 130) for hour, value in enumerate(rising)]
    steady = hourly_rows(
        "from noon", [0.1 * hour for hour in range(240)], start.replace(hour=12)
    )
    rows = hourly_rows("rising", rising, start) + hourly_rows(
        "replaced", replaced, start
    )
    source = write_source(tmp_path, meter_readings=rows + steady[:50] + steady[80:])
    assert_rows_equal(
        study.production_trend(spark, source),
        [
            ("rising", 10, 6, 1, 0),
            ("replaced", 9, 6, 1, 0),
            ("from noon", 7, 0, None, None),
        ],
    )


def test_trend_handles_short_constant_and_perfectly_linear_series(spark):
    plants = {"two days": [1, 5], "constant": [3, 3, 3], "rising": [0, 2, 4, 6]}
    rows = [
        (plant, date(2024, 1, day), float(total))
        for plant, totals in plants.items()
        for day, total in enumerate(totals, 1)
    ]
    assert_rows_equal(
        influences.production_trend(spark.createDataFrame(rows, TOTALS_SCHEMA)),
        [
            ("two days", 2, 4, None, None),
            ("constant", 3, 0, None, None),
            ("rising", 4, 2, 1, 0),
        ],
    )


def test_correlation_requires_three_pairs_and_nonzero_variances(spark):
    rows = [
        ("A", 1.0, 5.0, 0.1, 3.0),
        ("A", 2.0, 6.0, 0.1, 2.0),
        ("A", 3.0, None, 0.1, 1.0),
        *(("B", 0.1, float(day), None, None) for day in range(3)),
        ("B", 9.0, None, None, None),
    ]
    schema = "plant string, total double, price double, tavg double, tavg_lag2 double"
    assert_rows_equal(
        influences.price_temperature_correlation(spark.createDataFrame(rows, schema)),
        [("A", 3, None, None, -1), ("B", 4, None, None, None)],
    )


def test_degenerate_regressions(spark):
    plants = {
        "constant total": [(0.1, step, step**2) for step in range(5)],
        "constant price": [(step, 0.1, step**2) for step in range(5)],
        "collinear": [(step**2, step, 0.3 * step + 1) for step in range(5)],
        "three days": [(step, step, step**2) for step in range(3)],
    }
    rows = [(plant, *map(float, day)) for plant, days in plants.items() for day in days]
    daily_df = spark.createDataFrame(
        rows, "plant string, total double, price double, tavg double"
    )
    assert_rows_equal(
        influences.price_temperature_regression(daily_df),
        [
            ("constant total", 5, 0.1, 0, 0, None),
            ("constant price", 5, None, None, None, None),
            ("collinear", 5, None, None, None, None),
        ],
    )


def test_load_duration_is_within_rank_error(spark, source):
    loads = group_by_key(
        (area, load) for _, load, area in get_reference_rows(source, "load_feed")
    )
    result = collect_rows(market.approx_load_duration(spark, source))
    assert [row[:3] for row in result] == [
        (area, exceedance_pct, len(loads[area]))
        for area in sorted(loads)
        for exceedance_pct in range(5, 100, 5)
    ]
    for area, exceedance_pct, _, load in result:
        assert_near_quantile(load, loads[area], 1 - exceedance_pct / 100, 0.01)
