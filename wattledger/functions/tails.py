"""Upper-tail p-values for statistical tests, using the Apache Commons Math bundled with Spark."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPECIAL_FUNCTIONS_PACKAGE = "org.apache.commons.math3.special"
_MIN_P_VALUE = 1e-300


def f_upper_tail(
    statistic: Column, numerator_dof: Column, denominator_dof: Column
) -> Column:
    """Return the probability that an F-distributed variable exceeds ``statistic``."""
    x = F.try_divide(denominator_dof, denominator_dof + numerator_dof * statistic)
    tail_prob = _call_special_function(
        "Beta", "regularizedBeta", x, denominator_dof / 2, numerator_dof / 2
    )
    return _p_value(statistic, tail_prob)


def chi_squared_upper_tail(statistic: Column, dof: Column) -> Column:
    """Return the probability that a chi-squared variable exceeds ``statistic``."""
    return _p_value(
        statistic,
        _call_special_function("Gamma", "regularizedGammaQ", dof / 2, statistic / 2),
    )


def _call_special_function(class_name: str, method_name: str, *args: Column) -> Column:
    double_args = [arg.cast("double") for arg in args]
    return F.reflect(
        F.lit(f"{_SPECIAL_FUNCTIONS_PACKAGE}.{class_name}"),
        F.lit(method_name),
        *double_args,
    ).cast("double")


def _p_value(statistic: Column, tail_prob: Column) -> Column:
    return F.when(
        statistic.isNotNull(),
        F.when(tail_prob < _MIN_P_VALUE, 0.0).otherwise(tail_prob),
    )
