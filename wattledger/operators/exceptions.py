"""Exception reports: peaks and counter drops detected in raw deltas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.functions.clock import to_epoch_minutes, wall_clock
from wattledger.operators.frames import with_calendar_columns
from wattledger.operators.readings import flag_last_day, flag_peak, filter_measured
from wattledger.operators.series import Series
from wattledger.runtime import materialize
from wattledger.settings import DEFAULTS


def all_exceptions(
    deltas: DataFrame,
    after: str = DEFAULTS.report_start,
    threshold: float = DEFAULTS.peak_threshold,
) -> DataFrame:
    """Return peaks later than ``after``, and all counter drops regardless of timestamp."""
    is_reported_peak = F.col("is_peak") & (F.col("ts") > wall_clock(after))
    return (
        _flag_exceptions(deltas, threshold)
        .where(is_reported_peak | F.col("is_negative"))
        .select("plant", "ts", "hour_of_day", "day", "is_peak", "is_negative", "energy")
    )


def flag_last_day_exceptions(
    deltas: DataFrame, threshold: float = DEFAULTS.peak_threshold
) -> DataFrame:
    """Return the latest day's measured deltas with both exception flags, keeping unflagged rows."""
    return _flag_exceptions(
        flag_last_day(deltas).where("is_last_day"), threshold
    ).select("hour_of_day", "plant", "is_peak", "is_negative", "energy")


def number_exceptions(exceptions: DataFrame) -> DataFrame:
    """Number the exceptions from 1: newest first, then by plant, then by energy."""
    with_sort_key = exceptions.select(
        "plant", "ts", "energy", (-to_epoch_minutes("ts")).alias("age")
    )
    return (
        Series.of(materialize(with_sort_key), [], ["age", "plant", "energy"])
        .numbered("rows_before")
        .select((F.col("rows_before") + 1).alias("row_no"), "plant", "ts", "energy")
    )


def _flag_exceptions(deltas: DataFrame, threshold: float) -> DataFrame:
    flagged = flag_peak(filter_measured(deltas), threshold).withColumn(
        "is_negative", F.col("energy") < 0
    )
    return with_calendar_columns(flagged)
