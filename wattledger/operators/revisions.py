"""Version history (SCD Type 2) of meter readings across redeliveries and corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.functions.clock import wall_clock
from wattledger.functions.columns import is_true
from wattledger.operators.readings import filter_valid_readings
from wattledger.operators.series import Series, apply_with_skew_split
from wattledger.runtime import materialize


def build_reading_versions(readings: DataFrame) -> DataFrame:
    """Build one row per plant, timestamp and version from parsed readings with ``received_at``.

    Readings with the same arrival time are deduplicated to the highest value, which starts a new
    version if it differs from the active one. ``caused_drop`` flags a version that is below the
    current value of the plant's preceding reading when the version it replaced was not.

    All steps share one sort by plant, timestamp and arrival time. In that order, the row before a
    timestamp's first version is the current reading of the preceding timestamp.

    Non-skewed plants are shuffled once. Only plants too large for one task are materialized
    between steps.
    """
    keys, order = ("plant",), ("ts", "received_at")
    return apply_with_skew_split(
        filter_valid_readings(readings).select(*keys, *order, "reading"),
        "plant",
        lambda df: _assign_versions(
            Series(_deduplicate_arrivals(df.repartition("plant")), keys, order)
        ),
        lambda df: _assign_versions(
            Series.of(materialize(_deduplicate_arrivals(df)), keys, order)
        ),
        like=readings,
    )


def _deduplicate_arrivals(readings: DataFrame) -> DataFrame:
    return readings.groupBy("plant", "ts", "received_at").agg(
        F.max("reading").alias("reading")
    )


def _assign_versions(arrivals: Series) -> DataFrame:
    ts = F.col("ts")
    reading = F.col("reading")
    replaced = F.col("replaced")
    versions = (
        arrivals.lag(F.struct(ts, reading), "before")
        .with_columns(
            replaced=F.when(F.col("before.ts") == ts, F.col("before.reading"))
        )
        .where(~reading.eqNullSafe(replaced))
        .keep(reading, replaced, F.col("before.reading").alias("preceding"))
        .numbered("number")
        .with_columns(
            opening=F.when(replaced.isNull(), F.struct("number", "preceding"))
        )
        .earlier_max("opening", "last_opening")
        .keep(
            reading,
            replaced,
            "number",
            F.coalesce("opening", "last_opening").alias("first"),
        )
        .lead(F.when(replaced.isNotNull(), F.col("received_at")), "valid_to")
    )
    preceding = F.col("first.preceding")
    return versions.select(
        "plant",
        ts,
        (F.col("number") - F.col("first.number") + 1).cast("int").alias("version_no"),
        reading,
        F.col("received_at").alias("valid_from"),
        "valid_to",
        is_true((reading < preceding) & (replaced >= preceding)).alias("caused_drop"),
    )


def get_versions_as_of(versions: DataFrame, as_of: str | None = None) -> DataFrame:
    """Return the versions valid at wall-clock time ``as_of``, or the current ones if omitted."""
    is_current = F.col("valid_to").isNull()
    if as_of is None:
        return versions.where(is_current)
    ts = wall_clock(as_of)
    return versions.where(
        (F.col("valid_from") <= ts) & (is_current | (F.col("valid_to") > ts))
    )
