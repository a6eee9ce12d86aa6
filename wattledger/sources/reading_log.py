"""Append-only log of meter readings with change tracking for each batch."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattledger.functions.columns import is_true
from wattledger.operators.frames import union_all
from wattledger.operators.readings import (
    closing_readings,
    parse_timestamps,
    placed_readings,
    compute_raw_deltas,
    get_rejected_readings,
)
from wattledger.operators.series import KeySizes
from wattledger.runtime import materialize, run_concurrently
from wattledger.sources.append import AppendTable
from wattledger.sources.upsert import UpsertTable
from wattledger.sources.warehouse import Warehouse

_SCHEMA = "plant string, ts timestamp_ntz, reading double, day date"
_PLANT_DAY_KEYS = ["plant", "day"]


@dataclass(frozen=True)
class ChangeSet:
    """The part of the reading history affected by one batch.

    Attributes:
        plant_days: The ``plant`` and ``day`` pairs whose energy may have changed.
        days: The distinct dates in ``plant_days``.
        readings: The readings of those plant days with their source ``batch``, plus the reading
            preceding each run of changed days, which has a null ``batch``.
        former_readings: The subset of ``readings`` that existed before this batch.
        sizes: The distribution of row counts across plants.
    """

    plant_days: DataFrame
    days: list[str]
    readings: DataFrame
    former_readings: DataFrame
    sizes: KeySizes

    def deltas(self) -> DataFrame:
        """Return the raw deltas of the changed plant days."""
        return self._deltas_of(self.readings)

    def former_deltas(self) -> DataFrame:
        """Return the raw deltas of the changed plant days as they were before this batch."""
        return self._deltas_of(self.former_readings)

    def _deltas_of(self, readings: DataFrame) -> DataFrame:
        deltas = compute_raw_deltas(readings, also=["batch"], sizes=self.sizes)
        return deltas.where(F.col("batch").isNotNull()).drop("batch")


class ReadingLog:
    """Stores all readings received so far and the closing reading of every plant day.

    A new row affects its own day and the first energy delta of the plant's next day with data. The
    closing readings identify that day and provide the reading preceding each changed day, so only
    the changed days are reread, no matter how late the row arrives.

    Batch IDs start at 0 for each job, so each job keeps its log in its own ``namespace``.
    """

    def __init__(self, warehouse: Warehouse, namespace: str) -> None:
        self._warehouse = warehouse
        self._quarantine = f"quarantine.{namespace}_readings"
        spark = warehouse.spark
        base_path = warehouse.path(namespace)
        self._readings = AppendTable(spark, f"{base_path}/readings", _SCHEMA)
        self._closings = UpsertTable(spark, f"{base_path}/closing_readings", _SCHEMA)

    def append(self, raw_df: DataFrame, batch_id: int) -> ChangeSet:
        """Append a batch of raw rows and quarantine invalid ones. The last batch may be replayed."""
        accepted_df = placed_readings(parse_timestamps(raw_df)).withColumn(
            "day", F.to_date("ts")
        )
        run_concurrently(
            self._warehouse.spark,
            lambda: self._readings.append(accepted_df, batch_id),
            lambda: self._warehouse.write_batch(
                get_rejected_readings(raw_df), self._quarantine, batch_id
            ),
        )
        batch_df = self._readings.read(batch_id=batch_id)
        batch_closings = materialize(closing_readings(batch_df, size=F.count("*")))
        days = self._closings.merge(batch_closings.drop("size"), closing_readings)
        if batch_id == 0:
            # The first batch is usually by far the largest and has no prior history to look up.
            sizes = KeySizes.of(batch_closings, "plant", "size")
            return ChangeSet(
                batch_closings.select(*_PLANT_DAY_KEYS),
                days,
                batch_df,
                batch_df.limit(0),
                sizes,
            )
        return self._revision(batch_id, batch_df, batch_closings, days)

    def latest_day(self) -> str | None:
        """Return the latest date across all plants."""
        return max(self._closings.partitions(), default=None)

    def _revision(
        self,
        batch_id: int,
        batch_df: DataFrame,
        batch_closings: DataFrame,
        batch_days: list[str],
    ) -> ChangeSet:
        changed_df = materialize(self._changed_days(batch_closings, batch_days))
        plant_days = changed_df.select(*_PLANT_DAY_KEYS)
        days = self._closings.partitions_of(plant_days)
        # Every row in this batch falls on a changed day, so only earlier batches need filtering.
        candidates_df = self._readings.read(days).where(F.col("batch") != batch_id)
        existing_df = candidates_df.join(plant_days, _PLANT_DAY_KEYS, "left_semi")
        predecessors = changed_df.where(F.col("before").isNotNull()).select(
            "plant", "before.*"
        )
        former_readings = materialize(union_all([existing_df, predecessors]))
        row_counts = union_all(
            [batch_closings, former_readings.withColumn("size", F.lit(1))]
        )
        sizes = KeySizes.of(row_counts, "plant", "size")
        readings = union_all([former_readings, batch_df])
        if sizes.has_heavy_key(self._warehouse.spark):
            # Splitting a run of duplicate rows needs row positions, which require a single scan.
            readings = materialize(readings)
        return ChangeSet(plant_days, days, readings, former_readings, sizes)

    def _changed_days(self, batch_closings: DataFrame, days: list[str]) -> DataFrame:
        """Return the changed plant days, with the previous closing in ``before`` if unchanged."""
        plant_window = Window.partitionBy("plant").orderBy("day")
        is_touched = is_true(F.col("is_touched"))
        previous_closing = F.lag(F.struct("ts", "reading")).over(plant_window)
        return (
            self._closings_around(batch_closings, days)
            .withColumn(
                "is_changed",
                is_touched | F.lag(is_touched, 1, False).over(plant_window),
            )
            .withColumn(
                "before",
                F.when(~F.lag("is_changed").over(plant_window), previous_closing),
            )
            .where("is_changed")
            .select(*_PLANT_DAY_KEYS, "before")
        )

    def _closings_around(self, batch_closings: DataFrame, days: list[str]) -> DataFrame:
        """Return the closing readings of the batch's plant days and their nearest days with data.

        These are almost always the adjacent dates. The full history is searched only for plants
        with no rows on an adjacent date. ``is_touched`` flags the plant days present in the batch.
        """
        range_end = F.least(F.date_add("day", 1), F.lit(self.latest_day()).cast("date"))
        lookup_keys = (
            batch_closings.withColumn(
                "near", F.explode(F.sequence(F.date_sub("day", 1), range_end))
            )
            .select(
                "plant", "near", (F.col("near") == F.col("day")).alias("is_touched")
            )
            .groupBy("plant", F.col("near").alias("day"))
            .agg(F.bool_or("is_touched").alias("is_touched"))
        )
        stored_closings = self._closings.read(self._stored_days_around(days))
        adjacent_df = materialize(
            lookup_keys.join(stored_closings, _PLANT_DAY_KEYS, "left")
        )
        plants_with_gaps = adjacent_df.where(F.col("ts").isNull()).select("plant")
        if plants_with_gaps.isEmpty():
            return adjacent_df
        history_df = self._closings.read().join(
            materialize(plants_with_gaps), "plant", "left_semi"
        )
        # Deduplicating with max is safe: a day in both inputs has the same closing reading in each.
        return (
            union_all([adjacent_df.where(F.col("ts").isNotNull()), history_df])
            .groupBy(*_PLANT_DAY_KEYS)
            .agg(*(F.max(name).alias(name) for name in ("ts", "reading", "is_touched")))
        )

    def _stored_days_around(self, days: list[str]) -> list[str]:
        """Return the stored dates within one day of any date in ``days``."""
        ordinals = {
            date.fromisoformat(day).toordinal() + offset
            for day in days
            for offset in (-1, 0, 1)
        }
        stored_days = self._closings.partitions()
        return [
            day
            for day in stored_days
            if date.fromisoformat(day).toordinal() in ordinals
        ]
