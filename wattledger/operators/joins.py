"""As-of, broadcast and salted joins, for cases Spark does not support or optimize on its own."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.operators.frames import union_all
from wattledger.operators.series import Series
from wattledger.runtime import materialize, get_target_parallelism
from wattledger.settings import Settings

MAX_SALTS = 1024


def as_of_join(df: DataFrame, versions_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join each row to the latest version of its key at or before the row's ``ts``.

    The version columns are null if there is no match. Both sides are unioned into one timeline
    instead of being range-joined, so the cost is one sort regardless of the versions per key.
    """
    value_cols = [name for name in versions_df.columns if name not in (*keys, "ts")]
    packed_df = versions_df.select(
        *keys, "ts", F.struct("ts", *value_cols).alias("_version")
    )
    # False sorts first, so a version also applies to rows with the same timestamp.
    timeline_df = union_all([df, packed_df]).withColumn(
        "_is_row", F.col("_version").isNull()
    )
    return (
        Series.of(materialize(timeline_df), keys, ["ts", "_is_row"])
        .earlier_max("_version", "_in_force")
        .where(F.col("_is_row"))
        .select(
            *df.columns, *(F.col("_in_force")[name].alias(name) for name in value_cols)
        )
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Measure a table, and mark it for broadcast if it is within ``max_broadcast_bytes``.

    Its columns must be numbers, texts or arrays of numbers. A larger table is joined by a shuffle,
    whose heavy keys adaptive execution can split as long as the table is a scan.
    """
    row_bytes = F.lit(16 + 8 * len(df.columns)).cast("long")
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary"):
            row_bytes += F.zeroifnull(F.octet_length(name))
        elif dtype.startswith("array"):
            row_bytes += 8 * F.zeroifnull(F.array_size(name))
    total_bytes = df.agg(F.zeroifnull(F.sum(row_bytes))).first()[0]
    can_broadcast = total_bytes <= Settings.of(df.sparkSession).max_broadcast_bytes
    return F.broadcast(df) if can_broadcast else df


@dataclass(frozen=True)
class JoinSalts:
    """Number of salt buckets for each skewed value of the join key ``column``."""

    column: str
    parts: dict[object, int]

    @classmethod
    def of(cls, df: DataFrame, column: str) -> JoinSalts:
        """Compute salt counts for keys that hold over half of a task's share of the rows.

        There are fewer than ``MAX_SALTS`` such keys regardless of the row count.
        """
        bucket_size = max(df.count(), 1) / min(
            2 * get_target_parallelism(df.sparkSession), MAX_SALTS
        )
        skewed_keys_df = (
            df.dropna(subset=column)
            .groupBy(column)
            .agg(F.ceil(F.count("*") / max(bucket_size, 1)).cast("int").alias("parts"))
            .where(F.col("parts") > 1)
        )
        return cls(column, dict(skewed_keys_df.collect()))

    def join(
        self,
        left: DataFrame,
        right: DataFrame,
        on: Sequence[str],
        salt_by: str,
        how: str = "inner",
    ) -> DataFrame:
        """Run an inner or left join, salting skewed keys in ``left`` by a hash of ``salt_by``."""
        if not self.parts:
            return left.join(right, list(on), how)
        salted_df = left.withColumn("_salt", F.pmod(F.hash(salt_by), self._parts()))
        exploded_df = right.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), self._parts() - 1))
        )
        return salted_df.join(exploded_df, [*on, "_salt"], how).drop("_salt")

    def _parts(self) -> Column:
        salt_counts = F.create_map(
            *(F.lit(item) for pair in self.parts.items() for item in pair)
        )
        return F.coalesce(F.try_element_at(salt_counts, F.col(self.column)), F.lit(1))
