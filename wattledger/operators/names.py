"""Match plant names in meter readings to the plant register."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.runtime import materialize


def resolve_plant_names(raw_df: DataFrame, plants_df: DataFrame) -> DataFrame:
    """Return each metered or registered name with ``registered_plant``, ``status`` and row count.

    Names are matched after trimming spaces and applying full Unicode uppercasing. A name missing
    from the register is a ``variant`` if it matches one registered name, ``ambiguous`` if it
    matches several and ``unregistered`` if it matches none. A name in the register is
    ``registered`` if it or one of its variants has readings, and ``silent`` otherwise.
    """
    plant = F.col("plant")
    is_registered = F.col("listed").isNotNull()
    counts_df = (
        raw_df.where(plant.isNotNull())
        .groupBy("plant")
        .agg(F.count("*").alias("row_count"))
    )
    names_df = materialize(
        counts_df.join(
            plants_df.select(plant, plant.alias("listed")).distinct(), "plant", "full"
        )
        .fillna({"row_count": 0})
        .withColumn("plain_name", F.upper(F.trim(plant)))
    )
    # Materialize this side so that AQE can handle join skew from names with many spellings.
    matches_df = materialize(
        names_df.groupBy("plain_name").agg(
            F.count("listed").alias("matches"),
            F.when(F.count("listed") == 1, F.max("listed")).alias("only_match"),
            F.bool_or(~is_registered).alias("has_unlisted"),
        )
    )
    match_count = F.col("matches")
    has_readings = (F.col("row_count") > 0) | (
        (match_count == 1) & F.col("has_unlisted")
    )
    status = (
        F.when(is_registered & has_readings, "registered")
        .when(is_registered, "silent")
        .when(match_count == 1, "variant")
        .when(match_count > 1, "ambiguous")
        .otherwise("unregistered")
    )
    return names_df.join(matches_df, "plain_name").select(
        "plant",
        F.coalesce("listed", "only_match").alias("registered_plant"),
        status.alias("status"),
        "row_count",
    )
