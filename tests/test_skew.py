"""Test that hot keys (a third of the rows or more) are spread across tasks without auto-broadcast."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, meter_row, write_source
from wattledger.operators import components, grid, influences
from wattledger.operators.joins import broadcast_if_small
from wattledger.plans import health


@pytest.fixture(autouse=True)
def like_a_cluster(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", 32)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "4k")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionFactor", 2)


def max_partition_share(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize(
    ("step", "hub"), [(components._large_star, -1), (components._small_star, 10**9)]
)
def test_hub_node_edges_use_skew_join(spark, step, hub):
    neighbour = F.when(F.col("id") % 3 == 0, hub).otherwise(F.col("id") + 100_000)
    edge_cols = F.greatest("id", neighbour).alias("node"), F.least(
        "id", neighbour
    ).alias("root")
    result = step(spark.range(60_000, numPartitions=16).select(*edge_cols))
    result.collect()
    assert "skew=true" in result._jdf.queryExecution().executedPlan().toString()


def test_large_grid_region_is_spread_across_partitions(spark):
    row_id = F.col("id")
    flows = spark.range(30_000, numPartitions=16).select(
        F.md5(row_id.cast("string")).alias("area"),
        F.when(row_id % 3 > 0, "CENTRAL")
        .otherwise(F.concat(F.lit("x"), row_id))
        .alias("to_area"),
        F.lit(1.0).alias("flow_mw"),
        *(F.timestamp_seconds(F.lit(0)).alias(name) for name in ("ts", "fetched_at")),
    )
    regions = grid.connected_grid_regions(flows)
    assert max_partition_share(regions) < 0.2
    assert_rows_equal(
        regions.groupBy("region_size").count(), [(2, 20_000), (20_001, 20_001)]
    )


def test_plants_in_skewed_area_are_spread_across_partitions(spark):
    area_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).cast("string")
    plants = spark.range(3000).select(
        F.col("id").alias("plant"), area_key.alias("area")
    )
    plants = plants.withColumn("location", F.col("area"))
    lookup_df = spark.range(3000).select(
        F.col("id").cast("string"), F.lit(1).alias("day"), "id"
    )
    joined_df = influences.with_price_and_weather(
        plants.select("plant", F.lit(1).alias("day")),
        plants,
        lookup_df.toDF("area", "day", "price"),
        lookup_df.toDF("location", "day", "tavg"),
    )
    assert max_partition_share(joined_df) < 0.12
    expected = [(plant, *[plant if plant % 3 else 0] * 2) for plant in range(3000)]
    assert_rows_equal(joined_df.select("plant", "price", "tavg"), expected)


def test_interpolation_over_mistyped_year_is_spread_across_partitions(spark, tmp_path):
    start = datetime(2024, 1, 2)
    end = datetime(2204, 1, 2)
    hours = (end - start).days * 24
    rows = [meter_row("A", start, 0), meter_row("A", end, 2 * hours)]
    hourly_df = health.hourly_interpolation(
        spark, write_source(tmp_path, meter_readings=rows)
    )
    assert max_partition_share(hourly_df) < 0.12
    summary = hourly_df.agg(
        F.count("*"), F.count("energy"), F.min("energy"), F.max("energy")
    )
    assert_rows_equal(summary, [(hours + 1, hours, 2, 2)])


def test_broadcasts_only_tables_within_size_limit(spark, configure):
    df = spark.range(100).select("id", F.repeat(F.lit("x"), 1000).alias("text"))
    for max_bytes, expect_broadcast in ((50_000, False), (200_000, True)):
        configure("spark.wattledger.max_broadcast_bytes", max_bytes)
        assert (broadcast_if_small(df) is not df) == expect_broadcast
