"""Scalability tests covering shuffle counts, file counts and batch sizes."""

import re
from datetime import datetime

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, hourly_rows, utc, write_source
from wattledger.operators import deliveries, influences, prices, repair, revisions
from wattledger.plans.documents import market_document_ingest
from wattledger.plans.inputs import Inputs
from wattledger.sources import feed_csv
from wattledger.sources.reading_log import ReadingLog
from wattledger.sources.warehouse import Warehouse


def test_mounted_export_matches_spark_csv_without_checksum_files(
    spark, tmp_path, monkeypatch
):
    def read_csv_files(folder):
        files = sorted(folder.rglob("*.csv"))
        return [(file.parent.name, file.read_bytes()) for file in files]

    def write_with_spark(df, partition_cols, path):
        feed_csv._build_writer(df, partition_cols).csv(str(path))

    notes = ["", None, ' a "b", c ', "two\nlines", "é "]
    df = spark.createDataFrame(
        [
            (area, utc(2024, 2, 5, n), note)
            for area in ("A", None)
            for n, note in enumerate(notes)
        ],
        "area string, ts timestamp, note string",
    )
    monkeypatch.setattr(feed_csv, "_ROWS_PER_FILE", 2)
    feed_csv.write_feed_csv(df, str(tmp_path / "direct"))
    assert not list((tmp_path / "direct").rglob(".*"))
    monkeypatch.setattr(feed_csv, "_write_mounted", write_with_spark)
    feed_csv.write_feed_csv(df, str(tmp_path / "spark"))
    assert len(read_csv_files(tmp_path / "direct")) == 6
    assert read_csv_files(tmp_path / "direct") == read_csv_files(tmp_path / "spark")


@pytest.fixture
def inputs(spark, small_source, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    return Inputs(spark, small_source)


@pytest.fixture
def shuffles(capsys):
    """Return a function that lists the input columns of each shuffle in a query plan."""

    def get_shuffle_columns(df):
        df.explain("formatted")
        exchange_inputs = re.findall(
            r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
        )
        return [re.findall(r"(\w+)#", columns) for columns in exchange_inputs]

    return get_shuffle_columns


def test_reading_versions_use_one_shuffle_without_skew(inputs, shuffles):
    assert len(shuffles(revisions.build_reading_versions(inputs.readings))) == 1


def test_capture_prices_shuffle_quarter_hour_rows_once(spark, shuffles):
    noon = utc(2024, 2, 5, 12)
    feed_df = spark.createDataFrame(
        [("price", "A", "", noon, 50.0, noon), ("load", "A", "", noon, 8.0, noon)],
        "feed string, area string, psr_type string, ts timestamp, value double, "
        "fetched_at timestamp",
    )
    report = prices.capture_prices(feed_df)
    assert sum("ts" in columns for columns in shuffles(report)) == 1
    assert_rows_equal(report, [("load", "A", "", noon.date(), 2.0, 2.0, 50.0)])


def test_price_and_weather_join_does_not_reshuffle_plant_days(spark, inputs, shuffles):
    daily_df = inputs.placed.select("plant", F.to_date("ts").alias("day"), "reading")
    joined_df = influences.with_price_and_weather(
        daily_df.repartition("plant"),
        inputs.plants,
        prices.price_by_day(inputs.table("day_ahead_prices")),
        inputs.study_weather(),
    )
    assert sum("reading" in columns for columns in shuffles(joined_df)) == 1
    assert joined_df.count() == daily_df.count()


def test_ingest_parses_large_documents_in_small_arrow_batches(spark, tmp_path):
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.unset(conf_key)
    point = "<Point><position>1</position><quantity>{}</quantity></Point>"
    xml = f"<r>{' ' * 600_000}<TimeSeries><Period>{point}</Period></TimeSeries></r>"
    rows = [(n, "A", "A73", "A16", utc(2024, 2, 5), xml.format(n)) for n in range(30)]
    result = market_document_ingest(
        spark, write_source(tmp_path, market_documents=rows)
    )
    assert_rows_equal(result, [(n, 1, 1, float(n)) for n in range(30)])
    assert spark.conf.get(conf_key) == str(4 << 20)


def test_meter_repair_plan_has_no_join(inputs, capsys):
    repair.repair_meter_series(inputs.readings).explain()
    assert "Join" not in capsys.readouterr().out


def test_revenue_does_not_shuffle_hourly_rows(inputs, shuffles):
    revenue = prices.plant_revenue(
        inputs.staged, inputs.plants, inputs.table("day_ahead_prices")
    )
    shuffle_columns = shuffles(revenue)
    assert shuffle_columns and not any("hour" in columns for columns in shuffle_columns)


def test_initial_readings_are_range_partitioned_by_timestamp(inputs, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    by_partition = deliveries.get_initial_readings(inputs.readings).groupBy(
        F.spark_partition_id()
    )
    spans = sorted(
        by_partition.agg(F.min("ts").alias("start"), F.max("ts").alias("end")).collect()
    )
    assert len(spans) > 1
    assert all(prev.end <= curr.start for prev, curr in zip(spans, spans[1:]))


def test_export_file_listing_uses_fewer_tasks_than_areas(spark, target):
    num_areas = 40 + spark.sparkContext.defaultParallelism
    df = spark.range(num_areas).selectExpr(
        "concat('A', id) AS area", "timestamp(id) AS ts"
    )
    feed_csv.write_feed_csv(df, target)
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", target)
    try:
        exported_df = feed_csv.read_feed(spark, target, df.schema)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert exported_df.count() == num_areas
    (job_id,) = tracker.getJobIdsForGroup(target)
    assert (
        tracker.getStageInfo(tracker.getJobInfo(job_id).stageIds[0]).numTasks
        < num_areas
    )


def test_incremental_batch_deltas_use_one_shuffle(spark, target, configure, shuffles):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    schema = "plant string, ts_text string, reading double, received_at timestamp_ntz"
    rows = hourly_rows("A", [1.0, 3.0, 7.0], datetime(2024, 1, 2, 22))
    log = ReadingLog(Warehouse(spark, target), "log")
    log.append(spark.createDataFrame(rows[:2], schema), 0)
    deltas = log.append(spark.createDataFrame(rows[2:], schema), 1).deltas()
    assert len(shuffles(deltas)) == 1
    assert_rows_equal(deltas, [("A", datetime(2024, 1, 3), 7.0, 4.0)])


def test_zero_production_at_negative_price_avoids_negative_zero(spark, tmp_path):
    source = write_source(
        tmp_path,
        meter_readings=hourly_rows("P", [5.0, 5.0], datetime(2024, 1, 2, 10)),
        plants=[("P", "A", None, None)],
        day_ahead_prices=[("A", utc(2024, 1, 2, 9), -3.0, utc(2024, 1, 1))],
    )
    inputs = Inputs(spark, source)
    revenue = prices.plant_revenue(
        inputs.staged, inputs.plants, inputs.table("day_ahead_prices")
    )
    assert str(revenue.first().revenue_eur) == "0.0"
