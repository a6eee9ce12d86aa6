"""Test the document jobs against a DOM-based reference implementation."""

import math
import re
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from pathlib import Path
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pytest

from tests import odd_tables
from tests.support import assert_rows_equal, get_reference_rows, run_sql, write_source
from wattledger.plans import documents
from wattledger.streaming.market import stream_document_points


@pytest.fixture(params=["small_source", "odd_source"])
def source(request):
    return request.getfixturevalue(request.param)


def read_responses(source):
    """Yield each document row with its parsed ``dom``, which is None for malformed XML."""
    for response in run_sql(source, "FROM market_documents").to_pylist():
        try:
            yield {**response, "dom": minidom.parseString(response["xml"] or "")}
        except ExpatError:
            yield {**response, "dom": None}


def find_elements(node, name):
    return node.getElementsByTagNameNS("*", name)


def text(node, name):
    elements = find_elements(node, name)
    return (
        "".join(child.data for child in elements[0].childNodes).strip() or None
        if elements
        else None
    )


def try_convert(convert, *args):
    try:
        return convert(*args)
    except (TypeError, ValueError, OverflowError):
        return None


def point_time(period, position):
    start = datetime.strptime(text(period, "start"), "%Y-%m-%dT%H:%MZ").replace(
        tzinfo=UTC
    )
    step_minutes = int(re.fullmatch(r"PT(\d+)M", text(period, "resolution"))[1])
    return start + timedelta(minutes=(position - 1) * step_minutes)


def points(response):
    if response["dom"] is None:
        return
    for series_idx, series in enumerate(find_elements(response["dom"], "TimeSeries")):
        for period_idx, period in enumerate(find_elements(series, "Period")):
            for point_idx, point in enumerate(find_elements(period, "Point")):
                position = try_convert(int, text(point, "position"))
                position = (
                    position if position is not None and abs(position) < 2**31 else None
                )
                quantity = try_convert(float, text(point, "quantity"))
                yield (
                    *(
                        response["doc_id"],
                        series_idx + 1,
                        period_idx + 1,
                        point_idx + 1,
                    ),
                    *(response["area"], text(series, "psrType"), position),
                    try_convert(point_time, period, position),
                    (
                        quantity
                        if quantity is not None and math.isfinite(quantity)
                        else None
                    ),
                )


def summary(response):
    if response["dom"] is None:
        return response["doc_id"], True, None, None, None, None
    series = find_elements(response["dom"], "TimeSeries")
    periods = find_elements(series[0], "Period") if series else []
    if not periods:
        return response["doc_id"], False, len(series), None, None, 0 if series else None
    first_period = (
        text(periods[0], "start"),
        text(periods[0], "end"),
        len(find_elements(periods[0], "Point")),
    )
    return response["doc_id"], False, len(series), *first_period


def expected_preview(response):
    return [(p[0], p[3], p[6], p[8]) for p in points(response) if p[1:3] == (1, 1)][:10]


def get_latest_quantities(source):
    """Return the latest quantity and its document ID per area, production type and timestamp."""
    per_type_docs = [
        response
        for response in read_responses(source)
        if response["document_type"] == "A75"
    ]
    return {
        (area, psr_type, ts): (quantity, doc_id)
        for response in sorted(
            per_type_docs, key=lambda doc: (doc["fetched_at"], doc["doc_id"])
        )
        for doc_id, _, _, _, area, psr_type, _, ts, quantity in points(response)
        if None not in (psr_type, ts, quantity)
    }


def get_malformed_ids(responses):
    return [(response["doc_id"],) for response in responses if response["dom"] is None]


def test_summary_and_preview_match_reference(spark, source):
    responses = list(read_responses(source))
    assert_rows_equal(documents.xml_summary(spark, source), map(summary, responses))
    assert_rows_equal(
        documents.xml_points(spark, source),
        [p for response in responses for p in expected_preview(response)],
    )


def test_extracts_all_points_and_quarantines_malformed_documents(spark, source, target):
    expected = [
        point for response in read_responses(source) for point in points(response)
    ]
    assert_rows_equal(documents.xml_all_points(spark, source, target), expected)
    quarantined_df = spark.read.parquet(f"{target}/quarantine/documents").select(
        "doc_id"
    )
    assert_rows_equal(quarantined_df, get_malformed_ids(read_responses(source)))


def test_ingest_archives_summarises_and_extracts_idempotently(
    spark, odd_source, target
):
    per_unit_docs = [
        response
        for response in read_responses(odd_source)
        if response["document_type"] == "A73"
    ]
    for _ in range(2):
        extract_df = documents.market_document_ingest(spark, odd_source, target)
        assert_rows_equal(
            extract_df,
            [
                point
                for response in per_unit_docs
                for point in expected_preview(response)
            ],
        )
    assert_rows_equal(
        spark.read.parquet(f"{target}/analysis/document_summary"),
        map(summary, per_unit_docs),
    )
    quarantined_df = spark.read.parquet(f"{target}/quarantine/documents").select(
        "doc_id"
    )
    archived_ids = {
        row[0] for row in get_reference_rows(odd_source, "archive_documents")
    }
    checked_docs = [
        response
        for response in read_responses(odd_source)
        if response["document_type"] == "A73" or response["doc_id"] in archived_ids
    ]
    assert len(get_malformed_ids(checked_docs)) > len(get_malformed_ids(per_unit_docs))
    assert_rows_equal(quarantined_df, get_malformed_ids(checked_docs))
    archive_path = f"{target}/archive/documents"
    assert Path(archive_path, "document_type=A73", "process_type=A16").is_dir()
    assert spark.read.parquet(archive_path).count() == len(
        get_reference_rows(odd_source, "archive_documents")
    )


def test_reconciles_documents_with_feed(spark, source):
    feed = {row[:3]: row[3] for row in get_reference_rows(source, "latest_generation")}
    diffs_by_series = defaultdict(list)
    for key, (quantity, _) in get_latest_quantities(source).items():
        diffs_by_series[key[:2]].append(
            None if feed.get(key) is None else abs(quantity - feed[key])
        )
    expected = []
    for key, diffs in diffs_by_series.items():
        non_null_diffs = [diff for diff in diffs if diff is not None]
        counts = (
            len(diffs),
            diffs.count(0),
            len(non_null_diffs) - diffs.count(0),
            diffs.count(None),
        )
        expected.append((*key, *counts, max(non_null_diffs, default=None)))
    assert_rows_equal(documents.document_feed_reconciliation(spark, source), expected)


def test_streamed_points_use_latest_document_regardless_of_arrival_order(
    spark, tmp_path, target
):
    reversed_docs = odd_tables.generate_tables()["market_documents"][::-1]
    for batch in (reversed_docs[0::2], reversed_docs[1::2]):
        source = write_source(tmp_path, market_documents=batch)
        expected = [
            (*key, *latest) for key, latest in get_latest_quantities(source).items()
        ]
        assert_rows_equal(stream_document_points(spark, source, target), expected)
    assert_rows_equal(
        spark.read.parquet(f"{target}/quarantine/streamed_documents").select("doc_id"),
        get_malformed_ids(
            response
            for response in read_responses(source)
            if response["document_type"] == "A75"
        ),
    )


def test_ingest_reads_landed_xml_files(spark, tmp_path, target):
    point = "<Point><position>1</position><quantity>7.5</quantity></Point>"
    xml = f"<Doc><TimeSeries><Period>{point}</Period></TimeSeries></Doc>"
    # One of the files is deliberately truncated.
    files = {"response.xml": xml, "north_A75_A16.xml": xml[:-2], "empty.xml": ""}
    for name, content in files.items():
        (tmp_path / name).write_text(content)
    extract_df = documents.market_document_ingest(
        spark, str(tmp_path), target, files="*.xml"
    )
    assert_rows_equal(extract_df.drop("doc_id"), [(1, 1, 7.5)])
    for table in ("archive", "quarantine"):
        stored_df = spark.read.parquet(f"{target}/{table}/documents")
        assert_rows_equal(stored_df.select("document_type"), [("A73",), ("A75",)])
