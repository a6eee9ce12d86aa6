"""Jobs and queries on the raw XML responses of the market data service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.operators import documents, reconcile
from wattledger.operators.feeds import GENERATION, PER_UNIT_DOCUMENT
from wattledger.runtime import materialize, run_concurrently
from wattledger.settings import Settings
from wattledger.sources.archive import read_xml_files, write_archive
from wattledger.sources.tables import read_input
from wattledger.sources.warehouse import Warehouse

_PREVIEW_POINTS = 10


def market_document_ingest(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    files: str | None = None,
) -> DataFrame:
    """Archive the responses, and extract the first ten points of each per-unit document to CSV.

    Responses are read from the ``market_documents`` table, or from XML files if ``files`` gives a
    path or glob relative to ``source``. Files are assumed to belong to the home area. Malformed
    archived or per-unit responses are recorded in the quarantine table.
    """
    warehouse = Warehouse(spark, target)
    if files is None:
        responses = _read_responses(spark, source)
    else:
        responses = read_xml_files(
            spark, f"{source}/{files}", Settings.of(spark).home_area
        )
    to_validate = responses.where(
        documents.is_meaningful() | (F.col("document_type") == PER_UNIT_DOCUMENT)
    )
    outlines, _ = run_concurrently(
        spark,
        lambda: materialize(documents.outline_documents(to_validate, _PREVIEW_POINTS)),
        lambda: write_archive(responses.where(documents.is_meaningful()), warehouse),
    )
    per_unit = documents.of_type(outlines, PER_UNIT_DOCUMENT)
    extract = documents.leading_points(per_unit)
    path = warehouse.path("feeds.document_extract")
    run_concurrently(
        spark,
        lambda: extract.write.csv(path, mode="overwrite", header=True),
        lambda: warehouse.write_table(
            documents.xml_summary(per_unit), "analysis.document_summary"
        ),
        lambda: _quarantine_malformed(outlines, warehouse),
    )
    return spark.read.csv(path, extract.schema, header=True, mode="FAILFAST")


def archive_documents(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Archive the meaningful responses as is and return a manifest with lengths and checksums."""
    to_archive = _read_responses(spark, source).where(documents.is_meaningful())
    return write_archive(to_archive, Warehouse(spark, target)).select(
        "doc_id",
        "document_type",
        "process_type",
        F.length("xml").cast("long").alias("n_chars"),
        F.sha2("xml", 256).alias("xml_sha256"),
    )


def xml_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return the parse status, series count and first period of each response."""
    raw_xml = _read_responses(spark, source).select("doc_id", "xml")
    return documents.xml_summary(documents.outline_documents(raw_xml))


def xml_points(spark: SparkSession, source: str) -> DataFrame:
    """Return the first ten points of each response's first period, for all document types."""
    raw_xml = _read_responses(spark, source).select("doc_id", "xml")
    return documents.leading_points(
        documents.outline_documents(raw_xml, _PREVIEW_POINTS)
    )


def xml_all_points(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Parse all response points into a typed time series and quarantine malformed responses."""
    warehouse = Warehouse(spark, target)
    parsed = warehouse.write_table(
        documents.parse_documents(_read_responses(spark, source)),
        "raw.parsed_documents",
    )
    _quarantine_malformed(parsed, warehouse)
    return documents.xml_points(parsed).drop("fetched_at")


def document_feed_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile per-type documents with the generation feed and report gaps they could backfill."""
    per_type = documents.of_type(
        _read_responses(spark, source), documents.PER_TYPE_DOCUMENT
    )
    points = documents.newest_points(
        documents.complete_points(documents.parse_documents(per_type))
    )
    downloads = read_input(spark, source, GENERATION.table)
    return reconcile.reconcile_documents_with_feed(points, downloads)


def _read_responses(spark: SparkSession, source: str) -> DataFrame:
    return read_input(spark, source, "market_documents")


def _quarantine_malformed(parsed: DataFrame, warehouse: Warehouse) -> None:
    warehouse.write_table(documents.malformed_documents(parsed), "quarantine.documents")
