"""Incrementally ingest a table's new files in batches and track which batches have been applied."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.sources.files import StoragePath, escape_glob_path
from wattledger.sources.schemas import validate_schema


@dataclass(frozen=True)
class Batch:
    """Rows from a set of files with arrival time in ``[start, end)``; None means unbounded.

    Batches are numbered from 0 within an ``era``. A new era starts with a full reload whenever a
    previously ingested file has been modified or deleted.
    """

    era: int
    number: int
    start: str | None
    end: str | None
    rows: DataFrame


@dataclass(frozen=True)
class _FileListing:
    """Files discovered in one run, their sizes and modification times, and the batch boundaries."""

    era: int
    first_number: int
    files: dict[str, list[int]]
    cuts: list[str]


class BatchLedger:
    """Tracks what a job has ingested from an input table. New data is detected by file rather than
    by timestamp, so every row is applied regardless of its arrival time.

    Args:
        time_column: Column used to split the rows of new files into batches.
        parse: Converts a batch boundary string to a value of that column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        time_column: str,
        parse: Callable[[str], Column],
    ) -> None:
        self._spark = spark
        self._path = path
        self._time = F.col(time_column)
        self._parse = parse

    def open_batches(
        self,
        source: str,
        table: str,
        choose_boundaries: Callable[[DataFrame], Sequence[str]],
    ) -> Iterator[Batch]:
        """Yield pending batches in order. Batches from an interrupted run come first, unchanged.

        New files and their ascending batch boundaries are recorded in the ledger before any batch
        is applied.
        """
        table_path = f"{source}/{table}.parquet"
        current_files = self._list(table_path)
        listings = self._deliveries()
        era = listings[-1].era if listings else 0
        era_listings = [listing for listing in listings if listing.era == era]
        seen_files = {
            name: metadata
            for listing in era_listings
            for name, metadata in listing.files.items()
        }
        if any(
            current_files.get(name) != metadata for name, metadata in seen_files.items()
        ):
            era, era_listings, seen_files = era + 1, [], {}

        def read_files(files: dict[str, list[int]]) -> DataFrame:
            options = {} if "" in files else {"basePath": table_path}
            paths = (table_path + escape_glob_path(name) for name in files)
            return validate_schema(
                self._spark.read.options(**options).parquet(*paths), table
            )

        if new_files := {
            name: metadata
            for name, metadata in current_files.items()
            if name not in seen_files
        }:
            batch_id = sum(len(listing.cuts) + 1 for listing in era_listings)
            era_listings.append(
                _FileListing(
                    era,
                    batch_id,
                    new_files,
                    list(choose_boundaries(read_files(new_files))),
                )
            )
            self._file(f"deliveries/{len(listings)}").write_json(
                asdict(era_listings[-1])
            )
        applied_markers = self._file("applied").glob(f"{era}-*")
        applied_ids = {int(marker.rpartition("-")[2]) for marker in applied_markers}
        for listing in era_listings:
            bounds = pairwise([None, *listing.cuts, None])
            for batch_id, (start, end) in enumerate(bounds, listing.first_number):
                if batch_id not in applied_ids:
                    batch_df = self._between(read_files(listing.files), start, end)
                    yield Batch(era, batch_id, start, end, batch_df)

    def mark_applied(self, batch: Batch) -> None:
        self._file(f"applied/{batch.era}-{batch.number}").write_json(
            [batch.start, batch.end]
        )

    def _between(self, df: DataFrame, start: str | None, end: str | None) -> DataFrame:
        df = df if start is None else df.where(self._time >= self._parse(start))
        if end is None:
            return df
        return df.where((self._time < self._parse(end)) | self._time.isNull())

    def _deliveries(self) -> list[_FileListing]:
        listings: list[_FileListing] = []
        while entry := self._file(f"deliveries/{len(listings)}").read_json():
            listings.append(_FileListing(**entry))
        return listings

    def _list(self, table_path: str) -> dict[str, list[int]]:
        """Return file metadata keyed by relative path, so the table can be mounted elsewhere."""
        files_df = self._spark.read.format("binaryFile").load(table_path)
        metadata = files_df.select(
            "path", "length", F.unix_millis("modificationTime")
        ).collect()
        root = StoragePath(self._spark, table_path).qualified()
        return {
            path.removeprefix(root): [size, mtime] for path, size, mtime in metadata
        }

    def _file(self, name: str) -> StoragePath:
        return StoragePath(self._spark, f"{self._path}/{name}")
