"""Shared helpers for jobs that write tables."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.operators.frames import union_all
from wattledger.operators.readings import get_rejected_readings
from wattledger.runtime import run_concurrently
from wattledger.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

Result = TypeVar("Result")


def run_with_quarantine(
    warehouse: Warehouse, raw: DataFrame, task: Callable[[], Result]
) -> Result:
    """Run ``task`` while concurrently writing rejected raw readings to the quarantine table."""
    result, _ = run_concurrently(
        warehouse.spark,
        task,
        lambda: warehouse.write_table(
            get_rejected_readings(raw), "quarantine.readings"
        ),
    )
    return result


def log_row_counts(tables: Mapping[str, DataFrame]) -> None:
    """Log the row count of each written table."""
    table_names = union_all(
        df.select(F.lit(name).alias("table")) for name, df in tables.items()
    )
    counts = table_names.agg(
        *(F.count_if(F.col("table") == name) for name in tables)
    ).first()
    for name, count in zip(tables, counts):
        logger.info("%s: %d rows written", name, count)
