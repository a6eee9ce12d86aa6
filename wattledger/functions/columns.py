"""General helpers for building column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_true(condition: Column) -> Column:
    """Evaluate the condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def prevent_filter_pushdown(col: ColumnOrName) -> Column:
    """Return the same value through a generator so that downstream filters do not recompute it.

    Spark pushes a filter below a projection by inlining the projected expression, which doubles
    the cost of parsing. It cannot push a filter below a generator whose output the filter reads.
    """
    return F.explode(F.array(col))
