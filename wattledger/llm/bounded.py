"""Top-k selection and fixed-size sampling for materialized DataFrames of any size.

For a sort with a limit, Spark sends up to ``limit`` rows from every partition to a single node. To
reduce that transfer, both functions prefilter the input to a small superset of the result.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def top_k_by_count(df: DataFrame, key: str, limit: int) -> pa.Table:
    """Return the top ``limit`` rows by ``count``, breaking ties by ascending ``key``."""
    log2_count = F.length(F.bin("count")) - 1
    min_count, num_candidates = 0, 0
    for exponent, num_rows in sorted(
        df.groupBy(log2_count).count().collect(), reverse=True
    ):
        if num_candidates < limit:
            min_count = 1 << exponent
            num_candidates = num_candidates + num_rows
    candidates = df.where(F.col("count") >= min_count)
    return candidates.orderBy(F.desc("count"), key).limit(limit).toArrow()


def sample_by_hash(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Sample ``limit`` rows by lowest hash of the unique ``key``, independent of partitioning."""
    hash_fraction = F.pmod(F.xxhash64(key, F.lit("draw")), 1 << 50) / (1 << 50)
    candidates = df.where(hash_fraction * df.count() < 2 * limit + 100)
    return candidates.orderBy(hash_fraction, key).limit(limit)
