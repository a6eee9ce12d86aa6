"""Connected components of an undirected graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.runtime import materialize


def connected_components(edges_df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node of its component. Roots have no row.

    Alternates the large-star and small-star steps of Kiveris et al. (2014) until every component
    is a star. This takes a logarithmic number of passes even on a long chain and never adds edges.
    Adaptive query execution splits the edges of high-degree nodes across several tasks.
    """
    links = materialize(
        edges_df.where(F.col(src_col) != F.col(dst_col))
        .select(
            F.greatest(src_col, dst_col).alias("node"),
            F.least(src_col, dst_col).alias("root"),
        )
        .distinct()
    )
    while not _has_converged(links):
        links = materialize(_small_star(_large_star(links)))
    return links


def _find_min_neighbours(links: DataFrame) -> DataFrame:
    # Materialize, because AQE does not split a skewed join that reads directly from an aggregate.
    return materialize(links.groupBy("node").agg(F.min("root").alias("smallest")))


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours_df = _find_min_neighbours(links).withColumnRenamed("node", "root")
    return links.join(min_neighbours_df, "root", "left").select(
        "node", F.coalesce("smallest", "root").alias("root")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    relinked_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        links.join(_find_min_neighbours(links), "node")
        .select(relinked_node.alias("node"), F.col("smallest").alias("root"))
        .distinct()
    )


def _has_converged(links: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints_df = links.select(
        F.posexplode(F.array("root", "node")).alias("end", "node")
    )
    return (
        endpoints_df.groupBy("node")
        .agg(
            F.bool_or(F.col("end") == 1).alias("has_smaller"),
            F.count("*").alias("links"),
        )
        .where(F.col("has_smaller") & (F.col("links") > 1))
        .isEmpty()
    )
