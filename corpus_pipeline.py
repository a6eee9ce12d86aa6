"""From raw documents to the token ids of a training mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the previous stage's output. All stages but the last preserve the ``documents`` schema.
Every stage returns an empty DataFrame for empty input and passes extra columns through unchanged.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.llm import mixing, pieces, queries, toxicity
from wattledger.llm.batches import unpack_rows
from wattledger.llm.jaccard import JaccardJoin, drop_near_duplicates
from wattledger.llm.pseudonyms import pseudonymize
from wattledger.runtime import materialize, ensure_parallelism
from wattledger.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on ``labels``. Keep null and empty texts."""
    model = toxicity.fit_toxicity(docs, queries.read_labels(spark, sf_dir))
    scored = toxicity.score_toxicity(_pack_rows(docs), model)
    return unpack_rows(scored.where(F.col("predicted") == 0), docs.columns, {})


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first row in each group of exact or near duplicates, including duplicate rows.

    Rows with null or empty text, or a null ID, are kept.
    """
    return drop_near_duplicates(docs, JaccardJoin(shingle_words=5, threshold=0.8))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with pseudonyms. No rows are dropped, and rows without PII are unchanged."""
    pseudonymized = pseudonymize(_pack_rows(docs), queries.get_pseudonym_key(spark))
    n_chars = F.when(F.size("pseudonyms") > 0, F.length("text")).otherwise(
        F.col("row.n_chars")
    )
    return unpack_rows(
        pseudonymized, docs.columns, {"text": F.col("text"), "n_chars": n_chars}
    )


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the target domain weights. Drop texts with no words."""
    return mixing.resample(
        docs, queries.fit_training_mixture(docs, queries.read_labels(spark, sf_dir))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``ids``, ``n_tokens`` and ``round_trip`` (decoding restores the text).

    Null or empty text produces no token IDs. Existing columns with these names are overwritten.
    """
    encoded = pieces.encode(
        _pack_rows(docs), queries.load_piece_vocabulary(), with_decoded=True
    )
    token_columns = {
        "ids": F.col("ids"),
        "n_tokens": F.size("ids").cast("long"),
        "round_trip": F.col("decoded") == F.coalesce("text", F.lit("")),
    }
    return unpack_rows(
        encoded, [name for name in docs.columns if name != "text"], token_columns
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_per_group),
    ("pseudonyms", hide_personal_data),
    ("mixing", mix_domains),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, ensure_parallelism(docs, "doc_id"), sf_dir))
    return docs


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Pack each row into a struct to avoid name collisions with columns added by an operator."""
    return docs.select(F.struct("*").alias("row"), "text")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the token ids")
    arguments = parser.parse_args()
    run(build_session(), arguments.source).write.parquet(arguments.output)
