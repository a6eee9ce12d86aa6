"""Queries that run each corpus operator on a full table with the shared pipeline settings."""

from __future__ import annotations

import logging
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.llm import (
    language_model,
    licenses,
    mixing,
    neighbours,
    pieces,
    quality,
    toxicity,
)
from wattledger.llm.extraction import extract_main_text
from wattledger.llm.fitting import in_fold
from wattledger.llm.jaccard import JaccardJoin, similarity_groups
from wattledger.llm.pseudonyms import pseudonymize
from wattledger.runtime import ensure_parallelism

# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_KEY_CONF = "spark.wattledger.pseudonym_secret"
NOISY_DOMAIN = "noisy"
# Target share of training tokens: high-quality documents by language, low-quality ones combined.
DOMAIN_WEIGHTS = {"en": 0.42, "de": 0.18, "fr": 0.18, "es": 0.16, NOISY_DOMAIN: 0.06}
# License phrases whose exact-match positions are reported separately.
BASE_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")

_log = logging.getLogger(__name__)


def read_corpus(
    spark: SparkSession, source: str, table: str = "documents"
) -> DataFrame:
    """Read ``documents`` or ``pages``, partitioned to use all cores even if it is a single file."""
    df = spark.read.parquet(f"{source}/{table}.parquet")
    return ensure_parallelism(df, "page_id" if table == "pages" else "doc_id")


def read_labels(spark: SparkSession, source: str) -> DataFrame:
    return spark.read.parquet(f"{source}/labels.parquet")


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the configured key, or warn and fall back to a public key meant for trial runs."""
    if key := spark.conf.get(PSEUDONYM_KEY_CONF, None):
        return key
    _log.warning(
        "%s is not set, so anybody can reverse these pseudonyms.", PSEUDONYM_KEY_CONF
    )
    return "public trial key"


def load_piece_vocabulary(tokenizer_dir: str | None = None) -> pieces.Vocabulary:
    """Load the 32k BPE model from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    model_dir = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return pieces.Vocabulary.load(model_dir / "piece_bpe_32k.model")


def fit_training_mixture(docs: DataFrame, labels: DataFrame) -> mixing.Mixture:
    """Fit sampling rates for ``DOMAIN_WEIGHTS``, learning domains from quality-labelled docs."""
    domain = F.when(F.col("quality") == 1, F.col("lang")).when(
        F.col("quality") == 0, NOISY_DOMAIN
    )
    doc_labels = docs.select("doc_id", "lang").distinct()
    doc_labels = doc_labels.join(
        labels.select("doc_id", "quality").distinct(), "doc_id"
    )
    classifier = mixing.fit_domain_classifier(
        docs, doc_labels.withColumn("domain", domain)
    )
    return mixing.fit_mixture(docs, classifier, DOMAIN_WEIGHTS)


def pseudonymized_documents(spark: SparkSession, source: str) -> DataFrame:
    """Return each text with its PII pseudonymized, along with the replacement positions."""
    pseudonymized = pseudonymize(read_corpus(spark, source), get_pseudonym_key(spark))
    n_replaced = F.size("pseudonyms").cast("long")
    return pseudonymized.select(
        "doc_id", "text", n_replaced.alias("n_replaced"), "pseudonyms"
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document for toxicity, holding out a quarter of them from training."""
    docs = read_corpus(spark, source)
    held_out = in_fold(4, 2)
    model = toxicity.fit_toxicity(docs, read_labels(spark, source).where(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        "predicted",
        "n_sentences",
        "offending",
    )


def document_rates(spark: SparkSession, source: str) -> DataFrame:
    """Compute the per-document sampling rates needed to reach the target domain weights."""
    docs = read_corpus(spark, source)
    rates = mixing.add_mixing_rates(
        docs, fit_training_mixture(docs, read_labels(spark, source))
    )
    return rates.select("doc_id", "n_tokens", "posterior", "rate", "copies")


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of every web page."""
    extracted = extract_main_text(read_corpus(spark, source, "pages"))
    length = F.length("text").cast("long")
    return extracted.select("page_id", "url", "text", length.alias("n_chars"))


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Compute each document's log10 probability under a model trained on 6/7 of the corpus."""
    docs = read_corpus(spark, source)
    held_out = in_fold(7, 2)
    model = language_model.train_language_model(docs.where(~held_out), keep_texts=True)
    return language_model.score_texts(
        docs.where(held_out), model, with_training_texts=True
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def nearest_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding by quantized inner product."""
    vectors = neighbours.quantize(spark.read.parquet(f"{source}/embeddings.parquet"))
    return neighbours.top_inner_products(
        vectors.where(F.col("vec_id") % 50 == 0), vectors, k=5
    )


def license_notices(spark: SparkSession, source: str) -> DataFrame:
    """Find each document's license notices and the positions of exact ``BASE_PHRASES`` matches."""

    def format_labels(notices: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(notices["label"])), ",")

    base_hits = F.filter(
        "notices", lambda hit: (hit["edits"] == 0) & hit["phrase"].isin(*BASE_PHRASES)
    )
    return licenses.find_notices(read_corpus(spark, source)).select(
        "doc_id",
        "n_words",
        F.size(base_hits).cast("long").alias("n_base"),
        F.array_min(base_hits["word"]).alias("first_word"),
        F.array_max(base_hits["word"]).alias("last_word"),
        format_labels(base_hits).alias("base_labels"),
        format_labels(F.col("notices")).alias("labels"),
        F.zeroifnull(F.array_max("notices.score")).alias("score"),
        "notices",
    )


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.9 on three-word shingles."""
    join = JaccardJoin(shingle_words=3, threshold=0.9)
    return similarity_groups(read_corpus(spark, source), join)


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Flag documents that pass the quality rules and have enough text after boilerplate removal."""
    annotated = quality.remove_frequent_lines(
        quality.add_text_signals(read_corpus(spark, source))
    )
    return annotated.select(
        "doc_id",
        *quality.SIGNAL_COLUMNS,
        "base_failed",
        (~F.col("base_failed") & ~F.col("depleted")).alias("kept"),
        "n_removed_lines",
        "n_removed_words",
    )


def piece_digests(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token IDs and decoded text."""
    vocabulary = load_piece_vocabulary(tokenizer_dir)
    return pieces.encode(
        read_corpus(spark, source), vocabulary, with_decoded=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
