"""Per-document quality rules and removal of boilerplate lines repeated across a host's documents.

Everything here is built from Spark SQL functions; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.llm.batches import unpack_rows, sanitize_text, with_struct_fields
from wattledger.operators.joins import broadcast_if_small
from wattledger.runtime import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
SIGNAL_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def add_text_signals(
    docs: DataFrame,
    min_words: int = 20,
    ngram_size: int = 8,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Compute quality signals from each document's full ``text``, tokenized on ASCII whitespace.

    Adds ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines``
    (non-blank lines that duplicate an earlier line), ``n_repeat_words`` (words covered by a
    repeated n-gram of ``ngram_size`` words) and ``base_failed``, which is true if there are fewer
    than ``min_words`` words or more than ``max_repeat_percent`` of them are repeated.

    Null text is treated as empty, so all its signals are 0 and it fails. Duplicate rows are
    preserved, empty input gives empty output, and existing columns with these names are replaced.
    """
    text = sanitize_text()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))

    def compute_signals(words: Column) -> Column:
        counts = (
            F.size(words),
            F.length(F.concat_ws("", words)),
            F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            _evaluate_once(lines, _count_duplicates),
            _count_repeated_words(words, ngram_size),
        )
        return F.struct(
            *(n.cast("long").alias(name) for n, name in zip(counts, SIGNAL_COLUMNS))
        )

    signals = _evaluate_once(
        F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0), compute_signals
    )
    is_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    return with_struct_fields(docs, signals, SIGNAL_COLUMNS).withColumn(
        "base_failed", (F.col("n_words") < min_words) | is_repetitive
    )


def remove_frequent_lines(
    docs: DataFrame,
    host_col: str = "source",
    max_documents: int = 4,
    max_share: float = 0.01,
    min_words: int = 20,
    min_retained_share: float = 0.25,
    short_line_bytes: int = 15,
) -> DataFrame:
    """Remove per-host boilerplate lines and flag documents left with too little text.

    Lines are compared by a hash of their normalized form: lowercase letters with every number
    replaced by 0, or the symbols of a symbol-only line. A line is removed if it appears in more
    than ``max_documents`` of its host's documents, regardless of host size. Short lines (up to
    ``short_line_bytes`` once normalized, about three words) can recur by chance, so they must also
    appear in more than ``max_share`` of the documents. Exact duplicates count as one document, so
    duplicating a text does not make its lines boilerplate. Blank lines are always retained.

    Adds ``clean_text``, ``n_removed_lines``, ``n_removed_words`` and ``depleted``: lines were
    removed, and fewer than ``min_words`` words or less than ``min_retained_share`` of them remain.

    Null text is treated as empty, and null hosts are grouped together. Limits are inclusive. Texts
    are never truncated, duplicate rows are preserved, empty input gives empty output, and existing
    columns with these names are replaced. No text is shuffled unless ``clean_text`` is used and
    the removals table is too large to broadcast.
    """
    key_exprs = [
        F.xxhash64(host_col, F.isnull(host_col)).alias("host"),
        F.xxhash64(sanitize_text()).alias("content"),
        # Salt the key to avoid skew: duplicates of a text would otherwise all go to one task.
        F.pmod(F.xxhash64("doc_id"), 1024).cast("int").alias("salt"),
    ]
    keys = ["host", "content", "salt"]
    lines = materialize(
        docs.select(
            *key_exprs,
            F.posexplode(F.split(sanitize_text(), "\n")).alias("number", "line"),
        )
        .withColumn("form", _normalize_line(F.col("line")))
        .select(
            *keys,
            "number",
            F.xxhash64("form").alias("line"),
            (F.octet_length("form") <= short_line_bytes).alias("short"),
            F.regexp_count("line", F.lit(_WORD_PATTERN)).alias("words"),
        )
    ).where(F.col("words") > 0)

    doc_count = F.count_distinct("content")
    host_sizes = materialize(
        lines.groupBy("host").agg(doc_count.alias("host_documents"))
    )
    frequent_lines = materialize(
        lines.groupBy("host", "line", "short")
        .agg(doc_count.alias("documents"))
        .where(F.col("documents") > max_documents)
        .join(host_sizes, "host")
        .where(
            ~F.col("short") | (F.col("documents") > max_share * F.col("host_documents"))
        )
        .select("host", "line", F.lit(True).alias("frequent"))
    )
    removals = materialize(
        lines.join(broadcast_if_small(frequent_lines), ["host", "line"], "left")
        .select(*keys, "number", "words", "frequent")
        .distinct()
        .groupBy(*keys)
        .agg(
            F.collect_list(F.when(F.col("frequent"), F.col("number"))).alias("numbers"),
            F.sum(F.when(F.col("frequent"), F.col("words"))).alias("removed"),
            F.sum("words").alias("words"),
        )
        .where(F.col("removed") > 0)
    )

    n_retained = F.col("words") - F.col("removed")
    is_depleted = (n_retained < min_words) | (
        n_retained < min_retained_share * F.col("words")
    )
    text = sanitize_text("row.text")
    line_numbers = F.col("numbers")
    new_columns = {
        "clean_text": F.when(line_numbers.isNull(), text).otherwise(
            _remove_lines(text, line_numbers)
        ),
        "n_removed_lines": F.zeroifnull(F.array_size(line_numbers)).cast("long"),
        "n_removed_words": F.zeroifnull("removed"),
        "depleted": F.coalesce(is_depleted, F.lit(False)),
    }
    packed = docs.select(F.struct("*").alias("row"), *key_exprs)
    return unpack_rows(
        packed.join(broadcast_if_small(removals), keys, "left"),
        docs.columns,
        new_columns,
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value`` evaluated once per row, rather than per element in a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _count_repeated_words(words: Column, ngram_size: int) -> Column:
    """Count the words covered by repeated n-grams.

    A hash check rules out repeats in most texts; the rest have their n-grams sorted and compared.
    """
    starts = F.sequence(F.lit(1), F.size(words) - ngram_size + 1)
    hashes = F.transform(
        starts, lambda start: F.xxhash64(F.slice(words, start, ngram_size))
    )

    def build_ngram(start: Column) -> Column:
        ngram = F.concat_ws(" ", F.slice(words, start, ngram_size))
        return F.struct(ngram.alias("run"), start.alias("start"))

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            before = F.get(sorted_ngrams, index - 1)
            after = F.get(sorted_ngrams, index + 1)
            return (ngram["run"] == before["run"]) | (ngram["run"] == after["run"])

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(repeat_starts: Column) -> Column:
        def count_new_words(start: Column, index: Column) -> Column:
            return F.least(start - F.get(repeat_starts, index - 1), F.lit(ngram_size))

        return F.aggregate(
            F.transform(repeat_starts, count_new_words),
            F.lit(0),
            lambda acc, n: acc + n,
        )

    exact_count = _evaluate_once(
        _evaluate_once(
            F.sort_array(F.transform(starts, build_ngram)), find_repeat_starts
        ),
        count_covered_words,
    )
    return (
        F.when(F.size(words) <= ngram_size, 0)
        .when(_evaluate_once(hashes, _count_duplicates) == 0, 0)
        .otherwise(exact_count)
    )


def _normalize_line(line: Column) -> Column:
    letters = F.regexp_replace(
        F.regexp_replace(line, r"[^\p{L}\p{M}0-9]+", ""), "[0-9]+", "0"
    )
    return F.when(line.rlike(r"[\p{L}0-9]"), F.lower(letters)).otherwise(
        F.regexp_replace(line, r"\s+", "")
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_retained_lines(lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.concat_ws(
            "\n", F.transform(retained_indices, lambda index: F.get(lines, index))
        )

    return _evaluate_once(F.split(text, "\n"), join_retained_lines)
