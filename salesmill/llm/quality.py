"""Score document quality with heuristic filters and a likelihood ratio over hashed n-grams (Xie et al., 2023).

Text is tokenized into words and runs of punctuation, and the unigrams and bigrams are hashed into buckets. One
multinomial over the buckets is fitted on trusted documents, and another on the whole raw corpus. A document's score is
its mean log-likelihood ratio (trusted to raw) per n-gram. Text resembling the trusted documents scores about 0, and
text of a kind found only in the raw corpus scores much lower. All bigrams that repeat a token share one bucket: each is
rare, but together they identify repetitive text.

Only native Spark expressions are used: no Python runs on the executors, and no text is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmill.functions.literals import typed_literal
from salesmill.llm.corpus import (
    WORD_PATTERN,
    let,
    deduplicate_by_doc_id,
    select_texts,
    text_or_empty,
)

BUCKETS = 2**14
MIN_SCORE = -0.3
MAX_TRUSTED_DOCUMENTS = 1_000_000

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

_TOKEN_PATTERN = r"[^\s\p{Punct}]+|\p{Punct}+"
_SYMBOL_PATTERN = "[#*$%&|<>]"
_WINDOW_WORDS = 8
_REPEATED_TOKEN_HASH = 0

# Store weights as fixed-point integers (thousandths) so that scores do not depend on summation order.
_WEIGHT_UNIT = 1000

# Smoothing pseudocount added to each bucket's trusted and rescaled raw counts, so rare buckets get a weight near 0.
_PRIOR_NGRAMS = 5


def select_trusted_documents(
    docs_df: DataFrame, labels_df: DataFrame, limit: int = MAX_TRUSTED_DOCUMENTS
) -> DataFrame:
    """Return the documents labelled ``quality`` 1 and not ``toxic``, sampled by hash if there are over ``limit``."""
    trusted_ids_df = (
        labels_df.filter("quality = 1 AND toxic IS DISTINCT FROM 1")
        .select("doc_id")
        .distinct()
    )
    return docs_df.join(
        F.broadcast(
            trusted_ids_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
        ),
        "doc_id",
        "left_semi",
    )


@dataclass(frozen=True)
class QualityModel:
    """A hashed n-gram quality model. ``weights`` holds each bucket's log-likelihood ratio, in thousandths."""

    weights: tuple[int, ...]

    @classmethod
    def fit(
        cls, raw_df: DataFrame, trusted_df: DataFrame, num_buckets: int = BUCKETS
    ) -> QualityModel:
        """Fit weights from the n-gram counts of ``raw_df`` and ``trusted_df``. All are 0 if either has no n-grams."""
        labelled_dfs = [
            select_texts(df).withColumn("is_trusted", F.lit(is_trusted))
            for df, is_trusted in ((raw_df, False), (trusted_df, True))
        ]
        bucket_counts = (
            labelled_dfs[0]
            .union(labelled_dfs[1])
            .select(
                "is_trusted", F.explode(_ngram_hashes(F.col("text"))).alias("ngram")
            )
            .groupBy(F.pmod("ngram", F.lit(num_buckets)))
            .agg(F.count_if("is_trusted"), F.count_if(~F.col("is_trusted")))
            .collect()
        )
        weights = [0] * num_buckets
        trusted_total, raw_total = (
            sum(row[col_index] for row in bucket_counts) for col_index in (1, 2)
        )
        if trusted_total and raw_total:
            for bucket, trusted_count, raw_count in bucket_counts:
                ratio = (trusted_count + _PRIOR_NGRAMS) / (
                    raw_count * trusted_total / raw_total + _PRIOR_NGRAMS
                )
                weights[bucket] = round(_WEIGHT_UNIT * math.log(ratio))
        return cls(tuple(weights))

    def assess(self, docs_df: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
        """Return one row per document with its metrics, its ``score``, and the ``base_failed`` and ``kept`` flags.

        The metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines that contain a word and
        duplicate an earlier line) and ``n_repeat_words`` (words covered by 8-word windows that occur more than once).
        A document fails the heuristic filters if it has fewer than 20 words, or if more than 30% of its words are in
        such windows. It is kept if it passes the filters and scores at least ``min_score``.

        The standard corpus rules apply to ``docs_df``: null and empty texts get zero metrics, score 0 and fail, rows
        with a null id are dropped, duplicate ids yield one row, extra columns are ignored, and empty input yields no
        rows.
        """
        return select_texts(docs_df).select(
            "doc_id", F.inline(F.array(self._assessment(F.col("text"), min_score)))
        )

    def keep(self, docs_df: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
        """Filter to the documents that ``assess`` marks as ``kept``, preserving all columns."""
        return deduplicate_by_doc_id(docs_df).filter(
            self._assessment(text_or_empty(), min_score)["kept"]
        )

    def _assessment(self, text: Column, min_score: float) -> Column:
        def compute_metrics(words: Column) -> Column:
            counts = {
                "n_words": F.size(words),
                "word_chars": F.length(F.array_join(words, "")),
                "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
                "n_dup_lines": let(
                    F.filter(
                        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
                    ),
                    _count_duplicates,
                ),
                "n_repeat_words": let(
                    _window_hashes(words, _WINDOW_WORDS), _count_repeated_words
                ),
            }
            metric_cols = (
                count.cast("bigint").alias(name) for name, count in counts.items()
            )
            return F.struct(
                *metric_cols, let(_ngram_hashes(text), self._score).alias("score")
            )

        def add_filter_flags(metrics: Column) -> Column:
            failed = (metrics.n_words < MIN_WORDS) | (
                100 * metrics.n_repeat_words > MAX_REPEAT_PERCENT * metrics.n_words
            )
            return metrics.withField("base_failed", failed).withField(
                "kept", ~failed & (metrics.score >= min_score)
            )

        return let(
            let(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), compute_metrics),
            add_filter_flags,
        )

    def _score(self, ngrams: Column) -> Column:
        weights = typed_literal(list(self.weights), "array<int>")
        num_buckets = F.lit(len(self.weights))
        total = F.aggregate(
            ngrams,
            F.lit(0).cast("bigint"),
            lambda acc, ngram: acc + weights[F.pmod(ngram, num_buckets).cast("int")],
        )
        return total / F.greatest(F.size(ngrams), F.lit(1)) / _WEIGHT_UNIT


def _ngram_hashes(text: Column) -> Column:
    def hash_bigram(left: Column, right: Column) -> Column:
        return F.when(left == right, _REPEATED_TOKEN_HASH).otherwise(
            F.xxhash64(left, right)
        )

    tokens = F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0)
    return let(
        _window_hashes(tokens, 1),
        lambda unigrams: F.concat(
            unigrams, _double_window_hashes(unigrams, 1, hash_bigram)
        ),
    )


def _window_hashes(items: Column, width: int) -> Column:
    """Return a 64-bit hash of each sliding window of ``width`` items. ``width`` must be a power of two."""
    if width == 1:
        return F.transform(items, lambda item: F.xxhash64(item))
    return let(
        _window_hashes(items, width // 2),
        lambda half_hashes: _double_window_hashes(half_hashes, width // 2),
    )


def _double_window_hashes(
    hashes: Column, width: int, combine: Callable[[Column, Column], Column] = F.xxhash64
) -> Column:
    num_windows = F.greatest(F.size(hashes) - width, F.lit(0))
    halves = F.slice(hashes, 1, num_windows), F.slice(hashes, width + 1, num_windows)
    return F.zip_with(*halves, lambda left, right: combine(left, right))


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by repeated windows. Sorting makes duplicates adjacent; few texts need the sort."""
    sorted_windows = F.sort_array(
        F.transform(
            windows,
            lambda window, start: F.struct(window.alias("id"), start.alias("at")),
        )
    )

    def find_duplicate_starts(rows: Column) -> Column:
        def is_duplicate(row: Column, index: Column) -> Column:
            return row["id"].eqNullSafe(F.get(rows, index - 1)["id"]) | (
                row["id"] == F.get(rows, index + 1)["id"]
            )

        return F.sort_array(F.filter(rows, is_duplicate)["at"])

    def count_covered_words(starts: Column) -> Column:
        word_counts = F.transform(
            starts,
            lambda start, index: F.least(
                F.get(starts, index + 1) - start, F.lit(_WINDOW_WORDS)
            ),
        )
        return F.aggregate(word_counts, F.lit(0), lambda acc, count: acc + count)

    return F.when(_count_duplicates(windows) == 0, 0).otherwise(
        let(let(sorted_windows, find_duplicate_starts), count_covered_words)
    )
