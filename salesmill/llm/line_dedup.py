"""Remove near-duplicate lines across the corpus, based on the Jaccard similarity of their word sets.

Lines are ordered by ``doc_id``, then by line number. A line is removed if any earlier line meets the similarity
threshold, even if that line is itself removed. Lines with identical word sets are deduplicated to their first
occurrence before the similarity join, so exact duplicates add no join cost.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmill.llm.corpus import (
    WORD_PATTERN,
    let,
    deduplicate_by_doc_id,
    checkpoint_and_cleanup,
    select_texts,
)
from salesmill.llm.set_join import BLOCK_ROWS, find_near_duplicate_lines
from salesmill.llm.word_sets import frequency_levels, line_texts, word_sets

MIN_JACCARD = 0.8


def similar_line_report(
    docs_df: DataFrame, min_jaccard: float = MIN_JACCARD, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return each document's ``n_lines``, ``n_removed``, zero-based ``removed_lines`` and deduplicated ``text``.

    Text is split on line feeds, and lines with no words are always kept. The standard corpus rules apply to
    ``docs_df``: a null or empty text is one empty line, rows with a null id are dropped, rows with the same id count as
    one document rather than as duplicate lines, extra columns are ignored, and empty input yields no rows.
    """
    docs_df = select_texts(docs_df)
    joined_df = docs_df.join(
        _find_first_occurrences(docs_df, min_jaccard, block_rows), "doc_id", "left"
    )
    return joined_df.select(
        "doc_id", F.inline(F.array(_rebuild_text(F.col("text"), F.col("first_lines"))))
    )


def drop_similar_lines(
    docs_df: DataFrame, min_jaccard: float = MIN_JACCARD
) -> DataFrame:
    """Deduplicate lines as in ``similar_line_report``, keeping all documents and columns. ``text`` may become empty."""
    full_rows_df = deduplicate_by_doc_id(docs_df).select(
        "doc_id", F.struct("*").alias("row")
    )
    joined_df = full_rows_df.join(
        _find_first_occurrences(select_texts(docs_df), min_jaccard, BLOCK_ROWS),
        "doc_id",
        "left",
    )
    text = _rebuild_text(F.coalesce("row.text", F.lit("")), F.col("first_lines"))[
        "text"
    ]
    return joined_df.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _find_first_occurrences(
    docs_df: DataFrame, min_jaccard: float, block_rows: int
) -> DataFrame:
    """Return, per document, the numbers of the lines that contain words and match no earlier line."""
    threshold = Fraction(min_jaccard).limit_denominator(10**6)
    if not 0 < threshold <= 1:
        raise ValueError(
            f"min_jaccard must be above 0 and at most 1, not {min_jaccard}."
        )
    lines_df = word_sets(
        docs_df, frequency_levels(docs_df), threshold, frequent_count=block_rows
    )
    digest_cols = ["digest_high", "digest_low"]
    first_occurrence = F.min(F.struct(*lines_df.drop(*digest_cols).columns)).alias(
        "first"
    )
    distinct_sets_df = checkpoint_and_cleanup(
        lines_df.groupBy(*digest_cols).agg(first_occurrence).select("first.*")
    )
    near_duplicates_df = find_near_duplicate_lines(
        distinct_sets_df, partial(line_texts, docs_df), threshold, block_rows
    )
    line_number_dfs = [
        df.groupBy("doc_id").agg(F.collect_list("line_no").alias(name))
        for df, name in (
            (distinct_sets_df, "distinct_lines"),
            (near_duplicates_df, "matched_lines"),
        )
    ]
    unmatched_expr = "nvl(array_except(distinct_lines, matched_lines), distinct_lines) AS first_lines"
    return checkpoint_and_cleanup(
        line_number_dfs[0]
        .join(line_number_dfs[1], "doc_id", "left")
        .selectExpr("doc_id", unmatched_expr)
    )


def _rebuild_text(text: Column, first_occurrences: Column) -> Column:
    def remove_duplicates(lines: Column) -> Column:
        line_numbers = F.sequence(F.lit(0), F.size(lines) - 1)
        removal_candidates = F.coalesce(
            F.array_except(line_numbers, first_occurrences), line_numbers
        )

        def build_report(removed_lines: Column) -> Column:
            deduplicated_text = F.array_join(
                F.transform(
                    F.array_except(line_numbers, removed_lines),
                    lambda line_no: lines[line_no],
                ),
                "\n",
            )
            counts = F.size(lines).alias("n_lines"), F.size(removed_lines).alias(
                "n_removed"
            )
            return F.struct(
                *counts,
                removed_lines.alias("removed_lines"),
                deduplicated_text.alias("text"),
            )

        return let(
            F.filter(
                removal_candidates, lambda line_no: lines[line_no].rlike(WORD_PATTERN)
            ),
            build_report,
        )

    return let(F.split(text, "\n"), remove_duplicates)
