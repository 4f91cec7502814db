"""Detect each file's licence from a notice in the file, falling back to the nearest ancestor licence file.

Passages and templates are represented as sparse TF-IDF vectors, with document frequencies computed over all files, and
compared by cosine similarity. Only native Spark expressions are used: no Python runs on the executors, and no text is
shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmill.functions.literals import create_literal_df
from salesmill.llm.corpus import (
    let,
    deduplicate_by_doc_id,
    checkpoint_and_cleanup,
    text_or_empty,
)
from salesmill.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from salesmill.operators.lookup import Lookup

MIN_SIMILARITY = 0.75
UNRECOGNISED = "NOASSERTION"

_TERM_PATTERN = r"\p{L}+|[0-9]+(?:\.[0-9]+)?"
_LICENSE_FILE_PATTERN = (
    r"(?i)^((un)?licen[sc]e|copying)([-_][^.]*(\.[0-9]+)?)?(\.(txt|md|rst))?$"
)
_SENTENCE_END_PATTERN = r"\n|(?<=[.!?]) +"
_PARAGRAPH_END_PATTERN = r"\n\s*\n"
_COMMENT_DELIMITER_PATTERN = r"/\*|\*/|<!--|-->|\"{3}|'{3}"
_COMMENT_BLOCK_PATTERN = r"(?md)(?:^[ \t]*+(?:#|//|/?\*|--|;).*+\n?)++"


def scan_licenses(
    files_df: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return one row per file with its ``license``, ``evidence``, ``similarity`` and ``source_path``.

    ``files_df`` is a corpus with a slash-separated ``path`` column, and ``templates`` holds (licence name, text) pairs.
    Every template is compared with each sentence, comment block and paragraph anywhere in a file, with spans of
    consecutive paragraphs up to twice the length of the longest template, and with the full text of licence files
    (``LICENSE``, ``COPYING`` and similar). Comment and docstring delimiters also count as paragraph boundaries.

    Among matches that reach ``min_similarity``, a licence grant ranks above a bare "all rights reserved" notice; ties
    are broken by highest similarity, then by licence name. ``evidence`` is ``header``, ``license_file`` or
    ``inherited``; with no evidence, all four columns are null. A licence file that matches no template is
    ``UNRECOGNISED`` and still overrides licence files in parent directories.

    A file with no path inherits nothing. Otherwise the standard corpus rules apply: null and empty texts contain no
    notice, rows with a null id are dropped, duplicate ids yield one row, extra columns are ignored, and empty input
    yields no rows.
    """
    input_df = files_df.select(
        F.col("doc_id").cast("bigint"),
        F.col("path").cast("string"),
        text_or_empty().alias("text"),
    )
    files_df = (
        deduplicate_by_doc_id(input_df)
        .withColumn(
            "parts", F.filter(F.split("path", "/"), lambda part: ~part.isin("", "."))
        )
        .withColumn(
            "is_license_file",
            F.coalesce(F.try_element_at("parts", F.lit(-1)), F.lit("")).rlike(
                _LICENSE_FILE_PATTERN
            ),
        )
    )
    detected_df = files_df.drop("text").join(
        _find_best_matches(files_df, templates, min_similarity), "doc_id", "left"
    )
    detected_df = checkpoint_and_cleanup(
        detected_df.withColumn(
            "license",
            F.coalesce("license", F.when(F.col("is_license_file"), UNRECOGNISED)),
        )
    )
    evidence = F.when(F.col("is_license_file"), "license_file").otherwise("header")
    license_match = F.when(
        F.col("license").isNotNull(), _license_match_struct(evidence)
    ).otherwise(F.col("inherited"))
    resolved_df = detected_df.join(
        _resolve_inherited_licenses(detected_df), "doc_id", "left"
    ).withColumn("verdict", license_match)
    return resolved_df.select("doc_id", "path", "verdict.*")


def _find_best_matches(
    files_df: DataFrame, templates: Sequence[tuple[str, str]], min_similarity: float
) -> DataFrame:
    term_counts_df = (
        files_df.select(
            F.explode(F.array_distinct(_extract_terms("text"))).alias("term")
        )
        .groupBy("term")
        .count()
    )
    doc_freq_df = checkpoint_and_cleanup(
        term_counts_df.withColumnRenamed("count", "files")
    )
    file_count = files_df.count()

    def compute_tfidf(texts_df: DataFrame, *key_cols: str) -> DataFrame:
        term_freq_df = (
            texts_df.select(*key_cols, F.explode(_extract_terms("text")).alias("term"))
            .groupBy(*key_cols, "term")
            .count()
        )
        weight = (1 + F.log("count")) * (
            1 + F.log((1 + file_count) / (1 + F.zeroifnull("files")))
        )
        l2_norm = F.sqrt(F.sum(weight * weight).over(Window.partitionBy(*key_cols)))
        return term_freq_df.join(doc_freq_df, "term", "left").select(
            *key_cols, "term", (weight / l2_norm).alias("weight")
        )

    rows = [
        {"template": template_id, "license": name, "text": text}
        for template_id, (name, text) in enumerate(templates)
    ]
    templates_df = create_literal_df(
        files_df.sparkSession, rows, "template int, license string, text string"
    )
    templates_df = checkpoint_and_cleanup(
        compute_tfidf(templates_df, "template", "license").withColumnRenamed(
            "weight", "template_weight"
        )
    )
    max_template_words = max((len(text.split()) for _, text in templates), default=0)
    passages_df = _extract_candidate_passages(
        files_df,
        _select_key_terms(templates_df, min_similarity),
        2 * max_template_words,
    )
    return (
        compute_tfidf(passages_df, "doc_id", "passage")
        .join(F.broadcast(templates_df), "term")
        .groupBy("doc_id", "passage", "template", "license")
        .agg(
            F.round(F.sum(F.col("weight") * F.col("template_weight")), 6).alias(
                "similarity"
            )
        )
        .filter(F.col("similarity") >= min_similarity)
        .groupBy("doc_id")
        .agg(
            F.min_by(F.struct("license", "similarity"), _match_sort_key()).alias("best")
        )
        .select("doc_id", "best.*")
    )


def _select_key_terms(templates_df: DataFrame, min_similarity: float) -> list[str]:
    """Return the terms for prefix filtering: a passage that contains none of them cannot reach ``min_similarity``."""
    cumulative_window = Window.partitionBy("template").orderBy(
        "template_weight", "term"
    )
    similarity_bound = F.sqrt(
        F.sum(F.pow("template_weight", 2)).over(cumulative_window)
    )
    key_terms_df = templates_df.withColumn("reachable", similarity_bound).filter(
        F.round("reachable", 6) >= min_similarity
    )
    return sorted({row.term for row in key_terms_df.select("term").collect()})


def _extract_candidate_passages(
    files_df: DataFrame, key_terms: list[str], max_run_terms: int
) -> DataFrame:
    """Return candidate passages with their ids. A run's first and last paragraphs must each contain a key term."""

    def has_key_term(text: Column | str) -> Column:
        return F.exists(_extract_terms(text), lambda term: term.isin(key_terms))

    base_passages = F.concat(
        F.split("text", _SENTENCE_END_PATTERN),
        F.regexp_extract_all("text", F.lit(_COMMENT_BLOCK_PATTERN), 0),
    )
    license_file_passages = F.concat(
        base_passages, F.split("text", _PARAGRAPH_END_PATTERN), F.array("text")
    )
    single_passages = F.array_distinct(
        F.when(F.col("is_license_file"), license_file_passages).otherwise(base_passages)
    )
    runs = F.transform(
        _longest_paragraph_runs(has_key_term, max_run_terms),
        lambda run: F.split(run, _PARAGRAPH_END_PATTERN),
    )
    passage_parts = F.concat(
        F.transform(single_passages, lambda passage: F.array(passage)), runs
    )
    return (
        files_df.filter(has_key_term("text"))
        .select("doc_id", F.posexplode(passage_parts).alias("run", "parts"))
        .select("*", F.posexplode("parts").alias("last", "part"))
        .filter(has_key_term("part"))
        .selectExpr(
            "doc_id",
            "shiftleft(bigint(run), 32) + last AS passage",
            "array_join(slice(parts, 1, last + 1), ' ') AS text",
        )
    )


def _longest_paragraph_runs(
    has_key_term: Callable[[Column], Column], max_run_terms: int
) -> Column:
    """Extend each paragraph of ``text`` that has a key term with those that follow, up to ``max_run_terms`` terms."""

    def with_size(text: Column, size: Column) -> Column:
        return F.struct(text.alias("text"), size.alias("size"))

    def append_paragraph(run: Column, paragraph: Column) -> Column:
        size = run["size"] + paragraph["size"]
        combined_text = F.concat_ws("\n\n", run["text"], paragraph["text"])
        return with_size(
            F.when(size <= max_run_terms, combined_text).otherwise(run["text"]), size
        )

    def build_runs(paragraphs: Column) -> Column:
        def build_run_from(first_paragraph: Column, index: Column) -> Column:
            run = F.aggregate(
                F.slice(paragraphs, index + 2, max_run_terms),
                first_paragraph,
                append_paragraph,
            )
            return F.when(has_key_term(first_paragraph["text"]), run["text"])

        return F.array_distinct(
            F.array_compact(F.transform(paragraphs, build_run_from))
        )

    paragraph_texts = F.split(
        "text", f"{_PARAGRAPH_END_PATTERN}|{_COMMENT_DELIMITER_PATTERN}"
    )
    sized_paragraphs = F.transform(
        paragraph_texts, lambda text: with_size(text, F.size(_extract_terms(text)))
    )
    return let(
        F.filter(sized_paragraphs, lambda paragraph: paragraph["size"] > 0), build_runs
    )


def _resolve_inherited_licenses(detected_df: DataFrame) -> DataFrame:
    """For each file with no detected licence, return the match from its nearest ancestor licence file."""
    ancestor_dirs = F.transform(
        "parts", lambda _, depth: F.array_join(F.slice("parts", 1, depth), "/")
    )
    dir_licenses_df = (
        detected_df.filter("is_license_file")
        .groupBy(F.element_at(ancestor_dirs, -1).alias("folder"))
        .agg(
            F.min_by(
                _license_match_struct(F.lit("inherited")),
                F.struct(_match_sort_key(), "path"),
            ).alias("inherited")
        )
        .select("folder", "inherited.*")
    )
    ancestors_df = detected_df.filter("license IS NULL").select(
        "doc_id", F.posexplode(ancestor_dirs).alias("depth", "folder")
    )
    nearest_match = F.max_by(
        F.struct(*dir_licenses_df.drop("folder").columns), "depth"
    ).alias("inherited")
    return (
        Lookup(dir_licenses_df, ["folder"])
        .join(ancestors_df, "inner")
        .groupBy("doc_id")
        .agg(nearest_match)
    )


def _extract_terms(column: Column | str) -> Column:
    return F.regexp_extract_all(F.lower(column), F.lit(_TERM_PATTERN), 0)


def _license_match_struct(evidence: Column) -> Column:
    return F.struct(
        "license",
        evidence.alias("evidence"),
        "similarity",
        F.col("path").alias("source_path"),
    )


def _match_sort_key() -> Column:
    """Return a sort key that ranks the best match first in ascending order."""
    return F.struct(
        F.col("license") == ALL_RIGHTS_RESERVED, -F.zeroifnull("similarity"), "license"
    )
