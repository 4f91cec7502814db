"""Tests for quality metrics and scores against a Python reference, and for predictions against held-out labels."""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import pairwise

import pytest

from salesmill.llm import queries
from salesmill.llm.corpus import read_documents, read_table
from salesmill.llm.quality import QualityModel, select_trusted_documents
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    collect_by_doc_id,
    make_corpus,
    make_edge_case_corpus,
    get_physical_plan,
    generate_text,
    read_texts,
)


def measures(text: str) -> dict:
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 20
        or 100 * len(repeated_positions) > 30 * len(words),
    }


def assert_quality_metrics(rows: dict, texts: dict[int, str]) -> None:
    assert rows.keys() == texts.keys()
    for doc_id, text in texts.items():
        assert measures(text).items() <= rows[doc_id].asDict().items()
        assert not (rows[doc_id].base_failed and rows[doc_id].kept)


def test_metrics_for_edge_case_rows_without_trusted_documents(spark):
    repeated_phrase = generate_text(1, 9)
    extra_texts = {
        10: "a " * 9,
        11: "a " * 8,
        12: "x\n\n \nx\nx\r\n \n<#>",
        13: generate_text(2, 19),
        14: generate_text(2, 20),
    }
    extra_texts |= {
        15: f"{repeated_phrase} {generate_text(3, 42)} {repeated_phrase}",
        16: f"{repeated_phrase} {generate_text(3, 41)} {repeated_phrase}",
    }
    docs = make_edge_case_corpus(spark, extra_texts)
    rows = collect_by_doc_id(
        QualityModel.fit(docs, make_corpus(spark, {})).assess(docs)
    )
    assert_quality_metrics(rows, EDGE_CASE_TEXTS | extra_texts)
    assert [rows[doc_id].kept for doc_id in (1, 13, 14, 15, 16)] == [
        False,
        False,
        True,
        True,
        False,
    ]


def test_score_is_mean_log_ratio_of_smoothed_frequencies(spark):
    texts = {
        1: "good plain words, " * 30,
        2: "plain good talk. " * 20,
        3: "buy!!! now $$$ " * 25,
    }

    def get_ngrams(text: str) -> list:
        tokens = re.findall(r"\w+|[^\w\s]+", text)
        return [*tokens, *pairwise(tokens)]

    trusted_counts = Counter(get_ngrams(texts[1]))
    raw_counts = Counter(ngram for text in texts.values() for ngram in get_ngrams(text))
    trusted_fraction = trusted_counts.total() / raw_counts.total()
    docs = make_corpus(spark, texts)
    rows = collect_by_doc_id(
        QualityModel.fit(docs, docs.where("doc_id = 1")).assess(docs)
    )
    for doc_id, text in texts.items():
        log_ratios = [
            math.log(
                (trusted_counts[ngram] + 5) / (raw_counts[ngram] * trusted_fraction + 5)
            )
            for ngram in get_ngrams(text)
        ]
        assert rows[doc_id].score == pytest.approx(
            sum(log_ratios) / len(log_ratios), abs=0.001
        )


def test_rejects_repetition_of_words_not_repeated_in_training(spark):
    def repeat_words(text: str) -> str:
        return " ".join(word for word in text.split() for _ in range(5))

    # The low-quality text is synthetic test data.
    clean_texts = {doc_id: generate_text(doc_id, 200) for doc_id in range(20)}
    model = QualityModel.fit(
        make_corpus(spark, clean_texts | {20: repeat_words(generate_text(20, 60))}),
        make_corpus(spark, clean_texts),
    )
    clean_only_words = " ".join(
        sorted(set(generate_text(0, 60).split()) - set(generate_text(20, 60).split()))
    )
    rows = collect_by_doc_id(
        model.assess(
            make_corpus(
                spark,
                {
                    1: repeat_words(clean_only_words),
                    2: f"{clean_only_words} very very good",
                },
            )
        )
    )
    assert [(rows[doc_id].base_failed, rows[doc_id].kept) for doc_id in (1, 2)] == [
        (False, False),
        (False, True),
    ]


def test_empty_corpus_returns_no_rows(spark):
    empty_df = make_corpus(spark, {})
    assert QualityModel.fit(empty_df, empty_df).assess(empty_df).collect() == []


def test_predictions_agree_with_held_out_labels(spark, data_dir):
    docs = read_documents(spark, data_dir)
    labels_df = read_table(spark, data_dir, "labels")
    model = QualityModel.fit(
        docs, select_trusted_documents(docs, labels_df.where("doc_id % 2 = 0"))
    )
    held_out = (
        model.assess(docs)
        .join(labels_df.where("doc_id % 2 = 1"), "doc_id")
        .where("NOT base_failed")
        .collect()
    )
    for quality in (0, 1):
        correct = [
            row.kept == bool(quality) for row in held_out if row.quality == quality
        ]
        assert len(correct) >= 10 and sum(correct) / len(correct) >= (
            0.99 if quality else 0.9
        )


def test_quality_filter_uses_no_python_udfs(spark, data_dir):
    result_df = queries.quality_filter_results(spark, data_dir)
    assert_quality_metrics(collect_by_doc_id(result_df), read_texts(data_dir))
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(result_df))
