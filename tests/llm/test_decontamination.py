"""Tests for the q-gram filter and banded alignment, checked against full alignment, and for the leak reports."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from salesmill.llm import queries
from salesmill.llm.decontamination import LeakRules, find_leaks, leak_report
from salesmill.llm.qgram_filter import Normaliser, PassageIndex
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_corpus,
    make_edge_case_corpus,
    generate_text,
    read_texts,
)


def substring_edit_distance(passage: str, text: str) -> int:
    """Return the minimum edit distance between ``passage`` and any substring of ``text``."""
    text_chars = np.array(list(text))
    columns = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for char in passage:
        row = np.r_[
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (text_chars != char))
        ]
        row = np.minimum.accumulate(row - columns) + columns
    return int(row.min())


def add_typos(text: str, num_edits: int, rng: random.Random) -> str:
    """Deliberately corrupt test text with random character deletions, substitutions and insertions."""
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "y", "y" + text[pos]]) + text[pos + 1 :]
    return text


def make_benchmark_df(spark, items: list[tuple]):
    return spark.createDataFrame(items, "item_id bigint, text string")


@pytest.mark.parametrize(
    "q, error_rate, hits_at_once",
    [(12, 1 / 16, 2**20), (12, 1 / 16, 50), (4, 0.2, 2**20)],
)
def test_qgram_filter_matches_full_alignment(monkeypatch, q, error_rate, hits_at_once):
    monkeypatch.setattr("salesmill.llm.qgram_filter._HITS_AT_ONCE", hits_at_once)
    rng = random.Random(q)
    passages = [
        generate_text(length, 40).replace(" ", "")[:length]
        for length in (24, 35, 64, 80)
    ] + ["ab" * 30]
    fillers = ["", *(generate_text(seed, 9).replace(" ", "") for seed in range(3))]
    quotes = (
        add_typos(rng.choice(passages), rng.randrange(100 // q), rng)
        for _ in range(200)
    )
    texts = [rng.choice(fillers) + quote + rng.choice(fillers) for quote in quotes]
    texts += [passages[3][:40], passages[3][40:]]
    index = PassageIndex(passages, q, error_rate)
    normalised = Normaliser()(pa.array(texts), gap=index.max_edits + 1)
    actual = {}
    for matches in index.search(normalised.symbols):
        for row, start, end, passage_id, edits in zip(
            *normalised.locate(*matches[1:3]), matches.passages, matches.edits
        ):
            assert (
                substring_edit_distance(passages[passage_id], texts[row][start:end])
                <= edits
            )
            actual[row, passage_id] = min(edits, actual.get((row, passage_id), edits))
    expected = {
        (row, passage_id): edits
        for row, text in enumerate(texts)
        for passage_id, passage in enumerate(passages)
        if (edits := substring_edit_distance(passage, text))
        <= min(int(len(passage) * error_rate), len(passage) // q - 1)
    }
    assert 50 < len(expected) < 200
    assert actual == expected


@pytest.mark.parametrize("hits_at_once", [2**20, 50])
def test_sliding_window_search_matches_full_alignment_of_every_window(
    monkeypatch, hits_at_once
):
    monkeypatch.setattr("salesmill.llm.qgram_filter._HITS_AT_ONCE", hits_at_once)
    rng = random.Random(0)
    passages = [
        generate_text(length, 40).replace(" ", "")[:length] for length in (20, 33, 70)
    ] + ["abc" * 20]
    excerpts = (rng.choice(passages)[rng.randrange(12) :][:45] for _ in range(80))
    texts = [add_typos(excerpt, rng.randrange(6), rng) for excerpt in excerpts]
    index = PassageIndex(passages, 6, 0.1, window=32)
    normalised = Normaliser()(pa.array(texts), gap=index.max_edits + 1)
    actual = {}
    for matches in index.search(normalised.symbols):
        for row, passage_id, edits in zip(
            normalised.locate(*matches[1:3])[0], matches.passages, matches.edits
        ):
            actual[row, passage_id] = min(edits, actual.get((row, passage_id), edits))
    windows = [
        {passage[pos : pos + 32] for pos in range(max(len(passage) - 31, 1))}
        for passage in passages
    ]
    expected = {
        (row, passage_id): edits
        for row, text in enumerate(texts)
        for passage_id, passage in enumerate(passages)
        if (
            edits := min(
                substring_edit_distance(window, text) for window in windows[passage_id]
            )
        )
        <= min(len(passage), 32) // 10
    }
    assert 20 < len(expected) < 80
    assert actual == expected


def test_finds_quote_with_max_edits_at_any_offset_of_long_item(spark):
    item = generate_text(60, 1000).replace(" ", "")
    starts = [*range(40), *range(4000, 4120), len(item) - 80]
    # Deliberately corrupted synthetic quotes: five of their 80 characters are replaced.
    texts = {
        start: "".join("y" if pos % 16 == 8 else item[start + pos] for pos in range(80))
        for start in starts
    }
    leaks_df = find_leaks(
        make_corpus(spark, texts), make_benchmark_df(spark, [(1, item)])
    )
    assert sorted(leaks_df.collect()) == [(start, 1, 0, 80, 5) for start in starts]


def test_finds_quotes_in_edge_case_corpus(spark):
    item = generate_text(50, 45)
    extra_texts = {
        20: f"😀 Before: {item}. After.",
        21: item.upper().replace(" ", ",\n "),
        22: add_typos(item, 8, random.Random(0)),
        23: f"{generate_text(51, 10)} {item[70:175]} {generate_text(52, 10)}",
        24: f"{item[:60]} {generate_text(53, 30)} yes",
        25: f"{' '.join(item.split()[:7])} {generate_text(53, 30)} yes",
    }
    benchmark_df = make_benchmark_df(
        spark,
        [
            (1, item),
            (1, item),
            (2, None),
            (3, ""),
            (4, "yes"),
            (None, EDGE_CASE_TEXTS[4]),
        ],
    )
    rows = collect_by_doc_id(
        leak_report(make_edge_case_corpus(spark, extra_texts), benchmark_df)
    )
    assert rows.keys() == (EDGE_CASE_TEXTS | extra_texts).keys()
    assert {doc_id for doc_id, row in rows.items() if row.contaminated} == {
        4,
        20,
        21,
        22,
        23,
        24,
    }
    assert rows[20].leaks == [(1, 10, 10 + len(item), 0)]


def test_eight_consecutive_whole_words_are_a_leak_unless_too_short(spark):
    words = [f"w{i}x" for i in range(900)]
    digits = " ".join("3141592653589793")
    quotes = {
        start: " ".join(words[start : start + 8]) for start in range(len(words) - 7)
    } | {-1: digits[:25]}
    clean_texts = {
        -2: " ".join(words[:7]),
        -3: f"a{quotes[5]}",
        -4: f"{quotes[5]}a",
        -5: digits[:23],
    }
    leaks_df = find_leaks(
        make_corpus(spark, quotes | clean_texts),
        make_benchmark_df(spark, [(1, " ".join(words)), (1, f"{digits} " * 3)]),
    )
    assert sorted(leaks_df.collect()) == [
        (doc_id, 1, 0, len(text), 0) for doc_id, text in sorted(quotes.items())
    ]


def test_searches_every_block_of_large_benchmark(spark):
    texts = {doc_id: generate_text(doc_id, 25) for doc_id in range(12)}
    leaks_df = find_leaks(
        make_corpus(spark, texts),
        make_benchmark_df(spark, list(texts.items())),
        block_passages=20,
    )
    assert sorted(leaks_df.collect()) == [
        (doc_id, doc_id, 0, len(text), 0) for doc_id, text in texts.items()
    ]


def test_leak_report_handles_empty_tables(spark):
    assert (
        leak_report(
            make_corpus(spark, {}),
            make_benchmark_df(spark, [(1, generate_text(1, 30))]),
        ).collect()
        == []
    )
    assert leak_report(
        make_corpus(spark, {1: generate_text(1, 30)}), make_benchmark_df(spark, [])
    ).collect() == [(1, False, 0, [])]


def test_rejects_error_rate_above_qgram_lemma_bound():
    with pytest.raises(ValueError, match="error_rate"):
        LeakRules(error_rate=0.1, gram_chars=12)


def test_benchmark_leaks(spark, data_dir):
    def get_char_ngrams(text: str) -> set[str]:
        normalised = "".join(filter(str.isalnum, text.lower()))
        return {normalised[start : start + 24] for start in range(len(normalised) - 23)}

    texts = read_texts(data_dir)
    items = read_texts(data_dir, "benchmark").values()
    benchmark_ngrams = set().union(*map(get_char_ngrams, items))
    exact_match_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(item.lower() in text.lower() for item in items)
    }
    ngram_overlap_ids = {
        doc_id
        for doc_id, text in texts.items()
        if get_char_ngrams(text) & benchmark_ngrams
    }
    flagged_ids = {
        doc_id
        for doc_id, row in collect_by_doc_id(
            queries.benchmark_leaks(spark, data_dir)
        ).items()
        if row.contaminated
    }
    assert set() < exact_match_ids <= flagged_ids <= ngram_overlap_ids
