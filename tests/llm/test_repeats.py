"""Tests for substring, unit and line deduplication, checked against brute-force references."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmill.llm import queries
from salesmill.llm.line_dedup import similar_line_report
from salesmill.llm.suffix_dedup import remove_repeated_strings
from salesmill.llm.suffix_sorting import bucket_pointers
from salesmill.llm.unit_dedup import remove_repeated_units, find_duplicate_units
from salesmill.llm.word_sets import frequency_levels, word_sets
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    collect_by_doc_id,
    make_corpus,
    make_edge_case_corpus,
    generate_text,
    replace_words,
    read_texts,
)


def brute_force_remove_repeated_windows(
    texts: dict[int, str], width: int
) -> dict[int, tuple[list[tuple[int, int]], bytes]]:
    """Return each text's removed spans and remaining bytes by counting every sliding window."""
    encoded_texts = {doc_id: text.encode() for doc_id, text in texts.items()}
    counts = Counter(
        data[pos : pos + width]
        for data in encoded_texts.values()
        for pos in range(len(data) - width + 1)
    )
    result = {}
    for doc_id, data in encoded_texts.items():
        duplicate_mask = np.zeros(len(data), bool)
        for pos in range(len(data) - width + 1):
            if counts[data[pos : pos + width]] > 1:
                duplicate_mask[pos : pos + width] = True
        boundaries = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).tolist()
        result[doc_id] = (
            list(zip(boundaries[::2], boundaries[1::2])),
            np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes(),
        )
    return result


def brute_force_remove_similar_lines(
    texts: dict[int, str], threshold: Fraction
) -> dict[int, tuple[list[int], str]]:
    """Return each text's removed line numbers and remaining text, using Jaccard similarity to all earlier lines."""
    set_sizes = []
    inverted_index = defaultdict(list)
    result = {}
    for doc_id in sorted(texts):
        lines, removed = texts[doc_id].split("\n"), []
        for line_no, line in enumerate(lines):
            words = set(WORD_PATTERN.findall(line.lower()))
            overlaps = Counter(
                line_id for word in words for line_id in inverted_index[word]
            )
            numerator, denominator = threshold.as_integer_ratio()
            if any(
                overlap * denominator
                >= (len(words) + set_sizes[line_id] - overlap) * numerator
                for line_id, overlap in overlaps.items()
            ):
                removed.append(line_no)
            for word in words:
                inverted_index[word].append(len(set_sizes))
            set_sizes.append(len(words))
        result[doc_id] = removed, "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
    return result


@pytest.mark.parametrize("depth", [1, 8, 9, 33, 200])
@pytest.mark.parametrize("letters", [b"\0", b"\0\xff", b"abc"])
def test_bucket_pointers_order_suffixes_lexicographically(depth, letters):
    rng = random.Random(depth)
    block = bytes(rng.choices(letters, k=260))
    data = block + bytes(rng.choices(letters, k=300)) + block + block[:205]
    windows = [data[pos : pos + depth] for pos in range(len(data) - depth + 1)]
    ranks = {window: rank for rank, window in enumerate(sorted(set(windows)))}
    pointers = bucket_pointers(np.frombuffer(data, np.uint8), depth)[: len(windows)]
    assert np.unique(pointers, return_inverse=True)[1].tolist() == [
        ranks[window] for window in windows
    ]


@pytest.mark.parametrize("width, bucket_rows", [(200, 1000), (200, 3), (7, 1000)])
def test_substring_dedup_handles_edge_cases_and_skewed_buckets(
    spark, width, bucket_rows
):
    passage = generate_text(20, 70)
    digits = "".join(map(str, range(1000, 1200)))
    extra_texts = {
        100 + i: f"{generate_text(i + 30, 40)} {passage} {generate_text(i + 60, 40)}"
        for i in range(20)
    }
    extra_texts |= {
        10: f"<{digits[:200]}>",
        11: f"[{digits[:200]}]",
        12: f"<{digits[200:399]}>",
        13: f"[{digits[200:399]}]",
    }
    extra_texts |= {
        14: "ab" * 101,
        15: "c" * 200,
        16: digits[400:500],
        17: digits[500:600],
        18: digits[400:600],
    }
    rows = collect_by_doc_id(
        remove_repeated_strings(
            make_edge_case_corpus(spark, extra_texts), width, bucket_rows
        )
    )
    expected = brute_force_remove_repeated_windows(EDGE_CASE_TEXTS | extra_texts, width)
    assert {doc_id: (row.removed, row.text) for doc_id, row in rows.items()} == expected
    if width == 200:
        assert [rows[doc_id].n_removed for doc_id in (4, 10, 12, 14, 15, 18)] == [
            0,
            200,
            0,
            202,
            0,
            0,
        ]


def test_substring_dedup_query_matches_brute_force(spark, data_dir):
    texts = read_texts(data_dir)
    expected = [
        (
            doc_id,
            size := len(texts[doc_id].encode()),
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, (spans, remaining) in brute_force_remove_repeated_windows(
            texts, 200
        ).items()
    ]
    assert sorted(queries.substring_dedup_results(spark, data_dir).collect()) == sorted(
        expected
    )


def test_unit_dedup_keeps_first_occurrence_and_reports_original_offsets(spark):
    line = "Ünïque words that make a long line"
    sentence = "This sentence was pasted into two lines. "
    extra_texts = {
        20: f"ok\n{line}\n{line}",
        21: f"😀\n  {line.upper().replace(' ', '\t ')}\r\nok",
        22: f"One start. {sentence}One end.",
        23: f"Another start. {sentence}Another end.",
    }
    rows = collect_by_doc_id(
        remove_repeated_units(make_edge_case_corpus(spark, extra_texts))
    )
    edited = {
        7: "",
        20: f"ok\n{line}\n",
        21: "😀\nok",
        23: "Another start. Another end.",
    }
    assert {
        doc_id: row.text for doc_id, row in rows.items()
    } == EDGE_CASE_TEXTS | extra_texts | edited
    assert rows[21].removed == [(2, len(extra_texts[21]) - 2)]
    assert (rows[23].length, rows[23].n_removed) == (
        len(extra_texts[23]),
        len(sentence),
    )


def test_short_units_are_removed_only_within_longer_duplicates(spark):
    passage = "Yes. No. This sentence is long enough to count alone. So it is. "
    menu = "Home\nNews\nAbout us\nContact\nSign in\nHelp\n"
    texts = {
        1: f"First. {passage}One.\n{menu}a",
        2: f"Second. {passage}Two.\n{menu}b",
        3: "Third. Yes. No. Three. So it is.\nHome\nNews\nc",
    }
    rows = collect_by_doc_id(remove_repeated_units(make_corpus(spark, texts)))
    assert {doc_id: row.text for doc_id, row in rows.items()} == texts | {
        2: "Second. Two.\nb"
    }


def test_frequent_short_lines_are_removed_regardless_of_context(spark):
    def make_text(seed: int, line: str) -> str:
        return f"{generate_text(seed, 20)}\n{line}{generate_text(seed + 100, 20)}"

    texts = {
        doc_id: make_text(doc_id, "Share this\n" if doc_id < 7 else "Yes.\n")
        for doc_id in range(13)
    }
    rows = collect_by_doc_id(remove_repeated_units(make_corpus(spark, texts)))
    edited = {doc_id: make_text(doc_id, "") for doc_id in range(1, 7)}
    assert {doc_id: row.text for doc_id, row in rows.items()} == texts | edited


@pytest.mark.parametrize(
    "min_chars, min_copies", [(1, 500), (6, 500), (13, 500), (13, 96)]
)
def test_removes_duplicate_line_runs_meeting_length_or_frequency_threshold(
    spark, min_chars, min_copies
):
    rng = random.Random(min_chars)
    first_occurrence_ends = {}
    expected = {}
    lines_by_doc = {
        doc_id: rng.choices(["a", "bb", "c d", "e" * 6, "f" * 13], k=12)
        for doc_id in range(40)
    }
    line_counts = Counter(line for lines in lines_by_doc.values() for line in lines)
    for doc_id, lines in lines_by_doc.items():
        duplicate_indices = set()
        for start, stop in combinations(range(len(lines) + 1), 2):
            run = " ".join(lines[start:stop])
            meets_threshold = len(run) >= min_chars or line_counts[run] >= min_copies
            if meets_threshold and first_occurrence_ends.setdefault(
                run, (doc_id, stop)
            ) <= (doc_id, start):
                duplicate_indices.update(range(start, stop))
        expected[doc_id] = "".join(
            f"{line}\n"
            for line_no, line in enumerate(lines)
            if line_no not in duplicate_indices
        )
    docs_df = make_corpus(
        spark,
        {doc_id: "\n".join([*lines, ""]) for doc_id, lines in lines_by_doc.items()},
    )
    rows = collect_by_doc_id(
        remove_repeated_units(docs_df, min_chars=min_chars, min_copies=min_copies)
    )
    assert {doc_id: row.text for doc_id, row in rows.items()} == expected


def test_rank_determines_which_duplicate_paragraph_is_kept(spark):
    first = generate_text(1, 10)
    second = generate_text(2, 10)
    texts = {
        1: f"{first}\n{second}\n \nend",
        2: f"intro\n\n{first} {second}",
        3: f"{first}\n\n{second}",
    }
    duplicates_df = find_duplicate_units(
        make_corpus(spark, texts), "paragraph", sentences=False, rank=-F.col("doc_id")
    )
    assert duplicates_df.collect() == [(1, 0, len(texts[1]) - 3, 2, 7)]


def test_passage_dedup_query_removes_previously_seen_text(spark, data_dir):
    texts = read_texts(data_dir)
    rows = collect_by_doc_id(queries.passage_dedup_results(spark, data_dir))
    seen_text = ""
    assert rows.keys() == texts.keys()
    seen_lines = set()
    line_counts = Counter(
        " ".join(line.casefold().split())
        for text in texts.values()
        for line in text.split("\n")
    )
    for doc_id in sorted(texts):
        text, removed_spans, pos, boilerplate_spans = (
            texts[doc_id],
            rows[doc_id].removed,
            0,
            {},
        )
        for line in text.split("\n"):
            normalized = " ".join(line.casefold().split())
            if (
                0 < len(normalized) < 30
                and line_counts[normalized] >= 7
                and normalized in seen_lines
            ):
                boilerplate_spans[pos] = pos + len(line) + 1
            if (
                pos in boilerplate_spans
                or len(normalized) >= 32
                and normalized in seen_lines
            ):
                assert any(
                    start <= pos and pos + len(line) <= end
                    for start, end in removed_spans
                )
            seen_lines.add(normalized)
            pos += len(line) + 1
        for start, end in removed_spans:
            while start in boilerplate_spans:
                start = boilerplate_spans[start]
            prefix = " ".join(text[start:end].casefold().split())[:30]
            assert prefix in seen_text or prefix in " ".join(
                text[:start].casefold().split()
            )
        seen_text += " ".join(text.casefold().split())


@pytest.mark.parametrize(
    "threshold, block_rows", [("0.8", 1000), ("0.8", 4), ("0.5", 16), ("1", 1000)]
)
def test_line_dedup_handles_edge_cases_and_frequent_words(
    spark, monkeypatch, threshold, block_rows
):
    monkeypatch.setattr("salesmill.llm.set_join._LONGEST_LINE_IN_TILE", 180)
    rng = random.Random(0)
    frequent_words = generate_text(9, 14).split()
    originals = [
        generate_text(seed, num_words)
        for seed, num_words in enumerate((4, 9, 10, 30, 400), 1000)
    ]

    def generate_line() -> str:
        if rng.random() < 0.4:
            return " ".join(rng.sample(frequent_words, rng.randint(0, 10)))
        original = rng.choice(originals)
        variant = replace_words(
            original, rng.randint(0, 1 + original.count(" ") // 7), rng.getrandbits(32)
        )
        return rng.choice(
            [variant, variant.upper(), f" {variant}\r", variant.partition(" ")[2]]
        )

    extra_texts = {
        100 + i: "\n".join(generate_line() for _ in range(5)) for i in range(120)
    }
    rows = collect_by_doc_id(
        similar_line_report(
            make_edge_case_corpus(spark, extra_texts), float(threshold), block_rows
        )
    )
    expected = brute_force_remove_similar_lines(
        EDGE_CASE_TEXTS | extra_texts, Fraction(threshold)
    )
    assert {
        doc_id: (row.removed_lines, row.text) for doc_id, row in rows.items()
    } == expected


@pytest.mark.parametrize("threshold", ["0.8", "0.3"])
def test_similar_lines_of_frequent_words_have_bounded_overlapping_prefixes(
    spark, threshold
):
    threshold = Fraction(threshold)
    rng = random.Random(1)
    texts = {}
    for union_size in [*range(1, 400), 5000]:
        words = [f"w{word_id}" for word_id in rng.sample(range(10**6), union_size)]
        overlap = math.ceil(threshold * union_size)
        num_left_only = rng.randint(0, union_size - overlap)
        texts |= {
            union_size: " ".join(words[: num_left_only + overlap]),
            -union_size: " ".join(words[num_left_only:]),
        }
    rows = collect_by_doc_id(
        word_sets(
            make_corpus(spark, texts),
            np.full(64, 255, np.uint8),
            threshold,
            frequent_count=2,
        )
    )
    for doc_id, row in rows.items():
        assert {key >> 32 for key in row.prefix} & {
            key >> 32 for key in rows[-doc_id].prefix
        }
    assert len(rows[5000].prefix) < 20 * rows[5000].size


@pytest.mark.parametrize("tasks_per_sum", [1, 2, 1024])
def test_word_counts_are_independent_of_task_grouping(
    spark, monkeypatch, set_conf, tasks_per_sum
):
    monkeypatch.setattr("salesmill.llm.word_sets._TASKS_PER_SUM", tasks_per_sum)
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    docs_df = make_corpus(
        spark, dict.fromkeys(range(16), "often Often\nseldom") | {16: "once"}
    )
    levels = frequency_levels(docs_df, slots=2**12)
    assert sorted(2 ** (levels[levels > 0] / 6)) == [16, 32]


def test_line_dedup_query_matches_brute_force(spark, data_dir):
    rows = collect_by_doc_id(queries.line_dedup_results(spark, data_dir))
    expected = brute_force_remove_similar_lines(read_texts(data_dir), Fraction(4, 5))
    assert {
        doc_id: (row.removed_lines, row.text) for doc_id, row in rows.items()
    } == expected


@pytest.mark.parametrize(
    "operator", [remove_repeated_strings, remove_repeated_units, similar_line_report]
)
def test_empty_corpus_returns_no_rows(spark, operator):
    assert operator(make_corpus(spark, {})).collect() == []
