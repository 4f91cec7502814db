"""Tests for the corpus pipeline: individual stages on edge-case rows, and an end-to-end run."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_corpus,
    make_edge_case_corpus,
    generate_text,
)
from tests.llm.token_lists import WORD_BPE, assert_contiguous_packing, tokenize_texts

FOOTER = generate_text(1, 12)
ITEM = generate_text(2, 30)


@pytest.fixture(scope="module")
def texts() -> dict[int, str]:
    clean_texts = {
        doc_id: f"{generate_text(doc_id, 300)}\n{FOOTER}" for doc_id in range(10, 40)
    }
    words = generate_text(10, 300).split()
    return clean_texts | {
        50: " $$$ ".join(generate_text(50, 200).split()),
        51: "too short",
        52: clean_texts[11],
        53: "\n".join(
            " ".join(words[start : start + 20]) for start in range(0, 300, 20)
        )
        + f" {FOOTER}",
        54: f"{generate_text(54, 100)} {ITEM}",
        55: clean_texts[12],
    }


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, texts) -> str:
    path = tmp_path_factory.mktemp("corpus")
    make_corpus(spark, texts).withColumn("n_chars", F.length("text")).write.parquet(
        f"{path}/documents.parquet"
    )
    labels_df = spark.range(4, 30).selectExpr(
        "id AS doc_id", "1 AS quality", "int(NULL) AS toxic"
    )
    labels_df.write.parquet(f"{path}/labels.parquet")
    make_corpus(spark, {0: ITEM, 1: EDGE_CASE_TEXTS[5]}).toDF(
        "item_id", "text"
    ).write.parquet(f"{path}/benchmark.parquet")
    return str(path)


@pytest.mark.parametrize(
    "stage, dropped, edited",
    [
        ("quality_rules", {1, 2, 3, -8, 9}, {}),
        ("line_dedup", set(), {7: ""}),
        ("simhash_near_dedup", {2, 3, 7}, {}),
        ("benchmark_decontamination", {5}, {}),
    ],
)
def test_filter_stage_handles_edge_case_rows_and_preserves_schema(
    spark, folder, stage, dropped, edited
):
    docs = make_edge_case_corpus(spark)
    filtered_df = dict(corpus_pipeline.STAGES)[stage](spark, docs, folder)
    assert filtered_df.dtypes == docs.dtypes
    expected = {
        doc_id: text
        for doc_id, text in EDGE_CASE_TEXTS.items()
        if doc_id not in dropped
    } | edited
    assert {
        doc_id: row.text or "" for doc_id, row in collect_by_doc_id(filtered_df).items()
    } == expected


def test_decontamination_detects_partial_quote_after_line_dedup(spark, tmp_path):
    first_line = generate_text(60, 9)
    middle_line = generate_text(61, 25)
    last_line = generate_text(62, 4)
    item = f"{first_line}\n{middle_line}\n{last_line}"
    make_corpus(spark, {0: item}).toDF("item_id", "text").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    contaminated_texts = {
        doc_id: f"{generate_text(doc_id, 50)} {item} {generate_text(doc_id + 10, 50)}"
        for doc_id in (1, 2)
    }
    deduplicated_df = corpus_pipeline.deduplicate_lines(
        spark,
        make_corpus(spark, contaminated_texts | {3: generate_text(3, 50)}),
        str(tmp_path),
    )
    assert f"{first_line}\n{last_line}" in collect_by_doc_id(deduplicated_df)[2].text
    assert collect_by_doc_id(
        corpus_pipeline.decontaminate(spark, deduplicated_df, str(tmp_path))
    ).keys() == {3}


def test_pack_stage_handles_edge_case_rows(spark, folder):
    pieces = corpus_pipeline.pack(spark, make_edge_case_corpus(spark), folder).collect()
    assert {piece.doc_id for piece in pieces} == set(EDGE_CASE_TEXTS)


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES))
def test_stage_returns_no_rows_for_empty_input(spark, folder, stage):
    assert (
        dict(corpus_pipeline.STAGES)[stage](
            spark, make_corpus(spark, {}), folder
        ).collect()
        == []
    )


def test_packed_output_reflects_every_stage(spark, folder, texts):
    pieces = corpus_pipeline.run(spark, folder).collect()
    expected_texts = {
        doc_id: generate_text(doc_id, 300) for doc_id in range(11, 40)
    } | {10: texts[10], 52: ""}
    expected_lengths = {
        doc_id: len(ids)
        for doc_id, ids in tokenize_texts(expected_texts, WORD_BPE, end_id=1).items()
    }
    assert {piece.doc_id: piece.length for piece in pieces} == expected_lengths
    assert_contiguous_packing(pieces, 4096)
