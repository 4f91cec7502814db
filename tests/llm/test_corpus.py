"""Tests for excluding documents by ID."""

from __future__ import annotations

import pytest

from salesmill.llm.corpus import exclude_documents
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_edge_case_corpus,
    get_physical_plan,
)


@pytest.fixture(params=[True, False], ids=["few_ids", "too_many_ids"])
def ids_fit(request, monkeypatch, set_conf) -> bool:
    set_conf("spark.sql.autoBroadcastJoinThreshold", 1)
    if not request.param:
        monkeypatch.setattr("salesmill.operators.lookup.BROADCAST_BYTES", 1)
    return request.param


def test_exclude_documents_preserves_schema_and_remaining_rows(spark, ids_fit):
    docs = make_edge_case_corpus(spark)
    filtered_df = exclude_documents(docs, spark.range(2, 5).toDF("doc_id"))
    assert filtered_df.dtypes == docs.dtypes
    assert collect_by_doc_id(filtered_df).keys() == EDGE_CASE_TEXTS.keys() - {2, 3, 4}


def test_exclude_documents_shuffles_only_when_ids_exceed_broadcast_limit(
    spark, ids_fit
):
    docs = spark.range(100).selectExpr("id AS doc_id", "string(id) AS text")
    plan = get_physical_plan(exclude_documents(docs, spark.range(10).toDF("doc_id")))
    assert ("BroadcastExchange" in plan, "Exchange hashpartitioning" in plan) == (
        ids_fit,
        not ids_fit,
    )
