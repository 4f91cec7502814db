"""Tests for interrupting and resuming a multi-stage pipeline."""

from __future__ import annotations

import json

import pytest

from salesmill.llm.stages import INPUT_TABLES, RunConflictError, Stage, run_stages
from tests.llm.samples import collect_by_doc_id, make_corpus


def keeping(condition: str) -> Stage:
    return lambda spark, docs_df, data_dir: docs_df.filter(condition)


EVEN, HIGH, FAILING = map(
    keeping, ("doc_id % 2 = 0", "doc_id > 2", "raise_error('made to fail') IS NULL")
)


@pytest.fixture
def folders(spark, tmp_path) -> tuple[str, str]:
    for table in INPUT_TABLES:
        make_corpus(spark, dict.fromkeys(range(1, 7), "text")).write.parquet(
            f"{tmp_path}/tables/{table}.parquet"
        )
    return f"{tmp_path}/tables", f"{tmp_path}/output"


def test_run_resumes_after_last_completed_stage(spark, folders, tmp_path):
    with pytest.raises(Exception, match="made to fail"):
        run_stages(spark, [("even", EVEN), ("high", FAILING)], *folders)
    for last_stage in (HIGH, FAILING):
        assert collect_by_doc_id(
            run_stages(spark, [("even", FAILING), ("high", last_stage)], *folders)
        ).keys() == {4, 6}
    progress = json.loads((tmp_path / "output" / "progress.json").read_text())
    assert [(stage["name"], stage["rows"]) for stage in progress["stages"]] == [
        ("even", 3),
        ("high", 2),
    ]


@pytest.mark.parametrize("table", INPUT_TABLES)
def test_resume_fails_when_input_files_change(spark, folders, table):
    run_stages(spark, [("even", EVEN)], *folders)
    make_corpus(spark, {8: "text"}).write.mode("append").parquet(
        f"{folders[0]}/{table}.parquet"
    )
    with pytest.raises(RunConflictError, match="other files"):
        run_stages(spark, [("even", EVEN)], *folders)


def test_resume_fails_when_stages_change(spark, folders):
    run_stages(spark, [("even", EVEN)], *folders)
    with pytest.raises(RunConflictError, match="other stages"):
        run_stages(spark, [("high", HIGH), ("even", EVEN)], *folders)


def test_handles_empty_stage_output(spark, folders):
    result_df = run_stages(
        spark, [("none", keeping("false")), ("even", EVEN)], *folders
    )
    assert (result_df.columns, result_df.collect()) == (["doc_id", "text"], [])
