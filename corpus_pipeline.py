"""Five-stage pipeline that turns a raw corpus into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents``,
``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns, regardless of their names.

All stages handle edge cases by the corpus rules in ``salesmill.llm.corpus``: null text is treated as empty, text is
never truncated, null ``doc_id`` rows are dropped, duplicate ids count once, and empty input produces empty output.

Run with ``spark-submit corpus_pipeline.py TABLES OUTPUT``. Resubmitting the job resumes an interrupted run.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmill.llm.corpus import read_documents, read_table
from salesmill.llm.decontamination import drop_contaminated
from salesmill.llm.line_dedup import drop_similar_lines
from salesmill.llm.packing import SequencePacker
from salesmill.llm.queries import (
    PACKING_END_ID,
    PACKING_TOKENIZER,
    train_quality_model,
    get_tokenizer_path,
)
from salesmill.llm.simhash import drop_near_duplicates
from salesmill.llm.stages import run_stages
from salesmill.session import build_session, make_scratch_path


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the basic rules and the quality model. Null and empty texts are dropped."""
    return train_quality_model(docs, sf_dir).keep(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines and recompute ``n_chars``. Duplicate documents remain with empty text."""
    deduped_df = drop_similar_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster. Texts without words form one cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain text from a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each chunk's token ids, checksum and sequence position. Null or empty text yields only the end token."""
    chunks_df = SequencePacker().pack(
        docs, get_tokenizer_path(PACKING_TOKENIZER), PACKING_END_ID
    )
    return chunks_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Each stage's output is written as Parquet and read back by the next stage.

    Output is written to ``output_dir``, skipping completed stages. It defaults to a new shared scratch directory.
    """
    return run_stages(
        spark, STAGES, sf_dir, output_dir or make_scratch_path(spark, "corpus")
    )


def main() -> None:
    """Run the pipeline on the directories given on the command line, logging each stage's output row count."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and pack a text corpus."
    )
    parser.add_argument(
        "tables", help="folder of the Parquet tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="folder for the result of each stage, which progress.json lists"
    )
    args = parser.parse_args()
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("salesmill").setLevel(logging.INFO)
    run(build_session(), args.tables, args.output)


if __name__ == "__main__":
    main()
