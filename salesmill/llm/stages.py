"""Run a corpus through a pipeline of stages, resuming an interrupted run after its last completed stage.

Each stage attempt writes to its own Parquet directory, which is committed once ``progress.json`` lists it. Stage output
is never overwritten or deleted, so output from failed attempts is never read and can be cleaned up at any time.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmill.llm.corpus import read_documents, read_table
from salesmill.sources.files import JsonStateFile

log = logging.getLogger(__name__)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

INPUT_TABLES = ("documents", "labels", "benchmark")


class RunConflictError(ValueError):
    """Raised when the output directory contains a run with different input files or stages."""


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output_dir: str,
) -> DataFrame:
    """Run the stages not yet completed in ``output_dir``, each on the persisted output of the previous stage.

    Returns the persisted output of the last stage. Raises ``RunConflictError`` if the ``INPUT_TABLES`` files have
    changed since the run started, or if the completed stages are not a prefix of ``stages``.
    """
    output_dir = output_dir.rstrip("/")
    state_file = JsonStateFile(spark, f"{output_dir}/progress.json")
    input_fingerprint = _fingerprint_inputs(spark, data_dir)
    progress = state_file.read() or {"inputs": input_fingerprint, "stages": []}
    completed = progress["stages"]
    if progress["inputs"] != input_fingerprint:
        raise RunConflictError(
            f"{output_dir} holds a run over other files than those now in {data_dir}."
        )
    if [entry["name"] for entry in completed] != [
        name for name, _ in stages[: len(completed)]
    ]:
        raise RunConflictError(f"{output_dir} holds a run of other stages.")

    docs = (
        spark.read.parquet(f"{output_dir}/{completed[-1]['folder']}")
        if completed
        else read_documents(spark, data_dir)
    )
    for name, stage in stages[len(completed) :]:
        attempt_dir = f"{name}-{uuid.uuid4().hex}"
        stage(spark, docs, data_dir).write.parquet(f"{output_dir}/{attempt_dir}")
        docs = spark.read.parquet(f"{output_dir}/{attempt_dir}")
        completed.append({"name": name, "folder": attempt_dir, "rows": docs.count()})
        state_file.write(progress)
        log.info("%(name)s: %(rows)d rows in %(folder)s", completed[-1])
    return docs


def _fingerprint_inputs(spark: SparkSession, data_dir: str) -> int | None:
    """Hash the paths, sizes and modification times of the input files without reading any data columns."""

    def hash_file_metadata(table: DataFrame) -> DataFrame:
        metadata = table.metadataColumn("_metadata")
        return table.select(
            F.xxhash64(
                metadata.file_path, metadata.file_size, metadata.file_modification_time
            ).alias("file")
        )

    file_hashes = (
        hash_file_metadata(read_table(spark, data_dir, table_name))
        for table_name in INPUT_TABLES
    )
    return (
        reduce(DataFrame.union, file_hashes)
        .distinct()
        .agg(F.bit_xor("file"))
        .first()[0]
    )
