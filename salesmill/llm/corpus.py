"""Shared helpers for corpus operators: edge-case handling and materialisation of intermediate results.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text`` column. Every operator follows the *corpus rules*:

* Null text is treated as empty, and text is never truncated.
* Rows with a null ``doc_id`` cannot be referenced and are dropped.
* Rows are deduplicated by ``doc_id``. If their texts differ, the lexicographically greatest is kept.
* Other columns are ignored, so they may have any names and contain nulls.
* An empty corpus produces an empty result with the usual schema.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmill.operators.lookup import Lookup
from salesmill.session import checkpoint, make_scratch_path, settings
from salesmill.sources.inputs import table_path

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus from ``data_dir``. A single-file corpus is repartitioned across all cores and checkpointed."""
    docs = read_table(spark, data_dir, "documents")
    if len(docs.inputFiles()) > 1:
        return docs
    return checkpoint_and_cleanup(
        docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    )


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Keep one full row per non-null ``doc_id``, following the corpus rules. Text is shuffled only if ids repeat."""
    valid_df = docs.filter(F.col("doc_id").isNotNull())
    if valid_df.groupBy("doc_id").count().filter("count > 1").count() == 0:
        return valid_df
    row = F.struct("*")
    max_row = F.max_by(row, F.struct("text", F.to_json(row)))
    return valid_df.groupBy("doc_id").agg(max_row.alias("row")).select("row.*")


def exclude_documents(docs: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Anti-join the documents with the distinct ``excluded_ids`` on ``doc_id``, preserving all columns.

    The size of the id table is checked first, and the join shuffles text only if it is too large to broadcast.
    """
    lookup = Lookup(excluded_ids, ["doc_id"])
    lookup_df = F.broadcast(lookup.table) if lookup.is_small else lookup.table
    return deduplicate_by_doc_id(docs).join(lookup_df, "doc_id", "left_anti")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select a non-null ``doc_id`` and ``text`` for each document, following the corpus rules."""
    return deduplicate_by_doc_id(
        docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def checkpoint_and_cleanup(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and immediately delete its upstream shuffle files to limit peak disk usage in long jobs.

    Checkpoint a per-key aggregate before joining it back to its source rows. Both sides then get a shuffle dedicated
    to that join, which lets adaptive query execution split a skewed key across many tasks.
    """
    with settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return checkpoint(df.select("*"))


def materialize_as_parquet(df: DataFrame, label: str) -> DataFrame:
    """Materialise ``df`` as Parquet in shared scratch space: smaller than a checkpoint, and allows column pruning."""
    path = make_scratch_path(df.sparkSession, label)
    df.write.option("parquet.compression.codec.zstd.level", 1).parquet(
        path, compression="zstd"
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` uses it inside a lambda."""
    return F.transform(F.array(value), body)[0]
