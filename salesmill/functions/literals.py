"""Build Spark literals from small Python values."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def typed_literal(value: list, data_type: str) -> Column:
    """Convert a possibly nested list to a single literal. ``lit`` would call into the JVM for every element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows. Unlike ``createDataFrame``, this does not start a Python worker."""
    return spark.range(0, 1, 1, 1).select(
        F.inline(typed_literal(list(rows), f"array<struct<{schema}>>"))
    )
