"""Codegen performance helpers for large expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column) -> Column:
    """Repeat ``value`` so that subexpression elimination evaluates it once per row in its own generated method.

    Otherwise the expressions for all columns are inlined into one method that is too large for the JVM to compile.
    """
    return F.coalesce(value, value)
