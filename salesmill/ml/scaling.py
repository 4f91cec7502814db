"""Standardise numeric columns to mean 0 and population standard deviation 1.

Spark ML's scaler divides by the sample standard deviation and cannot skip nulls per column.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maps each scaled column to its source column in Gold.
SCALED_COLUMNS = {
    "quantity_z": "quantity",
    "unit_price_z": "unit_price",
    "unit_cost_z": "unit_cost",
    "sale_amount_z": "sale_amount",
    "cost_amount_z": "cost_amount",
    "margin_z": "sale_margin",
}


class ColumnScale(NamedTuple):
    """Standardisation parameters for one column."""

    source: str
    mean: float
    deviation: float


@dataclass(frozen=True)
class Scaler:
    """A fitted standard scaler, with its parameters keyed by output column name."""

    scales: Mapping[str, ColumnScale]

    @classmethod
    def fit(cls, df: DataFrame, columns: Mapping[str, str] = SCALED_COLUMNS) -> Scaler:
        """Fit all columns in one pass. A constant column gets standard deviation 1, so that it scales to exactly 0."""
        stats_df = df.selectExpr(
            *(f"double({source}) AS {name}" for name, source in columns.items())
        ).selectExpr(
            *(
                f"if(min({name}) < max({name}), array(avg({name}), stddev_pop({name})), array(nvl(min({name}), 0), 1))"
                for name in columns
            )
        )
        return cls(
            {
                name: ColumnScale(columns[name], *stats)
                for name, stats in zip(columns, stats_df.first())
            }
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the scaled columns, preserving nulls."""
        return df.withColumns(
            {
                name: (F.col(scale.source).cast("double") - scale.mean)
                / scale.deviation
                for name, scale in self.scales.items()
            }
        )
