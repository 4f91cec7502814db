"""Tests for feature scaling, encoding and the stratified split."""

from __future__ import annotations

from pyspark.sql import functions as F
from salesmill.ml.scaling import Scaler
from salesmill.operators.parsing import as_gold
from salesmill.queries import models
from salesmill.sources.inputs import read_ledger
from tests import samples
from tests.comparison import assert_same_rows


def test_scaler_uses_population_stddev_per_column(spark):
    sales = (
        {"quantity": quantity, "unit_price": "0.10", "unit_cost": None}
        for quantity in (1, 2, 3, None)
    )
    gold_df = as_gold(samples.make_ledger_df(spark, *sales)).repartition(3)
    scaled_df = (
        Scaler.fit(gold_df)
        .transform(gold_df)
        .select("quantity_z", "unit_price_z", "unit_cost_z")
    )
    assert_same_rows(
        scaled_df, [(z, 0.0, None) for z in (-(1.5**0.5), 0.0, 1.5**0.5, None)]
    )


def test_stratified_split_is_independent_of_sale_date(spark, data_dir):
    sales_df = read_ledger(spark, data_dir)
    split_df = models.stratified_split(spark, data_dir)
    assert_same_rows(
        split_df.drop("split"), sales_df.select("sale_id", "customer_type").dropna()
    )
    by_quarter = as_gold(sales_df).join(split_df, "sale_id").groupBy("year", "quarter")
    assert all(
        0.15 < row[-1] < 0.25
        for row in by_quarter.agg(F.expr("avg(int(split = 'test'))")).collect()
    )
