"""Backtests must see nothing of the months that they are tested on."""

from __future__ import annotations

import math
import os
from collections import defaultdict
from statistics import median

import pytest
from pyspark.sql import functions as F

from merchrank.plans import backtests
from merchrank.plans.project import Project
from merchrank.sources.schemas import RAW_TABLES


@pytest.fixture(scope="module")
def changed_dir(spark, mid_dir, tmp_path_factory):
    """The same tables with each order and label after May 2022 changed.  Orders
    up to the floor of 1 stay, since a larger amount would make them count."""
    base = str(tmp_path_factory.mktemp("changed"))
    for name in RAW_TABLES:
        path = f"{base}/{name}.parquet"
        if name in ("purchases", "merchant_fraud", "consumer_fraud"):
            value = "dollar_value" if name == "purchases" else "fraud_probability"
            later = (F.col("order_datetime") > "2022-05-31") & (F.col(value) > 1)
            more = F.when(later, F.col(value) * (3 if name == "purchases" else 0.5)).otherwise(F.col(value))
            spark.read.parquet(f"{mid_dir}/{name}.parquet").withColumn(value, more).write.parquet(path)
        else:
            os.symlink(f"{mid_dir}/{name}.parquet", path)
    return base


def test_ranking_of_the_past(spark, mid_dir, changed_dir):
    rows = {r.merchant_abn: r for r in backtests.backtest_ranking(spark, mid_dir).collect()}
    again = {r.merchant_abn: r for r in backtests.backtest_ranking(spark, changed_dir).collect()}
    assert rows and rows.keys() == again.keys()
    for key, row in rows.items():
        assert again[key].segment_rank == row.segment_rank
        assert math.isclose(again[key].actual_commission, 3 * row.actual_commission, rel_tol=1e-9)

    earned = defaultdict(float)
    orders = Project(spark, mid_dir).enriched.where(F.col("order_datetime") > "2022-05-31")
    for r in orders.select("merchant_abn", "dollar_value", "take_rate").collect():
        earned[r.merchant_abn] += r.dollar_value * r.take_rate / 100
    segments = defaultdict(list)
    for row in rows.values():
        assert math.isclose(row.actual_commission, earned[row.merchant_abn], rel_tol=1e-9)
        segments[row.segments].append(row)
    for group in segments.values():
        group.sort(key=lambda r: (-r.actual_commission, r.merchant_abn))
        assert [r.actual_rank for r in group] == list(range(1, len(group) + 1))
        assert sorted(r.segment_rank for r in group) == list(range(1, len(group) + 1))


def test_forecasts_of_the_past(spark, mid_dir, changed_dir):
    rows = {(r.merchant_abn, r.step): r
            for r in backtests.backtest_revenue_forecasts(spark, mid_dir).collect()}
    again = {(r.merchant_abn, r.step): r
             for r in backtests.backtest_revenue_forecasts(spark, changed_dir).collect()}
    merchants = {r.merchant_abn for r in Project(spark, mid_dir).complete.collect()}
    assert rows.keys() == again.keys() == {(m, step) for m in merchants for step in (1, 2, 3)}
    for key, row in rows.items():
        assert row.period == f"2022-0{5 + row.step}"
        assert math.isclose(row.growth_error,
                            abs(row.growth_forecast - row.actual_revenue) / row.actual_revenue)
        assert math.isclose(again[key].growth_forecast, row.growth_forecast)
        assert math.isclose(again[key].model_forecast, row.model_forecast, rel_tol=1e-6)
    for step in (1, 2, 3):
        assert median(r.model_error for (_, s), r in rows.items() if s == step) < 0.5
