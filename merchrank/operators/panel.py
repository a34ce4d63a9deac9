"""The merchant-by-month panel and the per-merchant statistics built on it.

The panel is the one place where orders are grouped by merchant; everything
after it works on (merchants x months) rows, so a merchant holding a large
share of all orders costs one partial aggregate row per task, not a hot
shuffle partition.  Monthly figures are rounded exactly (see
``functions.numeric``) because the rounded values feed growth and profit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from merchrank.functions.calendar import period
from merchrank.functions.numeric import (
    WIDE_INT,
    cents,
    round_half_away,
    round_half_away_ratio,
)
from merchrank.operators.ranking import exact_percentiles
from merchrank.session import stored

# The fifteen analysis months of the ranking, both ends inclusive.
PANEL_START = "2021-06"
PANEL_END = "2022-08"

PANEL_COLUMNS = ["merchant_abn", "period", "take_rate", "num_orders", "revenue",
                 "revenue_per_order", "avg_merchant_fp", "avg_consumer_fp",
                 "expected_profit", "revenue_lag_1", "revenue_lag_2",
                 "revenue_lag_3", "num_order_lag_1", "num_order_lag_2",
                 "revenue_growth", "revenue_growth_lag_1", "revenue_growth_lag_2"]


def month_count(start: str, end: str) -> int:
    """Number of months from ``start`` to ``end`` ('yyyy-MM'), inclusive."""
    y0, m0 = (int(x) for x in start.split("-"))
    y1, m1 = (int(x) for x in end.split("-"))
    return (y1 - y0) * 12 + (m1 - m0) + 1


def month_list(start: Column, end: Column) -> Column:
    """Every month from ``start`` to ``end`` ('yyyy-MM'), both inclusive."""
    first, last = (F.to_date(F.concat(m, F.lit("-01"))) for m in (start, end))
    return F.transform(F.sequence(first, last, F.expr("interval 1 month")), period)


def monthly_aggregates(enriched: DataFrame) -> DataFrame:
    """Per merchant, month and take rate: orders, exact revenue in cents and
    the mean known fraud probabilities (unrounded)."""
    return (enriched
            .groupBy("merchant_abn", period("order_datetime").alias("period"),
                     "take_rate")
            .agg(F.count(F.lit(1)).alias("num_orders"),
                 F.sum(cents("dollar_value")).alias("revenue_cents"),
                 F.avg("merchant_fp").alias("avg_merchant_fp"),
                 F.avg("consumer_fp").alias("avg_consumer_fp")))


def rounded_panel(monthly: DataFrame) -> DataFrame:
    """Round the monthly figures and add expected profit.

    revenue is exact to the cent; revenue_per_order and expected_profit are
    rounded half away from zero with integer arithmetic; the probability
    means are rounded the same way on their double values.
    """
    rate_micros = (F.col("take_rate").cast("decimal(20,6)") * F.lit(1000000)).cast(WIDE_INT)
    return monthly.select(
        "merchant_abn", "period", "take_rate", "num_orders", "revenue_cents",
        (F.col("revenue_cents").cast("double") / 100.0).alias("revenue"),
        round_half_away_ratio("revenue_cents", F.col("num_orders") * 100, 2)
        .alias("revenue_per_order"),
        round_half_away("avg_merchant_fp", 2).alias("avg_merchant_fp"),
        round_half_away("avg_consumer_fp", 2).alias("avg_consumer_fp"),
        round_half_away_ratio(F.col("revenue_cents") * rate_micros,
                              F.lit(10 ** 10), 2).alias("expected_profit"),
    )


def add_lags_and_growth(panel: DataFrame) -> DataFrame:
    """Row lags of revenue (1 to 3) and orders (1 to 2) over each merchant's
    whole history, and exact rounded growth with its two lags.

    Lags are by row, not by calendar: a month without orders is skipped.
    Each merchant has one row per active month, so its window is small.
    """
    w = Window.partitionBy("merchant_abn").orderBy("period")
    prev_cents = F.lag("revenue_cents", 1).over(w)
    out = panel.select(
        "*",
        *[F.lag("revenue", k).over(w).alias(f"revenue_lag_{k}") for k in (1, 2, 3)],
        *[F.lag("num_orders", k).over(w).alias(f"num_order_lag_{k}") for k in (1, 2)],
        round_half_away_ratio(F.col("revenue_cents") - prev_cents, prev_cents, 2)
        .alias("revenue_growth"),
    )
    return out.select(
        "*",
        F.lag("revenue_growth", 1).over(w).alias("revenue_growth_lag_1"),
        F.lag("revenue_growth", 2).over(w).alias("revenue_growth_lag_2"),
    )


def complete_entities(monthly: DataFrame, start: str = PANEL_START,
                      end: str = PANEL_END, key: str = "merchant_abn") -> DataFrame:
    """Entities with at least one order in every month from ``start`` to
    ``end``; months outside neither help nor hurt.

    Works on the monthly aggregate (one row per entity and active month),
    so it needs no distinct count over orders.
    """
    n = month_count(start, end)
    inside = monthly.where(F.col("period").between(start, end))
    per_entity = inside.groupBy(key).agg(
        F.countDistinct("period").alias("months"),
        F.sum("num_orders").alias("orders"))
    return (per_entity.where(F.col("months") == n)
            .select(key, F.col("months").cast("int").alias("months"),
                    F.col("orders").cast("bigint").alias("orders")))


def monthly_merchant_panel(enriched: DataFrame, start: str = PANEL_START,
                           end: str = PANEL_END) -> DataFrame:
    """The panel cut to complete merchants and the analysis months.

    Lags and growth are computed over all history first, so the first
    analysis month still has its growth.  The monthly figures are stored when
    this is called: both the panel and the test for completeness read them, and
    the orders are read once.
    """
    monthly = stored(monthly_aggregates(enriched), "monthly_orders")
    full = add_lags_and_growth(rounded_panel(monthly))
    complete = complete_entities(monthly, start, end).select("merchant_abn")
    return (full.where(F.col("period").between(start, end))
            .join(complete, "merchant_abn", "left_semi"))


def merchant_panel_metrics(panel: DataFrame, last_period: str = PANEL_END) -> DataFrame:
    """All per-merchant panel statistics in one aggregation.

    avg_growth, std_growth (sample; NULL under two values), avg_num_orders,
    avg_revenue_per_order, revenue_cv (sample stddev over mean of revenue),
    merchant_risk and consumer_risk (monthly means weighted by order count,
    over months with a mean), last_revenue (revenue of ``last_period``) and
    take_rate.
    """
    def weighted(c: str):
        known = F.col(c).isNotNull()
        return F.try_divide(F.sum(F.when(known, F.col(c) * F.col("num_orders"))),
                            F.sum(F.when(known, F.col("num_orders"))))

    return panel.groupBy("merchant_abn").agg(
        F.avg("revenue_growth").alias("avg_growth"),
        F.stddev_samp("revenue_growth").alias("std_growth"),
        F.avg("num_orders").alias("avg_num_orders"),
        F.avg("revenue_per_order").alias("avg_revenue_per_order"),
        F.try_divide(F.stddev_samp("revenue"), F.avg("revenue")).alias("revenue_cv"),
        weighted("avg_merchant_fp").alias("merchant_risk"),
        weighted("avg_consumer_fp").alias("consumer_risk"),
        F.max(F.when(F.col("period") == last_period, F.col("revenue"))).alias("last_revenue"),
        F.max("take_rate").alias("take_rate"),
    )


GROWTH_STATS_COLUMNS = ["merchant_abn", "avg_growth", "std_growth",
                        "avg_num_orders", "avg_revenue_per_order", "revenue_cv"]


def growth_stats(metrics: DataFrame) -> DataFrame:
    return metrics.select(*GROWTH_STATS_COLUMNS)


def weighted_risk(metrics: DataFrame) -> DataFrame:
    return metrics.select("merchant_abn", "merchant_risk", "consumer_risk")


def global_mean_orders(stats: DataFrame) -> DataFrame:
    """One row: number of merchants and the mean of their monthly orders."""
    return stats.agg(F.count(F.lit(1)).alias("merchants"),
                     F.avg("avg_num_orders").alias("global_mean_orders"))


def trim_by_percentile(df: DataFrame, col: str, lo: float = 0.01,
                       hi: float = 0.99) -> DataFrame:
    """Rows whose ``col`` lies between its exact ``lo`` and ``hi``
    percentiles (interpolated), inclusive.  Rows are removed, never clamped;
    NULL values are removed.  The two bounds are scalar subqueries.
    """
    bounds = exact_percentiles(df, col, [lo, hi], names=["lo", "hi"])
    b = bounds.select(F.struct("lo", "hi")).scalar()
    return df.where(F.col(col).between(b.getField("lo"), b.getField("hi")))
