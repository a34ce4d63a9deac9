"""Per-merchant and per-level sales and commission figures.

Money is summed exactly (integer cents, and cents times micro-percent for
commission) and converted to double once, so totals do not depend on the
order in which partial sums meet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from merchrank.functions.numeric import WIDE_INT, cents, money
from merchrank.operators.ranking import top_k_per_group


def exact_revenue() -> Column:
    """Exact sum of dollar_value, as a double."""
    return (F.sum(cents("dollar_value")).cast("double") / F.lit(100.0))


def exact_commission(amount: str = "dollar_value", rate: str = "take_rate") -> Column:
    """Exact sum of ``amount * rate / 100``, as a double."""
    micros = (F.col(rate).cast("decimal(20,6)") * F.lit(1000000)).cast(WIDE_INT)
    return F.sum(cents(amount) * micros).cast("double") / F.lit(1e10)


def merchant_sales(enriched: DataFrame) -> DataFrame:
    """Total revenue, average order value and order count per merchant."""
    agg = enriched.groupBy("merchant_abn").agg(
        exact_revenue().alias("total_revenue"),
        F.count(F.lit(1)).alias("total_orders"))
    return agg.select("merchant_abn", "total_revenue",
                      (F.col("total_revenue") / F.col("total_orders"))
                      .alias("average_order_value"), "total_orders")


def merchant_profitability(enriched: DataFrame) -> DataFrame:
    """Commission, sales figures and mean known fraud probabilities per
    merchant; each order counts once.

    Orders are first added up by merchant, name and take rate.  Grouped by
    merchant alone, they would have to be sorted, as a text maximum can't be
    kept in a hash aggregate.
    """
    labels = ["consumer_fp", "merchant_fp"]
    sums = enriched.groupBy("merchant_abn", "name", "take_rate").agg(
        F.sum(money("dollar_value")).alias("dollar_value"),
        F.count(F.lit(1)).alias("orders"),
        *[F.sum(c).alias(c) for c in labels],
        *[F.count(c).alias(f"{c}_known") for c in labels])
    agg = sums.groupBy("merchant_abn").agg(
        F.max("name").alias("name"),
        exact_commission().alias("total_commission"),
        exact_revenue().alias("total_revenue"),
        F.sum("orders").alias("total_orders"),
        *[F.try_divide(F.sum(c), F.sum(f"{c}_known")).alias(f"avg_{c}") for c in labels])
    return agg.select("merchant_abn", "name", "total_commission", "total_revenue",
                      (F.col("total_revenue") / F.col("total_orders"))
                      .alias("average_order_value"),
                      "total_orders", "avg_consumer_fp", "avg_merchant_fp")


def level_summary(enriched: DataFrame) -> DataFrame:
    """Commission, order count and mean merchant fraud probability per
    revenue level."""
    return enriched.groupBy("revenue_level").agg(
        exact_commission().alias("total_commission"),
        F.count(F.lit(1)).alias("num_orders"),
        F.avg("merchant_fp").alias("avg_merchant_fp"))


def top_share_by_level(profitability: DataFrame, merchants: DataFrame,
                       k: int = 15) -> DataFrame:
    """Per revenue level, the ``k`` merchants with the most revenue (ties to
    the smaller merchant number) and each one's share of those ``k``."""
    levels = merchants.select("merchant_abn", "revenue_level")
    rows = profitability.select("merchant_abn", "name", "total_revenue").join(
        levels, "merchant_abn")
    top = top_k_per_group(rows, ["revenue_level"],
                          [F.col("total_revenue").desc(), "merchant_abn"], k)
    share = F.col("total_revenue") / F.sum("total_revenue").over(
        Window.partitionBy("revenue_level"))
    return top.select("revenue_level", "rank_no", "merchant_abn", "name",
                      "total_revenue", share.alias("share"))
