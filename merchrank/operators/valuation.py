"""Forecast, discounted value, risk adjustment and segment rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchrank.functions.numeric import logistic_weight
from merchrank.operators.ranking import numbered

# Monthly discount rate of the cash-flow valuation (applied per month).
DISCOUNT_RATE = 0.055
# Forecast horizon in months.
HORIZON = 3
# Weights of merchant and consumer fraud risk in the combined probability.
MERCHANT_RISK_WEIGHT = 0.65
CONSUMER_RISK_WEIGHT = 0.35


def growth_forecast_dcf(metrics: DataFrame, horizon: int = HORIZON,
                        rate: float = DISCOUNT_RATE) -> DataFrame:
    """Forecast ``horizon`` months as ``last_revenue * (1 + g)^t`` with g the
    mean monthly growth, discount each month at ``rate`` per month and value
    the firm's commission: ``epv = dcf * take_rate / 100``.

    ``metrics`` needs merchant_abn, last_revenue, avg_growth and take_rate.
    """
    g = F.col("avg_growth")
    forecasts = [(F.col("last_revenue") * F.pow(F.lit(1.0) + g, F.lit(float(t))))
                 for t in range(1, horizon + 1)]
    discounted = [f / F.lit((1.0 + rate) ** t) for t, f in enumerate(forecasts, 1)]
    dcf = discounted[0]
    for d in discounted[1:]:
        dcf = dcf + d
    out = metrics.select(
        "merchant_abn", "last_revenue", "avg_growth",
        *[f.alias(f"forecast_{t}") for t, f in enumerate(forecasts, 1)],
        dcf.alias("dcf"),
        (dcf * F.col("take_rate") / F.lit(100.0)).alias("epv"),
    )
    return out


def combined_fraud(merchant_risk: str = "merchant_risk",
                   consumer_risk: str = "consumer_risk",
                   alpha: float = MERCHANT_RISK_WEIGHT,
                   beta: float = CONSUMER_RISK_WEIGHT):
    """Combined fraud probability in percent; a missing side counts as 0."""
    return (F.lit(alpha) * F.coalesce(F.col(merchant_risk), F.lit(0.0))
            + F.lit(beta) * F.coalesce(F.col(consumer_risk), F.lit(0.0)))


def risk_adjusted_value(metrics: DataFrame, global_mean: DataFrame | None = None,
                        alpha: float = MERCHANT_RISK_WEIGHT,
                        beta: float = CONSUMER_RISK_WEIGHT) -> DataFrame:
    """``risk_adjusted_epv = epv * (1 - combined / 100) * volume weight *
    stability weight`` per merchant.

    The volume weight is a logistic of the merchant's mean monthly orders
    around the global mean ``G`` (computed over all complete merchants,
    before any trim; a scalar subquery); the stability weight is
    ``1 / (1 + revenue_cv)``.
    """
    if global_mean is None:
        global_mean = metrics
    g = global_mean.select(F.avg("avg_num_orders")).scalar()
    valued = growth_forecast_dcf(metrics).select("merchant_abn", "epv")
    m = metrics.join(valued, "merchant_abn")
    value = (F.col("epv")
             * (F.lit(1.0) - combined_fraud(alpha=alpha, beta=beta) / F.lit(100.0))
             * logistic_weight("avg_num_orders", g)
             * (F.lit(1.0) / (F.lit(1.0) + F.col("revenue_cv"))))
    return m.select("merchant_abn", value.alias("risk_adjusted_epv"))


def rank_within_segments(values: DataFrame, kept: DataFrame,
                         segmented: DataFrame) -> DataFrame:
    """Rank merchants in ``kept`` with a segment by value, descending, ties to
    the smaller merchant number; NULL values are left out.

    The rank is a distributed row number per segment: a segment may hold
    any share of the merchants without gathering in one task.
    """
    seg = segmented.where(F.col("segments").isNotNull()).select(
        "merchant_abn", "name", "segments")
    rows = (values.where(F.col("risk_adjusted_epv").isNotNull())
            .join(kept.select("merchant_abn"), "merchant_abn", "left_semi")
            .join(seg, "merchant_abn"))
    ranked = numbered(rows, [F.col("risk_adjusted_epv").desc(), "merchant_abn"],
                      "segment_rank", by=["segments"])
    return ranked.select("merchant_abn", "name", "segments", "risk_adjusted_epv",
                         F.col("segment_rank").cast("int").alias("segment_rank"))


def select_portfolio(ranking: DataFrame, per_segment: int = 20) -> DataFrame:
    """The top ``per_segment`` merchants of every segment."""
    return ranking.where(F.col("segment_rank") <= per_segment)


def segment_summary(ranking: DataFrame) -> DataFrame:
    """Merchant count and total risk-adjusted value per segment."""
    return ranking.groupBy("segments").agg(
        F.count(F.lit(1)).alias("merchants"),
        F.sum("risk_adjusted_epv").alias("total_value"))
