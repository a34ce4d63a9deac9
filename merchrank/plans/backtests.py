"""Backtests: what the ranking and the forecasts would have said at the end of
a past month, beside what the merchants did in the months after it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchrank.operators import panel
from merchrank.operators.forecast import lag_forecast
from merchrank.operators.ranking import numbered
from merchrank.operators.sales import exact_commission
from merchrank.operators.valuation import HORIZON
from merchrank.plans.project import Project
from merchrank.session import stored

# The fifteen months that were complete three months before the data ends.
PAST_START = "2021-03"
PAST_END = "2022-05"


def backtest_ranking(spark: SparkSession, base: str, start: str = PAST_START,
                     end: str = PAST_END) -> DataFrame:
    """The ranking as of the end of month ``end``, and each ranked merchant's
    commission and rank in the months after it.

    Only orders and labels up to then enter the ranking.  Merchants that have
    stopped trading since stay, with a commission of 0.
    """
    p = Project(spark, base, start, end)
    past = F.col("order_datetime") <= F.last_day(F.lit(f"{end}-01"))
    months = panel.monthly_merchant_panel(p.enriched.where(past), start, end)
    metrics = stored(panel.merchant_panel_metrics(months, end), "past_metrics")
    ranking = p.ranking_from(metrics, p.segmented)

    earned = p.enriched.where(~past).groupBy("merchant_abn").agg(exact_commission().alias("earned"))
    rows = ranking.join(earned, "merchant_abn", "left").withColumn(
        "actual_commission", F.coalesce("earned", F.lit(0.0)))
    return numbered(rows, [F.desc("actual_commission"), "merchant_abn"], "actual_rank",
                    by=["segments"]).select(
        "merchant_abn", "segments", "risk_adjusted_epv", "segment_rank", "actual_commission",
        F.col("actual_rank").cast("int").alias("actual_rank"))


def backtest_revenue_forecasts(spark: SparkSession, base: str, last: str = PAST_END,
                               horizon: int = HORIZON) -> DataFrame:
    """Revenue of the months after ``last`` as forecast by mean growth and by the
    lag model, with the relative error of both, for every complete merchant.

    Both forecasts see months up to ``last`` only.
    """
    months = stored(Project(spark, base).panel, "monthly_panel")
    known = months.where(F.col("period") <= last)
    trend = known.groupBy("merchant_abn").agg(
        F.max(F.when(F.col("period") == last, F.col("revenue"))).alias("start"),
        F.avg("revenue_growth").alias("growth"))
    modelled = lag_forecast(known, last, horizon)
    actual = months.select("merchant_abn", "period", F.col("revenue").alias("actual_revenue"))
    both = (modelled.join(actual, ["merchant_abn", "period"]).join(trend, "merchant_abn")
            .withColumn("growth_forecast", F.col("start") * F.pow(1 + F.col("growth"), F.col("step"))))

    def error(forecast: str):
        return F.try_divide(F.abs(F.col(forecast) - F.col("actual_revenue")), F.col("actual_revenue"))

    return both.select(
        "merchant_abn", "step", "period", "actual_revenue", "growth_forecast",
        error("growth_forecast").alias("growth_error"),
        F.col("forecast_revenue").alias("model_forecast"),
        error("forecast_revenue").alias("model_error"))
