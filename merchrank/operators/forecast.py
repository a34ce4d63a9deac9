"""Revenue forecasting with one lag model shared by all merchants.

Revenue is scaled by each merchant's mean panel revenue, so merchants of
any size share one regression of next-month revenue on the last three
revenues and the last two growth rates.  Forecasts are recursive: each step
shifts the lags, inserts the previous forecast and recomputes growth.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LAG_FEATURES = ["l1", "l2", "l3", "g1", "g2"]


def _scaled_panel(panel: DataFrame) -> DataFrame:
    mean = F.avg("revenue").over(Window.partitionBy("merchant_abn"))
    return panel.withColumn("__m", mean)


def lag_training_rows(panel: DataFrame) -> DataFrame:
    """Rows with three revenue lags and two growth lags; all revenues are
    divided by the merchant's mean revenue."""
    p = _scaled_panel(panel)
    m = F.col("__m")
    rows = p.where(F.col("revenue_lag_1").isNotNull() & F.col("revenue_lag_2").isNotNull()
                   & F.col("revenue_lag_3").isNotNull()
                   & F.col("revenue_growth_lag_1").isNotNull()
                   & F.col("revenue_growth_lag_2").isNotNull() & (m > 0))
    return rows.select(
        "merchant_abn", "period",
        (F.col("revenue") / m).alias("label"),
        (F.col("revenue_lag_1") / m).alias("l1"), (F.col("revenue_lag_2") / m).alias("l2"),
        (F.col("revenue_lag_3") / m).alias("l3"),
        F.col("revenue_growth_lag_1").alias("g1"), F.col("revenue_growth_lag_2").alias("g2"))


def fit_lag_model(training: DataFrame):
    """Linear model of scaled revenue on the lag features."""
    assembler = VectorAssembler(inputCols=LAG_FEATURES, outputCol="features",
                                handleInvalid="skip")
    lr = LinearRegression(featuresCol="features", labelCol="label", regParam=0.01,
                          elasticNetParam=0.0)
    return assembler, lr.fit(assembler.transform(training))


def start_state(panel: DataFrame, last_period: str) -> DataFrame:
    """Each merchant's latest actual lags and growth, from ``last_period``."""
    p = _scaled_panel(panel).where(F.col("period") == last_period)
    m = F.col("__m")
    return p.where(m > 0).select(
        "merchant_abn", m.alias("scale"),
        (F.col("revenue") / m).alias("l1"), (F.col("revenue_lag_1") / m).alias("l2"),
        (F.col("revenue_lag_2") / m).alias("l3"),
        F.coalesce("revenue_growth", F.lit(0.0)).alias("g1"),
        F.coalesce("revenue_growth_lag_1", F.lit(0.0)).alias("g2"))


def recursive_forecast(state: DataFrame, assembler, model, last_period: str,
                       horizon: int) -> DataFrame:
    """``horizon`` recursive steps from ``state``; one row per merchant and
    step with the forecast in dollars."""
    start = F.to_date(F.lit(last_period + "-01"))
    steps = []
    cur = state.select("merchant_abn", "scale", *[F.coalesce(c, F.lit(0.0)).alias(c)
                                                   for c in LAG_FEATURES])
    for step in range(1, horizon + 1):
        pred = model.transform(assembler.transform(cur)).select(
            "merchant_abn", "scale", *LAG_FEATURES, F.col("prediction").alias("__f"))
        steps.append(pred.select(
            "merchant_abn", F.lit(step).alias("step"),
            F.date_format(F.add_months(start, step), "yyyy-MM").alias("period"),
            (F.col("__f") * F.col("scale")).alias("forecast_revenue")))
        growth = F.coalesce(F.try_divide(F.col("__f") - F.col("l1"), F.col("l1")), F.lit(0.0))
        cur = pred.select("merchant_abn", "scale", F.col("__f").alias("l1"),
                          F.col("l1").alias("l2"), F.col("l2").alias("l3"),
                          growth.alias("g1"), F.col("g1").alias("g2"))
    out = steps[0]
    for s in steps[1:]:
        out = out.unionByName(s)
    return out


def lag_forecast(panel: DataFrame, last_period: str, horizon: int = 3) -> DataFrame:
    """Fit the lag model on the panel and forecast ``horizon`` months after
    ``last_period`` for every merchant with a row in that period."""
    assembler, model = fit_lag_model(lag_training_rows(panel))
    return recursive_forecast(start_state(panel, last_period), assembler, model,
                              last_period, horizon)
