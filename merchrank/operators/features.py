"""Consumer, order and merchant features for the fraud models.

Per-entity statistics are grouped aggregates joined back to orders, never
windows over raw orders partitioned by a (possibly hot) entity.  The
trailing-week count works on daily counts, so even a consumer holding a
large share of all orders has at most one row per day in its window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from merchrank.functions.calendar import calendar_columns, day_number, period
from merchrank.functions.numeric import safe_divide, safe_log, zscore_or_zero
from merchrank.operators.ranking import numbered
from merchrank.session import stored
from merchrank.operators.sales import exact_revenue

# Orders before this day are warm-up history for the trailing counts only.
WARMUP_END = dt.date(2021, 3, 7)
# Years of income the order values are compared with.
INCOME_YEARS = 1.5

CONSUMER_FEATURES = ["mean_value", "max_value", "stddev_value", "postcode_mean",
                     "victimisation_rate", "max_over_mean", "max_over_median",
                     "total_over_mean", "total_over_median"]


def consumer_spend_profile(enriched: DataFrame) -> DataFrame:
    """Per consumer: mean, min, max, count, sample stddev and exact total of
    order values."""
    return enriched.groupBy("consumer_id").agg(
        F.avg("dollar_value").alias("mean_value"),
        F.min("dollar_value").alias("min_value"),
        F.max("dollar_value").alias("max_value"),
        F.count(F.lit(1)).alias("num_orders"),
        F.stddev_samp("dollar_value").alias("stddev_value"),
        exact_revenue().alias("total_value"))


def consumer_home(consumers: DataFrame) -> DataFrame:
    """One postcode and state per consumer: the smallest non-NULL postcode,
    then the smallest state (a known state before NULL)."""
    known = consumers.where(F.col("postcode").isNotNull() & F.col("consumer_id").isNotNull())
    best = F.min(F.struct("postcode", F.col("state").isNull().alias("__sn"), "state"))
    return known.groupBy("consumer_id").agg(best.alias("__h")).select(
        "consumer_id", F.col("__h.postcode").alias("postcode"),
        F.col("__h.state").alias("state"))


def consumer_income_ratios(profile: DataFrame, consumers: DataFrame,
                           postcode_info: DataFrame,
                           years: float = INCOME_YEARS) -> DataFrame:
    """Largest order and total spend over ``years`` of postcode income
    (mean and median); consumers without a postcode or income row drop."""
    home = consumer_home(consumers)
    income = postcode_info.select("postcode", "mean_income", "median_income")
    rows = profile.join(home, "consumer_id").join(income, "postcode")
    mean_i = F.col("mean_income") * F.lit(years)
    med_i = F.col("median_income") * F.lit(years)
    return rows.select(
        "consumer_id", "postcode", "state",
        safe_divide("max_value", mean_i).alias("max_over_mean"),
        safe_divide("max_value", med_i).alias("max_over_median"),
        safe_divide("total_value", mean_i).alias("total_over_mean"),
        safe_divide("total_value", med_i).alias("total_over_median"))


def label_means(labels: DataFrame, key: str) -> DataFrame:
    """Per entity: label rows and mean of non-NULL probabilities."""
    return labels.groupBy(key).agg(
        F.count(F.lit(1)).alias("label_count"),
        F.avg("fraud_probability").alias("mean_probability"))


def consumer_risk_rank(labels: DataFrame) -> DataFrame:
    """All labelled consumers ranked by mean probability, highest first;
    equal means share a rank (distributed rank, no single-task window)."""
    means = (labels.groupBy("consumer_id")
             .agg(F.avg("fraud_probability").alias("mean_probability"))
             .where(F.col("mean_probability").isNotNull()))
    return numbered(means, [F.col("mean_probability").desc()], "risk_rank",
                    method="rank").select("consumer_id", "mean_probability",
                                          F.col("risk_rank").cast("int").alias("risk_rank"))


def trailing_order_counts(orders: DataFrame, key: str = "consumer_id",
                          days: int = 7) -> DataFrame:
    """Per order: orders of the same ``key`` dated from ``days`` days before
    to the order's day, inclusive, counting itself and same-day orders.

    Orders are first counted per entity and day; the range window runs over
    those daily counts and the result joins back on (entity, day).
    """
    daily = orders.groupBy(key, "order_datetime").agg(F.count(F.lit(1)).alias("__n"))
    w = (Window.partitionBy(key).orderBy(day_number("order_datetime"))
         .rangeBetween(-days, 0))
    rolled = daily.select(key, "order_datetime",
                          F.sum("__n").over(w).alias(f"orders_last_{days}_days"))
    return orders.join(rolled, [key, "order_datetime"])


def order_amount_zscore(enriched: DataFrame,
                        keep: tuple[str, ...] = ("order_id", "merchant_abn", "dollar_value")) -> DataFrame:
    """Each order's value against its merchant's mean, in merchant sample
    standard deviations, beside the columns ``keep``; 0 when the spread is NULL
    or 0."""
    stats = enriched.groupBy("merchant_abn").agg(
        F.avg("dollar_value").alias("__m"), F.stddev_samp("dollar_value").alias("__s"))
    return enriched.join(stats, "merchant_abn").select(
        *keep,
        zscore_or_zero("dollar_value", "__m", "__s").alias("std_diff_dollar_value"))


def merchant_volume_zscore(enriched: DataFrame) -> DataFrame:
    """Monthly order volume per merchant and active month, and its distance
    from the merchant's mean over active months in sample stddevs."""
    monthly = enriched.groupBy("merchant_abn", period("order_datetime").alias("period")) \
                      .agg(F.count(F.lit(1)).alias("monthly_order_volume"))
    w = Window.partitionBy("merchant_abn")
    return monthly.select(
        "merchant_abn", "period", "monthly_order_volume",
        zscore_or_zero("monthly_order_volume", F.avg("monthly_order_volume").over(w),
                       F.stddev_samp("monthly_order_volume").over(w))
        .alias("std_diff_order_volume"))


def seasonal_profile(enriched: DataFrame) -> DataFrame:
    """Orders and mean known consumer probability per month of the year."""
    return enriched.groupBy(F.month("order_datetime").alias("month")).agg(
        F.count(F.lit(1)).alias("num_orders"),
        F.avg("consumer_fp").alias("mean_consumer_fp"))


def order_calendar(orders: DataFrame) -> DataFrame:
    """period, year, month, weekday and weekend flag of each order."""
    cal = calendar_columns("order_datetime")
    return orders.select("order_id", *[v.alias(k) for k, v in cal.items()])


def postcode_label_means(labels: DataFrame, consumers: DataFrame) -> DataFrame:
    """Mean consumer label over the label rows of each postcode's consumers
    (a consumer listed under several postcodes counts in each)."""
    joined = labels.join(consumers.select("consumer_id", "postcode").where(
        F.col("postcode").isNotNull()), "consumer_id")
    return joined.groupBy("postcode").agg(
        F.avg("fraud_probability").alias("postcode_mean"))


def scale_then_log(df: DataFrame, cols: list[str]) -> DataFrame:
    """Divide each column by its sample stddev over all rows (no centring),
    then take the natural log where positive, else NULL.  The stddevs are
    one aggregate, read as a scalar subquery."""
    sds = df.agg(*[F.stddev_samp(c).alias(c) for c in cols])
    s = sds.select(F.struct(*cols)).scalar()
    return df.select(*[safe_log(safe_divide(F.col(c), s.getField(c))).alias(c)
                       if c in cols else F.col(c) for c in df.columns])


def consumer_level_features(labels: DataFrame, profile: DataFrame,
                            ratios: DataFrame, consumers: DataFrame,
                            state_rates: DataFrame) -> DataFrame:
    """One row per labelled consumer with income ratios and a state survey
    rate: label (mean label), label_count and the scaled, logged features."""
    lab = label_means(labels, "consumer_id").select(
        "consumer_id", F.col("mean_probability").alias("label"), "label_count")
    pc_mean = postcode_label_means(labels, consumers)
    rows = (lab.join(ratios, "consumer_id")
            .join(state_rates.select("state", "victimisation_rate"), "state")
            .join(profile.select("consumer_id", "mean_value", "max_value", "stddev_value"),
                  "consumer_id")
            .join(pc_mean, "postcode", "left"))
    # Stored, as the rows are read twice: for the deviations and for scaling.
    rows = stored(rows.select("consumer_id", "label", "label_count", *CONSUMER_FEATURES),
                  "consumer_features")
    return scale_then_log(rows, CONSUMER_FEATURES)


def order_level_features(enriched: DataFrame, profile: DataFrame, ratios: DataFrame,
                         labels: DataFrame, consumers: DataFrame,
                         warmup_end: dt.date | None = WARMUP_END,
                         carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per order of consumers with income ratios, from
    ``warmup_end`` on; trailing counts use all earlier orders too.

    With ``warmup_end=None`` every order is kept, also those of consumers
    without income ratios, whose features are NULL.  ``carry`` names further
    columns of ``enriched`` to keep.  Orders may come without ``order_id``.
    """
    ids = [c for c in enriched.columns if c == "order_id"]
    counted = trailing_order_counts(enriched.select(
        *ids, "consumer_id", "order_datetime", "dollar_value", "consumer_fp", *carry))
    if warmup_end is not None:
        counted = counted.where(F.col("order_datetime") >= F.lit(warmup_end))
    rows = counted.join(ratios.select("consumer_id", "postcode", "max_over_mean",
                                      "max_over_median"), "consumer_id",
                        "left" if warmup_end is None else "inner")
    rows = rows.join(profile.select("consumer_id", "max_value", "stddev_value"),
                     "consumer_id")
    rows = rows.join(postcode_label_means(labels, consumers), "postcode", "left")
    cal = calendar_columns("order_datetime")
    return rows.select(
        *ids, "consumer_id", "order_datetime", "consumer_fp", "dollar_value",
        "max_value", "stddev_value", "postcode_mean", "max_over_mean", "max_over_median",
        "orders_last_7_days", cal["month"].alias("month"), cal["weekday"].alias("weekday"),
        cal["is_weekend"].alias("is_weekend"), *carry)


def consumer_history(orders: DataFrame, labels: DataFrame, consumers: DataFrame,
                     postcode_info: DataFrame) -> DataFrame:
    """What is known of each consumer from the given orders and labels alone:
    spending, its relation to local income, and the mean label of the postcode.

    There is a row for every consumer with an order or a postcode; what can't be
    told is NULL.  Leave out what came after a day to see consumers as of that day.
    """
    profile = consumer_spend_profile(orders)
    ratios = consumer_income_ratios(profile, consumers, postcode_info)
    local = consumer_home(consumers).join(postcode_label_means(labels, consumers), "postcode", "left")
    return (profile.select("consumer_id", "max_value", "stddev_value")
            .join(local.select("consumer_id", "postcode_mean"), "consumer_id", "full")
            .join(ratios.select("consumer_id", "max_over_mean", "max_over_median"), "consumer_id", "left"))


def merchant_order_features(enriched: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per order for the merchant model: level, rate, calendar,
    value, the amount z-score and the monthly volume z-score.  ``carry`` names
    further columns of ``enriched`` to keep.  Orders may come without ``order_id``.

    Both merchant statistics are gathered in one small table keyed by
    (merchant, month), so orders take a single join.
    """
    amounts = enriched.groupBy("merchant_abn").agg(
        F.avg("dollar_value").alias("__m"), F.stddev_samp("dollar_value").alias("__s"))
    stats = merchant_volume_zscore(enriched).join(amounts, "merchant_abn")
    cal = calendar_columns("order_datetime")
    rows = enriched.withColumn("period", cal["period"]).join(stats, ["merchant_abn", "period"])
    return rows.select(
        *[c for c in enriched.columns if c == "order_id"],
        "merchant_abn", "order_datetime", "merchant_fp", "revenue_level",
        "take_rate", cal["year"].alias("year"), cal["month"].alias("month"),
        cal["weekday"].alias("weekday"), cal["is_weekend"].alias("is_weekend"),
        "dollar_value",
        zscore_or_zero("dollar_value", "__m", "__s").alias("std_diff_dollar_value"),
        "monthly_order_volume", "std_diff_order_volume", *carry)
