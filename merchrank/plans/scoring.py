"""Scoring new orders with a fraud model that was trained before they came.

Everything that the model sees of an order, but for its own value and month,
dates from the training period.  So scores don't depend on labels that arrive
later, and the error on later labels tells how the model does on new orders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchrank.operators import features
from merchrank.operators import models as M
from merchrank.plans.modeling import ORDER_FOREST
from merchrank.plans.project import Project
from merchrank.session import run_folder, stored
from merchrank.sources.tables import publish

# Last day of the second order snapshot.
CUTOFF = dt.date(2022, 2, 27)


def scoring_frame(orders: DataFrame, history: DataFrame) -> DataFrame:
    """What the order-level forest reads of each order, with its label as
    ``__label``.  All orders stay, also those of consumers without history."""
    known = orders.join(history, "consumer_id", "left").withColumn("month", F.month("order_datetime"))
    return known.select("order_id", "consumer_id", "order_datetime", F.col("consumer_fp").alias("__label"),
                        *[F.col(c).cast("double").alias(c) for c in M.ORDER_FEATURES])


def training_rows(frame: DataFrame) -> DataFrame:
    """The labelled rows, stored in an order of their own: a forest draws rows
    by their place, so equal input gives an equal model."""
    tasks = int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return stored(frame.where(F.col("__label").isNotNull()).repartition(tasks, "order_id")
                  .sortWithinPartitions("order_id"), "scoring")


def score_new_orders(spark: SparkSession, base: str, out_dir: str | None = None,
                     cutoff: dt.date = CUTOFF) -> DataFrame:
    """A consumer fraud probability for every order after ``cutoff``, from a
    forest trained on the labelled orders up to then.

    Written are the model, the scored orders with their labels where these exist
    (order_id, consumer_id, order_datetime, predicted_fp, observed_fp), and the
    error on the labelled ones.
    """
    folder = out_dir or run_folder(spark, "score_new_orders")
    p = Project(spark, base)
    orders = stored(p.enriched.select("order_id", "consumer_id", "order_datetime", "dollar_value",
                                      "consumer_fp"), "scoring")
    past = F.col("order_datetime") <= F.lit(cutoff)
    history = stored(features.consumer_history(orders.where(past), p.consumer_labels.where(past),
                                               p.consumers, p.postcode_info), "scoring")
    fitted = M.fit_pipeline(training_rows(scoring_frame(orders.where(past), history)),
                            ORDER_FOREST, "forest")
    model = M.save_and_reload(fitted, f"{folder}/consumer_fraud_model")
    scored = publish(model.transform(scoring_frame(orders.where(~past), history)).select(
        "order_id", "consumer_id", "order_datetime",
        M.clip_percent(F.col("prediction")).alias("predicted_fp"),
        F.col("__label").alias("observed_fp")), f"{folder}/scored_orders")
    publish(M.holdout_metrics(scored.where(F.col("observed_fp").isNotNull()), "observed_fp",
                              "predicted_fp"), f"{folder}/scored_orders_error")
    return scored
