"""Orders after the cutoff are scored from what was known before it."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from merchrank.plans.project import Project
from merchrank.plans.scoring import CUTOFF, score_new_orders


@pytest.fixture(scope="module")
def scored(spark, mid_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("scored"))
    return score_new_orders(spark, mid_dir, folder), folder


def test_every_new_order_is_scored_once(spark, mid_dir, scored):
    got, _ = scored
    assert got.columns == ["order_id", "consumer_id", "order_datetime", "predicted_fp", "observed_fp"]
    new = Project(spark, mid_dir).enriched.where(F.col("order_datetime") > F.lit(CUTOFF))
    want = new.select("order_id", "consumer_id", "order_datetime", "consumer_fp")
    assert got.count() == want.count() > 0
    assert got.drop("predicted_fp").exceptAll(want).count() == 0
    assert got.where("predicted_fp IS NULL OR predicted_fp NOT BETWEEN 0 AND 100").count() == 0


def test_later_labels_change_no_score(spark, mid_dir, scored, tmp_path):
    """All labels after the cutoff are replaced, and some are added."""
    for name in os.listdir(mid_dir):
        if name != "consumer_fraud.parquet":
            os.symlink(os.path.join(mid_dir, name), tmp_path / name)
    labels = spark.read.parquet(f"{mid_dir}/consumer_fraud.parquet")
    late = F.col("order_datetime") > F.lit(CUTOFF)
    changed = labels.withColumn("fraud_probability", F.when(late, 99.0).otherwise(F.col("fraud_probability")))
    orders = spark.read.parquet(f"{mid_dir}/purchases.parquet").where(late)
    more = orders.select("user_id", "order_datetime", F.lit(1.0).alias("fraud_probability")).distinct()
    changed.unionByName(more.join(labels, ["user_id", "order_datetime"], "left_anti")).write.parquet(
        str(tmp_path / "consumer_fraud.parquet"))
    before = scored[0].select("order_id", F.col("predicted_fp").alias("before"))
    after = score_new_orders(spark, str(tmp_path), str(tmp_path / "out"))
    both = after.join(before, "order_id")
    assert both.count() == before.count()
    assert both.where(F.abs(F.col("predicted_fp") - F.col("before")) > 1e-9).count() == 0
    assert after.where("observed_fp = 99").count() > 0


def test_scores_beat_the_training_mean(spark, mid_dir, scored):
    error = spark.read.parquet(f"{scored[1]}/scored_orders_error").first()
    past = Project(spark, mid_dir).enriched.where(F.col("order_datetime") <= F.lit(CUTOFF))
    mean = past.agg(F.avg("consumer_fp")).first()[0]
    known = scored[0].where("observed_fp IS NOT NULL")
    of_mean = known.agg(F.sqrt(F.avg((F.col("observed_fp") - mean) ** 2))).first()[0]
    assert error.n == known.count() > 0 and error.rmse < of_mean
