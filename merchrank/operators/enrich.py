"""Joins that enrich curated orders with labels and merchant attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from merchrank.operators.cleaning import filter_min_amount

ENRICHED_COLUMNS = ["merchant_abn", "order_datetime", "consumer_id",
                    "dollar_value", "order_id", "consumer_fp", "merchant_fp",
                    "name", "category", "revenue_level", "take_rate"]


def attach_daily_labels(tx: DataFrame, labels: DataFrame, key: str,
                        name: str) -> DataFrame:
    """Left join of one label per (``key``, day) as column ``name``.

    Labels are unique per key and day, so no order is repeated and none is
    lost; all orders of an entity on one day share its label.
    """
    lab = labels.select(key, "order_datetime",
                        F.col("fraud_probability").alias(name))
    return tx.join(lab, [key, "order_datetime"], "left")


def attach_merchants(df: DataFrame, merchants: DataFrame,
                     columns: list[str] | None = None) -> DataFrame:
    """Inner join of merchant attributes; orders of unknown merchants drop.

    No hint: adaptive execution broadcasts the merchant table when its
    measured size is small and otherwise splits a hot merchant's partition
    of the sort-merge join.
    """
    cols = columns or ["name", "category", "revenue_level", "take_rate"]
    return df.join(merchants.select("merchant_abn", *cols), "merchant_abn", "inner")


def priced_orders(curated: DataFrame, merchants: DataFrame, floor: float = 1.0,
                  before: Observation | None = None, after: Observation | None = None) -> DataFrame:
    """Curated orders above the amount floor with the attributes of their
    merchant.  The observations count the orders around the merchant join, as
    ``num_rows``, while whatever is made of them is written."""
    paid = filter_min_amount(curated, floor)
    if before:
        paid = paid.observe(before, F.count(F.lit(1)).alias("num_rows"))
    orders = attach_merchants(paid, merchants)
    return orders.observe(after, F.count(F.lit(1)).alias("num_rows")) if after else orders


def with_daily_labels(orders: DataFrame, consumer_labels: DataFrame,
                      merchant_labels: DataFrame) -> DataFrame:
    """Orders with their consumer and merchant daily labels, or NULL."""
    labelled = attach_daily_labels(orders, merchant_labels, "merchant_abn", "merchant_fp")
    labelled = attach_daily_labels(labelled, consumer_labels, "consumer_id", "consumer_fp")
    return labelled.select(*ENRICHED_COLUMNS)


def enrich_transactions(curated: DataFrame, consumer_labels: DataFrame,
                        merchant_labels: DataFrame, merchants: DataFrame,
                        floor: float = 1.0) -> DataFrame:
    """Curated orders above the amount floor with their consumer and merchant
    daily labels (or NULL) and the attributes of their merchant.

    The merchant join comes first: it is the only join that removes rows,
    so the label joins shuffle fewer of them.
    """
    return with_daily_labels(priced_orders(curated, merchants, floor), consumer_labels, merchant_labels)
