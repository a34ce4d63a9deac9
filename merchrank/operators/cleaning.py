"""Curation of the raw tables: id swap, dedup, date bounds, tag and record
parsing, and one daily fraud label per entity and day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from merchrank.functions.text import pipe_field, tag_field, take_rate_of

# The analysis span of curated orders and labels: both ends inclusive.
ORDER_START = dt.date(2021, 3, 1)
ORDER_END = dt.date(2022, 8, 28)

ORDER_KEY_COLUMNS = ["user_id", "merchant_abn", "dollar_value", "order_id",
                     "order_datetime"]
CURATED_COLUMNS = ["consumer_id", "merchant_abn", "dollar_value", "order_id",
                   "order_datetime"]
REVENUE_LEVELS = ["a", "b", "c", "d", "e"]


def _date(value: dt.date | str) -> Column:
    return F.lit(value).cast("date") if isinstance(value, str) else F.lit(value)


def ensure_date_range(df: DataFrame, start: dt.date | str = ORDER_START,
                      end: dt.date | str = ORDER_END,
                      col: str = "order_datetime") -> DataFrame:
    """Keep rows dated from ``start`` to ``end``, both inclusive; NULL dates
    are dropped.  A typed date comparison, so the scan receives it as a
    pushed filter."""
    return df.where(F.col(col).between(_date(start), _date(end)))


def filter_min_amount(df: DataFrame, floor: float = 1.0,
                      col: str = "dollar_value") -> DataFrame:
    """Keep amounts strictly above ``floor``; NULL amounts are dropped."""
    return df.where(F.col(col) > F.lit(floor))


def drop_exact_duplicates(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Whole-row (or ``subset``) dedup.  Hash-partitioned on all key columns,
    with a map-side partial dedup, so a hot value of any one column does not
    gather in one task."""
    return df.dropDuplicates(subset) if subset else df.dropDuplicates()


def replace_id(map_df: DataFrame, target_df: DataFrame,
               old: str = "user_id", new: str = "consumer_id") -> DataFrame:
    """Swap ``old`` ids for ``new`` ids; rows whose id is not mapped are lost."""
    return target_df.join(map_df.select(old, new), old, "inner").drop(old)


def curate_transactions(purchases: DataFrame, user_map: DataFrame,
                        start: dt.date | str = ORDER_START,
                        end: dt.date | str = ORDER_END) -> DataFrame:
    """The curated order table.

    Rows of every snapshot whose user is mapped, user ids swapped for
    consumer ids, rows equal in their five order columns counted once
    (the snapshot column is ignored, so a late copy is still a copy) and
    dates bounded.  The date filter and the dedup run before the id join:
    they commute with it (the map has one row per user), and the join then
    shuffles fewer rows.
    """
    orders = ensure_date_range(purchases.select(*ORDER_KEY_COLUMNS), start, end)
    orders = drop_exact_duplicates(orders, ORDER_KEY_COLUMNS)
    return replace_id(user_map, orders).select(*CURATED_COLUMNS)


def parse_merchant_tags(merchants: DataFrame) -> DataFrame:
    """Split packed tags into category (lower case), revenue_level and
    take_rate (percent).  Unparsable tags give NULL fields."""
    return (merchants
            .withColumn("category", F.lower(tag_field("tags", 1)))
            .withColumn("revenue_level", tag_field("tags", 2))
            .withColumn("take_rate", take_rate_of(tag_field("tags", 3)))
            .drop("tags"))


def clean_merchant_details(merchants: DataFrame) -> DataFrame:
    """Parsed and validated merchants, one row per identical row.

    Keeps revenue levels a to e (lower case only) and take rates from 0 to
    100 inclusive; NULL or malformed tags drop the row without an error.
    """
    parsed = parse_merchant_tags(merchants)
    valid = parsed.where(F.col("revenue_level").isin(REVENUE_LEVELS)
                         & F.col("take_rate").between(0.0, 100.0))
    return drop_exact_duplicates(valid.select(
        "merchant_abn", "name", "category", "revenue_level", "take_rate"))


def consumer_id_of(record: str) -> Column:
    """The consumer id of a '|'-packed record; NULL unless it is an integer."""
    return pipe_field(record, 5).try_cast("bigint")


def clean_consumer_details(records: DataFrame, col: str = "record") -> DataFrame:
    """Split '|'-packed consumer records into name, state, postcode, gender
    and consumer id; the address (field 1) is dropped.

    Missing fields are NULL; postcode and id are NULL unless they are
    integers ('0800' gives 800).  Identical output rows count once.
    """
    parsed = records.select(
        pipe_field(col, 0).alias("name"),
        consumer_id_of(col).alias("consumer_id"),
        pipe_field(col, 4).alias("gender"),
        pipe_field(col, 2).alias("state"),
        pipe_field(col, 3).try_cast("int").alias("postcode"),
    )
    return drop_exact_duplicates(parsed)


def daily_labels(labels: DataFrame, key: str,
                 start: dt.date | str = ORDER_START,
                 end: dt.date | str = ORDER_END,
                 dedup_key: str | None = None) -> DataFrame:
    """One fraud label per entity and day.

    Identical raw rows (on ``dedup_key`` when the raw rows carry another id)
    count once; the remaining values of one key are averaged, NULLs ignored.
    """
    dedup_cols = [dedup_key or key, "order_datetime", "fraud_probability"]
    bounded = ensure_date_range(labels, start, end)
    distinct = drop_exact_duplicates(bounded, dedup_cols)
    return (distinct.groupBy(key, "order_datetime")
            .agg(F.avg("fraud_probability").alias("fraud_probability")))


def curate_consumer_labels(consumer_fraud: DataFrame, user_map: DataFrame,
                           start: dt.date | str = ORDER_START,
                           end: dt.date | str = ORDER_END) -> DataFrame:
    """Consumer labels keyed by consumer id, one per consumer and day."""
    bounded = ensure_date_range(consumer_fraud, start, end)
    distinct = drop_exact_duplicates(
        bounded, ["user_id", "order_datetime", "fraud_probability"])
    mapped = distinct.join(user_map.select("user_id", "consumer_id"), "user_id")
    return (mapped.groupBy("consumer_id", "order_datetime")
            .agg(F.avg("fraud_probability").alias("fraud_probability")))


def keep_known(labels: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Rows of ``labels`` whose ``key`` is in ``dim`` (left semi join)."""
    return labels.join(dim.select(key), key, "left_semi")


def curate_merchant_labels(merchant_fraud: DataFrame, merchants: DataFrame,
                           start: dt.date | str = ORDER_START,
                           end: dt.date | str = ORDER_END) -> DataFrame:
    """Merchant labels of cleaned merchants, one per merchant and day."""
    known = keep_known(merchant_fraud, merchants, "merchant_abn")
    return daily_labels(known, "merchant_abn", start, end)
