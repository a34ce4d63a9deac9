"""Raw rows that curation can't use, kept with the reason for their supplier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from merchrank.functions.text import tag_field
from merchrank.operators import cleaning
from merchrank.plans.project import Project
from merchrank.session import run_folder
from merchrank.sources.tables import publish, union_all

# The second bracketed field, also of tags that stop after it.
LEVEL_PATTERN = r"^\s*[\(\[]{2}.*?[\)\]]\s*,\s*[\(\[](.*?)[\)\]]"


def out_of_range(day: str = "order_datetime") -> Column:
    """True for days outside the analysis span, and for NULL."""
    span = F.col(day).between(F.lit(cleaning.ORDER_START), F.lit(cleaning.ORDER_END))
    return ~F.coalesce(span, F.lit(False))


def of_known(rows: DataFrame, known: DataFrame, key: str, unknown: str) -> DataFrame:
    """Rows with the reason ``unknown`` where ``known`` lacks their ``key``, or
    'out_of_range'; NULL for rows of use."""
    listed = known.select(key).distinct().withColumn("__listed", F.lit(True))
    return rows.join(listed, key, "left").withColumn(
        "reason", F.when(F.col("__listed").isNull(), unknown).when(out_of_range(), "out_of_range")
    ).select(*rows.columns, "reason")


def merchant_faults(records: DataFrame) -> DataFrame:
    """Merchant records with the first thing wrong with their tags, or NULL."""
    level = F.coalesce(tag_field("tags", 2), F.regexp_extract("tags", LEVEL_PATTERN, 1))
    parsed = cleaning.parse_merchant_tags(records.withColumn("__tags", F.col("tags")))
    rate = F.coalesce(F.col("revenue_level").isNotNull() & F.col("take_rate").between(0.0, 100.0),
                      F.lit(False))
    return (parsed.withColumnRenamed("__tags", "tags").withColumn(
        "reason", F.when(F.col("tags").isNull(), "no_tags")
        .when(~level.isin(cleaning.REVENUE_LEVELS), "bad_level").when(~rate, "bad_rate"))
        .select(*records.columns, "reason"))


def consumer_faults(records: DataFrame) -> DataFrame:
    """Consumer records with the reason 'no_consumer_id', or NULL."""
    return records.withColumn("reason", F.when(cleaning.consumer_id_of("record").isNull(), "no_consumer_id"))


def quarantine_raw_rows(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Unusable raw rows per table, key and reason.

    The rows themselves are written with all their columns and the reason, one
    table for each raw table.  Repeats and conflicting labels alone are usable.
    """
    folder = out_dir or run_folder(spark, "quarantine_raw_rows")
    p = Project(spark, base)
    users, merchants = p.raw("user_map"), p.merchants

    def daily(key: str) -> Column:
        return F.concat_ws("|", F.col(key).cast("string"), F.date_format("order_datetime", "yyyy-MM-dd"))

    judged = {
        "purchases": (of_known(p.raw("purchases"), users, "user_id", "unknown_user"), F.col("order_id")),
        "consumer_fraud": (of_known(p.raw("consumer_fraud"), users, "user_id", "unknown_user"),
                           daily("user_id")),
        "merchant_fraud": (of_known(p.raw("merchant_fraud"), merchants, "merchant_abn",
                                    "unknown_merchant"), daily("merchant_abn")),
        "merchant_records": (merchant_faults(p.raw("merchant_records")),
                             F.col("merchant_abn").cast("string")),
        "consumer_records": (consumer_faults(p.raw("consumer_records")), F.col("record")),
    }
    return union_all([
        publish(rows.where(F.col("reason").isNotNull()), f"{folder}/{name}")
        .groupBy(key.alias("row_key"), "reason").agg(F.count("*").alias("num_rows"))
        .select(F.lit(name).alias("table_name"), "row_key", "reason", "num_rows")
        for name, (rows, key) in judged.items()])
