"""Adding order deliveries to the published orders and monthly totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from merchrank.functions.calendar import period
from merchrank.functions.numeric import cents
from merchrank.operators import cleaning
from merchrank.plans.project import Project
from merchrank.session import run_folder
from merchrank.sources.releases import Releases
from merchrank.sources.schemas import RAW_TABLES
from merchrank.sources.tables import read_table, write_table

ORDERS = T.StructType([
    T.StructField("consumer_id", T.LongType()), T.StructField("merchant_abn", T.LongType()),
    T.StructField("dollar_value", T.DoubleType()), T.StructField("order_id", T.StringType()),
    T.StructField("order_datetime", T.DateType()), T.StructField("period", T.StringType())])
TOTALS = T.StructType([
    T.StructField("snapshot", T.StringType()), T.StructField("period", T.StringType()),
    T.StructField("orders_before", T.LongType()), T.StructField("orders_after", T.LongType()),
    T.StructField("cents_before", T.DecimalType(38, 0)),
    T.StructField("cents_after", T.DecimalType(38, 0))])


def published_orders(releases: Releases) -> DataFrame:
    """The curated orders of all deliveries so far."""
    return releases.table("orders", ORDERS).drop("period")


def monthly_totals(releases: Releases) -> DataFrame:
    """Orders and revenue of each month over all deliveries so far."""
    return releases.latest("totals", TOTALS).select(
        "period", F.col("orders_after").alias("orders"),
        (F.col("cents_after").cast("double") / 100).alias("revenue"))


def load_delivery(releases: Releases, name: str, orders: DataFrame, user_map: DataFrame) -> bool:
    """Curate one delivery and add its new orders; False if it has none.

    Only orders that no earlier delivery brought are written, and only the
    months that the delivery touches are searched for them, so the work grows
    with the delivery and not with the history.  Orders and totals are
    published together: after a failure neither has changed, and loading a
    delivery twice adds nothing.
    """
    month = period("order_datetime")
    months = [r.period for r in cleaning.ensure_date_range(orders).select(month.alias("period"))
              .distinct().collect()]     # at most the months of the analysis span
    known = releases.table("orders", ORDERS).where(F.col("period").isin(months))
    new = (cleaning.curate_transactions(orders, user_map).withColumn("period", month)
           .join(known.select("period", "order_id"), ["period", "order_id"], "left_anti"))
    folder = releases.new_folder()
    path = f"{releases.root}/{folder}"
    # Few files for each month, and a large month split over several tasks.
    write_table(new.select(*ORDERS.names).hint("rebalance", "period"), f"{path}/orders",
                "errorifexists", ["period"])

    added = read_table(releases.spark, f"{path}/orders", ORDERS).groupBy("period").agg(
        F.count("*").alias("orders"), F.coalesce(F.sum(cents("dollar_value")), F.lit(0)).alias("cents"))
    before = releases.latest("totals", TOTALS).select(
        "period", F.col("orders_after").alias("orders_before"), F.col("cents_after").alias("cents_before"))

    def amount(column: str) -> Column:
        return F.coalesce(F.col(column), F.lit(0))

    totals = before.join(added, "period", "full").select(
        F.lit(name).alias("snapshot"), "period", amount("orders_before").alias("orders_before"),
        (amount("orders_before") + amount("orders")).alias("orders_after"),
        amount("cents_before").cast("decimal(38,0)").alias("cents_before"),
        (amount("cents_before") + amount("cents")).cast("decimal(38,0)").alias("cents_after"))
    write_table(totals, f"{path}/totals", "errorifexists")
    written = read_table(releases.spark, f"{path}/totals", TOTALS)
    if written.where("orders_after > orders_before").isEmpty():
        return False
    releases.publish(name, folder)
    return True


def changed_months(releases: Releases) -> DataFrame:
    """Each month that a delivery changed, with its orders and revenue before
    and after."""
    return releases.table("totals", TOTALS).where("orders_after > orders_before").select(
        "snapshot", "period", "orders_before", "orders_after",
        (F.col("cents_before").cast("double") / 100).alias("revenue_before"),
        (F.col("cents_after").cast("double") / 100).alias("revenue_after"))


def refresh_after_delivery(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Load the order snapshots one after another, each from its own folder,
    and report the months that each one changed.

    With ``out_dir``, a rerun finds its deliveries there and adds only what is
    new.
    """
    p = Project(spark, base)
    inbox = run_folder(spark, "inbox")
    write_table(p.raw("purchases").withColumn("delivery", F.col("snapshot")), inbox,
                partition_by=["delivery"])
    arrived = read_table(spark, inbox, T.StructType(
        RAW_TABLES["purchases"].fields + [T.StructField("delivery", T.StringType())]))
    releases = Releases(spark, out_dir or run_folder(spark, "refresh_after_delivery"))
    for row in arrived.select("delivery").distinct().orderBy("delivery").collect():
        load_delivery(releases, row.delivery, arrived.where(F.col("delivery") == row.delivery),
                      p.raw("user_map"))
    return changed_months(releases)
