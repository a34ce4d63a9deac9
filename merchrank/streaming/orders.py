"""Keep the curated order table and the monthly merchant panel current while
order snapshot files arrive.

Each micro-batch of raw orders is curated like the batch job (date span,
dedup, id swap against the static user map) and appended to the curated
table, which is partitioned by order month.  A row already in the table is
recognised by its order id within the same month partition (copies of an
order share its date), so a repeated row, a late row or a micro-batch
replayed after a restart is never appended twice; the anti-join reads only
the months the batch touches.  The panel is then recomputed for exactly
those months from the curated table and written over its own partitions of
the panel, so it is always the aggregate of everything curated so far.

A batch rereads the months it touches, so a backlog over the same months is
best taken at once: in many small batches, the work would grow with the square
of their number.  That is the default; a batch may be larger than memory.

Progress lives in the streaming checkpoint: a restart with the same
checkpoint resumes after the last committed micro-batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from merchrank.functions.calendar import period
from merchrank.functions.numeric import cents
from merchrank.operators.cleaning import (
    CURATED_COLUMNS,
    ORDER_END,
    ORDER_KEY_COLUMNS,
    ORDER_START,
    curate_transactions,
    ensure_date_range,
)
from merchrank.sources.schemas import PURCHASES
from merchrank.sources.tables import path_exists

MONTH = "month"
# Declared, since a table without orders has no file to read a schema from.
CURATED = ("consumer_id long, merchant_abn long, dollar_value double, "
           "order_id string, order_datetime date, month string")
PANEL = "merchant_abn long, num_orders long, revenue double, period string"


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def order_stream(spark: SparkSession, source_dir: str, glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw orders as a stream of the Parquet files in ``source_dir``, a folder or
    a pattern, with the declared order schema."""
    reader = spark.readStream.schema(PURCHASES)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


class OrderStreamSink:
    """The ``foreachBatch`` function: curate, append new orders, refresh
    the panel months they touch."""

    def __init__(self, user_map: DataFrame, curated_path: str,
                 panel_path: str | None = None,
                 start: dt.date = ORDER_START, end: dt.date = ORDER_END):
        self.user_map = user_map
        self.curated_path = curated_path
        self.panel_path = panel_path
        self.start = start
        self.end = end

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # The months of a batch are a handful of values.  As literals they
        # keep every other month's files from being read.
        dated = ensure_date_range(batch.select("order_datetime"), self.start, self.end)
        months = [r[0] for r in dated.select(period("order_datetime")).distinct().collect()]
        new = curate_transactions(batch.select(*ORDER_KEY_COLUMNS, "snapshot"),
                                  self.user_map, self.start, self.end)
        new = new.withColumn(MONTH, period("order_datetime"))
        if months and path_exists(spark, self.curated_path):
            existing = _read(spark, self.curated_path, CURATED).where(F.col(MONTH).isin(months))
            new = new.join(existing.select("order_id", MONTH), ["order_id", MONTH], "left_anti")
        # Dealt by month, so that a batch adds a few files to each.
        (new.select(*CURATED_COLUMNS, MONTH).hint("rebalance", MONTH).write.mode("append")
         .partitionBy(MONTH).parquet(self.curated_path))
        if self.panel_path:
            self._refresh_panel(spark, months)

    def _refresh_panel(self, spark: SparkSession, months: list) -> None:
        panel = monthly_counts(
            _read(spark, self.curated_path, CURATED).where(F.col(MONTH).isin(months)))
        (panel.hint("rebalance", "period").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("period").parquet(self.panel_path))


def monthly_counts(curated: DataFrame) -> DataFrame:
    """Orders and exact revenue (sum of non-NULL amounts, to the cent) per
    merchant and month."""
    return curated.groupBy("merchant_abn", period("order_datetime").alias("period")).agg(
        F.count(F.lit(1)).alias("num_orders"),
        (F.sum(cents("dollar_value")).cast("double") / F.lit(100.0)).alias("revenue"))


def run_order_stream(spark: SparkSession, source_dir: str, user_map: DataFrame,
                     curated_path: str, checkpoint_path: str,
                     panel_path: str | None = None, glob: str | None = None,
                     max_files_per_trigger: int | None = None,
                     available_now: bool = True) -> StreamingQuery:
    """Start the stream.  With ``available_now`` it processes every file
    present and stops (awaited here); otherwise it keeps running and the
    caller owns the returned query."""
    sink = OrderStreamSink(user_map, curated_path, panel_path)
    writer = (order_stream(spark, source_dir, glob, max_files_per_trigger)
              .writeStream.foreachBatch(sink)
              .option("checkpointLocation", checkpoint_path))
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def read_curated(spark: SparkSession, curated_path: str) -> DataFrame:
    return _read(spark, curated_path, CURATED).select(*CURATED_COLUMNS)


def read_panel(spark: SparkSession, panel_path: str) -> DataFrame:
    return _read(spark, panel_path, PANEL).select("merchant_abn", "period", "num_orders", "revenue")
