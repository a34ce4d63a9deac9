"""Tables that grow by deliveries and are never seen half written.

Every delivery writes its tables into a folder of its own.  Only then is the
folder entered in a log, by one small file that appears at once or not at all.
Readers follow the log, so a delivery that fails midway changes nothing, and
what was published before stays readable meanwhile.  Folders that a failed
delivery left behind are ignored.  One delivery is loaded at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import types as T

from merchrank.sources.tables import path_exists, read_snapshots

LOG = T.StructType([T.StructField("number", T.LongType()), T.StructField("delivery", T.StringType()),
                    T.StructField("folder", T.StringType())])


class Releases:
    """The published deliveries under ``root``, oldest first."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def entries(self) -> list[Row]:
        """(number, delivery, folder) of each published delivery."""
        log = f"{self.root}/log"
        if not path_exists(self.spark, log):
            return []
        return self.spark.read.schema(LOG).parquet(log).orderBy("number").collect()

    def new_folder(self) -> str:
        """The name, below ``root``, of a folder for the next delivery."""
        return f"delivery-{uuid.uuid4().hex[:12]}"

    def publish(self, delivery: str, folder: str) -> None:
        """Make the tables in ``folder`` part of what readers see."""
        row = (len(self.entries()), delivery, folder)
        self.spark.createDataFrame([row], LOG).coalesce(1).write.mode("append").parquet(f"{self.root}/log")

    def table(self, name: str, schema: T.StructType) -> DataFrame:
        """Table ``name`` of all published deliveries, stacked."""
        paths = [f"{self.root}/{e.folder}/{name}" for e in self.entries()]
        return (read_snapshots(self.spark, paths, schema) if paths
                else self.spark.createDataFrame([], schema))

    def latest(self, name: str, schema: T.StructType) -> DataFrame:
        """Table ``name`` of the last published delivery alone."""
        last = self.entries()[-1:]
        return (read_snapshots(self.spark, [f"{self.root}/{last[0].folder}/{name}"], schema) if last
                else self.spark.createDataFrame([], schema))
