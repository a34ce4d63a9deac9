"""Repeatable samples of a bounded size from tables of any size."""

from __future__ import annotations

from math import sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_HASH, HASHES = -(1 << 63), 1 << 64


def lowest(rows: DataFrame, key: Column, n: int) -> DataFrame:
    """The ``n`` rows with the lowest hash of ``key``, or all if there are
    fewer; rows of equal keys go together.

    The number of rows tells below which hash they lie, so that only a few more
    than ``n`` rows ever reach the task that picks them.
    """
    hashed = rows.withColumn("__hash", F.xxhash64(key))
    total = rows.count()
    if total <= n:
        return rows
    share = (n + 6 * sqrt(n) + 10) / total
    while share < 1:
        near = hashed.where(F.col("__hash") < LEAST_HASH + int(share * HASHES))
        found = near.select("__hash").orderBy("__hash").limit(n).agg(
            F.count("__hash").alias("n"), F.max("__hash").alias("last")).first()
        if found.n == n:
            return hashed.where(F.col("__hash") <= F.lit(found["last"])).drop("__hash")
        share *= 2      # many rows of few keys
    last = hashed.select("__hash").orderBy("__hash").limit(n).agg(F.max("__hash")).first()[0]
    return hashed.where(F.col("__hash") <= F.lit(last)).drop("__hash")
