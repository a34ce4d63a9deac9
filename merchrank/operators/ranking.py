"""Ordering operators that stay distributed: global row numbers and ranks,
top-k, top-k per group and exact percentiles.

An unpartitioned window (``Window.orderBy`` alone) moves every row into one
task.  Here a global order is built as Spark's own sort does it: rows are
range-partitioned on the ordering keys, numbered inside their partition, and
shifted by the row counts of the partitions before them.  Those counts form
a table with one row per partition and group, so it stays tiny.

Range bounds come from a sample that Spark draws anew for each use of a plan.
The partitioned rows are therefore stored once, with their partition number,
and both the local numbers and the counts are taken from that copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from merchrank.session import stored

_PID = "__pid"
_LOCAL = "__local"
_COUNT = "__count"


def _cols(items: list[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in items]


def numbered(df: DataFrame, order: list[str | Column], out: str,
             by: list[str] | None = None, method: str = "row_number",
             total: str | None = None) -> DataFrame:
    """Add ``out``: 1-based position of each row within its ``by`` group in
    ``order``; ``method='rank'`` gives tied rows the same number and leaves a
    gap after them (1 + number of rows strictly before).

    With ``total`` set, also add the group's row count under that name.
    For ``rank`` the ordering keys alone decide ties, and rows with equal
    keys always share a range partition, so ties never straddle partitions.
    The rows are stored in the shared checkpoint folder when this is called.
    ``out`` is BIGINT.
    """
    by = list(by or [])
    order_cols = _cols(order)
    ranged = stored(df.repartitionByRange(*_cols(by), *order_cols)
                    .withColumn(_PID, F.spark_partition_id()), "numbered")
    local_window = Window.partitionBy(_PID, *by).orderBy(*order_cols)
    local_fn = F.rank() if method == "rank" else F.row_number()
    ranged = ranged.withColumn(_LOCAL, local_fn.over(local_window))
    counts = ranged.groupBy(_PID, *by).agg(F.count(F.lit(1)).alias(_COUNT))
    before = (Window.partitionBy(*by).orderBy(_PID)
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.withColumn(
        "__offset", F.coalesce(F.sum(_COUNT).over(before), F.lit(0)))
    keep = [_PID, *by, "__offset"]
    if total:
        offsets = offsets.withColumn(
            total, F.sum(_COUNT).over(Window.partitionBy(*by)))
        keep.append(total)
    offsets = offsets.select(*[F.col(c).alias(f"__o_{c}") for c in keep])
    same = F.lit(True)
    for c in [_PID, *by]:
        same = same & F.col(c).eqNullSafe(F.col(f"__o_{c}"))
    joined = ranged.join(offsets, same, "inner")
    if total:
        joined = joined.withColumn(total, F.col(f"__o_{total}"))
    return (joined.withColumn(out, F.col("__o___offset") + F.col(_LOCAL))
            .drop(_PID, _LOCAL, *[f"__o_{c}" for c in keep]))


def top_k(df: DataFrame, order: list[str | Column], k: int,
          out: str = "rank_no") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered 1 to k.

    Planned as a take-ordered: each task keeps its own k best rows, so only
    k rows per task are shuffled.  Put a unique key last in ``order``.
    """
    order_cols = _cols(order)
    best = df.orderBy(*order_cols).limit(k)
    return best.withColumn(out, F.row_number().over(Window.orderBy(*order_cols)))


def top_k_per_group(df: DataFrame, by: list[str], order: list[str | Column],
                    k: int, out: str = "rank_no") -> DataFrame:
    """The first ``k`` rows of each group, numbered 1 to k.

    ``row_number() <= k`` over a group window is planned with a group limit
    below the shuffle, so a large group ships at most k rows per task.
    """
    w = Window.partitionBy(*by).orderBy(*_cols(order))
    return df.withColumn(out, F.row_number().over(w)).where(F.col(out) <= k)


def exact_percentiles(df: DataFrame, value: str, probs: list[float],
                      by: list[str] | None = None,
                      names: list[str] | None = None) -> DataFrame:
    """Exact percentiles with linear interpolation, per ``by`` group.

    Over n non-NULL values sorted ascending v0..v(n-1), percentile p is read
    at position p (n - 1), interpolated between its two neighbours.  Only the
    two rows around each wanted position survive the global numbering, so
    the result is one small row per group.
    """
    by = list(by or [])
    names = names or [f"p{int(round(p * 100))}" for p in probs]
    vals = df.select(*by, F.col(value).cast("double").alias("__v")).where(
        F.col("__v").isNotNull())
    pos = numbered(vals, ["__v"], "__pos", by=by, total="__n")
    pos = pos.withColumn("__pos", F.col("__pos") - 1)
    cond = F.lit(False)
    for p in probs:
        at = F.lit(p) * (F.col("__n") - 1)
        cond = cond | (F.col("__pos") == F.floor(at)) | (F.col("__pos") == F.ceil(at))
    picked = pos.where(cond)
    aggs = []
    for p, name in zip(probs, names):
        at = F.lit(p) * (F.col("__n") - 1)
        lo_v = F.max(F.when(F.col("__pos") == F.floor(at), F.col("__v")))
        hi_v = F.max(F.when(F.col("__pos") == F.ceil(at), F.col("__v")))
        frac = F.first(at - F.floor(at))
        aggs.append((lo_v + (hi_v - lo_v) * frac).alias(name))
    aggs.append(F.first("__n").alias("n"))
    return picked.groupBy(*by).agg(*aggs)
