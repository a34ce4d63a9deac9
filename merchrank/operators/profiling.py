"""Profiling: stage audits, missing values, summaries, coverage, histograms,
densities, box-plot figures, correlations and binned relations.

Each returns a small table computed in one or two passes over its input;
none collects rows to the Spark driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from merchrank.functions.numeric import round_half_away_ratio
from merchrank.operators.ranking import exact_percentiles


def missing_values(df: DataFrame) -> DataFrame:
    """One row with ``<column>_missing_count`` per column: NULLs, plus NaN
    for floating-point columns.  Empty strings are not missing."""
    aggs = []
    for field in df.schema.fields:
        c = F.col(field.name)
        missing = c.isNull()
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            missing = missing | F.isnan(c)
        aggs.append(F.count_if(missing).alias(f"{field.name}_missing_count"))
    return df.agg(*aggs)


def describe_column(df: DataFrame, col: str, label: str) -> DataFrame:
    """count, mean, sample stddev, min and max of one column's non-NULL
    values, as one row labelled ``label``."""
    c = F.col(col).cast("double")
    return df.agg(
        F.lit(label).alias("column_name"),
        F.count(c).alias("n"),
        F.avg(c).alias("mean"),
        F.stddev_samp(c).alias("stddev"),
        F.min(c).alias("min"),
        F.max(c).alias("max"))


def value_counts(df: DataFrame, col: str | list[str], out: str = "count") -> DataFrame:
    """Row count per distinct value (NULL is its own value)."""
    cols = [col] if isinstance(col, str) else col
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(out))


def stage_audit(counts: DataFrame, stages: list[str]) -> DataFrame:
    """Rows before and after each stage from a one-row table of counts.

    ``counts`` has ``n_0`` (rows entering the first stage) and ``n_i`` for
    rows after stage i.  pct_removed is rounded half away from zero to two
    places with integer arithmetic; NULL when nothing entered.
    """
    rows = []
    for i, stage in enumerate(stages):
        before = F.col(f"n_{i}")
        after = F.col(f"n_{i + 1}")
        rows.append(F.struct(F.lit(stage).alias("stage"),
                             before.cast("bigint").alias("rows_before"),
                             after.cast("bigint").alias("rows_after")))
    out = counts.select(F.explode(F.array(*rows)).alias("s")).select("s.*")
    return out.withColumn("pct_removed", round_half_away_ratio(
        (F.col("rows_before") - F.col("rows_after")) * 100, F.col("rows_before"), 2))


def equal_width_histogram(df: DataFrame, col: str, bins: int) -> DataFrame:
    """Counts of ``col`` in ``bins`` equal-width bins from min to max; the
    maximum goes to the last bin and every value to bin 1 when all are
    equal.  Every bin is listed, empty bins with 0.  Min and max are a
    scalar subquery; the bins are a generated range joined on bin number.
    """
    spark = df.sparkSession
    vals = df.select(F.col(col).cast("double").alias("__x")).where(F.col("__x").isNotNull())
    bounds = vals.agg(F.min("__x").alias("lo"), F.max("__x").alias("hi"))
    b = bounds.select(F.struct("lo", "hi")).scalar()
    lo, hi = b.getField("lo"), b.getField("hi")
    width = (hi - lo) / F.lit(float(bins))
    bin_of = F.when(width == 0, F.lit(1)).otherwise(
        F.least(F.floor((F.col("__x") - lo) / width).cast("int") + 1, F.lit(bins)))
    counts = vals.groupBy(bin_of.alias("bin")).agg(F.count(F.lit(1)).alias("orders"))
    grid = (spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
            .where(lo.isNotNull()))
    return (grid.join(counts, "bin", "left")
            .select("bin",
                    (lo + (F.col("bin") - 1) * width).alias("lower"),
                    (lo + F.col("bin") * width).alias("upper"),
                    F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders")))


def binned_mean(df: DataFrame, x: str, y: str, bins: int, count_name: str,
                mean_name: str) -> DataFrame:
    """``bins`` equal-width bins of ``x`` (rows with NULL x dropped): count
    and mean of ``y`` per non-empty bin, with the bin's bounds."""
    vals = df.select(F.col(x).cast("double").alias("__x"), F.col(y).alias("__y")).where(
        F.col("__x").isNotNull())
    b = vals.agg(F.min("__x").alias("lo"), F.max("__x").alias("hi")).select(
        F.struct("lo", "hi")).scalar()
    lo, hi = b.getField("lo"), b.getField("hi")
    span = hi - lo
    bin_of = F.when(span == 0, F.lit(1)).otherwise(
        F.least(F.floor(F.lit(float(bins)) * (F.col("__x") - lo) / span).cast("int") + 1,
                F.lit(bins)))
    agg = vals.groupBy(bin_of.alias("bin")).agg(
        F.count(F.lit(1)).alias(count_name), F.avg("__y").alias(mean_name))
    lower = lo + (F.col("bin") - 1) * span / F.lit(float(bins))
    return agg.select("bin", lower.alias("lower"),
                      (lower + span / F.lit(float(bins))).alias("upper"),
                      count_name, mean_name)


def kernel_density(df: DataFrame, col: str, points: int = 100) -> DataFrame:
    """Gaussian kernel density of ``col`` on ``points`` evenly spaced grid
    points from min to max, bandwidth ``s * n^(-1/5)`` (Scott's rule).

    Rows are first counted per distinct value, so each value, not each row,
    expands to its ``points`` kernel values.  Those are summed inside the task
    before the shuffle.
    """
    vals = df.select(F.col(col).cast("double").alias("__v")).where(F.col("__v").isNotNull())
    counted = vals.groupBy("__v").agg(F.count(F.lit(1)).alias("__times"))
    st = vals.agg(F.min("__v").alias("lo"), F.max("__v").alias("hi"),
                  F.count(F.lit(1)).alias("n"), F.stddev_samp("__v").alias("s"))
    s = st.select(F.struct("lo", "hi", "n", "s")).scalar()
    lo, hi, n, sd = (s.getField(k) for k in ("lo", "hi", "n", "s"))
    h = sd * F.pow(n.cast("double"), F.lit(-0.2))
    grid_x = lo + F.col("i") * (hi - lo) / F.lit(float(points - 1))
    expanded = counted.select("__v", "__times", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i"))
    z = (grid_x - F.col("__v")) / h
    kernel = F.exp(-z * z / 2.0) / F.lit(math.sqrt(2.0 * math.pi))
    dens = expanded.groupBy("i").agg(F.sum(kernel * F.col("__times")).alias("__k"))
    return dens.select(F.col("i").cast("int").alias("i"), grid_x.alias("x"),
                       (F.col("__k") / (n * h)).alias("density"))


def box_stats(df: DataFrame, group: str, col: str) -> DataFrame:
    """Per group: n, exact interpolated quartiles, whiskers at 1.5 IQR and
    the number of outliers beyond them."""
    q = exact_percentiles(df, col, [0.25, 0.5, 0.75], by=[group],
                          names=["q1", "median", "q3"])
    q = q.withColumn("__lo", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))) \
         .withColumn("__hi", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")))
    v = df.select(group, F.col(col).cast("double").alias("__v")).where(
        F.col("__v").isNotNull())
    joined = v.join(q.select(group, "__lo", "__hi"), group)
    inside = F.col("__v").between(F.col("__lo"), F.col("__hi"))
    w = joined.groupBy(group).agg(
        F.min(F.when(F.col("__v") >= F.col("__lo"), F.col("__v"))).alias("whisker_low"),
        F.max(F.when(F.col("__v") <= F.col("__hi"), F.col("__v"))).alias("whisker_high"),
        F.count_if(~inside).alias("outliers"))
    return (q.join(w, group)
            .select(group, F.col("n").cast("bigint").alias("n"), "q1", "median", "q3",
                    "whisker_low", "whisker_high", "outliers"))


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of ``cols`` over rows where
    both are non-NULL, all in one aggregation; NULL for fewer than two rows
    or a constant side.  Each unordered pair is computed once.  Output: col_a,
    col_b, correlation, n."""
    pairs = []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            xa = F.when(both, F.col(a).cast("double"))
            xb = F.when(both, F.col(b).cast("double"))
            n = F.count_if(both)
            corr = F.try_divide(F.covar_samp(xa, xb), F.stddev_samp(xa) * F.stddev_samp(xb))
            pairs.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                  F.when(n >= 2, corr).alias("correlation"),
                                  n.alias("n")))
    one = df.agg(F.array(*pairs).alias("__p"))
    half = one.select(F.explode("__p").alias("p")).select("p.*")
    sides = F.when(F.col("col_a") == F.col("col_b"), F.array(F.struct("col_a", "col_b"))).otherwise(
        F.array(F.struct("col_a", "col_b"),
                F.struct(F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"))))
    return half.select(F.explode(sides).alias("s"), "correlation", "n").select(
        "s.*", "correlation", "n")


def approx_quartiles(df: DataFrame, key: str, col: str,
                     accuracy: int = 10000) -> DataFrame:
    """Per ``key``: exact count and approximate 25th, 50th and 75th
    percentiles of ``col`` (each an observed value, rank error at most
    n / accuracy).  Mergeable sketches, so a hot key costs one sketch per
    task rather than one task holding all its values."""
    v = df.where(F.col(col).isNotNull())
    agg = v.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(col, [0.25, 0.5, 0.75], accuracy).alias("__q"))
    return agg.select(key, "n", F.col("__q")[0].alias("q25"),
                      F.col("__q")[1].alias("q50"), F.col("__q")[2].alias("q75"))


def global_rank(df: DataFrame, col: str, out: str) -> DataFrame:
    """Rank by ``col`` descending over all rows; ties share a rank."""
    from merchrank.operators.ranking import numbered
    return numbered(df, [F.col(col).desc()], out, method="rank")

