"""Readers and writers.

Raw tables are Parquet scans with declared schemas; lookups may also arrive
as delimited text.  Writers are the only places, besides model fits, where
the library triggers Spark actions.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from merchrank.session import stored
from merchrank.sources.schemas import RAW_TABLES

log = logging.getLogger(__name__)


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` in folder ``base`` (``<base>/<name>.parquet``)."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Parquet scan of a file or folder, with a declared schema when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_raw(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read raw table ``name`` from folder ``base`` with its declared schema."""
    return read_table(spark, table_path(base, name), RAW_TABLES[name])


def read_snapshots(spark: SparkSession, paths: list[str],
                   schema: T.StructType | None = None) -> DataFrame:
    """Stack order snapshots delivered as separate folders into one table.

    Each folder is read by itself, as its partition columns may differ from the
    others'.  Only the columns of ``schema`` are kept; without one, a column
    that a folder lacks is NULL there.  Filters and column pruning still reach
    every file.
    """
    if not paths:
        raise ValueError("no snapshot paths given")
    frames = [read_table(spark, path, schema) for path in paths]
    if schema is not None:
        return union_all([df.select(*schema.names) for df in frames])
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Bag union of frames with the same columns, matched by name."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType,
                   sep: str = ",", header: bool = True,
                   drop_index: bool = False) -> tuple[DataFrame, DataFrame]:
    """Delimited text with a declared schema: (rows, rejects).

    Lines with a wrong number of fields, or with a value that its column's type
    can't hold, become rejects, a table with the one column ``line``.  A header
    must name the columns of ``schema``.  ``drop_index`` skips a leading unnamed
    index column, as written by tools that export a row index; such headers
    aren't compared.  The text is parsed once and stored, so both tables come
    from the same reading.
    """
    index = [T.StructField("__index", T.StringType())] if drop_index else []
    whole = T.StructType(index + schema.fields + [T.StructField("__line", T.StringType())])
    parsed = stored(spark.read.csv(
        path, schema=whole, sep=sep, header=header, mode="PERMISSIVE",
        columnNameOfCorruptRecord="__line", enforceSchema=drop_index), "delimited")
    fits = F.col("__line").isNull()
    return (parsed.where(fits).select(*schema.names),
            parsed.where(~fits).select(F.col("__line").alias("line")))


def read_lookup(spark: SparkSession, path: str, key: str,
                columns: list[str] | None = None, renames: dict[str, str] | None = None,
                schema: T.StructType | None = None, delimited: bool = False,
                rejects_path: str | None = None) -> DataFrame:
    """Load a lookup, keep ``columns`` and rename them.

    Each row must have its own ``key``: joins with a repeated key would repeat
    the rows of the other side.  A missing or repeated key is a ValueError.
    Lines of a ``delimited`` lookup that don't fit ``schema`` are written to
    ``rejects_path``; without one, they are a ValueError too.
    """
    if delimited:
        if schema is None:
            raise ValueError(f"{path}: delimited text needs a schema")
        rows, rejects = read_delimited(spark, path, schema)
        if rejects_path:
            write_table(rejects, rejects_path)
        elif broken := rejects.head(3):
            raise ValueError(f"{path}: lines don't fit the schema, such as {[r.line for r in broken]}")
    else:
        rows = read_table(spark, path, schema)
    wrong = (rows.groupBy(key).agg(F.count("*").alias("n"))
             .where(F.col(key).isNull() | (F.col("n") > 1)).head(5))
    if wrong:
        found = ", ".join("missing" if r[key] is None else f"{r[key]} ({r.n} times)" for r in wrong)
        raise ValueError(f"{path}: each row needs its own {key}, but found {found}")
    rows = rows.select(*(columns or rows.columns))
    return rows.withColumnsRenamed(renames) if renames else rows


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> None:
    """Parquet sink.  ``mode='errorifexists'`` refuses to replace a table."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_delimited(df: DataFrame, path: str, sep: str = ",") -> None:
    """Delimited sink with a header row and no index column."""
    df.write.mode("overwrite").option("header", True).option("sep", sep).csv(path)


def publish(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path``, replacing an earlier table, and read it back."""
    write_table(df, path)
    return read_table(df.sparkSession, path, df.schema)


def publish_delimited(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as delimited text and return its rows.  They come from a
    stored copy, as delimited text can't tell NULL from empty text."""
    rows = stored(df, "lookup")
    write_delimited(rows, path)
    return rows


def publish_counts(spark: SparkSession, path: str, steps: dict[str, DataFrame]) -> None:
    """Write and log the row count of each step, in order."""
    counts = union_all([rows.agg(F.lit(i).alias("place"), F.count("*").alias("n"))
                        for i, rows in enumerate(steps.values())])
    found = {row.place: row.n for row in counts.collect()}
    publish_numbers(spark, path, {step: found[i] for i, step in enumerate(steps)})


def publish_numbers(spark: SparkSession, path: str, steps: dict[str, int]) -> None:
    """Write and log row counts that are known already, as (place, step,
    num_rows)."""
    rows = [(i, step, n) for i, (step, n) in enumerate(steps.items())]
    write_table(spark.createDataFrame(rows, "place int, step string, num_rows long"), path)
    for _, step, n in rows:
        log.info("%s: %s %d rows", path, step, n)


def write_by_segment(df: DataFrame, path: str, segment_col: str = "segments",
                     value_col: str = "risk_adjusted_epv",
                     key_col: str = "merchant_abn") -> None:
    """One dataset per segment, each sorted by value descending.

    The ranking is range-partitioned on (segment, value desc, key) and written
    with ``partitionBy``, so every segment folder holds files whose rows, read
    in file order, run from the highest value down.  No segment is gathered
    into one task.  All segments of an earlier ranking are replaced.
    """
    ordered = (df.where(F.col(segment_col).isNotNull())
               .repartitionByRange(F.col(segment_col), F.col(value_col).desc(),
                                   F.col(key_col))
               .sortWithinPartitions(F.col(segment_col), F.col(value_col).desc(),
                                     F.col(key_col)))
    (ordered.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(segment_col).parquet(path))


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists, checked through Spark's own file system."""
    try:
        spark.read.text(path).limit(0).collect()
        return True
    except AnalysisException:
        return False
