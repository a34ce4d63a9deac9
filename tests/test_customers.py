"""Jobs on buyers against their SQL statements, and lookups read from text."""

from __future__ import annotations

import pytest
from merchrank.sources.tables import read_delimited, read_lookup, read_snapshots
from pyspark.sql import types as T

RATES = T.StructType([T.StructField("state", T.StringType()), T.StructField("rate", T.DoubleType())])


def text_file(folder, *lines):
    path = f"{folder}/lookup.csv"
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")
    return path


def test_lines_that_do_not_fit_are_rejected(spark, tmp_path):
    path = text_file(tmp_path, "state,rate", "VIC,5.5", "NSW,many", "QLD", "TAS,1.0,2", "WA,")
    rows, rejects = read_delimited(spark, path, RATES)
    assert {tuple(r) for r in rows.collect()} == {("VIC", 5.5), ("WA", None)}
    assert {r.line for r in rejects.collect()} == {"NSW,many", "QLD", "TAS,1.0,2"}
    with pytest.raises(ValueError, match="don't fit"):
        read_lookup(spark, path, "state", schema=RATES, delimited=True)
    kept = read_lookup(spark, path, "state", ["rate", "state"], {"rate": "r"}, RATES, True,
                       f"{tmp_path}/rejects")
    assert kept.columns == ["r", "state"] and kept.count() == 2
    assert spark.read.parquet(f"{tmp_path}/rejects").count() == 3


def test_exported_row_index_is_dropped(spark, tmp_path):
    rows, rejects = read_delimited(spark, text_file(tmp_path, ",state,rate", "0,VIC,5.5"), RATES,
                                   drop_index=True)
    assert [tuple(r) for r in rows.collect()] == [("VIC", 5.5)] and rejects.count() == 0


@pytest.mark.parametrize("line,error", [("VIC,6", r"VIC \(2 times\)"), (",6", "missing")])
def test_lookup_keys_are_unique_and_filled(spark, tmp_path, line, error):
    path = text_file(tmp_path, "state,rate", "VIC,5.5", line)
    with pytest.raises(ValueError, match=error):
        read_lookup(spark, path, "state", schema=RATES, delimited=True)


def test_snapshots_with_their_own_partition_folders(spark, tmp_path):
    rows = spark.createDataFrame([("VIC", 1.0), ("WA", 2.0)], RATES)
    rows.selectExpr("*", "state AS place").write.partitionBy("place").parquet(f"{tmp_path}/a")
    rows.selectExpr("*", "1 AS month").write.partitionBy("month").parquet(f"{tmp_path}/b")
    paths = [f"{tmp_path}/a", f"{tmp_path}/b"]
    assert read_snapshots(spark, paths, RATES).columns == ["state", "rate"]
    both = read_snapshots(spark, paths)
    assert both.count() == 4 and set(both.columns) == {"state", "rate", "place", "month"}
