"""Distributed numbering keeps every row and numbers it right, even when
Spark's sample of the range bounds is tiny and differs between uses."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from merchrank.operators.ranking import numbered


@pytest.fixture()
def coarse_sampling(spark):
    changed = {"spark.sql.execution.rangeExchange.sampleSizePerPartition": "2",
               "spark.sql.adaptive.coalescePartitions.enabled": "false",
               "spark.sql.shuffle.partitions": "8"}
    before = {k: spark.conf.get(k) for k in changed}
    for k, v in changed.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("method", ["row_number", "rank"])
def test_numbers_run_from_one_in_every_group(spark, scratch_dir, coarse_sampling, method):
    path = f"{scratch_dir}/rows"
    (spark.range(20000).withColumn("grp", F.col("id") % 5)
     .withColumn("value", F.pmod(F.xxhash64("id"), F.lit(4000)))
     .withColumn("note", F.sha2(F.col("id").cast("string"), 256))
     .repartition(4).write.parquet(path))
    order = ["value", "id"] if method == "row_number" else ["value"]
    rows = numbered(spark.read.parquet(path), order, "pos", by=["grp"], method=method).collect()
    assert len(rows) == 20000
    groups = defaultdict(list)
    for r in rows:
        groups[r.grp].append(r)
    for members in groups.values():
        values = sorted(r.value for r in members)
        if method == "row_number":
            assert sorted(r.pos for r in members) == list(range(1, 4001))
        else:
            first = {}
            for i, v in enumerate(values):
                first.setdefault(v, i + 1)
            assert all(r.pos == first[r.value] for r in members)


def test_null_groups_are_numbered(spark):
    df = spark.createDataFrame([(None, 2), (None, 1), ("a", 5)], "g string, v int")
    got = {(r.g, r.v): r.n for r in numbered(df, ["v"], "n", by=["g"]).collect()}
    assert got == {(None, 1): 1, (None, 2): 2, ("a", 5): 1}
