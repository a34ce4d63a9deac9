"""The registered order stream over part files, an empty start and a restart."""

from __future__ import annotations

import datetime as dt
import os

from merchrank.plans import queries as Q
from merchrank.sources.schemas import PURCHASES


def write_tables(spark, base, batches):
    for rows in batches:
        (spark.createDataFrame(rows, PURCHASES).coalesce(1).write.mode("append")
         .parquet(f"{base}/purchases.parquet"))
    spark.createDataFrame([(1, 11)], "user_id long, consumer_id long").write.mode("overwrite").parquet(
        f"{base}/user_map.parquet")


def order(name, user=1, day=dt.date(2021, 5, 3)):
    values = {"user_id": user, "merchant_abn": 7, "dollar_value": 2.5, "order_id": name,
              "order_datetime": day, "snapshot": "20210228_20210827"}
    return tuple(values[f.name] for f in PURCHASES.fields)


def test_part_files_empty_start_and_restart(spark, scratch_dir):
    base, work = f"{scratch_dir}/tables", f"{scratch_dir}/work"
    # The first file holds only an unknown user's order.
    write_tables(spark, base, [[order("a", user=5)]])
    assert Q.stream_monthly_panel(spark, base, work).collect() == []
    write_tables(spark, base, [[order("b"), order("b")], [order("c"), order("b")]])
    got = Q.stream_monthly_panel(spark, base, work).collect()
    assert [tuple(r) for r in got] == [(7, "2021-05", 2, 5.0)]
    write_tables(spark, base, [[order("d", day=dt.date(2021, 6, 1))]])
    got = Q.stream_monthly_panel(spark, base, work).collect()
    assert sorted(tuple(r) for r in got) == [(7, "2021-05", 2, 5.0), (7, "2021-06", 1, 2.5)]
    assert len(Q.stream_curate_transactions(spark, base).collect()) == 3


def test_a_backlog_is_one_batch(spark, scratch_dir):
    base, work = f"{scratch_dir}/tables", f"{scratch_dir}/work"
    write_tables(spark, base, [[order("a")], [order("b"), order("a")], [order("c")]])
    assert len(Q.stream_curate_transactions(spark, base, work).collect()) == 3
    write_tables(spark, base, [[order("d")], [order("a"), order("e")]])
    assert len(Q.stream_curate_transactions(spark, base, work).collect()) == 5
    batches = [n for n in os.listdir(f"{work}/stream_checkpoint/commits") if n.isdigit()]
    assert len(batches) == 2


def test_the_panel_of_a_backlog_is_written_once(spark, scratch_dir):
    base, work = f"{scratch_dir}/tables", f"{scratch_dir}/work"
    june = dt.date(2021, 6, 1)
    write_tables(spark, base, [[order("a"), order("b", day=june)], [order("a"), order("c")]])
    got = Q.stream_monthly_panel(spark, base, work).collect()
    assert sorted(tuple(r) for r in got) == [(7, "2021-05", 2, 5.0), (7, "2021-06", 1, 2.5)]
    assert [n for n in os.listdir(f"{work}/stream_checkpoint/commits") if n.isdigit()] == ["0"]
