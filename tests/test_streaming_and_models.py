"""Streaming curation against the batch job, and model-job criteria."""

from __future__ import annotations

import os
import statistics

from pyspark.sql import functions as F
from merchrank.plans import queries as Q
from merchrank.sources.schemas import PURCHASES
from merchrank.sources.tables import read_raw
from merchrank.streaming.orders import read_curated, read_panel, run_order_stream
from tests.conftest import assert_same_rows, duck


def _arrow_schema():
    import pyarrow as pa
    kinds = {"user_id": pa.int64(), "merchant_abn": pa.int64(), "dollar_value": pa.float64(),
             "order_id": pa.string(), "order_datetime": pa.date32(), "snapshot": pa.string()}
    return pa.schema([(n, kinds[n]) for n in PURCHASES.fieldNames()])


PURCHASES_ARROW = _arrow_schema()


def _write_files(frames, folder, first):
    """One flat Parquet file per frame, as a delivery system drops them."""
    import pyarrow as pa
    import pyarrow.parquet as pq
    for i, df in enumerate(frames, first):
        table = pa.Table.from_pandas(df.toPandas(), schema=PURCHASES_ARROW, preserve_index=False)
        pq.write_table(table, os.path.join(folder, f"part_{i:02d}.parquet"))


def test_stream_equals_batch_with_restart_and_repeats(spark, odd_dir, scratch_dir):
    raw = read_raw(spark, odd_dir, "purchases")
    snaps = sorted(r[0] for r in raw.select("snapshot").distinct().collect())
    # One file per snapshot, then a file repeating rows already sent.
    frames = [raw.where(F.col("snapshot") == s) for s in snaps]
    frames.append(raw.where(F.col("snapshot") == snaps[0]).limit(50))
    src = os.path.join(scratch_dir, "incoming")
    os.makedirs(src)
    curated, panel_path = (os.path.join(scratch_dir, "curated"),
                           os.path.join(scratch_dir, "panel"))
    ckpt = os.path.join(scratch_dir, "ckpt")
    users = read_raw(spark, odd_dir, "user_map")
    # First run sees two files; the restart sees the rest.
    _write_files(frames[:2], src, 0)
    run_order_stream(spark, src, users, curated, ckpt, panel_path, max_files_per_trigger=1)
    _write_files(frames[2:], src, 2)
    run_order_stream(spark, src, users, curated, ckpt, panel_path, max_files_per_trigger=1)
    got = read_curated(spark, curated)
    assert got.count() == got.select("order_id").distinct().count()
    want = Q.curate_transactions(spark, odd_dir)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    panel = read_panel(spark, panel_path)
    expect = want.groupBy("merchant_abn", F.date_format("order_datetime", "yyyy-MM")
                          .alias("period")).agg(F.count(F.lit(1)).alias("num_orders"),
                                                F.round(F.sum("dollar_value"), 2).alias("revenue"))
    joined = panel.join(expect, ["merchant_abn", "period"], "full_outer")
    assert joined.count() == expect.count() == panel.count()
    assert joined.where(F.abs(panel["revenue"] - expect["revenue"]) > 1e-6).count() == 0


def test_region_queries_match_sql(spark, small_dir):
    con = duck(small_dir)
    assert_same_rows(Q.build_state_fraud_rates(spark, small_dir), con, """
        WITH r AS (SELECT s.sheet, coalesce(c.state_code, s.state_name) AS state, s.value
                   FROM fraud_survey s LEFT JOIN state_codes c ON s.state_name = c.state_name)
        SELECT a.state, a.value AS victimisation_rate, b.value AS rse_percent
        FROM r a JOIN r b ON a.state = b.state AND a.sheet = '4a' AND b.sheet = '4b'""")
