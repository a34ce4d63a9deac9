"""Written outputs: each job's table can be read back, a rerun replaces it,
and the staged ranking resumes."""

from __future__ import annotations

import pytest

from merchrank.plans import queries as Q
from merchrank.plans.pipeline import RankingJob
from merchrank.sources.tables import write_by_segment

WRITTEN = [
    (Q.curate_transactions, "transactions"), (Q.clean_merchant_info, "merchant_info"),
    (Q.clean_consumer_info, "consumer_info"), (Q.curate_consumer_labels, "consumer_fp"),
    (Q.curate_merchant_labels, "merchant_fp"), (Q.enrich_transactions, "enriched_transactions"),
    (Q.segment_merchants, "segmented_merchants"),
    (Q.merchant_profitability, "merchant_profitability"),
    (Q.monthly_merchant_panel, "monthly_panel"),
]


@pytest.mark.parametrize("job,name", WRITTEN, ids=[name for _, name in WRITTEN])
def test_rerun_replaces_the_table(spark, small_dir, scratch_dir, job, name):
    job(spark, small_dir, scratch_dir)
    result = job(spark, small_dir, scratch_dir)
    stored = spark.read.parquet(f"{scratch_dir}/{name}")
    assert stored.columns == result.columns
    assert stored.count() == result.count() == job(spark, small_dir).count()


def test_label_joins_keep_the_count(spark, small_dir, scratch_dir):
    Q.enrich_transactions(spark, small_dir, scratch_dir)
    counts = [r.num_rows for r in spark.read.parquet(
        f"{scratch_dir}/enriched_transactions_counts").orderBy("place").collect()]
    assert counts[0] > counts[1] == counts[2] > 0


def test_lookups_have_a_header(spark, small_dir, scratch_dir):
    rows = Q.build_state_fraud_rates(spark, small_dir, scratch_dir)
    text = spark.read.option("header", True).csv(f"{scratch_dir}/personal_fraud")
    assert text.columns == rows.columns and text.count() == rows.count() > 0


def test_staged_ranking_resumes_fully(spark, mid_dir, scratch_dir):
    first = RankingJob(spark, mid_dir, scratch_dir)
    ranking = first.run()
    assert "ranking_by_segment" in first.store.ran and ranking.count() > 0
    again = RankingJob(spark, mid_dir, scratch_dir)
    again.run()
    assert again.store.ran == []
    best = Q.select_portfolio(spark, mid_dir, scratch_dir)
    assert best.count() == ranking.where("segment_rank <= 20").count()


def test_old_segments_are_replaced(spark, scratch_dir):
    def ranked(segment):
        return spark.createDataFrame([(1, segment, 2.0)],
                                     "merchant_abn long, segments string, risk_adjusted_epv double")
    write_by_segment(ranked("a"), f"{scratch_dir}/r")
    write_by_segment(ranked("b"), f"{scratch_dir}/r")
    assert [r.segments for r in spark.read.parquet(f"{scratch_dir}/r").collect()] == ["b"]
