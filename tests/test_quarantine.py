"""Unusable raw rows: the reasons, and that no row is both used and rejected."""

from __future__ import annotations

import pytest

from merchrank.plans import equivalent_sql as S
from merchrank.plans import quarantine
from merchrank.plans.project import Project
from tests.conftest import assert_same_rows, duck


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_reasons_match_sql(spark, request, folder):
    base = request.getfixturevalue(folder)
    assert_same_rows(quarantine.quarantine_raw_rows(spark, base), duck(base), S.QUARANTINE_SQL)


def test_rows_are_used_or_rejected(spark, mid_dir, scratch_dir):
    quarantine.quarantine_raw_rows(spark, mid_dir, scratch_dir)
    p = Project(spark, mid_dir)
    for name, key, used in [("purchases", "order_id", p.curated),
                            ("merchant_records", "merchant_abn", p.merchants)]:
        bad = spark.read.parquet(f"{scratch_dir}/{name}")
        assert bad.columns == [*p.raw(name).columns, "reason"] and bad.join(used, key).isEmpty()
        assert (bad.select(key).distinct().count() + used.select(key).distinct().count()
                == p.raw(name).select(key).distinct().count())


@pytest.mark.parametrize("tags,reason", [
    (None, "no_tags"), ("((a, b), (f), (take rate: 1.0))", "bad_level"), ("((books))", "bad_level"),
    ("[(books), (B), (take rate: 1.0)]", "bad_level"), ("((books), [c])", "bad_rate"),
    ("((books), (c), (take rate: 101))", "bad_rate"), ("((a, b), (c), (take rate: 5)]", None)])
def test_merchant_faults(spark, tags, reason):
    rows = spark.createDataFrame([(1, "A", tags)], "merchant_abn long, name string, tags string")
    assert quarantine.merchant_faults(rows).first().reason == reason
