"""Deliveries added one after another, failures in between included."""

from __future__ import annotations

import pytest

from merchrank.plans import deliveries as D
from merchrank.plans import equivalent_sql as S
from merchrank.plans.project import Project
from merchrank.sources.releases import Releases
from tests.conftest import assert_same_rows, duck


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_changed_months_match_sql(spark, request, folder):
    base = request.getfixturevalue(folder)
    assert_same_rows(D.refresh_after_delivery(spark, base), duck(base), S.CHANGED_MONTHS_SQL)


def test_published_orders_are_the_curated_ones(spark, small_dir, scratch_dir):
    first = D.refresh_after_delivery(spark, small_dir, scratch_dir).collect()
    releases = Releases(spark, scratch_dir)
    assert_same_rows(D.published_orders(releases), duck(small_dir), S.CURATED_ORDERS_SQL)
    loaded = releases.entries()
    again = D.refresh_after_delivery(spark, small_dir, scratch_dir).collect()
    assert sorted(again) == sorted(first) and releases.entries() == loaded
    totals = D.monthly_totals(releases)
    assert totals.agg({"orders": "sum"}).first()[0] == D.published_orders(releases).count()


@pytest.mark.parametrize("stop_at", ["orders", "totals", "log"])
def test_a_failed_delivery_leaves_the_tables_as_they_were(spark, small_dir, scratch_dir, monkeypatch,
                                                          stop_at):
    p = Project(spark, small_dir)
    releases = Releases(spark, scratch_dir)
    names = sorted(r.snapshot for r in p.raw("purchases").select("snapshot").distinct().collect())
    part = {n: p.raw("purchases").where(f"snapshot = '{n}'") for n in names}
    assert D.load_delivery(releases, names[0], part[names[0]], p.raw("user_map"))
    orders, totals = D.published_orders(releases).count(), sorted(D.monthly_totals(releases).collect())

    write = D.write_table

    def stopped(df, path, *args):
        if path.endswith(stop_at):
            raise OSError("stopped for the test")
        write(df, path, *args)

    with monkeypatch.context() as m:
        m.setattr(D, "write_table", stopped)
        if stop_at == "log":
            m.setattr(Releases, "publish", lambda *a: stopped(None, "log"))
        with pytest.raises(OSError):
            D.load_delivery(releases, names[1], part[names[1]], p.raw("user_map"))
    assert D.published_orders(releases).count() == orders
    assert sorted(D.monthly_totals(releases).collect()) == totals
    assert D.load_delivery(releases, names[1], part[names[1]], p.raw("user_map"))
    assert D.published_orders(releases).count() > orders


def test_nothing_delivered(spark, scratch_dir):
    releases = Releases(spark, scratch_dir)
    assert D.published_orders(releases).count() == D.monthly_totals(releases).count() == 0
    assert D.changed_months(releases).columns == [
        "snapshot", "period", "orders_before", "orders_after", "revenue_before", "revenue_after"]
