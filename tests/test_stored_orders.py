"""Model jobs read orders that were enriched and written once."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from merchrank.plans.project import Project


def rounded(df):
    return df.select(*[F.round(c, 6).alias(c) if t == "double" else c for c, t in df.dtypes])


@pytest.mark.parametrize("features", ["order_features", "merchant_features"])
def test_features_of_stored_orders_are_the_same(spark, small_dir, features):
    plain, kept = Project(spark, small_dir), Project(spark, small_dir).with_stored_orders()
    want, got = rounded(getattr(plain, features)), rounded(getattr(kept, features))
    assert not any("purchases" in f for f in getattr(kept, features).inputFiles())
    assert got.columns == want.columns and got.count() > 0
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


class Stored(Exception):
    pass
