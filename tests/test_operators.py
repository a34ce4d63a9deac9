"""Operator cases on small rows built here, including odd rows."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from merchrank.operators import cleaning, features, panel, profiling, regions, sales, segments, valuation
from merchrank.operators.nearest import nearest_donor
from merchrank.operators.ranking import exact_percentiles, numbered


def D(s):
    return dt.date.fromisoformat(s)


def test_merchant_tags_parse_and_validate(spark):
    rows = [
        (1, "a", "([Maps, Globes], (b), [take rate: 4.25))"),
        (2, "b", "[(shoes),(f),(take rate: 2.00)]"),          # level f: dropped
        (3, "c", "[(shoes),(A),(take rate: 2.00)]"),          # upper case: dropped
        (4, "d", "[(shoes),(a),(take rate: 100.5)]"),         # rate above 100: dropped
        (5, "e", "[(shoes),(a)]"),                            # two fields only
        (6, "f", None),                                       # no tags
        (7, "g", "[[Tent and  Awning shops], [c], (take rate: 5)]"),
        (7, "g", "[[Tent and  Awning shops], [c], (take rate: 5)]"),  # exact repeat
    ]
    df = spark.createDataFrame(rows, "merchant_abn long, name string, tags string")
    out = {r.merchant_abn: r for r in cleaning.clean_merchant_details(df).collect()}
    assert set(out) == {1, 7}
    assert (out[1].category, out[1].revenue_level, out[1].take_rate) == ("maps, globes", "b", 4.25)
    assert (out[7].category, out[7].take_rate) == ("tent and  awning shops", 5.0)


def test_consumer_records_split(spark):
    # Records made up for the test.
    rows = [("Ann Lee|1 A St, Town|NMR|0800|Female|42",), ("Bo|2 B St|EVL",),
            (" Cé |3 C St|SHV|abc|Male|x",)]
    out = cleaning.clean_consumer_details(spark.createDataFrame(rows, "record string")).collect()
    by_name = {r.name: r for r in out}
    assert by_name["Ann Lee"].postcode == 800 and by_name["Ann Lee"].consumer_id == 42
    assert by_name["Bo"].postcode is None and by_name["Bo"].state == "EVL"
    assert by_name[" Cé "].postcode is None and by_name[" Cé "].consumer_id is None


def test_date_range_and_amount_floor(spark):
    df = spark.createDataFrame([(D("2021-02-28"), 2.0), (D("2021-03-01"), 0.5),
                                (D("2022-08-28"), 1.0), (D("2022-08-29"), 1.01),
                                (D("2021-05-05"), 1.01), (D("2021-05-06"), None)],
                               "order_datetime date, dollar_value double")
    kept = cleaning.ensure_date_range(df).collect()
    assert sorted(r.order_datetime for r in kept) == [D("2021-03-01"), D("2021-05-05"),
                                                      D("2021-05-06"), D("2022-08-28")]
    floored = cleaning.filter_min_amount(df).collect()
    assert sorted(r.dollar_value for r in floored) == [1.01, 1.01, 2.0]


def test_conflicting_daily_labels_average(spark):
    labels = spark.createDataFrame([(1, D("2021-04-01"), 20.0), (1, D("2021-04-01"), 40.0),
                                    (1, D("2021-04-01"), 40.0)],
                                   "merchant_abn long, order_datetime date, fraud_probability double")
    out = cleaning.daily_labels(labels, "merchant_abn").collect()
    assert len(out) == 1 and out[0].fraud_probability == 30.0


def test_trailing_week_counts(spark):
    days = ["2021-01-01", "2021-01-08", "2021-01-09", "2021-06-01"]
    df = spark.createDataFrame([(str(i), 1, D(d)) for i, d in enumerate(days)],
                               "order_id string, consumer_id long, order_datetime date")
    out = {r.order_id: r.orders_last_7_days for r in features.trailing_order_counts(df).collect()}
    assert [out[str(i)] for i in range(4)] == [1, 2, 2, 1]


def _panel_rows(spark, revenues):
    rows = []
    for m, revs in revenues.items():
        for i, r in enumerate(revs):
            rows.append((m, D(f"2021-{i + 1:02d}-15"), r, f"{m}-{i}", 5.0))
    return spark.createDataFrame(
        rows, "merchant_abn long, order_datetime date, dollar_value double, order_id string, "
              "take_rate double").withColumn("merchant_fp", F.lit(None).cast("double")) \
        .withColumn("consumer_fp", F.lit(None).cast("double"))


def test_growth_rounding_and_lags(spark):
    enriched = _panel_rows(spark, {1: [100.0, 110.0, 99.0], 2: [200.0, 257.0]})
    p = panel.add_lags_and_growth(panel.rounded_panel(panel.monthly_aggregates(enriched)))
    got = {(r.merchant_abn, r.period): r.revenue_growth for r in p.collect()}
    assert got[(1, "2021-01")] is None and got[(1, "2021-02")] == 0.10
    assert got[(1, "2021-03")] == -0.10
    assert got[(2, "2021-02")] == 0.29  # 0.285 exactly: half away from zero


def test_revenue_per_order_half_away(spark):
    rows = [(1, D("2021-01-01"), v, str(i), 1.0) for i, v in enumerate([1.0, 1.01])]
    df = spark.createDataFrame(rows, "merchant_abn long, order_datetime date, "
                                     "dollar_value double, order_id string, take_rate double") \
        .withColumn("merchant_fp", F.lit(None).cast("double")) \
        .withColumn("consumer_fp", F.lit(None).cast("double"))
    r = panel.rounded_panel(panel.monthly_aggregates(df)).first()
    assert r.revenue == 2.01 and r.revenue_per_order == 1.01  # 1.005 rounds up
    assert r.expected_profit == 0.02  # 2.01 * 1% = 0.0201


def test_complete_merchants_needs_every_month(spark):
    enriched = _panel_rows(spark, {1: [10.0] * 12, 2: [10.0] * 11})
    c = panel.complete_entities(panel.monthly_aggregates(enriched), "2021-01", "2021-12")
    assert [r.merchant_abn for r in c.collect()] == [1]


def test_panel_reads_orders_once(spark, scratch_dir):
    _panel_rows(spark, {1: [10.0, 15.0, 12.0], 2: [10.0, 15.0], None: [1.0, 2.0, 2.0]}).write.parquet(
        f"{scratch_dir}/orders")
    orders = spark.read.parquet(f"{scratch_dir}/orders")
    p = panel.monthly_merchant_panel(orders, "2021-02", "2021-03")
    assert not set(p.inputFiles()) & set(orders.inputFiles())
    assert sorted((r.merchant_abn, r.period, r.revenue_growth) for r in p.collect()) == [
        (1, "2021-02", 0.5), (1, "2021-03", -0.2)]


def test_profitability_adds_up_orders_unsorted(spark):
    rows = [(1, "a", 5.0, 10.0, 20.0, None), (1, "a", 5.0, 0.3, None, None), (1, "b", 1.0, 100.0, 40.0, None),
            (1, None, None, 7.0, None, None), (2, None, None, 3.0, None, 8.0), (None, "c", 2.0, 50.0, 1.0, 2.0)]
    orders = spark.createDataFrame(rows, "merchant_abn long, name string, take_rate double, "
                                         "dollar_value double, consumer_fp double, merchant_fp double")
    found = sales.merchant_profitability(orders)
    got = {r[0]: tuple(r)[1:] for r in found.collect()}
    assert got == {1: ("b", 1.515, 117.3, 29.325, 4, 30.0, None), 2: (None, None, 3.0, 3.0, 1, None, 8.0),
                   None: ("c", 1.0, 50.0, 50.0, 1, 1.0, 2.0)}
    steps = found._jdf.queryExecution().executedPlan().toString().split("Exchange")
    assert "HashAggregate" in steps[-1] and "Sort" not in steps[-1]


def test_weighted_risk(spark):
    p = spark.createDataFrame([(1, "2021-01", 1, 10.0, None, 1.0, 1.0, 5.0, 0.1),
                               (1, "2021-02", 3, 30.0, None, 1.0, 1.0, 5.0, 0.1)],
                              "merchant_abn long, period string, num_orders long, "
                              "avg_merchant_fp double, avg_consumer_fp double, revenue double, "
                              "revenue_per_order double, take_rate double, revenue_growth double")
    m = panel.merchant_panel_metrics(p, "2021-02").first()
    assert m.merchant_risk == 25.0 and m.consumer_risk is None


def test_trim_by_percentile_removes_tails(spark):
    df = spark.range(1, 102).select(F.col("id").cast("double").alias("v"))
    kept = sorted(r.v for r in panel.trim_by_percentile(df, "v").collect())
    assert kept == [float(i) for i in range(2, 101)]


def test_exact_percentiles_interpolate(spark):
    df = spark.createDataFrame([(1, float(v)) for v in [1, 2, 3, 4]] + [(2, 7.0)],
                               "g int, v double")
    out = {r.g: r for r in exact_percentiles(df, "v", [0.25, 0.5], by=["g"]).collect()}
    assert out[1].p25 == 1.75 and out[1].p50 == 2.5 and out[2].p50 == 7.0


def test_worked_valuation_example(spark):
    m = spark.createDataFrame(
        [(1, 1000.0, 0.055, 5.0, 20.0, 10.0, 800.0, 0.25, 0.1)],
        "merchant_abn long, last_revenue double, avg_growth double, take_rate double, "
        "merchant_risk double, consumer_risk double, avg_num_orders double, revenue_cv double, "
        "std_growth double")
    dcf = valuation.growth_forecast_dcf(m).first()
    assert math.isclose(dcf.dcf, 3000.0) and math.isclose(dcf.epv, 150.0)
    v = valuation.risk_adjusted_value(m).first()
    assert math.isclose(v.risk_adjusted_epv, 50.1)


def test_segments_exact_match_and_priority(spark):
    rules = spark.createDataFrame(
        [(1, ["tent", "awning", "shops"], "Home"), (2, ["tent", "awning", "shops"], "Vehicles"),
         (3, ["music", "music"], "Media"), (4, ["music", "music"], "Media")],
        "priority int, tokens array<string>, segments string")
    merchants = spark.createDataFrame(
        [(1, "a", "Tent and  Awning shops"), (2, "b", "music and other music"),
         (3, "c", "unknown things"), (4, "d", "music")],
        "merchant_abn long, name string, category string")
    out = {r.merchant_abn: r.segments
           for r in segments.assign_segments(merchants, rules).collect()}
    assert out == {1: "Vehicles", 2: "Media", 3: None, 4: None}
    toks = segments.tokenize_categories(merchants).where("merchant_abn = 2").first().tokens
    assert toks == ["music", "music"]


def test_nearest_donor_ties_and_brute_force(spark):
    donors = spark.createDataFrame([(1, 0.0, 0.0, 10), (2, 2.0, 0.0, 20), (3, 2.0, 0.0, 30)],
                                   "k int, x double, y double, v int")
    targets = spark.createDataFrame([(100, 1.0, 0.0), (101, 1.5, 0.0), (102, None, 0.0),
                                     (103, 40.0, 30.0)], "k int, x double, y double")
    out = {r.k: r.donor_key for r in nearest_donor(targets, donors, "k", "x", "y",
                                                   payload=["v"]).collect()}
    assert out == {100: 1, 101: 2, 103: 2}


def test_nearest_donor_matches_brute_force_random(spark):
    import random
    rnd = random.Random(7)
    pts = [(i, rnd.uniform(0, 10), rnd.uniform(0, 3)) for i in range(300)]
    donors = spark.createDataFrame(pts[:120], "k int, x double, y double")
    targets = spark.createDataFrame(pts[120:], "k int, x double, y double")
    got = {r.k: r.donor_key for r in nearest_donor(targets, donors, "k", "x", "y").collect()}
    for k, x, y in pts[120:]:
        best = min(pts[:120], key=lambda d: ((x - d[1]) ** 2 + (y - d[2]) ** 2, d[0]))
        assert got[k] == best[0]


def test_nearest_donor_in_crowds_and_far_away(spark):
    """Donors crowd in two small places; targets stand inside, between and far off."""
    import random
    rnd = random.Random(9)
    donors = [(i, c + rnd.gauss(0, 1e-4), c + rnd.gauss(0, 1e-4)) for i in range(400) for c in [(i % 2) * 5.0]]
    donors += [(900, 5.0, 5.0), (800, 5.0, 5.0), (901, None, 1.0)]
    targets = [(i, rnd.uniform(-50, 60), rnd.uniform(-9, 9)) for i in range(100)]
    targets += [(100 + i, 5 + rnd.gauss(0, 1e-4), 5.0) for i in range(50)] + [(150, 5.0, 5.0)]
    got = nearest_donor(spark.createDataFrame(targets, "k int, x double, y double"),
                        spark.createDataFrame(donors, "k int, x double, y double"), "k", "x", "y")
    want = {k: min((((x - d[1]) ** 2 + (y - d[2]) ** 2, d[0]) for d in donors if d[1] is not None))
            for k, x, y in targets}
    found = {r.k: r for r in got.collect()}
    assert {k: r.donor_key for k, r in found.items()} == {k: w[1] for k, w in want.items()}
    assert all(abs(found[k].distance - w[0] ** 0.5) < 1e-9 for k, w in want.items())
    nobody = spark.createDataFrame([], "k int, x double, y double")
    some = spark.createDataFrame(targets, "k int, x double, y double")
    assert nearest_donor(some, nobody, "k", "x", "y").collect() == []
    assert nearest_donor(nobody, some, "k", "x", "y").collect() == []


def test_missing_values_counts_nan_for_floats(spark):
    df = spark.createDataFrame([(1.0, "a"), (None, ""), (float("nan"), None)],
                               "x double, s string")
    r = profiling.missing_values(df).first()
    assert r.x_missing_count == 2 and r.s_missing_count == 1


def test_global_rank_ties(spark):
    df = spark.createDataFrame([(1, 9.0), (2, 9.0), (3, 5.0)], "k int, v double")
    out = {r.k: r.r for r in numbered(df, [F.col("v").desc()], "r", method="rank").collect()}
    assert out == {1: 1, 2: 1, 3: 3}


def test_histogram_and_density(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 2, 3, 10]], "x double")
    h = profiling.equal_width_histogram(df, "x", 5).collect()
    assert len(h) == 5 and sum(r.orders for r in h) == 5
    assert {r.bin: r.orders for r in h}[5] == 1
    vals = [-5.0, 0.0, 1.0, 2.0, 2.0, 3.0, 5.0]
    d = sorted(profiling.kernel_density(spark.createDataFrame([(v,) for v in vals], "x double"),
                                        "x", 100).collect(), key=lambda r: r.i)
    n = len(vals)
    mean = sum(vals) / n
    h = math.sqrt(sum((v - mean) ** 2 for v in vals) / (n - 1)) * n ** -0.2
    for r in d:
        x = -5.0 + r.i * 10.0 / 99
        want = sum(math.exp(-((x - v) / h) ** 2 / 2) for v in vals) / (n * h * math.sqrt(2 * math.pi))
        assert math.isclose(r.x, x) and math.isclose(r.density, want, rel_tol=1e-9)
    # Far from the extremes the curve carries all of the mass.
    assert abs(sum(r.density for r in d) * (10.0 / 99) - 1.0) < 0.2


def test_box_stats(spark):
    df = spark.createDataFrame([("a", float(v)) for v in [1, 2, 3, 4, 100]], "g string, v double")
    r = profiling.box_stats(df, "g", "v").first()
    assert (r.q1, r.median, r.q3, r.outliers, r.whisker_high) == (2.0, 3.0, 4.0, 1, 4.0)


def test_stage_audit_percent(spark):
    counts = spark.createDataFrame([(3, 2, 0, 0)], "n_0 long, n_1 long, n_2 long, n_3 long")
    out = profiling.stage_audit(counts, ["a", "b", "c"]).collect()
    assert [r.pct_removed for r in out] == [33.33, 100.0, None]


def test_state_rates_pair_by_name(spark):
    survey = spark.createDataFrame([("4a", "Eastvale", 10.0), ("4b", "Eastvale", 2.0),
                                    ("4a", "Total", 9.0), ("4b", "Total", 1.0),
                                    ("4a", "Lonely", 5.0)],
                                   "sheet string, state_name string, value double")
    codes = spark.createDataFrame([("Eastvale", "EVL")], "state_name string, state_code string")
    out = {r.state: (r.victimisation_rate, r.rse_percent)
           for r in regions.state_fraud_rates(survey, codes).collect()}
    assert out == {"EVL": (10.0, 2.0), "Total": (9.0, 1.0)}


def test_income_cleaning(spark):
    inc = spark.createDataFrame(
        [("LGA", "x", "e", "age", "m", "mean", "g"), ("Victoria", "x", "1", "40", "1", "1", "0"),
         ("123", "A", "1", "np", "np", "np", "np"), ("124", "B", "1", " 38 ", "61,250", "70,001", "0")],
        "lga string, lga_name string, num_earners string, median_age string, "
        "median_income string, mean_income string, gini_coef string")
    out = {r.lga: r for r in regions.clean_income(inc).collect()}
    assert set(out) == {123, 124}
    assert (out[123].median_age, out[123].median_income, out[123].mean_income) == (42, 58591, 75878)
    assert (out[124].median_age, out[124].median_income) == (38, 61250)


def test_approx_quartiles_rank_bounds(spark):
    import random
    rnd = random.Random(3)
    rows = [(1, float(rnd.randint(1, 500))) for _ in range(2000)] + [(2, 5.0), (3, None)]
    df = spark.createDataFrame(rows, "m long, v double")
    out = {r.m: r for r in profiling.approx_quartiles(df, "m", "v").collect()}
    assert set(out) == {1, 2} and out[1].n == 2000 and out[2].q50 == 5.0
    vals = sorted(v for m, v in rows if m == 1)
    n = len(vals)
    for p, q in ((25, out[1].q25), (50, out[1].q50), (75, out[1].q75)):
        ranks = [i + 1 for i, v in enumerate(vals) if v == q]
        assert ranks and min(abs(r - p / 100 * n) for r in ranks) <= 0.01 * n + 1
