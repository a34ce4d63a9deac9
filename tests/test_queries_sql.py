"""Each job equals its plain-SQL statement, run on DuckDB, over the small
tables and over the odd tables (NULLs, repeated rows and repeated keys)."""

from __future__ import annotations

import pytest

from merchrank.plans import equivalent_sql as S
from merchrank.plans import queries as Q
from tests.conftest import assert_same_rows, duck

CASES = [
    (Q.curate_transactions, S.CURATED_ORDERS_SQL),
    (Q.clean_merchant_info, S.CLEAN_MERCHANTS_SQL),
    (Q.clean_consumer_info, S.CLEAN_CONSUMERS_SQL),
    (Q.curate_consumer_labels, S.CONSUMER_LABELS_SQL),
    (Q.curate_merchant_labels, S.MERCHANT_LABELS_SQL),
    (Q.enrich_transactions, S.ENRICHED_ORDERS_SQL),
    (Q.merchant_sales, S.MERCHANT_SALES_SQL),
    (Q.merchant_profitability, S.MERCHANT_PROFITABILITY_SQL),
    (Q.merchant_commission_top10, S.COMMISSION_TOP10_SQL),
    (Q.top_merchants_by_revenue, S.TOP_REVENUE_SQL),
    (Q.revenue_level_summary, S.LEVEL_SUMMARY_SQL),
    (Q.top15_share_by_level, S.TOP15_SHARE_SQL),
    (Q.segment_merchants, S.SEGMENTED_MERCHANTS_SQL),
    (Q.merchant_segment_counts, S.SEGMENT_COUNTS_SQL),
    (Q.category_token_counts, S.CATEGORY_TOKENS_SQL),
    (Q.monthly_merchant_panel, S.MONTHLY_PANEL_SQL),
    (Q.complete_merchants, S.COMPLETE_MERCHANTS_SQL),
    (Q.merchant_growth_stats, S.GROWTH_STATS_SQL),
    (Q.weighted_merchant_risk, S.WEIGHTED_RISK_SQL),
    (Q.growth_trim, S.GROWTH_TRIM_SQL),
    (Q.global_mean_monthly_orders, S.GLOBAL_MEAN_ORDERS_SQL),
    (Q.growth_forecast_dcf, S.GROWTH_DCF_SQL),
    (Q.top_growth_merchants, S.TOP_GROWTH_SQL),
    (Q.top_volatile_merchants, S.TOP_VOLATILE_SQL),
    (Q.rank_merchants_lazy, S.RANKING_SQL),
    (Q.segment_value_summary, S.SEGMENT_VALUE_SQL),
    (Q.row_audit, S.ROW_AUDIT_SQL),
    (Q.missing_value_report, S.MISSING_VALUES_SQL),
    (Q.describe_columns, S.DESCRIBE_SQL),
    (Q.label_coverage, S.LABEL_COVERAGE_SQL),
    (Q.label_stats, S.LABEL_STATS_SQL),
    (Q.consumer_state_counts, S.STATE_COUNTS_SQL),
    (Q.amount_histogram, S.HISTOGRAM_SQL),
    (Q.order_calendar_features, S.CALENDAR_SQL),
    (Q.order_amount_zscore, S.AMOUNT_ZSCORE_SQL),
    (Q.merchant_volume_zscore, S.VOLUME_ZSCORE_SQL),
    (Q.seasonal_fraud_profile, S.SEASONAL_SQL),
    (Q.consumer_spend_profile, S.SPEND_PROFILE_SQL),
    (Q.consumer_trailing_week_orders, S.TRAILING_WEEK_SQL),
    (Q.consumer_risk_rank, S.RISK_RANK_SQL),
    (Q.regional_risk, S.REGIONAL_RISK_SQL),
    (Q.fill_postcode_area, S.FILL_POSTCODE_AREA_SQL),
    (Q.impute_area_income, S.IMPUTE_AREA_INCOME_SQL),
    (Q.postcodes_without_income, S.POSTCODES_WITHOUT_INCOME_SQL),
    (Q.build_postcode_info, S.POSTCODE_INFO_SQL),
    (Q.build_state_fraud_rates, S.STATE_RATES_SQL),
    (Q.consumer_income_ratios, S.INCOME_RATIOS_SQL),
    (Q.commission_box_stats, S.COMMISSION_BOX_SQL),
    (Q.merchant_order_features, S.MERCHANT_ORDER_FEATURES_SQL),
    (Q.order_level_features, S.ORDER_LEVEL_FEATURES_SQL),
    (Q.consumer_level_features, S.CONSUMER_FEATURES_SQL),
    (Q.feature_correlation, S.FEATURE_CORRELATION_SQL),
    (Q.income_ratio_vs_label, S.INCOME_RATIO_BINS_SQL),
]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same_rows(job(spark, base), duck(base), sql)
