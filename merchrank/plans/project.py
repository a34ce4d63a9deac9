"""The job graph over one folder of raw tables.

``Project`` names every intermediate table of the firm's workflow as a lazy
DataFrame built from the raw tables in ``base``.  Most of them run only when a
caller acts on a result, so Catalyst sees each query whole: filters reach the
Parquet scans, unused columns are pruned, and shared subplans are planned
once.  Nearest-neighbour filling, exact percentiles, ranks, the monthly panel
and the consumer features store an intermediate table when they are built.  Each
property is computed at most once per ``Project`` object (the DataFrame, not its data), so
building a plan twice costs nothing.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from merchrank.operators import cleaning, enrich, features, panel, regions, segments, valuation
from merchrank.session import stored
from merchrank.sources.tables import read_raw


class Project:
    """Lazy DataFrames of the ranking workflow over the tables in ``base``."""

    def __init__(self, spark: SparkSession, base: str,
                 panel_start: str = panel.PANEL_START,
                 panel_end: str = panel.PANEL_END):
        self.spark = spark
        self.base = base
        self.panel_start = panel_start
        self.panel_end = panel_end

    def with_stored_orders(self, *unneeded: str) -> Project:
        """Write the enriched orders, without the columns ``unneeded``, and each
        consumer's spending, when called.

        For jobs that read them many times: each reading is then a scan of the
        columns it needs, not another curation of all orders.
        """
        self.enriched = stored(self.enriched.drop("name", "category", *unneeded), "enriched_orders")
        self.spend_profile = stored(self.spend_profile, "spend_profile")
        self.income_ratios = stored(self.income_ratios, "income_ratios")
        return self

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.base, name)

    # Curation ---------------------------------------------------------
    @cached_property
    def curated(self) -> DataFrame:
        return cleaning.curate_transactions(self.raw("purchases"), self.raw("user_map"))

    @cached_property
    def merchants(self) -> DataFrame:
        return cleaning.clean_merchant_details(self.raw("merchant_records"))

    @cached_property
    def consumers(self) -> DataFrame:
        return cleaning.clean_consumer_details(self.raw("consumer_records"))

    @cached_property
    def consumer_labels(self) -> DataFrame:
        return cleaning.curate_consumer_labels(self.raw("consumer_fraud"),
                                               self.raw("user_map"))

    @cached_property
    def merchant_labels(self) -> DataFrame:
        return cleaning.curate_merchant_labels(self.raw("merchant_fraud"),
                                               self.merchants)

    @cached_property
    def enriched(self) -> DataFrame:
        return enrich.enrich_transactions(self.curated, self.consumer_labels,
                                          self.merchant_labels, self.merchants)

    # Segments ---------------------------------------------------------
    @cached_property
    def segmented(self) -> DataFrame:
        return segments.assign_segments(self.merchants, self.raw("segment_rules"))

    # Panel and valuation ----------------------------------------------
    @cached_property
    def monthly(self) -> DataFrame:
        return panel.monthly_aggregates(self.enriched)

    @cached_property
    def panel(self) -> DataFrame:
        return panel.monthly_merchant_panel(self.enriched, self.panel_start,
                                            self.panel_end)

    @cached_property
    def complete(self) -> DataFrame:
        return panel.complete_entities(self.monthly, self.panel_start, self.panel_end)

    @cached_property
    def metrics(self) -> DataFrame:
        return panel.merchant_panel_metrics(self.panel, self.panel_end)

    @cached_property
    def growth_stats(self) -> DataFrame:
        return panel.growth_stats(self.metrics)

    @cached_property
    def trimmed(self) -> DataFrame:
        return panel.trim_by_percentile(
            self.growth_stats.select("merchant_abn", "std_growth"), "std_growth")

    def ranking_from(self, metrics: DataFrame, segmented: DataFrame) -> DataFrame:
        trimmed = panel.trim_by_percentile(
            metrics.select("merchant_abn", "std_growth"), "std_growth")
        values = valuation.risk_adjusted_value(metrics)
        return valuation.rank_within_segments(values, trimmed, segmented)

    @cached_property
    def ranking(self) -> DataFrame:
        return self.ranking_from(self.metrics, self.segmented)

    # Regions ------------------------------------------------------------
    @cached_property
    def filled_postcodes(self) -> DataFrame:
        return regions.fill_postcode_area(self.raw("postcodes"))

    @cached_property
    def postcode_info(self) -> DataFrame:
        return regions.postcode_info(self.filled_postcodes, self.raw("lga_income"))

    @cached_property
    def state_rates(self) -> DataFrame:
        return regions.state_fraud_rates(self.raw("fraud_survey"), self.raw("state_codes"))

    @cached_property
    def regional_risk(self) -> DataFrame:
        return regions.regional_risk(self.consumer_labels, self.consumers)

    # Features -------------------------------------------------------------
    @cached_property
    def spend_profile(self) -> DataFrame:
        return features.consumer_spend_profile(self.enriched)

    @cached_property
    def income_ratios(self) -> DataFrame:
        return features.consumer_income_ratios(self.spend_profile, self.consumers,
                                               self.postcode_info)

    @cached_property
    def consumer_features(self) -> DataFrame:
        return features.consumer_level_features(self.consumer_labels, self.spend_profile,
                                                self.income_ratios, self.consumers,
                                                self.state_rates)

    @cached_property
    def order_features(self) -> DataFrame:
        return features.order_level_features(self.enriched, self.spend_profile,
                                             self.income_ratios, self.consumer_labels,
                                             self.consumers)

    @cached_property
    def merchant_features(self) -> DataFrame:
        return features.merchant_order_features(self.enriched)
