"""Staged jobs that write every stage to its own path and resume.

A ``StageStore`` keeps each stage's output as a Parquet table under one work
folder.  A stage counts as done once Spark's commit marker (``_SUCCESS``) is
in its folder; a rerun after a stop reads the finished stages back and
recomputes only the rest, overwriting any half-written stage.  Writing a
stage also cuts the lineage, so a lost executor costs at most one stage of
recomputation and later stages plan against small, known inputs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from merchrank.operators import cleaning, enrich, panel, segments, valuation
from merchrank.operators.panel import PANEL_END, PANEL_START
from merchrank.sources.tables import path_exists, read_raw, write_by_segment, write_table


class StageStore:
    """Stage outputs under ``root``: ``stage(name, build)`` runs ``build``
    only when the stage has no committed output yet."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.ran: list[str] = []

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def done(self, name: str) -> bool:
        return path_exists(self.spark, f"{self.path(name)}/_SUCCESS")

    def stage(self, name: str, build: Callable[[], DataFrame],
              partition_by: list[str] | None = None) -> DataFrame:
        if not self.done(name):
            write_table(build(), self.path(name), "overwrite", partition_by)
            self.ran.append(name)
        return self.spark.read.parquet(self.path(name))


class RankingJob:
    """From the raw tables in ``base`` to per-segment merchant rankings.

    Stages, in order: curated orders, cleaned merchants, consumer and
    merchant daily labels, enriched orders, segmented merchants, monthly
    panel, merchant metrics, ranking, portfolio, and the ranking written
    once more as one dataset per segment.
    """

    def __init__(self, spark: SparkSession, base: str, work_dir: str,
                 panel_start: str = PANEL_START, panel_end: str = PANEL_END,
                 per_segment: int = 20):
        self.spark = spark
        self.base = base
        self.store = StageStore(spark, work_dir)
        self.panel_start = panel_start
        self.panel_end = panel_end
        self.per_segment = per_segment

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.base, name)

    def curated(self) -> DataFrame:
        return self.store.stage("curated_orders", lambda: cleaning.curate_transactions(
            self.raw("purchases"), self.raw("user_map")))

    def merchants(self) -> DataFrame:
        return self.store.stage("merchants", lambda: cleaning.clean_merchant_details(
            self.raw("merchant_records")))

    def consumer_labels(self) -> DataFrame:
        return self.store.stage("consumer_labels", lambda: cleaning.curate_consumer_labels(
            self.raw("consumer_fraud"), self.raw("user_map")))

    def merchant_labels(self) -> DataFrame:
        merchants = self.merchants()
        return self.store.stage("merchant_labels", lambda: cleaning.curate_merchant_labels(
            self.raw("merchant_fraud"), merchants))

    def enriched(self) -> DataFrame:
        curated, merchants = self.curated(), self.merchants()
        clabels, mlabels = self.consumer_labels(), self.merchant_labels()
        return self.store.stage("enriched_orders", lambda: enrich.enrich_transactions(
            curated, clabels, mlabels, merchants))

    def segmented(self) -> DataFrame:
        merchants = self.merchants()
        return self.store.stage("segmented_merchants", lambda: segments.assign_segments(
            merchants, self.raw("segment_rules")))

    def panel(self) -> DataFrame:
        enriched = self.enriched()
        return self.store.stage("monthly_panel", lambda: panel.monthly_merchant_panel(
            enriched, self.panel_start, self.panel_end))

    def metrics(self) -> DataFrame:
        p = self.panel()
        return self.store.stage("merchant_metrics", lambda: panel.merchant_panel_metrics(
            p, self.panel_end))

    def ranking(self) -> DataFrame:
        metrics, segmented = self.metrics(), self.segmented()

        def build() -> DataFrame:
            trimmed = panel.trim_by_percentile(
                metrics.select("merchant_abn", "std_growth"), "std_growth")
            values = valuation.risk_adjusted_value(metrics)
            return valuation.rank_within_segments(values, trimmed, segmented)

        return self.store.stage("ranking", build)

    def portfolio(self) -> DataFrame:
        ranking = self.ranking()
        return self.store.stage("portfolio", lambda: valuation.select_portfolio(
            ranking, self.per_segment))

    def run(self) -> DataFrame:
        """Run (or resume) every stage; returns the ranking."""
        ranking = self.ranking()
        self.portfolio()
        by_segment = self.store.path("ranking_by_segment")
        if not self.store.done("ranking_by_segment"):
            write_by_segment(ranking, by_segment)
            self.store.ran.append("ranking_by_segment")
        return ranking

