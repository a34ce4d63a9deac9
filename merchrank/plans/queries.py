"""Named jobs: each takes a session and a folder of raw tables and returns
the result DataFrame.

Jobs whose table other work reads write it first and return the written
table.  They take ``out_dir``: a rerun into the same folder replaces the table
there; without it, each run gets a new folder under the checkpoint folder.
The other jobs are lazy: the caller decides when to act.

Every job reads whole tables; none samples, caps or filters by id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from merchrank.operators import (
    cleaning, enrich, features, panel, profiling, regions, sales, segments, valuation)
from merchrank.operators.ranking import top_k
from merchrank.plans.pipeline import RankingJob
from merchrank.plans.project import Project
from merchrank.session import run_folder
from merchrank.sources.tables import (
    publish, publish_counts, publish_delimited, publish_numbers, read_raw)
from merchrank.streaming.orders import read_curated, read_panel, run_order_stream


# Curation -----------------------------------------------------------------

def curate_transactions(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Curated orders: mapped users, one row per order, dates in range."""
    folder = out_dir or run_folder(spark, "curate_transactions")
    return publish(Project(spark, base).curated, f"{folder}/transactions")


def clean_merchant_info(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Merchants with parsed and validated category, level and take rate.
    Row counts before and after cleaning are written beside the table."""
    folder = out_dir or run_folder(spark, "clean_merchant_info")
    p = Project(spark, base)
    merchants = publish(p.merchants, f"{folder}/merchant_info")
    publish_counts(spark, f"{folder}/merchant_info_counts",
                   {"records": p.raw("merchant_records"), "cleaned": merchants})
    return merchants


def clean_consumer_info(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Consumers split from '|'-packed records, address dropped."""
    folder = out_dir or run_folder(spark, "clean_consumer_info")
    return publish(Project(spark, base).consumers, f"{folder}/consumer_info")


def curate_consumer_labels(spark: SparkSession, base: str,
                           out_dir: str | None = None) -> DataFrame:
    """One consumer fraud label per consumer id and day."""
    folder = out_dir or run_folder(spark, "curate_consumer_labels")
    return publish(Project(spark, base).consumer_labels, f"{folder}/consumer_fp")


def curate_merchant_labels(spark: SparkSession, base: str,
                           out_dir: str | None = None) -> DataFrame:
    """One merchant fraud label per known merchant and day.  Label rows before
    and after the merchant join are written beside the table."""
    folder = out_dir or run_folder(spark, "curate_merchant_labels")
    p = Project(spark, base)
    raw = p.raw("merchant_fraud")
    publish_counts(spark, f"{folder}/merchant_fp_counts", {
        "labels": raw,
        "of known merchants": cleaning.keep_known(raw, p.merchants, "merchant_abn")})
    return publish(p.merchant_labels, f"{folder}/merchant_fp")


def enrich_transactions(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Curated orders above the floor with daily labels and merchant data.
    Row counts around the joins are written beside the table; the label joins
    come last and must keep the count.  The counts are taken while the table is
    written; tasks that run twice, after a loss, count twice in the first two."""
    folder = out_dir or run_folder(spark, "enrich_transactions")
    p = Project(spark, base)
    paid, known = Observation("paid"), Observation("known")
    enriched = publish(enrich.with_daily_labels(
        enrich.priced_orders(p.curated, p.merchants, before=paid, after=known),
        p.consumer_labels, p.merchant_labels), f"{folder}/enriched_transactions")
    publish_numbers(spark, f"{folder}/enriched_transactions_counts", {
        "orders above the floor": paid.get["num_rows"],
        "after the merchant join": known.get["num_rows"],
        "after the label joins": enriched.count()})
    return enriched


# Sales ----------------------------------------------------------------------

def merchant_sales(spark: SparkSession, base: str) -> DataFrame:
    """Total revenue, average order value and order count per merchant."""
    return sales.merchant_sales(Project(spark, base).enriched)


def merchant_profitability(spark: SparkSession, base: str,
                           out_dir: str | None = None) -> DataFrame:
    """Commission, sales and mean known fraud probabilities per merchant."""
    folder = out_dir or run_folder(spark, "merchant_profitability")
    return publish(sales.merchant_profitability(Project(spark, base).enriched),
                   f"{folder}/merchant_profitability")


def merchant_commission_top10(spark: SparkSession, base: str) -> DataFrame:
    """The ten merchants that earn the firm the most commission."""
    prof = sales.merchant_profitability(Project(spark, base).enriched)
    top = top_k(prof, [F.col("total_commission").desc(), "merchant_abn"], 10)
    return top.select("rank_no", "merchant_abn", "name", "total_commission",
                      "total_revenue", "total_orders", "avg_consumer_fp",
                      "avg_merchant_fp")


def top_merchants_by_revenue(spark: SparkSession, base: str) -> DataFrame:
    """The ten merchants with the largest total revenue."""
    s = sales.merchant_sales(Project(spark, base).enriched)
    top = top_k(s, [F.col("total_revenue").desc(), "merchant_abn"], 10)
    return top.select("rank_no", "merchant_abn", "total_revenue", "total_orders")


def revenue_level_summary(spark: SparkSession, base: str) -> DataFrame:
    """Commission, orders and mean merchant fraud probability per level."""
    return sales.level_summary(Project(spark, base).enriched)


def top15_share_by_level(spark: SparkSession, base: str) -> DataFrame:
    """Per level, the fifteen largest merchants by revenue and their shares."""
    p = Project(spark, base)
    return sales.top_share_by_level(sales.merchant_profitability(p.enriched),
                                    p.merchants, 15)


# Segments -------------------------------------------------------------------

def segment_merchants(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Cleaned merchants with their business segment (or NULL)."""
    folder = out_dir or run_folder(spark, "segment_merchants")
    return publish(Project(spark, base).segmented, f"{folder}/segmented_merchants")


def merchant_segment_counts(spark: SparkSession, base: str) -> DataFrame:
    """Merchants per segment, uncovered merchants as the NULL row."""
    return segments.segment_counts(Project(spark, base).segmented)


def category_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Merchants per distinct category word list."""
    return segments.category_token_counts(Project(spark, base).merchants)


# Panel and valuation --------------------------------------------------------

def monthly_merchant_panel(spark: SparkSession, base: str,
                           out_dir: str | None = None) -> DataFrame:
    """The merchant-by-month panel of complete merchants."""
    folder = out_dir or run_folder(spark, "monthly_merchant_panel")
    return publish(Project(spark, base).panel.select(*panel.PANEL_COLUMNS),
                   f"{folder}/monthly_panel")


def complete_merchants(spark: SparkSession, base: str) -> DataFrame:
    """Merchants with orders in each of the fifteen analysis months."""
    return Project(spark, base).complete


def merchant_growth_stats(spark: SparkSession, base: str) -> DataFrame:
    """Growth, order and revenue statistics per complete merchant."""
    return Project(spark, base).growth_stats


def weighted_merchant_risk(spark: SparkSession, base: str) -> DataFrame:
    """Order-weighted monthly fraud means per complete merchant."""
    return panel.weighted_risk(Project(spark, base).metrics)


def growth_trim(spark: SparkSession, base: str) -> DataFrame:
    """Merchants whose growth volatility is inside the 1st-99th percentiles."""
    return Project(spark, base).trimmed


def global_mean_monthly_orders(spark: SparkSession, base: str) -> DataFrame:
    """Merchant count and mean monthly orders over complete merchants."""
    return panel.global_mean_orders(Project(spark, base).growth_stats)


def growth_forecast_dcf(spark: SparkSession, base: str) -> DataFrame:
    """Three-month growth forecast, discounted value and commission value."""
    return valuation.growth_forecast_dcf(Project(spark, base).metrics)


def top_growth_merchants(spark: SparkSession, base: str) -> DataFrame:
    """The five complete merchants with the highest mean growth."""
    stats = Project(spark, base).growth_stats
    top = top_k(stats, [F.col("avg_growth").desc_nulls_last(), "merchant_abn"], 5)
    return top.select("rank_no", "merchant_abn", "avg_growth", "std_growth")


def top_volatile_merchants(spark: SparkSession, base: str) -> DataFrame:
    """The ten complete merchants whose growth varies most."""
    stats = Project(spark, base).growth_stats.where(F.col("std_growth").isNotNull())
    top = top_k(stats, [F.col("std_growth").desc(), "merchant_abn"], 10)
    return top.select("rank_no", "merchant_abn", "std_growth", "avg_growth")


def rank_merchants_lazy(spark: SparkSession, base: str) -> DataFrame:
    """The segment ranking as one lazy plan (no stage outputs)."""
    return Project(spark, base).ranking



def rank_merchants(spark: SparkSession, base: str,
                   work_dir: str | None = None) -> DataFrame:
    """The flagship run: raw tables to per-segment rankings.

    Every stage is written under ``work_dir`` (by default a new folder under
    the session's checkpoint directory) and a rerun with the same folder
    resumes after the last finished stage.  Returns the ranking.
    """
    job = RankingJob(spark, base, work_dir or run_folder(spark, "rank_merchants"))
    return job.run()


def select_portfolio(spark: SparkSession, base: str,
                     work_dir: str | None = None) -> DataFrame:
    """The top twenty merchants of each segment, written as a table."""
    job = RankingJob(spark, base, work_dir or run_folder(spark, "select_portfolio"))
    job.run()
    return job.portfolio()


def segment_value_summary(spark: SparkSession, base: str) -> DataFrame:
    """Ranked merchants and their total risk-adjusted value per segment."""
    return valuation.segment_summary(Project(spark, base).ranking)


# Profiling ------------------------------------------------------------------

AUDIT_STAGES = ["swap_ids", "dedup", "date_range", "amount_floor", "merchant_join"]


def row_audit(spark: SparkSession, base: str) -> DataFrame:
    """Rows before and after each curation and enrichment stage.

    One pass: raw orders are grouped on their five order columns (a
    mergeable count of copies), flagged for a mapped user, the date span,
    the amount floor and a known merchant, and the stage counts are sums of
    those flags.
    """
    p = Project(spark, base)
    raw = p.raw("purchases")
    users = p.raw("user_map").select("user_id", F.lit(True).alias("__mapped"))
    known = p.merchants.select("merchant_abn").distinct().withColumn("__known", F.lit(True))
    rows = (raw.groupBy(*cleaning.ORDER_KEY_COLUMNS).agg(F.count(F.lit(1)).alias("__copies"))
            .join(users, "user_id", "left")
            .join(known, "merchant_abn", "left"))
    mapped = F.col("__mapped").isNotNull()
    in_range = mapped & F.col("order_datetime").between(
        F.lit(cleaning.ORDER_START), F.lit(cleaning.ORDER_END))
    floor = in_range & (F.col("dollar_value") > 1.0)
    merchant = floor & F.col("__known").isNotNull()
    counts = rows.agg(
        F.sum("__copies").alias("n_0"),
        F.coalesce(F.sum(F.when(mapped, F.col("__copies"))), F.lit(0)).alias("n_1"),
        F.count_if(mapped).alias("n_2"),
        F.count_if(in_range).alias("n_3"),
        F.count_if(floor).alias("n_4"),
        F.count_if(merchant).alias("n_5"))
    return profiling.stage_audit(counts, AUDIT_STAGES)


def missing_value_report(spark: SparkSession, base: str) -> DataFrame:
    """Missing values per column of the raw order table, in one pass."""
    return profiling.missing_values(Project(spark, base).raw("purchases"))


def describe_columns(spark: SparkSession, base: str) -> DataFrame:
    """Count, mean, stddev, min and max of amounts and of both label tables."""
    p = Project(spark, base)
    return (profiling.describe_column(p.curated, "dollar_value", "dollar_value")
            .unionByName(profiling.describe_column(
                p.consumer_labels, "fraud_probability", "consumer_fraud_probability"))
            .unionByName(profiling.describe_column(
                p.merchant_labels, "fraud_probability", "merchant_fraud_probability")))


def approx_amount_quartiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate amount quartiles per merchant over all curated orders."""
    return profiling.approx_quartiles(Project(spark, base).curated, "merchant_abn",
                                      "dollar_value")


def label_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Entities and how many of them carry a fraud label, per kind."""
    p = Project(spark, base)

    def coverage(kind, dim, key, labels):
        ents = dim.where(F.col(key).isNotNull()).select(key).distinct()
        flagged = ents.join(labels.select(key).distinct().withColumn("__l", F.lit(1)),
                            key, "left")
        return flagged.agg(F.lit(kind).alias("kind"),
                           F.count(F.lit(1)).alias("entities"),
                           F.count("__l").alias("labelled"))

    return (coverage("consumer", p.consumers, "consumer_id", p.consumer_labels)
            .unionByName(coverage("merchant", p.merchants, "merchant_abn", p.merchant_labels)))


def label_stats(spark: SparkSession, base: str) -> DataFrame:
    """Daily label count and mean per labelled consumer and merchant."""
    p = Project(spark, base)
    c = features.label_means(p.consumer_labels, "consumer_id").select(
        F.lit("consumer").alias("kind"), F.col("consumer_id").alias("entity_id"),
        "label_count", "mean_probability")
    m = features.label_means(p.merchant_labels, "merchant_abn").select(
        F.lit("merchant").alias("kind"), F.col("merchant_abn").alias("entity_id"),
        "label_count", "mean_probability")
    return c.unionByName(m)


def consumer_state_counts(spark: SparkSession, base: str) -> DataFrame:
    """Consumers per state (exact values; NULL is its own group)."""
    return profiling.value_counts(Project(spark, base).consumers, "state", "consumers")


def amount_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Fifty equal-width bins of enriched order values."""
    return profiling.equal_width_histogram(Project(spark, base).enriched,
                                           "dollar_value", 50)


def amount_density(spark: SparkSession, base: str) -> DataFrame:
    """Gaussian kernel density of enriched order values on 100 points."""
    return profiling.kernel_density(Project(spark, base).enriched, "dollar_value", 100)


def commission_box_stats(spark: SparkSession, base: str) -> DataFrame:
    """Box-plot figures of merchant commission per revenue level."""
    p = Project(spark, base)
    prof = sales.merchant_profitability(p.enriched).join(
        p.merchants.select("merchant_abn", "revenue_level"), "merchant_abn")
    return profiling.box_stats(prof, "revenue_level", "total_commission")


def order_calendar_features(spark: SparkSession, base: str) -> DataFrame:
    """Period, year, month, weekday and weekend flag of each curated order."""
    return features.order_calendar(Project(spark, base).curated)


def order_amount_zscore(spark: SparkSession, base: str) -> DataFrame:
    """Each order's amount in merchant standard deviations from its mean."""
    return features.order_amount_zscore(Project(spark, base).enriched)


def merchant_volume_zscore(spark: SparkSession, base: str) -> DataFrame:
    """Monthly order volume per merchant and its z-score over active months."""
    return features.merchant_volume_zscore(Project(spark, base).enriched)


def seasonal_fraud_profile(spark: SparkSession, base: str) -> DataFrame:
    """Orders and mean known consumer probability by month of the year."""
    return features.seasonal_profile(Project(spark, base).enriched)


# Regions --------------------------------------------------------------------

def fill_postcode_area(spark: SparkSession, base: str) -> DataFrame:
    """Missing area codes filled from the nearest postcode that has one."""
    return Project(spark, base).filled_postcodes.select("postcode", "lgacode",
                                                        "donor_postcode")


def impute_area_income(spark: SparkSession, base: str) -> DataFrame:
    """Income figures per postcode, copied from the nearest matched one
    where its area has no income row."""
    p = Project(spark, base)
    return regions.impute_area_income(p.filled_postcodes, p.raw("lga_income"))


def postcodes_without_income(spark: SparkSession, base: str) -> DataFrame:
    """Postcodes whose area code has no income row."""
    p = Project(spark, base)
    return regions.postcodes_without_income(p.filled_postcodes, p.raw("lga_income"))


def build_postcode_info(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """The postcode lookup with area codes and income filled, written as
    delimited text with a header."""
    folder = out_dir or run_folder(spark, "build_postcode_info")
    return publish_delimited(Project(spark, base).postcode_info, f"{folder}/postcode_info")


def build_state_fraud_rates(spark: SparkSession, base: str,
                            out_dir: str | None = None) -> DataFrame:
    """State victimisation rate and its relative standard error, written as
    delimited text with a header."""
    folder = out_dir or run_folder(spark, "build_state_fraud_rates")
    return publish_delimited(Project(spark, base).state_rates, f"{folder}/personal_fraud")


def regional_risk(spark: SparkSession, base: str) -> DataFrame:
    """Consumer fraud label statistics per postcode and per state."""
    return Project(spark, base).regional_risk


def region_risk_layer(spark: SparkSession, base: str) -> DataFrame:
    """GeoJSON features per postcode boundary with consumers and risk."""
    p = Project(spark, base)
    return regions.region_layer(p.raw("boundaries"), p.consumers, p.regional_risk)


# Features -------------------------------------------------------------------

def consumer_spend_profile(spark: SparkSession, base: str) -> DataFrame:
    """Mean, min, max, count and spread of order values per consumer."""
    return Project(spark, base).spend_profile.drop("total_value")


def consumer_income_ratios(spark: SparkSession, base: str) -> DataFrame:
    """Largest order and total spend over 1.5 years of postcode income."""
    return Project(spark, base).income_ratios


def consumer_risk_rank(spark: SparkSession, base: str) -> DataFrame:
    """Labelled consumers ranked by mean fraud probability."""
    return features.consumer_risk_rank(Project(spark, base).consumer_labels)


def consumer_trailing_week_orders(spark: SparkSession, base: str) -> DataFrame:
    """Per order, its consumer's orders over the eight days ending that day."""
    e = Project(spark, base).enriched.select("order_id", "consumer_id", "order_datetime")
    return features.trailing_order_counts(e).select(
        "order_id", "consumer_id", "order_datetime", "orders_last_7_days")


def consumer_level_features(spark: SparkSession, base: str) -> DataFrame:
    """Scaled, logged features per labelled consumer."""
    return Project(spark, base).consumer_features


def order_level_features(spark: SparkSession, base: str) -> DataFrame:
    """Per-order features of the order-level consumer fraud model."""
    return Project(spark, base).order_features.drop("consumer_id", "order_datetime")


def merchant_order_features(spark: SparkSession, base: str) -> DataFrame:
    """Per-order features of the merchant fraud model."""
    return Project(spark, base).merchant_features.drop("order_datetime")


CORRELATION_COLUMNS = ["label", "label_count", "mean_value", "max_value", "stddev_value",
                       "postcode_mean", "victimisation_rate", "max_over_mean",
                       "max_over_median", "total_over_mean", "total_over_median"]


def feature_correlation(spark: SparkSession, base: str) -> DataFrame:
    """Pearson correlation of every pair of consumer features and label."""
    return profiling.correlation_matrix(Project(spark, base).consumer_features,
                                        CORRELATION_COLUMNS)


def income_ratio_vs_label(spark: SparkSession, base: str) -> DataFrame:
    """Twenty bins of largest order over income with the mean label."""
    p = Project(spark, base)
    means = features.label_means(p.consumer_labels, "consumer_id").where(
        F.col("mean_probability").isNotNull())
    rows = p.income_ratios.join(means, "consumer_id")
    return profiling.binned_mean(rows, "max_over_mean", "mean_probability", 20,
                                 "consumers", "mean_label")



# Streaming ------------------------------------------------------------------

def _stream_orders(spark: SparkSession, base: str, folder: str, with_panel: bool):
    curated_path, panel_path = f"{folder}/curated_orders", f"{folder}/monthly_counts"
    # As a pattern, the name fits a single file as well as a folder of files.
    orders = f"{base.rstrip('/')}/{{purchases.parquet}}"
    run_order_stream(spark, orders, read_raw(spark, base, "user_map"),
                     curated_path, f"{folder}/stream_checkpoint",
                     panel_path=panel_path if with_panel else None)
    return curated_path, panel_path


def stream_curate_transactions(spark: SparkSession, base: str,
                               work_dir: str | None = None) -> DataFrame:
    """The curated order table maintained by the order stream.  A run over an
    earlier ``work_dir`` goes on where that one stopped."""
    folder = work_dir or run_folder(spark, "stream_curate_transactions")
    curated_path, _ = _stream_orders(spark, base, folder, False)
    return read_curated(spark, curated_path)


def stream_monthly_panel(spark: SparkSession, base: str, work_dir: str | None = None) -> DataFrame:
    """Monthly orders and revenue per merchant maintained by the stream.  A run
    over an earlier ``work_dir`` goes on where that one stopped."""
    folder = work_dir or run_folder(spark, "stream_monthly_panel")
    _, panel_path = _stream_orders(spark, base, folder, True)
    return read_panel(spark, panel_path)
