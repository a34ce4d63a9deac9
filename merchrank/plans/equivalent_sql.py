"""What the jobs compute, stated as plain SQL over the raw tables.

The tests run these statements on DuckDB, with every raw table registered
as a view under its own name, and compare the results with the Spark jobs.
They restate the definitions independently of the DataFrame code: shared
building blocks are the common table expressions below.  Money is handled
in integer cents and rounded half away from zero with integer division, as
the jobs do.
"""

from __future__ import annotations

# The English stop words that Spark ML removes by default.
_STOP_WORD_TEXT = """
i me my myself we our ours ourselves you your yours yourself yourselves he him his
himself she her hers herself it its itself they them their theirs themselves what which
who whom this that these those am is are was were be been being have has had having do
does did doing a an the and but if or because as until while of at by for with about
against between into through during before after above below to from up down in out on
off over under again further then once here there when where why how all any both each
few more most other some such no nor not only own same so than too very s t can will
just don should now i'll you'll he'll she'll we'll they'll i'd you'd he'd she'd we'd
they'd i'm you're he's she's it's we're they're i've we've you've they've isn't aren't
wasn't weren't haven't hasn't hadn't don't doesn't didn't won't wouldn't shan't
shouldn't mustn't can't couldn't cannot could here's how's let's ought that's there's
what's when's where's who's why's would
"""
_STOP_WORDS = ", ".join("'" + w.replace("'", "''") + "'" for w in _STOP_WORD_TEXT.split())

_TAGS = (r"^\s*[\(\[][\(\[](.*?)[\)\]]\s*,\s*[\(\[](.*?)[\)\]]\s*,\s*[\(\[](.*?)"
         r"[\)\]][\)\]]\s*$")

# Curated orders, cleaned merchants, daily labels and enriched orders.
BASE_CTES = f"""
curated AS (
  SELECT DISTINCT m.consumer_id, p.user_id, p.merchant_abn, p.dollar_value,
         p.order_id, p.order_datetime
  FROM purchases p JOIN user_map m ON p.user_id = m.user_id
  WHERE p.order_datetime BETWEEN DATE '2021-03-01' AND DATE '2022-08-28'
),
mparsed AS (
  SELECT merchant_abn, name,
         CASE WHEN regexp_matches(tags, '{_TAGS}') THEN lower(regexp_extract(tags, '{_TAGS}', 1)) END AS category,
         CASE WHEN regexp_matches(tags, '{_TAGS}') THEN regexp_extract(tags, '{_TAGS}', 2) END AS revenue_level,
         CASE WHEN regexp_matches(tags, '{_TAGS}') THEN regexp_extract(tags, '{_TAGS}', 3) END AS rate_field
  FROM merchant_records
),
merchants AS (
  SELECT DISTINCT merchant_abn, name, category, revenue_level, take_rate FROM (
    SELECT merchant_abn, name, category, revenue_level,
           CASE WHEN regexp_extract(rate_field, 'take rate:\\s*([0-9]+(?:\\.[0-9]+)?)', 1) <> ''
                THEN TRY_CAST(regexp_extract(rate_field, 'take rate:\\s*([0-9]+(?:\\.[0-9]+)?)', 1) AS DOUBLE)
           END AS take_rate
    FROM mparsed)
  WHERE revenue_level IN ('a', 'b', 'c', 'd', 'e') AND take_rate BETWEEN 0 AND 100
),
clabels AS (
  SELECT m.consumer_id, f.order_datetime, avg(f.fraud_probability) AS fraud_probability
  FROM (SELECT DISTINCT user_id, order_datetime, fraud_probability FROM consumer_fraud
        WHERE order_datetime BETWEEN DATE '2021-03-01' AND DATE '2022-08-28') f
  JOIN user_map m ON f.user_id = m.user_id
  GROUP BY m.consumer_id, f.order_datetime
),
mlabels AS (
  SELECT merchant_abn, order_datetime, avg(fraud_probability) AS fraud_probability
  FROM (SELECT DISTINCT merchant_abn, order_datetime, fraud_probability FROM merchant_fraud
        WHERE order_datetime BETWEEN DATE '2021-03-01' AND DATE '2022-08-28'
          AND merchant_abn IN (SELECT merchant_abn FROM merchants))
  GROUP BY merchant_abn, order_datetime
),
enriched AS (
  SELECT c.merchant_abn, c.order_datetime, c.consumer_id, c.dollar_value, c.order_id,
         cl.fraud_probability AS consumer_fp, ml.fraud_probability AS merchant_fp,
         m.name, m.category, m.revenue_level, m.take_rate
  FROM curated c
  JOIN merchants m ON c.merchant_abn = m.merchant_abn
  LEFT JOIN clabels cl ON cl.consumer_id = c.consumer_id AND cl.order_datetime = c.order_datetime
  LEFT JOIN mlabels ml ON ml.merchant_abn = c.merchant_abn AND ml.order_datetime = c.order_datetime
  WHERE c.dollar_value > 1
)"""

# Segment of each cleaned merchant.
SEGMENT_CTES = f"""
mtokens AS (
  SELECT *, list_filter(string_split_regex(lower(category), '\\W+'),
                        lambda x: x <> '' AND NOT list_contains([{_STOP_WORDS}], x)) AS tokens
  FROM merchants
),
rules AS (
  SELECT tokens, arg_max(segments, priority) AS segments FROM segment_rules GROUP BY tokens
),
segmented AS (
  SELECT t.merchant_abn, t.name, t.category, t.revenue_level, t.take_rate, r.segments
  FROM mtokens t LEFT JOIN rules r ON t.tokens = r.tokens
)"""


def _half_away(num: str, den: str, places: int = 2) -> str:
    """SQL for num / den rounded half away from zero, on integer operands."""
    scale = 10 ** places
    return (f"(CASE WHEN ({den}) = 0 THEN NULL ELSE "
            f"sign({num}) * sign({den}) * ((2 * abs({num}) * {scale} + abs({den})) "
            f"// (2 * abs({den}))) / {float(scale)} END)")


# Merchant-by-month panel over all history, the complete merchants and the
# per-merchant statistics of the panel cut to them.
PANEL_CTES = f"""
monthly AS (
  SELECT merchant_abn, strftime(order_datetime, '%Y-%m') AS period, take_rate,
         count(*) AS num_orders,
         sum(CAST(CAST(dollar_value AS DECIMAL(18,2)) * 100 AS HUGEINT)) AS rc,
         avg(merchant_fp) AS amf, avg(consumer_fp) AS acf
  FROM enriched GROUP BY ALL
),
rounded AS (
  SELECT merchant_abn, period, take_rate, num_orders, rc, rc / 100.0 AS revenue,
         {_half_away('rc', '100 * num_orders')} AS revenue_per_order,
         round(amf, 2) AS avg_merchant_fp, round(acf, 2) AS avg_consumer_fp,
         {_half_away('rc * CAST(CAST(take_rate AS DECIMAL(20,6)) * 1000000 AS HUGEINT)', '10000000000')} AS expected_profit
  FROM monthly
),
lagged AS (
  SELECT *,
    lag(revenue, 1) OVER w AS revenue_lag_1, lag(revenue, 2) OVER w AS revenue_lag_2,
    lag(revenue, 3) OVER w AS revenue_lag_3,
    lag(num_orders, 1) OVER w AS num_order_lag_1, lag(num_orders, 2) OVER w AS num_order_lag_2,
    lag(rc, 1) OVER w AS prev_rc
  FROM rounded WINDOW w AS (PARTITION BY merchant_abn ORDER BY period)
),
grown AS (
  SELECT *, {_half_away('rc - prev_rc', 'prev_rc')} AS revenue_growth FROM lagged
),
complete AS (
  SELECT merchant_abn, 15 AS months, sum(num_orders) AS orders FROM monthly
  WHERE period BETWEEN '2021-06' AND '2022-08'
  GROUP BY merchant_abn HAVING count(DISTINCT period) = 15
),
panel AS (
  SELECT g.*,
    lag(revenue_growth, 1) OVER w AS revenue_growth_lag_1,
    lag(revenue_growth, 2) OVER w AS revenue_growth_lag_2
  FROM grown g WINDOW w AS (PARTITION BY merchant_abn ORDER BY period)
  QUALIFY period BETWEEN '2021-06' AND '2022-08'
      AND merchant_abn IN (SELECT merchant_abn FROM complete)
),
metrics AS (
  SELECT merchant_abn, avg(revenue_growth) AS avg_growth,
    stddev_samp(revenue_growth) AS std_growth, avg(num_orders) AS avg_num_orders,
    avg(revenue_per_order) AS avg_revenue_per_order,
    stddev_samp(revenue) / nullif(avg(revenue), 0) AS revenue_cv,
    sum(avg_merchant_fp * num_orders) FILTER (WHERE avg_merchant_fp IS NOT NULL)
      / nullif(sum(num_orders) FILTER (WHERE avg_merchant_fp IS NOT NULL), 0) AS merchant_risk,
    sum(avg_consumer_fp * num_orders) FILTER (WHERE avg_consumer_fp IS NOT NULL)
      / nullif(sum(num_orders) FILTER (WHERE avg_consumer_fp IS NOT NULL), 0) AS consumer_risk,
    max(revenue) FILTER (WHERE period = '2022-08') AS last_revenue,
    max(take_rate) AS take_rate
  FROM panel GROUP BY merchant_abn
),
dcf AS (
  SELECT merchant_abn, last_revenue, avg_growth,
    last_revenue * pow(1 + avg_growth, 1) AS forecast_1,
    last_revenue * pow(1 + avg_growth, 2) AS forecast_2,
    last_revenue * pow(1 + avg_growth, 3) AS forecast_3,
    last_revenue * pow(1 + avg_growth, 1) / 1.055
      + last_revenue * pow(1 + avg_growth, 2) / pow(1.055, 2)
      + last_revenue * pow(1 + avg_growth, 3) / pow(1.055, 3) AS dcf,
    take_rate
  FROM metrics
),
trimmed AS (
  SELECT merchant_abn, std_growth FROM metrics
  WHERE std_growth BETWEEN (SELECT quantile_cont(std_growth, 0.01) FROM metrics)
                       AND (SELECT quantile_cont(std_growth, 0.99) FROM metrics)
),
valued AS (
  SELECT m.merchant_abn,
    d.dcf * d.take_rate / 100
      * (1 - (0.65 * coalesce(m.merchant_risk, 0) + 0.35 * coalesce(m.consumer_risk, 0)) / 100)
      * (1 / (1 + exp(-(m.avg_num_orders - (SELECT avg(avg_num_orders) FROM metrics)))))
      * (1 / (1 + m.revenue_cv)) AS risk_adjusted_epv
  FROM metrics m JOIN dcf d ON m.merchant_abn = d.merchant_abn
),
ranking AS (
  SELECT v.merchant_abn, s.name, s.segments, v.risk_adjusted_epv,
    CAST(row_number() OVER (PARTITION BY s.segments
         ORDER BY v.risk_adjusted_epv DESC, v.merchant_abn) AS INTEGER) AS segment_rank
  FROM valued v JOIN segmented s ON v.merchant_abn = s.merchant_abn
  WHERE v.risk_adjusted_epv IS NOT NULL AND s.segments IS NOT NULL
    AND v.merchant_abn IN (SELECT merchant_abn FROM trimmed)
)"""


def _with(*blocks: str) -> str:
    return "WITH " + ",".join(b.strip("\n") for b in blocks) + "\n"


_BASE = _with(BASE_CTES)
_SEG = _with(BASE_CTES, SEGMENT_CTES)
_PANEL = _with(BASE_CTES, SEGMENT_CTES, PANEL_CTES)

CURATED_ORDERS_SQL = _BASE + (
    "SELECT consumer_id, merchant_abn, dollar_value, order_id, order_datetime FROM curated")
CLEAN_MERCHANTS_SQL = _BASE + "SELECT * FROM merchants"
CLEAN_CONSUMERS_SQL = """
SELECT DISTINCT f[1] AS name, TRY_CAST(f[6] AS BIGINT) AS consumer_id, f[5] AS gender,
       f[3] AS state, TRY_CAST(f[4] AS INTEGER) AS postcode
FROM (SELECT string_split(record, '|') AS f FROM consumer_records)
"""
CONSUMER_LABELS_SQL = _BASE + "SELECT * FROM clabels"
MERCHANT_LABELS_SQL = _BASE + "SELECT * FROM mlabels"
ENRICHED_ORDERS_SQL = _BASE + "SELECT * FROM enriched"
MERCHANT_SALES_SQL = _BASE + """
SELECT merchant_abn, sum(CAST(CAST(dollar_value AS DECIMAL(18,2)) * 100 AS HUGEINT)) / 100.0 AS total_revenue,
       sum(CAST(CAST(dollar_value AS DECIMAL(18,2)) * 100 AS HUGEINT)) / 100.0 / count(*) AS average_order_value,
       count(*) AS total_orders
FROM enriched GROUP BY merchant_abn
"""
_PROFIT = """
profit AS (
  SELECT merchant_abn, max(name) AS name,
    CAST(sum(CAST(CAST(dollar_value AS DECIMAL(18,2)) * 100 AS HUGEINT)
             * CAST(CAST(take_rate AS DECIMAL(20,6)) * 1000000 AS HUGEINT)) AS DOUBLE) / 1e10 AS total_commission,
    sum(CAST(CAST(dollar_value AS DECIMAL(18,2)) * 100 AS HUGEINT)) / 100.0 AS total_revenue,
    sum(CAST(CAST(dollar_value AS DECIMAL(18,2)) * 100 AS HUGEINT)) / 100.0 / count(*) AS average_order_value,
    count(*) AS total_orders, avg(consumer_fp) AS avg_consumer_fp, avg(merchant_fp) AS avg_merchant_fp
  FROM enriched GROUP BY merchant_abn
)"""
MERCHANT_PROFITABILITY_SQL = _with(BASE_CTES, _PROFIT) + "SELECT * FROM profit"
COMMISSION_TOP10_SQL = _with(BASE_CTES, _PROFIT) + """
SELECT CAST(row_number() OVER (ORDER BY total_commission DESC, merchant_abn) AS INTEGER) AS rank_no,
       merchant_abn, name, total_commission, total_revenue, total_orders, avg_consumer_fp, avg_merchant_fp
FROM profit ORDER BY total_commission DESC, merchant_abn LIMIT 10
"""
TOP_REVENUE_SQL = _with(BASE_CTES, _PROFIT) + """
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, merchant_abn) AS INTEGER) AS rank_no,
       merchant_abn, total_revenue, total_orders
FROM profit ORDER BY total_revenue DESC, merchant_abn LIMIT 10
"""
LEVEL_SUMMARY_SQL = _BASE + """
SELECT revenue_level,
  CAST(sum(CAST(CAST(dollar_value AS DECIMAL(18,2)) * 100 AS HUGEINT)
           * CAST(CAST(take_rate AS DECIMAL(20,6)) * 1000000 AS HUGEINT)) AS DOUBLE) / 1e10 AS total_commission,
  count(*) AS num_orders, avg(merchant_fp) AS avg_merchant_fp
FROM enriched GROUP BY revenue_level
"""
TOP15_SHARE_SQL = _with(BASE_CTES, _PROFIT) + """
SELECT revenue_level, rank_no, merchant_abn, name, total_revenue,
       total_revenue / sum(total_revenue) OVER (PARTITION BY revenue_level) AS share
FROM (
  SELECT m.revenue_level, p.merchant_abn, p.name, p.total_revenue,
    CAST(row_number() OVER (PARTITION BY m.revenue_level ORDER BY p.total_revenue DESC, p.merchant_abn) AS INTEGER) AS rank_no
  FROM profit p JOIN merchants m ON p.merchant_abn = m.merchant_abn)
WHERE rank_no <= 15
"""
SEGMENTED_MERCHANTS_SQL = _SEG + "SELECT * FROM segmented"
SEGMENT_COUNTS_SQL = _SEG + "SELECT segments, count(*) AS merchants FROM segmented GROUP BY segments"
CATEGORY_TOKENS_SQL = _SEG + "SELECT tokens, count(*) AS merchants FROM mtokens GROUP BY tokens"
MONTHLY_PANEL_SQL = _PANEL + """
SELECT merchant_abn, period, take_rate, num_orders, revenue, revenue_per_order, avg_merchant_fp,
  avg_consumer_fp, expected_profit, revenue_lag_1, revenue_lag_2, revenue_lag_3, num_order_lag_1,
  num_order_lag_2, revenue_growth, revenue_growth_lag_1, revenue_growth_lag_2
FROM panel
"""
COMPLETE_MERCHANTS_SQL = _PANEL + "SELECT * FROM complete"
GROWTH_STATS_SQL = _PANEL + """
SELECT merchant_abn, avg_growth, std_growth, avg_num_orders, avg_revenue_per_order, revenue_cv
FROM metrics
"""
WEIGHTED_RISK_SQL = _PANEL + "SELECT merchant_abn, merchant_risk, consumer_risk FROM metrics"
GROWTH_TRIM_SQL = _PANEL + "SELECT * FROM trimmed"
GLOBAL_MEAN_ORDERS_SQL = _PANEL + (
    "SELECT count(*) AS merchants, avg(avg_num_orders) AS global_mean_orders FROM metrics")
GROWTH_DCF_SQL = _PANEL + """
SELECT merchant_abn, last_revenue, avg_growth, forecast_1, forecast_2, forecast_3, dcf,
       dcf * take_rate / 100 AS epv
FROM dcf
"""
TOP_GROWTH_SQL = _PANEL + """
SELECT CAST(row_number() OVER (ORDER BY avg_growth DESC NULLS LAST, merchant_abn) AS INTEGER) AS rank_no,
       merchant_abn, avg_growth, std_growth
FROM metrics ORDER BY avg_growth DESC NULLS LAST, merchant_abn LIMIT 5
"""
TOP_VOLATILE_SQL = _PANEL + """
SELECT CAST(row_number() OVER (ORDER BY std_growth DESC, merchant_abn) AS INTEGER) AS rank_no,
       merchant_abn, std_growth, avg_growth
FROM metrics WHERE std_growth IS NOT NULL ORDER BY std_growth DESC, merchant_abn LIMIT 10
"""
RANKING_SQL = _PANEL + "SELECT * FROM ranking"
PORTFOLIO_SQL = _PANEL + "SELECT * FROM ranking WHERE segment_rank <= 20"
SEGMENT_VALUE_SQL = _PANEL + (
    "SELECT segments, count(*) AS merchants, sum(risk_adjusted_epv) AS total_value "
    "FROM ranking GROUP BY segments")

# Profiling -------------------------------------------------------------------

_AUDIT = """
audit_groups AS (
  SELECT user_id, merchant_abn, dollar_value, order_id, order_datetime, count(*) AS copies
  FROM purchases GROUP BY ALL
),
audit_flags AS (
  SELECT g.*, m.user_id IS NOT NULL AS mapped, k.merchant_abn IS NOT NULL AS known
  FROM audit_groups g
  LEFT JOIN user_map m ON g.user_id = m.user_id
  LEFT JOIN (SELECT DISTINCT merchant_abn FROM merchants) k ON g.merchant_abn = k.merchant_abn
),
audit_counts AS (
  SELECT sum(copies) AS n0, coalesce(sum(copies) FILTER (WHERE mapped), 0) AS n1,
    count(*) FILTER (WHERE mapped) AS n2,
    count(*) FILTER (WHERE mapped AND order_datetime BETWEEN DATE '2021-03-01' AND DATE '2022-08-28') AS n3,
    count(*) FILTER (WHERE mapped AND order_datetime BETWEEN DATE '2021-03-01' AND DATE '2022-08-28'
                     AND dollar_value > 1) AS n4,
    count(*) FILTER (WHERE mapped AND order_datetime BETWEEN DATE '2021-03-01' AND DATE '2022-08-28'
                     AND dollar_value > 1 AND known) AS n5
  FROM audit_flags
),
audit_rows AS (
  SELECT 'swap_ids' AS stage, n0 AS b, n1 AS a FROM audit_counts
  UNION ALL SELECT 'dedup', n1, n2 FROM audit_counts
  UNION ALL SELECT 'date_range', n2, n3 FROM audit_counts
  UNION ALL SELECT 'amount_floor', n3, n4 FROM audit_counts
  UNION ALL SELECT 'merchant_join', n4, n5 FROM audit_counts
)"""
ROW_AUDIT_SQL = _with(BASE_CTES, _AUDIT) + f"""
SELECT stage, CAST(b AS BIGINT) AS rows_before, CAST(a AS BIGINT) AS rows_after,
       {_half_away('CAST((b - a) * 100 AS HUGEINT)', 'CAST(b AS HUGEINT)')} AS pct_removed
FROM audit_rows
"""
MISSING_VALUES_SQL = """
SELECT count(*) FILTER (WHERE user_id IS NULL) AS user_id_missing_count,
  count(*) FILTER (WHERE merchant_abn IS NULL) AS merchant_abn_missing_count,
  count(*) FILTER (WHERE dollar_value IS NULL OR isnan(dollar_value)) AS dollar_value_missing_count,
  count(*) FILTER (WHERE order_id IS NULL) AS order_id_missing_count,
  count(*) FILTER (WHERE order_datetime IS NULL) AS order_datetime_missing_count,
  count(*) FILTER (WHERE snapshot IS NULL) AS snapshot_missing_count
FROM purchases
"""
DESCRIBE_SQL = _BASE + """
SELECT 'dollar_value' AS column_name, count(dollar_value) AS n, avg(dollar_value) AS mean,
  stddev_samp(dollar_value) AS stddev, min(dollar_value) AS min, max(dollar_value) AS max FROM curated
UNION ALL
SELECT 'consumer_fraud_probability', count(fraud_probability), avg(fraud_probability),
  stddev_samp(fraud_probability), min(fraud_probability), max(fraud_probability) FROM clabels
UNION ALL
SELECT 'merchant_fraud_probability', count(fraud_probability), avg(fraud_probability),
  stddev_samp(fraud_probability), min(fraud_probability), max(fraud_probability) FROM mlabels
"""
_CONSUMERS = """
consumers AS (
  SELECT DISTINCT f[1] AS name, TRY_CAST(f[6] AS BIGINT) AS consumer_id, f[5] AS gender,
         f[3] AS state, TRY_CAST(f[4] AS INTEGER) AS postcode
  FROM (SELECT string_split(record, '|') AS f FROM consumer_records)
)"""
LABEL_COVERAGE_SQL = _with(BASE_CTES, _CONSUMERS) + """
SELECT 'consumer' AS kind, count(*) AS entities,
  count(*) FILTER (WHERE consumer_id IN (SELECT consumer_id FROM clabels)) AS labelled
FROM (SELECT DISTINCT consumer_id FROM consumers WHERE consumer_id IS NOT NULL)
UNION ALL
SELECT 'merchant', count(*),
  count(*) FILTER (WHERE merchant_abn IN (SELECT merchant_abn FROM mlabels))
FROM (SELECT DISTINCT merchant_abn FROM merchants)
"""
LABEL_STATS_SQL = _BASE + """
SELECT 'consumer' AS kind, consumer_id AS entity_id, count(*) AS label_count,
  avg(fraud_probability) AS mean_probability FROM clabels GROUP BY consumer_id
UNION ALL
SELECT 'merchant', merchant_abn, count(*), avg(fraud_probability) FROM mlabels GROUP BY merchant_abn
"""
STATE_COUNTS_SQL = _with(_CONSUMERS) + (
    "SELECT state, count(*) AS consumers FROM consumers GROUP BY state")
HISTOGRAM_SQL = _BASE + """, hb AS (
  SELECT min(dollar_value) AS lo, (max(dollar_value) - min(dollar_value)) / 50.0 AS width
  FROM enriched HAVING count(*) > 0),
hc AS (
  SELECT CASE WHEN width = 0 THEN 1
              ELSE least(CAST(floor((dollar_value - lo) / width) AS INTEGER) + 1, 50) END AS bin,
         count(*) AS n
  FROM enriched, hb GROUP BY 1)
SELECT CAST(g.bin AS INTEGER) AS bin, lo + (g.bin - 1) * width AS lower, lo + g.bin * width AS upper,
       CAST(coalesce(hc.n, 0) AS BIGINT) AS orders
FROM range(1, 51) g(bin) CROSS JOIN hb LEFT JOIN hc ON hc.bin = g.bin
"""
CALENDAR_SQL = _BASE + """
SELECT order_id, strftime(order_datetime, '%Y-%m') AS period, CAST(year(order_datetime) AS INTEGER) AS year,
  CAST(month(order_datetime) AS INTEGER) AS month, CAST(dayofweek(order_datetime) + 1 AS INTEGER) AS weekday,
  CASE WHEN dayofweek(order_datetime) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend
FROM curated
"""
AMOUNT_ZSCORE_SQL = _BASE + """
SELECT order_id, merchant_abn, dollar_value,
  CASE WHEN s IS NULL OR s = 0 THEN 0.0 ELSE (dollar_value - m) / s END AS std_diff_dollar_value
FROM (SELECT *, avg(dollar_value) OVER w AS m, stddev_samp(dollar_value) OVER w AS s
      FROM enriched WINDOW w AS (PARTITION BY merchant_abn))
"""
VOLUME_ZSCORE_SQL = _BASE + """
SELECT merchant_abn, period, monthly_order_volume,
  CASE WHEN s IS NULL OR s = 0 THEN 0.0 ELSE (monthly_order_volume - m) / s END AS std_diff_order_volume
FROM (SELECT *, avg(monthly_order_volume) OVER w AS m, stddev_samp(monthly_order_volume) OVER w AS s
      FROM (SELECT merchant_abn, strftime(order_datetime, '%Y-%m') AS period,
                   count(*) AS monthly_order_volume FROM enriched GROUP BY ALL)
      WINDOW w AS (PARTITION BY merchant_abn))
"""
SEASONAL_SQL = _BASE + """
SELECT CAST(month(order_datetime) AS INTEGER) AS month, count(*) AS num_orders,
  avg(consumer_fp) AS mean_consumer_fp
FROM enriched GROUP BY 1
"""
SPEND_PROFILE_SQL = _BASE + """
SELECT consumer_id, avg(dollar_value) AS mean_value, min(dollar_value) AS min_value,
  max(dollar_value) AS max_value, count(*) AS num_orders, stddev_samp(dollar_value) AS stddev_value
FROM enriched GROUP BY consumer_id
"""
TRAILING_WEEK_SQL = _BASE + """
SELECT order_id, consumer_id, order_datetime,
  count(*) OVER (PARTITION BY consumer_id ORDER BY order_datetime
                 RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND CURRENT ROW) AS orders_last_7_days
FROM enriched
"""
RISK_RANK_SQL = _BASE + """
SELECT consumer_id, mean_probability,
  CAST(rank() OVER (ORDER BY mean_probability DESC) AS INTEGER) AS risk_rank
FROM (SELECT consumer_id, avg(fraud_probability) AS mean_probability FROM clabels GROUP BY 1)
WHERE mean_probability IS NOT NULL
"""
REGIONAL_RISK_SQL = _with(BASE_CTES, _CONSUMERS) + """
SELECT 'postcode' AS level, lpad(CAST(c.postcode AS VARCHAR), 4, '0') AS region, count(*) AS label_rows,
  avg(l.fraud_probability) AS mean_probability, max(l.fraud_probability) AS max_probability
FROM clabels l JOIN consumers c ON l.consumer_id = c.consumer_id
WHERE c.postcode IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'state', c.state, count(*), avg(l.fraud_probability), max(l.fraud_probability)
FROM clabels l JOIN consumers c ON l.consumer_id = c.consumer_id
WHERE c.state IS NOT NULL GROUP BY 2
"""

# Regions ----------------------------------------------------------------------

_POSTCODES = """
kept AS (
  SELECT postcode, state, long, lat, lgacode FROM postcodes
  QUALIFY row_number() OVER (PARTITION BY postcode ORDER BY line_no) = 1
),
area_donors AS (
  SELECT * FROM kept WHERE lgacode IS NOT NULL AND long IS NOT NULL AND lat IS NOT NULL
),
area_fill AS (
  SELECT t.postcode, d.lgacode, d.postcode AS donor
  FROM kept t JOIN area_donors d ON TRUE
  WHERE t.lgacode IS NULL AND t.long IS NOT NULL AND t.lat IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY t.postcode ORDER BY
    (t.long - d.long) * (t.long - d.long) + (t.lat - d.lat) * (t.lat - d.lat), d.postcode) = 1
),
filled AS (
  SELECT k.postcode, k.state, k.long, k.lat, coalesce(k.lgacode, f.lgacode) AS lgacode,
         CASE WHEN k.lgacode IS NULL THEN f.donor END AS donor_postcode
  FROM kept k LEFT JOIN area_fill f ON k.postcode = f.postcode
),
income AS (
  SELECT CAST(trim(lga) AS INTEGER) AS lga,
    CASE WHEN lower(trim(median_age)) = 'np' THEN 42 ELSE TRY_CAST(replace(trim(median_age), ',', '') AS INTEGER) END AS median_age,
    CASE WHEN lower(trim(median_age)) = 'np' THEN 58591 ELSE TRY_CAST(replace(trim(median_income), ',', '') AS INTEGER) END AS median_income,
    CASE WHEN lower(trim(median_age)) = 'np' THEN 75878 ELSE TRY_CAST(replace(trim(mean_income), ',', '') AS INTEGER) END AS mean_income
  FROM lga_income WHERE regexp_full_match(trim(lga), '[0-9]+')
),
own_income AS (
  SELECT f.postcode, f.long, f.lat, i.median_age, i.median_income, i.mean_income
  FROM filled f JOIN income i ON f.lgacode = i.lga
),
copied_income AS (
  SELECT t.postcode, d.median_age, d.median_income, d.mean_income
  FROM filled t JOIN own_income d ON d.long IS NOT NULL AND d.lat IS NOT NULL
  WHERE t.postcode NOT IN (SELECT postcode FROM own_income)
    AND t.long IS NOT NULL AND t.lat IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY t.postcode ORDER BY
    (t.long - d.long) * (t.long - d.long) + (t.lat - d.lat) * (t.lat - d.lat), d.postcode) = 1
),
area_income AS (
  SELECT postcode, median_age, median_income, mean_income, FALSE AS imputed FROM own_income
  UNION ALL SELECT postcode, median_age, median_income, mean_income, TRUE FROM copied_income
  UNION ALL SELECT postcode, NULL::INTEGER, NULL::INTEGER, NULL::INTEGER, FALSE FROM filled
    WHERE postcode NOT IN (SELECT postcode FROM own_income)
      AND postcode NOT IN (SELECT postcode FROM copied_income)
),
postcode_info AS (
  SELECT f.postcode, f.state, f.long, f.lat, f.lgacode, a.median_age, a.median_income, a.mean_income
  FROM filled f LEFT JOIN area_income a ON f.postcode = a.postcode
)"""
FILL_POSTCODE_AREA_SQL = _with(_POSTCODES) + "SELECT postcode, lgacode, donor_postcode FROM filled"
IMPUTE_AREA_INCOME_SQL = _with(_POSTCODES) + "SELECT * FROM area_income"
POSTCODES_WITHOUT_INCOME_SQL = _with(_POSTCODES) + """
SELECT postcode, lgacode FROM filled WHERE lgacode IS NULL OR lgacode NOT IN (SELECT lga FROM income)
"""
POSTCODE_INFO_SQL = _with(_POSTCODES) + "SELECT * FROM postcode_info"
STATE_RATES_SQL = """
WITH r AS (SELECT s.sheet, coalesce(c.state_code, s.state_name) AS state, s.value
           FROM fraud_survey s LEFT JOIN state_codes c ON s.state_name = c.state_name)
SELECT state, max(value) FILTER (WHERE sheet = '4a') AS victimisation_rate,
       max(value) FILTER (WHERE sheet = '4b') AS rse_percent
FROM r GROUP BY state
HAVING count(*) FILTER (WHERE sheet = '4a') > 0 AND count(*) FILTER (WHERE sheet = '4b') > 0
"""
INCOME_RATIOS_SQL = _with(BASE_CTES, _CONSUMERS, _POSTCODES) + """, home AS (
  SELECT consumer_id, postcode, state FROM consumers
  WHERE postcode IS NOT NULL AND consumer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY consumer_id ORDER BY postcode, state NULLS LAST) = 1),
spend AS (
  SELECT consumer_id, max(dollar_value) AS max_value,
    sum(CAST(CAST(dollar_value AS DECIMAL(18,2)) * 100 AS HUGEINT)) / 100.0 AS total_value
  FROM enriched GROUP BY consumer_id)
SELECT s.consumer_id, h.postcode, h.state,
  s.max_value / nullif(p.mean_income * 1.5, 0) AS max_over_mean,
  s.max_value / nullif(p.median_income * 1.5, 0) AS max_over_median,
  s.total_value / nullif(p.mean_income * 1.5, 0) AS total_over_mean,
  s.total_value / nullif(p.median_income * 1.5, 0) AS total_over_median
FROM spend s JOIN home h ON s.consumer_id = h.consumer_id
JOIN postcode_info p ON h.postcode = p.postcode
"""

# Features ---------------------------------------------------------------------

_PROFIT_BY_LEVEL = """
level_values AS (
  SELECT m.revenue_level, p.total_commission AS v
  FROM profit p JOIN merchants m ON p.merchant_abn = m.merchant_abn
),
level_q AS (
  SELECT revenue_level, count(v) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
         quantile_cont(v, 0.75) AS q3
  FROM level_values GROUP BY revenue_level
)"""
COMMISSION_BOX_SQL = _with(BASE_CTES, _PROFIT, _PROFIT_BY_LEVEL) + """
SELECT q.revenue_level, q.n, q.q1, q.median, q.q3,
  min(v.v) FILTER (WHERE v.v >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
  max(v.v) FILTER (WHERE v.v <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
  count(*) FILTER (WHERE v.v < q.q1 - 1.5 * (q.q3 - q.q1) OR v.v > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM level_q q JOIN level_values v ON q.revenue_level = v.revenue_level
GROUP BY q.revenue_level, q.n, q.q1, q.median, q.q3
"""
MERCHANT_ORDER_FEATURES_SQL = _BASE + """, vol AS (
  SELECT merchant_abn, period, monthly_order_volume,
    CASE WHEN s IS NULL OR s = 0 THEN 0.0 ELSE (monthly_order_volume - m) / s END AS std_diff_order_volume
  FROM (SELECT *, avg(monthly_order_volume) OVER w AS m, stddev_samp(monthly_order_volume) OVER w AS s
        FROM (SELECT merchant_abn, strftime(order_datetime, '%Y-%m') AS period,
                     count(*) AS monthly_order_volume FROM enriched GROUP BY ALL)
        WINDOW w AS (PARTITION BY merchant_abn))),
amt AS (
  SELECT *, avg(dollar_value) OVER w AS am, stddev_samp(dollar_value) OVER w AS asd
  FROM enriched WINDOW w AS (PARTITION BY merchant_abn))
SELECT a.order_id, a.merchant_abn, a.merchant_fp, a.revenue_level, a.take_rate,
  CAST(year(a.order_datetime) AS INTEGER) AS year, CAST(month(a.order_datetime) AS INTEGER) AS month,
  CAST(dayofweek(a.order_datetime) + 1 AS INTEGER) AS weekday,
  CASE WHEN dayofweek(a.order_datetime) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend,
  a.dollar_value,
  CASE WHEN a.asd IS NULL OR a.asd = 0 THEN 0.0 ELSE (a.dollar_value - a.am) / a.asd END AS std_diff_dollar_value,
  v.monthly_order_volume, v.std_diff_order_volume
FROM amt a JOIN vol v ON a.merchant_abn = v.merchant_abn
  AND strftime(a.order_datetime, '%Y-%m') = v.period
"""
ORDER_LEVEL_FEATURES_SQL = (INCOME_RATIOS_SQL[:INCOME_RATIOS_SQL.rindex("SELECT s.consumer_id")]
                            .rstrip() + """,
ratios AS (
  SELECT s.consumer_id, h.postcode, s.max_value,
    s.max_value / nullif(p.mean_income * 1.5, 0) AS max_over_mean,
    s.max_value / nullif(p.median_income * 1.5, 0) AS max_over_median
  FROM spend s JOIN home h ON s.consumer_id = h.consumer_id
  JOIN postcode_info p ON h.postcode = p.postcode),
pc_mean AS (
  SELECT c.postcode, avg(l.fraud_probability) AS postcode_mean
  FROM clabels l JOIN consumers c ON l.consumer_id = c.consumer_id
  WHERE c.postcode IS NOT NULL GROUP BY c.postcode),
sd AS (SELECT consumer_id, stddev_samp(dollar_value) AS stddev_value FROM enriched GROUP BY 1),
counted AS (
  SELECT *, count(*) OVER (PARTITION BY consumer_id ORDER BY order_datetime
                           RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND CURRENT ROW) AS orders_last_7_days
  FROM enriched)
SELECT e.order_id, e.consumer_fp, e.dollar_value, r.max_value, sd.stddev_value, pm.postcode_mean,
  r.max_over_mean, r.max_over_median, e.orders_last_7_days,
  CAST(month(e.order_datetime) AS INTEGER) AS month,
  CAST(dayofweek(e.order_datetime) + 1 AS INTEGER) AS weekday,
  CASE WHEN dayofweek(e.order_datetime) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend
FROM counted e JOIN ratios r ON e.consumer_id = r.consumer_id
JOIN sd ON e.consumer_id = sd.consumer_id
LEFT JOIN pc_mean pm ON r.postcode = pm.postcode
WHERE e.order_datetime >= DATE '2021-03-07'
""")

_SCALED = ["mean_value", "max_value", "stddev_value", "postcode_mean", "victimisation_rate",
           "max_over_mean", "max_over_median", "total_over_mean", "total_over_median"]
CONSUMER_FEATURES_SQL = (INCOME_RATIOS_SQL[:INCOME_RATIOS_SQL.rindex("SELECT s.consumer_id")]
                         .rstrip() + """,
ratios AS (
  SELECT s.consumer_id, h.postcode, h.state,
    s.max_value / nullif(p.mean_income * 1.5, 0) AS max_over_mean,
    s.max_value / nullif(p.median_income * 1.5, 0) AS max_over_median,
    s.total_value / nullif(p.mean_income * 1.5, 0) AS total_over_mean,
    s.total_value / nullif(p.median_income * 1.5, 0) AS total_over_median
  FROM spend s JOIN home h ON s.consumer_id = h.consumer_id
  JOIN postcode_info p ON h.postcode = p.postcode),
rates AS (""" + STATE_RATES_SQL + """),
lab AS (SELECT consumer_id, avg(fraud_probability) AS label, count(*) AS label_count
        FROM clabels GROUP BY consumer_id),
prof AS (SELECT consumer_id, avg(dollar_value) AS mean_value, max(dollar_value) AS max_value,
                stddev_samp(dollar_value) AS stddev_value FROM enriched GROUP BY consumer_id),
pc_mean AS (
  SELECT c.postcode, avg(l.fraud_probability) AS postcode_mean
  FROM clabels l JOIN consumers c ON l.consumer_id = c.consumer_id
  WHERE c.postcode IS NOT NULL GROUP BY c.postcode),
feature_rows AS (
  SELECT l.consumer_id, l.label, l.label_count, p.mean_value, p.max_value, p.stddev_value,
    pm.postcode_mean, rt.victimisation_rate, r.max_over_mean, r.max_over_median,
    r.total_over_mean, r.total_over_median
  FROM lab l JOIN ratios r ON l.consumer_id = r.consumer_id
  JOIN rates rt ON r.state = rt.state
  JOIN prof p ON l.consumer_id = p.consumer_id
  LEFT JOIN pc_mean pm ON r.postcode = pm.postcode),
sds AS (SELECT """ + ", ".join(f"stddev_samp({c}) AS s_{c}" for c in _SCALED) + """ FROM feature_rows)
SELECT consumer_id, label, label_count, """ + ", ".join(
    f"CASE WHEN {c} / nullif(s_{c}, 0) > 0 THEN ln({c} / nullif(s_{c}, 0)) END AS {c}"
    for c in _SCALED) + """
FROM feature_rows CROSS JOIN sds
""")

_CORR_COLS = ["label", "label_count"] + _SCALED


def _corr_select(a: str, b: str) -> str:
    both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    n = f"count(*) FILTER (WHERE {both})"
    corr = (f"covar_samp({a}, {b}) FILTER (WHERE {both}) / nullif(stddev_samp({a}) FILTER "
            f"(WHERE {both}) * stddev_samp({b}) FILTER (WHERE {both}), 0)")
    return (f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN {n} >= 2 THEN {corr} END "
            f"AS correlation, {n} AS n FROM cf")


FEATURE_CORRELATION_SQL = (CONSUMER_FEATURES_SQL.rstrip().replace(
    "\nSELECT consumer_id, label, label_count, ", ",\ncf AS (SELECT consumer_id, label, label_count, ", 1)
    + ")\n" + "\nUNION ALL\n".join(_corr_select(a, b) for a in _CORR_COLS for b in _CORR_COLS) + "\n")

INCOME_RATIO_BINS_SQL = (INCOME_RATIOS_SQL.rstrip().replace(
    "\nSELECT s.consumer_id, h.postcode, h.state,", ",\nir AS (SELECT s.consumer_id, h.postcode, h.state,", 1)
    + """),
xy AS (SELECT ir.max_over_mean AS x, l.m AS y FROM ir
       JOIN (SELECT consumer_id, avg(fraud_probability) AS m FROM clabels GROUP BY 1) l
         ON ir.consumer_id = l.consumer_id
       WHERE l.m IS NOT NULL AND ir.max_over_mean IS NOT NULL),
b AS (SELECT min(x) AS lo, max(x) - min(x) AS span FROM xy),
binned AS (SELECT CASE WHEN span = 0 THEN 1
                       ELSE least(CAST(floor(20.0 * (x - lo) / span) AS INTEGER) + 1, 20) END AS bin,
                  y, lo, span FROM xy CROSS JOIN b)
SELECT bin, lo + (bin - 1) * span / 20.0 AS lower, lo + (bin - 1) * span / 20.0 + span / 20.0 AS upper,
       count(*) AS consumers, avg(y) AS mean_label
FROM binned GROUP BY bin, lo, span
""")

# Buyers -----------------------------------------------------------------------

_HOME_INCOME = INCOME_RATIOS_SQL[:INCOME_RATIOS_SQL.rindex("SELECT s.consumer_id")].rstrip()

SUSPICIOUS_ORDERS_SQL = _HOME_INCOME + """,
value_stats AS (SELECT merchant_abn, avg(dollar_value) AS m, stddev_samp(dollar_value) AS s
                FROM enriched GROUP BY merchant_abn),
judged AS (
  SELECT e.order_id, e.consumer_id, e.merchant_abn, e.order_datetime, e.dollar_value,
    CASE WHEN v.s IS NULL OR v.s = 0 THEN 0.0 ELSE (e.dollar_value - v.m) / v.s END
      AS std_diff_dollar_value,
    (SELECT sum(y.dollar_value) FROM enriched y WHERE y.consumer_id = e.consumer_id
       AND y.order_datetime BETWEEN e.order_datetime - 364 AND e.order_datetime)
      / nullif(p.median_income, 0) AS income_share
  FROM enriched e JOIN value_stats v ON e.merchant_abn = v.merchant_abn
  LEFT JOIN home h ON e.consumer_id = h.consumer_id
  LEFT JOIN postcode_info p ON h.postcode = p.postcode)
SELECT *, abs(std_diff_dollar_value) > 2 AS unusual_amount,
  coalesce(income_share > 0.7, false) AS over_income
FROM judged WHERE abs(std_diff_dollar_value) > 2 OR income_share > 0.7
"""
SEGMENT_PROFILE_SQL = (
    _with(BASE_CTES, SEGMENT_CTES, _CONSUMERS, _POSTCODES) + ", rates AS (" + STATE_RATES_SQL + """),
home AS (
  SELECT consumer_id, postcode, state FROM consumers
  WHERE postcode IS NOT NULL AND consumer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY consumer_id ORDER BY postcode, state NULLS LAST) = 1),
bought AS (
  SELECT g.segments, coalesce(h.state, 'unknown') AS state, e.consumer_id, e.dollar_value,
    e.consumer_fp, p.median_income
  FROM enriched e JOIN segmented g ON e.merchant_abn = g.merchant_abn AND g.segments IS NOT NULL
  LEFT JOIN home h ON e.consumer_id = h.consumer_id
  LEFT JOIN postcode_info p ON h.postcode = p.postcode),
incomes AS (
  SELECT segments, state, avg(median_income) AS mean_income
  FROM (SELECT DISTINCT segments, state, consumer_id, median_income FROM bought) GROUP BY ALL)
SELECT b.segments, b.state, count(DISTINCT b.consumer_id) AS consumers, count(*) AS orders,
  sum(b.dollar_value) AS revenue, avg(b.consumer_fp) AS mean_consumer_fp,
  any_value(i.mean_income) AS mean_income, any_value(r.victimisation_rate) AS victimisation_rate
FROM bought b JOIN incomes i ON b.segments = i.segments AND b.state = i.state
LEFT JOIN rates r ON b.state = r.state
GROUP BY b.segments, b.state
""")
PORTFOLIO_OVERLAP_SQL = _PANEL + """, bought AS (
  SELECT DISTINCT e.merchant_abn, e.consumer_id FROM enriched e
  JOIN ranking r ON e.merchant_abn = r.merchant_abn AND r.segment_rank <= 20),
sizes AS (SELECT merchant_abn, count(*) AS buyers FROM bought GROUP BY merchant_abn),
pairs AS (
  SELECT a.merchant_abn AS merchant_a, b.merchant_abn AS merchant_b, count(*) AS shared_buyers
  FROM bought a JOIN bought b ON a.consumer_id = b.consumer_id AND a.merchant_abn < b.merchant_abn
  GROUP BY ALL)
SELECT merchant_a, merchant_b, a.buyers AS buyers_a, b.buyers AS buyers_b, shared_buyers,
  shared_buyers / least(a.buyers, b.buyers) AS overlap
FROM pairs JOIN sizes a ON merchant_a = a.merchant_abn JOIN sizes b ON merchant_b = b.merchant_abn
"""

# Deliveries -------------------------------------------------------------------

CHANGED_MONTHS_SQL = _BASE + """, arrived AS (
  SELECT order_id, min(snapshot) AS snapshot FROM purchases GROUP BY order_id),
added AS (
  SELECT a.snapshot, strftime(c.order_datetime, '%Y-%m') AS period, count(*) AS n,
    coalesce(sum(CAST(c.dollar_value AS DECIMAL(18,2))), 0) AS v
  FROM curated c JOIN arrived a ON c.order_id = a.order_id GROUP BY ALL),
summed AS (
  SELECT *, sum(n) OVER w AS orders, sum(v) OVER w AS revenue FROM added
  WINDOW w AS (PARTITION BY period ORDER BY snapshot))
SELECT snapshot, period, CAST(orders - n AS BIGINT) AS orders_before,
  CAST(orders AS BIGINT) AS orders_after,
  CAST(revenue - v AS DOUBLE) AS revenue_before, CAST(revenue AS DOUBLE) AS revenue_after
FROM summed
"""

# Unusable rows ------------------------------------------------------------------

QUARANTINE_SQL = _BASE + """, judged AS (
  SELECT 'purchases' AS table_name, order_id AS row_key,
    CASE WHEN user_id NOT IN (SELECT user_id FROM user_map) THEN 'unknown_user' END AS unknown,
    order_datetime AS day FROM purchases
  UNION ALL SELECT 'consumer_fraud', user_id || '|' || strftime(order_datetime, '%Y-%m-%d'),
    CASE WHEN user_id NOT IN (SELECT user_id FROM user_map) THEN 'unknown_user' END,
    order_datetime FROM consumer_fraud
  UNION ALL SELECT 'merchant_fraud', merchant_abn || '|' || strftime(order_datetime, '%Y-%m-%d'),
    CASE WHEN merchant_abn NOT IN (SELECT merchant_abn FROM merchants) THEN 'unknown_merchant' END,
    order_datetime FROM merchant_fraud),
reasons AS (
  SELECT table_name, row_key, coalesce(unknown, CASE WHEN day BETWEEN DATE '2021-03-01'
    AND DATE '2022-08-28' THEN NULL ELSE 'out_of_range' END) AS reason FROM judged
  UNION ALL SELECT 'merchant_records', CAST(merchant_abn AS VARCHAR),
    CASE WHEN tags IS NULL THEN 'no_tags'
      WHEN regexp_extract(tags, '^\\s*[\\(\\[]{2}.*?[\\)\\]]\\s*,\\s*[\\(\\[](.*?)[\\)\\]]', 1)
        NOT IN ('a', 'b', 'c', 'd', 'e') THEN 'bad_level'
      WHEN merchant_abn NOT IN (SELECT merchant_abn FROM merchants) THEN 'bad_rate' END
  FROM merchant_records
  UNION ALL SELECT 'consumer_records', record,
    CASE WHEN TRY_CAST(string_split(record, '|')[6] AS BIGINT) IS NULL THEN 'no_consumer_id' END
  FROM consumer_records)
SELECT table_name, row_key, reason, count(*) AS num_rows
FROM reasons WHERE reason IS NOT NULL GROUP BY ALL
"""
