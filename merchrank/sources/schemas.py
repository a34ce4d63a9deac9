"""Declared schemas of the raw input tables.

Every reader passes one of these to Spark, so a scan never infers types and
a drifted file fails loudly instead of changing a column's meaning.
"""

from __future__ import annotations

from pyspark.sql import types as T

PURCHASES = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("merchant_abn", T.LongType()),
    T.StructField("dollar_value", T.DoubleType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("order_datetime", T.DateType()),
    T.StructField("snapshot", T.StringType()),
])

USER_MAP = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("consumer_id", T.LongType()),
])

CONSUMER_RECORDS = T.StructType([
    T.StructField("record", T.StringType()),
])

MERCHANT_RECORDS = T.StructType([
    T.StructField("merchant_abn", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("tags", T.StringType()),
])

CONSUMER_FRAUD = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("order_datetime", T.DateType()),
    T.StructField("fraud_probability", T.DoubleType()),
])

MERCHANT_FRAUD = T.StructType([
    T.StructField("merchant_abn", T.LongType()),
    T.StructField("order_datetime", T.DateType()),
    T.StructField("fraud_probability", T.DoubleType()),
])

POSTCODES = T.StructType([
    T.StructField("postcode", T.IntegerType()),
    T.StructField("state", T.StringType()),
    T.StructField("long", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lgacode", T.IntegerType()),
    T.StructField("line_no", T.LongType()),
])

LGA_INCOME = T.StructType([
    T.StructField(name, T.StringType())
    for name in ("lga", "lga_name", "num_earners", "median_age",
                 "median_income", "mean_income", "gini_coef")
])

FRAUD_SURVEY = T.StructType([
    T.StructField("sheet", T.StringType()),
    T.StructField("state_name", T.StringType()),
    T.StructField("value", T.DoubleType()),
])

STATE_CODES = T.StructType([
    T.StructField("state_name", T.StringType()),
    T.StructField("state_code", T.StringType()),
])

BOUNDARIES = T.StructType([
    T.StructField("region_code", T.StringType()),
    T.StructField("geometry", T.StringType()),
])

SEGMENT_RULES = T.StructType([
    T.StructField("priority", T.IntegerType()),
    T.StructField("tokens", T.ArrayType(T.StringType())),
    T.StructField("segments", T.StringType()),
])

RAW_TABLES: dict[str, T.StructType] = {
    "purchases": PURCHASES,
    "user_map": USER_MAP,
    "consumer_records": CONSUMER_RECORDS,
    "merchant_records": MERCHANT_RECORDS,
    "consumer_fraud": CONSUMER_FRAUD,
    "merchant_fraud": MERCHANT_FRAUD,
    "postcodes": POSTCODES,
    "lga_income": LGA_INCOME,
    "fraud_survey": FRAUD_SURVEY,
    "state_codes": STATE_CODES,
    "boundaries": BOUNDARIES,
    "segment_rules": SEGMENT_RULES,
}
