"""Regional lookups: postcodes, area income, state fraud survey and the
regional fraud statistics built on consumer labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchrank.functions.text import lpad_code
from merchrank.operators.nearest import nearest_donor

# Income figures used where the survey did not publish an area ('np'):
# median age, median income and mean income.
UNPUBLISHED_INCOME = (42, 58591, 75878)


def first_per_key(df: DataFrame, key: str, order: str) -> DataFrame:
    """The row with the smallest ``order`` for each ``key``."""
    others = [c for c in df.columns if c not in (key, order)]
    best = F.min(F.struct(order, *others)).alias("__b")
    return df.groupBy(key).agg(best).select(key, "__b.*").select(*df.columns)


def kept_postcodes(postcodes: DataFrame) -> DataFrame:
    """One line per postcode: the one with the smallest line number."""
    return first_per_key(postcodes.select("postcode", "state", "long", "lat",
                                          "lgacode", "line_no"), "postcode", "line_no")


def fill_postcode_area(postcodes: DataFrame) -> DataFrame:
    """Per kept postcode: lgacode, filled from the nearest postcode with a
    code and coordinates when missing, and the donor used (or NULL)."""
    kept = kept_postcodes(postcodes)
    donors = kept.where(F.col("lgacode").isNotNull())
    targets = kept.where(F.col("lgacode").isNull())
    near = nearest_donor(targets, donors, "postcode", "long", "lat",
                         payload=["lgacode"], donor_key_out="donor_postcode")
    filled = kept.join(near.select("postcode", F.col("lgacode").alias("__fill"),
                                   "donor_postcode"), "postcode", "left")
    return filled.select(
        "postcode", "state", "long", "lat",
        F.coalesce("lgacode", "__fill").alias("lgacode"),
        F.when(F.col("lgacode").isNull(), F.col("donor_postcode")).alias("donor_postcode"))


def _parse_int(c: str):
    return F.regexp_replace(F.trim(F.col(c)), ",", "").try_cast("int")


def clean_income(income: DataFrame) -> DataFrame:
    """Area income rows only (lga all digits): lga as an integer and the
    three figures parsed; unpublished ('np') areas take the fixed figures."""
    rows = income.where(F.trim(F.col("lga")).rlike(r"^[0-9]+$"))
    unpublished = F.lower(F.trim(F.col("median_age"))) == "np"
    age, median, mean = UNPUBLISHED_INCOME
    return rows.select(
        F.trim(F.col("lga")).cast("int").alias("lga"),
        F.when(unpublished, F.lit(age)).otherwise(_parse_int("median_age")).alias("median_age"),
        F.when(unpublished, F.lit(median)).otherwise(_parse_int("median_income"))
        .alias("median_income"),
        F.when(unpublished, F.lit(mean)).otherwise(_parse_int("mean_income"))
        .alias("mean_income"))


def postcodes_without_income(filled: DataFrame, income: DataFrame) -> DataFrame:
    """Postcodes whose (filled) area code is NULL or has no income row."""
    inc = clean_income(income).select(F.col("lga").alias("lgacode"))
    return filled.select("postcode", "lgacode").join(inc, "lgacode", "left_anti") \
                 .select("postcode", "lgacode")


def impute_area_income(filled: DataFrame, income: DataFrame) -> DataFrame:
    """Per postcode: income figures of its area, or of the nearest postcode
    whose area has them; ``imputed`` marks copied figures."""
    inc = clean_income(income)
    flagged = filled.join(
        inc.select(F.col("lga").alias("lgacode"), F.lit(True).alias("__has")),
        "lgacode", "left")
    donors = flagged.where(F.col("__has").isNotNull()).join(
        inc.withColumnRenamed("lga", "lgacode"), "lgacode")
    targets = flagged.where(F.col("__has").isNull())
    figures = ["median_age", "median_income", "mean_income"]
    near = nearest_donor(targets, donors, "postcode", "long", "lat", payload=figures,
                         donor_key_out="donor_postcode")
    own = donors.select("postcode", *figures, F.lit(False).alias("imputed"))
    copied = near.select("postcode", *figures, F.lit(True).alias("imputed"))
    rest = targets.join(near.select("postcode"), "postcode", "left_anti").select(
        "postcode", *[F.lit(None).cast("int").alias(f) for f in figures],
        F.lit(False).alias("imputed"))
    return own.unionByName(copied).unionByName(rest)


def postcode_info(filled: DataFrame, income: DataFrame) -> DataFrame:
    """The postcode lookup: state, coordinates, filled area code and income
    figures (own or imputed from the nearest matched postcode)."""
    figures = impute_area_income(filled, income).drop("imputed")
    return filled.select("postcode", "state", "long", "lat", "lgacode").join(
        figures, "postcode", "left")


def state_fraud_rates(survey: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Victimisation rate (sheet 4a) and its relative standard error (sheet
    4b) per state code; names without a code pass through unchanged, and a
    state present in only one sheet is dropped."""
    codes = state_codes.select("state_name", "state_code")
    recoded = survey.join(codes, "state_name", "left").select(
        "sheet", F.coalesce("state_code", "state_name").alias("state"), "value")
    paired = recoded.groupBy("state").agg(
        F.max(F.when(F.col("sheet") == "4a", F.col("value"))).alias("victimisation_rate"),
        F.max(F.when(F.col("sheet") == "4b", F.col("value"))).alias("rse_percent"),
        F.count_if(F.col("sheet") == "4a").alias("__a"),
        F.count_if(F.col("sheet") == "4b").alias("__b"))
    return paired.where((F.col("__a") > 0) & (F.col("__b") > 0)).select(
        "state", "victimisation_rate", "rse_percent")


def regional_risk(labels: DataFrame, consumers: DataFrame) -> DataFrame:
    """Count, mean and maximum consumer fraud probability per postcode
    (zero-padded to four digits) and per state, in one pass: each joined
    label row is expanded to its two regions and grouped once."""
    joined = labels.join(consumers.select("consumer_id", "postcode", "state"), "consumer_id")
    regions = F.array(
        F.struct(F.lit("postcode").alias("level"), lpad_code("postcode").alias("region")),
        F.struct(F.lit("state").alias("level"), F.col("state").alias("region")))
    expanded = joined.select(F.explode(regions).alias("r"), "fraud_probability") \
                     .select("r.level", "r.region", "fraud_probability") \
                     .where(F.col("region").isNotNull())
    return expanded.groupBy("level", "region").agg(
        F.count(F.lit(1)).alias("label_rows"),
        F.avg("fraud_probability").alias("mean_probability"),
        F.max("fraud_probability").alias("max_probability"))


def region_layer(boundaries: DataFrame, consumers: DataFrame,
                 risk: DataFrame) -> DataFrame:
    """One map feature per postcode boundary that has consumers, carrying
    consumer count and postcode fraud statistics as GeoJSON properties.
    The geometry text is embedded unchanged."""
    counts = (consumers.where(F.col("postcode").isNotNull())
              .groupBy(lpad_code("postcode").alias("region_code"))
              .agg(F.count(F.lit(1)).alias("consumers")))
    pc_risk = risk.where(F.col("level") == "postcode").select(
        F.col("region").alias("region_code"), "label_rows", "mean_probability")
    rows = (boundaries.join(counts, "region_code")
            .join(pc_risk, "region_code", "left")
            .withColumn("label_rows", F.coalesce("label_rows", F.lit(0)).cast("bigint")))
    props = F.to_json(F.struct("region_code", "consumers", "label_rows", "mean_probability"),
                      {"ignoreNullFields": "false"})
    feature = F.concat(F.lit('{"type":"Feature","geometry":'), F.col("geometry"),
                       F.lit(',"properties":'), props, F.lit("}"))
    return rows.select("region_code", "consumers", "label_rows", "mean_probability",
                       feature.alias("feature"))
