"""Business segments from merchant category words."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from merchrank.functions.text import category_tokens


def tokenize_categories(merchants: DataFrame, col: str = "category",
                        out: str = "tokens") -> DataFrame:
    """Add the category's word list (lower case, stop words removed)."""
    return merchants.withColumn(out, category_tokens(col))


def winning_rules(rules: DataFrame) -> DataFrame:
    """One rule per distinct token list: the one with the largest priority.

    When a token list is listed under two segments, the higher priority
    wins; a list repeated within one segment collapses to one row.
    """
    w = Window.partitionBy("tokens").orderBy(F.col("priority").desc())
    return (rules.withColumn("__r", F.row_number().over(w))
            .where(F.col("__r") == 1).select("tokens", "segments"))


def assign_segments(merchants: DataFrame, rules: DataFrame) -> DataFrame:
    """Each merchant's segment: the winning rule whose tokens equal the
    merchant's category words exactly (same words, order and length); NULL
    when no rule matches.

    The rule table has one row per distinct token list, so the left join
    neither repeats nor drops merchants.
    """
    tokenized = tokenize_categories(merchants, out="__tokens")
    win = winning_rules(rules).withColumnRenamed("tokens", "__tokens")
    return tokenized.join(win, "__tokens", "left").drop("__tokens")


def category_token_counts(merchants: DataFrame) -> DataFrame:
    """Merchant count per distinct category word list (order matters)."""
    return (tokenize_categories(merchants).groupBy("tokens")
            .agg(F.count(F.lit(1)).alias("merchants")))


def segment_counts(segmented: DataFrame) -> DataFrame:
    """Merchants per segment; merchants no rule covers form the NULL row."""
    return segmented.groupBy("segments").agg(F.count(F.lit(1)).alias("merchants"))
