"""Column expressions shared by the operators."""

from merchrank.functions.calendar import calendar_columns, day_number, is_weekend, period, weekday
from merchrank.functions.numeric import (
    cents,
    commission,
    logistic_weight,
    money,
    round_half_away,
    round_half_away_ratio,
    safe_divide,
    safe_log,
    zscore_or_zero,
)
from merchrank.functions.text import (
    category_tokens,
    english_stop_words,
    lpad_code,
    pipe_field,
    recode,
    tag_field,
    take_rate_of,
)

__all__ = [
    "calendar_columns", "day_number", "is_weekend", "period", "weekday",
    "cents", "commission", "logistic_weight", "money", "round_half_away",
    "round_half_away_ratio", "safe_divide", "safe_log", "zscore_or_zero",
    "category_tokens", "english_stop_words", "lpad_code", "pipe_field",
    "recode", "tag_field", "take_rate_of",
]
