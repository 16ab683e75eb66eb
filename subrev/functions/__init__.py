"""Column expressions shared by the models: text cleaning, calendar helpers, ratios."""

from subrev.functions.text import clean_lower, clean_text, clean_upper, blank_to_null
from subrev.functions.calendar import (
    FAR_FUTURE,
    month_start,
    month_end,
    month_index,
    months_from_index,
    quarter_start,
    year_start,
)
from subrev.functions.numeric import ratio, money

__all__ = [
    "clean_lower", "clean_text", "clean_upper", "blank_to_null",
    "FAR_FUTURE", "month_start", "month_end", "month_index", "months_from_index",
    "quarter_start", "year_start", "ratio", "money",
]
