"""Text cleaning for raw exports.

Raw values carry padding made of ordinary spaces and no-break spaces (U+00A0).
Spark's two-argument ``trim`` strips any of the given characters from both ends
and stays inside whole-stage code generation, unlike a regular expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of raw text: space and no-break space.
PADDING = " \u00a0"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c) -> Column:
    """Strip leading and trailing spaces and no-break spaces; case is kept."""
    return F.trim(_col(c), F.lit(PADDING))


def clean_lower(c) -> Column:
    """Strip padding and lower-case, for statuses, types, tiers and intervals."""
    return F.lower(clean_text(c))


def clean_upper(c) -> Column:
    """Strip padding and upper-case, for currency codes."""
    return F.upper(clean_text(c))


def blank_to_null(c) -> Column:
    """Strip padding and turn an empty result into NULL."""
    return F.nullif(clean_text(c), F.lit(""))
