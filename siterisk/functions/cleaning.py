"""Column expressions that clean the raw text cells of study feeds.

All are built-in Spark expressions, so they stay inside whole-stage code
generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Identifier cells holding one of these (any case, after trimming) mean "no value".
NULL_TOKENS = ("n/a", "na", "null")

# A cell counts as a number only when it is a plain decimal with optional sign,
# fraction and exponent. Spark's own cast would also accept "5d" and "NaN".
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# A whole number written with a zero fraction, as spreadsheets export numeric IDs.
WHOLE_WITH_FRACTION = r"^([+-]?[0-9]+)\.0+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """Text as given, except that blank or all-space text becomes null."""
    c = _col(c)
    return F.when(F.trim(c) != "", c)


def clean_identifier(c: Column | str) -> Column:
    """Trimmed identifier; null, blank and the null tokens become null."""
    t = F.trim(_col(c))
    return F.when((t != "") & ~F.lower(t).isin(*NULL_TOKENS), t)


def clean_site_id(c: Column | str) -> Column:
    """Trimmed site number; blank is null and `1023.0` becomes `1023`."""
    t = F.trim(_col(c))
    return F.when(t != "", F.regexp_replace(t, WHOLE_WITH_FRACTION, "$1"))


def trimmed_or_null(c: Column | str) -> Column:
    """Trimmed text, with blank text as null."""
    t = F.trim(_col(c))
    return F.when(t != "", t)


def is_number_text(c: Column | str) -> Column:
    """True when the trimmed cell is a plain decimal number."""
    return F.trim(_col(c)).rlike(NUMBER_PATTERN)


def parse_number(c: Column | str) -> Column:
    """The trimmed cell as a double when it is a plain decimal number, else null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def yes_flag(c: Column | str) -> Column:
    """True when the lower-cased cell contains `yes`; null and anything else are false."""
    return F.coalesce(F.lower(_col(c)).contains("yes"), F.lit(False))


def normalize_header(c: Column | str) -> Column:
    """Lower-case snake case: each run outside ASCII letters and digits becomes `_`,
    outer `_` are stripped. Idempotent."""
    snake = F.regexp_replace(_col(c), r"[^0-9A-Za-z]+", "_")
    return F.lower(F.regexp_replace(snake, r"^_+|_+$", ""))
