"""Text cleaning expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from slotcast.schema import NA_TOKENS

# A decimal number: optional sign, digits, optional fraction.  Guards
# try_cast, which would otherwise also accept text such as '7d' or ' 7'.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

# Unicode White_Space characters, tabs included; trim() alone removes only
# spaces.
UNICODE_SPACE = ("\t\n\u000b\u000c\r \u0085\u00a0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200b))
                 + "\u2028\u2029\u202f\u205f\u3000")


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def na_to_null(c) -> Column:
    """NULL where the text equals an NA token exactly, else the text unchanged."""
    c = col_of(c)
    return F.when(c.isin(*NA_TOKENS), F.lit(None).cast("string")).otherwise(c)


def strip_space(c) -> Column:
    """Remove leading and trailing white space of any Unicode kind."""
    return F.trim(col_of(c), F.lit(UNICODE_SPACE))


def parse_decimal(c) -> Column:
    """The value of a decimal-number text as double, NULL for anything else."""
    c = col_of(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def fill_then_strip(c, fill: str) -> Column:
    """Missing text becomes `fill`; then surrounding white space is removed,
    so a blank value ends up as the empty text rather than the fill."""
    return strip_space(F.coalesce(col_of(c), F.lit(fill)))
