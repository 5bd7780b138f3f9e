"""String validation and normalization. Comparisons are exact, and lengths are measured in code points."""

import string
from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    char_length,
    coalesce,
    col,
    lit,
    regexp_extract,
    rtrim,
    substring,
    translate,
    when,
)

# Email pattern components: the local part before the @, and a single domain label after it.
# Possessive quantifiers keep matching linear and non-recursive regardless of input length.
_LOCAL_PART = r"[A-Za-z0-9.!#$%&'*+/=?^_`{|}~-]++"
_DOMAIN_LABEL = r"(?!-)[A-Za-z0-9-]{1,63}+(?<!-)"
_EMAIL_PATTERN = rf"\A{_LOCAL_PART}@{_DOMAIN_LABEL}(?:\.{_DOMAIN_LABEL})*+\z"


def is_missing(*columns: str) -> Column:
    """Return true if any of the columns is null or empty. Whitespace-only values are not missing."""
    return reduce(or_, (coalesce(column, lit("")) == "" for column in columns))


def stored_length(column: str) -> Column:
    """Return the length checked against a column's limit, which excludes trailing spaces."""
    return char_length(rtrim(column))


def too_long(limits: Mapping[str, int]) -> Column:
    """Return true if any of the columns exceeds its length limit. The result is never null."""
    exceeds_limit = reduce(
        or_, (stored_length(column) > limit for column, limit in limits.items())
    )
    return coalesce(exceeds_limit, lit(False))


def truncate_to_limits(limits: Mapping[str, int]) -> dict[str, Column]:
    """Truncate each column to its length limit, so excess trailing spaces are dropped as they are in storage."""
    return {column: substring(column, 1, limit) for column, limit in limits.items()}


def is_email(column: str) -> Column:
    """Return true if the entire string is a well-formed email address, or null for null input."""
    return col(column).rlike(_EMAIL_PATTERN)


def ascii_lower(column: Column | str) -> Column:
    """Lowercase ASCII letters only, regardless of locale."""
    return translate(column, string.ascii_uppercase, string.ascii_lowercase)


def parse_leading_integer(column: str, default: int) -> Column:
    """Parse the leading integer of a query parameter, such as 12 from `12x`.

    Returns `default` if the integer is missing or zero, and null if it overflows 64 bits.
    """
    digits = regexp_extract(
        coalesce(column, lit("")), r"\A\s*+([+-]?0*+[1-9][0-9]*+)", 1
    )
    return when(digits == "", lit(default).cast("bigint")).otherwise(
        digits.try_cast("bigint")
    )
