"""Helpers that keep result arrays sorted and non-null."""

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, collect_set, sort_array


def collect_sorted_set(column: Column | str) -> Column:
    """Aggregate the distinct non-null values of a group into an array in ascending order."""
    return sort_array(collect_set(column))


def coalesce_to_empty_array(column: str) -> Column:
    """Replace nulls in `column`, such as those from an outer join, with an empty array."""
    return coalesce(column, array()).alias(column)
