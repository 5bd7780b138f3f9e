"""Per-key row selection and counts, using partial aggregation to reduce hot keys before the shuffle."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by `order_by`. Nulls sort first."""
    return (
        df.groupBy(*keys)
        .agg(F.min(_ordering_struct(df, keys, order_by)).alias("row"))
        .select(*keys, "row.*")
    )


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by `order_by`. Nulls sort first."""
    return (
        df.groupBy(*keys)
        .agg(F.max(_ordering_struct(df, keys, order_by)).alias("row"))
        .select(*keys, "row.*")
    )


def count_by(
    df: DataFrame, keys: Sequence[Column | str], output_column: str
) -> DataFrame:
    """Return the row count for each key in `output_column`."""
    return df.groupBy(*keys).agg(count("*").alias(output_column))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all shuffle partitions, by `keys` or round-robin, before a compute-intensive step.

    By default Spark sizes partitions by bytes, which would concentrate such work in a few tasks.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def _ordering_struct(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> Column:
    return struct(
        *order_by,
        *(column for column in df.columns if column not in (*keys, *order_by))
    )
