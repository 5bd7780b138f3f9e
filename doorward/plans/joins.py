"""Skew-resistant joins against lookup tables."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

_KEY_HASH = "_key_hash"
_SALTS_PER_TASK = 8


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df`, whose join key may be skewed, to `lookup_df`, which has few rows per key.

    Spark broadcasts `lookup_df` if its size is under the broadcast threshold. Otherwise adaptive query
    execution (AQE) splits the skewed partition across tasks, but only when both sides read directly
    from a shuffle and no downstream operator relies on the join's partitioning. A side that was just grouped
    by the join key breaks the first condition, and a subsequent `groupBy` breaks the second. Also joining on
    the key's hash gives the join its own partitioning, so the skew join optimization always applies.
    """
    key_hash = F.hash(
        *(
            col(column).cast(lookup_df.schema[column].dataType.simpleString())
            for column in on
        )
    )
    left = df.withColumn(_KEY_HASH, key_hash)
    right = lookup_df.withColumn(_KEY_HASH, key_hash)
    return left.join(right, [*on, _KEY_HASH], how).drop(_KEY_HASH)


def salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], rows_per_task: int
) -> DataFrame:
    """Left join to a `lookup_df` with large values, salting to spread distinct rows of `df` evenly across tasks.

    AQE detects skew from a join's input size, so it would leave millions of small rows that match one
    large value in a single task. Here hot keys are salted, and their rows in `lookup_df` are replicated
    once per salt. `df` is read three times, so it should be materialized.
    """
    row_count = df.count()
    if row_count <= rows_per_task:
        return lookup_join(df, lookup_df, on)
    num_tasks = max(
        ceil(row_count / rows_per_task), df.sparkSession.sparkContext.defaultParallelism
    )
    rows_per_salt = row_count // (num_tasks * _SALTS_PER_TASK) + 1
    # Safe to broadcast: there are fewer than `num_tasks * _SALTS_PER_TASK` hot keys.
    hot_keys_df = broadcast(
        df.groupBy(*on)
        .agg(F.ceil(count("*") / rows_per_salt).alias("_salts"))
        .where("_salts > 1")
    )
    num_salts = coalesce("_salts", lit(1))

    def salt_and_repartition(input_df: DataFrame, salt: Column) -> DataFrame:
        salted_df = input_df.join(hot_keys_df, list(on), "left").select(
            *input_df.columns, salt.alias("_salt")
        )
        return salted_df.repartition(num_tasks, *on, "_salt")

    replicated_df = salt_and_repartition(
        lookup_df, explode(sequence(lit(0), num_salts - 1))
    ).hint("merge")
    return (
        salt_and_repartition(df, pmod(xxhash64(*df.columns), num_salts))
        .join(replicated_df, [*on, "_salt"], "left")
        .drop("_salt")
    )
