"""Ordered computations that avoid sorting an entire key or table in a single task.

A window over `partitionBy(user)` sends all of a high-volume user's rows to one task. Here the rows are
first range-partitioned by `(keys, order_by)` into ranges of similar size, so a hot key spans many ranges.
Each range is processed independently, and one summary row per range carries the result across range boundaries.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    last,
    max_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from doorward.plans.lineage import materialize
from doorward.sources.literals import create_literal_df

RANGE_ID_COLUMN = "_slice"


def partition_by_range(
    df: DataFrame, order_by: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Partition `df` into ranges of similar size and add a range id that increases with `order_by`.

    Range boundaries are sampled, so the result is materialized to keep them consistent across readers.
    """
    partitioned_df = (
        df.repartitionByRange(num_partitions, *order_by)
        if num_partitions
        else df.repartitionByRange(*order_by)
    )
    return materialize(partitioned_df.withColumn(RANGE_ID_COLUMN, spark_partition_id()))


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_column: str, start: int = 0
) -> DataFrame:
    """Number all rows consecutively from `start`, ordered by `order_by`, which must uniquely identify a row."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    partitioned_df = materialize(
        sorted_df.withColumns(
            {
                RANGE_ID_COLUMN: spark_partition_id(),
                output_column: monotonically_increasing_id(),
            }
        )
    )

    # Ids are already consecutive within a range; one offset per shuffle partition closes the gaps.
    offsets = []
    for range_id, min_id, row_count in sorted(
        partitioned_df.groupBy(RANGE_ID_COLUMN)
        .agg(F.min(output_column), count("*"))
        .collect()
    ):
        offsets.append((range_id, start - min_id))
        start += row_count
    offsets_df = create_literal_df(
        df.sparkSession, offsets, f"{RANGE_ID_COLUMN} int, _shift bigint"
    )
    return (
        partitioned_df.join(broadcast(offsets_df), RANGE_ID_COLUMN)
        .withColumn(output_column, col(output_column) + col("_shift"))
        .drop(RANGE_ID_COLUMN, "_shift")
    )


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    totals: Mapping[str, Column] | None = None,
    latest: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running aggregates over the preceding rows with the same key, excluding the current row.

    Args:
        keys: Columns to group by. If empty, the whole table is one group. Rows with a null
            key must not contribute to the aggregates.
        order_by: Columns that order the rows within a key.
        totals: Output columns, each the sum of an integer expression over the preceding rows, or 0.
        latest: Output columns, each the last non-null value of an expression over the preceding rows, or null.
    """
    totals, latest = totals or {}, latest or {}
    partitioned_df = partition_by_range(
        df.withColumns({**totals, **latest}), [*keys, *order_by]
    )

    def build_running_aggregates(window) -> dict[str, Column]:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        sums = {name: F.sum(name).over(preceding_window) for name in totals}
        return sums | {
            name: last(name, ignorenulls=True).over(preceding_window) for name in latest
        }

    range_summary_df = partitioned_df.groupBy(*keys, RANGE_ID_COLUMN).agg(
        *(F.sum(name).alias(name) for name in totals),
        *(
            max_by(name, when(col(name).isNotNull(), struct(*order_by))).alias(name)
            for name in latest
        ),
    )
    cross_range_window = Window.partitionBy(*keys).orderBy(RANGE_ID_COLUMN)
    # At most one key spans each range boundary, so this has fewer rows than there are ranges.
    carryover_df = (
        range_summary_df.withColumns(
            {
                **build_running_aggregates(cross_range_window),
                "_place": row_number().over(cross_range_window),
            }
        )
        .where("_place > 1")
        .select(*keys, RANGE_ID_COLUMN, struct(*totals, *latest).alias("_carried"))
    )
    within_range_df = partitioned_df.withColumns(
        build_running_aggregates(
            Window.partitionBy(*keys, RANGE_ID_COLUMN).orderBy(*order_by)
        )
    )
    return (
        within_range_df.join(broadcast(carryover_df), [*keys, RANGE_ID_COLUMN], "left")
        .withColumns(
            {name: zeroifnull(name) + zeroifnull(f"_carried.{name}") for name in totals}
        )
        .withColumns({name: coalesce(name, f"_carried.{name}") for name in latest})
        .drop(RANGE_ID_COLUMN, "_carried")
    )
