"""Partition a corpus into contiguous shards, minimizing the size of the largest shard.

Identical texts form groups that are never split. Spark assigns each group a cumulative byte offset, and a binary
search finds the minimum capacity at which greedy partitioning succeeds. The search only needs the groups near its
split points. It assumes unloaded ranges can be split anywhere, loads those that contain a split point, and repeats
until every split point is a group boundary. The relaxed optimum is a lower bound, so the result is exact.
"""

from bisect import bisect_right
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    crc32,
    exists,
    expr,
    get,
    lit,
    octet_length,
    sha2,
    struct,
    unhex,
    when,
    zeroifnull,
)

from doorward.llm import texts
from doorward.plans.joins import lookup_join
from doorward.plans.lineage import materialize
from doorward.plans.ordered import with_preceding_aggregates
from doorward.sources import files

ROW_OVERHEAD_BYTES = 16
_GROUPS_PER_PAGE = 128


def assign_shards(docs: DataFrame, num_shards: int) -> DataFrame:
    """Return `(doc_id, size, text_crc32, shard, slot)` for each row of `docs`, without shuffling any text.

    A row's size is the UTF-8 byte length of its text plus `ROW_OVERHEAD_BYTES`. Groups of identical texts are
    ordered by minimum id, except that groups larger than the average shard come first. The largest shard is minimal
    over all contiguous partitions of that order. Within that capacity, each split point divides the remaining
    bytes as evenly as possible. A shard is empty only when no groups remain for it. `slot` is the zero-based
    row index within a shard, ordered by group, then id.

    Null texts form one group, with zero text bytes and a null checksum. Duplicate rows and null ids each get a slot.
    Other columns are ignored, and empty input returns no rows.
    """
    assigned_rows = _place(docs, num_shards, crc32(col("text").cast("binary")))
    return assigned_rows.select(
        "doc_id", "size", col("row").alias("text_crc32"), "shard", "slot"
    )


def write_shards(docs: DataFrame, num_shards: int, path: str) -> None:
    """Write all columns of `docs` to `path/shard=N`, using the same assignment as `assign_shards`.

    Existing `shard` or `slot` columns are replaced. A large shard is written by many tasks, each file in slot order.
    """
    assigned_rows = texts.unpack_rows(
        _place(docs, num_shards, struct("*")),
        {"shard": col("shard"), "slot": col("slot")},
    )
    writer = assigned_rows.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    )
    files.write_once(docs.sparkSession, path, writer.parquet)


def _place(docs: DataFrame, num_shards: int, payload: Column) -> DataFrame:
    if num_shards < 1:
        raise ValueError("shards must be positive")
    text_bytes = col("text").cast("binary")
    rows = materialize(
        docs.select(
            "doc_id",
            (
                zeroifnull(octet_length(text_bytes)).cast("long") + ROW_OVERHEAD_BYTES
            ).alias("size"),
            coalesce(unhex(sha2(text_bytes, 256)).substr(1, 16), lit(b"")).alias(
                "digest"
            ),
            payload.alias("row"),
        )
    )
    groups = materialize(
        rows.groupBy("digest").agg(
            F.sum("size").alias("bytes"), F.min("doc_id").alias("first_id")
        )
    )
    num_groups, total_bytes, max_group_bytes = (
        value or 0
        for value in groups.agg(F.count("*"), F.sum("bytes"), F.max("bytes")).first()
    )
    flagged_groups = groups.withColumn(
        "ordinary", col("bytes") <= total_bytes // num_shards
    )
    group_offsets = with_preceding_aggregates(
        flagged_groups,
        [],
        ["ordinary", "first_id", "digest"],
        totals={"start": col("bytes")},
    )
    group_offsets = materialize(
        group_offsets.select(
            "digest", "start", (col("start") + col("bytes")).alias("end")
        )
    )

    split_points = _find_split_points(
        group_offsets,
        _Boundaries(
            total_bytes, _GROUPS_PER_PAGE * (total_bytes // max(num_groups, 1) + 1)
        ),
        num_shards,
        max_group_bytes,
    )
    assigned_rows = lookup_join(
        rows,
        group_offsets.withColumn(
            "shard", _count_split_points_up_to(split_points, col("start"))
        ),
        ["digest"],
    ).drop("digest", "end")
    return with_preceding_aggregates(
        assigned_rows, ["shard"], ["start", "doc_id"], totals={"slot": lit(1)}
    )


@dataclass
class _Boundaries:
    """Driver-side cache of group boundary offsets. `missed` records the pages that still need to be loaded."""

    total: int
    page_bytes: int
    groups: list[tuple[int, int]] = field(default_factory=list)
    missed: set[int] = field(default_factory=set)

    def around(self, offset: int) -> tuple[int, int]:
        """Return the nearest boundaries `<= offset` and `>= offset`. An uncached offset is treated as a boundary."""
        offset = min(max(offset, 0), self.total)
        index = bisect_right(self.groups, (offset, self.total)) - 1
        start, end = self.groups[index] if index >= 0 else (0, 0)
        if start < offset < end:
            return start, end
        if offset not in (start, end, self.total):
            self.missed.add(offset // self.page_bytes)
        return offset, offset


def _find_split_points(
    group_offsets: DataFrame,
    boundaries: _Boundaries,
    num_shards: int,
    max_group_bytes: int,
) -> list[int]:
    """Return the start offsets of shards 1 and up. Each pass loads at most three pages of groups per shard."""
    first_page = expr(f"start div {boundaries.page_bytes}")
    last_page = expr(f"end div {boundaries.page_bytes}")
    while True:
        capacity = _find_min_capacity(boundaries, num_shards, max_group_bytes)
        boundaries.missed.clear()
        split_points = _balance_split_points(boundaries, num_shards, capacity)
        if not boundaries.missed:
            return split_points
        missed_pages = _long_array(sorted(boundaries.missed))
        spans_missed_page = (last_page - first_page > 1) & exists(
            missed_pages, lambda page: page.between(first_page, last_page)
        )
        overlapping_groups = group_offsets.where(
            first_page.isin(boundaries.missed)
            | last_page.isin(boundaries.missed)
            | spans_missed_page
        ).select("start", "end")
        boundaries.groups = sorted(
            {*boundaries.groups, *map(tuple, overlapping_groups.collect())}
        )


def _find_min_capacity(
    boundaries: _Boundaries, num_shards: int, max_group_bytes: int
) -> int:
    def is_feasible(capacity: int) -> bool:
        offset = 0
        for _ in range(num_shards):
            offset, _ = boundaries.around(offset + capacity)
        return offset == boundaries.total

    low = max(max_group_bytes, -(-boundaries.total // num_shards))
    high = low + max_group_bytes
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if is_feasible(middle) else (middle + 1, high)
    return low


def _balance_split_points(
    boundaries: _Boundaries, num_shards: int, capacity: int
) -> list[int]:
    """Choose balanced split points, bounded below by a backward greedy pass and above by `capacity`."""
    lower_bounds = [boundaries.total]
    for _ in range(num_shards - 1):
        lower_bounds.append(boundaries.around(lower_bounds[-1] - capacity)[1])
    split_points, start = [], 0
    for remaining_shards in range(num_shards, 1, -1):
        target = start + max((boundaries.total - start) // remaining_shards, 1)
        below, above = boundaries.around(target)
        nearest = below if start < below and target - below <= above - target else above
        start = min(
            max(nearest, lower_bounds[remaining_shards - 1]),
            boundaries.around(start + capacity)[0],
        )
        split_points.append(start)
    return split_points


def _count_split_points_up_to(split_points: list[int], offset: Column) -> Column:
    """Count the sorted `split_points` that are at most `offset`, using binary search."""

    def advance(count: Column, step: Column) -> Column:
        return when(
            get(_long_array(split_points), count + step - 1) <= offset, count + step
        ).otherwise(count)

    return aggregate(
        lit([1 << bit for bit in range(len(split_points).bit_length(), -1, -1)]),
        lit(0),
        advance,
    )


def _long_array(values: list[int]) -> Column:
    return expr(f"cast(array({', '.join(map(str, values))}) AS array<long>)")
