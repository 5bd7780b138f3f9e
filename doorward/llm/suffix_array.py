"""A distributed suffix array over many sequences of natural numbers, with its longest-common-prefix (LCP) values.

The input has one `(position, symbol, start, end)` row per element. Each sequence occupies the consecutive
positions `[start, end)`, and these ranges do not overlap. Each sequence ends in a unique terminator, so common
prefixes never cross sequence boundaries. With n elements, a window partition holds one sequence or O(sqrt(n))
rows, regardless of how often a symbol or a whole sequence repeats.
"""

from collections.abc import Sequence
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lag, last, lit, when

from doorward.plans.groups import union_all
from doorward.plans.joins import lookup_join
from doorward.plans.lineage import materialize

_SLICE_FACTOR = 8


def build_suffix_array(elements: DataFrame) -> DataFrame:
    """Return `(position, symbol, rank, lcp)`: each suffix's sort rank and its LCP with the suffix ranked before it."""
    prev_symbols = elements.select(
        "position", "symbol", lag("symbol").over(_sequence_window()).alias("before")
    )
    return _with_lcp(
        materialize(_rank_by_doubling(elements).join(prev_symbols, "position")),
        elements,
    )


def find_longest_previous_matches(
    suffixes: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Compute `matched`, the length of the longest prefix each suffix shares with one earlier in `order_by`.

    `suffixes` holds rows from `build_suffix_array`. The match length is the depth of the deepest enclosing LCP
    interval in which the suffix is not the earliest. Slices of the array are first processed independently.
    Only the earliest suffix of an interval that reaches a slice boundary can affect or be affected by another
    slice, so those few suffixes get a second pass, grouped by their first symbol.
    """
    rows = suffixes.withColumns({"matched": lit(0).cast("long"), "open": lit(True)})
    schema = rows.schema.toNullable()
    slice_width = isqrt(rows.count()) + 1

    def resolve_matches(table: pa.Table) -> pa.Table:
        return _resolve_slice_matches(table.sort_by("rank"), order_by)

    local_matches = materialize(
        rows.groupBy(expr(f"rank div {slice_width}")).applyInArrow(
            resolve_matches, schema
        )
    )
    cross_slice_matches = (
        local_matches.where("open")
        .groupBy("symbol")
        .applyInArrow(resolve_matches, schema)
    )
    return (
        local_matches.where("NOT open")
        .unionByName(cross_slice_matches)
        .drop("symbol", "rank", "lcp", "open")
    )


def _rank_by_doubling(elements: DataFrame) -> DataFrame:
    """Rank suffixes by prefix doubling until no ties remain, returning `(position, start, end, rank, split)`.

    A rank is the number of suffixes with a smaller prefix, so it is final once a suffix has no ties and needs no
    further refinement. `split` is the prefix length at which a suffix stopped tying with the one ranked before it.
    """
    slice_expr = _next_rank_slice(elements.count())
    tied = elements.select(
        "position",
        "start",
        "end",
        lit(0).alias("rank"),
        lit(1).alias("split"),
        col("symbol").alias("next"),
    )
    resolved, prefix_length = [], 1
    while True:
        refined = materialize(_refine_ranks(tied, prefix_length, slice_expr))
        resolved.append(refined.where("ties = 1"))
        tied = refined.where("ties > 1")
        if not tied.count():
            return union_all(resolved).drop("ties")
        next_ranks = union_all([tied, *resolved]).where(
            col("position") - prefix_length >= col("start")
        )
        next_ranks = next_ranks.select(
            (col("position") - prefix_length).alias("position"),
            col("rank").alias("next"),
        )
        next_or_terminator = coalesce("next", -col("end"))
        tied = materialize(
            tied.drop("ties")
            .join(next_ranks, "position", "left")
            .withColumn("next", next_or_terminator)
        )
        prefix_length *= 2


def _next_rank_slice(num_elements: int) -> Column:
    """Return the slice id for `next`.

    Slices are wide and few because those of one rank are processed in parallel but summed in a single task.
    Terminators are negative and sparse. Any deterministic order works for them, so they are hash-partitioned.
    """
    slice_width = _SLICE_FACTOR * isqrt(num_elements) + 1
    return expr(
        f"IF(next < 0, -1 - pmod(hash(next), {num_elements // slice_width + 1}), next div {slice_width})"
    )


def _refine_ranks(tied: DataFrame, prefix_length: int, slice_expr: Column) -> DataFrame:
    """Break ties within each rank by `next`. Counts are summed within and then across slices of `next`."""

    def count_preceding(*partition_cols: str, order_by: str) -> Column:
        return F.sum("ties").over(
            Window.partitionBy(*partition_cols).orderBy(order_by)
        ) - col("ties")

    groups = tied.groupBy("rank", "next").agg(count("*").alias("ties"))
    groups = groups.withColumn("slice", slice_expr).repartition("rank", "slice")
    slice_counts = groups.groupBy("rank", "slice").agg(F.sum("ties").alias("ties"))
    rank_offsets = (
        groups.withColumn("within", count_preceding("rank", "slice", order_by="next"))
        .join(
            slice_counts.select(
                "rank",
                "slice",
                count_preceding("rank", order_by="slice").alias("across"),
            ),
            ["rank", "slice"],
        )
        .select("rank", "next", "ties", (col("across") + col("within")).alias("move"))
    )
    return lookup_join(tied, rank_offsets, ["rank", "next"], "inner").select(
        *("position", "start", "end", "ties"),
        (col("rank") + col("move")).alias("rank"),
        when(col("move") > 0, prefix_length).otherwise(col("split")).alias("split"),
    )


def _sequence_window() -> WindowSpec:
    return Window.partitionBy("start").orderBy("position")


def _with_lcp(ranked: DataFrame, elements: DataFrame) -> DataFrame:
    """Compute `lcp` by comparing only irreducible adjacent pairs (Kärkkäinen, Manzini and Puglisi, 2009).

    A pair is reducible if the same symbol precedes both suffixes, in which case its common prefix ends where that
    of the previous position does. Otherwise the LCP is at least half of `split` and less than `split`.
    This takes O(n log n) symbol comparisons in total.
    """
    predecessors = ranked.selectExpr(
        "rank + 1 AS rank",
        "position AS other",
        "end AS other_end",
        "before AS other_before",
    )
    pairs = materialize(
        ranked.join(predecessors, "rank", "left").selectExpr(
            *("position", "symbol", "start", "rank", "other"),
            "coalesce(before = other_before, false) AS reducible",
            "split div 2 AS at_least",
            "least(split - 1, end - position, other_end - other) AS at_most",
        )
    )
    mismatches = (
        pairs.where("NOT reducible AND at_least < at_most")
        .selectExpr(
            "position", "other", "explode(sequence(at_least, at_most - 1)) AS offset"
        )
        .selectExpr(
            "position", "offset", "position + offset AS here", "other + offset AS there"
        )
        .join(elements.selectExpr("position AS here", "symbol"), "here")
        .join(
            elements.selectExpr("position AS there", "symbol AS other_symbol"), "there"
        )
        .where("symbol <> other_symbol")
        .groupBy("position")
        .agg(F.min("offset").alias("mismatch"))
    )
    prefix_end = when(
        ~col("reducible"), col("position") + coalesce("mismatch", "at_most")
    )
    lcp = last(prefix_end, ignorenulls=True).over(_sequence_window()) - col("position")
    return pairs.join(mismatches, "position", "left").select(
        "position", "symbol", "rank", lcp.alias("lcp")
    )


def _resolve_slice_matches(table: pa.Table, order_by: Sequence[str]) -> pa.Table:
    """Update `matched` within one slice, flag unresolved rows as `open` and recompute the LCP between those rows."""
    lcp = table["lcp"].to_numpy().copy()
    order_ranks = np.argsort(
        pc.sort_indices(
            table.flatten(), [(name, "ascending") for name in order_by]
        ).to_numpy()
    ).tolist()

    # Monotonic stack in `order_by` order, tracking each entry's LCP with the one below (Crochemore and Ilie, 2008).
    match_lengths, stack = [0] * len(order_ranks), []
    for row, current_lcp in enumerate([0, *lcp[1:].tolist()]):
        while stack and order_ranks[stack[-1]] > order_ranks[row]:
            later_row = stack.pop()
            match_lengths[later_row], current_lcp = max(
                match_lengths[later_row], current_lcp
            ), min(match_lengths[later_row], current_lcp)
        match_lengths[row] = current_lcp
        stack.append(row)

    matched = np.maximum(table["matched"].to_numpy(), match_lengths)
    left_boundary_lcp = np.minimum.accumulate(lcp)
    right_boundary_lcp = np.minimum.accumulate(
        np.append(lcp[1:], np.iinfo(np.int64).max)[::-1]
    )[::-1]
    is_unresolved = matched < np.maximum(left_boundary_lcp, right_boundary_lcp)
    lcp[is_unresolved] = np.minimum.reduceat(
        lcp, np.append(0, np.flatnonzero(is_unresolved)[:-1] + 1)
    )
    for name, values in (("lcp", lcp), ("matched", matched), ("open", is_unresolved)):
        table = table.set_column(table.column_names.index(name), name, pa.array(values))
    return table
