"""Assign blocks from any number of sources to shards using a tree of multivariate hypergeometric draws.

A node covers the shard range `[low, high)`. It has one row per source with blocks in that range, holding its block
count (`own`) and the number assigned to preceding shards (`earlier`). Splitting a node samples without replacement,
so counts stay exact and are distributed as in a global shuffle of the blocks. Sources are bucketed into groups of
bounded size, with one tree per group.
"""

from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, pmod, sequence, xxhash64

_SOURCES_PER_TREE = 4096
_LEVELS_PER_STAGE = 8
# A prime larger than any quota, so multiplying by it modulo the quota permutes each source's blocks.
_STRIDE = 2**31 - 1
_NODE_SCHEMA = (
    "tree long, low long, high long, stream long, quota long, earlier long, own long"
)


def assign_blocks_to_shards(
    quotas: DataFrame, n_sources: int, n_shards: int, seed: int
) -> DataFrame:
    """Return `(stream, block, shard)` for blocks 0 to `quota - 1` of each `(stream, quota)` row.

    `n_sources` is the approximate row count of `quotas`. Within a tree, block counts per shard are balanced to
    within one. Each node seeds its own RNG, so the result is independent of partitioning and task retries.
    """
    tree_id = pmod(xxhash64("stream"), lit(max(ceil(n_sources / _SOURCES_PER_TREE), 1)))
    nodes = quotas.where("quota > 0").withColumn("tree", tree_id)
    nodes = nodes.selectExpr(
        "tree",
        "0L low",
        f"{n_shards}L high",
        "stream",
        "quota",
        "0L earlier",
        "quota own",
    )
    expand_node = partial(split_node, levels=_LEVELS_PER_STAGE, seed=seed)
    for _ in range(ceil((n_shards - 1).bit_length() / _LEVELS_PER_STAGE)):
        nodes = nodes.groupBy("tree", "low").applyInArrow(
            lambda node: expand_node(node.sort_by("stream")), _NODE_SCHEMA
        )

    draws = nodes.withColumn(
        "draw", explode(sequence("earlier", col("earlier") + col("own") - 1))
    )
    offset = pmod(xxhash64("stream", lit(seed)), "quota")
    block_id = (_STRIDE * col("draw") + offset) % col("quota")
    return draws.select(
        "stream", block_id.alias("block"), col("low").cast("int").alias("shard")
    )


def split_node(node: pa.Table, levels: int, seed: int) -> pa.Table:
    """Recursively split a node `levels` deep, stopping early at leaves, and return the rows of the resulting nodes."""
    tree_id, low, high = (node[name][0].as_py() for name in ("tree", "low", "high"))
    if not levels or high - low == 1:
        return node
    offsets = node["earlier"].to_numpy()
    counts = node["own"].to_numpy()
    mid = (low + high) // 2
    rng = np.random.default_rng([seed, tree_id, low, high])
    # Stochastic rounding avoids the skew of many trees assigning their remainder blocks to the same shards.
    left_capacity = (counts.sum() * (mid - low) + rng.integers(high - low)) // (
        high - low
    )
    left_counts = rng.multivariate_hypergeometric(counts, left_capacity)
    children = _build_child_node(node, high=mid, own=left_counts), _build_child_node(
        node, low=mid, earlier=offsets + left_counts, own=counts - left_counts
    )
    return pa.concat_tables(
        split_node(child, levels - 1, seed) for child in children if len(child)
    )


def _build_child_node(node: pa.Table, **overrides: np.ndarray | int) -> pa.Table:
    updated_columns = {
        name: np.full(len(node), values, np.int64) for name, values in overrides.items()
    }
    return pa.table(
        {name: updated_columns.get(name, node[name]) for name in node.column_names}
    ).filter(updated_columns["own"] > 0)
