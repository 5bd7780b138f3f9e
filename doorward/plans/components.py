"""Connected components by randomized contraction (Bögeholz, Brand and Todor, 2020)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, struct, xxhash64

from doorward.plans.joins import lookup_join
from doorward.plans.lineage import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return `(node, component)` for each non-isolated node in the undirected edge list `(a, b)`.

    Each iteration merges every node into its lowest-ranked neighbour under a newly seeded hash, shrinking
    the graph by a constant factor. Even a long chain therefore converges in a logarithmic number of
    iterations, and no task holds a node's full adjacency list. The first iteration ranks by id, which
    immediately contracts any star centred on its smallest node. `component` is one of the component's nodes.
    """
    mappings = []
    remaining_df = materialize(_normalize_edges(edges_df))
    for seed in count():
        adjacency_df = remaining_df.selectExpr(
            "inline(array(struct(a AS node, b AS other), struct(b AS node, a AS other)))"
        )
        ranks = {
            endpoint: xxhash64(lit(seed), endpoint) if seed else lit(0)
            for endpoint in adjacency_df.columns
        }
        rank_structs = [
            struct(rank.alias("rank"), col(endpoint).alias("id"))
            for endpoint, rank in ranks.items()
        ]
        mapping_df = materialize(
            adjacency_df.groupBy("node").agg(
                F.min(least(*rank_structs))["id"].alias("component")
            )
        )
        mappings.append(mapping_df)
        for endpoint in ("a", "b"):
            remaining_df = _relabel(remaining_df, endpoint, mapping_df)
        remaining_df = materialize(_normalize_edges(remaining_df))
        if remaining_df.isEmpty():
            break

    labels_df = mappings.pop()
    while mappings:
        labels_df = _relabel(mappings.pop(), "component", labels_df)
    return labels_df.select("node", "component")


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    return (
        edges_df.where("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _relabel(df: DataFrame, column: str, mapping_df: DataFrame) -> DataFrame:
    labels_df = mapping_df.select(
        col("node").alias(column), col("component").alias("label")
    )
    return (
        lookup_join(df, labels_df, [column])
        .withColumn(column, coalesce("label", column))
        .drop("label")
    )
