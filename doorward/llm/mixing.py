"""Mix sources into shuffled shards according to target weights.

Each source's documents, in a seeded random order and repeated as needed, form a stream of words that is
truncated at the source's target and split into blocks. A tree of multivariate hypergeometric draws distributes
these exact block quotas across shards, as a global shuffle of the blocks would. Each shard then takes its own
range of a permutation of every source's blocks and shuffles its documents locally. The mix is never sorted
globally, and the sources stay in a DataFrame, so there can be as many sources as documents.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    isnull,
    least,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from doorward.llm import quota_tree, texts
from doorward.plans.groups import union_all
from doorward.plans.joins import lookup_join
from doorward.plans.lineage import materialize
from doorward.plans.ordered import with_preceding_aggregates
from doorward.sources.literals import create_literal_df

_BLOCKS_PER_SHARD = 128


@dataclass(frozen=True)
class Recipe:
    """Configuration for a data mix.

    Attributes:
        weights: Source weights, as a mapping or a `(source, weight)` DataFrame; null is a valid source.
            Sources without a positive weight are excluded. If a source has several weights, the largest is used.
        budget: Word count of the mix, as a multiple of the corpus word count.
        max_epochs: Maximum number of times a source, and therefore a document, can be used.
        shard_words: Upper bound on the average number of words per shard.
        min_shards: Minimum number of shards.
        seed: Random seed for sampling and shuffling. Results do not depend on input partitioning.
    """

    weights: Mapping[str | None, float] | DataFrame
    budget: float = 1.0
    max_epochs: int = 1
    shard_words: int = 1 << 24
    min_shards: int = 64
    seed: int = 0

    def __post_init__(self) -> None:
        weight_values = (
            self.weights.values() if isinstance(self.weights, Mapping) else ()
        )
        if (
            min([self.budget, *weight_values]) < 0
            or min(self.max_epochs, self.min_shards) < 1
        ):
            raise ValueError(
                "budget and weights must not be negative; epochs and shards must be positive"
            )


def with_targets(sources: DataFrame, recipe: Recipe) -> DataFrame:
    """Add a `target` word count to each source, based on its `source_size` and `weight`.

    The budget is allocated by weight, and any excess over a source's cap is redistributed to the others. This is
    Newton's method on a concave function, so a few aggregations suffice however many sources reach their cap.
    """
    cap = recipe.max_epochs * col("source_size")
    allocation, prev_n_capped = lit(0.0), -1
    while True:
        is_capped = allocation >= cap
        sum_terms = (
            col("source_size"),
            when(is_capped, 1),
            when(is_capped, cap),
            when(~is_capped, col("weight")),
        )
        total_words, n_capped, capped_words, uncapped_weight = sources.agg(
            *(zeroifnull(F.sum(term)) for term in sum_terms)
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", least(allocation, cap))
        allocation = (
            float(recipe.budget * total_words - capped_words)
            * col("weight")
            / uncapped_weight
        )
        prev_n_capped = n_capped


def mix_sources(docs: DataFrame, recipe: Recipe, annotate: bool = True) -> DataFrame:
    """Return every sampled occurrence of a row, with all its columns, as one shuffled shard per partition.

    With `annotate`, add `epoch`, `shard` and `position` (within the shard), replacing any existing columns with
    those names. Documents are never split, so a source misses its target by at most half a document. Texts that
    are null or have no words are never sampled. Rows with the same id, text and source count as one long
    document and are sampled together; ids may be null. Empty input returns no rows.
    """
    _, assignments, n_shards = _plan_mix(docs, recipe)
    sampled = lookup_join(
        texts.pack_rows(docs, texts.document_key("source")),
        materialize(assignments),
        ["key"],
        "inner",
    )
    sampled = sampled.repartitionById(n_shards, "shard")
    sort_keys = [xxhash64("epoch", "key", lit(recipe.seed)), "key", "epoch"]
    if not annotate:
        return texts.unpack_rows(sampled.sortWithinPartitions(*sort_keys))
    position = (
        row_number().over(Window.partitionBy("shard").orderBy(*sort_keys)).cast("long")
        - 1
    )
    return texts.unpack_rows(
        sampled, {"epoch": col("epoch"), "shard": col("shard"), "position": position}
    )


def build_mix_report(docs: DataFrame, recipe: Recipe) -> DataFrame:
    """Report how `mix_sources` samples and shards each row, without shuffling any text.

    The columns are `doc_id`, its `size` in words, the `source_size` and `target` of its `source`, the number of
    words sampled from the row (`taken`), and the `shards` it is assigned to.
    """
    doc_stats, assignments, _ = _plan_mix(docs, recipe)
    shards_by_doc = assignments.groupBy("key").agg(
        sort_array(collect_list("shard")).alias("shards")
    )
    shards = coalesce("shards", array().cast("array<int>"))
    return lookup_join(doc_stats, shards_by_doc, ["key"]).select(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * size(shards)).alias("taken"),
        "origin.source",
        shards.alias("shards"),
    )


def _plan_mix(docs: DataFrame, recipe: Recipe) -> tuple[DataFrame, DataFrame, int]:
    """Return per-row sizes and source targets, the `(key, epoch, shard)` assignments, and the shard count."""
    # Wrap the source in a struct to make the join key null-safe.
    source_key = struct(col("source").cast("string").alias("source")).alias("origin")
    doc_stats = materialize(
        docs.select(
            texts.document_key("source"), source_key, texts.word_count().alias("size")
        )
    )

    weights = recipe.weights
    if isinstance(weights, Mapping):
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        weights = create_literal_df(
            docs.sparkSession, weight_rows, "source string, weight double"
        )
    source_stats = (
        union_all(
            [
                doc_stats.drop("key"),
                weights.where("weight > 0").select(
                    source_key, col("weight").cast("double")
                ),
            ]
        )
        .groupBy("origin")
        .agg(
            zeroifnull(F.sum("size")).alias("source_size"),
            zeroifnull(F.max("weight")).alias("weight"),
        )
        .withColumn("stream", xxhash64(isnull("origin.source"), "origin.source"))
    )
    sources = with_targets(materialize(source_stats), recipe)
    doc_stats = lookup_join(doc_stats, sources, ["origin"])

    n_sources, target_words = sources.agg(
        count("*"), zeroifnull(F.sum(F.ceil("target")))
    ).first()
    n_shards = max(recipe.min_shards, ceil(target_words / recipe.shard_words))
    block_words = max(ceil(target_words / n_shards / _BLOCKS_PER_SHARD), 1)
    quotas = sources.select(
        "stream", F.ceil(col("target") / block_words).alias("quota")
    )
    block_shards = quota_tree.assign_blocks_to_shards(
        quotas, n_sources, n_shards, recipe.seed
    )
    assignments = lookup_join(
        _assign_stream_blocks(doc_stats, recipe, block_words),
        materialize(block_shards),
        ["stream", "block"],
        "inner",
    )
    return doc_stats, assignments.select("key", "epoch", "shard"), n_shards


def _assign_stream_blocks(
    doc_stats: DataFrame, recipe: Recipe, block_words: int
) -> DataFrame:
    """Return `(key, epoch, stream, block)` for each document occurrence whose midpoint is below its source's target."""
    doc_sizes = (
        doc_stats.where("size > 0 AND target > 0")
        .groupBy("stream", "source_size", "target", "key")
        .agg(F.sum("size").alias("words"))
        .withColumn("draw", xxhash64("key", lit(recipe.seed)))
    )
    midpoint = col("epoch") * col("source_size") + col("start") + col("words") / 2
    return (
        with_preceding_aggregates(
            doc_sizes, ["stream"], ["draw", "key"], totals={"start": col("words")}
        )
        .withColumn("epoch", explode(sequence(lit(0), lit(recipe.max_epochs - 1))))
        .where(midpoint < col("target"))
        .select("key", "epoch", "stream", floor(midpoint / block_words).alias("block"))
    )
