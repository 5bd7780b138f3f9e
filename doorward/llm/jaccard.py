"""Exact Jaccard self-join of documents on their word n-grams (shingles), as a blocked sparse matrix product.

If A is the binary matrix of shingle sets by shingles, `A @ A.T` holds every pairwise overlap. These steps reduce
the cost of computing it without missing any links:

1. Deduplicate identical sets, drop single-entry columns, and merge identical columns into one weighted column.
2. Apply prefix filtering. Two sets of given sizes need a minimum overlap, so their rarest shared column must be
   in the prefix (the rarest columns) of both. Rows with no prefix columns are dropped.
3. Group similar rows into blocks of bounded size, and compare each row only with the blocks that share one of
   its prefix columns.
4. Multiply two blocks per task, discard pairs below their threshold, and emit one record per row, not per pair.

Sets, shingles and columns are identified by hashes of 57 to 64 bits.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    greatest,
    inline,
    least,
    lit,
    pmod,
    row_number,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from doorward.llm import incidence, texts
from doorward.llm.block_product import find_tile_links
from doorward.plans.components import connected_components
from doorward.plans.joins import lookup_join
from doorward.plans.lineage import materialize

# A block holds `block_rows` rows of up to this many entries, or fewer rows if they are longer.
_ENTRIES_PER_ROW = 512


def jaccard_join(
    docs: DataFrame, words: int = 5, percent: int = 80, block_rows: int = 2048
) -> DataFrame:
    """Return `(doc_id, n_shingles, component_id, n_links)` for each row of `docs`.

    A document's set is its distinct n-grams of `words` words, with A-Z lowercased; a shorter text is a single
    shingle. Two documents are linked when their Jaccard similarity is at least `percent` percent. `component_id`
    is the minimum id in the connected component and `n_links` is the number of directly linked rows.

    A null or wordless text has an empty set and no links. Each row is compared by its own text, so duplicate
    rows link to each other and a row with a null id gets the minimum id of its component. Other columns are
    ignored, and empty input returns no rows. `block_rows` controls task size and does not affect the result.
    """
    return _group_near_duplicates(docs, words, percent, block_rows).select(
        "key.doc_id", "n_shingles", col("first.doc_id").alias("component_id"), "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80, block_rows: int = 2048
) -> DataFrame:
    """Keep the row with the minimum id in each `jaccard_join` component, preserving all columns.

    Documents without words are all kept, except that rows with the same id and text are deduplicated.
    """
    duplicate_keys = (
        _group_near_duplicates(docs, words, percent, block_rows)
        .where("key <> first")
        .select("key")
    )
    packed_rows = texts.pack_rows(docs, texts.document_key())
    unique_rows = packed_rows.withColumn(
        "copy", row_number().over(Window.partitionBy("key").orderBy("key"))
    ).where("copy = 1")
    return texts.unpack_rows(
        unique_rows.join(duplicate_keys.distinct(), "key", "left_anti")
    )


def _group_near_duplicates(
    docs: DataFrame, words: int, percent: int, block_rows: int
) -> DataFrame:
    """Return `(key, n_shingles, first, n_links)` for each row, where `first` is the minimum key in its component."""
    if words < 1 or not 0 < percent <= 100:
        raise ValueError("words must be positive and percent between 1 and 100")
    summaries = materialize(incidence.summarize_shingle_sets(docs, words))
    shingle_sets = materialize(
        summaries.where("n_shingles > 0")
        .groupBy("set_id")
        .agg(
            F.max("n_shingles").alias("size"),
            count("*").alias("copies"),
            F.min("key").alias("first"),
        )
    )
    rows = _assign_blocks(
        _build_matrix_rows(
            incidence.build_shared_entries(docs, summaries, words),
            shingle_sets,
            percent,
        ),
        block_rows,
    )

    def find_links(tile: pa.Table) -> pa.Table:
        return find_tile_links(tile, percent)

    tile_links = (
        _replicate_to_tiles(rows)
        .groupBy("low", "high")
        .applyInArrow(find_links, "set_id long, root long, links long")
    )
    components = _merge_tile_components(shingle_sets, materialize(tile_links))
    return lookup_join(summaries.drop("probes"), components, ["set_id"]).select(
        "key",
        "n_shingles",
        coalesce("first", "key").alias("first"),
        zeroifnull("n_links").alias("n_links"),
    )


def _build_matrix_rows(
    entries: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    """Return one row per candidate set, with its `entries`, prefix columns (`leads`) and blocking key (`anchor`).

    `reach` is the upper bound on a set's overlap with another, given their first shared column. The column is in
    the prefix if this bound is at least `percent` of the set's size. Matching a set of equal or larger size needs
    more overlap, and a column that also allows that is `strong`. A link requires a shared prefix column that is
    strong on at least one side.
    """
    suffix_window = (
        Window.partitionBy("set_id")
        .orderBy(desc("column"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    in_prefix = 100 * col("reach") >= percent * col("size")
    is_strong = (100 + percent) * col("reach") >= 2 * percent * col("size")
    # Near-duplicates usually share the minimum hash among their most frequent prefix columns.
    anchor_priority = col("column").bitwiseXOR((1 << incidence.HASH_BITS) - 1)
    return materialize(
        entries.join(shingle_sets.drop("first").hint("merge"), "set_id")
        .groupBy("set_id", "size", "copies", "column")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("reach", F.sum("weight").over(suffix_window))
        .groupBy("set_id", "size", "copies")
        .agg(
            collect_list(struct("column", "weight")).alias("entries"),
            collect_list(
                when(in_prefix, struct("column", is_strong.alias("strong")))
            ).alias("leads"),
            F.max(when(in_prefix, anchor_priority)).alias("anchor"),
        )
        .where("anchor IS NOT NULL")
    )


def _assign_blocks(rows: DataFrame, block_rows: int) -> DataFrame:
    """Assign a `block` to each row, splitting skewed anchors across as many blocks as needed."""
    weighted_row_count = F.sum(greatest(size("entries") / _ENTRIES_PER_ROW, lit(1.0)))
    skewed_anchors = (
        rows.groupBy("anchor")
        .agg(ceil(weighted_row_count / block_rows).alias("parts"))
        .where("parts > 1")
    )
    block_id = xxhash64("anchor", pmod("set_id", coalesce("parts", lit(1))))
    return (
        lookup_join(rows, materialize(skewed_anchors), ["anchor"])
        .withColumn("block", block_id)
        .drop("anchor", "parts")
    )


def _replicate_to_tiles(rows: DataFrame) -> DataFrame:
    """Replicate each row to every tile, a `(low, high)` pair of blocks, in which it may have a link."""
    prefixes = rows.select("set_id", "block", inline("leads"))
    inverted_index = prefixes.groupBy("column", col("block").alias("other")).agg(
        F.max("strong").alias("other_strong"), count("*").alias("holders")
    )
    candidate_blocks = (
        lookup_join(prefixes, inverted_index, ["column"], "inner")
        .where("(strong OR other_strong) AND (block <> other OR holders > 1)")
        .select("set_id", "other")
        .distinct()
    )
    return rows.join(candidate_blocks, "set_id").select(
        least("block", "other").alias("low"),
        greatest("block", "other").alias("high"),
        "block",
        "set_id",
        "size",
        "copies",
        col("entries.column").alias("columns"),
        col("entries.weight").cast("array<int>").alias("weights"),
    )


def _merge_tile_components(shingle_sets: DataFrame, tile_links: DataFrame) -> DataFrame:
    """Merge per-tile results into `(set_id, first, n_links)` for each set whose documents have a link."""
    labels = connected_components(
        tile_links.selectExpr("set_id AS a", "root AS b")
    ).withColumnRenamed("node", "set_id")
    link_counts = tile_links.groupBy("set_id").agg(F.sum("links").alias("links"))
    linked_sets = materialize(
        shingle_sets.join(link_counts, "set_id", "left")
        .join(labels, "set_id", "left")
        .select(
            "set_id",
            "first",
            coalesce("component", "set_id").alias("component"),
            (zeroifnull("links") + col("copies") - 1).alias("n_links"),
        )
        .where("n_links > 0")
    )
    min_keys = linked_sets.groupBy("component").agg(F.min("first").alias("first"))
    return lookup_join(linked_sets.drop("first"), min_keys, ["component"]).drop(
        "component"
    )
