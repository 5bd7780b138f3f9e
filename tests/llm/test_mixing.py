"""Tests for source mixing: per-source targets, shard quotas and the resulting data mixture."""

import random
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
import pytest

from doorward.llm import jobs, mixing, quota_tree
from doorward.llm.mixing import Recipe
from doorward.sources.literals import create_literal_df
from tests.llm.corpus import (
    assert_preserves_columns,
    documents,
    sort_tuples,
    make_edge_case_rows,
    generate_text,
    tokenize,
)
from tests.support import to_multiset, collect_records, collect_tuples


def redistribute_budget(sizes, weights, budget, max_epochs):
    """Allocate the budget by weight, iteratively redistributing the excess to sources below their epoch cap."""
    targets, capped_sources = dict.fromkeys(sizes, 0.0), set()
    while budget > 1e-9 and (uncapped_sources := sizes.keys() - capped_sources):
        uncapped_weight = sum(weights[source] for source in uncapped_sources)
        for source in uncapped_sources:
            targets[source] += budget * weights[source] / uncapped_weight
        capped_sources |= {
            source for source in sizes if targets[source] >= max_epochs * sizes[source]
        }
        budget = sum(
            targets[source] - max_epochs * sizes[source] for source in capped_sources
        )
        targets |= {source: max_epochs * sizes[source] for source in capped_sources}
    return targets


def test_targets_match_iterative_budget_redistribution(spark):
    def assert_targets_match(sizes, recipe):
        rows = [
            (source, size, float(recipe.weights[source]))
            for source, size in sizes.items()
        ]
        sources_df = create_literal_df(
            spark, rows, "source string, source_size long, weight double"
        ).coalesce(1)
        expected = redistribute_budget(
            sizes, recipe.weights, recipe.budget * sum(sizes.values()), 2
        )
        assert dict(
            collect_tuples(mixing.with_targets(sources_df, recipe), "source", "target")
        ) == pytest.approx(expected)

    rng = random.Random(1)
    with ThreadPoolExecutor(8) as pool:
        futures = []
        for _ in range(200):
            sizes = {
                source: rng.choice([0, 5, 100, 3000])
                for source in ["a", "b", "c", "d", None]
            }
            recipe = Recipe(
                {source: rng.randint(1, 3) for source in sizes},
                rng.choice([0.5, 1.5, 3]),
                max_epochs=2,
            )
            futures.append(pool.submit(assert_targets_match, sizes, recipe))
    for future in futures:
        future.result()


def test_tree_splits_quotas_exactly_into_disjoint_ranges_with_hypergeometric_variance():
    quotas, n_shards = np.array([700, 0, 250, 53]), 7
    root = [
        {
            "tree": 0,
            "low": 0,
            "high": n_shards,
            "stream": stream,
            "earlier": 0,
            "own": quota,
        }
        for stream, quota in enumerate(quotas)
    ]
    first_shard_counts = []
    for seed in range(300):
        leaves = quota_tree.split_node(pa.Table.from_pylist(root), 3, seed).to_pydict()
        offsets, counts = np.zeros((2, n_shards, len(quotas)), int)
        indices = leaves["low"], leaves["stream"]
        offsets[indices], counts[indices] = leaves["earlier"], leaves["own"]
        assert counts.sum(axis=0).tolist() == quotas.tolist() and set(
            counts.sum(axis=1)
        ) == {143, 144}
        assert (offsets == counts.cumsum(axis=0) - counts)[counts > 0].all()
        first_shard_counts.append(counts[0, 0])
    fraction = 700 / 1003
    assert np.mean(first_shard_counts) == pytest.approx(143 * fraction, abs=1)
    assert np.var(first_shard_counts) == pytest.approx(
        143 * fraction * (1 - fraction) * 860 / 1002, rel=0.25
    )


def test_multiple_trees_assign_each_block_once_regardless_of_stage_count(
    spark, monkeypatch
):
    quotas_df = spark.range(60).selectExpr(
        "id AS stream", "IF(id = 7, 900, id % 5) AS quota"
    )
    monkeypatch.setattr(quota_tree, "_SOURCES_PER_TREE", 20)
    assignments = collect_tuples(
        quota_tree.assign_blocks_to_shards(quotas_df, 60, 37, seed=1)
    )
    assert [row[:2] for row in assignments] == [
        (stream, block)
        for stream, quota in collect_tuples(quotas_df)
        for block in range(quota)
    ]
    shard_sizes = Counter(shard for *_, shard in assignments)
    assert (
        sorted(shard_sizes) == list(range(37))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 3
    )
    for levels in (2, 5):
        monkeypatch.setattr(quota_tree, "_LEVELS_PER_STAGE", levels)
        assert (
            collect_tuples(
                quota_tree.assign_blocks_to_shards(
                    quotas_df.repartition(5), 60, 37, seed=1
                )
            )
            == assignments
        )


def test_mix_meets_targets_with_over_100k_sources(spark):
    source_expr = "IF(id % 4 = 0, 'hot', string(id)) AS source"
    docs_df = spark.range(140_000).selectExpr(
        "id AS doc_id", "repeat('w ', int(id % 23)) AS text", source_expr
    )
    report = (
        mixing.build_mix_report(docs_df, jobs.build_training_recipe(docs_df))
        .toArrow()
        .to_pandas()
    )
    source_stats = report.groupby("source").agg(
        {"size": "sum", "target": "max", "taken": "sum"}
    )
    weights = {
        source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted(source_stats.index))
    }
    targets = redistribute_budget(
        source_stats["size"].to_dict(), weights, 1.5 * report["size"].sum(), 2
    )
    assert len(source_stats) == 105_001 and np.allclose(
        source_stats["target"], list(targets.values())
    )
    assert (source_stats["taken"] - source_stats["target"]).abs().max() <= 11
    words_per_shard = report.explode("shards").groupby("shards")["size"].sum()
    assert (
        len(words_per_shard) == 64
        and words_per_shard.max() < 1.3 * words_per_shard.min()
    )


def test_mix_meets_targets_and_matches_report_regardless_of_partitioning(
    spark, many_slices
):
    rng = random.Random(2)
    sources = rng.choices(["Zed", "books", "é", None], [1, 10, 2, 2], k=1500)
    rows = [
        (doc_id, generate_text(rng, rng.randint(1, 300)), "en", source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [*make_edge_case_rows(), (8000, "", "en", "wordless")]
    docs_df = documents(spark, rows)
    recipe = jobs.build_training_recipe(docs_df)
    weights = dict(collect_tuples(recipe.weights))
    assert weights == {
        "": 3,
        "Zed": 1,
        "books": 2,
        "web": 3,
        "wordless": 1,
        "é": 2,
        None: 3,
    }

    report = collect_records(mixing.build_mix_report(docs_df, recipe))
    sizes = defaultdict(list)
    for _, text, _, source in rows:
        sizes[source].append(len(tokenize(text)))
    totals = {source: sum(doc_sizes) for source, doc_sizes in sizes.items()}
    targets = redistribute_budget(totals, weights, 1.5 * sum(totals.values()), 2)
    expected_sizes = sort_tuples(
        (doc_id, len(tokenize(text))) for doc_id, text, *_ in rows
    )
    assert sort_tuples((row["doc_id"], row["size"]) for row in report) == expected_sizes
    sampled_words = Counter()
    for row in report:
        assert (row["source_size"], row["target"]) == (
            totals[row["source"]],
            pytest.approx(targets[row["source"]]),
        )
        assert row["taken"] in (0, row["size"], 2 * row["size"])
        sampled_words[row["source"]] += row["taken"]
    assert all(
        abs(sampled_words[source] - targets[source]) <= max(sizes[source]) / 2
        for source in sizes
    )

    mixed_df = mixing.mix_sources(documents(spark, rows[::-1], partitions=7), recipe)
    assert_preserves_columns(mixed_df, docs_df)
    assignments = collect_records(mixed_df.select("doc_id", "shard", "position"))
    expected = [
        {"doc_id": row["doc_id"], "shard": shard}
        for row in report
        for shard in row["shards"]
    ]
    assert to_multiset(
        {"doc_id": row["doc_id"], "shard": row["shard"]} for row in assignments
    ) == to_multiset(expected)
    shard_sizes = Counter(row["shard"] for row in assignments)
    contiguous_positions = {
        (shard, position)
        for shard in range(64)
        for position in range(shard_sizes[shard])
    }
    assert {
        (row["shard"], row["position"]) for row in assignments
    } == contiguous_positions


def test_excludes_unlisted_and_zero_weight_sources(spark):
    docs_df = documents(
        spark,
        [(1, "a b", "en", "in"), (2, "c d", "en", "out"), (3, "e f", "en", "zero")],
    )
    mixed_df = mixing.mix_sources(
        docs_df, Recipe({"in": 1, "zero": 0, "absent": 5}, max_epochs=3), annotate=False
    )
    assert mixed_df.columns == docs_df.columns and [
        row.doc_id for row in mixed_df.collect()
    ] == [1, 1, 1]


def test_weights_table_tolerates_duplicate_sources_and_null_or_negative_weights(spark):
    docs_df = documents(
        spark,
        [
            (1, "a b", "en", None),
            (2, "c d", "en", "unset"),
            (3, "e f", "en", "negative"),
        ],
    )
    weight_rows = [(None, 0), (None, 2), ("unset", None), ("negative", -1)]
    recipe = Recipe(
        create_literal_df(spark, weight_rows, "source string, weight int"),
        max_epochs=2,
        min_shards=1,
    )
    assert collect_tuples(
        mixing.build_mix_report(docs_df, recipe), "doc_id", "target", "taken"
    ) == [(1, 4, 4), (2, 0, 0), (3, 0, 0)]
