"""Test shard assignments against the optimal contiguous partition computed by dynamic programming."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from doorward.llm import jobs, sharding
from tests.llm.corpus import documents, sort_tuples, make_edge_case_rows
from tests.support import collect_records, collect_tuples


def document_size(text):
    return len((text or "").encode()) + 16


def min_max_shard_size(sizes, num_shards):
    prefix_sums = np.cumsum([0, *sizes])
    range_sums = np.where(
        prefix_sums[:, None] <= prefix_sums,
        prefix_sums - prefix_sums[:, None],
        prefix_sums[-1],
    )
    best = prefix_sums
    for _ in range(num_shards - 1):
        best = np.maximum(best[:, None], range_sums).min(axis=0)
    return best[-1]


def assert_slots_are_contiguous(assignments):
    row_counts = Counter(row["shard"] for row in assignments)
    assert {(row["shard"], row["slot"]) for row in assignments} == {
        (shard, slot) for shard in row_counts for slot in range(row_counts[shard])
    }


@pytest.mark.parametrize(("shards", "copies"), [(1, 0), (9, 0), (12, 400)])
def test_minimizes_max_shard_size_over_contiguous_partitions(
    spark, monkeypatch, many_slices, shards, copies
):
    monkeypatch.setattr(sharding, "_GROUPS_PER_PAGE", 4)
    rng = random.Random(shards)
    texts = [
        f"{i % 700} " + "é" * int(5 * rng.paretovariate(1.5)) for i in range(800)
    ] + ["hot" * 9] * copies
    rng.shuffle(texts)
    assignments = collect_records(
        sharding.assign_shards(documents(spark, enumerate(texts)), shards)
    )
    assert_slots_are_contiguous(assignments)

    shards_by_text = defaultdict(set)
    shard_sizes = Counter()
    for row in assignments:
        shards_by_text[texts[row["doc_id"]]].add(row["shard"])
        shard_sizes[row["shard"]] += row["size"]
    group_sizes = {
        text: count * document_size(text) for text, count in Counter(texts).items()
    }
    ordered_texts = sorted(
        group_sizes,
        key=lambda text: group_sizes[text] <= sum(group_sizes.values()) // shards,
    )
    shard_ids = [shard for text in ordered_texts for shard in shards_by_text[text]]
    assert (
        len(shard_ids) == len(group_sizes)
        and shard_ids == sorted(shard_ids)
        and set(shard_ids) == set(range(shards))
    )
    assert max(shard_sizes.values()) == min_max_shard_size(
        [group_sizes[text] for text in ordered_texts], shards
    )
    assert min(shard_sizes.values()) > 0.6 * np.median(list(shard_sizes.values()))


def test_edge_case_rows_with_fewer_groups_than_shards(spark, tmp_path):
    documents(spark, make_edge_case_rows()).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assignments = collect_records(jobs.shard_assignments(spark, tmp_path))
    expected = [
        (
            doc_id,
            document_size(text),
            None if text is None else zlib.crc32(text.encode()),
        )
        for doc_id, text, *_ in make_edge_case_rows()
    ]
    assert sort_tuples(
        (row["doc_id"], row["size"], row["text_crc32"]) for row in assignments
    ) == sort_tuples(expected)
    assert {(row["law"], row["grown_shard"]) for row in assignments} == {
        ("bytes", None)
    }
    assert len({(row["text_crc32"], row["shard"]) for row in assignments}) == len(
        {row[1] for row in make_edge_case_rows()}
    )
    assert_slots_are_contiguous(assignments)


def test_written_shards_match_assignments(spark, tmp_path):
    docs = documents(spark, [(doc_id, f"text {doc_id % 17}") for doc_id in range(50)])
    sharding.write_shards(docs, 3, f"{tmp_path}/shards")
    written_df = spark.read.parquet(f"{tmp_path}/shards")
    assignment_cols = ("doc_id", "shard", "slot")
    assert collect_tuples(written_df, *assignment_cols) == collect_tuples(
        sharding.assign_shards(docs, 3), *assignment_cols
    )
    assert collect_tuples(written_df, "doc_id", "text", "size") == collect_tuples(
        docs, "doc_id", "text", "size"
    )
