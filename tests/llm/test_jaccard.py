"""Tests for the Jaccard similarity join against a brute-force pairwise reference."""

import random
from collections import defaultdict
from itertools import combinations

import duckdb
import pyarrow.parquet as pq
import pytest

from doorward.llm import incidence, jaccard, jobs, statements
from tests.llm.corpus import (
    assert_preserves_columns,
    documents,
    tokenize_lowercase,
    sort_tuples,
    make_edge_case_rows,
    generate_text,
)
from tests.support import collect_tuples


def brute_force(rows, shingle_size=5, threshold_percent=80):
    """Compute the expected `(doc_id, n_shingles, component_id, n_links)` for each row by comparing all pairs."""
    shingles = []
    for _, text, *_ in rows:
        tokens = tokenize_lowercase(text)
        shingles.append(
            {
                tuple(tokens[i : i + shingle_size])
                for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
            }
        )
    adjacency = defaultdict(set)
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            adjacency[left].add(right)
            adjacency[right].add(left)

    def find_component_id(start):
        visited, frontier = set(), {start}
        while frontier:
            visited |= frontier
            frontier = set().union(*(adjacency[node] for node in frontier)) - visited
        return min({rows[node][0] for node in visited} - {None}, default=None)

    return sort_tuples(
        (row[0], len(shingles[i]), find_component_id(i), len(adjacency[i]))
        for i, row in enumerate(rows)
    )


def make_numbered_words(start, stop):
    return " ".join(f"w{number}" for number in range(start, stop))


def apply_random_edits(rng, text, n_edits, choices=10**6):
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"x{rng.randrange(choices)}"
    return " ".join(words)


def test_threshold_boundaries_transitive_matches_and_edge_cases(spark):
    rows = [
        (1, make_numbered_words(0, 104)),
        (2, make_numbered_words(0, 84).upper()),
        (3, make_numbered_words(200, 304)),
        (4, make_numbered_words(200, 283)),
        *(
            (20 - step, make_numbered_words(400 + 10 * step, 504 + 10 * step))
            for step in range(12)
        ),
        (30, "a b c d"),
        (31, "A\tb\n c  d"),
        (32, "a b c d e"),
        (33, "a " * 5),
        (34, "a " * 500),
        *make_edge_case_rows(),
    ]
    actual = collect_tuples(jaccard.jaccard_join(documents(spark, rows)))
    assert actual == brute_force(rows)
    assert {
        (1, 100, 1, 1),
        (2, 80, 1, 1),
        (4, 79, 4, 0),
        (20, 100, 9, 1),
        (34, 1, 33, 1),
    } <= set(actual)


@pytest.mark.parametrize(
    "tasks", [pytest.param(1000, id="one bucket a task"), pytest.param(1, id="several")]
)
def test_large_cluster_spanning_blocks_with_shared_boilerplate(
    spark, monkeypatch, tasks
):
    monkeypatch.setattr(incidence, "_TASKS", tasks)
    monkeypatch.setattr(incidence, "_PROBE_RATE", 1)
    monkeypatch.setattr(incidence, "_ENTRIES_PER_BUCKET", 1000)
    rng = random.Random(1)
    template = generate_text(rng, 60)
    boilerplate = generate_text(rng, 20)
    rows = [
        (
            doc_id,
            f"{apply_random_edits(rng, template, rng.randint(0, 3), choices=2)} {boilerplate}",
        )
        for doc_id in range(260)
    ]
    rows += [
        (doc_id, f"{generate_text(rng, rng.randint(1, 12))} {boilerplate}")
        for doc_id in range(260, 400)
    ]
    assert collect_tuples(
        jaccard.jaccard_join(documents(spark, rows), block_rows=40)
    ) == brute_force(rows)


def test_custom_shingle_size_and_threshold(spark):
    rng = random.Random(2)
    rows = [
        (doc_id, " ".join(rng.choices("abcdefg", k=rng.randint(1, 25))))
        for doc_id in range(300)
    ]
    assert collect_tuples(
        jaccard.jaccard_join(documents(spark, rows), words=2, percent=45)
    ) == brute_force(rows, 2, 45)


def test_dedup_keeps_one_row_per_component_and_preserves_columns(spark):
    text = generate_text(random.Random(3), 200)
    docs_df = documents(
        spark,
        [
            (5, text),
            (3, f"{text} more"),
            (None, text),
            (3, f"{text} more"),
            (7, None),
            (8, None),
        ],
    )
    deduped_df = jaccard.drop_near_duplicates(docs_df)
    assert collect_tuples(deduped_df, "doc_id", "text") == [
        (3, f"{text} more"),
        (7, None),
        (8, None),
    ]
    assert_preserves_columns(deduped_df, docs_df)


def test_job_matches_brute_force_on_sample_corpus(spark, small_dir):
    table = pq.read_table(f"{small_dir}/documents.parquet", columns=["doc_id", "text"])
    rows = [tuple(row.values()) for row in table.to_pylist()]
    assert collect_tuples(
        jobs.near_duplicate_components(spark, small_dir)
    ) == brute_force(rows)


def test_job_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
        )
        expected = connection.sql(statements.NEAR_DUPLICATE_COMPONENTS).fetchall()
    assert collect_tuples(jobs.near_duplicate_components(spark, sample_dir)) == sorted(
        expected
    )
