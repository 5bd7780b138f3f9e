"""Tests for the suffix array and line deduplication against in-memory reference implementations."""

import random
from os.path import commonprefix

import pytest

from doorward.llm.line_dedup import remove_repeated_lines
from doorward.llm.suffix_array import find_longest_previous_matches, build_suffix_array
from doorward.plans.lineage import materialize
from doorward.sources.literals import create_literal_df
from tests.llm.corpus import (
    assert_preserves_columns,
    documents,
    sort_tuples,
    make_edge_case_rows,
)
from tests.support import collect_records, collect_tuples


def brute_force(rows, min_lines, min_chars):
    """Compute the expected `(doc_id, text, removed_lines)` for each row."""
    distinct_docs = sorted(
        {row[:2] for row in rows if row[1] is not None},
        key=lambda row: (row[0] is None, row[0] or 0),
    )
    suffixes_by_line, deduped = {}, {}
    for doc_id, text in distinct_docs:
        lines, removed = text.split("\n"), set()
        for start, line in enumerate(lines):
            previous_suffixes = suffixes_by_line.setdefault(line, [])
            run = max(
                (commonprefix([lines[start:], suffix]) for suffix in previous_suffixes),
                key=len,
                default=[],
            )
            if (
                len(run) >= min_lines
                and sum(len(line) + 1 for line in run) >= min_chars
            ):
                removed.update(range(start, start + len(run)))
            previous_suffixes.append(lines[start:])
        deduped[doc_id, text] = (
            "\n".join(line for i, line in enumerate(lines) if i not in removed),
            len(removed),
        )
    return sort_tuples((row[0], *deduped.get(row[:2], (None, 0))) for row in rows)


def test_suffix_order_lcp_and_longest_previous_matches(spark):
    rng = random.Random(1)
    sequences = [
        rng.choices([0, 1, 900], [6, 3, 1], k=rng.randint(1, 30)) for _ in range(25)
    ]
    sequences += [[0] * 29, [0, 1] * 14, *sequences[:4], sequences[5][3:]]
    elements, suffixes = [], {}
    for sequence in sequences:
        start, end = len(elements), len(elements) + len(sequence)
        elements += [
            (start + offset, symbol, start, end)
            for offset, symbol in enumerate(sequence)
        ]
        suffixes |= {
            start + offset: sequence[offset:] for offset in range(len(sequence))
        }

    def compute_lcp(left, right):
        return len(commonprefix([suffixes[left], suffixes[right]]))

    suffix_df = materialize(
        build_suffix_array(
            create_literal_df(
                spark, elements, "position long, symbol long, start long, end long"
            )
        )
    )
    order = [position for _, position in collect_tuples(suffix_df, "rank", "position")]
    assert sorted(order) == list(suffixes) and [
        suffixes[position] for position in order
    ] == sorted(suffixes.values())
    expected = [
        (rank, position, rank and compute_lcp(position, order[rank - 1]))
        for rank, position in enumerate(order)
    ]
    assert collect_tuples(suffix_df, "rank", "position", "lcp") == expected
    expected_matches = [
        (i, max((compute_lcp(i, j) for j in range(i)), default=0)) for i in suffixes
    ]
    assert (
        collect_tuples(find_longest_previous_matches(suffix_df, ["position"]))
        == expected_matches
    )


def test_removes_later_duplicate_runs_meeting_min_length_and_handles_edge_cases(spark):
    notice = "All rights reserved."
    rows = [
        (1, f"Title\n\n{notice}\n}}\nfirst"),
        (2, f"second\n\n{notice}\n}}\nlast\n}}"),
        (3, f"{notice}\n{notice}"),
        (
            4,
            "exactly 19 letters.\nx\nexactly 19 letters.\njust eighteen here\ny\njust eighteen here",
        ),
        *make_edge_case_rows(),
    ]
    docs_df = documents(spark, rows).selectExpr("*", "'stale' AS removed_lines")
    deduped_df = remove_repeated_lines(docs_df)
    assert collect_tuples(deduped_df, "doc_id", "text", "removed_lines") == brute_force(
        rows, 1, 20
    )
    assert_preserves_columns(deduped_df, docs_df)
    by_id = {row["doc_id"]: row for row in collect_records(deduped_df)}
    assert (by_id[2]["text"], by_id[2]["repeated_runs"]) == (
        "second\nlast\n}",
        [{"first_line": 1, "n_lines": 3}],
    )
    assert by_id[3]["text"] == ""
    assert (
        by_id[4]["text"]
        == "exactly 19 letters.\nx\njust eighteen here\ny\njust eighteen here"
    )


def test_overlapping_runs_with_few_distinct_lines(spark):
    rng = random.Random(2)
    lines = ["", "a", "bb", "a longer line", "the longest line of them all"]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randint(1, 15))))
        for doc_id in rng.sample(range(999), 80)
    ]
    deduped_df = remove_repeated_lines(
        documents(spark, rows), min_lines=3, min_chars=35
    )
    assert collect_tuples(deduped_df, "doc_id", "text", "removed_lines") == brute_force(
        rows, 3, 35
    )


def test_min_chars_must_be_positive(spark):
    with pytest.raises(ValueError, match="positive"):
        remove_repeated_lines(documents(spark, []), min_chars=0)
