"""Test the token length histogram against an in-memory reference."""

import random
from collections import Counter
from math import ceil

import pytest
from tokenizers import Tokenizer

from doorward.llm import jobs, token_counts
from doorward.plans.lineage import materialize
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, tokenize
from tests.support import collect_tuples


@pytest.fixture(scope="module")
def other_tokenizer():
    """Return a reference token counter that uses an independent tokenizer with the same vocabulary."""
    tokenizer = Tokenizer.from_file(jobs.resolve_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def test_histogram_handles_edge_case_rows(
    spark, tmp_path, other_tokenizer, many_slices
):
    rng = random.Random(1)
    rows = [
        *((doc_id, generate_text(rng, rng.randint(1, 30))) for doc_id in range(200)),
        *make_edge_case_rows(),
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    lengths = [other_tokenizer(row[1]) for row in rows]
    expected = []
    for length, count in sorted(Counter(lengths).items()):
        longer = [other for other in lengths if other > length]
        suffix_stats = (
            len(longer),
            sum(longer),
            min(longer, default=None),
            (len(rows) - len(longer)) / len(rows),
        )
        expected.append(
            (
                length,
                count,
                *suffix_stats,
                sum(min(other, length) for other in lengths),
                len(rows),
                sum(lengths),
            )
        )
    assert collect_tuples(jobs.token_length_histogram(spark, tmp_path)) == expected


def test_quantiles_and_truncation_totals_at_any_limit(spark):
    lengths = [2, 2, 3, 5, 5, 5, 8, 13, 21, 34]
    docs = documents(spark, [(0, "w " * length) for length in lengths])
    histogram_df = materialize(
        token_counts.compute_length_histogram(docs, lambda text: len(text.split()))
    )
    probabilities = [0, 0.2, 0.21, 0.3, 0.5, 0.7, 1]
    expected = [(p, lengths[max(ceil(round(p * 10, 6)), 1) - 1]) for p in probabilities]
    assert (
        collect_tuples(
            token_counts.compute_length_quantiles(histogram_df, probabilities)
        )
        == expected
    )
    for limit, truncated_docs, retained_tokens, dropped_tokens in collect_tuples(
        totals_df := token_counts.compute_truncation_totals(histogram_df, range(40))
    ):
        assert truncated_docs == sum(length > limit for length in lengths)
        assert (retained_tokens, retained_tokens + dropped_tokens) == (
            sum(min(length, limit) for length in lengths),
            sum(lengths),
        )
    assert totals_df.count() == 40


@pytest.mark.parametrize("ending", ["", "word", " word"])
def test_token_count_is_exact_for_long_whitespace_run(other_tokenizer, ending):
    text = "start" + " \n\n" * 400_000 + ending
    assert len(tokenize(text)) <= 2
    assert token_counts.load_bpe_token_counter(
        jobs.resolve_tokenizer_path(jobs.BYTE_PAIR_RANKS)
    )(text) == other_tokenizer(text)
