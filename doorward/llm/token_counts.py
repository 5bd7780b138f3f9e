"""Exact token statistics for a corpus, computed from a single histogram of document lengths.

Texts are tokenized once. Totals, quantiles and the tokens lost at any context limit are then derived from the
histogram, which has at most sqrt(2 * tokens) + 1 rows.
"""

import base64
import re
from collections.abc import Callable, Sequence
from fractions import Fraction
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    when,
)

from doorward.llm import texts
from doorward.plans.lineage import materialize
from doorward.plans.ordered import with_preceding_aggregates

# Pre-tokenization pattern that byte-level BPE applies before merging.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Long whitespace matches of the pattern are split out first, because they exceed the tokenizer's backtracking limit.
_MIN_LONG_WHITESPACE_CHARS = 100_000
_WHITESPACE_PATTERN = r"[^\S\x1c-\x1f]"
_LONG_WHITESPACE_RE = re.compile(
    rf"((?<!{_WHITESPACE_PATTERN}){_WHITESPACE_PATTERN}{{{_MIN_LONG_WHITESPACE_CHARS},}}(?={_WHITESPACE_PATTERN}|\Z))"
)


def load_bpe_token_counter(ranks_path: str) -> Callable[[str], int]:
    """Build a token counter from a byte-level BPE rank file. Special tokens are encoded as ordinary text."""
    lines = map(bytes.split, Path(ranks_path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encodings: dict[str, tiktoken.Encoding] = {}

    def encoded_length(text: str, pattern: str) -> int:
        if pattern not in encodings:
            encodings[pattern] = tiktoken.Encoding(
                "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
            )
        return len(encodings[pattern].encode_ordinary(text))

    def count_tokens(text: str) -> int:
        parts = (
            _LONG_WHITESPACE_RE.split(text)
            if len(text) > _MIN_LONG_WHITESPACE_CHARS
            else [text]
        )
        return sum(
            encoded_length(part, r"\s+" if index % 2 else _SPLIT_PATTERN)
            for index, part in enumerate(parts)
        )

    return count_tokens


def compute_length_histogram(
    docs: DataFrame, count_tokens: Callable[[str], int]
) -> DataFrame:
    """Return one row per distinct document length `n_tokens` in `docs`.

    Columns:
        documents: Number of documents with this length.
        longer_documents, longer_tokens: Document count and token total of all longer documents.
        next_length: Next larger length in the corpus, or null for the longest.
        quantile: Fraction of documents with at most this length.
        truncated_tokens: Tokens remaining if every document is truncated to this length.
        total_documents, total_tokens: Corpus totals, repeated in every row.

    Texts are tokenized in full. Null and empty texts have length 0, and duplicate rows are each counted. Only
    `text` is read. Empty input returns no rows.
    """

    def compute_lengths(chunk: pa.Array) -> list[np.ndarray]:
        return [
            np.array([count_tokens(text or "") for text in chunk.to_pylist()], np.int64)
        ]

    doc_lengths = texts.map_texts(docs, compute_lengths, "n_tokens long")
    counts = materialize(
        doc_lengths.groupBy("n_tokens").agg(count("*").alias("documents"))
    )
    length = col("n_tokens")
    doc_count = col("documents")
    corpus_totals = counts.agg(F.sum(doc_count), F.sum(doc_count * length)).first()
    total_documents, total_tokens = (lit(total).cast("long") for total in corpus_totals)
    cumulative_counts = with_preceding_aggregates(
        counts.withColumn("longest_first", -length),
        [],
        ["longest_first"],
        totals={"longer_documents": doc_count, "longer_tokens": doc_count * length},
        latest={"next_length": length},
    )
    return cumulative_counts.select(
        *("n_tokens", "documents", "longer_documents", "longer_tokens", "next_length"),
        ((total_documents - col("longer_documents")) / total_documents).alias(
            "quantile"
        ),
        (total_tokens - col("longer_tokens") + length * col("longer_documents")).alias(
            "truncated_tokens"
        ),
        total_documents.alias("total_documents"),
        total_tokens.alias("total_tokens"),
    )


def compute_length_quantiles(
    histogram: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """Return `(share, n_tokens)`: the nearest-rank quantile of document length for each of `probabilities`."""
    if not probabilities or not all(0 <= p <= 1 for p in probabilities):
        raise ValueError("give at least one share, each between 0 and 1")
    total_documents = histogram.agg(F.max("total_documents")).first()[0] or 0
    ranks = [max(ceil(Fraction(str(p)) * total_documents), 1) for p in probabilities]
    requested_quantiles = arrays_zip(
        lit([float(p) for p in probabilities]).alias("share"), lit(ranks).alias("rank")
    )
    cumulative_count = col("total_documents") - col("longer_documents")
    return (
        histogram.select("*", inline(requested_quantiles))
        .where(
            col("rank").between(
                cumulative_count - col("documents") + 1, cumulative_count
            )
        )
        .select("share", "n_tokens")
    )


def compute_truncation_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return `(context_limit, cut_documents, kept_tokens, lost_tokens)` for truncation at each of `limits`."""
    if not limits or min(limits) < 0:
        raise ValueError("give at least one limit, none of them negative")
    limit = col("context_limit")
    length = col("n_tokens")
    below_min_length = (limit < length) & (
        col("documents") + col("longer_documents") == col("total_documents")
    )
    in_bucket = (length <= limit) & coalesce(limit < col("next_length"), lit(True))
    truncated_doc_count = when(below_min_length, col("total_documents")).otherwise(
        col("longer_documents")
    )
    lost_tokens = (
        when(below_min_length, col("total_tokens")).otherwise(col("longer_tokens"))
        - limit * truncated_doc_count
    )
    return (
        histogram.withColumn(
            "context_limit", explode(lit(list(limits)).cast("array<long>"))
        )
        .where(below_min_length | in_bucket)
        .select(
            limit,
            truncated_doc_count.alias("cut_documents"),
            (col("total_tokens") - lost_tokens).alias("kept_tokens"),
            lost_tokens.alias("lost_tokens"),
        )
    )
