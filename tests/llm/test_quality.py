"""Test text statistics against an in-memory reference, and robust covariance estimation with injected outliers."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from doorward.llm import jobs, quality, robust_covariance
from doorward.sources.literals import create_literal_df
from tests.llm.corpus import (
    assert_preserves_columns,
    documents,
    sort_tuples,
    make_edge_case_rows,
    generate_text,
    tokenize,
)
from tests.support import collect_records, collect_tuples

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_base_statistics(text):
    words = tokenize(text)
    lines = [line for line in (text or "").split("\n") if tokenize(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_base_statistics_handle_edge_cases_without_python_udfs(
    spark, monkeypatch, capsys
):
    def explain_and_write(writer, path, write=DataFrameWriter.parquet):
        writer._df.explain()
        write(writer, path)

    def make_unique_words(prefix, count):
        return " ".join(f"{prefix}{i}" for i in range(count))

    rng = random.Random(1)
    texts = [
        make_unique_words("w", 19),
        make_unique_words("w", 20),
        "a " * 8,
        "a " * 9,
        "x\n \n \nx\nx \n\nX\nx\r\n<😀|>",
    ]
    texts += [
        f"{make_unique_words('r', 9)} {make_unique_words('w', n_filler)} {make_unique_words('r', 9)}"
        for n_filler in (41, 42)
    ]
    texts += [
        "".join(rng.choices(["a ", "b\n", "A# "], [8, 4, 1], k=rng.randint(5, 90)))
        for _ in range(60)
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    quality_df = quality.evaluate_quality(documents(spark, rows), min_group=500)
    actual = collect_tuples(quality_df, *BASE_COLUMNS, "kept", "distance")
    expected = sort_tuples((row[0], *compute_base_statistics(row[1])) for row in rows)
    assert actual == [(*row, not row[-1], None) for row in expected]
    quality_df.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


def test_robust_covariance_tolerates_20_percent_outliers(spark):
    rng = np.random.default_rng(2)
    true_covariances = {
        1: np.array([[4, 1.8, 0], [1.8, 1, 0], [0, 0, 0.25]]),
        2: np.eye(3),
    }
    rows = []
    for group, covariance in true_covariances.items():
        inliers = rng.multivariate_normal([group, 0, 5], covariance, 2400)
        rows += [
            (group, point)
            for point in np.vstack(
                [inliers, rng.normal([-6, 9, 0], 1, (600, 3))]
            ).tolist()
        ]
    points_df = create_literal_df(spark, rows, "group long, vector array<double>")
    for model in collect_records(robust_covariance.estimate(points_df, [0.001] * 3)):
        covariance = np.linalg.inv(np.reshape(model["precision"], (3, 3)))
        assert model["center"] == pytest.approx([model["group"], 0, 5], abs=0.15)
        assert covariance == pytest.approx(
            true_covariances.pop(model["group"]), rel=0.15, abs=0.08
        )
        assert model["log_det"] == pytest.approx(np.linalg.slogdet(covariance)[1])
    assert not true_covariances


def test_filter_uses_per_group_baseline_with_language_fallback_for_small_groups(spark):
    rng = random.Random(3)
    rows = [
        (doc_id, generate_text(rng, rng.randint(30, 400)), "en", "web")
        for doc_id in range(600)
    ]
    rows += [
        (doc_id, generate_text(rng, 100).upper(), "en", "telegrams")
        for doc_id in range(600, 660)
    ]
    rows += [
        (700, generate_text(rng, 100), "en", None),
        (701, generate_text(rng, 100), None, "web"),
        (702, generate_text(rng, 20_000)),
    ]
    # Inject corrupted texts, one with enough duplicates to outnumber the rest of its group.
    corrupted = [
        (801, generate_text(rng, 100).upper(), "en", None),
        (802, generate_text(rng, 100).replace(" ", " | "), "en", "web"),
    ]
    corrupted += [
        (
            803,
            " ".join(f"{word} " * 5 for word in generate_text(rng, 12).split()),
            "en",
            "web",
        )
    ]
    corrupted += [(804, generate_text(rng, 100).upper(), "en", "web")] * 700
    docs = documents(spark, rows + corrupted)
    filtered_df = quality.filter_by_quality(docs)
    assert collect_tuples(filtered_df, "doc_id") == [(row[0],) for row in rows]
    assert_preserves_columns(filtered_df, docs)


def test_quality_verdicts_match_sample_labels(spark, sample_dir):
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    }
    verdicts = [
        row
        for row in collect_records(jobs.quality_verdicts(spark, sample_dir))
        if not row["base_failed"]
    ]
    assert (
        np.mean([row["kept"] for row in verdicts if labels.get(row["doc_id"]) == 1])
        >= 0.99
    )
    assert (
        np.mean([row["kept"] for row in verdicts if labels.get(row["doc_id"]) == 0])
        <= 0.05
    )
