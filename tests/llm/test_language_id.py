"""Tests for language identification on held-out texts, unseen languages and edge cases."""

import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from doorward.llm import jobs, language_id
from tests.llm.corpus import documents, sort_tuples, make_edge_case_rows, generate_text
from tests.support import collect_records, collect_tuples


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"]
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    }
    predictions = collect_records(jobs.predicted_languages(spark, sample_dir))
    assert {row["doc_id"]: row["held_out"] for row in predictions} == {
        n: zlib.crc32(b"%d" % n) % 5 == 0 for n in labels
    }
    assert (
        np.mean(
            [
                row["lang_pred"] == labels[row["doc_id"]]
                for row in predictions
                if row["held_out"]
            ]
        )
        >= 0.98
    )
    assert np.mean([row["rejected"] for row in predictions]) <= 0.02


def test_identifies_multi_script_language_and_rejects_unseen_language(spark):
    rng = random.Random(1)
    lang_labels = [("en", "two"), ("el", "two"), ("de", "one")]
    train_rows = [
        (i, generate_text(rng, 80, lang_labels[i % 3][0]), lang_labels[i % 3][1], None)
        for i in range(300)
    ]
    model = language_id.fit_languages(
        documents(spark, train_rows), sample_per_language=60
    )
    assert set(model.languages) == {"one", "two"} and 2 < len(model.languages) <= 8
    assert np.linalg.norm(model.centroids, axis=0) == pytest.approx(1, abs=1e-5)

    test_texts = [
        *(generate_text(rng, 80, lang) for lang, _ in lang_labels),
        "съешь же ещё этих мягких булок " * 9,
    ]
    mislabeled_df = documents(
        spark, [(doc_id, text, "one", "one") for doc_id, text in enumerate(test_texts)]
    )
    predictions = collect_tuples(
        language_id.identify_languages(mislabeled_df, model),
        "doc_id",
        "language",
        "rejected",
        "score",
    )
    assert [row[1:3] for row in predictions] == [
        ("two", False),
        ("two", False),
        ("one", False),
        ("und", True),
    ]
    assert min(row[3] for row in predictions[:3]) > 0.75


def test_edge_case_rows_are_undetermined_iff_text_has_no_letters(spark):
    docs_df = documents(spark, make_edge_case_rows())
    predictions = collect_records(
        language_id.identify_languages(docs_df, language_id.fit_languages(docs_df))
    )
    expected = [
        (doc_id, not any(map(str.isalpha, text or "")))
        for doc_id, text, *_ in make_edge_case_rows()
    ]
    assert sort_tuples(
        (row["doc_id"], row["nearest"] == "und") for row in predictions
    ) == sort_tuples(expected)
    assert all(
        0 <= row["score"] <= 1 and row["nearest"] in ("en", "", "und")
        for row in predictions
    )


def test_fit_raises_when_labels_exceed_max_languages(spark):
    docs_df = documents(
        spark, [(doc_id, "some words", f"label{doc_id}", "web") for doc_id in range(3)]
    )
    with pytest.raises(ValueError, match="max_languages"):
        language_id.fit_languages(docs_df, max_languages=2)
    assert len(language_id.fit_languages(docs_df, max_languages=3).languages) == 3


def test_predicts_undetermined_without_training_labels(spark):
    docs_df = documents(spark, [(1, "some words", None, "web")])
    predictions_df = language_id.identify_languages(
        docs_df, language_id.fit_languages(docs_df)
    )
    assert collect_tuples(predictions_df) == [(1, "und", 0.0, True, "und")]
