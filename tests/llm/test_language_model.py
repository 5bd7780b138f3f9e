"""Tests for language model token counts, gradients, probability normalization and held-out performance."""

import random
import zlib
from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
import pytest

from doorward.llm import jobs, language_model, log_bilinear
from tests.llm.corpus import (
    documents,
    tokenize_lowercase,
    sort_tuples,
    make_edge_case_rows,
    generate_text,
)
from tests.support import collect_records, collect_tuples


def test_counts_and_unigram_scores_match_reference_on_edge_cases(spark, tmp_path):
    rng = random.Random(1)
    rows = [
        *((doc_id, generate_text(rng, 50)) for doc_id in range(60)),
        *make_edge_case_rows(),
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")

    def is_held_out(doc_id):
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2

    counts = Counter(
        token
        for row in rows
        if not is_held_out(row[0])
        for token in [*tokenize_lowercase(row[1]), None]
    )
    total, expected = counts.total(), []
    for doc_id, text, *_ in rows:
        token_counts = [counts[token] for token in [*tokenize_lowercase(text), None]]
        unigram_score = sum(
            log10((count + 1) / (total + len(counts) + 1)) for count in token_counts
        )
        expected.append(
            (
                doc_id,
                is_held_out(doc_id),
                len(token_counts),
                sum(map(bool, token_counts)),
                total,
                unigram_score,
            )
        )
    actual = collect_tuples(jobs.language_model_scores(spark, tmp_path))
    assert [row[:5] for row in actual] == [row[:5] for row in sort_tuples(expected)]
    assert [row[5] for row in actual] == pytest.approx(
        [row[5] for row in sort_tuples(expected)], rel=1e-9
    )
    assert all(-np.inf < row[6] < 0 for row in actual)


def test_single_letter_word_maps_to_same_token_after_any_whitespace(spark):
    model = language_model.train_language_model(
        documents(spark, [(1, "a\nA\ta")]), merges=1
    )
    assert (model.train_tokens, model.distinct_tokens) == (4, 2)
    test_df = documents(
        spark, enumerate(f"{prefix}a" for prefix in ["", *" \t\n\x0b\x0c\r"])
    )
    actual = collect_tuples(
        language_model.score_documents(test_df, model),
        "n_tokens",
        "n_known",
        "unigram_score",
    )
    assert actual == [(2, 2, pytest.approx(log10(4 / 7) + log10(2 / 7), rel=1e-9))] * 7


def test_scores_sum_normalized_log_probabilities_and_reward_word_order(spark):
    rng = random.Random(2)
    word_slots = [
        ["the", "a"],
        ["cat", "dog", "owl", "newt"],
        ["sees", "hears", "likes"],
        ["fish", "mice"],
        ["today"],
    ]

    def generate_document():
        return (
            " ".join(rng.choice(choices) for _ in range(30) for choices in word_slots)
            + f" rare{rng.randrange(40)}"
        )

    train_rows = [(doc_id, generate_document()) for doc_id in range(400)]
    model = language_model.train_language_model(
        documents(spark, train_rows), 10, merges=2, epochs=2, broadcast_words=25
    )
    assert 0 < len(model.frequent) < 25 < model.distinct_tokens

    unseen_text = generate_document()
    test_texts = [
        unseen_text,
        " ".join(rng.sample(unseen_text.split(), 151)),
        "the unseen CAT rare3",
        "",
    ]
    scored_df = language_model.score_documents(
        documents(spark, enumerate(test_texts)), model
    )
    scores = [score for _, score in collect_tuples(scored_df, "doc_id", "score")]
    counts = dict(model.counts.collect())
    symbols = model.symbols
    network = model.network
    for text, score in zip(test_texts, scores, strict=True):
        tokens, lengths = language_model.tokenize(pa.array([text]))
        contexts, targets = symbols.examples(tokens, lengths)
        unnormalized = symbols.unigram * np.exp(
            network.predict(contexts) @ network.outputs.T + network.biases
        )
        within_class_probs = [
            counts.get(token, 0) + 1 for token in tokens
        ] / symbols.shares[targets]
        token_probs = (
            unnormalized[range(len(tokens)), targets]
            / unnormalized.sum(axis=1)
            * within_class_probs
        )
        assert score == pytest.approx(np.log10(token_probs).sum(), rel=1e-4)

    # Each class splits its probability mass among its known words and one unknown; frequent words have their own symbols.
    _, known_symbols = symbols.examples(np.array(list(counts)), np.array([len(counts)]))
    unknown_mass = symbols.shares - np.bincount(
        known_symbols, np.array(list(counts.values())) + 1, len(symbols.shares)
    )
    assert unknown_mass.tolist() == [1] * 256 + [0] * 10
    assert scores[0] > 1.25 * -30 * log10(2 * 4 * 3 * 2) - 8 > scores[1]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(3)
    network = log_bilinear.Network(
        *(
            rng.normal(0, 0.5, param.shape)
            for param in log_bilinear.initialize_network(5, 3, 0)
        )
    )
    contexts = rng.integers(6, size=(8, 2))
    targets = rng.integers(5, size=(2, 4))
    noise = rng.integers(5, size=(2, 3))

    def compute_loss():
        logits = (
            network.predict(contexts) @ network.outputs.T + network.biases - np.log(3)
        ).reshape(2, 4, 5)
        target_logits = np.take_along_axis(logits, targets[..., None], 2)
        noise_logits = np.take_along_axis(logits, noise[:, None], 2)
        return (
            np.logaddexp(0, -target_logits).sum() + np.logaddexp(0, noise_logits).sum()
        )

    for param, gradient in zip(
        network,
        log_bilinear.compute_gradients(network, contexts, targets, noise),
        strict=True,
    ):
        for index in np.ndindex(param.shape):
            base_loss = compute_loss()
            param[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    held_out = [
        row
        for row in collect_records(jobs.language_model_scores(spark, sample_dir))
        if row["held_out"]
    ]
    assert np.mean([row["score"] > row["base_score"] for row in held_out]) > 0.9
