"""Tests for tokenization, text chunking and chi-square quantiles."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from doorward.llm import chi_square, texts
from tests.llm.corpus import tokenize_lowercase


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.none()
        | st.text("aAbéÉ\0 \t\n\x0b\x1c ", max_size=40)
        | st.text("aB", max_size=40),
        min_size=1,
    )
)
def test_word_hashes_match_iff_words_match(input_texts):
    hashes, _, counts = texts.split_words(
        pa.array(["skipped", *input_texts], pa.string())[1:]
    )
    expected = [tokenize_lowercase(text) for text in input_texts]
    assert counts.tolist() == [len(words) for words in expected]
    all_words = [word for words in expected for word in words]
    assert (
        len(set(zip(all_words, hashes.tolist(), strict=True)))
        == len(set(all_words))
        == len(set(hashes.tolist()))
    )


def test_chunks_split_on_row_boundaries_and_preserve_all_rows():
    batch = pa.record_batch({"text": ["a" * 7, None, "", "b" * 25, "c", "d" * 9]})
    actual = [
        chunk["text"].to_pylist() for chunk in texts.iter_chunks([batch], limit=10)
    ]
    assert actual == [["a" * 7, None, "", "b" * 25], ["c", "d" * 9]]


@pytest.mark.parametrize(
    ("probability", "degrees", "tabulated"),
    [(0.95, 1, 3.841), (0.5, 2, 1.386), (0.999, 7, 24.322), (0.05, 100, 77.929)],
)
def test_chi_square_quantiles_match_reference_values(probability, degrees, tabulated):
    assert chi_square.quantile(probability, degrees) == pytest.approx(
        tabulated, abs=1e-3
    )
