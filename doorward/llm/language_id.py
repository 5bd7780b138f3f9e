"""Language identification using a nearest-centroid classifier with multiple centroids per language.

Each text is represented as a unit vector of TF-IDF weights over hashed character n-grams. Spherical k-means finds
the centroids of each language, so a language may have several scripts or styles.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    pmod,
    row_number,
    when,
    xxhash64,
)

from doorward.llm import arrays, texts
from doorward.plans.lineage import materialize

UNDETERMINED = "und"

_FEATURE_BITS = 15
_MAX_NGRAM_LENGTH = 4
_KMEANS_STEPS = 10
# A language's rejection threshold is the 5th percentile of its sample's cosine similarities times the slack factor.
_REJECTION_QUANTILE = 0.05
_REJECTION_SLACK = 0.6


@dataclass(frozen=True)
class LanguageCentroids:
    """A fitted model. Each entry of `languages` has a `centroids` column and a `least_cosines` rejection threshold."""

    languages: tuple[str, ...]
    centroids: np.ndarray
    least_cosines: np.ndarray
    idf: np.ndarray


def fit_languages(
    labelled_docs: DataFrame,
    max_centroids: int = 4,
    sample_per_language: int = 2000,
    max_languages: int = 256,
) -> LanguageCentroids:
    """Fit up to `max_centroids` centroids for each value of `lang`.

    The classifier is fitted on at most `sample_per_language` distinct full texts per language, sampled by hash
    for reproducibility. Rows with a null `lang` or no letters are ignored. The model is sent to every task, at
    128 KB per centroid. `max_languages` bounds its size: exceeding it raises an error rather than dropping labels.
    """
    sample = _sample_by_language(labelled_docs, sample_per_language, max_languages)
    ngram_counts = materialize(
        texts.map_texts(
            sample,
            _extract_ngram_arrays,
            "grams array<int>, counts array<int>",
            ["lang", "draw"],
        )
    )
    frequencies = (
        ngram_counts.select(explode("grams").alias("gram"))
        .groupBy("gram")
        .count()
        .toArrow()
    )
    doc_frequencies = np.zeros(1 << _FEATURE_BITS)
    doc_frequencies[frequencies["gram"].to_numpy()] = frequencies["count"].to_numpy()
    idf = (1 + np.log((1 + ngram_counts.count()) / (1 + doc_frequencies))).astype(
        np.float32
    )

    def fit_centroids(language_sample: pa.Table) -> pa.Table:
        return _fit_spherical_kmeans(
            language_sample.sort_by("draw"), idf, max_centroids
        )

    schema = "lang string, place long, centroid array<float>, least_cosine double"
    centroids = (
        ngram_counts.groupBy("lang").applyInArrow(fit_centroids, schema).toArrow()
    )
    centroids = centroids.sort_by([("lang", "ascending"), ("place", "ascending")])
    matrix = (
        centroids["centroid"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(centroids), len(idf))
    )
    return LanguageCentroids(
        tuple(centroids["lang"].to_pylist()),
        matrix.T.copy(),
        centroids["least_cosine"].to_numpy(),
        idf,
    )


def identify_languages(docs: DataFrame, model: LanguageCentroids) -> DataFrame:
    """Return `(doc_id, nearest, score, rejected, language)` for each row of `docs`, based only on its full text.

    `nearest` is the language of the nearest centroid (the first on a tie) and `score` is its cosine similarity.
    A text below the threshold is `rejected` and its `language` is `und`. If the text is null or has no letters,
    or the model is empty, the row is rejected with `nearest` set to `und` and a score of 0.
    Duplicate rows get the same result, other columns are ignored, and empty input returns no rows.
    """

    def classify(text: str | None) -> tuple[str, float, bool]:
        if not model.languages or not any(map(str.isalpha, text or "")):
            return UNDETERMINED, 0.0, True
        ngrams, counts = _count_ngrams(text)
        similarities = _normalized_tfidf(
            ngrams, counts, model.idf
        ) @ model.centroids.take(ngrams, axis=0)
        best = similarities.argmax()
        return (
            model.languages[best],
            min(float(similarities[best]), 1.0),
            bool(similarities[best] < model.least_cosines[best]),
        )

    def classify_chunk(chunk: pa.Array) -> list[pa.Array]:
        return [
            pa.array(column)
            for column in zip(*map(classify, chunk.to_pylist()), strict=True)
        ]

    predictions = texts.map_texts(
        docs,
        classify_chunk,
        "nearest string, score double, rejected boolean",
        ["doc_id"],
    )
    return predictions.withColumn(
        "language", when(col("rejected"), UNDETERMINED).otherwise(col("nearest"))
    )


def _sample_by_language(
    labelled_docs: DataFrame, sample_size: int, max_languages: int
) -> DataFrame:
    """Sample `(lang, text, draw)` rows, downsampling first so large languages shuffle no more than small ones."""
    valid_docs = labelled_docs.where(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    valid_docs = valid_docs.select(
        "doc_id", col("lang").cast("string").alias("lang"), "text"
    )
    language_counts = materialize(valid_docs.groupBy("lang").count())
    if language_counts.count() > max_languages:
        raise ValueError(
            f"the column lang has more than {max_languages} values; raise max_languages"
        )
    return (
        valid_docs.join(broadcast(language_counts), "lang")
        .where(pmod(xxhash64("doc_id", "text"), "count") < 2 * sample_size)
        .withColumn("draw", xxhash64("text"))
        .dropDuplicates(["lang", "draw"])
        .withColumn(
            "place", row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .where(col("place") <= sample_size)
    )


def _count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct hashed n-grams and their counts. Runs of ASCII non-letters collapse to one space."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    is_letter = (code_points > 127) | (
        (code_points >= ord("a")) & (code_points <= ord("z"))
    )
    code_points = np.where(is_letter, code_points, np.uint32(ord(" ")))[
        is_letter | np.concatenate([[True], is_letter[:-1]])
    ]
    hashes = [code_points * np.uint32(0x9E3779B1)]
    for length in range(1, _MAX_NGRAM_LENGTH):
        hashes.append((hashes[-1][:-1] ^ code_points[length:]) * np.uint32(0x85EBCA6B))
    return np.unique(np.concatenate(hashes) >> (32 - _FEATURE_BITS), return_counts=True)


def _extract_ngram_arrays(chunk: pa.Array) -> list[pa.Array]:
    columns = zip(*map(_count_ngrams, chunk.to_pylist()), strict=True)
    return [
        pa.array([values.astype(np.int32) for values in column], pa.list_(pa.int32()))
        for column in columns
    ]


def _normalized_tfidf(
    ngrams: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    weights = (1 + np.log(counts.astype(np.float32))) * idf.take(ngrams)
    return weights / np.linalg.norm(weights)


def _fit_spherical_kmeans(
    language_sample: pa.Table, idf: np.ndarray, max_centroids: int
) -> pa.Table:
    """Run spherical k-means on one language's sample, using its first texts as the initial centroids."""
    columns = [language_sample[name].to_numpy() for name in ("grams", "counts")]
    weights = np.concatenate(
        [
            _normalized_tfidf(ngrams, counts, idf)
            for ngrams, counts in zip(*columns, strict=True)
        ]
    )
    ngrams, lengths = np.concatenate(columns[0]), np.array(
        [len(ngrams) for ngrams in columns[0]]
    )

    def compute_centroid(member_mask: np.ndarray) -> np.ndarray:
        total = np.bincount(ngrams, weights * np.repeat(member_mask, lengths), len(idf))
        return (total / np.linalg.norm(total)).astype(np.float32)

    assignments = np.arange(len(lengths))
    for _ in range(_KMEANS_STEPS):
        centroids = [
            compute_centroid(assignments == cluster)
            for cluster in np.unique(assignments)[:max_centroids]
        ]
        similarities = np.array(
            [
                arrays.segment_sums(centroid[ngrams] * weights, lengths)
                for centroid in centroids
            ]
        )
        assignments, previous_assignments = similarities.argmax(axis=0), assignments
        if np.array_equal(assignments, previous_assignments):
            break
    min_similarity = _REJECTION_SLACK * float(
        np.quantile(similarities.max(axis=0), _REJECTION_QUANTILE)
    )
    return pa.table(
        {
            "lang": pa.repeat(language_sample["lang"][0], len(centroids)),
            "place": np.arange(len(centroids)),
            "centroid": pa.array(centroids, pa.list_(pa.float32())),
            "least_cosine": np.full(len(centroids), min_similarity),
        }
    )
