"""Quality filtering: fixed base rules, then robust outlier detection per language and source.

This module and its estimator use only built-in Spark functions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    explode,
    expr,
    get,
    isnull,
    least,
    length,
    lit,
    min_by,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from doorward.llm import chi_square, robust_covariance, texts
from doorward.plans.joins import lookup_join
from doorward.plans.lineage import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
_REPEAT_WINDOW_SIZE = 8

# Maps each feature expression to its standard deviation floor, applied to every group. Proportions use the
# arcsine square root transform to stabilize their variance. No feature scales with text length.
_FEATURES = {
    "ln(word_chars / n_words)": 0.07,
    "asin(sqrt(n_symbols / word_chars))": 0.03,
    "asin(sqrt(n_capitals / word_chars))": 0.05,
    "asin(sqrt(n_non_letters / word_chars))": 0.06,
    "asin(sqrt(n_doubled_words / n_words))": 0.08,
    "asin(sqrt(n_dup_lines / n_lines))": 0.2,
    "asin(sqrt(n_repeat_words / n_words))": 0.2,
}


def evaluate_quality(
    docs: DataFrame,
    confidence: float = 0.999,
    support_fraction: float = 0.75,
    min_group: int = 50,
) -> DataFrame:
    """Return `doc_id`, text statistics, `base_failed`, `kept` and `distance` for each row of `docs`.

    A text fails the base rules if it has fewer than 20 words, or more than 30% of them are in repeated 8-word
    windows. For each language and source, a minimum covariance determinant estimate is fitted on the most
    concentrated `support_fraction` of the remaining texts. A text is rejected if its squared Mahalanobis
    `distance` from that estimate exceeds the chi-square quantile at `confidence`.

    A group with fewer than `min_group` distinct feature vectors falls back to the estimate for its language,
    then for the whole corpus. If that is also too small, only the base rules apply and `distance` is null.
    Duplicate texts and rows count once in the estimates and get the same result. A null text has no words.
    A null language or source forms its own group. Other columns are ignored; empty input returns no rows.
    """
    metrics = _compute_quality_metrics(docs, confidence, support_fraction, min_group)
    return metrics.select("key.doc_id", *metrics.drop("key").columns)


def filter_by_quality(
    docs: DataFrame,
    confidence: float = 0.999,
    support_fraction: float = 0.75,
    min_group: int = 50,
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with all their columns."""
    rejected_keys = (
        _compute_quality_metrics(docs, confidence, support_fraction, min_group)
        .where("NOT kept")
        .select("key")
        .distinct()
    )
    packed_docs = texts.pack_rows(docs, texts.document_key("lang", "source"))
    return texts.unpack_rows(
        lookup_join(packed_docs, materialize(rejected_keys), ["key"], "left_anti")
    )


def _compute_quality_metrics(
    docs: DataFrame, confidence: float, support_fraction: float, min_group: int
) -> DataFrame:
    # Grouping keys from narrowest to widest: language and source, language, corpus.
    scopes = array(
        xxhash64(lit(0), isnull("lang"), "lang", isnull("source"), "source"),
        xxhash64(lit(1), isnull("lang"), "lang"),
        xxhash64(lit(2)),
    )
    scoped_docs = docs.select(
        texts.document_key("lang", "source"), scopes.alias("scopes"), "text"
    )
    base_failed = (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    )
    feature_vector = when(~base_failed, array(*map(expr, _FEATURES)))
    stats = materialize(_compute_text_statistics(scoped_docs)).withColumns(
        {
            "base_failed": base_failed,
            "vector": feature_vector,
            "own_scope": col("scopes")[0],
        }
    )

    points = materialize(
        stats.where("NOT base_failed").select("scopes", "vector").distinct()
    )
    selected_scopes = materialize(_select_narrowest_scopes(points, min_group))
    points_by_group = points.select(explode("scopes").alias("group"), "vector")
    training_points = lookup_join(
        points_by_group,
        selected_scopes.select("group").distinct(),
        ["group"],
        "left_semi",
    )
    estimates = robust_covariance.estimate(
        materialize(training_points), list(_FEATURES.values()), support_fraction
    )
    models = materialize(lookup_join(selected_scopes, estimates, ["group"], "inner"))

    squared_distance = robust_covariance.squared_mahalanobis_distance(len(_FEATURES))
    is_outlier = coalesce(
        squared_distance > chi_square.quantile(confidence, len(_FEATURES)), lit(False)
    )
    return lookup_join(stats, models, ["own_scope"]).select(
        "key",
        *(
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
        ),
        (~col("base_failed") & ~is_outlier).alias("kept"),
        sqrt(squared_distance).alias("distance"),
        *("n_lines", "n_capitals", "n_non_letters", "n_doubled_words"),
    )


def _select_narrowest_scopes(points: DataFrame, min_group: int) -> DataFrame:
    """Return `(own_scope, group)`, mapping each language and source to its narrowest scope with enough points."""
    point_counts = points.groupBy("scopes").count()
    candidate_scopes = point_counts.select(
        col("scopes")[0].alias("own_scope"), "count", posexplode("scopes")
    )
    eligible_scopes = (
        candidate_scopes.groupBy("col")
        .agg(F.sum("count").alias("points"))
        .where(col("points") >= min_group)
    )
    return (
        lookup_join(candidate_scopes, eligible_scopes, ["col"], "inner")
        .groupBy("own_scope")
        .agg(min_by("col", "pos").alias("group"))
    )


def _compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Replace the `text` column with word, line and character counts."""

    def count_matches(pattern: str) -> Column:
        return regexp_count("text", lit(pattern))

    hashes = col("hashes")
    window_starts = when(
        size(hashes) >= _REPEAT_WINDOW_SIZE,
        sequence(lit(1), size(hashes) - _REPEAT_WINDOW_SIZE + 1),
    )
    tokenized = (
        docs.withColumn("text", coalesce("text", lit("")))
        .withColumn("words", regexp_extract_all("text", lit(texts.WORD_PATTERN), 0))
        .withColumn(
            "lines",
            F.filter(split("text", "\n"), lambda line: line.rlike(texts.WORD_PATTERN)),
        )
        .withColumn("hashes", transform("words", lambda word: xxhash64(word)))
        .withColumn(
            "windows",
            transform(
                window_starts,
                lambda start: xxhash64(F.slice(hashes, start, _REPEAT_WINDOW_SIZE)),
            ),
        )
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": count_matches(r"[#*$%&|<>]"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_words_in_repeated_windows(col("windows")),
        "n_lines": size("lines"),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_non_letters": count_matches(r"[^\p{L}\s\p{M}]"),
        "n_doubled_words": size(
            F.filter(hashes, lambda word_hash, i: word_hash == get(hashes, i - 1))
        ),
    }
    return tokenized.select(
        *docs.drop("text").columns,
        *(count.cast("long").alias(name) for name, count in counts.items()),
    )


def _count_words_in_repeated_windows(windows: Column) -> Column:
    """Count the words covered by windows with a duplicate hash. Sorting is skipped for texts without duplicates."""

    def count_covered_words(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["hash"].isin(
                get(sorted_windows, i - 1)["hash"], get(sorted_windows, i + 1)["hash"]
            )

        def add_window(acc: Column, start: Column) -> Column:
            n_words = acc["words"] + least(
                start - acc["start"], lit(_REPEAT_WINDOW_SIZE)
            )
            return struct(n_words.alias("words"), start.alias("start"))

        initial_value = struct(
            lit(0).alias("words"), lit(-_REPEAT_WINDOW_SIZE).alias("start")
        )
        return aggregate(
            sort_array(F.filter(sorted_windows, is_duplicate)["start"]),
            initial_value,
            add_window,
        )["words"]

    indexed_windows = transform(
        windows,
        lambda window, start: struct(window.alias("hash"), start.alias("start")),
    )
    # Bind the sorted array to a lambda variable so it is evaluated once, not once per window.
    covered_count = transform(array(sort_array(indexed_windows)), count_covered_words)[
        0
    ]
    return when(size(array_distinct(windows)) < size(windows), covered_count).otherwise(
        0
    )
