"""Corpus processing jobs with production settings. Each takes a Spark session and a directory of tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, get, lit

from doorward.llm import (
    jaccard,
    language_id,
    language_model,
    line_dedup,
    mixing,
    neighbours,
    pieces,
    quality,
    sharding,
    token_counts,
)
from doorward.plans.ordered import number_rows

SHARDS = 40
SOURCE_WEIGHTS = (3, 1, 2)
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_PAIR_RANKS = "byte_bpe_50k.tiktoken"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, falling back to `$TOKENIZER_DIR`."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def build_training_recipe(docs: DataFrame) -> mixing.Recipe:
    """Build a mixing recipe with a budget of 150% of all words and at most two epochs.

    Weights cycle through 3, 1, 2 over the sources in code-point order, nulls last.
    """
    sources = docs.selectExpr(
        "source IS NULL AS unnamed", "string(source) AS source"
    ).distinct()
    weight = get(
        lit(list(SOURCE_WEIGHTS)), (col("place") % len(SOURCE_WEIGHTS)).cast("int")
    )
    source_weights = number_rows(sources, ["unnamed", "source"], "place").select(
        "source", weight.alias("weight")
    )
    return mixing.Recipe(source_weights, budget=1.5, max_epochs=2)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 5-word shingles and a Jaccard similarity of at least 0.8."""
    return jaccard.jaccard_join(read_documents(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a model trained on six sevenths of the corpus."""
    docs = read_documents(spark, data_dir)
    is_held_out = _in_fold(2, 7)
    model = language_model.train_language_model(docs.where(~is_held_out))
    return language_model.score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return neighbours.find_nearest_neighbours(
        embeddings, embeddings.where("vec_id % 100 = 0")
    )


def token_length_histogram(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count documents by length in tokens, with the quantile and truncated token total at each length."""
    counter = token_counts.load_bpe_token_counter(
        resolve_tokenizer_path(BYTE_PAIR_RANKS, tokenizer_dir)
    )
    return token_counts.compute_length_histogram(
        read_documents(spark, data_dir), counter
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the training recipe takes from each document."""
    docs = read_documents(spark, data_dir)
    return mixing.build_mix_report(docs, build_training_recipe(docs))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with previously seen runs of lines removed."""
    return line_dedup.remove_repeated_lines(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on four fifths of the corpus, predict each document's language, and flag low-confidence predictions."""
    docs = read_documents(spark, data_dir)
    is_held_out = _in_fold(0, 5)
    predictions = language_id.identify_languages(
        docs, language_id.fit_languages(docs.where(~is_held_out))
    )
    return predictions.select(
        "doc_id",
        is_held_out.alias("held_out"),
        col("nearest").alias("lang_pred"),
        "score",
        "rejected",
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 byte-balanced shards. Adding a shard requires a full reshard."""
    return sharding.assign_shards(read_documents(spark, data_dir), SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the training quality filters."""
    return quality.evaluate_quality(read_documents(spark, data_dir))


def piece_encodings(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check whether they round-trip to the original text."""
    model = pieces.load_piece_model(resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    return pieces.encode_documents(read_documents(spark, data_dir), model, verify=True)


def _in_fold(fold: int, num_folds: int) -> Column:
    """Check whether a document is in `fold`, using the CRC-32 of its id as a string. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )
