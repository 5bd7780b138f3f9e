"""Pipeline that turns raw documents into a tokenized training mix. Part of `doorward.llm`.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All but the last
preserve their input columns, including any extra ones. Texts are never truncated, and every stage accepts
an empty DataFrame.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from doorward.llm import jaccard, jobs, line_dedup, mixing, pieces, quality, texts
from doorward.sources import files


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or are outliers in their language and source.

    Null and empty texts are dropped. A null language or source forms its own group, the id is ignored, and
    duplicate rows get the same result.
    """
    return quality.filter_by_quality(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove later occurrences of repeated line sequences, and drop documents with no words left.

    Null and empty texts are dropped, and `n_chars` is recomputed. A sequence is kept in the document with the
    lowest id (nulls last, ties broken by text hash). Rows with the same id and text count as one document, so
    they are kept or dropped together.
    """
    cleaned = line_dedup.remove_repeated_lines(docs, annotate=False)
    return cleaned.where(col("text").rlike(texts.WORD_PATTERN)).withColumn(
        "n_chars", length("text").cast("long")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near-duplicates.

    Null ids sort last, ties are broken by text hash, and rows with the same id and text are deduplicated. Texts
    that are null or contain no words are never treated as near-duplicates.
    """
    return jaccard.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights and shuffle them. A document sampled twice yields two rows.

    Texts that are null or contain no words are never sampled. The null source comes last when assigning weights,
    ids may be null, and duplicate rows are sampled together.
    """
    return mixing.mix_sources(docs, jobs.build_training_recipe(docs), annotate=False)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece token ids, verifying that they decode to the original text.

    Rows are encoded independently, including duplicates: a null text yields null and an empty text yields no
    token ids. Only `doc_id`, `lang` and `source` are passed through, and they may be null.
    """
    model = pieces.load_piece_model(jobs.resolve_tokenizer_path(jobs.PIECE_MODEL))
    return pieces.encode_documents(
        docs, model, keep=("doc_id", "lang", "source"), verify=True
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each stage's output is written as Parquet, and its scratch tables are then removed. Outputs go to the shared
    scratch directory, or to `work_dir/<stage>`, where they persist as checkpoints: a rerun with the same input
    and `work_dir` resumes after the last completed stage.
    """

    def write_stage_output(
        stage: Callable[..., DataFrame], docs: DataFrame, path: str
    ) -> None:
        with files.scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(path)

    docs = jobs.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        if work_dir is None:
            path = files.write_scratch(spark, partial(write_stage_output, stage, docs))
        else:
            path = f"{work_dir}/{name}"
            files.write_once(spark, path, partial(write_stage_output, stage, docs))
        docs = spark.read.parquet(path)
    return docs
