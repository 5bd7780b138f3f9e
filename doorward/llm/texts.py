"""Word tokenization, document keys and size-bounded text batching shared by all corpus operators."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    make_valid_utf8,
    regexp_count,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from doorward.llm import arrays

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Tasks process this much text at a time, which bounds the size of their temporary arrays.
_CHUNK_BYTES = 1 << 20


class Words(NamedTuple):
    """Flattened words of several texts: each word's 64-bit hash and last two bytes, and the word count per text."""

    hashes: np.ndarray
    endings: np.ndarray
    counts: np.ndarray


def text_column() -> Column:
    """Return the `text` column with invalid UTF-8 bytes replaced."""
    return make_valid_utf8(col("text").cast("string")).alias("text")


def word_count() -> Column:
    """Return the number of words in a document, or 0 if its text is null."""
    return regexp_count(coalesce("text", lit("")), lit(WORD_PATTERN)).cast("long")


def document_key(*extra_cols: str) -> Column:
    """Build a key from a document's id, text and `extra_cols` that sorts by id, nulls last.

    The key is derived from content, so it is deterministic across scans and retries.
    """
    hash_inputs = [
        part for name in ("text", *extra_cols) for part in (col(name), isnull(name))
    ]
    return struct(
        isnull("doc_id").alias("unnamed"),
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(*hash_inputs).alias("content"),
    ).alias("key")


def pack_rows(docs: DataFrame, *columns: Column) -> DataFrame:
    """Select `columns` and nest all input columns in a `row` struct to avoid name collisions."""
    return docs.select(*columns, struct("*").alias("row"))


def unpack_rows(
    packed_df: DataFrame, result_cols: Mapping[str, Column] | None = None
) -> DataFrame:
    """Restore the columns nested by `pack_rows` and add `result_cols`, replacing columns of the same name."""
    columns = {
        name.lower(): col("row")[name].alias(name)
        for name in packed_df.schema["row"].dataType.names
    }
    columns |= {
        name.lower(): value.alias(name) for name, value in (result_cols or {}).items()
    }
    return packed_df.select(*columns.values())


def iter_chunks(
    batches: Iterable[pa.RecordBatch], limit: int = _CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices of `batches` with about `limit` bytes of `text` each. Individual texts are never split."""
    for batch in batches:
        for start, stop in arrays.split_into_spans(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), limit
        ):
            yield batch.slice(start, stop - start)


def map_texts(
    docs: DataFrame,
    compute_fields: Callable[[pa.Array], Sequence],
    result_ddl: str,
    passthrough_cols: Sequence[str] = (),
    chunk_bytes: int = _CHUNK_BYTES,
) -> DataFrame:
    """Apply `compute_fields` to chunks of texts, returning `passthrough_cols` and the computed fields per document.

    `result_ddl` is the schema of the computed fields, which replace passthrough columns of the same name.
    """
    result_schema = StructType.fromDDL(result_ddl)
    passthrough_cols = [
        name for name in passthrough_cols if name.lower() not in result_schema.names
    ]
    output_schema = StructType(
        [*docs.select(*passthrough_cols).schema, *result_schema]
    ).toNullable()
    output_names = output_schema.names

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, chunk_bytes):
            yield pa.record_batch(
                [*chunk.columns[1:], *compute_fields(chunk["text"])], output_names
            )

    aliased_cols = (
        col(name).alias(f"kept_{index}") for index, name in enumerate(passthrough_cols)
    )
    return docs.select(text_column(), *aliased_cols).mapInArrow(
        process_batches, output_schema
    )


def split_words(texts: pa.Array) -> Words:
    """Split `texts` into words, lowercasing ASCII letters. A null text has no words."""
    padded_texts = pc.binary_join_element_wise(
        "", pc.ascii_lower(texts.cast(pa.string()).fill_null("")), " "
    )
    text_bytes, text_lengths = arrays.from_blobs(padded_texts)
    text_bytes = np.concatenate([text_bytes, np.full(8, 0x20, np.uint8)])
    is_word_byte = (text_bytes != 0x20) & ((text_bytes < 0x09) | (text_bytes > 0x0D))
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    starts, ends = boundaries[0::2], boundaries[1::2]
    word_lengths = ends - starts

    # Hash each word in 8-byte blocks, mixing each block with its distance from the end of the word.
    uint64_view = np.ndarray(len(text_bytes) - 7, "<u8", text_bytes, strides=(1,))

    def hash_blocks(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        word_bytes = uint64_view[offsets] << (
            8 * np.maximum(8 - remaining_bytes, 0)
        ).view(np.uint64)
        return arrays.splitmix64(
            word_bytes + remaining_bytes.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        )

    hashes = hash_blocks(starts, word_lengths)
    long_word_indices = np.flatnonzero(word_lengths > 8)
    tail_block_counts = (word_lengths[long_word_indices] - 1) // 8
    tail_offsets = np.repeat(
        starts[long_word_indices], tail_block_counts
    ) + 8 * arrays.concat_ranges(1, tail_block_counts)
    tail_hashes = arrays.segment_sums(
        hash_blocks(
            tail_offsets,
            np.repeat(ends[long_word_indices], tail_block_counts) - tail_offsets,
        ),
        tail_block_counts,
    )
    hashes[long_word_indices] = arrays.splitmix64(
        hashes[long_word_indices] + tail_hashes
    )

    # Pad single-byte words with a space, regardless of which whitespace character precedes them.
    endings = (
        np.where(word_lengths > 1, text_bytes[ends - 2], 0x20).astype(np.uint16) << 8
        | text_bytes[ends - 1]
    )
    return Words(
        hashes,
        endings,
        np.diff(np.searchsorted(starts, arrays.lengths_to_offsets(text_lengths))),
    )
