"""Build the sparse incidence matrix of distinct shingle sets by shingles, omitting columns unique to one set."""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode

from doorward.llm import arrays, texts

# A column id stores its log frequency above this many hash bits, so ids sort rarest first.
HASH_BITS = 57
_MAX_COMMON_SHINGLES = 63
_ENTRIES_PER_BUCKET = 2_000_000
# Buffer about this many entries per shuffled row to amortize the per-row overhead.
_ENTRIES_PER_ROW = 256
# If the bucket count exceeds both this and the shuffle partition count, each task processes several buckets in turn.
_TASKS = 16_384
# Sample one in this many entries to detect shingles that would cause bucket skew.
_PROBE_RATE = 256
_PACKED_SCHEMA = "bucket int, shingles binary, set_ids binary"

# Parallel arrays with the shingle hash and set id of each matrix entry.
_Entries = tuple[np.ndarray, np.ndarray]


def summarize_shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """Return `(key, set_id, n_shingles, probes)` for each document. Identical shingle sets share a `set_id`."""

    def summarize_chunk(chunk: pa.Array) -> list:
        shingles, sizes, set_ids = _compute_shingle_sets(chunk, words)
        is_sampled = (
            arrays.splitmix64(shingles + np.arange(len(shingles), dtype=np.uint64))
            % _PROBE_RATE
            == 0
        )
        samples = arrays.to_lists(
            shingles[is_sampled].view(np.int64), arrays.segment_sums(is_sampled, sizes)
        )
        return [set_ids.view(np.int64), sizes, samples]

    keyed_docs = docs.select(texts.document_key(), "text")
    return texts.map_texts(
        keyed_docs,
        summarize_chunk,
        "set_id long, n_shingles long, probes array<long>",
        ["key"],
    )


def build_shared_entries(
    docs: DataFrame, summaries: DataFrame, words: int
) -> DataFrame:
    """Return `(set_id, column, weight)` entries for columns shared by multiple sets. An entry may span several rows.

    The matrix is transposed in buckets of bounded size, with entries shuffled as packed integers. A task that
    handles several buckets splits them locally, which bounds the shuffle partition count for any corpus size.
    A shingle frequent enough to fill a quarter of a bucket is salted across all buckets and keeps its own column.
    This threshold allows about four such shingles per bucket, and overlaps do not depend on which are salted.
    """
    total_entries = summaries.agg(F.sum("n_shingles")).first()[0] or 0
    shuffle_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = max(ceil(total_entries / _ENTRIES_PER_BUCKET), shuffle_partitions)
    num_tasks = min(num_buckets, max(_TASKS, shuffle_partitions))
    sample_counts = (
        summaries.select(explode("probes").alias("shingle")).groupBy("shingle").count()
    )
    frequent_shingles = sample_counts.where(
        col("count") >= max(total_entries / num_buckets / 4 / _PROBE_RATE, 8)
    )
    common = np.array(
        [row.shingle for row in frequent_shingles.collect()], np.int64
    ).view(np.uint64)

    def pack_by_task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _bucket_entries(
            _iter_distinct_entries(batches, words), common, buckets=num_tasks
        )

    def pack_by_bucket(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _bucket_entries(
            map(_unpack_entries, batches),
            common,
            buckets=ceil(num_buckets / num_tasks),
            dealt=num_tasks,
        )

    packed = (
        docs.select(texts.text_column())
        .mapInArrow(pack_by_task, _PACKED_SCHEMA)
        .repartitionById(num_tasks, "bucket")
    )
    if num_buckets > num_tasks:
        packed = packed.mapInArrow(pack_by_bucket, _PACKED_SCHEMA).sortWithinPartitions(
            "bucket"
        )
    return packed.mapInArrow(
        partial(_merge_buckets, common=common), "set_id long, column long, weight long"
    )


def _compute_shingle_sets(
    chunk: pa.Array, words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated distinct shingle hashes of each text, plus the size and hash of each text's set."""
    word_hashes, _, counts = texts.split_words(chunk)
    # Zero padding after each text keeps windows from crossing into the next one and completes those of short texts.
    offsets = arrays.lengths_to_offsets(counts + words)
    padded = np.zeros(offsets[-1] + words, np.uint64)
    padded[arrays.concat_ranges(offsets[:-1], counts)] = word_hashes
    window_hashes = np.zeros(offsets[-1], np.uint64)
    for shift in range(words):
        window_hashes = (
            window_hashes * np.uint64(0x9E3779B97F4A7C15)
            + padded[shift : shift + len(window_hashes)]
        )
    counts = np.maximum(counts - words + 1, np.minimum(counts, 1))
    shingles = arrays.splitmix64(
        window_hashes[arrays.concat_ranges(offsets[:-1], counts)]
    )

    for doc_shingles in np.split(shingles, np.cumsum(counts[:-1])):
        doc_shingles.sort()
    doc_indices = np.repeat(np.arange(len(counts)), counts)
    unique_indices, _ = arrays.runs(doc_indices, shingles)
    shingles = shingles[unique_indices]
    sizes = np.bincount(doc_indices[unique_indices], minlength=len(counts))
    return shingles, sizes, arrays.splitmix64(arrays.segment_sums(shingles, sizes))


def _iter_distinct_entries(
    batches: Iterable[pa.RecordBatch], words: int
) -> Iterator[_Entries]:
    """Yield the matrix entries for a task's texts, deduplicating shingle sets within the task."""
    seen: set[int] = set()
    for chunk in texts.iter_chunks(batches):
        shingles, sizes, set_ids = _compute_shingle_sets(chunk["text"], words)
        is_new = np.zeros(len(sizes), bool)
        for i, set_id in enumerate(set_ids.tolist()):
            is_new[i] = set_id not in seen
            seen.add(set_id)
        yield shingles[np.repeat(is_new, sizes)], np.repeat(set_ids, sizes * is_new)


def _batch_entries(chunks: Iterable[_Entries], min_size: int) -> Iterator[_Entries]:
    """Combine `chunks` into batches of at least `min_size` entries. The last batch may be smaller."""
    buffer, count = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        count += len(chunk[0])
        if count >= min_size:
            yield _flush_entries(buffer)
            count = 0
    if count:
        yield _flush_entries(buffer)


def _flush_entries(buffer: list[_Entries]) -> _Entries:
    shingles, set_ids = map(np.concatenate, zip(*buffer, strict=True))
    buffer.clear()
    return shingles, set_ids


def _unpack_entries(batch: pa.RecordBatch) -> _Entries:
    shingles, set_ids = (
        arrays.from_blobs(batch[name])[0].view(np.uint64)
        for name in ("shingles", "set_ids")
    )
    return shingles, set_ids


def _bucket_entries(
    chunks: Iterable[_Entries], common: np.ndarray, buckets: int, dealt: int = 1
) -> Iterator[pa.RecordBatch]:
    """Hash-partition and pack entries, using the hash digits not consumed by an earlier `dealt`-way partitioning."""
    for shingles, set_ids in _batch_entries(
        chunks, min(buckets * _ENTRIES_PER_ROW, _ENTRIES_PER_BUCKET)
    ):
        salted_keys = np.where(
            arrays.is_in(shingles, common), shingles ^ set_ids, shingles
        )
        bucket_ids = (salted_keys // dealt % buckets).astype(
            np.min_scalar_type(buckets)
        )
        order = np.argsort(bucket_ids, kind="stable")
        starts, lengths = arrays.runs(bucket_ids[order])
        yield pa.record_batch(
            {
                "bucket": bucket_ids[order[starts]].astype(np.int32),
                "shingles": arrays.to_blobs(shingles[order], lengths),
                "set_ids": arrays.to_blobs(set_ids[order], lengths),
            }
        )


def _merge_buckets(
    batches: Iterable[pa.RecordBatch], common: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the shared columns of each bucket in a task. Input rows must be contiguous by bucket."""
    chunks = (
        batch.slice(*run)
        for batch in batches
        for run in zip(*arrays.runs(batch["bucket"].to_numpy()))
    )
    for _, bucket in groupby(chunks, key=lambda chunk: chunk["bucket"][0].as_py()):
        yield _merge_columns(bucket, common)


def _merge_columns(
    bucket: Iterable[pa.RecordBatch], common: np.ndarray
) -> pa.RecordBatch:
    """Return the shared columns of one bucket, merging identical columns into a single weighted column."""
    shingles, set_ids = _flush_entries([_unpack_entries(chunk) for chunk in bucket])
    order = np.argsort(shingles)
    shingles = shingles[order]
    equals_next = shingles[1:] == shingles[:-1]
    is_repeated = (
        np.r_[False, equals_next]
        | np.r_[equals_next, False]
        | arrays.is_in(shingles, common)
    )
    shingles = shingles[is_repeated]
    set_ids = set_ids[order[is_repeated]]
    shingles, set_ids, _ = _count_pairs(shingles, set_ids)

    # Hash each column by the sets it contains, so identical columns get the same id in any bucket.
    starts, set_counts = arrays.runs(shingles)
    is_salted = arrays.is_in(shingles[starts], common)
    column_hashes = np.where(
        is_salted,
        shingles[starts],
        arrays.splitmix64(arrays.segment_sums(set_ids, set_counts)),
    )
    log_frequencies = np.where(
        is_salted, _MAX_COMMON_SHINGLES, np.log2(set_counts)
    ).astype(np.uint64)
    column_ids = np.repeat(
        log_frequencies << HASH_BITS | column_hashes >> (64 - HASH_BITS), set_counts
    )
    is_shared = np.repeat(log_frequencies > 0, set_counts)
    set_ids, column_ids, weights = _count_pairs(
        set_ids[is_shared], column_ids[is_shared]
    )
    return pa.record_batch(
        {
            "set_id": set_ids.view(np.int64),
            "column": column_ids.view(np.int64),
            "weight": weights,
        }
    )


def _count_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.lexsort((second, first))
    first, second = first[order], second[order]
    starts, counts = arrays.runs(first, second)
    return first[starts], second[starts], counts
