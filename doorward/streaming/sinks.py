"""Sinks that write one folder per micro-batch. Each folder is written once, so retries are idempotent."""

from collections import defaultdict, deque
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from doorward.plans.groups import last_per_key, union_all
from doorward.plans.lineage import materialize
from doorward.sources import files

_PARTS_METADATA_FILE = "_parts.json"
# Number of recent keyed table versions to retain, since readers may still be using them.
RETAINED_VERSIONS = 3


def batch_path(folder: str, batch_id: int) -> str:
    """Return the output path for a batch."""
    return f"{folder}/batch={batch_id}"


def list_batch_ids(spark: SparkSession, folder: str) -> list[int]:
    """List the ids of the batches in `folder`, in ascending order."""
    return sorted(
        int(name.removeprefix("batch=")) for name in files.list_names(spark, folder)
    )


def read_batches(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read all batches written so far."""
    return spark.read.schema(schema).parquet(
        *(batch_path(folder, batch_id) for batch_id in list_batch_ids(spark, folder))
    )


def hash_bucket(spark: SparkSession, folder: str, *columns: str) -> Column:
    """Hash `columns` to a bucket. The bucket count is fixed at `spark.default.parallelism` on first use of `folder`."""
    metadata_path = f"{folder}/_buckets.json"
    files.write_metadata(
        spark, metadata_path, {"buckets": spark.sparkContext.defaultParallelism}
    )
    return pmod(
        xxhash64(*columns), lit(files.read_metadata(spark, metadata_path)["buckets"])
    )


class KeyedTable:
    """A streaming upsert table with one current row per key. Write cost scales with the data each batch changes.

    A batch writes one part, `batch=N/bucket=B`, for each bucket that it changes, and a manifest of all current
    parts. A new part is compacted with its bucket's latest parts as long as they are at most twice its size, so
    a bucket has few parts and write amplification is logarithmic. Superseded parts are deleted after
    `RETAINED_VERSIONS` batches, but only if this instance wrote them.

    Args:
        initial: The initial rows, written with the first batch. Also defines the schema.
        filing: The bucket expression, which must be equal for all rows with the same key. Defaults to a key hash.
    """

    def __init__(
        self,
        folder: str,
        key: Sequence[str],
        initial: DataFrame,
        filing: Column | None = None,
    ):
        self._spark = initial.sparkSession
        self._folder = folder
        self._key = list(key)
        self._initial = initial
        filing = hash_bucket(self._spark, folder, *key) if filing is None else filing
        self._bucket = filing.cast("string").alias("bucket")
        self._written: dict[int, files.ManagedFolder] = {}
        self._versions: deque[tuple[int, dict]] = deque(maxlen=RETAINED_VERSIONS)

    def buckets(self) -> list[str]:
        """List the buckets that have been written."""
        return list(self._parts() or {})

    def buckets_of(self, df: DataFrame) -> list[str]:
        """List the distinct buckets that the rows of `df` map to."""
        return [row.bucket for row in df.select(self._bucket).distinct().collect()]

    def read(self, buckets: Iterable[str] | None = None) -> DataFrame:
        """Read the table as of the last committed batch. Rows outside the given `buckets` may be pruned."""
        if (parts := self._parts()) is None:
            return self._initial
        selected_buckets = (
            parts.keys() if buckets is None else parts.keys() & set(buckets)
        )
        df = self._load((parts[bucket][0][0], bucket) for bucket in selected_buckets)
        if delta_parts := [
            (batch_id, bucket)
            for bucket in selected_buckets
            for batch_id, _ in parts[bucket][1:]
        ]:
            latest_df = last_per_key(self._load(delta_parts), self._key, ["batch"])
            df = union_all([df.join(latest_df, self._key, "left_anti"), latest_df])
        return df.select(*self._initial.columns)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Insert or replace whole rows, at most one per key. Does nothing if the batch is already written."""
        if files.exists(self._spark, path := batch_path(self._folder, batch_id)):
            return
        columns = self._initial.columns
        if (parts := self._parts()) is None:
            parts, df = {}, union_all(
                [self._initial.join(df, self._key, "left_anti"), df.select(*columns)]
            )
        df = materialize(
            df.select(
                *columns, self._bucket, lit(batch_id).cast("bigint").alias("batch")
            )
        )

        row_counts = _count_rows_per_bucket(df)
        parts_to_compact = []
        for bucket, row_count in row_counts.items():
            bucket_parts = parts.setdefault(bucket, [])
            merged_row_count = row_count
            while bucket_parts and bucket_parts[-1][1] <= 2 * merged_row_count:
                part_batch_id, part_row_count = bucket_parts.pop()
                parts_to_compact.append((part_batch_id, bucket))
                merged_row_count += part_row_count
        if parts_to_compact:
            df = materialize(
                last_per_key(
                    union_all([df, self._load(parts_to_compact)]), self._key, ["batch"]
                )
            )
            row_counts = _count_rows_per_bucket(df)
        for bucket, row_count in row_counts.items():
            parts[bucket].append((batch_id, row_count))

        def write_batch(staging_path: str) -> None:
            df.select(*columns, "bucket").hint("rebalance", "bucket").write.partitionBy(
                "bucket"
            ).parquet(staging_path)
            files.write_metadata(
                self._spark, f"{staging_path}/{_PARTS_METADATA_FILE}", parts
            )

        self._written[batch_id] = files.ManagedFolder(self._spark, path, write_batch)
        self._versions.append((batch_id, parts))
        self._expire()

    def _expire(self) -> None:
        referenced_buckets = defaultdict(set)
        for _, parts in self._versions:
            for bucket, bucket_parts in parts.items():
                for batch_id, _ in bucket_parts:
                    referenced_buckets[batch_id].add(f"bucket={bucket}")
        for batch_id in [
            batch_id for batch_id in self._written if batch_id < self._versions[0][0]
        ]:
            if not self._written[batch_id].keep_only(referenced_buckets[batch_id]):
                del self._written[batch_id]

    def _parts(self) -> dict[str, list] | None:
        """Return each bucket's parts as `(batch_id, row_count)`, oldest first, or None before the first batch."""
        if not (batch_ids := list_batch_ids(self._spark, self._folder)):
            return None
        return files.read_metadata(
            self._spark,
            f"{batch_path(self._folder, batch_ids[-1])}/{_PARTS_METADATA_FILE}",
        )

    def _load(self, parts: Iterable[tuple[int, str]]) -> DataFrame:
        schema = StructType(
            [*self._initial.schema, *StructType.fromDDL("batch bigint, bucket string")]
        )
        reader = self._spark.read.schema(schema).option("basePath", self._folder)
        return reader.parquet(
            *(
                f"{batch_path(self._folder, batch_id)}/bucket={bucket}"
                for batch_id, bucket in parts
            )
        )


def _count_rows_per_bucket(df: DataFrame) -> dict[str, int]:
    return dict(df.groupBy("bucket").count().collect())
