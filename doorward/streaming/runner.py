"""Run checkpointed streaming queries that preserve the batch operators' skew handling."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from doorward.sources import files

# Keep state in RocksDB rather than on the executor heap, unless the session config overrides it.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamOptions:
    """Execution options that do not affect results. By default a query processes the available input and stops.

    Attributes:
        files_per_batch: Maximum number of input files per micro-batch.
        every: Processing-time trigger interval, such as `"30 seconds"`. If set, the query keeps running.
    """

    files_per_batch: int = 1000
    every: str | None = None


DEFAULT_OPTIONS = StreamOptions()


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests by `request_id`. Only the ids are kept in the state store."""

    def deduplicate_arrow_batches(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for record_batch in record_batches:
            _, first_indices = np.unique(
                record_batch["request_id"].to_numpy(), return_index=True
            )
            yield record_batch.take(first_indices)

    # Streaming dropDuplicates has no map-side aggregation, so a whole retry storm would otherwise hit one task.
    return requests.mapInArrow(
        deduplicate_arrow_batches, requests.schema
    ).dropDuplicates(["request_id"])


def start(
    spark: SparkSession, writer: DataStreamWriter, folder: str, options: StreamOptions
) -> StreamingQuery:
    """Start or resume a streaming query checkpointed under `folder`."""
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    with starting_with(
        spark,
        {key: spark.conf.get(key, value) for key, value in _STATE_SETTINGS.items()},
    ):
        return (
            writer.option("checkpointLocation", f"{folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )


def for_each_batch(
    stream: DataFrame,
    folder: str,
    batch_handler: Callable[[DataFrame, int], object],
    options: StreamOptions,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call `batch_handler(df, batch_id)` for each micro-batch. The last batch may be replayed after a restart."""
    spark = stream.sparkSession

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # AQE is disabled in a stateful query's session, so read the batch from the caller's session.
        view_name = f"doorward_{uuid4().hex}"
        batch.createGlobalTempView(view_name)
        cached_df = spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        ).persist()
        try:
            # State is committed only if the whole batch is evaluated, so force that even if the output exists.
            cached_df.count()
            with files.scratch_scope(spark):
                batch_handler(cached_df, batch_id)
        finally:
            cached_df.unpersist()
            spark.catalog.dropGlobalTempView(view_name)

    return start(
        spark,
        stream.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        folder,
        options,
    )


@contextmanager
def starting_with(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session config. Queries started in this context keep their own copy of it."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
