"""The login log partitioned by day as `day=YYYY-MM-DD`, with undated rows in `day=undated`."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id

from doorward.functions.times import day_of
from doorward.plans.groups import count_by, union_all
from doorward.schema import LOGIN_LOGS
from doorward.sources import files
from doorward.sources.parquet import read_table

UNDATED_PARTITION = "undated"
MIN_ROWS_PER_FILE = 5000

# Appended rows store the key of their request so that a reprocessed batch can be detected.
REQUEST_KEY = ["source", "request_id"]
_SCHEMA = f"{LOGIN_LOGS.ddl}, source string, request_id bigint, day string"


def with_day(df: DataFrame) -> DataFrame:
    """Add the `day` partition column."""
    return df.withColumn(
        "day", coalesce(day_of("ts").cast("string"), lit(UNDATED_PARTITION))
    )


def read_daily_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the current contents of the log. Filtering on `day` prunes partitions."""
    return spark.read.schema(_SCHEMA).parquet(path)


def is_daily_log(spark: SparkSession, path: str) -> bool:
    """Return whether the log at `path` is partitioned by day."""
    return all(name.startswith("day=") for name in files.list_names(spark, path, 1))


def would_write_small_files(logs_df: DataFrame) -> bool:
    """Return whether partitioning by day without a shuffle would write most rows to small files."""
    file_sizes_df = count_by(
        with_day(logs_df).withColumn("task", spark_partition_id()),
        ["task", "day"],
        "size",
    )
    return file_sizes_df.selectExpr(
        f"zeroifnull(sum(IF(size < {MIN_ROWS_PER_FILE}, size, -size))) >= 0"
    ).first()[0]


def read_log_parts(
    spark: SparkSession, paths: Sequence[str], start_date: date | None = None
) -> DataFrame:
    """Read and union daily logs and plain Parquet logs. `start_date` prunes earlier and undated partitions."""
    daily_paths = [path for path in paths if is_daily_log(spark, path)]
    partition_filter = (
        col("day").try_cast("date") >= start_date if start_date else lit(True)
    )
    dfs = [
        read_daily_log(spark, path).where(partition_filter).select(*LOGIN_LOGS.columns)
        for path in daily_paths
    ]
    if unpartitioned_paths := [path for path in paths if path not in daily_paths]:
        dfs.append(read_table(spark, unpartitioned_paths, LOGIN_LOGS.name))
    return union_all(dfs)


def create_daily_log(logs_df: DataFrame, path: str, rebalance: bool = True) -> None:
    """Write a log table partitioned by day, unless `path` already exists.

    Disable `rebalance` to skip the shuffle when rows are already clustered by day, as when read from a daily log.
    """
    files.write_once(
        logs_df.sparkSession,
        path,
        _build_partitioned_writer(logs_df, rebalance).parquet,
    )


def get_logs_for_requests(logs_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Return the log rows appended for `requests_df`, scanning only the partitions in their date range."""
    min_day, max_day = with_day(requests_df).agg(F.min("day"), F.max("day")).first()
    return logs_df.where(col("day").between(min_day, max_day)).join(
        requests_df.select(*REQUEST_KEY), REQUEST_KEY, "left_semi"
    )


def append_to_daily_log(df: DataFrame, path: str) -> None:
    """Append rows as new files, leaving existing files untouched. Concurrent writers are not supported."""
    files.add_partitioned_files(
        df.sparkSession, path, _build_partitioned_writer(df).parquet
    )


def _build_partitioned_writer(df: DataFrame, rebalance: bool = True) -> DataFrameWriter:
    dated_df = with_day(df)
    # Rebalancing compacts each day into a few files while splitting days that are too large for one task.
    return (
        dated_df.hint("rebalance", "day") if rebalance else dated_df
    ).write.partitionBy("day")
