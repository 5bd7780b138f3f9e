"""Streaming queries over the login log: daily failure counts, alerts and archiving."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, window
from pyspark.sql.streaming import StreamingQuery

from doorward.functions.log_events import is_failure
from doorward.functions.times import from_instant, to_instant, week_of
from doorward.operators.reports import count_failures_by_day
from doorward.sources.daily_log import with_day
from doorward.sources.literals import create_literal_df
from doorward.streaming.runner import (
    DEFAULT_OPTIONS,
    StreamOptions,
    for_each_batch,
    start,
    starting_with,
)
from doorward.streaming.sinks import KeyedTable

ALERT_WINDOW = "10 minutes"
ALERT_SLIDE = "5 minutes"
_ALERTS_SCHEMA = (
    "ip_address string, window_start timestamp_ntz, window_end timestamp_ntz, "
    "failures bigint, unknown_users bigint, last_failure_at timestamp_ntz"
)


def get_daily_failures_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the output table of `stream_failed_logins_per_day`."""
    return KeyedTable(
        f"{folder}/counts",
        ["day"],
        create_literal_df(spark, [], "day date, failed_attempts bigint"),
    )


def stream_failed_logins_per_day(
    logs: DataFrame, folder: str, options: StreamOptions = DEFAULT_OPTIONS
) -> StreamingQuery:
    """Maintain daily failed login counts. State is one count per day, so late data is never dropped."""
    counts_table = get_daily_failures_table(logs.sparkSession, folder)
    # Every state partition is committed in every batch, and a few are enough for one key per day.
    with starting_with(logs.sparkSession, {"spark.sql.shuffle.partitions": "4"}):
        return for_each_batch(
            count_failures_by_day(logs), folder, counts_table.upsert, options, "update"
        )


def get_failure_alerts_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the output table of `stream_failure_alerts`, partitioned by week."""
    empty_df = create_literal_df(spark, [], _ALERTS_SCHEMA)
    return KeyedTable(
        f"{folder}/alerts",
        ["ip_address", "window_start"],
        empty_df,
        filing=week_of("window_start"),
    )


def stream_failure_alerts(
    logs: DataFrame,
    folder: str,
    min_failures: int = 10,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> StreamingQuery:
    """Upsert one alert per IP address and sliding window with at least `min_failures` failed attempts."""
    failures = logs.where(is_failure()).dropna(subset=["ts", "ip_address"])
    failures = failures.withColumn("instant", to_instant(col("ts")))
    alerts = (
        failures.groupBy("ip_address", window("instant", ALERT_WINDOW, ALERT_SLIDE))
        .agg(
            count("*").alias("failures"),
            count_if(isnull("user_id")).alias("unknown_users"),
            F.max("ts").alias("last_failure_at"),
        )
        .where(col("failures") >= min_failures)
        .withColumns(
            {
                f"window_{bound}": from_instant(col(f"window.{bound}"))
                for bound in ("start", "end")
            }
        )
        .drop("window")
    )
    return for_each_batch(
        alerts,
        folder,
        get_failure_alerts_table(logs.sparkSession, folder).upsert,
        options,
        "update",
    )


def archive_path(folder: str) -> str:
    """Return the path of the daily log written by `stream_archive_log`."""
    return f"{folder}/archive"


def stream_archive_log(
    logs: DataFrame, folder: str, options: StreamOptions = DEFAULT_OPTIONS
) -> StreamingQuery:
    """Archive each log row exactly once, partitioned by day. Input files span few days, so no shuffle is needed."""
    writer = (
        with_day(logs)
        .writeStream.format("parquet")
        .partitionBy("day")
        .option("path", archive_path(folder))
    )
    return start(logs.sparkSession, writer, folder, options)
