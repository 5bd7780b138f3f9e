"""Structured Streaming jobs that return the output table they maintain.

Each job processes the available files and stops, unless `options.every` keeps it running. A rerun with
the same `output_dir` resumes with the files that have arrived since the previous run.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull

from doorward.functions.secrets import ALL_SCHEMES, SCRYPT, PasswordScheme
from doorward.jobs.common import prepare_output_folder
from doorward.operators.grants import with_role_names
from doorward.plans.groups import union_all
from doorward.schema import USER_ROLES
from doorward.sources.daily_log import read_daily_log
from doorward.sources.snapshots import (
    Snapshot,
    Source,
    appended_rows_path,
    outcomes_path,
)
from doorward.streaming import login_log, requests, sessions
from doorward.streaming.runner import DEFAULT_OPTIONS, StreamOptions


def stream_authorize(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Authorize a stream of access requests against a static snapshot of sessions, users and grants."""
    folder = prepare_output_folder(spark, output_dir, "stream_authorize", source=source)
    snapshot = Snapshot.open(spark, source)
    input_stream = snapshot.stream("access_requests", options.files_per_batch)
    requests.stream_authorize(
        snapshot.tables, input_stream, folder, options
    ).awaitTermination()
    return requests.read_decisions(spark, folder).drop("resource", "action")


def stream_logins(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    schemes: Sequence[PasswordScheme] = ALL_SCHEMES,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Authenticate a stream of login attempts, and count the log rows and sessions written for each."""
    folder = prepare_output_folder(spark, output_dir, "stream_logins", source=source)
    snapshot = Snapshot.open(spark, source)
    input_stream = snapshot.stream("login_attempts", options.files_per_batch)
    requests.stream_logins(
        snapshot, input_stream, folder, schemes, options
    ).awaitTermination()

    batch_paths = requests.list_published_snapshots(spark, folder)
    outcome_reader = spark.read.schema(
        "request_id bigint, outcome string, user_id bigint"
    )
    outcomes = outcome_reader.parquet(*map(outcomes_path, batch_paths))
    new_logs = _added(spark, batch_paths, "login_logs", "request_id bigint, id bigint")
    new_sessions = _added(
        spark, batch_paths, "sessions", "request_id bigint, expires_at timestamp_ntz"
    )
    return (
        union_all([outcomes, new_logs, new_sessions])
        .groupBy("request_id")
        .agg(
            F.max("outcome").alias("outcome"),
            F.max("user_id").alias("user_id"),
            count("id").alias("log_rows"),
            count("expires_at").alias("session_rows"),
            F.max("expires_at").alias("expires_at"),
        )
    )


def stream_registrations(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    scheme: PasswordScheme = SCRYPT,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Create accounts from a stream of registrations, and return each new account with its roles."""
    folder = prepare_output_folder(
        spark, output_dir, "stream_registrations", source=source
    )
    snapshot = Snapshot.open(spark, source)
    input_stream = snapshot.stream("registrations", options.files_per_batch)
    requests.stream_registrations(
        snapshot, input_stream, folder, scheme, options
    ).awaitTermination()

    batch_paths = requests.list_published_snapshots(spark, folder)
    users = _added(
        spark,
        batch_paths,
        "users",
        "id bigint, email string, request_id bigint, active boolean",
    )
    tables = snapshot.tables.replacing(
        user_roles=_added(spark, batch_paths, "user_roles", USER_ROLES.ddl)
    )
    users_with_roles = with_role_names(users.withColumnRenamed("id", "user_id"), tables)
    return users_with_roles.select("email", "user_id", "request_id", "active", "roles")


def stream_user_updates(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Apply authorized updates to the users table; a late-arriving update never overwrites a newer one."""
    folder = prepare_output_folder(
        spark, output_dir, "stream_user_updates", source=source
    )
    snapshot = Snapshot.open(spark, source)
    input_stream = snapshot.stream("api_calls", options.files_per_batch)
    requests.stream_user_updates(
        snapshot.tables, input_stream, folder, options
    ).awaitTermination()
    users = requests.get_current_users_table(snapshot.tables, folder).read()
    return users.withColumnRenamed("id", "user_id").drop("password_hash", "created_at")


def stream_session_state(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Track token issuance, logout and usage events, and report whether the session was active at each use."""
    folder = prepare_output_folder(
        spark, output_dir, "stream_session_state", source=source
    )
    snapshot = Snapshot.open(spark, source)
    input_streams = (
        snapshot.stream(name, options.files_per_batch)
        for name in ("sessions", "api_calls", "access_requests")
    )
    sessions.stream_session_state(
        sessions.build_token_events(*input_streams), folder, options
    ).awaitTermination()
    return sessions.get_session_states_table(spark, folder).read().drop("token", "ts")


def stream_failed_logins_per_day(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Incrementally update the daily counts of failed attempts as log rows arrive."""
    folder = prepare_output_folder(
        spark, output_dir, "stream_failed_logins_per_day", source=source
    )
    login_log.stream_failed_logins_per_day(
        _read_log_stream(spark, source, options), folder, options
    ).awaitTermination()
    return login_log.get_daily_failures_table(spark, folder).read()


def stream_failure_alerts(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    min_failures: int = 10,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Alert when an IP address makes `min_failures` failed attempts within ten minutes."""
    folder = prepare_output_folder(
        spark,
        output_dir,
        "stream_failure_alerts",
        source=source,
        min_failures=min_failures,
    )
    input_stream = _read_log_stream(spark, source, options)
    login_log.stream_failure_alerts(
        input_stream, folder, min_failures, options
    ).awaitTermination()
    return login_log.get_failure_alerts_table(spark, folder).read()


def stream_archive_log(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Write the log stream to `archive/`, partitioned by day, and summarize each partition."""
    folder = prepare_output_folder(
        spark, output_dir, "stream_archive_log", source=source
    )
    login_log.stream_archive_log(
        _read_log_stream(spark, source, options), folder, options
    ).awaitTermination()
    return (
        read_daily_log(spark, login_log.archive_path(folder))
        .groupBy("day")
        .agg(
            count("*").alias("row_count"),
            count_if(~col("success")).alias("failures"),
            count_if(isnull("user_id")).alias("anonymous"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
        )
    )


def _read_log_stream(
    spark: SparkSession, source: Source, options: StreamOptions
) -> DataFrame:
    return Snapshot.open(spark, source).stream("login_logs", options.files_per_batch)


def _added(
    spark: SparkSession, batch_paths: list[str], table_name: str, schema: str
) -> DataFrame:
    return spark.read.schema(schema).parquet(
        *(appended_rows_path(path, table_name) for path in batch_paths)
    )
