"""Jobs that measure service usage over time."""

from pyspark.sql import DataFrame, SparkSession

from doorward.analytics import activity, sketches
from doorward.jobs.common import prepare_output_folder
from doorward.sources.parquet import save_table
from doorward.sources.snapshots import Source, open_tables


def logout_durations(spark: SparkSession, source: Source) -> DataFrame:
    """Compute session durations by matching each logout to the preceding login."""
    return activity.compute_logout_durations(open_tables(spark, source).login_logs)


def peak_concurrent_sessions(spark: SparkSession, source: Source) -> DataFrame:
    """Compute peak concurrent sessions per account, which can indicate account sharing or a misbehaving client."""
    return activity.compute_peak_concurrent_sessions(
        open_tables(spark, source).sessions
    )


def reconcile_sessions_with_log(spark: SparkSession, source: Source) -> DataFrame:
    """Find sessions with no matching login event and vice versa. The service writes both together."""
    tables = open_tables(spark, source)
    return activity.reconcile_sessions_with_log(tables.sessions, tables.login_logs)


def signup_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Count the accounts in each weekly signup cohort that log in during each subsequent week."""
    tables = open_tables(spark, source)
    return activity.compute_signup_retention(tables.users, tables.login_logs)


def rolling_active_users(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact daily, weekly and monthly active user counts for each day."""
    return activity.compute_rolling_active_users(open_tables(spark, source).login_logs)


def approx_distinct_sources(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write mergeable daily sketches to `sketches/` and use them to estimate distinct emails and IP addresses."""
    folder = prepare_output_folder(
        spark, output_dir, "approx_distinct_sources", source=source
    )
    daily_sketches = save_table(
        sketches.build_daily_source_sketches(open_tables(spark, source).login_logs),
        f"{folder}/sketches",
    )
    return sketches.estimate_trailing_distinct_sources(daily_sketches)


def approx_token_age_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate quantiles of token age at request time per resource, to assess whether sessions could be shorter."""
    tables = open_tables(spark, source)
    return sketches.estimate_token_age_quantiles(
        tables.sessions, tables.access_requests
    )
