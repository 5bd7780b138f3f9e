"""Jobs that produce the standard reports, individually or as one restartable run."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from doorward.functions.times import midnight_before
from doorward.jobs.common import EXPORT_CLOCK, prepare_output_folder
from doorward.operators import grants, reports
from doorward.operators.reports import (
    FAILURE_LOOKBACK_DAYS,
    LOGIN_HISTORY_LIMIT,
    sort_report,
)
from doorward.plans.concurrency import run_concurrently
from doorward.plans.groups import union_all
from doorward.sources.parquet import save_table
from doorward.sources.snapshots import Snapshot, Source, open_tables

STAFF_ROLES = ("admin", "moderator")


def user_profiles(spark: SparkSession, source: Source) -> DataFrame:
    """Return each user's public fields and list of roles."""
    return reports.user_profiles(open_tables(spark, source))


def user_role_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per user and role, with a null role for users who have none."""
    return grants.get_user_role_pairs(open_tables(spark, source))


def effective_permissions(spark: SparkSession, source: Source) -> DataFrame:
    """Return the permissions granted to each user through any of their roles."""
    return grants.effective_permissions(open_tables(spark, source))


def count_users(spark: SparkSession, source: Source) -> DataFrame:
    """Count total and active accounts."""
    return reports.count_users(open_tables(spark, source).users)


def find_users(spark: SparkSession, source: Source) -> DataFrame:
    """Return the public fields of accounts whose email exactly matches an incoming login attempt."""
    tables = open_tables(spark, source)
    return reports.select_public_fields(
        reports.find_users(tables.users, tables.login_attempts, "email")
    )


def users_per_role(spark: SparkSession, source: Source) -> DataFrame:
    """Count users per role, sorted by descending count."""
    return reports.users_per_role(open_tables(spark, source))


def users_with_all_roles(
    spark: SparkSession, source: Source, roles: Sequence[str] = STAFF_ROLES
) -> DataFrame:
    """Return the users who have every role in `roles`."""
    return reports.users_with_all_roles(open_tables(spark, source), roles)


def recent_failures(
    spark: SparkSession,
    source: Source,
    clock: datetime = EXPORT_CLOCK,
    days: int = FAILURE_LOOKBACK_DAYS,
) -> DataFrame:
    """Return the individual failed attempts that `failed_logins_per_day` aggregates."""
    failures = reports.recent_failures(
        _read_recent_logs(Snapshot.open(spark, source), clock, days), clock, days
    )
    return failures.withColumnRenamed("id", "log_id").drop("success")


def failed_logins_per_day(
    spark: SparkSession,
    source: Source,
    clock: datetime = EXPORT_CLOCK,
    days: int = FAILURE_LOOKBACK_DAYS,
) -> DataFrame:
    """Count failed attempts per day, starting at midnight `days` days before `clock`."""
    return reports.failed_logins_per_day(
        _read_recent_logs(Snapshot.open(spark, source), clock, days), clock, days
    )


def login_histories(
    spark: SparkSession, source: Source, depth: int = LOGIN_HISTORY_LIMIT
) -> DataFrame:
    """Return the latest `depth` log rows for each user."""
    latest_logs = reports.get_login_histories(
        open_tables(spark, source).login_logs, depth
    )
    return latest_logs.selectExpr(
        "id AS log_id", "user_id", "position", "* EXCEPT (id, user_id, position)"
    )


def run_access_reports(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    clock: datetime = EXPORT_CLOCK,
) -> DataFrame:
    """Write the five standard reports from one snapshot to folders named after them, and return their row counts.

    Restarting an interrupted run recomputes only the unfinished reports.
    """
    folder = prepare_output_folder(
        spark, output_dir, "run_access_reports", source=source, clock=clock
    )
    snapshot = Snapshot.open(spark, source)
    tables = snapshot.tables
    recent_logs = _read_recent_logs(snapshot, clock, FAILURE_LOOKBACK_DAYS)
    # Each user's permissions are already in one partition, so sorting them needs no shuffle.
    permissions = grants.effective_permissions(tables).sortWithinPartitions(
        "user_id", "resource", "action"
    )
    reports_by_name = {
        "user_profiles": reports.user_profiles(tables),
        "effective_permissions": permissions,
        "users_per_role": reports.users_per_role(tables),
        "users_with_all_roles": reports.users_with_all_roles(tables, STAFF_ROLES),
        "failed_logins_per_day": sort_report(
            reports.failed_logins_per_day(recent_logs, clock), ["-day"]
        ),
    }
    saved_reports = run_concurrently(
        spark,
        [
            partial(save_table, report, f"{folder}/{name}")
            for name, report in reports_by_name.items()
        ],
    )
    return union_all(
        report.select(lit(name).alias("report"), count("*").alias("row_count"))
        for name, report in zip(reports_by_name, saved_reports, strict=True)
    )


def _read_recent_logs(snapshot: Snapshot, clock: datetime, days: int) -> DataFrame:
    return snapshot.log_since(midnight_before(clock, days).date())
