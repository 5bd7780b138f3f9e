"""Standard reports on accounts, roles and login logs."""

from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    count_distinct,
    desc_nulls_first,
    lit,
    pmod,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
)

from doorward.functions.arrays import collect_sorted_set
from doorward.functions.log_events import is_failure
from doorward.functions.times import day_of, midnight_before, timestamp
from doorward.operators.grants import accounts, filter_by_name, roles, with_role_names
from doorward.plans.groups import count_by
from doorward.tables import Tables

PUBLIC_FIELDS = ("email", "last_name", "first_name", "active", "created_at")
LOGIN_HISTORY_LIMIT = 50
FAILURE_LOOKBACK_DAYS = 7


def select_public_fields(users: DataFrame, *extra: str) -> DataFrame:
    """Select the public account fields, which exclude the password hash, and any `extra` columns."""
    return users.selectExpr("id AS user_id", *PUBLIC_FIELDS, *extra)


def find_users(users: DataFrame, keys: DataFrame, join_key: str) -> DataFrame:
    """Return the users that match `keys` on `join_key`, either `id` or `email`. Emails must match exactly."""
    if join_key not in ("id", "email"):
        raise ValueError(f"users are found by id or email, not by {join_key!r}")
    return users.join(keys.select(join_key).distinct(), join_key, "left_semi").select(
        *users.columns
    )


def count_users(users: DataFrame) -> DataFrame:
    """Return one row with the total, active and inactive account counts."""
    return users.selectExpr(
        "count(*) AS total",
        "count_if(active) AS active_users",
        "count_if(active IS NOT TRUE) AS inactive_users",
    )


def user_profiles(tables: Tables, *extra: str) -> DataFrame:
    """Return each user's public fields, any `extra` columns of `users`, and a sorted `roles` array."""
    return with_role_names(select_public_fields(tables.users, *extra), tables)


def users_per_role(tables: Tables) -> DataFrame:
    """Return `(role, user_count, position)`, largest role first. Includes inactive members; empty roles have 0."""
    member_counts = tables.user_roles.groupBy("role_id").agg(
        count_distinct("user_id").alias("user_count")
    )
    roles_with_counts = (
        roles(tables).join(member_counts, "role_id", "left").fillna({"user_count": 0})
    )
    # Ranking collects only one row per role, regardless of the number of memberships.
    ranking = sort_array(collect_list(struct(-col("user_count"), "role", "user_count")))
    ranked_roles = roles_with_counts.agg(ranking.alias("ranking")).select(
        posexplode("ranking")
    )
    return ranked_roles.selectExpr("col.role", "col.user_count", "pos + 1 AS position")


def users_with_all_roles(tables: Tables, role_names: Collection[str]) -> DataFrame:
    """Return `(user_id, email, roles)` for users with every role in `role_names`; `roles` lists only those."""
    if isinstance(role_names, str) or not role_names:
        raise ValueError("give a list of at least one role name")
    required_roles = filter_by_name(tables.access_roles, role_names).selectExpr(
        "id AS role_id", "name"
    )
    matching_users = (
        tables.user_roles.join(required_roles, "role_id")
        .groupBy("user_id")
        .agg(collect_sorted_set("name").alias("roles"))
        .where(size("roles") == len(set(role_names)))
    )
    return accounts(tables, "email").join(matching_users, "user_id")


def is_recent_failure(as_of: datetime, days: int = FAILURE_LOOKBACK_DAYS) -> Column:
    """Return a predicate for failed attempts since midnight `days` days before `as_of`, with no upper bound."""
    return is_failure() & (col("ts") >= timestamp(midnight_before(as_of, days)))


def recent_failures(
    logs: DataFrame, as_of: datetime, days: int = FAILURE_LOOKBACK_DAYS
) -> DataFrame:
    """Return the log rows that satisfy `is_recent_failure`."""
    return logs.where(is_recent_failure(as_of, days))


def count_failures_by_day(logs: DataFrame) -> DataFrame:
    """Return `(day, failed_attempts)` for batch or streaming logs. Days without failures are omitted."""
    failures = logs.where(is_failure()).dropna(subset="ts")
    return count_by(failures, [day_of("ts").alias("day")], "failed_attempts")


def failed_logins_per_day(
    logs: DataFrame, as_of: datetime, days: int = FAILURE_LOOKBACK_DAYS
) -> DataFrame:
    """Apply `count_failures_by_day` to the recent failures."""
    return count_failures_by_day(recent_failures(logs, as_of, days))


def sort_report(report: DataFrame, sort_keys: Sequence[str]) -> DataFrame:
    """Sort a report by column names, where `-name` means descending. Nulls sort as the greatest value."""
    return report.orderBy(*_sort_order(sort_keys))


def get_login_history(
    logs: DataFrame, user_id: int, limit: int = LOGIN_HISTORY_LIMIT
) -> DataFrame:
    """Return a user's latest `limit` log rows, newest first. Null timestamps sort first."""
    return sort_report(logs.where(col("user_id") == user_id), ["-ts", "-id"]).limit(
        limit
    )


def get_login_histories(logs: DataFrame, limit: int = LOGIN_HISTORY_LIMIT) -> DataFrame:
    """Return the `get_login_history` rows for every user, with a 1-based `position`.

    To limit skew, a partial top-N runs before each user's rows are shuffled to one partition. Spark does this
    automatically up to `windowGroupLimitThreshold`; above that, it is done explicitly with salted groups.
    """

    def get_latest_per_group(df: DataFrame, *partition_keys: Column | str) -> DataFrame:
        window = Window.partitionBy(*partition_keys).orderBy(
            *_sort_order(["-ts", "-id"])
        )
        return df.withColumn("position", row_number().over(window)).where(
            col("position") <= limit
        )

    if limit < 1:
        raise ValueError("depth must be positive")
    user_logs = logs.where("user_id IS NOT NULL")
    conf = logs.sparkSession.conf
    if limit > int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        num_salts = int(conf.get("spark.sql.shuffle.partitions"))
        user_logs = get_latest_per_group(
            user_logs, "user_id", pmod(F.hash("id"), lit(num_salts))
        )
    return get_latest_per_group(user_logs, "user_id")


def _sort_order(sort_keys: Sequence[str]) -> list[Column]:
    return [
        desc_nulls_first(key[1:]) if key.startswith("-") else asc_nulls_last(key)
        for key in sort_keys
    ]
