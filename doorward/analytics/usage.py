"""Attribute access requests to users and compute permission usage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, struct

from doorward.functions.arrays import coalesce_to_empty_array, collect_sorted_set
from doorward.operators.authorization import filter_live_sessions
from doorward.operators.grants import (
    get_active_accounts,
    collect_user_permissions,
    permissions,
)
from doorward.plans.joins import lookup_join
from doorward.tables import Tables


def with_token_owner(sessions: DataFrame, requests: DataFrame) -> DataFrame:
    """Inner join requests to sessions on `token` to add `user_id`, regardless of session state or expiry."""
    return lookup_join(
        requests, sessions.select("token", "user_id").distinct(), ["token"], "inner"
    )


def get_requested_permissions(sessions: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each distinct `(user_id, resource, action)` requested, whether allowed or denied."""
    distinct_requests = (
        requests.select("token", "resource", "action").dropna().distinct()
    )
    return (
        with_token_owner(sessions, distinct_requests)
        .select("user_id", "resource", "action")
        .distinct()
    )


def compute_permission_usage(tables: Tables, requests: DataFrame) -> DataFrame:
    """Return each active user's permissions and the subset they requested with a live session.

    `held` is a sorted array of `(permission_id, permission)` and `used` is a sorted array of
    `(permission_id, last_used)`. Users without permissions are omitted.
    """
    sessions = filter_live_sessions(tables.sessions, requests)
    token_expiries = sessions.groupBy("token", "user_id").agg(
        F.max("expires_at").alias("expires_at")
    )
    latest_requests = (
        lookup_join(
            requests.select("token", "ts", "resource", "action").dropna(),
            token_expiries,
            ["token"],
            "inner",
        )
        .where("expires_at > ts")
        .groupBy("user_id", "resource", "action")
        .agg(F.max("ts").alias("last_used"))
    )
    requested_permissions = (
        lookup_join(
            latest_requests, permissions(tables), ["resource", "action"], "inner"
        )
        .groupBy("user_id")
        .agg(collect_sorted_set(struct("permission_id", "last_used")).alias("asked"))
    )
    used = F.filter(
        coalesce_to_empty_array("asked"),
        lambda request: array_contains("held.permission_id", request.permission_id),
    )
    return (
        get_active_accounts(tables)
        .join(
            collect_user_permissions(tables, struct("permission_id", "permission")),
            "user_id",
        )
        .join(requested_permissions, "user_id", "left")
        .select("user_id", "held", used.alias("used"))
    )
