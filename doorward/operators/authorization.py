"""Token validation and permission checks for DataFrames of requests.

A token is valid at a given time if it exactly matches a session that is not revoked, expires strictly
later, and belongs to an existing, active user (the caller). Tokens are not trimmed or normalized,
and the session's creation time is not checked. An empty token is treated as missing.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct, when

from doorward.functions.outcomes import with_outcome
from doorward.functions.text import is_missing
from doorward.functions.times import timestamp
from doorward.operators.grants import (
    accounts,
    get_active_accounts,
    get_users_with_permission,
    collect_user_role_ids,
    with_granted,
)
from doorward.plans.groups import last_per_key
from doorward.plans.joins import lookup_join
from doorward.tables import Tables

# The resource and action required by each restricted endpoint. Other endpoints require only a valid token.
ENDPOINT_PERMISSIONS = {
    "list_users": ("users", "read"),
    "get_user": ("users", "read"),
    "update_user": ("users", "write"),
    "delete_user": ("users", "delete"),
}


def endpoint_permission() -> dict[str, Column]:
    """Return the `resource` and `action` required by the row's `endpoint`; null if a valid token is enough."""
    endpoint = col("endpoint")
    return {
        column: coalesce(
            *(
                when(endpoint == name, permission[index])
                for name, permission in ENDPOINT_PERMISSIONS.items()
            )
        )
        for index, column in enumerate(("resource", "action"))
    }


def is_live(as_of: datetime) -> Column:
    """Return a predicate for sessions that are neither revoked nor expired at `as_of`."""
    return col("active") & (col("expires_at") > timestamp(as_of))


def live_sessions(sessions: DataFrame, as_of: datetime) -> DataFrame:
    """Return the sessions that satisfy `is_live`."""
    return sessions.where(is_live(as_of))


def filter_live_sessions(sessions: DataFrame, requests: DataFrame) -> DataFrame:
    """Return sessions still live at the earliest request. Most ended earlier and are filtered out at the scan."""
    return sessions.where(
        col("active") & (col("expires_at") > requests.agg(F.min("ts")).scalar())
    )


def classify_sessions(tables: Tables, as_of: datetime) -> DataFrame:
    """Classify live sessions as `usable`, `revivable` (account disabled) or `orphan` (account missing)."""
    sessions = live_sessions(tables.sessions, as_of).selectExpr(
        "id AS session_id", "user_id", "expires_at"
    )
    owners = accounts(tables, "email", "IF(active, 'usable', 'revivable') AS state")
    return lookup_join(sessions, owners, ["user_id"]).selectExpr(
        "session_id",
        "user_id",
        "email",
        "expires_at",
        "coalesce(state, 'orphan') AS state",
    )


def with_token_validity(
    tables: Tables, tokens: DataFrame, as_of: datetime
) -> DataFrame:
    """Add a non-null `valid` flag for each row's `token`."""
    usable_sessions = lookup_join(
        live_sessions(tables.sessions, as_of),
        get_active_accounts(tables),
        ["user_id"],
        "left_semi",
    )
    valid_tokens = usable_sessions.selectExpr("token", "true AS valid").distinct()
    return lookup_join(tokens, valid_tokens, ["token"]).select(
        *tokens.columns, col("valid").isNotNull().alias("valid")
    )


def resolve_sessions(
    tables: Tables, requests: DataFrame, callers: DataFrame | None = None
) -> DataFrame:
    """Resolve each request's `token` to a caller as of the request's `ts`.

    Adds `caller`, a struct of `expires_at`, `session_id` and the columns of `callers`, and `refusal`,
    which is `missing_token` or `invalid_token` if and only if `caller` is null.

    Args:
        callers: Eligible users, one row per `user_id`; defaults to active users. Include any caller
            columns needed downstream so that the requests are joined only once.
    """
    callers = get_active_accounts(tables) if callers is None else callers
    sessions = (
        filter_live_sessions(tables.sessions, requests)
        .where("token <> ''")
        .withColumnRenamed("id", "session_id")
    )
    caller_sessions = lookup_join(
        sessions.select("token", "expires_at", "session_id", "user_id"),
        callers,
        ["user_id"],
        "inner",
    )
    # Deduplicate by token, keeping the session that expires last.
    callers_by_token = last_per_key(
        caller_sessions, ["token"], ["expires_at", "session_id"]
    ).select(
        "token", struct("expires_at", "session_id", *callers.columns).alias("caller")
    )
    return (
        lookup_join(requests, callers_by_token, ["token"])
        .withColumn("caller", expr("IF(caller.expires_at > ts, caller, NULL)"))
        .withColumn("refusal", token_refusal_reason(col("caller").isNotNull()))
    )


def token_refusal_reason(is_valid: Column) -> Column:
    """Return the reason the row's `token` is refused, or null if it is present and valid."""
    return when(is_missing("token"), "missing_token").when(~is_valid, "invalid_token")


def coalesce_refusal(outcome: Column | str) -> Column:
    """Return the row's `refusal`, falling back to `outcome` if it is null."""
    return coalesce("refusal", lit(outcome))


def get_endpoint_calls(api_calls: DataFrame, endpoint: str, *columns: str) -> DataFrame:
    """Return the calls to `endpoint`, deduplicating repeated deliveries."""
    return (
        api_calls.where(col("endpoint") == endpoint)
        .select("request_id", "ts", "token", *columns)
        .distinct()
    )


def authorize_endpoint_calls(
    tables: Tables, api_calls: DataFrame, endpoint: str, *columns: str
) -> DataFrame:
    """Return the calls to `endpoint` with their `caller_id` and, if denied, a `refusal` reason."""
    callers = get_active_accounts(tables)
    if endpoint in ENDPOINT_PERMISSIONS:
        permitted_users = get_users_with_permission(
            tables, *ENDPOINT_PERMISSIONS[endpoint]
        ).withColumn("permitted", lit(True))
        callers = callers.join(permitted_users, "user_id", "left")
    else:
        callers = callers.withColumn("permitted", lit(True))
    return resolve_sessions(
        tables, get_endpoint_calls(api_calls, endpoint, *columns), callers
    ).select(
        "request_id",
        "ts",
        *columns,
        col("caller.user_id").alias("caller_id"),
        coalesce_refusal(when(col("caller.permitted").isNull(), "forbidden")).alias(
            "refusal"
        ),
    )


def authorize(tables: Tables, requests: DataFrame) -> DataFrame:
    """Evaluate each distinct access request. Requests with a null `resource` require only a valid token.

    The caller's role ids are intersected with the roles that grant the permission, which avoids
    building the much larger table of all user-permission pairs.
    """
    callers = get_active_accounts(tables).join(
        collect_user_role_ids(tables, tables.role_permissions), "user_id", "left"
    )
    distinct_requests = requests.select(
        "request_id", "ts", "token", "resource", "action"
    ).distinct()
    evaluated_requests = with_granted(
        resolve_sessions(tables, distinct_requests, callers), tables, "caller.role_ids"
    )
    outcome = coalesce_refusal(
        expr("IF(resource IS NULL OR granted, 'allowed', 'forbidden')")
    )
    return with_outcome(evaluated_requests, outcome).select(
        "request_id", "ts", "resource", "action", "outcome", "status", "caller.user_id"
    )
