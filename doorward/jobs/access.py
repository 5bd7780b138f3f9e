"""Jobs that check tokens and permissions in bulk."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import call_function

from doorward.analytics.usage import get_requested_permissions
from doorward.functions.outcomes import with_outcome
from doorward.functions.times import timestamp
from doorward.jobs.common import EXPORT_CLOCK
from doorward.operators import authorization, grants, sql_functions
from doorward.plans.groups import count_by
from doorward.sources.snapshots import Source, open_tables


def authorize_requests(spark: SparkSession, source: Source) -> DataFrame:
    """Check whether each access request has a valid token and its caller holds the required permission."""
    tables = open_tables(spark, source)
    return authorization.authorize(tables, tables.access_requests).select(
        "request_id", "outcome", "status", "user_id"
    )


def resolve_sessions(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each API call's token to its session and user to build an audit trail."""
    tables = open_tables(spark, source)
    calls = tables.api_calls.select("request_id", "ts", "endpoint", "token").distinct()
    callers = grants.get_active_accounts(tables, "email", "last_name", "first_name")
    resolved = with_outcome(
        authorization.resolve_sessions(tables, calls, callers),
        authorization.coalesce_refusal("ok"),
    )
    return resolved.select("request_id", "endpoint", "outcome", "status", "caller.*")


def token_is_valid(
    spark: SparkSession, source: Source, clock: datetime = EXPORT_CLOCK
) -> DataFrame:
    """Return each token used in API calls, with its call count and whether it is valid at `clock`."""
    tables = open_tables(spark, source)
    request_tokens = tables.api_calls.select("request_id", "token").dropna().distinct()
    return authorization.with_token_validity(
        tables, count_by(request_tokens, ["token"], "calls"), clock
    )


def has_permission(spark: SparkSession, source: Source) -> DataFrame:
    """Check whether each user who called a protected account endpoint holds the required permission."""
    tables = open_tables(spark, source)
    requested = get_requested_permissions(
        tables.sessions,
        tables.api_calls.withColumns(authorization.endpoint_permission()),
    )
    return grants.has_permission(tables, requested)


def sql_permission_check(spark: SparkSession, source: Source) -> DataFrame:
    """Register the SQL function `user_has_permission` and apply it to every requested permission."""
    tables = open_tables(spark, source)
    sql_functions.register_permission_check(tables)
    requested = get_requested_permissions(tables.sessions, tables.access_requests)
    return requested.selectExpr(
        "*", "user_has_permission(user_id, resource, action) AS allowed"
    )


def sql_token_check(
    spark: SparkSession, source: Source, clock: datetime = EXPORT_CLOCK
) -> DataFrame:
    """Register the SQL function `is_token_valid` and apply it to every token in sessions or access requests."""
    tables = open_tables(spark, source)
    sql_functions.register_token_check(tables)
    tokens = (
        tables.sessions.select("token")
        .union(tables.access_requests.select("token"))
        .dropna()
        .distinct()
    )
    return tokens.withColumn(
        "valid", call_function("is_token_valid", "token", timestamp(clock))
    )
