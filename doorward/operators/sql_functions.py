"""Permission and token checks exposed as Spark SQL functions.

These are SQL UDFs, so Spark inlines each call and plans it as a join rather than a per-row lookup. They use
scalar subqueries because those are rewritten as outer joins, where adaptive query execution (AQE) can split a hot
key; `EXISTS` would not allow that. Each view is also joined on a hash of its key; see `plans.joins.lookup_join`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorward.operators.grants import (
    get_active_accounts,
    collect_roles_by_permission,
    collect_user_role_ids,
)
from doorward.plans.joins import lookup_join
from doorward.tables import Tables

_USER_HAS_PERMISSION_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION user_has_permission(
    asking_user BIGINT, wanted_resource STRING, wanted_action STRING
) RETURNS BOOLEAN
RETURN arrays_overlap(
    (SELECT first(held.role_ids) FROM doorward_usable_roles held
     WHERE held.user_id = asking_user AND held.key_hash = hash(asking_user)),
    (SELECT first(offered.granting) FROM doorward_granting_roles offered
     WHERE offered.resource = wanted_resource AND offered.action = wanted_action
        AND offered.key_hash = hash(wanted_resource, wanted_action))
) IS TRUE
"""

_IS_TOKEN_VALID_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION is_token_valid(presented STRING, as_of TIMESTAMP_NTZ) RETURNS BOOLEAN
RETURN (
    as_of < (SELECT max(usable.expires_at) FROM doorward_usable_tokens usable
             WHERE usable.token = presented AND usable.key_hash = hash(presented))
) IS TRUE
"""


def register_permission_check(tables: Tables) -> None:
    """Register `user_has_permission(user_id, resource, action)` over `tables`. A null argument returns false.

    The function checks whether the user's roles overlap with the roles that grant the permission.
    """
    user_roles_df = collect_user_role_ids(tables, tables.role_permissions).join(
        get_active_accounts(tables), "user_id", "left_semi"
    )
    _create_hashed_view("doorward_usable_roles", user_roles_df, "user_id")
    _create_hashed_view(
        "doorward_granting_roles",
        collect_roles_by_permission(tables),
        "resource",
        "action",
    )
    user_roles_df.sparkSession.sql(_USER_HAS_PERMISSION_SQL)


def register_token_check(tables: Tables) -> None:
    """Register `is_token_valid(token, as_of)` over `tables`. A null argument returns false."""
    active_sessions_df = lookup_join(
        tables.sessions.where("active"),
        get_active_accounts(tables),
        ["user_id"],
        "left_semi",
    )
    token_expiry_df = active_sessions_df.groupBy("token").agg(
        F.max("expires_at").alias("expires_at")
    )
    _create_hashed_view("doorward_usable_tokens", token_expiry_df, "token")
    active_sessions_df.sparkSession.sql(_IS_TOKEN_VALID_SQL)


def _create_hashed_view(view_name: str, df: DataFrame, *keys: str) -> None:
    df.withColumn("key_hash", F.hash(*keys)).createOrReplaceTempView(view_name)
