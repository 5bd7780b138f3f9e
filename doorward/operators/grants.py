"""Lookups for users' role memberships and permissions.

Per-user role and permission arrays are bounded by the catalog size. The catalog tables have no
broadcast hint: Spark broadcasts them automatically as long as their measured size allows it.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    inline,
    lit,
    sort_array,
    struct,
    transform,
)

from doorward.functions.arrays import coalesce_to_empty_array, collect_sorted_set
from doorward.plans.joins import lookup_join
from doorward.plans.sieve import sieve
from doorward.tables import Tables


def accounts(tables: Tables, *columns: str) -> DataFrame:
    """Select `user_id` and the given columns for every user."""
    return tables.users.selectExpr("id AS user_id", *columns)


def get_active_accounts(tables: Tables, *columns: str) -> DataFrame:
    """Select `user_id` and the given columns for active users. A null `active` counts as inactive."""
    return tables.users.where("active").selectExpr("id AS user_id", *columns)


def prefilter_by_users(tables: Tables, user_ids: DataFrame) -> Tables:
    """Prefilter accounts and memberships before a join on `user_ids.user_id`. Some non-matching rows may remain."""
    return tables.replacing(
        users=sieve(
            tables.users, user_ids.selectExpr("user_id AS id"), ["id"]
        ).candidates,
        user_roles=sieve(tables.user_roles, user_ids, ["user_id"]).candidates,
    )


def roles(tables: Tables) -> DataFrame:
    """Return `(role_id, role)` for every role."""
    return tables.access_roles.selectExpr("id AS role_id", "name AS role")


def permissions(tables: Tables) -> DataFrame:
    """Return `(permission_id, permission, resource, action, description)` for every permission."""
    return tables.permissions.withColumnsRenamed(
        {"id": "permission_id", "name": "permission"}
    )


def filter_by_name(catalog: DataFrame, names: Collection[str]) -> DataFrame:
    """Return the roles or permissions whose name exactly matches one of `names`."""
    return catalog.where(col("name").isin(*names))


def get_role_grants(tables: Tables) -> DataFrame:
    """Return the distinct `(role_id, permission_id)` pairs whose permission exists."""
    return tables.role_permissions.join(
        permissions(tables), "permission_id", "left_semi"
    ).distinct()


def get_memberships(tables: Tables, only: DataFrame | None = None) -> DataFrame:
    """Return `user_roles`, optionally filtered to the users in `only.user_id`."""
    if only is None:
        return tables.user_roles
    return tables.user_roles.join(
        only.select("user_id").distinct(), "user_id", "left_semi"
    )


def collect_user_role_ids(
    tables: Tables, role_filter: DataFrame, only: DataFrame | None = None
) -> DataFrame:
    """Return `(user_id, role_ids)`, sorted and limited to `role_filter.role_id`. Users with no match are omitted."""
    memberships = lookup_join(
        get_memberships(tables, only),
        role_filter.select("role_id"),
        ["role_id"],
        "left_semi",
    )
    return memberships.groupBy("user_id").agg(
        collect_sorted_set("role_id").alias("role_ids")
    )


def get_named_memberships(tables: Tables, only: DataFrame | None = None) -> DataFrame:
    """Return the rows of `get_memberships` whose role exists, adding its name as `role`."""
    return lookup_join(
        get_memberships(tables, only), roles(tables), ["role_id"], "inner"
    )


def with_role_names(
    users: DataFrame, tables: Tables, only: DataFrame | None = None
) -> DataFrame:
    """Add a sorted `roles` array to `users`, which must be unique on `user_id`."""
    role_names = (
        get_named_memberships(tables, only)
        .groupBy("user_id")
        .agg(collect_sorted_set("role").alias("roles"))
    )
    return users.join(role_names, "user_id", "left").withColumn(
        "roles", coalesce_to_empty_array("roles")
    )


def get_user_role_pairs(tables: Tables, how: str = "left") -> DataFrame:
    """Return `(user_id, email, role, assigned_at)`. A left join gives users without roles one row with a null role."""
    pairs = accounts(tables, "email").join(
        get_named_memberships(tables), "user_id", how
    )
    return pairs.select("user_id", "email", "role", "assigned_at")


def collect_user_permissions(
    tables: Tables, entry_expr: Column, only: DataFrame | None = None
) -> DataFrame:
    """Return `(user_id, held)`, the sorted distinct values of `entry_expr` over each user's granted `permissions`.

    Users are shuffled with only their role ids. Each role's permissions are joined afterwards, within
    the user's existing partition, so the fan-out to permissions is never shuffled.
    """
    grants = tables.role_permissions.join(permissions(tables), "permission_id")
    entries_by_role = grants.groupBy("role_id").agg(
        collect_set(entry_expr).alias("entries")
    )
    memberships = collect_user_role_ids(tables, get_role_grants(tables), only).select(
        "user_id", explode("role_ids").alias("role_id")
    )
    return (
        lookup_join(memberships, entries_by_role, ["role_id"])
        .groupBy("user_id")
        .agg(sort_array(array_distinct(flatten(collect_list("entries")))).alias("held"))
    )


def effective_permissions(tables: Tables, only: DataFrame | None = None) -> DataFrame:
    """Return one row per user and permission, optionally filtered to `only.user_id`. Includes inactive users."""
    permissions_by_user = collect_user_permissions(
        tables, struct("permission_id", "permission", "resource", "action"), only
    )
    account_permissions = accounts(tables, "email").join(permissions_by_user, "user_id")
    return account_permissions.select("user_id", "email", inline("held")).drop(
        "permission_id"
    )


def with_permission_details(
    users: DataFrame, tables: Tables, only: DataFrame | None = None
) -> DataFrame:
    """Add a `permissions` array sorted by resource, action and name. `users` must be unique on `user_id`."""
    permissions_by_user = collect_user_permissions(
        tables, struct("resource", "action", "permission", "description"), only
    )
    details = transform(
        "held",
        lambda entry: struct(
            entry.permission.alias("name"),
            entry.resource,
            entry.action,
            entry.description,
        ),
    )
    account_permissions = permissions_by_user.join(
        accounts(tables), "user_id", "left_semi"
    ).select("user_id", details.alias("permissions"))
    return users.join(account_permissions, "user_id", "left").withColumn(
        "permissions", coalesce_to_empty_array("permissions")
    )


def get_permission_details(tables: Tables, user_ids: DataFrame) -> DataFrame:
    """Return `(user_id, permissions)` for each distinct `user_id`. Unknown users get an empty array."""
    return with_permission_details(
        user_ids.select("user_id").distinct(), tables, only=user_ids
    )


def get_users_with_permission(tables: Tables, resource: str, action: str) -> DataFrame:
    """Return the distinct `user_id`s that have the given permission through any role."""
    matching_permissions = permissions(tables).where(
        (col("resource") == resource) & (col("action") == action)
    )
    matching_grants = tables.role_permissions.join(
        matching_permissions, "permission_id", "left_semi"
    )
    return (
        tables.user_roles.join(matching_grants, "role_id", "left_semi")
        .select("user_id")
        .distinct()
    )


def collect_roles_by_permission(tables: Tables) -> DataFrame:
    """Return `(resource, action, granting)` for each granted permission, with its role ids in `granting`."""
    grants = tables.role_permissions.join(permissions(tables), "permission_id")
    return grants.groupBy("resource", "action").agg(
        collect_set("role_id").alias("granting")
    )


def with_granted(checks: DataFrame, tables: Tables, role_ids_column: str) -> DataFrame:
    """Add `granted`, never null: whether a role in the list `role_ids` grants the row's resource and action."""
    roles_by_permission = collect_roles_by_permission(tables)
    is_granted = coalesce(arrays_overlap(role_ids_column, "granting"), lit(False))
    return (
        lookup_join(checks, roles_by_permission, ["resource", "action"])
        .withColumn("granted", is_granted)
        .drop("granting")
    )


def has_permission(tables: Tables, checks: DataFrame) -> DataFrame:
    """Add `allowed` to each `(user_id, resource, action)`: true if the user is active and has the permission."""
    active_user_roles = get_active_accounts(tables).join(
        collect_user_role_ids(tables, tables.role_permissions), "user_id"
    )
    evaluated_checks = with_granted(
        lookup_join(checks, active_user_roles, ["user_id"]), tables, "role_ids"
    )
    return evaluated_checks.select(*checks.columns, col("granted").alias("allowed"))
