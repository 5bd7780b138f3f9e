"""Changes to the catalog of roles and permissions, and their impact on users."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    every,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from doorward.functions.arrays import coalesce_to_empty_array, collect_sorted_set
from doorward.operators.grants import (
    accounts,
    permissions,
    get_role_grants,
    collect_user_role_ids,
    roles,
)
from doorward.operators.rows import apply_defaults, cascade_delete
from doorward.sources.literals import create_literal_df
from doorward.tables import Changes, Tables

ALL_PERMISSIONS = "*"


@dataclass(frozen=True)
class Policy:
    """A set of roles, permissions and grants, identified by name.

    Attributes:
        roles: `(name, description)` of each role.
        permissions: `(name, resource, action, description)` of each permission.
        grants: Maps each role name to its permission names; `ALL_PERMISSIONS` is a wildcard.
    """

    roles: Sequence[tuple[str, str | None]]
    permissions: Sequence[tuple[str, str, str, str | None]]
    grants: Mapping[str, Sequence[str]]

    def __post_init__(self) -> None:
        unique_keys = {
            "role name": [role[0] for role in self.roles],
            "permission name": [permission[0] for permission in self.permissions],
            "resource and action": [
                tuple(permission[1:3]) for permission in self.permissions
            ],
        }
        for key_name, values in unique_keys.items():
            if len(set(values)) < len(values):
                raise ValueError(f"the policy repeats a {key_name}")


# Default roles, permissions and grants for a fresh installation of the service.
STANDARD_POLICY = Policy(
    roles=[
        ("admin", "Administrateur avec tous les droits"),
        ("moderator", "Modérateur de contenu"),
        ("user", "Utilisateur standard"),
    ],
    permissions=[
        ("read_users", "users", "read", "Lire les utilisateurs"),
        ("write_users", "users", "write", "Créer/modifier des utilisateurs"),
        ("delete_users", "users", "delete", "Supprimer des utilisateurs"),
        ("read_posts", "posts", "read", "Lire les posts"),
        ("write_posts", "posts", "write", "Créer/modifier des posts"),
        ("delete_posts", "posts", "delete", "Supprimer des posts"),
    ],
    grants={
        "admin": [ALL_PERMISSIONS],
        "moderator": ["read_users", "read_posts", "write_posts", "delete_posts"],
        "user": ["read_posts", "write_posts"],
    },
)


def seed_catalog(tables: Tables, policy: Policy = STANDARD_POLICY) -> Changes:
    """Add the policy's roles and permissions where neither the name nor the resource and action exist."""
    spark = tables.access_roles.sparkSession

    def build_missing_rows(
        table_name: str, entries: Sequence[tuple], columns_ddl: str
    ) -> DataFrame:
        rows_with_ids = [
            (new_id, *entry)
            for new_id, entry in enumerate(entries, tables.last_id(table_name) + 1)
        ]
        candidates = create_literal_df(
            spark, rows_with_ids, f"id bigint, name string, {columns_ddl}"
        )
        return apply_defaults(
            candidates.join(tables[table_name], "name", "left_anti"),
            table_name,
            lit(None),
        )

    new_roles = build_missing_rows("access_roles", policy.roles, "description string")
    new_permissions = build_missing_rows(
        "permissions",
        policy.permissions,
        "resource string, action string, description string",
    ).join(tables.permissions, ["resource", "action"], "left_anti")
    return Changes(appended={"access_roles": new_roles, "permissions": new_permissions})


def resolve_grants(tables: Tables, grants: Mapping[str, Sequence[str]]) -> DataFrame:
    """Resolve named grants to distinct `(role_id, permission_id)` pairs. Unknown names are ignored."""
    pairs = [(role, name) for role, names in grants.items() for name in names]
    requested_grants = create_literal_df(
        tables.access_roles.sparkSession, pairs, "role string, wanted string"
    )
    # Each permission matches both its own name and the wildcard.
    permission_lookup = permissions(tables).select(
        "permission_id",
        explode(array("permission", lit(ALL_PERMISSIONS))).alias("wanted"),
    )
    return (
        requested_grants.join(roles(tables), "role")
        .join(permission_lookup, "wanted")
        .select("role_id", "permission_id")
        .distinct()
    )


def install_policy(tables: Tables, policy: Policy = STANDARD_POLICY) -> Changes:
    """Merge a policy into the catalog idempotently, preserving existing grants."""
    catalog_changes = seed_catalog(tables, policy)
    resolved_grants = resolve_grants(tables.apply(catalog_changes), policy.grants)
    new_grants = resolved_grants.join(
        tables.role_permissions, ["role_id", "permission_id"], "left_anti"
    )
    return Changes(
        appended={**catalog_changes.appended, "role_permissions": new_grants}
    )


def compare_grants(before: Tables, after: Tables) -> DataFrame:
    """List every grant in `after` by name, setting `is_new` for those missing from `before`."""
    existing_grants = before.role_permissions.distinct().withColumn("stored", lit(True))
    return (
        after.role_permissions.distinct()
        .join(existing_grants, ["role_id", "permission_id"], "left")
        .join(roles(after), "role_id")
        .join(permissions(after), "permission_id")
        .selectExpr(
            "role", "permission", "resource", "action", "stored IS NULL AS is_new"
        )
    )


def delete_catalog_entries(
    tables: Tables, table_name: str, condition: Column | str
) -> Changes:
    """Cascade-delete the rows of `access_roles` or `permissions` that match `condition`."""
    return cascade_delete(tables, table_name, tables[table_name].where(condition))


def get_role_deletion_impact(tables: Tables, condition: Column | str) -> DataFrame:
    """Report role counts and lost permissions per affected user if the roles matching `condition` were deleted."""
    roles_to_delete = tables.access_roles.where(condition).selectExpr(
        "id AS role_id", "true AS retired"
    )
    affected_users = (
        tables.user_roles.join(roles_to_delete, "role_id", "left")
        .groupBy("user_id")
        .agg(
            count("retired").alias("roles_removed"),
            count_if(isnull("retired")).alias("roles_left"),
        )
        .where("roles_removed > 0")
        .join(accounts(tables), "user_id")
    )
    grants = get_role_grants(tables)
    lost_permissions = (
        collect_user_role_ids(tables, grants)
        .join(affected_users, "user_id")
        .select("user_id", explode("role_ids").alias("role_id"))
        .join(roles_to_delete, "role_id", "left")
        .join(grants, "role_id")
        .groupBy("user_id", "permission_id")
        .agg(every(isnotnull("retired")).alias("lost"))
        .where("lost")
        .join(permissions(tables), "permission_id")
        .groupBy("user_id")
        .agg(collect_sorted_set("permission").alias("permissions_lost"))
    )
    return affected_users.join(lost_permissions, "user_id", "left").select(
        *affected_users.columns, coalesce_to_empty_array("permissions_lost")
    )


def get_permission_deletion_impact(
    tables: Tables, condition: Column | str
) -> DataFrame:
    """Report lost grants and affected user counts per role if the permissions matching `condition` were deleted."""
    flagged_permissions = tables.permissions.select(
        col("id").alias("permission_id"),
        when(
            expr(condition) if isinstance(condition, str) else condition, col("name")
        ).alias("retired"),
    )
    impact_by_role = (
        tables.role_permissions.distinct()
        .join(flagged_permissions, "permission_id")
        .groupBy("role_id")
        .agg(
            collect_sorted_set("retired").alias("permissions_removed"),
            count_if(isnull("retired")).alias("grants_left"),
        )
    )
    affected_grants = tables.role_permissions.join(
        flagged_permissions.dropna(), "permission_id", "left_semi"
    )
    affected_memberships = tables.user_roles.join(
        affected_grants, "role_id", "left_semi"
    ).join(accounts(tables), "user_id", "left_semi")
    return (
        roles(tables)
        .join(impact_by_role, "role_id", "left")
        .join(
            affected_memberships.groupBy("role_id").agg(
                count_distinct("user_id").alias("users_affected")
            ),
            "role_id",
            "left",
        )
        .select(
            "role",
            coalesce_to_empty_array("permissions_removed"),
            "grants_left",
            "users_affected",
        )
        .fillna(0)
    )
