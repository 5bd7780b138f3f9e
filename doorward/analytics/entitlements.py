"""Entitlement audits: which permissions users have, and which of them they need.

Many users have identical roles. Results that depend only on roles are computed
once per distinct role set rather than once per user.
"""

from datetime import datetime, timedelta
from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    least,
    size,
    sort_array,
    struct,
    when,
)

from doorward.analytics.usage import compute_permission_usage
from doorward.functions.arrays import coalesce_to_empty_array, collect_sorted_set
from doorward.functions.log_events import is_login
from doorward.functions.times import day_of, timestamp
from doorward.operators.authorization import live_sessions
from doorward.operators.grants import (
    accounts,
    collect_user_permissions,
    permissions,
    get_role_grants,
    collect_user_role_ids,
    roles,
    with_role_names,
)
from doorward.operators.reports import is_recent_failure
from doorward.plans.groups import count_by, union_all
from doorward.plans.joins import lookup_join
from doorward.plans.lineage import materialize
from doorward.sources.literals import create_literal_df
from doorward.tables import Tables

DORMANT_AFTER = timedelta(days=30)


def build_access_review(
    tables: Tables, as_of: datetime, dormant_after: timedelta = DORMANT_AFTER
) -> DataFrame:
    """Return one row per account summarizing its permissions and recent activity.

    An account is `privileged` if it can modify or delete users, and `dormant` if it is active but
    was neither created nor logged into within `dormant_after`.
    """
    can_modify_users = expr(
        "resource = 'users' AND action IN ('write', 'delete')"
    ).alias("over_users")
    permission_stats = collect_user_permissions(
        tables, struct("permission_id", can_modify_users)
    ).selectExpr(
        "user_id",
        "bigint(size(held)) AS permission_count",
        "array_contains(held.over_users, true) AS privileged",
    )
    is_past_login = is_login() & (col("ts") <= timestamp(as_of))
    login_stats = (
        tables.login_logs.where(is_past_login | is_recent_failure(as_of))
        .groupBy("user_id")
        .agg(
            expr("max(IF(success, ts, NULL)) AS last_login"),
            expr("count_if(NOT success) AS recent_failures"),
        )
    )
    session_counts = count_by(
        live_sessions(tables.sessions, as_of), ["user_id"], "live_sessions"
    )
    has_recent_activity = greatest("last_login", "created_at") >= timestamp(
        as_of - dormant_after
    )
    return (
        accounts(tables, "email", "active", "created_at")
        .join(permission_stats, "user_id", "left")
        .join(login_stats, "user_id", "left")
        .join(session_counts, "user_id", "left")
        .withColumn(
            "dormant",
            col("active").eqNullSafe(True) & ~has_recent_activity.eqNullSafe(True),
        )
        .fillna(
            {
                "permission_count": 0,
                "privileged": False,
                "live_sessions": 0,
                "recent_failures": 0,
            }
        )
        .select(
            "user_id",
            "email",
            "active",
            "permission_count",
            "privileged",
            "last_login",
            "dormant",
            "live_sessions",
            "recent_failures",
        )
    )


def summarize_permission_holders(tables: Tables, as_of: datetime) -> DataFrame:
    """List the roles granting each permission and count its holders: total, active, and logged in at `as_of`."""
    grants = get_role_grants(tables)
    online_users = (
        live_sessions(tables.sessions, as_of)
        .selectExpr("user_id", "true AS online")
        .distinct()
    )
    count_conditions = {
        "holders": "true",
        "active_holders": "active",
        "online_holders": "active AND online",
    }
    role_set_counts = (
        accounts(tables, "active")
        .join(collect_user_role_ids(tables, grants), "user_id")
        .join(online_users, "user_id", "left")
        .groupBy("role_ids")
        .agg(
            *(
                count_if(expr(condition)).alias(name)
                for name, condition in count_conditions.items()
            )
        )
    )
    holder_counts = (
        role_set_counts.withColumn("role_id", explode("role_ids"))
        .join(grants, "role_id")
        .drop("role_id")
        .distinct()
        .groupBy("permission_id")
        .agg(*(F.sum(name).alias(name) for name in count_conditions))
    )
    granting_roles = (
        grants.join(roles(tables), "role_id")
        .groupBy("permission_id")
        .agg(collect_sorted_set("role").alias("roles"))
    )
    return (
        permissions(tables)
        .join(granting_roles, "permission_id", "left")
        .join(holder_counts, "permission_id", "left")
        .select(
            "permission",
            "resource",
            "action",
            coalesce_to_empty_array("roles"),
            *count_conditions
        )
        .fillna(0)
    )


def find_unused_permissions(tables: Tables, requests: DataFrame) -> DataFrame:
    """For each active user with permissions, count those granted and used, and list those never used."""
    return compute_permission_usage(tables, requests).selectExpr(
        "user_id",
        "bigint(size(held)) AS held",
        "bigint(size(used)) AS used",
        "sort_array(filter(held, p -> NOT array_contains(used.permission_id, p.permission_id)).permission) AS unused",
        "array_max(used.last_used) AS last_used",
    )


def find_duty_conflicts(
    tables: Tables,
    requests: DataFrame,
    maker_action: str = "write",
    checker_action: str = "approve",
) -> DataFrame:
    """Find segregation-of-duties conflicts: active users with both maker and checker permissions on a resource.

    Includes when each action was last performed. A conflict is `exercised` if the user performed both.
    """
    duty_tables = tables.replacing(
        permissions=tables.permissions.where(
            col("action").isin(maker_action, checker_action)
        )
    )
    user_permissions = compute_permission_usage(duty_tables, requests).withColumn(
        "permission_id", explode("held.permission_id")
    )
    last_used = expr("try_element_at(map_from_entries(used), permission_id)")
    return (
        lookup_join(
            user_permissions, permissions(duty_tables), ["permission_id"], "inner"
        )
        .groupBy("user_id", "resource")
        .agg(
            expr("min(action) <> max(action) AS holds_both"),
            F.max(when(col("action") == maker_action, last_used)).alias("last_made"),
            F.max(when(col("action") == checker_action, last_used)).alias(
                "last_checked"
            ),
        )
        .where("holds_both")
        .drop("holds_both")
        .withColumn("exercised", isnotnull("last_made") & isnotnull("last_checked"))
    )


def build_role_catalog(tables: Tables) -> DataFrame:
    """Return `(role_id, role, grants)` per role, where `grants` holds the sorted ids of its existing permissions."""
    grants = (
        get_role_grants(tables)
        .groupBy("role_id")
        .agg(collect_sorted_set("permission_id").alias("grants"))
    )
    return (
        roles(tables)
        .join(grants, "role_id", "left")
        .select("role_id", "role", coalesce_to_empty_array("grants"))
    )


def find_redundant_role_assignments(tables: Tables) -> DataFrame:
    """Find role assignments whose permissions are all granted by the user's other roles, listed in `covered_by`.

    Assignments are evaluated independently: two roles with identical grants are both reported, although only
    one can safely be removed.
    """
    user_roles = accounts(tables).join(
        collect_user_role_ids(tables, roles(tables)), "user_id"
    )
    role_sets = (
        user_roles.select("role_ids")
        .distinct()
        .withColumn("role_id", explode("role_ids"))
        .join(build_role_catalog(tables), "role_id")
        .groupBy("role_ids")
        .agg(
            sort_array(collect_list(struct("role", "role_id", "grants"))).alias("held")
        )
    )
    redundant_roles = (
        role_sets.select("role_ids", "held", inline("held"))
        .withColumn(
            "others",
            expr(
                "filter(held, o -> o.role_id <> role_id AND arrays_overlap(o.grants, grants))"
            ),
        )
        .where("size(array_except(grants, flatten(others.grants))) = 0")
        .selectExpr(
            "role_ids",
            "role",
            "bigint(size(grants)) AS permission_count",
            "others.role AS covered_by",
        )
    )
    return lookup_join(user_roles, redundant_roles, ["role_ids"], "inner").drop(
        "role_ids"
    )


def compute_role_overlap(tables: Tables) -> DataFrame:
    """Return each pair of roles that share a user or permission, and how their permission sets relate."""
    grants = get_role_grants(tables).join(roles(tables), "role_id", "left_semi")
    roles_per_permission = grants.groupBy("permission_id").agg(
        collect_sorted_set("role_id").alias("role_ids")
    )
    role_set_counts = union_all(
        [
            count_by(
                collect_user_role_ids(tables, roles(tables)), ["role_ids"], "users"
            ),
            count_by(roles_per_permission, ["role_ids"], "permissions"),
        ]
    )
    # Generate pairs per distinct role set, whose size is bounded by the role catalog, rather than across users.
    # Pairing a role with itself yields its own totals.
    pair_counts = materialize(
        role_set_counts.selectExpr("*", "posexplode(role_ids) AS (place, one)")
        .selectExpr(
            "users",
            "permissions",
            "one",
            "explode(slice(role_ids, place + 1, size(role_ids))) AS other",
        )
        .groupBy("one", "other")
        .agg(
            F.sum("users").alias("shared_users"),
            F.sum("permissions").alias("shared_permissions"),
        )
        .fillna(0)
    )
    role_totals = (
        pair_counts.where("one = other")
        .selectExpr(
            "one AS role_id",
            "shared_users AS users",
            "shared_permissions AS permissions",
        )
        .join(roles(tables), "role_id")
        .select("role_id", struct("role", "users", "permissions"))
    )
    relation_expr = """CASE
        WHEN shared_permissions = 0 THEN 'disjoint'
        WHEN shared_permissions = a.permissions AND shared_permissions = b.permissions THEN 'equal'
        WHEN shared_permissions = a.permissions THEN 'a_within_b'
        WHEN shared_permissions = b.permissions THEN 'b_within_a'
        ELSE 'overlap' END AS relation"""
    return (
        pair_counts.where("one <> other")
        .join(role_totals.toDF("one", "one_role"), "one")
        .join(role_totals.toDF("other", "other_role"), "other")
        .withColumns(
            {
                "a": least("one_role", "other_role"),
                "b": greatest("one_role", "other_role"),
            }
        )
        .selectExpr(
            "a.role AS role_a",
            "b.role AS role_b",
            "shared_users",
            "shared_permissions",
            "shared_users / greatest(a.users + b.users - shared_users, 1) AS user_jaccard",
            relation_expr,
        )
    )


def find_frequent_role_bundles(
    tables: Tables, min_support: Fraction = Fraction(1, 200), min_users: int = 3
) -> DataFrame:
    """Find sets of two or more roles assigned together to at least `min_users` and `min_support` of all users."""
    total_users = tables.users.count()
    min_count = max(min_users, ceil(total_users * min_support))
    role_sets = (
        with_role_names(accounts(tables), tables)
        .where("size(roles) > 1")
        .select("roles")
    )
    baskets = materialize(role_sets)
    # FP-growth converts fractional support to a count by rounding up; subtracting 0.5 keeps that count exact.
    fp_growth = FPGrowth(
        itemsCol="roles", minSupport=(min_count - 0.5) / max(baskets.count(), min_count)
    )
    bundles = fp_growth.fit(baskets).freqItemsets.where(
        (size("items") > 1) & (col("freq") >= min_count)
    )
    return bundles.select(
        array_join(sort_array("items"), "|").alias("bundle"),
        size("items").alias("size"),
        col("freq").alias("user_count"),
        (col("freq") / total_users).alias("support"),
    )


def roll_up_access_decisions(decisions: DataFrame) -> DataFrame:
    """Count `authorize` decisions per day and resource, per day, and overall. `level` identifies the grain."""
    count_conditions = {
        "allowed": "outcome = 'allowed'",
        "forbidden": "outcome = 'forbidden'",
        "unauthenticated": "status = 401",
    }
    base_counts = decisions.groupBy(
        day_of("ts").alias("day"),
        "resource",
        expr("IF(outcome = 'forbidden', user_id, NULL)").alias("denied_user"),
    ).agg(
        *(
            count_if(expr(condition)).alias(name)
            for name, condition in count_conditions.items()
        )
    )
    level_counts = base_counts.selectExpr(
        "*", "explode(array('resource', 'day', 'total')) AS level"
    ).withColumns(
        {
            "day": expr("IF(level <> 'total', day, NULL)"),
            "resource": expr("IF(level = 'resource', resource, NULL)"),
        }
    )
    # Unlike `rollup`, this reports a grand total even when there were no requests.
    total_placeholder = create_literal_df(
        decisions.sparkSession, [("total",)], "level string"
    )
    return (
        union_all([level_counts, total_placeholder])
        .groupBy("level", "day", "resource")
        .agg(
            *(F.sum(name).alias(name) for name in count_conditions),
            count_distinct("denied_user").alias("denied_users")
        )
        .fillna(0)
    )
