"""Account imports from an external user directory, validated against the users table constraints."""

from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, explode, expr, isnull, when

from doorward.functions.text import truncate_to_limits, is_email, too_long
from doorward.operators.grants import roles
from doorward.operators.logins import accounts_by_email
from doorward.operators.rows import apply_defaults, assign_ids
from doorward.operators.updates import merge_users
from doorward.plans.groups import last_per_key
from doorward.plans.joins import lookup_join
from doorward.plans.lineage import materialize
from doorward.schema import ACCOUNT_IMPORTS, ACCOUNT_MAX_LENGTHS
from doorward.tables import Changes, Tables

_IMPORTED_COLUMNS = ("password_hash", "last_name", "first_name", "active", "updated_at")


def find_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that violate the users table constraints, with the first violation as `reason`."""
    return lines.withColumn("reason", _rejection_reason()).where("reason IS NOT NULL")


def decide_import(tables: Tables, lines: DataFrame) -> DataFrame:
    """Return `(line_id, outcome, user_id)` for each line. Retained lines get an existing or new `user_id`.

    Valid lines are deduplicated by email: the latest is retained and the rest are `superseded`. A retained line
    is `inserted` if the email is new, `updated` if it is newer than the existing account, otherwise `stale`.
    """
    valid_lines = lines.where(_rejection_reason().isNull()).select(
        "email", "updated_at", "line_id"
    )
    upsert_outcome = (
        when(isnull("user_id"), "inserted")
        .when(
            expr(
                "updated_at IS NOT NULL AND (stored_at IS NULL OR stored_at < updated_at)"
            ),
            "updated",
        )
        .otherwise("stale")
    )
    latest_lines = materialize(
        last_per_key(valid_lines, ["email"], ["updated_at", "line_id"])
        .join(accounts_by_email(tables, "updated_at AS stored_at"), "email", "left")
        .select("line_id", upsert_outcome.alias("verdict"), "user_id")
    )
    inserts = assign_ids(
        latest_lines.where("user_id IS NULL"),
        tables.last_id("users"),
        ["line_id"],
        "user_id",
    )
    return (
        lines.select("line_id", _rejection_reason().alias("fault"))
        .join(
            latest_lines.where("user_id IS NOT NULL").unionByName(inserts),
            "line_id",
            "left",
        )
        .selectExpr(
            "line_id", "coalesce(fault, verdict, 'superseded') AS outcome", "user_id"
        )
    )


def upsert_changes(
    tables: Tables, outcomes: DataFrame, lines: DataFrame, now: datetime
) -> Changes:
    """Build the users table upsert from saved import outcomes. New accounts use `now` as their creation time."""
    accepted_lines = (
        _get_accepted_lines(outcomes, lines)
        .withColumns(truncate_to_limits(ACCOUNT_MAX_LENGTHS))
        .withColumnRenamed("user_id", "id")
    )
    updates = accepted_lines.where("outcome = 'updated'").select(
        "id", *_IMPORTED_COLUMNS
    )
    inserts = accepted_lines.where("outcome = 'inserted'").select(
        "id", "email", *_IMPORTED_COLUMNS
    )
    return Changes(
        replaced={"users": merge_users(tables.users, updates)},
        appended={"users": apply_defaults(inserts, "users", now)},
    )


def import_changes(
    tables: Tables, outcomes: DataFrame, lines: DataFrame, now: datetime
) -> Changes:
    """Extend `upsert_changes` with a membership for each listed role that exists and is not yet assigned."""
    requested_roles = _get_accepted_lines(outcomes, lines).select(
        "user_id", explode(array_distinct("role_names")).alias("role")
    )
    role_ids_by_name = (
        roles(tables).groupBy("role").agg(F.min("role_id").alias("role_id"))
    )
    requested_memberships = lookup_join(
        requested_roles, role_ids_by_name, ["role"], "inner"
    ).select("user_id", "role_id")
    new_memberships = apply_defaults(
        requested_memberships.join(
            tables.user_roles, ["user_id", "role_id"], "left_anti"
        ),
        "user_roles",
        now,
    )
    user_changes = upsert_changes(tables, outcomes, lines, now)
    return Changes(
        replaced=user_changes.replaced,
        appended={**user_changes.appended, "user_roles": new_memberships},
    )


def _rejection_reason() -> Column:
    return (
        when(reduce(or_, map(isnull, ACCOUNT_IMPORTS.required)), "missing_field")
        .when(too_long(ACCOUNT_MAX_LENGTHS), "too_long")
        .when(~is_email("email"), "bad_email")
    )


def _get_accepted_lines(outcomes: DataFrame, lines: DataFrame) -> DataFrame:
    return lines.join(outcomes.where("outcome IN ('inserted', 'updated')"), "line_id")
