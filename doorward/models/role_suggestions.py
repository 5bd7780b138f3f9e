"""Role recommendations based on role co-occurrence across users."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_remove,
    col,
    concat,
    explode,
    expr,
    struct,
)

from doorward.functions.arrays import coalesce_to_empty_array, collect_sorted_set
from doorward.operators.grants import accounts, get_named_memberships, roles
from doorward.operators.registration import DEFAULT_ROLE
from doorward.plans.groups import count_by, union_all
from doorward.plans.joins import lookup_join
from doorward.plans.lineage import materialize
from doorward.tables import Tables


def suggest_roles(
    user_roles: DataFrame, catalog: DataFrame, top_n: int = 3
) -> DataFrame:
    """Add `suggestions`, best first, to rows whose `held` column is a user's sorted role names.

    Candidates are scored by co-occurrence with the user's roles. Each user's contribution is normalized by their
    number of other roles, so users with nearly every role do not dominate. Any remaining slots are filled
    with the most popular roles in `catalog.role`. Identical role sets are scored only once.
    """
    role_sets = materialize(count_by(user_roles, ["held"], "users"))
    exploded_roles = role_sets.withColumn("role", explode("held"))
    all_roles = union_all([exploded_roles, catalog.selectExpr("role", "0 AS users")])
    popularity = all_roles.groupBy("role").agg(F.sum("users").alias("holders"))
    # Generate pairs per distinct role set, whose size is bounded by the catalog, to avoid pairing users.
    affinity = (
        exploded_roles.withColumn(
            "candidate", explode(array_remove("held", col("role")))
        )
        .groupBy("role", "candidate")
        .agg(expr("sum(users / (size(held) - 1)) AS votes"))
        .join(popularity, "role")
        .selectExpr(
            "role", "candidate", "CAST(votes / holders AS DECIMAL(12, 9)) AS affinity"
        )
    )
    ranked_candidates = (
        lookup_join(exploded_roles, affinity, ["role"], "inner")
        .where("NOT array_contains(held, candidate)")
        .groupBy("held", "candidate")
        .agg(F.sum("affinity").alias("score"))
        .groupBy("held")
        .agg(
            expr(
                "sort_array(collect_list(struct(-score, candidate))).candidate AS voted"
            )
        )
    )
    popular_roles = popularity.selectExpr(
        "sort_array(collect_list(struct(-holders, role))).role"
    ).scalar()
    suggestions = role_sets.join(ranked_candidates, "held", "left").select(
        "held",
        F.slice(
            array_except(
                concat(coalesce_to_empty_array("voted"), popular_roles), "held"
            ),
            1,
            top_n,
        ).alias("suggestions"),
    )
    return lookup_join(user_roles, suggestions, ["held"], "inner")


def backtest_suggestions(tables: Tables, top_n: int = 3) -> DataFrame:
    """Hold out the latest role of each multi-role user, train on the rest, and check whether it is suggested.

    The default role is excluded because it carries no signal.
    """
    is_non_default = col("role") != DEFAULT_ROLE
    roles_oldest_first = collect_sorted_set(struct("assigned_at", "role_id", "role"))[
        "role"
    ]
    user_roles = materialize(
        get_named_memberships(tables)
        .where(is_non_default)
        .groupBy("user_id")
        .agg(roles_oldest_first.alias("roles"))
        .join(accounts(tables), "user_id", "left_semi")
        .selectExpr(
            "user_id",
            "IF(size(roles) > 1, element_at(roles, -1), NULL) AS hidden_role",
            "sort_array(array_distinct(slice(roles, 1, greatest(size(roles) - 1, 1)))) AS held",
        )
    )
    predictions = suggest_roles(
        user_roles, roles(tables).where(is_non_default), top_n
    ).where("hidden_role IS NOT NULL")
    return predictions.selectExpr(
        "user_id",
        "hidden_role",
        "suggestions",
        "array_contains(suggestions, hidden_role) AS hit",
    )
