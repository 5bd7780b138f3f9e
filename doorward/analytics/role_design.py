"""Role right-sizing and role mining. A user's required permissions are those they both hold and have used."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_except,
    array_intersect,
    array_min,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    get,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
)

from doorward.analytics.entitlements import build_role_catalog
from doorward.analytics.usage import compute_permission_usage
from doorward.functions.arrays import collect_sorted_set
from doorward.operators.grants import permissions
from doorward.plans.groups import count_by, first_per_key, repartition_for_compute
from doorward.plans.joins import lookup_join
from doorward.plans.lineage import materialize
from doorward.tables import Tables


class MinedRoles(NamedTuple):
    """A proposed catalog, `(role, permissions)`, and its assignments, `(user_id, role, needed, surplus)`."""

    catalog: DataFrame
    assignments: DataFrame


def get_required_permissions(tables: Tables, requests: DataFrame) -> DataFrame:
    """Return `(user_id, needs)` with the sorted required permission ids of each active user who has any."""
    required = compute_permission_usage(tables, requests).selectExpr(
        "user_id", "used.permission_id AS needs"
    )
    return materialize(required).where("size(needs) > 0")


def right_size_roles(tables: Tables, requests: DataFrame) -> DataFrame:
    """Cover each user's required permissions with existing roles by greedy set cover, one row per `step`.

    Each step picks the role with the highest fraction of permissions that are required and still uncovered.
    Ties go to the role that covers more, then to the first by name. Each distinct permission set is solved once.
    """
    required = get_required_permissions(tables, requests)
    role_grants = build_role_catalog(tables).selectExpr(
        "role_id", "role", "size(grants) AS size", "explode(grants) AS need"
    )
    candidates = (
        required.select("needs")
        .distinct()
        .withColumn("need", explode("needs"))
        .join(role_grants, "need")
        .groupBy("needs", "role_id", "role", "size")
        .agg(collect_sorted_set("need").alias("covers"))
        .groupBy("needs")
        .agg(collect_list(struct("role", "size", "covers")).alias("options"))
    )
    empty_selection = array().cast(
        "array<struct<role: string, newly_covered: bigint, surplus: bigint>>"
    )
    initial_state = struct(col("needs").alias("open"), empty_selection.alias("chosen"))
    # Each selected role covers at least one required permission, so one iteration per permission is enough.
    selected_roles = aggregate(
        "needs",
        initial_state,
        lambda state, _: _choose_next_role(state),
        lambda state: state.chosen,
    )
    steps = repartition_for_compute(candidates).select(
        "needs", posexplode(selected_roles)
    )
    return lookup_join(required, steps, ["needs"], "inner").selectExpr(
        "user_id", "pos + 1 AS step", "col.*"
    )


def mine_roles(
    tables: Tables, requests: DataFrame, target_roles: int = 32
) -> MinedRoles:
    """Mine a catalog of about `target_roles` roles that covers all required permissions with few surplus grants.

    Uses agglomerative clustering: each required permission starts as its own role, and users are assigned every
    role containing a permission they require. Roles are merged pairwise, starting with the pairs that add the fewest
    surplus grants. Roles with no members in common are never merged, so more than `target_roles` may remain.
    """
    required = get_required_permissions(tables, requests)
    demand = materialize(count_by(required, ["needs"], "users")).withColumn(
        "permission_id", explode("needs")
    )
    role_mapping = materialize(
        demand.selectExpr(
            "permission_id", "permission_id AS role_id", "1 AS size"
        ).distinct()
    )
    excess_roles = role_mapping.count() - target_roles
    while excess_roles > 0:
        merges = materialize(_find_best_merges(demand, role_mapping, excess_roles))
        if not (merge_count := merges.count() // 2):
            break
        role_mapping = materialize(
            role_mapping.join(merges, "role_id", "left").selectExpr(
                "permission_id",
                "coalesce(kept, role_id) AS role_id",
                "coalesce(grown, size) AS size",
            )
        )
        excess_roles -= merge_count

    catalog = materialize(
        role_mapping.join(permissions(tables), "permission_id")
        .groupBy("role_id")
        .agg(
            collect_sorted_set("resource").alias("resources"),
            sort_array(collect_list("permission")).alias("permissions"),
        )
        .selectExpr(
            "role_id",
            "concat(array_join(resources, '+'), '#', role_id) AS role",
            "permissions",
        )
    )
    required_grants = required.select(
        "user_id", explode("needs").alias("permission_id")
    ).join(role_mapping, "permission_id")
    assignments = lookup_join(
        count_by(required_grants, ["user_id", "role_id"], "needed"),
        catalog,
        ["role_id"],
        "inner",
    )
    return MinedRoles(
        catalog.drop("role_id"),
        assignments.selectExpr(
            "user_id", "role", "needed", "size(permissions) - needed AS surplus"
        ),
    )


def _choose_next_role(state: Column) -> Column:
    def sort_key(candidate: Column) -> Column:
        gain = size(array_intersect(candidate.covers, state.open))
        return struct(
            -gain / candidate["size"],
            -gain,
            candidate.alias("option"),
            gain.alias("gain"),
        )

    def add_role(best: Column) -> Column:
        candidate = best.option
        selected_role = struct(
            candidate.role,
            best.gain.cast("bigint").alias("newly_covered"),
            (candidate["size"] - size(candidate.covers))
            .cast("bigint")
            .alias("surplus"),
        )
        return struct(
            array_except(state.open, candidate.covers).alias("open"),
            array_append(state.chosen, selected_role).alias("chosen"),
        )

    candidates = F.filter(
        "options", lambda candidate: arrays_overlap(candidate.covers, state.open)
    )
    best = array_compact(array(array_min(transform(candidates, sort_key))))
    return coalesce(get(transform(best, add_role), 0), state)


def _find_best_merges(
    demand: DataFrame, role_mapping: DataFrame, excess_roles: int
) -> DataFrame:
    """Return `(role_id, kept, grown)` for both roles in each pair of mutual nearest neighbors by merge cost.

    The lowest-cost candidates could account for all `excess_roles`, so costlier pairs are deferred to a later pass.
    """
    role_sets = (
        demand.join(role_mapping, "permission_id")
        .groupBy("needs", "users")
        .agg(collect_set(struct("role_id", "size")).alias("roles"))
    )
    # Generate pairs within each distinct permission set, whose size is bounded by the catalog, never across users.
    cooccurrences = (
        role_sets.withColumn("a", explode("roles"))
        .withColumn("b", explode("roles"))
        .groupBy("a", "b")
        .agg(F.sum("users").alias("shared"))
    )
    # A role's largest overlap is with itself, so the maximum equals its member count.
    only_a, only_b = (
        F.max("shared").over(Window.partitionBy(role)) - col("shared") for role in "ab"
    )
    pairs = cooccurrences.withColumn(
        "surplus", col("a.size") * only_b + col("b.size") * only_a
    ).where("a <> b")
    candidates = pairs.selectExpr(
        "a.role_id",
        "surplus",
        "xxhash64(least(a, b), greatest(a, b)) AS pair",
        "least(a.role_id, b.role_id) AS kept",
        "a.size + b.size AS grown",
    )
    best_per_role = (
        first_per_key(candidates, ["role_id"], ["surplus", "pair"])
        .orderBy("surplus", "pair")
        .limit(excess_roles + 1)
    )
    return best_per_role.withColumn(
        "sides", count("*").over(Window.partitionBy("pair"))
    ).where("sides = 2")
