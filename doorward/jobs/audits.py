"""Jobs for entitlement audits and role design."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from doorward.analytics import entitlements, peers, role_design
from doorward.jobs.common import EXPORT_CLOCK, prepare_output_folder
from doorward.operators.authorization import authorize
from doorward.plans.joins import lookup_join
from doorward.sources.parquet import save_table
from doorward.sources.snapshots import Source, open_tables


def access_review(
    spark: SparkSession, source: Source, clock: datetime = EXPORT_CLOCK
) -> DataFrame:
    """Summarize each account's entitlements and whether it is privileged, dormant or under attack."""
    return entitlements.build_access_review(open_tables(spark, source), clock)


def permission_holders(
    spark: SparkSession, source: Source, clock: datetime = EXPORT_CLOCK
) -> DataFrame:
    """List the roles that grant each permission and count its total, active and signed-in holders."""
    return entitlements.summarize_permission_holders(open_tables(spark, source), clock)


def unused_permissions(spark: SparkSession, source: Source) -> DataFrame:
    """Find the permissions that each active user holds but has never used."""
    tables = open_tables(spark, source)
    return entitlements.find_unused_permissions(tables, tables.access_requests)


def duty_conflicts(
    spark: SparkSession,
    source: Source,
    making: str = "write",
    checking: str = "approve",
) -> DataFrame:
    """Audit separation of duties: find users who can both change and approve a resource, and whether they did both."""
    tables = open_tables(spark, source)
    return entitlements.find_duty_conflicts(
        tables, tables.access_requests, making, checking
    )


def redundant_role_assignments(spark: SparkSession, source: Source) -> DataFrame:
    """Find role assignments that can be removed individually without the user losing a permission."""
    return entitlements.find_redundant_role_assignments(open_tables(spark, source))


def role_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Find pairs of roles that share members or permissions, as candidates for merging."""
    return entitlements.compute_role_overlap(open_tables(spark, source))


def frequent_role_bundles(spark: SparkSession, source: Source) -> DataFrame:
    """Find sets of roles that are frequently assigned together, as candidates for combined roles."""
    return entitlements.find_frequent_role_bundles(open_tables(spark, source))


def access_decision_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up authorization decisions by day and resource, with daily subtotals and a grand total."""
    tables = open_tables(spark, source)
    return entitlements.roll_up_access_decisions(
        authorize(tables, tables.access_requests)
    )


def similar_usage_peers(spark: SparkSession, source: Source) -> DataFrame:
    """Find a peer with similar access requests for each user, as a baseline for reviewing their access."""
    tables = open_tables(spark, source)
    return peers.find_similar_usage_peers(tables.sessions, tables.access_requests)


def right_size_roles(spark: SparkSession, source: Source) -> DataFrame:
    """Recommend a small set of existing roles for each user that covers the permissions they used."""
    tables = open_tables(spark, source)
    return role_design.right_size_roles(tables, tables.access_requests)


def mine_new_roles(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    target_roles: int = 32,
) -> DataFrame:
    """Mine a small role catalog that covers all observed usage and write it to `catalog/` and `assignments/`.

    Returns one row per proposed assignment, with the role's permissions and the `needed` and `surplus` counts.
    """
    folder = prepare_output_folder(
        spark, output_dir, "mine_new_roles", source=source, target_roles=target_roles
    )
    tables = open_tables(spark, source)
    mined_roles = role_design.mine_roles(tables, tables.access_requests, target_roles)
    catalog = save_table(mined_roles.catalog, f"{folder}/catalog")
    assignments = save_table(mined_roles.assignments, f"{folder}/assignments")
    return lookup_join(assignments, catalog, ["role"], "inner").select(
        "user_id", "role", "permissions", "needed", "surplus"
    )
