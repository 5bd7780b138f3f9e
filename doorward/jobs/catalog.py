"""Jobs that modify the catalog of roles and permissions."""

from pyspark.sql import DataFrame, SparkSession

from doorward.jobs.common import prepare_output_folder
from doorward.operators.policy import (
    STANDARD_POLICY,
    Policy,
    compare_grants,
    install_policy,
    get_permission_deletion_impact,
    delete_catalog_entries,
    get_role_deletion_impact,
)
from doorward.sources.snapshots import Snapshot, Source


def install_access_policy(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Merge a policy into the catalog, publish the result and return all grants with the new ones flagged."""
    folder = prepare_output_folder(
        spark, output_dir, "install_access_policy", source=source, policy=policy
    )
    before = Snapshot.open(spark, source)
    after = before.publish(install_policy(before.tables, policy), folder)
    return compare_grants(before.tables, after.tables)


def retire_roles(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    condition: str = "startswith(name, 'legacy_')",
) -> DataFrame:
    """Delete roles matching a SQL `condition`, publish the tables and report the impact on each member."""
    folder = prepare_output_folder(
        spark, output_dir, "retire_roles", source=source, condition=condition
    )
    before = Snapshot.open(spark, source)
    before.publish(
        delete_catalog_entries(before.tables, "access_roles", condition), folder
    )
    return get_role_deletion_impact(before.tables, condition)


def retire_permissions(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    condition: str = "action = 'export'",
) -> DataFrame:
    """Delete permissions matching a SQL `condition`, publish the catalog and report the impact on each role."""
    folder = prepare_output_folder(
        spark, output_dir, "retire_permissions", source=source, condition=condition
    )
    before = Snapshot.open(spark, source)
    before.publish(
        delete_catalog_entries(before.tables, "permissions", condition), folder
    )
    return get_permission_deletion_impact(before.tables, condition)
