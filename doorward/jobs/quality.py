"""Data quality jobs for the stored tables and any pending import."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from doorward.jobs.common import prepare_output_folder
from doorward.operators import constraints
from doorward.plans.concurrency import run_concurrently
from doorward.plans.groups import union_all
from doorward.schema import TableSpec
from doorward.sources.parquet import compute_or_load_table, save_table
from doorward.sources.snapshots import Source, open_tables


def check_not_null(spark: SparkSession, source: Source) -> DataFrame:
    """Find null values in required columns."""
    return constraints.check_not_null(open_tables(spark, source))


def check_lengths(spark: SparkSession, source: Source) -> DataFrame:
    """Find strings that exceed their column's character limit."""
    return constraints.check_lengths(open_tables(spark, source))


def check_email_format(spark: SparkSession, source: Source) -> DataFrame:
    """Find malformed emails."""
    return constraints.check_email_format(open_tables(spark, source))


def check_unique_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate values in primary and unique keys."""
    return constraints.check_unique_keys(open_tables(spark, source))


def check_references(spark: SparkSession, source: Source) -> DataFrame:
    """Find orphaned rows whose foreign key has no matching parent row."""
    return constraints.check_references(open_tables(spark, source))


def constraint_report(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Run all constraint checks and return one summary row per table.

    Invalid rows are written to `quarantine/TABLE/`, and one record per row and violated rule to `violations/`.
    """
    folder = prepare_output_folder(
        spark, output_dir, "constraint_report", source=source
    )
    tables = open_tables(spark, source)

    def quarantine(spec: TableSpec) -> tuple[TableSpec, DataFrame]:
        return spec, compute_or_load_table(
            spark,
            f"{folder}/quarantine/{spec.name}",
            partial(constraints.bad_rows, tables, spec),
        )

    quarantined = run_concurrently(
        spark,
        [
            partial(quarantine, spec)
            for spec in constraints.get_constrained_specs(tables)
        ],
    )
    save_table(
        union_all(
            constraints.list_violations(spec, invalid_rows)
            for spec, invalid_rows in quarantined
        ),
        f"{folder}/violations",
    )
    return union_all(
        constraints.summarize_violations(spec, tables[spec.name], invalid_rows)
        for spec, invalid_rows in quarantined
    )
