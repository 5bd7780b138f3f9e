"""Database-style insert and delete semantics: column defaults, auto-increment ids and cascading deletes."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from doorward.functions.times import timestamp
from doorward.plans.joins import lookup_join
from doorward.plans.ordered import number_rows
from doorward.plans.sieve import sieve, sparse_lookup
from doorward.schema import SPECS, get_child_tables
from doorward.tables import Changes, Tables


def apply_defaults(df: DataFrame, table_name: str, now: datetime | Column) -> DataFrame:
    """Add the table's columns that are missing from `df`, with default values. Existing nulls are preserved."""
    spec = SPECS[table_name]
    now_col = timestamp(now) if isinstance(now, datetime) else now
    defaults = dict.fromkeys(spec.default_true, True) | dict.fromkeys(
        spec.default_now, now_col
    )
    missing_columns = {
        column: dtype
        for column, dtype in spec.columns.items()
        if column not in df.columns
    }
    return df.withColumns(
        {
            column: lit(defaults.get(column)).cast(dtype)
            for column, dtype in missing_columns.items()
        }
    )


def assign_ids(
    df: DataFrame, last_id: int, order_by: Sequence[str], id_column: str = "id"
) -> DataFrame:
    """Assign consecutive ids after `last_id`, ordered by `order_by`, which must uniquely identify a row."""
    return number_rows(df, order_by, id_column, start=last_id + 1)


def append_rows(
    tables: Tables,
    table_name: str,
    df: DataFrame,
    order_by: Sequence[str],
    now: datetime,
) -> Changes:
    """Insert `df` into a table, with defaults for missing columns and, if it has ids, new ids in `order_by` order."""
    new_rows_df = (
        assign_ids(df, tables.last_id(table_name), order_by)
        if SPECS[table_name].has_ids
        else df
    )
    return Changes(appended={table_name: apply_defaults(new_rows_df, table_name, now)})


def nullify_foreign_key(df: DataFrame, column: str, ids_df: DataFrame) -> DataFrame:
    """Set `column` to null where it matches `ids_df.id`, keeping every row. Nearly all other rows avoid the shuffle."""
    deleted_ids_df = ids_df.select(col("id").alias(column), lit(True).alias("gone"))
    candidates_df, unmatched_df = sieve(df, deleted_ids_df, [column])
    flagged_df = lookup_join(candidates_df, deleted_ids_df.distinct(), [column])
    return unmatched_df.unionByName(
        flagged_df.withColumn(column, when(isnull("gone"), col(column))).drop("gone")
    )


def cascade_delete(tables: Tables, table_name: str, ids_df: DataFrame) -> Changes:
    """Delete the rows whose id is in `ids_df.id` and cascade the delete to child tables.

    Memberships, grants and sessions are deleted with their parent. Log rows are kept with a null `user_id`.
    """

    def delete_matching(df: DataFrame, column: str) -> DataFrame:
        return sparse_lookup(
            df, ids_df.select(col("id").alias(column)).distinct(), [column], "left_anti"
        )

    replaced = {table_name: delete_matching(tables[table_name], "id")}
    for child, column in get_child_tables(table_name):
        if child.name in tables:
            df = tables[child.name]
            replaced[child.name] = (
                delete_matching(df, column)
                if column in child.required
                else nullify_foreign_key(df, column, ids_df)
            )
    return Changes(replaced=replaced)
