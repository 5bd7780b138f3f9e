"""Parquet table I/O, with reads validated against the declared schemas."""

from collections.abc import Callable, Sequence
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from doorward.schema import get_table_spec
from doorward.sources import files


class SchemaError(ValueError):
    """Raised when a declared column is missing from a stored table or has a different type."""


def read_table(spark: SparkSession, paths: Sequence[str], name: str) -> DataFrame:
    """Read the declared columns of table `name` from Parquet files or directories."""
    for path in paths:
        check_columns(spark, path, name)
    return (
        spark.read.schema(get_table_spec(name).ddl)
        .parquet(*paths)
        .select(*get_table_spec(name).columns)
    )


def save_table(rows: DataFrame, path: str, **options: str) -> DataFrame:
    """Write `rows` to `path` unless it already exists, then read the stored table back."""
    files.write_once(rows.sparkSession, path, rows.write.options(**options).parquet)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def compute_or_load_table(
    spark: SparkSession, path: str, compute_fn: Callable[[], DataFrame], **options: str
) -> DataFrame:
    """Load the table at `path` if it exists; otherwise call `compute_fn` and save the result."""
    return (
        spark.read.parquet(path)
        if files.exists(spark, path)
        else save_table(compute_fn(), path, **options)
    )


def check_columns(spark: SparkSession, path: str, name: str) -> None:
    """Validate the schema, since Spark silently reads missing columns as null. Unchanged paths are checked once."""
    _check_columns_cached(spark, path, name, files.get_modification_time(spark, path))


@lru_cache(maxsize=1024)
def _check_columns_cached(
    spark: SparkSession, path: str, name: str, modified_at: int
) -> None:
    actual_types = dict(spark.read.parquet(path).dtypes)
    if spark.conf.get("spark.sql.parquet.inferTimestampNTZ.enabled") == "false":
        actual_types = {
            column: "timestamp_ntz" if dtype == "timestamp" else dtype
            for column, dtype in actual_types.items()
        }
    mismatches = [
        f"{column} should be {dtype} but is {actual_types.get(column, 'missing')}"
        for column, dtype in get_table_spec(name).columns.items()
        if actual_types.get(column) != dtype
    ]
    if mismatches:
        raise SchemaError(f"table {name} at {path}: {'; '.join(mismatches)}")
