"""Readers and writers for JSON Lines directories."""

from pyspark.sql import DataFrame, SparkSession

from doorward.schema import SPECS
from doorward.sources import files

# By default Spark omits null fields and truncates timestamps to milliseconds.
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def is_json(path: str) -> bool:
    """Return whether a table path refers to JSON Lines rather than Parquet."""
    return path.endswith(".json")


def save_documents(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as JSON unless `path` already exists, then read it back with the same schema."""
    spark = df.sparkSession
    files.write_once(spark, path, df.write.options(**JSON_OPTIONS).json)
    return spark.read.schema(df.schema).json(path, mode="FAILFAST")


def read_requests(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read captured requests using the schema of `table_name`. Missing fields are null.

    A malformed record fails the job, because it has no request id to respond to. The raw
    `body` of a registration is a string field and may contain arbitrary text.
    """
    return spark.read.schema(SPECS[table_name].ddl).json(path, mode="FAILFAST")
