"""Lineage truncation using scratch tables on shared storage, which survive executor loss."""

from pyspark.sql import DataFrame

from doorward.sources import files


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a scratch table and return a DataFrame that reads it back.

    Downstream steps then see stable values, can prune columns, and let Spark choose broadcast joins from
    the table's actual size. The table is deleted when the application ends.
    """
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(
        files.write_scratch(spark, df.write.parquet)
    )
