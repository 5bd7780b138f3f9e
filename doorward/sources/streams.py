"""Read tables with the Structured Streaming file source."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from doorward.plans.groups import union_all
from doorward.schema import SPECS
from doorward.sources import files
from doorward.sources.documents import is_json
from doorward.sources.parquet import check_columns


def read_stream(
    spark: SparkSession, paths: Sequence[str], table_name: str, files_per_batch: int
) -> DataFrame:
    """Stream a table from existing and new files in `paths`, using its declared schema."""

    def read_path(path: str) -> DataFrame:
        # Without a long maxFileAge, a file copied in with an old modification time is silently skipped.
        reader = spark.readStream.schema(SPECS[table_name].ddl).options(
            maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
        )
        # The file source rejects a literal path to a single file, but accepts a glob that matches it.
        parent, _, basename = path.rpartition("/")
        glob_pattern = f"{parent}/{{{basename}}}"
        if is_json(path):
            return reader.json(glob_pattern, mode="FAILFAST")
        if files.list_names(spark, path):
            check_columns(spark, path, table_name)
        return reader.parquet(glob_pattern)

    return union_all(
        read_path(path).select(*SPECS[table_name].columns) for path in paths
    )
