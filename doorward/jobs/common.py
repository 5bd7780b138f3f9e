"""Shared job defaults and output handling."""

from datetime import datetime

from pyspark.sql import SparkSession

from doorward.sources import files

# Timestamp of the service's January 2024 export. The CLI does not use this default and requires `--clock`.
EXPORT_CLOCK = datetime(2024, 1, 30, 12)

RUN_METADATA_FILE = "_run.json"


def prepare_output_folder(
    spark: SparkSession, output_dir: str | None, job: str, **settings: object
) -> str:
    """Prepare the output folder for a run and return its path.

    Completed outputs are reused, so a folder initialized by another job or with different settings
    raises `FileExistsError` to prevent stale output from being returned as the new result.
    """
    if output_dir is None:
        return files.new_scratch_path(spark, job)
    folder = files.qualify_path(spark, str(output_dir))
    run_metadata = {
        "job": job,
        **{name: str(value) for name, value in settings.items()},
    }
    files.write_metadata(spark, f"{folder}/{RUN_METADATA_FILE}", run_metadata)
    if (
        stored_metadata := files.read_metadata(spark, f"{folder}/{RUN_METADATA_FILE}")
    ) != run_metadata:
        raise FileExistsError(f"{folder} belongs to another run: {stored_metadata}")
    return folder
