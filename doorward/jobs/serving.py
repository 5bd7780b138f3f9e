"""Jobs that serve read requests as nested JSON in `responses/`, and return a flattened view of the output."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, flatten, sort_array

from doorward.functions.outcomes import mask_unless_outcome
from doorward.jobs.common import prepare_output_folder
from doorward.operators import paging, responses
from doorward.sources.documents import save_documents
from doorward.sources.snapshots import Source, open_tables
from doorward.tables import Tables

_BASE_RESPONSE_COLUMNS = ("request_id", "outcome", "status")


def serve_profiles(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Respond to each profile request with the caller's own public fields and roles."""
    response_df = _serve(spark, source, output_dir, responses.profile_responses)
    return response_df.select(*_BASE_RESPONSE_COLUMNS, "user.*").withColumnRenamed(
        "id", "user_id"
    )


def serve_user_details(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Respond to each user detail request with the account's public fields, last update time and roles."""
    response_df = _serve(spark, source, output_dir, responses.user_detail_responses)
    return response_df.select(*_BASE_RESPONSE_COLUMNS, "user.*").withColumnRenamed(
        "id", "user_id"
    )


def serve_user_permissions(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Respond to each permissions request with the account's effective permissions across all its roles."""
    response_df = _serve(spark, source, output_dir, responses.user_permission_responses)
    return response_df.selectExpr(
        *_BASE_RESPONSE_COLUMNS, "user_id", "permissions.name AS permission_names"
    )


def serve_login_history(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Respond to each login history request with the caller's latest 50 log rows."""
    response_df = _serve(spark, source, output_dir, responses.login_history_responses)
    return response_df.selectExpr(
        *_BASE_RESPONSE_COLUMNS, "user_id", "logs.id AS log_ids"
    )


def serve_user_pages(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Respond to each user list request with one page of users ordered by id, plus pagination metadata."""
    page_parts = _serve(spark, source, output_dir, paging.page_responses)
    user_ids = sort_array(flatten(collect_list("users.id"))).alias("user_ids")
    single_part_pages = page_parts.where("parts = 1").selectExpr(
        *_BASE_RESPONSE_COLUMNS, "pagination", "users.id AS user_ids"
    )
    merged_pages = (
        page_parts.where("parts > 1")
        .groupBy(*_BASE_RESPONSE_COLUMNS, "pagination")
        .agg(user_ids)
    )
    return single_part_pages.unionByName(merged_pages).select(
        *_BASE_RESPONSE_COLUMNS, "pagination.*", *mask_unless_outcome("ok", "user_ids")
    )


def export_profiles_json(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Export every account with its roles and permissions to `profiles/` as JSON for downstream systems."""
    folder = prepare_output_folder(
        spark, output_dir, "export_profiles_json", source=source
    )
    documents = save_documents(
        responses.profile_documents(open_tables(spark, source)), f"{folder}/profiles"
    )
    return documents.selectExpr(
        "user.*", "permissions.name AS permission_names"
    ).withColumnRenamed("id", "user_id")


def _serve(
    spark: SparkSession,
    source: Source,
    output_dir: str | None,
    handler: Callable[[Tables, DataFrame], DataFrame],
) -> DataFrame:
    folder = prepare_output_folder(spark, output_dir, handler.__name__, source=source)
    tables = open_tables(spark, source)
    return save_documents(handler(tables, tables.api_calls), f"{folder}/responses")
