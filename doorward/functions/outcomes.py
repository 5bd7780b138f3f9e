"""Request outcomes and their HTTP status codes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

OUTCOMES_BY_STATUS = {
    200: ("ok", "allowed", "logged_in", "logged_out", "updated", "deleted"),
    201: ("created",),
    400: ("bad_body", "missing_fields", "self_delete"),
    401: ("missing_token", "invalid_token", "unknown_email", "wrong_password"),
    403: ("forbidden", "disabled"),
    404: ("not_found",),
    409: ("email_taken",),
    500: ("invalid",),
}


def with_outcome(requests: DataFrame, outcome: Column) -> DataFrame:
    """Add the `outcome` column and its corresponding HTTP `status`."""
    outcome_col = col("outcome")
    status = coalesce(
        *(
            when(outcome_col.isin(*outcomes), code)
            for code, outcomes in OUTCOMES_BY_STATUS.items()
        )
    )
    return requests.withColumn("outcome", outcome).withColumn("status", status)


def mask_unless_outcome(outcome: str, *columns: str) -> list[Column]:
    """Return the given response columns, set to null unless the row's outcome matches `outcome`."""
    matches_outcome = col("outcome") == outcome
    return [
        when(matches_outcome, col(column)).alias(column.rpartition(".")[2])
        for column in columns
    ]
